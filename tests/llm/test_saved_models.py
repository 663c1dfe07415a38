from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from rollbook.llm.language import (
    TextProfiler,
    identify_languages,
    fit_language_prototypes,
    load_prototypes,
    save_prototypes,
)
from rollbook.llm.quality_model import (
    fit_quality_model,
    grade_documents,
    load_model,
    save_model,
)
from rollbook.session import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import collect_sorted_tuples

# Syllable sets for two synthetic languages.
SYLLABLES = ("ba ko mi ten sul", "zy qu xe vro gha")


def make_labelled_docs(spark, count: int) -> DataFrame:
    rows = [
        (
            doc_id,
            generate_prose(doc_id, 40, SYLLABLES[doc_id % 2]),
            "ab"[doc_id % 2],
            doc_id % 2,
        )
        for doc_id in range(count)
    ]
    return create_local_df(
        spark, rows, "doc_id bigint, text string, lang string, grade int"
    )


@pytest.fixture
def unseen(spark) -> DataFrame:
    return documents(
        spark,
        enumerate(
            [
                *(generate_prose(99, 40, syllables) for syllables in SYLLABLES),
                *EDGE_CASE_TEXTS,
            ]
        ),
    )


@pytest.mark.parametrize("examples", [0, 20])
def test_prototypes_round_trip_preserves_predictions(spark, tmp_path, unseen, examples):
    model_dir = str(tmp_path / "model")
    prototypes = fit_language_prototypes(
        make_labelled_docs(spark, examples), TextProfiler(512, seed=7)
    )
    save_prototypes(spark, prototypes, model_dir)
    loaded = load_prototypes(spark, model_dir)
    assert collect_sorted_tuples(
        identify_languages(unseen, loaded)
    ) == collect_sorted_tuples(identify_languages(unseen, prototypes))
    with pytest.raises(AnalysisException, match="already exists"):
        save_prototypes(spark, prototypes, model_dir)


@pytest.mark.parametrize("examples", [0, 20])
def test_quality_model_round_trip_preserves_grades(spark, tmp_path, unseen, examples):
    model_dir = str(tmp_path / "model")
    docs = make_labelled_docs(spark, examples)
    model = fit_quality_model(docs, docs.select("doc_id", "grade"), grades=2, steps=20)
    save_model(spark, model, model_dir)
    loaded = load_model(spark, model_dir)
    assert loaded.weights.any() == (examples > 0)
    assert collect_sorted_tuples(
        grade_documents(unseen, loaded)
    ) == collect_sorted_tuples(grade_documents(unseen, model))
