from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm.language import (
    MAX_LANGUAGES,
    TextProfiler,
    identify_languages,
    fit_language_prototypes,
)
from rollbook.llm.queries import document_languages
from rollbook.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    are_extra_columns_preserved,
    is_held_out,
    generate_prose,
    read_parquet_rows,
    add_conflicting_columns,
)
from tests.support import collect_dicts

LABELLED_SCHEMA = "text string, lang string"


def reference_profile(profiler: TextProfiler, text: str | None) -> np.ndarray:
    letters = "".join(
        character if character.isalpha() else " " for character in (text or "").lower()
    )
    normalized = f" {' '.join(letters.split())} "
    profile = np.zeros(profiler.dimensions)
    for trigram, count in Counter(
        normalized[start : start + 3] for start in range(len(normalized) - 2)
    ).items():
        first, second, third = (
            1 - 2 * profiler.letter_bits(letter).astype(int) for letter in trigram
        )
        profile += count.bit_length() * np.roll(first, 2) * np.roll(second, 1) * third
    return profile


def test_profiles_match_per_trigram_reference():
    texts = [*EDGE_CASE_TEXTS, "".join(map(chr, range(0x4E00, 0x5900))), "12 + 3"]
    profiler = TextProfiler(dimensions=64)
    assert profiler.profiles(pa.array(texts)).tolist() == [
        reference_profile(profiler, text).tolist() for text in texts
    ]
    assert not profiler.profiles(pa.array([None], pa.string())).any()


def test_predicts_language_with_highest_cosine_similarity(spark):
    profiler = TextProfiler(dimensions=256)
    syllables_by_lang = {"a": "ba ko mi", "b": "zy qu xe", "c": "ba qu ten"}
    examples = [
        (generate_prose(seed, 15, syllables), lang)
        for lang, syllables in syllables_by_lang.items()
        for seed in range(4)
    ]
    lang_vectors = {
        lang: sum(
            reference_profile(profiler, text)
            for text, label in examples
            if label == lang
        )
        for lang in syllables_by_lang
    }
    unlabelled_rows = [
        (generate_prose(seed, 4, "ba ko mi zy qu xe ten"), None) for seed in range(30)
    ]
    prototypes = fit_language_prototypes(
        create_local_df(spark, examples, LABELLED_SCHEMA).repartition(3), profiler
    )
    for row in collect_dicts(
        identify_languages(
            create_local_df(spark, unlabelled_rows, LABELLED_SCHEMA), prototypes
        )
    ):
        profile = reference_profile(profiler, row["text"])
        similarities = {
            lang: profile @ vector / np.linalg.norm(profile) / np.linalg.norm(vector)
            for lang, vector in lang_vectors.items()
        }
        assert row["lang_pred"] == max(similarities, key=similarities.get)
        assert row["score"] == pytest.approx(max(0, *similarities.values()))


def test_rejects_label_column_with_too_many_distinct_values(spark):
    labelled_df = spark.range(MAX_LANGUAGES + 1).selectExpr(
        "'text' AS text", "string(id) AS lang"
    )
    with pytest.raises(ValueError, match="distinct values"):
        fit_language_prototypes(labelled_df, TextProfiler(dimensions=8))


def test_classifies_held_out_documents_accurately(spark, tables):
    lang_by_doc_id = {doc["doc_id"]: doc["lang"] for doc in read_parquet_rows(tables)}
    rows = collect_dicts(document_languages(spark, tables))
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        doc_id: is_held_out(doc_id, 3) for doc_id in lang_by_doc_id
    }
    assert (
        np.mean(
            [
                row["lang_pred"] == lang_by_doc_id[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.95
    )


def test_handles_edge_case_rows_ties_and_conflicting_columns(spark):
    greek_text = generate_prose(0, syllables="κα λο μη τυ")
    examples = [
        (generate_prose(0), "b"),
        (generate_prose(0), "b"),
        (generate_prose(0), "a"),
        (greek_text, "el"),
        ("ignored", None),
        ("123", "digits"),
    ]
    prototypes = fit_language_prototypes(
        add_conflicting_columns(
            create_local_df(spark, [*examples, (None, "none")], LABELLED_SCHEMA),
            "vector",
        )
    )
    assert prototypes.languages == ("a", "b", "el")

    texts_df = create_local_df(
        spark,
        [(text, "wrong") for text in [*EDGE_CASE_TEXTS, greek_text, "4 + 4"]],
        LABELLED_SCHEMA,
    )
    rows = collect_dicts(
        identify_languages(
            add_conflicting_columns(texts_df, "score", "nearest"), prototypes
        )
    )
    predictions = {row["text"]: (row["lang_pred"], row["score"]) for row in rows}
    assert are_extra_columns_preserved(rows) and all(
        0 <= score <= 1 for _, score in predictions.values()
    )
    assert predictions[None] == predictions[""] == predictions["4 + 4"] == ("und", 0)
    assert predictions[greek_text] == ("el", pytest.approx(1))
    assert predictions[EDGE_CASE_TEXTS[-1]][0] == "a"


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = create_local_df(spark, [], LABELLED_SCHEMA)
    prototypes = fit_language_prototypes(empty_df)
    assert collect_dicts(identify_languages(empty_df, prototypes)) == []
    assert (
        identify_languages(
            create_local_df(spark, [("text", None)], LABELLED_SCHEMA), prototypes
        )
        .first()
        .lang_pred
        == "und"
    )
