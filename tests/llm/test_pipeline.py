from __future__ import annotations

from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from rollbook.llm.tokens import TOKEN_ID_DTYPE, read_tokenizer_json
from rollbook.outputs.scratch import materialize
from rollbook.session import create_local_df
from tests.llm.corpus import (
    generate_prose,
    read_parquet_rows,
    add_conflicting_columns,
    split_words,
)
from tests.support import collect_dicts, collect_sorted_tuples

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def iter_stage_outputs(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, "unused"))
        yield docs


def test_every_stage_transforms_edge_case_rows(spark):
    long_text = generate_prose(1, 30_000)
    # The email address is fictional.
    texts = [
        None,
        "",
        "too short",
        long_text,
        f"{long_text} more",
        f"{generate_prose(2)} someone@example.com",
        generate_prose(3),
    ]
    rows = [
        (doc_id, text, None, "web" if doc_id < 5 else None, None)
        for doc_id, text in enumerate(texts)
    ]
    docs = add_conflicting_columns(
        create_local_df(spark, [*rows, rows[-1]], DOCUMENTS_SCHEMA),
        "kept",
        "surrogates",
        "copy",
        "length",
    )
    filtered, deduplicated, redacted, mixed, packed = stages = list(
        iter_stage_outputs(spark, docs)
    )

    assert all(stage.dtypes == docs.dtypes for stage in stages[:-1])
    assert collect_sorted_tuples(filtered.select("doc_id")) == [
        (3,),
        (4,),
        (5,),
        (6,),
        (6,),
    ]
    assert collect_sorted_tuples(deduplicated.select("doc_id")) == [(3,), (5,), (6,)]
    (changed_row,) = [
        row for row in collect_dicts(redacted) if row["text"] != texts[row["doc_id"]]
    ]
    assert "someone" not in changed_row["text"] and changed_row["n_chars"] == len(
        changed_row["text"]
    )
    copy_counts = Counter(collect_sorted_tuples(mixed.select("doc_id")))
    assert copy_counts[5,] == copy_counts[6,] == 2 and copy_counts[3,] in (1, 2)
    assert (
        Counter(collect_sorted_tuples(packed.filter("start = 0").select("doc_id")))
        == copy_counts
    )
    token_ids = np.frombuffer(
        packed.filter("doc_id = 5").first().ids, TOKEN_ID_DTYPE
    ).tolist()
    assert (
        Tokenizer.from_str(read_tokenizer_json()).decode(token_ids[:-1])
        == changed_row["text"]
    )
    assert collect_sorted_tuples(
        packed.filter("doc_id = 5").select("copy", "start")
    ) == [(0, 0), (1, 0)]
    assert packed.select("doc_id", "copy", "start").distinct().count() == packed.count()
    assert (
        packed.select("sequence_id", "offset").dropna().distinct().count()
        == packed.count()
    )


def test_all_stages_handle_empty_input(spark):
    assert all(
        stage.isEmpty()
        for stage in iter_stage_outputs(
            spark, create_local_df(spark, [], DOCUMENTS_SCHEMA)
        )
    )


def test_filters_and_deduplicates_stored_documents(spark, tables):
    texts = {doc["doc_id"]: doc["text"] for doc in read_parquet_rows(tables)}
    packed_texts = [
        texts[doc_id]
        for (doc_id,) in collect_sorted_tuples(
            corpus_pipeline.run(spark, tables).select("doc_id").distinct()
        )
    ]
    assert len(packed_texts) == len(set(packed_texts)) > len(texts) / 2
    assert min(len(split_words(text)) for text in packed_texts) >= 50
