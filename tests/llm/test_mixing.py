from __future__ import annotations

import math
from collections import Counter

import pytest

from rollbook.llm.mixing import resample_documents, plan_mix
from rollbook.llm.queries import source_mix
from rollbook.session import create_local_df
from tests.llm.corpus import (
    are_extra_columns_preserved,
    read_parquet_rows,
    add_conflicting_columns,
    split_words,
)
from tests.support import collect_dicts, collect_sorted_tuples

SOURCE_DOCS_SCHEMA = "doc_id bigint, source string, text string"


def reference_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)}
    budget, capped = 1.5 * sum(sizes.values()), {}
    while True:
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        shares = {
            source: (budget - sum(capped.values())) * weights[source] / uncapped_weight
            for source in weights.keys() - capped
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source, share in shares.items()
                if share > 2 * sizes[source]
            }
        ):
            return shares | capped
        capped |= newly_capped


def test_source_mix_query_samples_within_tolerance_of_targets(spark, tables):
    docs = {doc["doc_id"]: doc for doc in read_parquet_rows(tables)}
    sizes = Counter()
    sampled_sizes = Counter()
    variances = Counter()
    for doc in docs.values():
        sizes[doc["source"]] += len(split_words(doc["text"]))
    targets = reference_targets(sizes)
    rows = collect_dicts(source_mix(spark, tables))
    assert sorted(row["doc_id"] for row in rows) == sorted(docs)
    for row in rows:
        source, size = docs[row["doc_id"]]["source"], len(
            split_words(docs[row["doc_id"]]["text"])
        )
        rate = targets[source] / sizes[source]
        assert (row["size"], row["source_size"], row["target"]) == (
            size,
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row["taken"] in (size * math.floor(rate), size * math.ceil(rate))
        sampled_sizes[source] += row["taken"]
        variances[source] += size**2 * (rate % 1) * (1 - rate % 1)
    assert all(
        abs(sampled_sizes[source] - target) <= 4 * variances[source] ** 0.5
        for source, target in targets.items()
    )


def test_duplicate_rows_are_reported_separately(spark, tmp_path):
    rows = (
        [(1, "rare", "a b")] * 3
        + [(None, "rare", "c d")] * 2
        + [(2, "web", "word " * 100)]
    )
    create_local_df(spark, rows, SOURCE_DOCS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rare_df = source_mix(spark, str(tmp_path)).filter("source_size = 10")
    assert Counter(
        collect_sorted_tuples(rare_df.select("doc_id", "size", "taken"))
    ) == {(1, 2, 4): 3, (None, 2, 4): 2}


def test_skewed_source_downsampling_is_independent_of_join_strategy(spark, request):
    rows = [
        (doc_id, "hot" if doc_id % 4 else None, "two words") for doc_id in range(4000)
    ]
    docs_df = create_local_df(spark, rows, SOURCE_DOCS_SCHEMA)
    plan_df = plan_mix(docs_df, {"hot": 3, None: 5}, budget=1.0, max_rate=4)
    sampled_rows = collect_sorted_tuples(
        resample_documents(docs_df, plan_df).select("source", "doc_id", "copy")
    )
    assert Counter(source for source, _, _ in sampled_rows) == pytest.approx(
        {"hot": 1500, None: 2500}, rel=0.05
    )
    request.getfixturevalue("as_if_huge")
    assert (
        collect_sorted_tuples(
            resample_documents(docs_df.repartition(5), plan_df).select(
                "source", "doc_id", "copy"
            )
        )
        == sampled_rows
    )
    assert (
        collect_sorted_tuples(
            resample_documents(docs_df, plan_df, seed=1).select(
                "source", "doc_id", "copy"
            )
        )
        != sampled_rows
    )


def test_handles_edge_case_sources_duplicate_rows_and_conflicting_columns(
    spark, as_if_huge
):
    long_text = "word " * 30_000
    rows = [(1, "", "a b"), (1, "", "a b"), (2, "B", None), (3, "a", long_text)]
    rows += [(None, "😀", "x"), (5, "\uffff", ""), (6, None, long_text)]
    docs_df = add_conflicting_columns(
        create_local_df(spark, rows, SOURCE_DOCS_SCHEMA), "copy", "target", "weight"
    )
    plan_df = plan_mix(docs_df)
    expected = reference_targets(
        {"": 4, "B": 0, "a": 30_000, "\uffff": 0, "😀": 1, None: 30_000}
    )
    assert dict(
        collect_sorted_tuples(plan_df.select("source", "target"))
    ) == pytest.approx(expected)
    assert dict(collect_sorted_tuples(plan_df.select("source", "weight"))) == {
        "": 5,
        "B": 2,
        "a": 1,
        "\uffff": 5,
        "😀": 2,
        None: 1,
    }

    sampled_rows = collect_dicts(
        resample_documents(docs_df, plan_df, list_undrawn=True)
    )
    copy_counts = Counter(
        (row["doc_id"], row["copy"])
        for row in sampled_rows
        if row["doc_id"] not in (3, 6)
    )
    assert copy_counts == {
        (1, 0): 2,
        (1, 1): 2,
        (2, None): 1,
        (None, 0): 1,
        (None, 1): 1,
        (5, None): 1,
    }
    assert are_extra_columns_preserved(sampled_rows)


def test_empty_input_returns_empty_output(spark):
    empty_df = create_local_df(spark, [], SOURCE_DOCS_SCHEMA)
    assert collect_dicts(resample_documents(empty_df, plan_mix(empty_df))) == []
