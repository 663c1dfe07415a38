from __future__ import annotations

import math
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from rollbook.llm.queries import nearest_vectors
from rollbook.llm.search import quantize_to_sparse, top_k
from rollbook.session import create_local_df
from tests.llm.corpus import add_conflicting_columns
from tests.support import (
    assert_same_rows,
    crosscheck_rows,
    collect_dicts,
    collect_sorted_tuples,
)

SPARSE_VECTOR_SCHEMA = "id bigint, terms map<bigint, bigint>"


def brute_force_top_k(vectors: dict[int, dict[int, int]], k: int) -> list[tuple]:
    hits = []
    for query_id, query in vectors.items():
        scores = {
            candidate_id: sum(
                weight * terms.get(term, 0) for term, weight in query.items()
            )
            for candidate_id, terms in vectors.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id},
            key=lambda candidate_id: (-scores[candidate_id], candidate_id),
        )[:k]
        hits += [
            (query_id, rank, candidate_id, scores[candidate_id])
            for rank, candidate_id in enumerate(top_ids, 1)
        ]
    return sorted(hits)


def test_stored_embeddings_match_reference_sql(spark, tables):
    assert_same_rows(
        collect_dicts(nearest_vectors(spark, tables)),
        crosscheck_rows("nearest_vectors", tables),
    )


def test_top_k_matches_brute_force_with_ties_across_blocks(spark):
    rng = random.Random(0)
    vectors = {
        vector_id: {rng.randrange(60): rng.randint(-3, 3) for _ in range(4)}
        for vector_id in range(90)
    }
    vectors |= {vector_id: {1: 2, 7: -1} for vector_id in range(90, 140)} | {
        140: {},
        141: {1: 2**30},
        142: {1: -(2**30)},
    }
    df = create_local_df(spark, vectors.items(), SPARSE_VECTOR_SCHEMA)
    assert collect_sorted_tuples(top_k(df, df, 5, block_rows=50)) == brute_force_top_k(
        vectors, 5
    )


def test_handles_invalid_vectors_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (1, [0.5, -0.01]),
        (1, [0.5, -0.01]),
        (2, [1.0]),
        (3, []),
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    dense_df = add_conflicting_columns(
        create_local_df(spark, rows, "id bigint, vector array<float>"),
        "score",
        "meeting",
    )
    df = dense_df.withColumn("terms", quantize_to_sparse(col("vector"), 64))
    assert collect_sorted_tuples(top_k(df, df, 20)) == brute_force_top_k(
        {1: {0: 32, 1: -1}, 2: {0: 64}, 3: {}}, 20
    )


def test_returns_no_rows_when_either_input_is_empty(spark):
    df = create_local_df(spark, [(1, {1: 1})], SPARSE_VECTOR_SCHEMA)
    assert (
        collect_sorted_tuples(top_k(df, df.limit(0), 3))
        == collect_sorted_tuples(top_k(df.limit(0), df, 3))
        == []
    )


def test_raises_only_when_score_overflows_int64(spark):
    vectors = {1: {0: 64 * 4 * 10**8, 1: 3}, 2: {0: -7, 1: 1}, 3: {0: 2**27, 1: 5}}
    df = create_local_df(spark, vectors.items(), SPARSE_VECTOR_SCHEMA)
    assert collect_sorted_tuples(top_k(df, df, 5)) == brute_force_top_k(vectors, 5)
    with pytest.raises(PythonException, match="OverflowError"):
        top_k(df, df.withColumn("id", -col("id")), 5).collect()
