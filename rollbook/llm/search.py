"""Exact top-k search by inner product, with exhaustive term-at-a-time accumulation.

Queries and candidates are hash-partitioned into blocks, and each (query block, candidate block) pair is processed
in one task. The task builds an inverted index of the candidates, scatter-adds each query term's weighted postings
into a dense score array, and selects the top k with ``np.partition``. The per-block results are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from rollbook.outputs.scratch import materialize

_HITS_SCHEMA = "query_id bigint, id bigint, score bigint"
_QUERIES_PER_BATCH = 64
_MIN_ROWS_PER_TASK = 1024


def quantize_to_sparse(vector: Column, scale: int) -> Column:
    """Convert a dense vector to a sparse map from position to ``floor(scale * x)``, omitting zeros.

    The result is null if the vector is null or contains a null or non-finite component.
    """
    is_valid = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    entries = transform(
        vector, lambda x, position: struct(position, floor(x.cast("double") * scale))
    )
    return when(
        is_valid, map_filter(map_from_entries(entries), lambda _, weight: weight != 0)
    )


def top_k(
    queries_df: DataFrame, candidates_df: DataFrame, k: int, block_rows: int = 16384
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, 1-based ``rank``, ``id`` and ``score``.

    Both inputs need an integer ``id`` and ``terms``, a map from integer term to integer weight. Scores
    are exact; the search fails if one of a block's top scores overflows 64 bits. Each task holds about
    ``block_rows`` vectors from each input, even if many vectors are identical.

    Ties are broken by smallest id, and a query never matches the candidate with its own id. Missing terms
    and null weights count as zero, so an empty vector scores 0 against everything. Rows with a null id or
    vector are dropped. Rows are deduplicated by id, keeping the vector that sorts first. Other columns
    are ignored. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries_df = _deduplicate_vectors(queries_df)
    candidates_df = _deduplicate_vectors(candidates_df)
    num_candidates = candidates_df.count()
    num_cores = candidates_df.sparkSession.sparkContext.defaultParallelism
    num_query_blocks = max(1, math.ceil(queries_df.count() / block_rows))
    num_candidate_blocks = max(
        1,
        math.ceil(num_candidates / block_rows),
        min(num_cores, num_candidates // _MIN_ROWS_PER_TASK),
    )

    def partition_by_block_pair(
        vectors_df: DataFrame, query_block: Column, candidate_block: Column
    ) -> DataFrame:
        blocks_df = vectors_df.select(
            "*",
            query_block.alias("query_block"),
            candidate_block.alias("candidate_block"),
        )
        block_pair_id = col("query_block").cast("bigint") * num_candidate_blocks + col(
            "candidate_block"
        )
        # An explicit partition count stops AQE from coalescing these small but compute-heavy partitions.
        num_partitions = min(
            4 * num_query_blocks * num_candidate_blocks, 64 * num_cores
        )
        return blocks_df.select(
            block_pair_id.alias("meeting"), "id", "terms"
        ).repartition(num_partitions, "meeting")

    def search_block_pair(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        hits = np.hstack(
            [
                np.empty((3, 0), np.int64),
                *_top_k_in_block(query_rows, candidate_rows.sort_by("id"), k),
            ]
        )
        return pa.table(list(hits), ["query_id", "id", "score"])

    grouped_queries = partition_by_block_pair(
        queries_df,
        _hash_to_block(num_query_blocks),
        _explode_all_blocks(num_candidate_blocks),
    ).groupBy("meeting")
    grouped_candidates = partition_by_block_pair(
        candidates_df,
        _explode_all_blocks(num_query_blocks),
        _hash_to_block(num_candidate_blocks),
    ).groupBy("meeting")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked_df = (
        grouped_queries.cogroup(grouped_candidates)
        .applyInArrow(search_block_pair, _HITS_SCHEMA)
        .select("query_id", rank.alias("rank"), "id", "score")
    )
    return ranked_df.filter(col("rank") <= k)


def _deduplicate_vectors(vectors_df: DataFrame) -> DataFrame:
    entries = map_entries(col("terms").cast("map<bigint, bigint>"))
    valid_df = vectors_df.select(
        col("id").cast("bigint"), entries.alias("terms")
    ).dropna()
    return materialize(valid_df.groupBy("id").agg(F.min("terms").alias("terms")))


def _hash_to_block(num_blocks: int) -> Column:
    return pmod(xxhash64("id"), lit(num_blocks))


def _explode_all_blocks(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


@dataclass(frozen=True)
class _InvertedIndex:
    """Maps each term to its postings: the row indices of the vectors that contain it, and their weights."""

    ids: np.ndarray
    postings: dict[int, tuple[np.ndarray, np.ndarray]]
    largest_norm: float

    @classmethod
    def of(cls, vectors: pa.Table) -> _InvertedIndex:
        term_lists = vectors["terms"].combine_chunks()
        row_indices = pc.list_parent_indices(term_lists).to_numpy()
        entries = term_lists.flatten()
        terms = entries.field("key").to_numpy()
        weights = entries.field("value").fill_null(0).to_numpy()
        order = np.argsort(terms, kind="stable")
        unique_terms, starts = np.unique(terms[order], return_index=True)
        groups = zip(unique_terms.tolist(), np.split(order, starts)[1:], strict=True)
        squared_norms = np.bincount(
            row_indices, weights.astype(np.float64) ** 2, minlength=1
        )
        postings = {
            term: (row_indices[indices], weights[indices]) for term, indices in groups
        }
        return cls(vectors["id"].to_numpy(), postings, squared_norms.max() ** 0.5)


def _top_k_in_block(
    query_rows: pa.Table, candidate_rows: pa.Table, k: int
) -> Iterator[np.ndarray]:
    """Yield matrices whose three rows are query ids, candidate ids and scores. Candidates must be sorted by id."""
    if not candidate_rows.num_rows:
        return
    candidates = _InvertedIndex.of(candidate_rows)
    for start in range(0, query_rows.num_rows, _QUERIES_PER_BATCH):
        queries = _InvertedIndex.of(query_rows.slice(start, _QUERIES_PER_BATCH))
        scores = _accumulate_scores(queries, candidates)
        # Select one extra hit in case a query matches itself.
        query_indices, candidate_indices = _select_top_k(
            scores, min(k + 1, len(candidates.ids))
        )
        hits = np.stack(
            [
                queries.ids[query_indices],
                candidates.ids[candidate_indices],
                scores[query_indices, candidate_indices],
            ]
        )
        yield hits[:, hits[0] != hits[1]].astype(np.int64)


def _accumulate_scores(
    queries: _InvertedIndex, candidates: _InvertedIndex
) -> np.ndarray:
    """Return the query-by-candidate score matrix, accumulated one term at a time."""
    score_bound = max(queries.largest_norm, 1) * max(candidates.largest_norm, 1)
    dtype = (
        np.int32 if score_bound < 2**30 else np.int64 if score_bound < 2**62 else object
    )
    scores = np.zeros((len(candidates.ids), len(queries.ids)), dtype)
    for term in queries.postings.keys() & candidates.postings.keys():
        (query_indices, query_weights), (candidate_indices, candidate_weights) = (
            queries.postings[term],
            candidates.postings[term],
        )
        if 8 * len(query_indices) < len(queries.ids):
            scores[np.ix_(candidate_indices, query_indices)] += np.outer(
                candidate_weights.astype(dtype), query_weights.astype(dtype)
            )
        else:
            # Updating whole rows is much faster than updating single cells; queries without the term add zero.
            dense_query_weights = np.zeros(len(queries.ids), dtype)
            dense_query_weights[query_indices] = query_weights
            scores[candidate_indices] += np.outer(
                candidate_weights.astype(dtype), dense_query_weights
            )
    return np.ascontiguousarray(scores.T)


def _select_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's ``k`` highest scores, breaking ties by lowest column index."""
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    num_remaining = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= num_remaining))
    )
