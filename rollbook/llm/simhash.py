"""Near-duplicate detection with 64-bit SimHash fingerprints and pigeonhole blocking.

Fingerprints are split into blocks. Two that differ in at most ``d`` bits match in all but at most ``d`` blocks, so
they share a bucket keyed by some combination of the matching blocks. Each bucket verifies its members' Hamming
distances and emits a spanning forest instead of all matching pairs. Identical fingerprints are deduplicated first.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    xxhash64,
)

from rollbook.llm.batches import apply_text_udf, rebatch_by_key
from rollbook.llm.components import (
    EDGES_SCHEMA,
    connected_components,
    build_star_edges,
    union_sets,
)
from rollbook.llm.rows import unnest_columns, nest_columns
from rollbook.llm.words import WordBuffer
from rollbook.operators.joins import SideTable
from rollbook.outputs.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42

_MAX_EXPECTED_BUCKET_SIZE = 8
_MAX_TABLES = 256
_PROBES_PER_PART = 32
_ENTRIES_PER_BATCH = 16384


def fingerprint(shingle_words: int = 4) -> Column:
    """Return the SimHash of ``text`` as a signed 64-bit integer.

    ASCII letters are lowercased. Each shingle of ``shingle_words`` space-joined words is hashed with XXH64,
    and a bit is set if it is set in more than half of the hashes. A shorter text forms a single shingle;
    a text that is null or has no words has fingerprint 0. A task loads each text fully into memory, along
    with arrays of roughly 15 times its size.
    """
    return apply_text_udf(partial(_compute_fingerprints, width=shingle_words), "bigint")


def near_duplicates(
    docs_df: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``; see ``cluster_fingerprints``."""
    fingerprints_df = docs_df.select(
        "doc_id", fingerprint(shingle_words).alias("fingerprint")
    )
    return cluster_fingerprints(materialize(fingerprints_df), max_distance)


def cluster_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 4, part_size: int = 1024
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in each document's connected component.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``. To handle
    skew, a bucket with more than about ``part_size`` fingerprints is salted into parts of that size, and
    each pair of parts is compared separately, so no edge is missed and no task holds an entire hot bucket.

    The output has one row per input row. Rows with the same id are treated as one document, represented
    by their smallest fingerprint. A row with a null id has no edges and a null component. Other columns
    are dropped, and empty input produces no rows.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}")
    fingerprints_df = fingerprints_df.select(
        col("doc_id").cast("bigint"), "fingerprint"
    )
    unique_docs_df = (
        fingerprints_df.dropna()
        .groupBy("doc_id")
        .agg(F.min("fingerprint").alias("fingerprint"))
    )
    fingerprint_groups = unique_docs_df.groupBy("fingerprint")
    nodes_df = materialize(
        fingerprint_groups.agg(F.min("doc_id").alias("node"), count("*").alias("size"))
    )
    num_fingerprints = nodes_df.count()

    cells_df = _assign_comparison_cells(
        nodes_df, build_block_masks(max_distance, num_fingerprints), part_size
    )
    edges_df = (
        cells_df.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(partial(_verify_candidate_pairs, max_distance), EDGES_SCHEMA)
    )
    duplicate_nodes_df = nodes_df.join(
        connected_components(edges_df), "node", "left"
    ).filter("size > 1 OR parent IS NOT NULL")
    component_lookup = SideTable.stage(
        duplicate_nodes_df.select(
            "fingerprint", coalesce("parent", "node").alias("leader")
        )
    )

    members_df = component_lookup.join_to(
        unique_docs_df,
        ["fingerprint"],
        spread_by="doc_id",
        how="inner",
        keys_from=fingerprints_df,
    )
    joined_df = fingerprints_df.join(members_df.drop("fingerprint"), "doc_id", "left")
    return joined_df.select(
        "doc_id", "fingerprint", coalesce("leader", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all its columns.

    If several rows share that id, the one whose text sorts first is kept. All rows with a null id are kept.
    Texts with no words count as duplicates of each other. Empty input produces no rows.
    """
    doc_components_df = (
        near_duplicates(docs_df, shingle_words, max_distance)
        .groupBy("doc_id", "component_id")
        .count()
    )
    is_canonical = (col("doc_id") == col("component_id")).alias("leads")
    duplicate_lookup = SideTable.stage(
        doc_components_df.filter(~is_canonical | (col("count") > 1)).select(
            "doc_id", is_canonical
        )
    )
    flagged_df = duplicate_lookup.join_to(
        nest_columns(docs_df, col("doc_id").cast("bigint")),
        ["doc_id"],
        spread_by="row.text",
    )

    deduplicated_df = flagged_df.filter("leads IS NULL").select("row")
    if not duplicate_lookup.table.filter("leads").isEmpty():
        first_row = min_by("row", coalesce("row.text", lit("")))
        deduplicated_df = deduplicated_df.union(
            flagged_df.filter("leads")
            .groupBy("doc_id")
            .agg(first_row.alias("row"))
            .select("row")
        )
    return unnest_columns(deduplicated_df)


def build_block_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return bitmasks such that any two fingerprints within ``max_distance`` bits match under at least one.

    More blocks produce more masks, each with more bits. This uses just enough blocks to limit collisions
    between unrelated fingerprints: at distance 4, 15 masks support 20 million fingerprints and 70 support
    30 billion.
    """
    num_blocks = max_distance + 2
    while (
        num_fingerprints
        > _MAX_EXPECTED_BUCKET_SIZE
        * 2 ** (FINGERPRINT_BITS * (num_blocks - max_distance) / num_blocks)
        and math.comb(num_blocks + 1, max_distance) <= _MAX_TABLES
    ):
        num_blocks += 1
    block_masks = [
        2 ** (FINGERPRINT_BITS * (block + 1) // num_blocks)
        - 2 ** (FINGERPRINT_BITS * block // num_blocks)
        for block in range(num_blocks)
    ]
    return [
        sum(combination)
        for combination in combinations(block_masks, num_blocks - max_distance)
    ]


def _assign_comparison_cells(
    nodes_df: DataFrame, masks: list[int], part_size: int
) -> DataFrame:
    """Replicate each fingerprint to every ``cell`` it is compared in: a bucket, or a pair of parts of a hot bucket."""
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    buckets_sql = ", ".join(
        f"xxhash64({table_index}, fingerprint & {mask}L)"
        for table_index, mask in enumerate(signed_masks)
    )
    bucket = expr(f"explode(array({buckets_sql}))")

    # A fixed-rate sample is enough to estimate bucket sizes; the estimate does not affect correctness.
    stride = max(1, part_size // _PROBES_PER_PART)
    sample_df = nodes_df.filter(F.hash("fingerprint") % stride == 0).select(
        bucket.alias("bucket")
    )
    part_counts_df = sample_df.groupBy("bucket").agg(
        ceil(count("*") * stride / part_size).alias("parts")
    )
    hot_buckets = SideTable.stage(part_counts_df.filter("parts > 1"))
    entries_df = hot_buckets.join_to(
        nodes_df.select("fingerprint", "node", bucket.alias("bucket")),
        ["bucket"],
        spread_by="node",
    )

    num_parts = coalesce("parts", lit(1))
    salt = pmod(xxhash64("fingerprint"), num_parts)
    replicated_df = entries_df.withColumn(
        "other", explode(sequence(lit(0), num_parts - 1))
    )
    cell = xxhash64("bucket", least(salt, "other"), greatest(salt, "other"))
    return replicated_df.select(cell.alias("cell"), "fingerprint", "node")


def _verify_candidate_pairs(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spanning-forest edges by comparing each cell's entries at increasing offsets, vectorised across cells."""
    for cells, fingerprints, nodes in rebatch_by_key(batches, _ENTRIES_PER_BATCH):
        fingerprints = fingerprints.view(np.uint64)
        roots = np.arange(len(cells))
        remaining_in_cell = np.searchsorted(cells, cells, side="right") - roots - 1
        active = np.arange(len(cells))
        for offset in range(1, remaining_in_cell.max(initial=0) + 1):
            active = active[remaining_in_cell[active] >= offset]
            matches = active[
                np.bitwise_count(fingerprints[active] ^ fingerprints[active + offset])
                <= max_distance
            ]
            roots = union_sets(roots, matches, matches + offset)
        edges = np.stack([nodes, nodes[roots]])
        yield build_star_edges(edges[:, edges[0] != edges[1]])


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    words = WordBuffer.of(texts, lower=True)
    window_starts = words.windows(width)
    short_texts = np.flatnonzero((words.counts > 0) & (words.counts < width))
    shingle_starts = np.append(window_starts, words.firsts[short_texts])
    shingle_ends = np.append(window_starts + width, words.firsts[short_texts + 1])

    data = words.data.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    spans = zip(
        memoryview(words.starts[shingle_starts]),
        memoryview(words.starts[shingle_ends] - 1),
        strict=True,
    )
    hashes = np.fromiter(
        (hash_fn(data[start:stop], HASH_SEED) for start, stop in spans),
        "<u8",
        len(shingle_starts),
    )

    # Building a histogram per byte takes an eighth of the work of counting each bit separately.
    text_indices = words.owners[shingle_starts]
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(np.float64)
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )
