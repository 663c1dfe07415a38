from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pytest
import xxhash

from rollbook.llm.components import EDGES_SCHEMA, connected_components
from rollbook.llm.queries import simhash_components
from rollbook.llm.simhash import (
    build_block_masks,
    cluster_fingerprints,
    drop_near_duplicates,
    near_duplicates,
)
from rollbook.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    are_extra_columns_preserved,
    generate_prose,
    read_parquet_rows,
    add_conflicting_columns,
    split_words,
)
from tests.support import collect_dicts, collect_sorted_tuples


def reference_fingerprint(text: str | None) -> int:
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    components = {}
    for start in sorted(fingerprints):
        frontier = [] if start in components else [start]
        while frontier:
            components |= dict.fromkeys(frontier, start)
            unvisited = fingerprints.keys() - components.keys()
            frontier_hashes = {fingerprints[node] for node in frontier}
            frontier = [
                node
                for node in unvisited
                if any(
                    (fingerprints[node] ^ other).bit_count() <= max_distance
                    for other in frontier_hashes
                )
            ]
    return components


def random_bit_mask(rng: random.Random, num_bits: int, among: int = 64) -> int:
    return sum(1 << bit for bit in rng.sample(range(among), num_bits))


def test_stored_documents_match_brute_force(spark, tables):
    fingerprints = {
        doc["doc_id"]: reference_fingerprint(doc["text"])
        for doc in read_parquet_rows(tables)
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_components(fingerprints).items()
    ]
    assert collect_sorted_tuples(simhash_components(spark, tables)) == sorted(expected)


def test_edge_case_texts_match_brute_force(spark):
    fingerprints = dict(enumerate(map(reference_fingerprint, EDGE_CASE_TEXTS)))
    actual = collect_sorted_tuples(
        near_duplicates(documents(spark, enumerate(EDGE_CASE_TEXTS)))
    )
    assert {
        doc_id: fingerprint % 2**64 for doc_id, fingerprint, _ in actual
    } == fingerprints
    assert {
        doc_id: component_id for doc_id, _, component_id in actual
    } == reference_components(fingerprints)


@pytest.mark.parametrize("fingerprints", [1, 10**8, 10**10, 10**14])
def test_fingerprints_within_hamming_distance_match_on_a_block_mask(fingerprints):
    rng = random.Random(0)
    masks = build_block_masks(4, fingerprints)
    differences = [random_bit_mask(rng, 4) for _ in range(2000)]
    assert all(
        any(not difference & mask for mask in masks) for difference in differences
    )


def test_clustering_preserves_edges_in_split_hot_buckets_and_long_chains(
    spark, as_if_huge
):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    fingerprints = [rng.getrandbits(64) for _ in range(100)]
    for step in range(150):
        fingerprints.append(
            fingerprints[-1] ^ random_bit_mask(rng, 5 if step % 50 == 0 else 4)
        )
    fingerprints += [centre ^ random_bit_mask(rng, 6, among=24) for _ in range(300)] + [
        fingerprints[0]
    ] * 300
    rng.shuffle(fingerprints)
    rows = enumerate(np.array(fingerprints, np.uint64).view(np.int64).tolist())
    clusters = cluster_fingerprints(
        create_local_df(spark, rows, "doc_id bigint, fingerprint bigint"), part_size=64
    )
    assert dict(
        collect_sorted_tuples(clusters.drop("fingerprint"))
    ) == reference_components(dict(enumerate(fingerprints)))


def test_connected_components_merge_across_partitions(spark):
    path = random.Random(2).sample(range(60), 60)
    edges = [sorted(pair, reverse=True) for pair in pairwise(path)] + [
        (leaf, 100) for leaf in range(101, 160)
    ]
    components = connected_components(
        create_local_df(spark, edges * 2, EDGES_SCHEMA), links_per_task=40
    )
    assert collect_sorted_tuples(components) == [(node, 0) for node in range(1, 60)] + [
        (leaf, 100) for leaf in range(101, 160)
    ]


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = generate_prose(3, 3000)
    rows = [(5, text), (4, text + " more"), (6, text.upper()), (1, None), (2, "")]
    rows += [(7, "a"), (7, "a"), (8, "c"), (8, "b")]
    docs = add_conflicting_columns(
        documents(spark, [*rows, (None, text)]), "fingerprint", "component_id", "leads"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and are_extra_columns_preserved(
        collect_dicts(deduplicated)
    )
    assert collect_sorted_tuples(deduplicated.select("doc_id", "text")) == [
        (None, text),
        (1, None),
        (4, text + " more"),
        (7, "a"),
        (8, "b"),
    ]


def test_drop_near_duplicates_handles_empty_input(spark):
    assert collect_dicts(drop_near_duplicates(documents(spark, []))) == []
