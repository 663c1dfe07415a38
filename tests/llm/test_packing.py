from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollbook.llm.packing import (
    assemble_sequences,
    split_documents,
    pack_pieces,
    shortest_pack_first,
)
from rollbook.llm.queries import packed_pieces
from rollbook.llm.tokens import TokenEncoder, read_tokenizer_json
from rollbook.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_parquet_rows,
    add_conflicting_columns,
)
from tests.support import collect_dicts

EDGE_CASE_FRAGMENTS = [" ", "\n", "\xa0", "\x1c", "\x85", "'s", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def token_ids():
    tokenizer = Tokenizer.from_str(read_tokenizer_json())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module")
def encoder() -> TokenEncoder:
    return TokenEncoder(read_tokenizer_json())


@settings(derandomize=True, deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)))
def test_token_ids_match_reference_tokenizer(encoder, token_ids, fragments):
    assert [*encoder.encode(pa.array(["".join(fragments)]))[0], 0] == token_ids(
        "".join(fragments)
    )


def test_encodes_very_long_character_runs(encoder, token_ids):
    texts = ["ab" * 100_000, " \xa0" * 100_000 + "x"]
    assert [[*ids, 0] for ids in encoder.encode(pa.array(texts))] == [
        token_ids(text) for text in texts
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_json(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_assigns_each_length_to_shortest_pack():
    patterns = shortest_pack_first({7: 2, 6: 1, 3: 2, 2: 8}, 10)
    assert patterns == {(7, 3): 1, (6, 3): 1, (7, 2): 1, (2, 2, 2, 2, 2): 1, (2, 2): 1}


@settings(derandomize=True, deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**12)))
def test_patterns_preserve_length_histogram(histogram):
    patterns = shortest_pack_first(histogram, 32)
    packed_counts = Counter()
    for pattern, count in patterns.items():
        assert sum(pattern) <= 32
        packed_counts += {
            length: occurrences * count
            for length, occurrences in Counter(pattern).items()
        }
    assert packed_counts == histogram and len(patterns) <= 3 * len(histogram)


def test_packed_pieces_query_covers_all_tokens_with_high_utilization(
    spark, tables, token_ids
):
    remaining_ids = {
        doc["doc_id"]: token_ids(doc["text"]) for doc in read_parquet_rows(tables)
    }
    pieces = collect_dicts(packed_pieces(spark, tables))
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        ids = remaining_ids[piece["doc_id"]]
        assert piece["start"] + len(ids) == piece["doc_tokens"]
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(ids[: piece["length"]], "<u4").tobytes()
        )
        del ids[: piece["length"]]
    assert not any(remaining_ids.values())
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 1024
    )
    assert sequence_lengths.total() > 0.97 * 1024 * len(sequence_lengths)


def test_edge_case_and_duplicate_rows_round_trip_through_sequences(
    spark, token_ids, as_if_huge
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(20, "again and again")] * 40,
    ]
    pieces_df = split_documents(
        add_conflicting_columns(documents(spark, rows), "ids"), capacity=48
    )
    packed_df = pack_pieces(
        add_conflicting_columns(pieces_df, "rank", "offset"), capacity=48
    )
    pieces_by_doc_id = defaultdict(list)
    for sequence in collect_dicts(assemble_sequences(packed_df, capacity=48, pad_id=7)):
        ids, num_tokens = (
            np.frombuffer(sequence["ids"], "<u4").tolist(),
            sequence["tokens"],
        )
        assert ids[num_tokens:] == (
            [] if num_tokens.bit_count() == 1 else [7] * (48 - num_tokens)
        )
        for piece in sequence["pieces"]:
            pieces_by_doc_id[piece["doc_id"]].append(
                (piece["start"], ids[piece["offset"] :][: piece["length"]])
            )
    reassembled = {
        doc_id: [token_id for _, ids in sorted(pieces) for token_id in ids]
        for doc_id, pieces in pieces_by_doc_id.items()
    }
    assert reassembled == {
        doc_id: token_ids(text) * count
        for (doc_id, text), count in Counter(rows).items()
    }


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        collect_dicts(
            assemble_sequences(pack_pieces(split_documents(documents(spark, []))))
        )
        == []
    )
    with pytest.raises(ValueError, match="from 1 to 2"):
        pack_pieces(
            split_documents(documents(spark, [(1, "three short words")])), capacity=2
        )


def pack_sequentially(lengths: list[int], capacity: int) -> list[list[int]]:
    """Assign pieces, longest first, to the shortest pack. Once a length no longer fits there, fill new packs in order."""
    packs: list[list[int]] = []
    for length, count in sorted(Counter(lengths).items(), reverse=True):
        new_packs: list[list[int]] = []
        for _ in range(count):
            shortest = min(
                packs, key=lambda pack: (sum(pack), pack), default=[capacity]
            )
            if (
                target := next(
                    (
                        pack
                        for pack in (shortest, *new_packs)
                        if sum(pack) + length <= capacity
                    ),
                    None,
                )
            ) is None:
                new_packs.append(target := [])
            target.append(length)
        packs += new_packs
    return packs


def test_pack_pieces_matches_sequential_reference(spark):
    lengths = [*random.Random(0).sample(range(1, 500), 150), *[512] * 5, *[1024] * 3]
    pieces_df = create_local_df(
        spark, enumerate(lengths), "doc_id long, length long"
    ).selectExpr("*", "0 AS start")
    sequences = defaultdict(list)
    for piece in sorted(
        collect_dicts(pack_pieces(pieces_df)), key=lambda piece: piece["offset"]
    ):
        assert piece["offset"] == sum(sequences[piece["sequence_id"]])
        sequences[piece["sequence_id"]].append(piece["length"])
    assert sorted(sequences.values()) == sorted(pack_sequentially(lengths, 1024))
