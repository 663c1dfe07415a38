from __future__ import annotations

import json
import random
import string
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, unhex
from tokenizers import Tokenizer

from rollbook.llm.queries import token_round_trips
from rollbook.llm.tokenization.bpe import (
    decode_ids,
    encode_texts,
    load_codec,
    round_trip,
)
from rollbook.llm.tokenization.merging import MergeTable
from rollbook.llm.tokenization.sequences import TokenSequences
from rollbook.llm.tokens import read_tokenizer_json
from rollbook.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_edge_case_texts,
    documents,
    are_extra_columns_preserved,
    generate_prose,
    sha256,
    read_parquet_rows,
    add_conflicting_columns,
)
from tests.support import collect_dicts, collect_sorted_tuples


@pytest.fixture(scope="module")
def codec():
    return load_codec()


@pytest.fixture
def library():
    return Tokenizer.from_str(read_tokenizer_json())


def encode_with_library(
    tokenizer: Tokenizer, texts: list[str | None]
) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def encode_with_codec(codec, texts: list[str | None]) -> list[list[int]]:
    return codec.encode(pa.array(texts, pa.string())).lists().to_pylist()


def apply_merges_sequentially(
    word: list[int], merges: list[tuple[int, int, int]]
) -> list[int]:
    ranks = {
        (left, right): (rank, merged_id)
        for rank, (left, right, merged_id) in enumerate(merges)
    }
    while candidates := [
        (ranks[pair], pos)
        for pos in range(len(word))
        if (pair := tuple(word[pos : pos + 2])) in ranks
    ]:
        (_, merged_id), pos = min(candidates)
        word = [*word[:pos], merged_id, *word[pos + 2 :]]
    return word


def test_token_round_trips_query_matches_library(spark, tables, library):
    docs = read_parquet_rows(tables)
    expected = [
        (
            doc["doc_id"],
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(library.decode(ids, False)),
        )
        for doc, ids in zip(
            docs,
            encode_with_library(library, [doc["text"] for doc in docs]),
            strict=True,
        )
    ]
    assert collect_sorted_tuples(token_round_trips(spark, tables)) == sorted(expected)


@pytest.mark.parametrize("match_special_tokens", [True, False])
def test_contractions_whitespace_and_special_tokens_match_library(
    library, match_special_tokens
):
    library.encode_special_tokens = not match_special_tokens
    texts = generate_edge_case_texts(20_000)
    assert encode_with_codec(
        load_codec(match_special_tokens=match_special_tokens), texts
    ) == encode_with_library(library, texts)


@pytest.mark.parametrize("window_bytes", [1, 47, 200])
def test_token_ids_are_independent_of_window_boundaries(codec, library, window_bytes):
    edge_cases = generate_edge_case_texts(400)
    texts = [
        None,
        *edge_cases,
        "",
        "".join(edge_cases),
        "a" * 900 + " \n" * 200 + "<|endoftext|>" * 30,
        "漢字。" * 99,
        None,
    ]
    assert encode_with_codec(
        replace(codec, window_bytes=window_bytes), texts
    ) == encode_with_library(library, texts)


def test_long_text_peak_memory_is_under_twice_output_size(codec):
    texts = pa.array([generate_prose(4, 2000) * 150])
    tracemalloc.start()
    try:
        encoded = replace(codec, window_bytes=2**15).encode(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * encoded.ids.nbytes


def test_character_classes_match_library_across_unicode_planes(codec, library):
    code_points = [
        *range(0x3400),
        *range(0xA000, 0xAC00),
        *range(0xF900, 0x20000, 3),
        *range(0x20000, 0x110000, 499),
    ]
    texts = [
        f"{character}'s a{character} 1{character}'t"
        for character in map(chr, code_points)
    ]
    assert encode_with_codec(codec, texts) == encode_with_library(library, texts)


def test_very_long_words_match_library(codec, library):
    rng = random.Random(0)
    alphabets = [
        string.ascii_lowercase,
        string.digits,
        "ab",
        "aaaaaaaab",
        "-----=",
        "\n\n\n ",
        "漢字",
        "ÃÂ",
    ]
    texts = ["".join(rng.choices(alphabet, k=20_000)) for alphabet in alphabets]
    texts += [
        prefix + pattern * 3001 + suffix
        for pattern in (*"a-0", "ÃÂ")
        for prefix in ("", "h", "1")
        for suffix in ("", "n")
    ]
    assert encode_with_codec(codec, texts) == encode_with_library(library, texts)


@pytest.mark.parametrize("seed", range(20))
def test_batched_merges_match_sequential_merges_for_random_merge_tables(seed):
    rng = random.Random(seed)
    lengths = [1, 1, 1]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(range(len(lengths)), k=2)
        if lengths[left] + lengths[right] <= 5 and all(
            merge[:2] != (left, right) for merge in merges
        ):
            merges.append((left, right, len(lengths)))
            lengths.append(lengths[left] + lengths[right])
    words = [
        rng.choices(range(3), [rng.choice([1, 20]), 1, 1], k=rng.randint(1, 70))
        for _ in range(40)
    ]
    merged = MergeTable.of(np.array(merges), max(lengths)).merge(
        TokenSequences.of(pa.array(words))
    )
    assert merged.lists().to_pylist() == [
        apply_merges_sequentially(word, merges) for word in words
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark, codec, library):
    texts = [*EDGE_CASE_TEXTS, "a<|endoftext|>b", generate_prose(2, 30_000) * 15]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[4])]
    docs_df = add_conflicting_columns(documents(spark, rows), "ids", "decoded", "both")
    expected = dict(zip(texts, encode_with_library(library, texts), strict=True))
    for actual in (
        collect_dicts(round_trip(docs_df, codec)),
        collect_dicts(decode_ids(encode_texts(docs_df, codec), codec)),
    ):
        assert len(actual) == len(rows) and are_extra_columns_preserved(actual)
        assert all(
            (row["ids"], row["decoded"]) == (expected[row["text"]], row["text"] or "")
            for row in actual
        )


def test_handles_invalid_utf8_and_invalid_token_ids(spark, codec, library):
    # Synthetic input that is deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert round_trip(invalid_df, codec).select("decoded").first().decoded == "a�b"

    rng = random.Random(1)
    id_lists = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(12)]
        for _ in range(300)
    ]
    ids_df = create_local_df(
        spark,
        enumerate([*id_lists, None, [], [None, -4, 64]]),
        "number int, ids array<int>",
    )
    decoded = [
        text for _, text in collect_sorted_tuples(decode_ids(ids_df, codec).drop("ids"))
    ]
    assert decoded == [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "",
        "a",
    ]


def test_empty_input_returns_empty_output(spark, codec):
    assert collect_dicts(round_trip(documents(spark, []), codec)) == []
    assert encode_with_codec(codec, [None, ""]) == [[], []]


def test_rejects_unsupported_tokenizer_configs(tmp_path):
    config = json.loads(read_tokenizer_json())
    models = [
        config["model"] | {"merges": config["model"]["merges"][::-1]},
        config["model"] | {"dropout": 0.1},
    ]
    for override in (
        {"normalizer": {"type": "NFC"}},
        *({"model": model} for model in models),
    ):
        (tmp_path / "tokenizer.json").write_text(json.dumps(config | override))
        with pytest.raises(ValueError):
            load_codec(str(tmp_path / "tokenizer.json"))
