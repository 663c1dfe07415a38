"""Byte-level BPE encoding and decoding for DataFrames, producing the same ids as the ``tokenizers`` library.

No shuffle is needed, and the vocabulary is shipped with the job. Each task processes about 2 MB of text at a
time. Longer texts are encoded in word-aligned windows, so only the text and its ids are held in memory in full.
A single multi-megabyte word still needs arrays many times its size.
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from rollbook.llm.batches import struct_array, apply_text_udf
from rollbook.llm.rows import unnest_columns, nest_columns
from rollbook.llm.tokenization.merging import MergeTable
from rollbook.llm.tokenization.sequences import TokenSequences, encode_by_word
from rollbook.llm.tokenization.splitting import PreTokenizer, build_char_class_table
from rollbook.llm.words import to_bytes_list, get_bytes_and_offsets

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
CHUNK_BYTES = 2 * 2**20

# Tokenizer options that affect the token ids and are not supported here.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


@dataclass(frozen=True)
class ByteCodec:
    """Byte-level BPE encoder and decoder.

    ``byte_ids`` maps each byte to its token id, and ``spellings`` maps each token id to its bytes.
    ``window_bytes`` limits the size of intermediate arrays and does not affect the ids.
    """

    splitter: PreTokenizer
    byte_ids: np.ndarray
    merges: MergeTable
    special_ids: Mapping[bytes, int]
    spellings: pa.Array
    window_bytes: int = 5 * CHUNK_BYTES // 4

    def encode(self, texts: pa.Array) -> TokenSequences:
        """Encode valid UTF-8 texts as token ids. Nulls are treated as empty strings."""
        windows = self.splitter.windows(
            *get_bytes_and_offsets(texts.fill_null("")), self.window_bytes
        )
        chunks = [encode_by_word(*window, self._encode_words) for window in windows]
        return TokenSequences(
            np.concatenate([chunk.ids for chunk in chunks]),
            sum(chunk.bounds for chunk in chunks),
        )

    def decode(self, sequences: TokenSequences) -> pa.Array:
        """Decode token ids to texts, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        is_known = (sequences.ids >= 0) & (sequences.ids < len(self.spellings))
        if not is_known.all():
            sequences = TokenSequences(
                sequences.ids[is_known],
                np.searchsorted(np.flatnonzero(is_known), sequences.bounds),
            )
        text_bytes, _ = sequences.spell(self.spellings)
        try:
            return text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in to_bytes_list(text_bytes)],
                pa.string(),
            )

    def _encode_words(self, words: pa.Array) -> TokenSequences:
        data, bounds = get_bytes_and_offsets(words)
        symbols = self.byte_ids[data]
        keep_mask = np.ones(len(data), bool)
        for special_token, token_id in self.special_ids.items():
            if (word_index := words.index(special_token).as_py()) >= 0:
                (
                    symbols[bounds[word_index]],
                    keep_mask[bounds[word_index] + 1 : bounds[word_index + 1]],
                ) = (token_id, False)
        return self.merges.merge(
            TokenSequences(
                symbols[keep_mask],
                bounds - np.searchsorted(np.flatnonzero(~keep_mask), bounds),
            )
        )


def load_codec(path: str | None = None, match_special_tokens: bool = True) -> ByteCodec:
    """Load a codec from a ``tokenizers`` file, by default ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``.

    If ``match_special_tokens`` is False, special token strings are encoded as ordinary text. The file's
    truncation and padding settings are ignored. Raises ``ValueError`` unless the file is plain byte-level BPE.
    """
    config = json.loads(
        Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        ).read_bytes()
    )
    _validate_byte_level_config(config)
    vocabulary = config["model"]["vocab"]
    added_tokens = config["added_tokens"]
    alphabet = _build_byte_alphabet()
    char_to_byte = str.maketrans(alphabet, bytes(range(256)).decode("latin-1"))
    id_to_bytes = {
        token_id: token.translate(char_to_byte).encode("latin-1", "replace")
        for token, token_id in vocabulary.items()
    }
    id_to_bytes |= {token["id"]: token["content"].encode() for token in added_tokens}
    special_ids = {
        id_to_bytes[token["id"]]: token["id"]
        for token in added_tokens
        if match_special_tokens or not token["special"]
    }

    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    )
    merges = [
        (vocabulary[left], vocabulary[right], vocabulary[left + right])
        for left, right in pairs
    ]
    return ByteCodec(
        PreTokenizer(build_char_class_table(), tuple(special_ids)),
        np.array([vocabulary[char] for char in alphabet], np.int32),
        MergeTable.of(
            np.array(merges, np.int32).reshape(-1, 3), reach=max(map(len, vocabulary))
        ),
        special_ids,
        pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.binary(),
        ),
    )


def encode_texts(docs: DataFrame, codec: ByteCodec) -> DataFrame:
    """Encode each full ``text`` into an ``ids`` column, without prepending or appending special tokens.

    A null or empty text gives an empty array, and invalid UTF-8 is replaced with U+FFFD. Rows are encoded
    independently, and none are added or dropped. An existing ``ids`` column is replaced; all others pass through.
    """
    ids_col = apply_text_udf(
        lambda texts: codec.encode(texts).lists(), "array<int>", size=CHUNK_BYTES
    )
    return unnest_columns(
        nest_columns(docs, text=make_valid_utf8("text")).select(
            "row", ids_col.alias("ids")
        ),
        "ids",
    )


def decode_ids(df: DataFrame, codec: ByteCodec) -> DataFrame:
    """Decode each ``ids`` array, including special tokens, into a ``decoded`` column.

    A null or empty array gives an empty string. Null and unknown ids are skipped, and incomplete UTF-8
    sequences become U+FFFD. An existing ``decoded`` column is replaced; no rows are added or dropped.
    """
    decoded_col = apply_text_udf(
        lambda ids: codec.decode(TokenSequences.of(ids)), "string", of="ids"
    )
    return unnest_columns(
        nest_columns(df, "ids").select("row", decoded_col.alias("decoded")), "decoded"
    )


def round_trip(docs: DataFrame, codec: ByteCodec) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` in one Python pass, for checking that a vocabulary is lossless."""

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        encoded = codec.encode(texts)
        return struct_array(ids=encoded.lists(), decoded=codec.decode(encoded))

    result_col = apply_text_udf(
        encode_and_decode, "ids array<int>, decoded string", size=CHUNK_BYTES
    )
    result_df = nest_columns(docs, text=make_valid_utf8("text")).select(
        "row", result_col.alias("both")
    )
    return unnest_columns(result_df.select("row", "both.*"), "ids", "decoded")


def _validate_byte_level_config(config: Mapping) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and "merges" in model
    )
    if not is_byte_level or pre_tokenizer["add_prefix_space"] or config["normalizer"]:
        raise ValueError(
            "expected a byte-level BPE tokenizer that leaves the text as it is"
        )
    unsupported = [option for option in _MODEL_OPTIONS if model.get(option)]
    unsupported += [
        option
        for token in config["added_tokens"]
        for option in _ADDED_TOKEN_OPTIONS
        if token.get(option)
    ]
    if unsupported:
        raise ValueError(f"the tokenizer option {unsupported[0]} is not supported")


def _build_byte_alphabet() -> str:
    """Return the characters for bytes 0-255: visible Latin-1 maps to itself, the rest to U+0100 onward in order."""
    placeholders = map(chr, range(0x100, 0x200))
    return "".join(
        chr(byte) if byte > ord(" ") and chr(byte).isprintable() else next(placeholders)
        for byte in range(256)
    )
