"""Encode full texts as token ids using a byte-level BPE vocabulary in the ``tokenizers`` format.

``tokenizers`` is the reference implementation. ``tiktoken`` produces the same ids about four times as fast, so it
is used by default. Texts it handles poorly, those with special tokens or very long runs, fall back to ``tokenizers``.
"""

from __future__ import annotations

import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")

# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matches very long runs of non-space bytes, or of bytes that could all be whitespace.
_LONG_RUN_PATTERN = r"[^ ]{1000}|[\x09-\x0D\x20\x80-\xC2\xE1-\xE3]{1000}"


def read_tokenizer_json(path: str | None = None) -> str:
    """Read and validate a ``tokenizers`` file, by default ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.

    The returned JSON is shipped with the job, so executors do not need a copy of the file.
    """
    tokenizer_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not config["normalizer"]
    )
    if not is_byte_level or pre_tokenizer["add_prefix_space"]:
        raise ValueError(
            "expected a byte-level BPE tokenizer that leaves the text as it is"
        )
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids != sorted(merged_ids):
        raise ValueError(
            "expected a vocabulary that is numbered in the order of its merges"
        )
    return tokenizer_json


class TokenEncoder:
    """Per-task text encoder that does not add special tokens."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        special_tokens = [token["content"] for token in config["added_tokens"]]
        char_to_byte = _build_byte_level_alphabet()
        ranks = {
            token.translate(char_to_byte).encode("latin-1"): token_id
            for token, token_id in config["model"]["vocab"].items()
            if token not in special_tokens
        }
        self._definition = tokenizer_json
        self._fast = tiktoken.Encoding(
            "corpus", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._awkward = "|".join([_LONG_RUN_PATTERN, *map(re.escape, special_tokens)])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. Nulls are treated as empty strings."""
        texts = texts.fill_null("")
        fallback_mask = pc.match_substring_regex(
            texts.cast(pa.binary()), self._awkward
        ).to_pylist()
        return [
            (
                np.array(
                    self._general.encode(text, add_special_tokens=False).ids,
                    TOKEN_ID_DTYPE,
                )
                if needs_fallback
                else self._fast.encode_to_numpy(text, disallowed_special=())
            )
            for text, needs_fallback in zip(
                texts.to_pylist(), fallback_mask, strict=True
            )
        ]

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _build_byte_level_alphabet() -> dict[int, int]:
    """Map placeholder code points, from U+0100 onward, to non-visible bytes. Visible Latin-1 bytes need no mapping."""
    non_visible_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(non_visible_bytes, 0x100))
