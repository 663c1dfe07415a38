"""SentencePiece BPE encoder with the same encoding interface as ``bpe.ByteCodec``, for use in token alignment."""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from rollbook.llm.tokenization.sequences import TokenSequences, encode_by_word
from rollbook.llm.words import to_bytes_list, get_bytes_and_offsets

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_SPACE_BYTE = ord(" ")


@dataclass(frozen=True)
class PieceEncoder:
    """SentencePiece encoder.

    ``spellings`` maps each token id to its bytes: the piece with spaces restored, or the raw byte for a
    byte-fallback token.
    """

    processor: SentencePieceProcessor
    spellings: pa.Array

    def encode(self, texts: pa.Array) -> TokenSequences:
        """Encode texts that already start with the prefix space the model would add.

        No piece contains a space after a non-space character, so texts can be split before each run of spaces.
        """
        data, bounds = get_bytes_and_offsets(texts)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = (data[1:] == _SPACE_BYTE) & (data[:-1] != _SPACE_BYTE)
        # Don't split off a single trailing space: it would be mistaken for the model's prefix space.
        is_word_start[bounds[1:] - 1] = False
        is_word_start[bounds] = True
        return encode_by_word(
            data, bounds, np.flatnonzero(is_word_start[:-1]), self._encode_words
        )

    def _encode_words(self, words: pa.Array) -> TokenSequences:
        encoded = self.processor.encode(
            to_bytes_list(pc.binary_replace_slice(words, 0, 1, b"")), num_threads=1
        )
        bounds = np.append(
            0, np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)))
        )
        return TokenSequences(
            np.fromiter(chain.from_iterable(encoded), np.int32, bounds[-1]), bounds
        )


def load_piece_encoder(path: str | None = None) -> PieceEncoder:
    """Load an encoder from a SentencePiece model file, by default ``DEFAULT_MODEL_FILE`` in ``$TOKENIZER_DIR``."""
    model_proto = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    ).read_bytes()
    processor = SentencePieceProcessor(model_proto=model_proto)

    def get_token_bytes(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if processor.is_byte(token_id)
            else piece.replace(_SPACE_MARK, " ").encode()
        )

    token_bytes = [get_token_bytes(token_id) for token_id in range(len(processor))]
    adds_prefix_space = (
        b"".join(token_bytes[token_id] for token_id in processor.encode("a")) == b" a"
    )
    if not adds_prefix_space or any(
        re.search(b"[^ ] ", piece) for piece in token_bytes
    ):
        raise ValueError(
            "expected a model that puts a space before a text, and whose pieces stay within words"
        )
    return PieceEncoder(processor, pa.array(token_bytes, pa.binary()))
