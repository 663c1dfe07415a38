"""Flat array storage for the token ids of a batch of texts, with decoding to bytes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.words import to_binary_array, get_bytes_and_offsets


@dataclass(frozen=True)
class TokenSequences:
    """Ragged array of token ids, where the ids of text ``t`` are ``ids[bounds[t] : bounds[t + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, id_lists: pa.Array) -> TokenSequences:
        """Build from an Arrow list array. Null lists are treated as empty, and null ids become -1."""
        counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return cls(
            id_lists.flatten().fill_null(-1).to_numpy(),
            np.append(0, np.cumsum(counts, dtype=np.int64)),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.ids)

    def spell(self, token_bytes: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Look up ids in ``token_bytes`` and return each text's bytes and each token's end offset within the batch."""
        data, offsets = get_bytes_and_offsets(token_bytes.take(self.ids))
        return to_binary_array(data, offsets[self.bounds]), offsets[1:]


def encode_by_word(
    data: np.ndarray,
    bounds: np.ndarray,
    word_starts: np.ndarray,
    encode_words: Callable[[pa.Array], TokenSequences],
) -> TokenSequences:
    """Encode the texts delimited by ``bounds`` with a tokenizer whose tokens never cross word boundaries.

    Words are deduplicated before encoding, which avoids most of the work on natural-language text.
    """
    words = to_binary_array(data, np.append(word_starts, len(data))).dictionary_encode()
    word_tokens = TokenSequences.of(
        encode_words(words.dictionary).lists().take(words.indices)
    )
    return TokenSequences(
        word_tokens.ids, word_tokens.bounds[np.searchsorted(word_starts, bounds)]
    )
