"""Batch tokenization into flat arrays, so that tasks avoid a per-word Python loop."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = ord(" ")
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


@dataclass(frozen=True)
class WordBuffer:
    """The words of a batch of texts, stored in one contiguous buffer.

    ``data`` holds the UTF-8 bytes of all words in order, each followed by one space. ``starts[w]`` is
    the byte offset of word ``w``, and ``firsts[t]`` is the index of the first word of text ``t``.
    Both arrays have a trailing end offset.
    """

    data: np.ndarray
    starts: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> WordBuffer:
        """Split texts on ASCII whitespace. Null texts have no words, and ``lower`` only affects A to Z."""
        text_bytes, text_offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
        )
        normalized = text_bytes.tobytes().translate(
            _WHITESPACE_TO_SPACE.lower() if lower else _WHITESPACE_TO_SPACE
        )
        text_bytes = np.frombuffer(normalized, np.uint8)
        in_word = text_bytes != _SPACE
        prev_in_word = np.roll(in_word, 1)
        data = text_bytes[in_word | prev_in_word]
        starts = np.append(0, np.flatnonzero(data == _SPACE) + 1)
        return cls(
            data,
            starts,
            np.searchsorted(np.flatnonzero(prev_in_word & ~in_word), text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_segment_ids(self.firsts)

    def strings(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.starts.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pc.ascii_rtrim(
            pa.Array.from_buffers(pa.string(), len(self.starts) - 1, buffers), " "
        )

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every n-gram of ``width`` words that does not cross a text boundary."""
        return np.flatnonzero(
            np.arange(self.firsts[-1]) + width
            <= np.repeat(self.firsts[1:], self.counts)
        )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets, including the end offset, of a string or binary array without nulls."""
    values = values.cast(pa.binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, values.offset * 4
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of ``values``, sliced at consecutive ``offsets``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return integer codes and the distinct values they index. Hashing makes this faster than ``np.unique``."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def to_bytes_list(values: pa.Array) -> list[bytes]:
    """Convert a string array to a list of Python bytes. Several times faster than ``to_pylist``."""
    return values.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
