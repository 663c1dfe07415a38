"""Pre-tokenization for byte-level BPE: split texts into the words within which merges are applied.

A word is an English contraction suffix, a run of whitespace, or a run of letters, numbers or other visible
characters with an optional leading space. All word boundaries in a batch are found by vectorized comparison of
adjacent characters, so no Python code runs per word.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

# Suffixes that form a separate word with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)
_SURROGATES = slice(0xD800, 0xE000)
_FIRST_PLANE_WITHOUT_SCRIPTS = 4

# Apart from special tokens, detecting a word boundary needs at most four characters of lookahead.
_LOOKAHEAD_BYTES = 16


@cache
def build_char_class_table() -> np.ndarray:
    """Return the character class of every code point according to ``tokenizers``, as Python's Unicode data is older."""
    code_points = np.delete(
        np.arange(_FIRST_PLANE_WITHOUT_SCRIPTS << 16, dtype="<u4"), _SURROGATES
    )
    characters = code_points.tobytes().decode("utf-32-le")
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, negated_pattern in {
        _LETTER: r"\P{L}+",
        _NUMBER: r"\P{N}+",
        _WHITE: r"\S+",
    }.items():
        class_members = Replace(Regex(negated_pattern), "").normalize_str(characters)
        char_classes[np.frombuffer(class_members.encode("utf-32-le"), "<u4")] = (
            char_class
        )
    return char_classes


@dataclass(frozen=True)
class PreTokenizer:
    """Splits texts into words.

    ``kinds`` is the table from ``build_char_class_table``. Each token in ``specials`` is always a separate word.
    """

    kinds: np.ndarray
    specials: Sequence[bytes] = ()

    def windows(
        self, data: np.ndarray, bounds: np.ndarray, max_bytes: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield word-aligned windows of the texts as (bytes, ``bounds`` clipped to the window, word starts).

        A window exceeds ``max_bytes`` only if a single word is about that long. Words near the end of a window may
        depend on the bytes that follow, so they are deferred to the next one. At least one window is always yielded.
        """
        margin = _LOOKAHEAD_BYTES + max(map(len, self.specials), default=0)
        start, window_size = 0, max_bytes
        while (stop := start + window_size) < len(data):
            while data[stop] & 0xC0 == 0x80:
                stop -= 1
            starts = self.word_starts(
                data[start:stop], bounds.clip(start, stop) - start
            )
            confirmed_starts = starts[: np.searchsorted(starts, stop - start - margin)]
            if len(confirmed_starts) < 2:
                window_size *= 2
                continue
            window_end = start + int(confirmed_starts[-1])
            yield data[start:window_end], bounds.clip(
                start, window_end
            ) - start, confirmed_starts[:-1]
            start, window_size = window_end, max_bytes
        remainder = data[start:], bounds.clip(start) - start
        yield *remainder, self.word_starts(*remainder)

    def word_starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of every word in the valid UTF-8 texts delimited by ``bounds``."""
        raw_bytes = data.tobytes()
        spans = self._special_spans(raw_bytes, bounds)
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        code_points = np.frombuffer(raw_bytes.decode().encode("utf-32-le"), "<u4")

        # Text and special token edges are hard boundaries: each side is split independently of the other.
        is_hard_boundary = np.zeros(len(code_points) + 1, bool)
        is_hard_boundary[np.searchsorted(char_offsets, np.append(bounds, spans))] = True
        is_word_start = _find_run_starts(
            code_points, self.kinds.take(code_points), is_hard_boundary
        )
        _split_contractions(code_points, is_hard_boundary, is_word_start)
        for start, stop in np.searchsorted(char_offsets, spans).tolist():
            is_word_start[start + 1 : stop] = False
        return char_offsets[is_word_start[:-1]]

    def _special_spans(self, raw_bytes: bytes, bounds: np.ndarray) -> np.ndarray:
        """Return the (start, end) byte offsets of special tokens, using leftmost-longest matching."""
        spans = []
        if present_tokens := [token for token in self.specials if token in raw_bytes]:
            pattern = re.compile(
                b"|".join(map(re.escape, sorted(present_tokens, key=len, reverse=True)))
            )
            for start, stop in zip(
                bounds[:-1].tolist(), bounds[1:].tolist(), strict=True
            ):
                spans += [
                    match.span() for match in pattern.finditer(raw_bytes, start, stop)
                ]
        return np.array(spans, np.int64).reshape(-1, 2)


def _find_run_starts(
    code_points: np.ndarray, char_classes: np.ndarray, is_hard_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of word starts, ignoring contractions, with one extra entry after the last character."""
    is_word_start = np.zeros_like(is_hard_boundary)
    is_word_start[1:-1] = (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    # Split off the last character of a whitespace run. If it is a plain space, it becomes part of the next word.
    is_whitespace = char_classes == _WHITE
    is_word_start[:-2] |= (
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
    )
    return is_word_start | is_hard_boundary


def _split_contractions(
    code_points: np.ndarray, is_hard_boundary: np.ndarray, is_word_start: np.ndarray
) -> None:
    apostrophes = np.flatnonzero(is_word_start[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, char in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(char)]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
