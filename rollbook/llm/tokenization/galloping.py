"""Vectorized galloping search for intersecting sorted token end offsets across a batch of texts."""

from __future__ import annotations

import numpy as np

_NEEDLES_PER_LANE = 64


def galloping_search(needles: np.ndarray, haystack: np.ndarray) -> np.ndarray:
    """Return each needle's rank: the index of the first value in ``haystack`` greater than or equal to it.

    Both arrays must be sorted ascending, and no needle may exceed the last haystack value. Each search starts at
    the previous result, doubles its stride until it overshoots and then bisects, so its cost is logarithmic in
    the distance. For vectorization, the needles are split into lanes that are searched in lockstep.
    """
    ranks = np.empty(len(needles), np.int64)
    cursors = np.zeros(len(needles[::_NEEDLES_PER_LANE]), np.int64)
    for step in range(min(_NEEDLES_PER_LANE, len(needles))):
        targets = np.ascontiguousarray(needles[step::_NEEDLES_PER_LANE])
        low, high = _find_search_bounds(targets, haystack, cursors[: len(targets)])
        ranks[step::_NEEDLES_PER_LANE] = cursors = _bisect(targets, haystack, low, high)
    return ranks


def rank_token_ends(
    ends: np.ndarray,
    counts: np.ndarray,
    other_ends: np.ndarray,
    other_counts: np.ndarray,
) -> np.ndarray:
    """For each token, return the index of the other tokenizer's token that contains its last byte.

    Both tokenizers cover the same concatenated texts, with ``counts`` and ``other_counts`` tokens per text.
    For each text, the shorter list of end offsets supplies the needles. When that is the other tokenizer's
    list, the resulting ranks are inverted with a cumulative count.
    """

    def get_token_indices(text_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.flatnonzero(np.repeat(text_mask, counts)), np.flatnonzero(
            np.repeat(text_mask, other_counts)
        )

    ranks = np.empty(len(ends), np.int64)
    indices, other_indices = get_token_indices(counts <= other_counts)
    ranks[indices] = other_indices[
        galloping_search(ends[indices], other_ends[other_indices])
    ]

    indices, other_indices = get_token_indices(counts > other_counts)
    needles = other_ends[other_indices]
    haystack = ends[indices]
    lower_bounds = galloping_search(needles, haystack)
    upper_bounds = lower_bounds + (haystack[lower_bounds] == needles)
    ranks[indices] = other_indices[
        np.cumsum(np.bincount(upper_bounds, minlength=len(indices)))[: len(indices)]
    ]
    return ranks


def _find_search_bounds(
    targets: np.ndarray, haystack: np.ndarray, cursors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return inclusive lower and upper bounds on each target's rank."""
    low = cursors.copy()
    high = cursors.copy()
    stride = 1
    active = np.flatnonzero(haystack[high] < targets)
    while len(active):
        prev_high = high[active]
        probes = np.minimum(prev_high + stride, len(haystack) - 1)
        low[active], high[active] = prev_high + 1, probes
        active = active[haystack[probes] < targets[active]]
        stride = 2 * stride
    return low, high


def _bisect(
    targets: np.ndarray, haystack: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    active = np.flatnonzero(low < high)
    while len(active):
        mid = (low[active] + high[active]) >> 1
        is_below = haystack[mid] < targets[active]
        low[active[is_below]], high[active[~is_below]] = (
            mid[is_below] + 1,
            mid[~is_below],
        )
        active = active[low[active] < high[active]]
    return low
