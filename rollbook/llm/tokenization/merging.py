"""Vectorized BPE merges for a batch of words, applied in rounds over one flat array of symbols.

In each round, every word merges all occurrences of its lowest-ranked pair. Ranks are looked up by binary search
over the sorted keys of the merge table, and only pairs adjacent to a merge are looked up again.

On its own, this would take one round per rank for a word longer than any token. However, a pair can only lose
a symbol to a merge that starts within one maximum token length of it, so it only needs the lowest rank within
that distance. This lets a long word merge at many positions per round and keeps the work linear in its length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from rollbook.llm.tokenization.sequences import TokenSequences

_NO_MERGE_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class MergeTable:
    """Lookup table of BPE merge rules.

    ``ranks[i]`` is the rank of the pair ``keys[i]``, and ``products[rank]`` is the id of the merged token.
    ``reach`` is the maximum token length in symbols.
    """

    keys: np.ndarray
    ranks: np.ndarray
    products: np.ndarray
    reach: int

    @classmethod
    def of(cls, merges: np.ndarray, reach: int) -> MergeTable:
        """Build a table from (left id, right id, merged id) rows ordered by rank."""
        left, right, merged_ids = merges.T
        ranks = np.arange(len(merges), dtype=np.int32)
        producer_ranks = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(producer_ranks, merged_ids, ranks)
        if (np.maximum(producer_ranks[left], producer_ranks[right]) >= ranks).any():
            raise ValueError(
                "expected every merge to come after all that make its parts"
            )
        keys = pack_pair_keys(left, right)
        order = np.argsort(keys)
        # Append a sentinel key larger than all others so lookups need no bounds check.
        sentinel = np.iinfo(np.int64).max
        return cls(
            np.append(keys[order], sentinel),
            np.append(ranks[order], np.int32(_NO_MERGE_RANK)),
            merged_ids,
            reach,
        )

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = pack_pair_keys(left, right)
        indices = np.searchsorted(self.keys, pair_keys)
        return np.where(
            self.keys[indices] == pair_keys, self.ranks[indices], _NO_MERGE_RANK
        )

    def merge(self, words: TokenSequences) -> TokenSequences:
        """Apply all merges to words given as sequences of byte token ids. Words must be non-empty."""
        symbols, positions = words.ids.astype(np.int32), np.arange(
            len(words.ids), dtype=np.int32
        )
        is_last = np.zeros(len(symbols), bool)
        is_last[words.bounds[1:] - 1] = True
        # ranks[i] is the rank of the pair starting at position i.
        ranks = np.where(
            is_last, _NO_MERGE_RANK, self.rank_of(symbols, np.roll(symbols, -1))
        )
        output_ids = np.full(len(symbols), -1, np.int32)

        while len(symbols):
            min_ranks, is_active = self._lowest_nearby(ranks, is_last)
            output_ids[positions[~is_active]] = symbols[~is_active]
            selected = _select_non_overlapping_pairs(
                (ranks == min_ranks) & (ranks != _NO_MERGE_RANK), ranks
            )
            symbols[selected], is_last[selected] = (
                self.products[ranks[selected]],
                is_last[selected + 1],
            )
            ranks[selected], is_active[selected + 1] = -1, False

            remaining = np.flatnonzero(is_active)
            symbols, positions, is_last, ranks = (
                array.take(remaining) for array in (symbols, positions, is_last, ranks)
            )
            merged = np.flatnonzero(ranks < 0)
            ranks[merged] = _NO_MERGE_RANK
            adjacent = np.append(merged - 1, merged)
            adjacent = adjacent[~is_last[adjacent]]
            ranks[adjacent] = self.rank_of(symbols[adjacent], symbols[adjacent + 1])

        token_starts = np.flatnonzero(output_ids >= 0)
        return TokenSequences(
            output_ids[token_starts], np.searchsorted(token_starts, words.bounds)
        )

    def _lowest_nearby(
        self, ranks: np.ndarray, is_last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's local minimum rank and whether its word still has a mergeable pair.

        The minimum covers at least ``reach`` symbols on either side, clipped to the word.
        """
        is_first = np.roll(is_last, 1)
        is_block_start = is_first.copy()
        is_block_start[:: self.reach] = True
        block_starts = np.flatnonzero(is_block_start)
        block_min = np.minimum.reduceat(ranks, block_starts)
        is_first_block = is_first[block_starts]
        prev_min = np.where(is_first_block, _NO_MERGE_RANK, np.roll(block_min, 1))
        next_min = np.roll(np.where(is_first_block, _NO_MERGE_RANK, block_min), -1)

        first_blocks = np.flatnonzero(is_first_block)
        has_pair = np.minimum.reduceat(block_min, first_blocks) != _NO_MERGE_RANK
        return (
            np.repeat(
                np.minimum(block_min, np.minimum(prev_min, next_min)),
                np.diff(block_starts, append=len(ranks)),
            ),
            np.repeat(has_pair, np.diff(block_starts[first_blocks], append=len(ranks))),
        )


def pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair of ids into a 64-bit integer, with the left id in the upper 32 bits."""
    return left.astype(np.int64) << 32 | right


def _select_non_overlapping_pairs(
    is_candidate: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the positions of the candidate pairs to merge, taking every other pair from the start of a run like ``aaaa``."""
    positions = np.flatnonzero(is_candidate)
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    # Defer runs that extend left of the candidates: their start, and so which pairs to merge, is not final yet.
    is_start_final = ranks[run_starts - 1] != ranks[run_starts]
    return positions[is_start_final & ((positions - run_starts) & 1 == 0)]
