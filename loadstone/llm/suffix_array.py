"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

For any two positions, some shift below `COVER_PERIOD` maps both to residues in `DIFFERENCE_COVER`.
The suffixes at those residues (the sample) are ranked first. Two suffixes that share their first
`COVER_PERIOD` bytes can then be compared by their sample ranks at that shift, regardless of the
length of their common prefix. This allows the suffix array to be built one bucket at a time, with
working memory for only the sample and one bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from loadstone.llm.batches import run_start_mask

COVER_PERIOD = 32
# Every residue modulo COVER_PERIOD is the difference of two of these.
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

_WORD_BYTES = 8
_SAMPLES_PER_SPLITTER = 32


def sliding_word_view(text: np.ndarray, byte_order: str) -> np.ndarray:
    """Return a zero-copy view of the eight bytes starting at each position as one integer."""
    return np.ndarray(
        len(text) - _WORD_BYTES + 1, f"{byte_order}u8", text, strides=(1,)
    )


class SuffixSorter:
    """Sorts the suffixes of a text given as a byte array."""

    def __init__(self, text: np.ndarray) -> None:
        # Suffixes that reach the zero padding can tie; the shorter suffix then sorts first.
        self._words = sliding_word_view(
            np.pad(text, (0, 3 * COVER_PERIOD + _WORD_BYTES)), ">"
        )
        self._slots = np.zeros(COVER_PERIOD, np.int64)
        self._slots[list(DIFFERENCE_COVER)] = range(len(DIFFERENCE_COVER))
        self._anchors = np.zeros(COVER_PERIOD, np.int64)
        for residue in DIFFERENCE_COVER:
            self._anchors[(np.array(DIFFERENCE_COVER) - residue) % COVER_PERIOD] = (
                residue
            )
        self._ranks = self._rank_sample(periods=len(text) // COVER_PERIOD + 2)

    def buckets(self, positions: np.ndarray, bucket_size: int) -> Iterator[np.ndarray]:
        """Yield the suffix array of `positions` in consecutive buckets of about `bucket_size`."""
        num_buckets = -(-len(positions) // bucket_size)
        bucket_ids = np.zeros(len(positions), np.min_scalar_type(num_buckets))
        if num_buckets > 1:
            sampled = np.random.default_rng(0).choice(
                positions, num_buckets * _SAMPLES_PER_SPLITTER
            )
            sampled = self.sort(np.unique(sampled))
            splitters = sampled[np.arange(1, num_buckets) * len(sampled) // num_buckets]
            for i in range(0, len(positions), bucket_size):
                bucket_ids[i : i + bucket_size] = self._search(
                    splitters, positions[i : i + bucket_size]
                )
        for bucket_id in range(num_buckets):
            if len(bucket_positions := positions[bucket_ids == bucket_id]):
                yield self.sort(bucket_positions)

    def sort(self, positions: np.ndarray) -> np.ndarray:
        """Sort distinct positions by their first `COVER_PERIOD` bytes, then by sample rank.

        The shift depends on the pair, so ties are broken by a quicksort vectorized over all groups.
        """
        order = self._sort_by_prefix(positions)
        rng = np.random.default_rng(0)
        while len(order.tied):
            group_starts = np.flatnonzero(order.begins_group[order.tied])
            group_sizes = np.diff(group_starts, append=len(order.tied))
            suffixes = order.items[order.tied]
            pivots = np.repeat(
                suffixes[group_starts + rng.integers(group_sizes)], group_sizes
            )
            order.refine(self._compare_by_rank(suffixes, pivots).astype(np.int8))
        return order.items

    def share_prefix(
        self, left: np.ndarray, right: np.ndarray, length: int
    ) -> np.ndarray:
        """Return a mask of the suffix pairs whose first `length` bytes match.

        Every suffix must be at least `length` bytes long.
        """
        matching = np.arange(len(left))
        for depth in range(0, length, _WORD_BYTES):
            diff_bits = (
                self._words[left[matching] + depth]
                ^ self._words[right[matching] + depth]
            )
            matching = matching[
                diff_bits >> 8 * max(0, depth + _WORD_BYTES - length) == 0
            ]
        match_mask = np.zeros(len(left), bool)
        match_mask[matching] = True
        return match_mask

    def _rank_sample(self, periods: int) -> np.ndarray:
        """Rank the sample by prefix doubling. Steps of whole periods stay within the sample."""
        order = self._sort_by_prefix(
            (np.arange(periods)[:, None] * COVER_PERIOD + DIFFERENCE_COVER).ravel()
        )
        order.items = self._sample_index(order.items)
        size = len(order.items)
        step = len(DIFFERENCE_COVER)
        ranks = np.empty(size, np.int32)
        indices = np.arange(size)
        while len(indices):
            ranks[order.items[indices]] = np.maximum.accumulate(
                indices * order.begins_group[indices]
            )
            indices = order.tied
            shifted = order.items[indices] + step
            order.refine(np.where(shifted < size, ranks[shifted % size], -shifted))
            step *= 2
        return ranks

    def _sort_by_prefix(self, positions: np.ndarray) -> _PartialOrder:
        order = _PartialOrder(positions.astype(np.int64))
        for depth in range(0, COVER_PERIOD, _WORD_BYTES):
            order.refine(self._words[order.items[order.tied] + depth].astype(np.uint64))
        return order

    def _sample_index(self, positions: np.ndarray) -> np.ndarray:
        return (
            positions // COVER_PERIOD * len(DIFFERENCE_COVER)
            + self._slots[positions % COVER_PERIOD]
        )

    def _compare_by_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return sign(left rank - right rank) for suffixes sharing a `COVER_PERIOD`-byte prefix."""
        shift = (self._anchors[(right - left) % COVER_PERIOD] - left) % COVER_PERIOD
        left = self._sample_index(left + shift)
        right = self._sample_index(right + shift)
        return np.sign(self._ranks[left] - self._ranks[right])

    def _precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        precedes = self._compare_by_rank(left, right) < 0
        for depth in reversed(range(0, COVER_PERIOD, _WORD_BYTES)):
            left_words = self._words[left + depth]
            right_words = self._words[right + depth]
            precedes = np.where(
                left_words == right_words, precedes, left_words < right_words
            )
        return precedes

    def _search(self, splitters: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the splitters that precede each suffix, using binary search.

        Comparing the first word is almost always sufficient.
        """
        splitter_words = self._words[splitters]
        words = self._words[positions].astype(np.uint64)
        low = np.searchsorted(splitter_words, words)
        high = np.searchsorted(splitter_words, words, "right")
        while len(unresolved := np.flatnonzero(low < high)):
            middle = (low[unresolved] + high[unresolved]) // 2
            is_after = self._precedes(splitters[middle], positions[unresolved])
            low[unresolved[is_after]] = middle[is_after] + 1
            high[unresolved[~is_after]] = middle[~is_after]
        return low


class _PartialOrder:
    """Items sorted and grouped by the keys applied so far. `tied` holds the unresolved indices."""

    def __init__(self, items: np.ndarray) -> None:
        self.items = items
        self.tied = np.arange(len(items))
        self.begins_group = np.zeros(len(items) + 1, bool)
        self.begins_group[[0, -1]] = True

    def refine(self, keys: np.ndarray) -> None:
        """Sort each group by an additional key. `keys` has one value per tied index."""
        tied = self.tied
        key_order = np.argsort(keys)
        group_ids = np.cumsum(self.begins_group[tied])
        # Sorting packed (group, index) integers is several times faster than a stable sort by group.
        permutation = key_order[
            np.sort(group_ids[key_order] << 32 | np.arange(len(tied))) & (2**32 - 1)
        ]
        self.items[tied] = self.items[tied[permutation]]
        self.begins_group[tied] |= run_start_mask(keys[permutation])
        self.tied = tied[~(self.begins_group[tied] & self.begins_group[tied + 1])]
