"""Blockwise suffix sorting of a single shard's text using a difference-cover sample.

See Kärkkäinen, "Fast BWT in Small Space by Blockwise Suffix Sorting" (2007). Ranks are stored only for a
sample of the suffixes. Any two suffixes reach sampled positions after a common shift of fewer than
``PERIOD`` bytes, so comparing ``PERIOD`` bytes and two ranks orders them regardless of common prefix length.
"""

from collections.abc import Iterator

import numpy as np

from quoteloom.llm import arrays

PERIOD = 64

# A minimum difference cover modulo 64: every residue is the difference of two of these values.
COVER = (1, 2, 3, 6, 15, 17, 35, 43, 60)

BUCKET_SUFFIXES = 2**14


def suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """Rank every suffix of an integer sequence, applying prefix doubling only to suffixes that are still tied."""
    size = len(symbols)
    ranks = np.zeros(size + 1, np.int64)
    tied = np.arange(size)
    slots = np.arange(1, size + 1)
    keys = symbols
    prefix_length = 1
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        is_group_start = arrays.changes(keys[order])
        ranks[tied] = np.maximum.accumulate(np.where(is_group_start, slots, 0))
        unresolved = _tie_mask(is_group_start)
        tied, slots = tied[unresolved], slots[unresolved]
        keys = ranks[tied] * (size + 1) + ranks[np.minimum(tied + prefix_length, size)]
        prefix_length *= 2
    return ranks[:size] - 1


class SuffixSorter:
    """Sorts any set of suffixes of ``text``, one bucket at a time."""

    def __init__(self, text: np.ndarray):
        padded = np.append(text, np.zeros(2 * PERIOD, np.uint8))
        self._prefixes = np.ndarray(
            len(text) + PERIOD, f"S{PERIOD}", padded, strides=(1,)
        )
        self._ranks, self._class_starts = self._rank_sample(len(text))
        # Map each distance between two suffixes to a residue at which both are sampled.
        self._meeting = np.zeros(PERIOD, np.int64)
        for residue in COVER:
            self._meeting[(np.array(COVER) - residue) % PERIOD] = residue

    def sorted_buckets(
        self, suffixes: np.ndarray, bucket_size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``suffixes`` in consecutive buckets of about ``bucket_size`` entries."""
        oversampling = 16
        sample_size = min(len(suffixes) // bucket_size * oversampling, len(suffixes))
        sample = np.random.default_rng(0).choice(suffixes, sample_size, replace=False)
        splitters = self._sort(sample)[oversampling::oversampling]
        chunks = np.split(suffixes, range(bucket_size, len(suffixes), bucket_size))
        bucket_ids = np.concatenate(
            [self._bucket_of(chunk, splitters) for chunk in chunks]
        )
        partitioned = suffixes[np.argsort(bucket_ids, kind="stable")]
        for bucket in np.split(partitioned, np.cumsum(np.bincount(bucket_ids))[:-1]):
            yield self._sort(bucket)

    def _rank_sample(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Rank the sampled suffixes using the reduced string of their prefix ranks, grouped by residue class."""
        classes = [np.arange(residue, size + PERIOD, PERIOD) for residue in COVER]
        positions = np.concatenate(classes)
        order, is_group_start = self._order_by_prefix(positions)
        prefix_ranks = np.empty_like(positions)
        prefix_ranks[order] = np.cumsum(is_group_start)
        class_starts = np.zeros(PERIOD, np.int64)
        class_starts[list(COVER)] = arrays.lengths_to_offsets(
            [len(members) for members in classes]
        )[:-1]
        # Each class ends past the text with a unique sentinel, so the shorter of two tied suffixes sorts first.
        return (
            suffix_ranks(np.where(positions < size, prefix_ranks, size - positions)),
            class_starts,
        )

    def _order_by_prefix(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort order by the first ``PERIOD`` bytes and a mask marking where each new prefix starts."""
        prefixes = self._prefixes[suffixes]
        order = np.argsort(prefixes)
        return order, arrays.changes(prefixes[order])

    def _follows(self, suffixes: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return whether each suffix sorts after its counterpart, assuming their first ``PERIOD`` bytes are equal."""
        shift = (self._meeting[(others - suffixes) % PERIOD] - suffixes) % PERIOD
        return self._sample_rank(suffixes + shift) > self._sample_rank(others + shift)

    def _sample_rank(self, positions: np.ndarray) -> np.ndarray:
        return self._ranks[self._class_starts[positions % PERIOD] + positions // PERIOD]

    def _bucket_of(self, suffixes: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        """Return each suffix's bucket index, the number of splitters that sort before it."""
        bounds = self._prefixes[splitters]
        prefixes = self._prefixes[suffixes]
        low = np.searchsorted(bounds, prefixes)
        tied = np.flatnonzero(low < len(bounds))
        tied = tied[bounds[low[tied]] == prefixes[tied]]
        high = np.searchsorted(bounds, prefixes[tied], "right")
        while len(tied):
            middle = (low[tied] + high) // 2
            is_greater = self._follows(suffixes[tied], splitters[middle])
            low[tied], high = np.where(is_greater, middle + 1, low[tied]), np.where(
                is_greater, high, middle
            )
            unresolved = low[tied] < high
            tied, high = tied[unresolved], high[unresolved]
        return low.astype(np.min_scalar_type(len(splitters)))

    def _sort(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort by prefix, then break all ties with a vectorized quicksort on the sample ranks."""
        order, is_group_start = self._order_by_prefix(suffixes)
        suffixes, slots = suffixes[order], np.arange(len(suffixes))
        while (unresolved := _tie_mask(is_group_start)).any():
            slots = slots[unresolved]
            is_group_start = is_group_start[unresolved]
            tied = suffixes[slots]
            group_ids = np.cumsum(is_group_start) - 1
            bounds = np.append(np.flatnonzero(is_group_start), len(is_group_start))
            pivots = tied[(bounds[:-1] + bounds[1:]) // 2][group_ids]
            partition_keys = (
                3 * group_ids + (tied == pivots) + 2 * self._follows(tied, pivots)
            )
            order = np.argsort(partition_keys, kind="stable")
            suffixes[slots], is_group_start = tied[order], arrays.changes(
                partition_keys[order]
            )
        return suffixes


def _tie_mask(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose group has more than one member."""
    return ~(is_group_start & np.roll(is_group_start, -1))
