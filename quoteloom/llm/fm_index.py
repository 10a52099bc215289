"""A compressed FM-index of a single shard, with search vectorised over query positions.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). The index stores
only a wavelet tree of the Burrows-Wheeler transform (BWT), not the text or suffix array. The tree is
shaped by a Shannon code, so its size is within one bit per symbol of the entropy.
"""

from dataclasses import dataclass

import numpy as np

from quoteloom.llm import arrays
from quoteloom.llm.suffix_array import suffix_ranks

# Number of searches per vectorised batch.
_LANES = 2**14


class _BitVector:
    """A packed bit vector that stores the cumulative popcount before each 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little"
        ).view("<u8")
        self._ones_before = arrays.lengths_to_offsets(
            np.bitwise_count(self._words)
        ).astype(np.int32)
        self.nbytes = self._words.nbytes + self._ones_before.nbytes

    def rank(self, bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each bit value before the corresponding position."""
        word_idx = positions >> 6
        prefix_bits = self._words[word_idx] << (64 - (positions & 63)).view(np.uint64)
        num_ones = self._ones_before[word_idx] + np.bitwise_count(prefix_bits)
        return np.where(bits, num_ones, positions - num_ones)


@dataclass(frozen=True)
class _Level:
    """The concatenated nodes at one tree depth. The ``skipped`` preceding positions belong to shallower leaves."""

    bits: _BitVector
    skipped: int
    first_child: int
    child_shifts: np.ndarray


class WaveletTree:
    """A wavelet tree over a sequence whose symbols are numbered in descending order of frequency."""

    def __init__(self, symbols: np.ndarray):
        counts = np.bincount(symbols)
        offsets = arrays.lengths_to_offsets(counts)
        self._lengths = np.ceil(np.log2(len(symbols) / counts)).astype(np.uint8)
        self._depth = int(self._lengths[-1])
        # Canonical codes padded to equal length. Codes increase with the symbol, so leaves are in symbol order.
        codes = arrays.lengths_to_offsets(
            1 << (self._depth - self._lengths.astype(np.int64))
        )[:-1]
        self._codes = codes.astype(np.int32)
        self._levels = []
        sequence = self._codes[symbols]
        for level in range(self._depth):
            start = int(np.searchsorted(self._lengths, level, "right"))
            sequence = sequence[len(sequence) - (len(symbols) - offsets[start]) :]
            children = sequence >> (self._depth - level - 1)
            self._levels.append(
                self._level(
                    children,
                    codes[start:] >> (self._depth - level - 1),
                    offsets[start:-1],
                )
            )
            sequence = sequence[np.argsort(children, kind="stable")]

    @staticmethod
    def _level(
        children: np.ndarray, symbol_to_child: np.ndarray, offsets: np.ndarray
    ) -> _Level:
        bits = _BitVector(children & 1 == 1)
        skipped = int(offsets[0])
        nodes = np.arange(symbol_to_child[0], symbol_to_child[-1] + 1)
        starts, parent_starts = (
            offsets[np.searchsorted(symbol_to_child, code)]
            for code in (nodes, nodes & ~1)
        )
        shifts = starts - bits.rank(nodes & 1 == 1, parent_starts - skipped)
        return _Level(bits, skipped, int(nodes[0]), shifts.astype(np.int32))

    @property
    def nbytes(self) -> int:
        level_bytes = sum(
            level.bits.nbytes + level.child_shifts.nbytes for level in self._levels
        )
        return level_bytes + self._codes.nbytes + self._lengths.nbytes

    def sorted_positions(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the LF mapping (count of smaller symbols plus rank) for each symbol's column of ``positions``."""
        order = np.argsort(self._lengths[symbols], kind="stable")
        codes = self._codes[symbols[order]]
        cursors = positions.take(order, axis=1)
        finished_counts = np.searchsorted(
            self._lengths[symbols[order]], np.arange(self._depth), "right"
        )
        for depth, (level, num_finished) in enumerate(
            zip(self._levels, finished_counts, strict=True), start=1
        ):
            children = codes[num_finished:] >> (self._depth - depth)
            ranks = level.bits.rank(
                children & 1 == 1, cursors[:, num_finished:] - level.skipped
            )
            cursors[:, num_finished:] = (
                ranks + level.child_shifts[children - level.first_child]
            )
        result = np.empty_like(cursors)
        result[:, order] = cursors
        return result


class FMIndex:
    """An FM-index of texts encoded as non-negative integers. Matches never cross text boundaries."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        separator = int(symbols.max(initial=0)) + 1
        text = np.append(np.insert(symbols, offsets[1:-1], separator), separator + 1)
        counts = np.bincount(text)
        frequency_ranks = np.argsort(np.argsort(-counts, kind="stable")).astype(
            np.int32
        )
        text = frequency_ranks[text]
        bwt = np.empty_like(text)
        bwt[suffix_ranks(text)] = np.roll(text, 1)
        self._tree = WaveletTree(bwt)
        self._size = len(text)
        # The last entry is a sentinel for symbols above the indexed range.
        self._renumbered = np.append(
            np.where(counts > 0, frequency_ranks, -1)[:separator], np.int32(-1)
        )

    @property
    def nbytes(self) -> int:
        return self._tree.nbytes + self._renumbered.nbytes

    def matching_statistics(
        self, query: np.ndarray, ends: np.ndarray, max_length: int, occurrences: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each end, find the longest suffix of ``query[:end]`` with at least ``occurrences`` matches.

        Returns each match's length, capped at ``max_length``, and the first row of its suffix array
        interval. Two matches of the same length are equal if and only if they have the same row.
        """
        query = np.append(self._renumbered.take(query, mode="clip"), -1)
        lengths = np.zeros(len(ends), np.int64)
        rows = np.zeros(len(ends), np.int64)
        for active in np.split(np.arange(len(ends)), range(_LANES, len(ends), _LANES)):
            intervals = np.repeat([[0], [self._size]], len(active), axis=1)
            for length in range(1, max_length + 1):
                symbols = query[ends[active] - length]
                intervals = self._tree.sorted_positions(symbols, intervals)
                is_match = (intervals[1] - intervals[0] >= occurrences) & (symbols >= 0)
                active = active[is_match]
                intervals = intervals.compress(is_match, axis=1)
                if not len(active):
                    break
                lengths[active], rows[active] = length, intervals[0]
        return lengths, rows
