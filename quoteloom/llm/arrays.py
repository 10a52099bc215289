"""Vectorized operations on text batches stored as flat NumPy arrays, avoiding Python loops over bytes or words.

Ragged data is stored as a flat array with ``offsets``: segment ``i`` spans ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quoteloom.llm.expressions import WHITESPACE

NOT_WHITESPACE = bytes(chr(byte) not in WHITESPACE for byte in range(256))

# The odd multiplier used in Fibonacci hashing: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as concatenated UTF-8 bytes."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def translate(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-byte lookup table."""
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def words(self, alphabet: bytes = NOT_WHITESPACE) -> "Words":
        """Split the texts into words, defined as runs of bytes whose entry in ``alphabet`` is 1."""
        in_word = self.translate(alphabet).view(bool)
        same_word = np.zeros(len(in_word) + 1, bool)
        same_word[1:-1] = in_word[:-1] & in_word[1:]
        same_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~same_word[:-1])
        ends = np.flatnonzero(in_word & ~same_word[1:]) + 1
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """The byte ranges of all words in a batch. ``offsets`` groups the words by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the batch vocabulary as bytes."""
        bounds = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        words_and_gaps = binary_array(self.data, bounds)
        return dictionary_encode(
            words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            unused_bits = (64 - 8 * np.minimum(lengths, 8)).view(np.uint64)
            return mix_bits(
                (uint64_view[starts] << unused_bits)
                + lengths.view(np.uint64) * np.uint64(GOLDEN_RATIO_64)
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_word_idx] - 1) >> 3
        word_idx = np.repeat(long_word_idx, extra_chunks)
        chunk_offsets = 8 * ranges(np.ones_like(extra_chunks), extra_chunks)
        hashes[long_word_idx] += segment_sums(
            hash_chunks(
                self.starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
            ),
            lengths_to_offsets(extra_chunks),
        )
        return mix_bits(hashes)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap consecutive slices of ``data`` in a zero-copy Arrow array."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def dictionary_encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each value's dictionary index and the distinct values in order of first appearance."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every input bit affects the high bits."""
    return (values ^ (values >> np.uint64(32))) * np.uint64(GOLDEN_RATIO_64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start of every sliding window of size ``width`` that fits within a single segment."""
    return ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or zero for an empty segment."""
    non_empty = offsets[1:] > offsets[:-1]
    sums = np.zeros(
        (len(non_empty), *values.shape[1:]),
        np.int64 if values.dtype == bool else values.dtype,
    )
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def coverage_mask(
    starts: np.ndarray, lengths: np.ndarray | int, size: int
) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any of the ranges."""
    deltas = (
        np.bincount(starts, minlength=size)[:size]
        - np.bincount(starts + lengths, minlength=size)[:size]
    )
    return np.cumsum(deltas) > 0


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2] - edges[::2]


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    return _reduce_windows(
        values, width, lambda left, right, _: np.minimum(left, right)
    )


def sliding_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a polynomial hash of each sliding window of ``width`` 64-bit values."""
    return mix_bits(
        _reduce_windows(
            values,
            width,
            lambda left, right, step: left
            * np.uint64(pow(GOLDEN_RATIO_64, step, 2**64))
            + right,
        )
    )


def _reduce_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce sliding windows by repeatedly doubling their width. The two halves may overlap in the last step."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], step)
        current_width += step
    return values
