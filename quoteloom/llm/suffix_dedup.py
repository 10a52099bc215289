"""Remove long duplicate byte strings by comparing adjacent entries in suffix arrays built blockwise."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from quoteloom.llm import arrays
from quoteloom.llm.arrays import Texts
from quoteloom.llm.pieces import BYTES, SHARD_BYTES, RepeatSearch
from quoteloom.llm.repeats import remove_repeats
from quoteloom.llm.suffix_array import SuffixSorter


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs elsewhere in the corpus.

    All occurrences are removed, including the first. Matches may overlap, never cross document boundaries,
    and are detected on the original input. Spark partitions the suffixes into shards (see
    :mod:`quoteloom.llm.repeats`), and each shard sorts them bucket by bucket using a difference cover.

    Returns, per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans``
    (zero-based ``start`` and ``length``) and the ``kept`` bytes. ``kept`` is binary because a span may end
    inside a UTF-8 character.

    Null text is treated as empty. Rows with a null id keep all their bytes and are excluded from matching.
    Rows with the same id count as one document, so duplicate rows do not match each other. Other columns
    are ignored. Text length is unlimited, and empty input produces an empty result.
    """
    search = RepeatSearch(
        BYTES, min_bytes, partial(_has_duplicate, min_bytes), shard_bytes
    )
    return remove_repeats(docs, search).withColumnRenamed("n_units", "n_bytes")


def _has_duplicate(window: int, pieces: Texts, copied: np.ndarray) -> np.ndarray:
    """Return a mask of windows that belong to a duplicated piece or match an adjacent suffix array entry."""
    suffixes = arrays.window_starts(pieces.offsets, window)
    is_duplicate = np.repeat(copied, np.diff(pieces.offsets))
    previous_suffix = suffixes[:0]
    for bucket in SuffixSorter(pieces.data).sorted_buckets(suffixes):
        sorted_suffixes = np.concatenate([previous_suffix, bucket])
        for positions in _equal_windows(
            pieces.data, sorted_suffixes[:-1], sorted_suffixes[1:], window
        ):
            is_duplicate[positions] = True
        previous_suffix = sorted_suffixes[-1:]
    return is_duplicate[suffixes]


def _equal_windows(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position pairs whose next ``window`` bytes are equal.

    The last byte is compared first because it rules out most mismatches.
    """
    last_byte_matches = text[left + window - 1] == text[right + window - 1]
    left = left[last_byte_matches]
    right = right[last_byte_matches]
    windows = np.lib.stride_tricks.sliding_window_view(text, window)
    is_equal = (windows[left] == windows[right]).all(axis=1)
    return left[is_equal], right[is_equal]
