"""Deduplicate word sequences using backward search in a per-shard FM-index, keeping the first occurrence."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quoteloom.llm import arrays
from quoteloom.llm.arrays import Texts
from quoteloom.llm.fm_index import FMIndex
from quoteloom.llm.pieces import SHARD_BYTES, WORDS, RepeatSearch
from quoteloom.llm.repeats import remove_repeats


def remove_repeated_words(
    docs: DataFrame, min_words: int = 20, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by position, and the first one is kept. Duplicates are
    detected on the original input. Spark partitions the text into shards (see
    :mod:`quoteloom.llm.repeats`), and each shard matches its text against its own FM-index.

    Returns, per input row: ``doc_id``, ``n_words``, ``n_removed``, the maximal removed ``spans``
    (zero-based ``start`` and ``length``, in words) and ``kept_text``, the remaining words joined by spaces.

    Null text is treated as empty. Rows with a null id keep all their words and are excluded from matching.
    Rows with the same id count as one document, so duplicate rows do not match each other. Other columns
    are ignored. Text length is unlimited, and empty input produces an empty result.
    """
    search = RepeatSearch(
        WORDS, min_words, partial(_has_earlier_match, min_words), shard_bytes
    )
    return remove_repeats(docs, search).select(
        "doc_id",
        col("n_units").alias("n_words"),
        "n_removed",
        "spans",
        col("kept").cast("string").alias("kept_text"),
    )


def _has_earlier_match(window: int, pieces: Texts, _copied: np.ndarray) -> np.ndarray:
    """Return a mask of windows that fully match elsewhere, excluding the first occurrence per FM-index interval."""
    words = pieces.words()
    symbols, _ = words.numbered()
    ends = arrays.window_starts(words.offsets, window) + window
    # The query text is itself indexed, so require two occurrences to exclude self-matches.
    match_lengths, rows = FMIndex(symbols, words.offsets).matching_statistics(
        symbols, ends, window, occurrences=2
    )
    is_duplicate = match_lengths == window
    matches = np.flatnonzero(is_duplicate)
    _, first_indices = np.unique(rows[matches], return_index=True)
    is_duplicate[matches[first_indices]] = False
    return is_duplicate
