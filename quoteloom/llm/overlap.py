"""Find candidate text windows that contain enough of an item's distinct words, with no false negatives.

An inverted index stores each item's rarer words. Its most common words are assumed to match everywhere,
which avoids most of the work and can only overestimate the overlap.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quoteloom.llm import arrays
from quoteloom.llm.latent import STRIDE

# Fixed-point scale of an item's total weight. Word weights are rounded up, so sums are exact and never underestimate.
_WEIGHT_SCALE = 2**30

_HIT_BATCH_SIZE = 2**19


class OverlapIndex:
    """Inverted index for finding windows that contain at least ``min_overlap`` of an item's word weight.

    Items are given as a ragged array of ``words`` with positive ``weights``. Windows are anchored every
    ``STRIDE`` words. A window for item ``i`` spans ``before[i]`` words before its anchor and ``after[i]``
    words after it. Only items selected by ``item_mask`` are indexed.
    """

    def __init__(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        weights: np.ndarray,
        item_mask: np.ndarray,
        before: np.ndarray,
        after: np.ndarray,
        min_overlap: float,
    ):
        self._before, self._after = before, after
        item_ids = arrays.parent_indices(offsets)
        order = np.lexsort((words, weights, item_ids))
        order = order[
            (arrays.changes(item_ids[order]) | arrays.changes(words[order]))
            & item_mask[item_ids[order]]
        ]
        item_ids = item_ids[order]
        words = words[order]
        weights = weights[order]
        scaled_weights = np.ceil(
            weights / np.bincount(item_ids, weights)[item_ids] * _WEIGHT_SCALE
        ).astype(np.int64)

        cumulative_weights = arrays.lengths_to_offsets(scaled_weights)
        threshold = int(min_overlap * _WEIGHT_SCALE) - 1
        is_common = (
            cumulative_weights[1:]
            - cumulative_weights[np.searchsorted(item_ids, item_ids)]
            < threshold / 2
        )
        self._needed = np.maximum(
            threshold
            - np.bincount(
                item_ids[is_common], scaled_weights[is_common], len(item_mask)
            ),
            1,
        )
        self._items = item_ids[~is_common]
        self._units = scaled_weights[~is_common]
        self._numbers, self._vocabulary = arrays.dictionary_encode(
            pa.array(words[~is_common])
        )

    def stretches(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the text index, item index and anchor position of every window that may meet the overlap threshold."""
        word_ids = (
            pc.index_in(pa.array(words), self._vocabulary).fill_null(-1).to_numpy()
        )
        matched_indices = np.flatnonzero(word_ids >= 0)
        matched_indices = matched_indices[
            np.argsort(word_ids[matched_indices], kind="stable")
        ]
        hit_offsets = arrays.lengths_to_offsets(
            np.bincount(word_ids[matched_indices], minlength=len(self._vocabulary))
        )
        text_ids = arrays.parent_indices(offsets)[matched_indices]
        text_count = len(offsets) - 1
        positions = matched_indices - offsets[text_ids]
        hit_counts = np.diff(hit_offsets)[self._numbers]

        # Process items in batches to bound both the number of hits and the number of (item, text) pairs.
        batch_ids = (
            np.cumsum(np.bincount(self._items, hit_counts) + text_count)
            // _HIT_BATCH_SIZE
        )
        for batch_postings in np.split(
            np.arange(len(hit_counts)),
            np.flatnonzero(arrays.changes(batch_ids[self._items])),
        )[1:]:
            postings = np.repeat(batch_postings, hit_counts[batch_postings])
            hits = arrays.ranges(
                hit_offsets[self._numbers[batch_postings]], hit_counts[batch_postings]
            )
            item_ids = self._items[postings]
            pair_ids = (
                item_ids - self._items[batch_postings[0]]
            ) * text_count + text_ids[hits]
            meets_threshold = (
                np.bincount(pair_ids, self._units[postings])[pair_ids]
                >= self._needed[item_ids]
            )
            yield from self._sweep(
                postings[meets_threshold],
                text_ids[hits[meets_threshold]],
                positions[hits[meets_threshold]],
            )

    def _sweep(
        self, postings: np.ndarray, text_ids: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield windows whose summed hit weights meet the threshold. Hits must be sorted by posting, text and position."""
        item_ids = self._items[postings]
        scaled_weights = self._units[postings]
        start_steps = (positions - self._after[item_ids]) // STRIDE + 1
        end_steps = (positions + self._before[item_ids]) // STRIDE + 1
        # Avoid double counting: a repeated word counts only in windows that exclude its previous occurrence.
        repeat_indices = np.flatnonzero(
            ~(arrays.changes(postings) | arrays.changes(text_ids))
        )
        start_steps[repeat_indices] = np.maximum(
            start_steps[repeat_indices], end_steps[repeat_indices - 1]
        )

        steps = np.append(start_steps, end_steps)
        text_ids = np.tile(text_ids, 2)
        item_ids = np.tile(item_ids, 2)
        order = np.lexsort((steps, text_ids, item_ids))
        steps = steps[order]
        text_ids = text_ids[order]
        item_ids = item_ids[order]
        matching_events = np.flatnonzero(
            np.cumsum(np.append(scaled_weights, -scaled_weights)[order])
            >= self._needed[item_ids]
        )
        lengths = steps[matching_events + 1] - steps[matching_events]
        event_indices = np.repeat(matching_events, lengths)
        anchors = STRIDE * arrays.ranges(steps[matching_events], lengths)
        return zip(
            text_ids[event_indices].tolist(),
            item_ids[event_indices].tolist(),
            anchors.tolist(),
            strict=True,
        )
