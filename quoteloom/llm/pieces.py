"""Executor-side steps of the repeated-substring search. See :mod:`quoteloom.llm.repeats` for the full algorithm."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quoteloom.llm import arrays
from quoteloom.llm.arrays import Texts

SHARD_BYTES = 2 * 2**20

# Periodic text has the same key throughout, so split runs after this many windows to bound the piece size.
_MAX_RUN_LENGTH = 4096

# Compute minimizers for this many windows at a time so that the working set fits in the CPU cache.
_STRIDE = 2**15

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Unit:
    """The token type that windows are built from. ``symbols`` returns a 64-bit value per token in a batch, with offsets."""

    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    separator: bytes
    symbols: Callable[[Texts], tuple[np.ndarray, np.ndarray]]


def _byte_symbols(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    return texts.data, texts.offsets


def _word_symbols(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = texts.words()
    return words.hashes(), words.offsets


BYTES = Unit(bytes, bytes, b"", _byte_symbols)
WORDS = Unit(bytes.split, b" ".join, b" ", _word_symbols)


@dataclass(frozen=True)
class RepeatSearch:
    """A search for repeated windows of ``window`` tokens.

    ``search_shard(pieces, copied)`` receives a shard's distinct pieces, ordered by first occurrence,
    and a mask of those that have an exact duplicate. For every window of every piece, it returns
    whether to remove it from that first occurrence. Later occurrences of a piece are always removed.
    """

    unit: Unit
    window: int
    search_shard: Callable[[Texts, np.ndarray], np.ndarray]
    shard_bytes: int = SHARD_BYTES

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("a window needs at least one unit")

    def _runs(
        self, contents: pa.Array, ngrams_per_window: int
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Find runs of consecutive windows that share a minimizer, and return their row indices and columns."""
        symbols, offsets = self.unit.symbols(Texts.of(contents))
        keys, minimizer_positions = _minimizers(symbols, self.window, ngrams_per_window)
        start_limits = np.maximum(offsets[1:] - self.window + 1, offsets[:-1])
        bounds = np.union1d(
            np.flatnonzero(arrays.changes(keys)),
            np.concatenate([offsets, start_limits]),
        )
        row_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
        chunk_counts = np.where(
            bounds[:-1] < start_limits[row_indices],
            -(-np.diff(bounds) // _MAX_RUN_LENGTH),
            0,
        )
        starts = np.repeat(bounds[:-1], chunk_counts) + _MAX_RUN_LENGTH * arrays.ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        ends = np.minimum(starts + _MAX_RUN_LENGTH, np.repeat(bounds[1:], chunk_counts))
        row_indices = np.repeat(row_indices, chunk_counts)
        return row_indices, {
            "key": keys[starts].view(np.int64),
            "start": (starts - offsets[row_indices]).astype(np.int32),
            "length": (ends - starts).astype(np.int32),
            # A run can contain duplicate windows only if its minimizer occurs at least twice.
            "sightings": np.where(
                minimizer_positions[starts] == minimizer_positions[ends - 1], 1, 2
            ).astype(np.int32),
        }

    def list_runs(self, ngrams_per_window: int, batches: Batches) -> Batches:
        """Yield the minimizer runs of each document."""
        for batch in batches:
            row_indices, runs = self._runs(batch["content"], ngrams_per_window)
            yield pa.record_batch(
                {
                    "key": runs.pop("key"),
                    "doc_id": batch["doc_id"].take(row_indices),
                    **runs,
                }
            )

    def cut(self, batches: Batches) -> Batches:
        """Extract the piece of text covered by each candidate run in a document's ``suspects``."""
        for batch in batches:
            runs, offsets = _unnest(batch["suspects"])
            yield pa.record_batch(
                self._pieces(batch, arrays.parent_indices(offsets), runs)
            )

    def cut_again(self, ngrams_per_window: int, batches: Batches) -> Batches:
        """Split each piece into smaller pieces, with start positions relative to the original document."""
        for batch in batches:
            row_indices, runs = self._runs(batch["content"], ngrams_per_window)
            inherited_cols = {
                "start": batch["start"].to_numpy()[row_indices] + runs["start"],
                "copied": batch["copied"].take(row_indices),
            }
            yield pa.record_batch(
                self._pieces(batch, row_indices, runs) | inherited_cols
            )

    def _pieces(
        self,
        batch: pa.RecordBatch,
        row_indices: np.ndarray,
        runs: dict[str, np.ndarray],
    ) -> dict:
        tokenized_texts = [
            self.unit.split(content) for content in batch["content"].to_pylist()
        ]
        ends = runs["start"] + runs["length"] + self.window - 1
        slices = zip(
            row_indices.tolist(), runs["start"].tolist(), ends.tolist(), strict=True
        )
        contents = pa.array(
            [
                self.unit.join(tokenized_texts[row][start:end])
                for row, start, end in slices
            ],
            pa.binary(),
        )
        return {
            "key": runs["key"],
            "content": contents,
            "doc_id": batch["doc_id"].take(row_indices),
            "start": runs["start"],
        }

    def clear(self, batches: Batches) -> Batches:
        """Search each shard and yield the runs of windows to keep in each piece's first occurrence."""
        for shard in _group_into_shards(batches, self.shard_bytes):
            shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
            pieces = Texts.of(shard["content"])
            keep_mask = ~self.search_shard(
                pieces, shard["copied"].to_numpy(zero_copy_only=False)
            )
            offsets = arrays.lengths_to_offsets(
                self._unit_counts(shard["content"]) - self.window + 1
            )
            bounds = np.union1d(np.flatnonzero(arrays.changes(keep_mask)), offsets)
            starts = bounds[:-1][keep_mask[bounds[:-1]]]
            lengths = np.diff(bounds)[keep_mask[bounds[:-1]]]
            row_indices = np.searchsorted(offsets, starts, "right") - 1
            yield pa.record_batch(
                {
                    "doc_id": shard["doc_id"].take(row_indices),
                    "start": (
                        shard["start"].to_numpy()[row_indices]
                        + starts
                        - offsets[row_indices]
                    ).astype(np.int32),
                    "length": lengths.astype(np.int32),
                }
            )

    def _unit_counts(self, contents: pa.Array) -> np.ndarray:
        if self.unit.separator:
            return pc.count_substring(contents, self.unit.separator).to_numpy() + 1
        return pc.binary_length(contents).to_numpy()

    def remove(self, batches: Batches) -> Batches:
        """Remove from each document the windows listed in ``suspects`` but not in ``cleared``."""
        for batch in batches:
            tokenized_texts = [
                self.unit.split(content) for content in batch["content"].to_pylist()
            ]
            token_counts = np.array(
                [len(tokens) for tokens in tokenized_texts], np.int64
            )
            # Pad each text by one position so that spans from adjacent texts do not merge.
            offsets = arrays.lengths_to_offsets(token_counts + 1)
            candidate_mask, keep_mask = (
                self._flag_windows(batch[name], offsets)
                for name in ("suspects", "cleared")
            )
            starts, lengths = arrays.true_runs(candidate_mask & ~keep_mask)
            starts, lengths = arrays.true_runs(
                arrays.coverage_mask(starts, lengths + self.window - 1, offsets[-1])
            )
            span_offsets = np.searchsorted(starts, offsets)
            starts = starts - offsets[arrays.parent_indices(span_offsets)]
            spans = pa.StructArray.from_arrays(
                [starts.astype(np.int32), lengths.astype(np.int32)], ["start", "length"]
            )
            span_bounds = np.column_stack([starts, starts + lengths]).ravel().tolist()
            kept_texts = [
                self._between(
                    tokens,
                    span_bounds[2 * span_offsets[row] : 2 * span_offsets[row + 1]],
                )
                for row, tokens in enumerate(tokenized_texts)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_units": token_counts,
                    "n_removed": arrays.segment_sums(lengths, span_offsets),
                    "spans": pa.ListArray.from_arrays(
                        span_offsets.astype(np.int32), spans
                    ),
                    "kept": pa.array(kept_texts, pa.binary()),
                }
            )

    def _flag_windows(self, run_lists: pa.Array, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the window start positions covered by the given runs. Runs are clipped to their text."""
        runs, run_offsets = _unnest(run_lists)
        row_indices = arrays.parent_indices(run_offsets)
        starts = offsets[row_indices] + runs["start"]
        lengths = np.clip(
            offsets[row_indices + 1] - self.window - starts, 0, runs["length"]
        )
        return arrays.coverage_mask(starts, lengths, offsets[-1])

    def _between(self, tokens: Sequence, span_bounds: list[int]) -> bytes:
        """Return the text outside the given spans. ``span_bounds`` alternates start and end positions."""
        bounds = [0, *span_bounds, len(tokens)]
        kept_ranges = zip(bounds[::2], bounds[1::2], strict=True)
        return self.unit.separator.join(
            self.unit.join(tokens[start:end])
            for start, end in kept_ranges
            if start < end
        )


def _minimizers(
    symbols: np.ndarray, window_size: int, ngrams_per_window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and position of each window's minimizer n-gram. Ties resolve to the leftmost."""
    window_count = max(len(symbols) - window_size + 1, 0)
    keys = np.empty(window_count, np.uint64)
    minimizer_positions = np.empty(window_count, np.int64)
    low_bits_mask = np.uint64(2**32 - 1)
    positions = np.arange(_STRIDE + window_size, dtype=np.uint64)
    for start in range(0, window_count, _STRIDE):
        chunk = symbols[start : start + _STRIDE + window_size - 1].astype(np.uint64)
        hashes = arrays.sliding_hashes(chunk, window_size - ngrams_per_window + 1)
        min_indices = (
            arrays.sliding_minima(
                hashes & ~low_bits_mask | positions[: len(hashes)], ngrams_per_window
            )
            & low_bits_mask
        ).view(np.int64)
        keys[start : start + _STRIDE], minimizer_positions[start : start + _STRIDE] = (
            hashes[min_indices],
            min_indices + start,
        )
    return keys, minimizer_positions


def _group_into_shards(batches: Batches, shard_bytes: int) -> Batches:
    """Rebatch key-sorted pieces into shards of about ``shard_bytes``, never splitting a key across shards."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        keys = buffer["key"].to_numpy()
        if buffer.nbytes >= shard_bytes and (
            last_key_start := np.searchsorted(keys, keys[-1])
        ):
            yield buffer.slice(0, last_key_start)
            buffer = buffer.slice(last_key_start)
    if buffer is not None and buffer.num_rows:
        yield buffer


def _unnest(list_array: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Flatten a list-of-structs column into field arrays and list offsets. Null lists are treated as empty."""
    structs = list_array.flatten()
    fields = {
        field.name: structs.field(field.name).to_numpy() for field in structs.type
    }
    return fields, arrays.lengths_to_offsets(
        pc.list_value_length(list_array).fill_null(0).to_numpy()
    )
