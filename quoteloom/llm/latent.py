"""Latent semantic analysis of passages, using a distributed randomised SVD of their TF-IDF matrix.

See Halko, Martinsson and Tropp, "Finding Structure with Randomness" (2011). Passages stay on the executors.
Only (terms, dimensions) matrices are collected to the driver, and feature hashing bounds the vocabulary size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from quoteloom.llm import arrays
from quoteloom.llm.arrays import Texts
from quoteloom.llm.corpus import broadcast, settle
from quoteloom.sources.scratch import scratch_scope

# Passages start every STRIDE words and are two strides long, so adjacent passages overlap by half.
STRIDE = 16

TERM_BITS = 18

_OVERSAMPLING = 16
_POWER_ITERATIONS = 2
_TERMS_PER_TILE = 256
_PASSAGES_AT_ONCE = 4096
_ROWS_PER_SUM = 8

_WORD_BYTES = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

Batches = Iterator[pa.RecordBatch]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a case-insensitive hash of each alphanumeric token, and the per-text offsets."""
    lowered = Texts.of(pc.utf8_lower(texts))
    data = lowered.data.copy()
    # Replace Latin-1 symbols (C2 xx) and General Punctuation (E2 80 xx), such as curly quotes, with spaces.
    latin_idx = np.flatnonzero(data == 0xC2)
    punct_idx = np.flatnonzero(data == 0xE2)
    punct_idx = punct_idx[data[punct_idx + 1] == 0x80]
    data[
        np.concatenate(
            [latin_idx, latin_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
        )
    ] = ord(" ")
    words = Texts(data, lowered.offsets).words(_WORD_BYTES)
    return words.hashes(), words.offsets


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from hash buckets to 1-based term IDs, with each term's ``idf``. Term 0 is out of vocabulary."""

    term_of_bucket: np.ndarray
    idf: np.ndarray

    def terms(self, hashes: np.ndarray) -> np.ndarray:
        return self.term_of_bucket[_buckets(hashes)]


@dataclass(frozen=True)
class Passages:
    """The overlapping passages of a batch of texts.

    ``strides`` has one row of term IDs per ``STRIDE`` words. Passage ``i`` consists of rows ``first[i]``
    and ``first[i] + 1``, and starts at word ``starts[i]`` of text ``texts[i]``.
    """

    strides: np.ndarray
    first: np.ndarray
    texts: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, offsets: np.ndarray) -> "Passages":
        sizes = np.diff(offsets)
        counts = np.where(sizes > 0, np.maximum(-(-sizes // STRIDE) - 1, 1), 0)
        row_offsets = arrays.lengths_to_offsets(counts + (counts > 0))
        strides = np.zeros(row_offsets[-1] * STRIDE, terms.dtype)
        strides[arrays.ranges(row_offsets[:-1] * STRIDE, sizes)] = terms
        first_rows = arrays.ranges(row_offsets[:-1], counts)
        text_idx = np.repeat(np.arange(len(sizes)), counts)
        return cls(
            strides.reshape(-1, STRIDE),
            first_rows,
            text_idx,
            (first_rows - row_offsets[text_idx]) * STRIDE,
        )


@dataclass(frozen=True)
class LatentSpace:
    """A fitted embedding space. ``term_vectors`` holds the right singular vectors, one IDF-scaled row per term."""

    vocabulary: Vocabulary
    term_vectors: np.ndarray

    def embed(self, passages: Passages) -> np.ndarray:
        """Return an L2-normalised embedding for each passage, or a zero vector if it has no known terms."""
        stride_vectors = _sum_rows(self.term_vectors, passages.strides)
        vectors = stride_vectors[passages.first] + stride_vectors[passages.first + 1]
        return (
            vectors
            / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-12)[
                :, None
            ]
        )


def fit_latent_space(
    corpus: DataFrame, queries: DataFrame, dimensions: int, corpus_passages: int
) -> LatentSpace:
    """Fit a latent space for searching ``corpus`` for ``queries``. Both must have a ``text`` column.

    The vocabulary comes from the queries, and document frequencies are computed over the full corpus.
    The SVD uses all query and corpus passages. To keep the corpus from dominating, its total weight is
    capped at the number of query passages or ``corpus_passages``, whichever is smaller.
    """
    vocabulary = _count_terms(corpus, queries)
    vocabulary_bc = broadcast(corpus.sparkSession, vocabulary)
    texts_df = queries.select("text", lit(True).alias("is_query")).union(
        corpus.select("text", lit(False))
    )
    with scratch_scope():
        schema = "strides BINARY, scales BINARY, passages BIGINT, is_query BOOLEAN"
        passages_df = settle(
            texts_df.mapInArrow(partial(_emit_passages, vocabulary_bc), schema)
        )
        passage_counts = dict(
            passages_df.groupBy("is_query").agg(F.sum("passages")).collect()
        )
        query_count = passage_counts.get(True, 0)
        corpus_count = passage_counts.get(False, 0)
        weight = when(col("is_query"), 1.0).otherwise(
            min(query_count, corpus_count, corpus_passages) / max(corpus_count, 1)
        )
        matrix_df = passages_df.select("strides", "scales", weight.alias("weight"))

        basis = np.random.default_rng(0).standard_normal(
            (len(vocabulary.idf), dimensions + _OVERSAMPLING)
        )
        for _ in range(_POWER_ITERATIONS):
            basis, _ = np.linalg.qr(_gram_product(matrix_df, vocabulary.idf, basis))
        eigenvalues, eigenvectors = np.linalg.eigh(
            basis.T @ _gram_product(matrix_df, vocabulary.idf, basis)
        )
    singular_vectors = (basis @ eigenvectors * (eigenvalues > 1e-6))[:, ::-1][
        :, :dimensions
    ]
    return LatentSpace(
        vocabulary,
        np.ascontiguousarray(singular_vectors * vocabulary.idf[:, None], np.float32),
    )


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TERM_BITS)).view(np.int64)


def _count_terms(corpus: DataFrame, queries: DataFrame) -> Vocabulary:
    """Build the vocabulary from the queries, with IDF weights computed over the corpus."""

    def list_buckets(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {"bucket": np.unique(_buckets(word_hashes(batch["text"])[0]))}
            )

    buckets = np.sort(
        queries.select("text")
        .mapInArrow(list_buckets, "bucket BIGINT")
        .distinct()
        .toArrow()[0]
        .to_numpy()
    )
    bucket_to_term = np.zeros(2**TERM_BITS, np.int32)
    bucket_to_term[buckets] = np.arange(1, len(buckets) + 1)
    bucket_to_term_bc = corpus.sparkSession.sparkContext.broadcast(bucket_to_term)

    def count_doc_frequencies(batches: Batches) -> Batches:
        # One counter per term, followed by the total document count.
        counters = np.zeros(bucket_to_term_bc.value.max() + 2, np.int64)
        for batch in batches:
            hashes, offsets = word_hashes(batch["text"])
            terms = bucket_to_term_bc.value[_buckets(hashes)]
            pairs = np.sort((arrays.parent_indices(offsets) << 32 | terms)[terms > 0])
            counters += np.bincount(
                pairs[arrays.changes(pairs)] & (2**32 - 1), minlength=len(counters)
            )
            counters[-1] += len(batch)
        yield pa.record_batch(
            {"counter": np.arange(len(counters)), "count": counters}
        ).filter(counters > 0)

    partial_counts_df = corpus.select("text").mapInArrow(
        count_doc_frequencies, "counter BIGINT, count BIGINT"
    )
    totals = (
        partial_counts_df.groupBy("counter")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counters = np.zeros(len(buckets) + 2, np.int64)
    counters[totals["counter"].to_numpy()] = totals["count"].to_numpy()
    idf = np.log((counters[-1] + 2) / (counters[:-1] + 1))
    idf[0] = 0
    return Vocabulary(bucket_to_term, idf)


def _emit_passages(shared: Broadcast, batches: Batches) -> Batches:
    """Yield each text's packed strides, with the inverse squared norm of the passage starting at each (0 if none)."""
    vocabulary = shared.value
    for batch in batches:
        hashes, offsets = word_hashes(batch["text"])
        passages = Passages.of(
            vocabulary.terms(hashes).astype(np.min_scalar_type(len(vocabulary.idf))),
            offsets,
        )
        scales = np.zeros(len(passages.strides), np.float32)
        scales[passages.first] = 1 / np.maximum(
            _squared_norms(passages, vocabulary.idf), 1e-12
        )
        counts = np.bincount(passages.texts, minlength=len(batch))
        row_offsets = arrays.lengths_to_offsets(counts + (counts > 0))
        packed = {
            "strides": _pack_binary(passages.strides.ravel(), row_offsets * STRIDE),
            "scales": _pack_binary(scales, row_offsets),
        }
        yield pa.record_batch(
            {**packed, "passages": counts, "is_query": batch["is_query"]}
        )


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return arrays.binary_array(values, offsets * values.itemsize).cast(pa.binary())


def _squared_norms(passages: Passages, idf: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each passage's TF-IDF vector."""
    terms = np.hstack(
        [passages.strides[passages.first], passages.strides[passages.first + 1]],
        dtype=np.int32,
    )
    terms = np.sort(terms).ravel()
    is_run_start = arrays.changes(terms)
    is_run_start[:: 2 * STRIDE] = True
    starts = np.flatnonzero(is_run_start)
    tfidf = np.diff(starts, append=len(terms)) * idf[terms[starts]]
    return np.bincount(starts // (2 * STRIDE), tfidf**2)


def _gram_product(
    matrix_df: DataFrame, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis`` for the row-normalised TF-IDF matrix ``A``, summing task results by term tile."""
    idf_and_basis_bc = matrix_df.sparkSession.sparkContext.broadcast(
        (idf, np.ascontiguousarray(basis * idf[:, None], np.float32))
    )

    def multiply(batches: Batches) -> Batches:
        idf, weighted_basis = idf_and_basis_bc.value
        product = np.zeros(weighted_basis.shape)
        for batch in batches:
            strides = (
                Texts.of(batch["strides"])
                .data.view(np.min_scalar_type(len(idf)))
                .reshape(-1, STRIDE)
            )
            packed = Texts.of(batch["scales"])
            scales = packed.data.view(np.float32)
            weights = np.repeat(
                batch["weight"].to_numpy(), np.diff(packed.offsets) // scales.itemsize
            )
            scales = (scales * weights).astype(np.float32)[:-1]
            for start in range(0, len(scales), _PASSAGES_AT_ONCE):
                end = start + _PASSAGES_AT_ONCE
                _add_passages(
                    product, weighted_basis, strides[start : end + 1], scales[start:end]
                )
        product *= idf[:, None]
        for offset in range(0, len(product), _TERMS_PER_TILE):
            if (tile := product[offset : offset + _TERMS_PER_TILE]).any():
                yield pa.record_batch({"first": [offset], "tile": [tile.tobytes()]})

    def sum_tiles(batches: Batches) -> Batches:
        total = 0.0
        for batch in batches:
            total += sum(np.frombuffer(tile) for tile in batch["tile"].to_pylist())
        yield pa.record_batch({"first": batch["first"][:1], "tile": [total.tobytes()]})

    schema = "first BIGINT, tile BINARY"
    product = np.zeros_like(basis)
    for offset, tile in (
        matrix_df.mapInArrow(multiply, schema)
        .groupBy("first")
        .applyInArrow(sum_tiles, schema)
        .collect()
    ):
        product[offset : offset + _TERMS_PER_TILE] = np.frombuffer(tile).reshape(
            -1, basis.shape[1]
        )
    idf_and_basis_bc.unpersist()
    return product


def _add_passages(
    product: np.ndarray, basis: np.ndarray, strides: np.ndarray, scales: np.ndarray
) -> None:
    """Project each pair of adjacent strides onto ``basis``, scale it, and add it to its terms' rows in ``product``."""
    stride_vectors = _sum_rows(basis, strides)
    projections = np.zeros((len(strides) + 2, basis.shape[1]), basis.dtype)
    np.add(stride_vectors[:-1], stride_vectors[1:], out=projections[1:-2])
    projections[1:-2] *= scales[:, None]
    terms = strides.ravel()
    in_vocab_idx = np.flatnonzero(terms > 0)
    in_vocab_idx = in_vocab_idx[np.argsort(terms[in_vocab_idx], kind="stable")]
    # A stride belongs to two passages, so add both projections to its terms in one step.
    _add_rows(
        product,
        terms[in_vocab_idx],
        projections[:-1] + projections[1:],
        in_vocab_idx // STRIDE,
    )


def _add_rows(
    sums: np.ndarray, targets: np.ndarray, table: np.ndarray, indices: np.ndarray
) -> None:
    """A fast ``np.add.at(sums, targets, table[indices])``. Requires sorted targets and a table ending in a zero row.

    Each target's rows are summed by tree reduction, in fixed-size groups padded with the zero row.
    """
    while len(targets):
        starts = np.flatnonzero(arrays.changes(targets))
        counts = np.diff(starts, append=len(targets))
        num_groups = -(-counts // _ROWS_PER_SUM)
        padded_indices = np.full((num_groups.sum() + 1) * _ROWS_PER_SUM, len(table) - 1)
        padded_indices[
            arrays.ranges(
                arrays.lengths_to_offsets(num_groups)[:-1] * _ROWS_PER_SUM, counts
            )
        ] = indices
        table = _sum_rows(table, padded_indices.reshape(-1, _ROWS_PER_SUM))
        targets = np.repeat(targets[starts], num_groups)
        is_reduced = np.repeat(num_groups == 1, num_groups)
        sums[targets[is_reduced]] += table[:-1][is_reduced]
        targets = targets[~is_reduced]
        indices = np.flatnonzero(~is_reduced)


def _sum_rows(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows of ``table`` selected by each row of ``indices``, in chunks that fit the CPU cache."""
    sums = np.empty((len(indices), table.shape[1]), table.dtype)
    for start in range(0, len(indices), 64):
        np.add.reduce(
            table.take(indices[start : start + 64].T, axis=0),
            out=sums[start : start + 64],
        )
    return sums
