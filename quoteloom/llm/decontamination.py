"""Benchmark decontamination: detect documents that contain a benchmark item, verbatim or paraphrased.

Every document passage is compared with every benchmark passage by cosine similarity in a latent
semantic space (see :mod:`quoteloom.llm.latent`). Surrounding words can dilute a short item's signal in
its passage, so any span with enough word overlap is also a candidate, regardless of similarity
(see :mod:`quoteloom.llm.overlap`). The window around each candidate is then verified at the word level,
which gives the same result as an exhaustive check. The benchmark is broadcast in blocks of bounded size
to avoid shuffling document text.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    min_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from quoteloom.llm.corpus import (
    broadcast,
    select_ids_and_texts,
    row_key,
    settle,
    text_hash,
)
from quoteloom.llm.latent import (
    STRIDE,
    LatentSpace,
    Passages,
    fit_latent_space,
    word_hashes,
)
from quoteloom.llm.overlap import OverlapIndex

# Number of trailing words used as the answer when an item has none, as in a completion task.
ANSWER_WORDS = 5

_COSINE_BATCH_SIZE = 2**20

_MATCH_TYPE = pa.struct(
    {
        "item_id": "int64",
        "cosine": "float64",
        "lcs_share": "float64",
        "answer_found": "bool",
    }
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for leak detection.

    A span must contain at least ``min_overlap`` of an item's distinct words, weighted by inverse document
    frequency. It is a leak if the longest common subsequence (LCS) also covers ``min_lcs`` of the item's
    words, or ``min_lcs_with_answer`` when the answer is present. Items shorter than ``min_item_words``
    are skipped because they would match by chance. Passage pairs with a similarity of at least
    ``min_cosine`` are always verified, but a lower similarity does not cause a leak to be missed.
    """

    min_cosine: float = 0.6
    min_overlap: float = 0.5
    min_lcs: float = 0.6
    min_lcs_with_answer: float = 0.35
    min_item_words: int = 8


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    dimensions: int = 128,
    corpus_passages: int = 20_000,
    block_bytes: int = 4 * 2**20,
    carried: Sequence[Column] = (),
) -> DataFrame:
    """Return a row for each (document, benchmark item) pair where the document leaks the item.

    ``benchmark`` has an integer ``item_id``, a ``text`` and an optional ``answer``. It is processed in
    blocks of about ``block_bytes``. The latent space has size ``dimensions`` and is fitted on all benchmark
    and corpus passages, with the total corpus weight capped at ``corpus_passages`` passages.

    The result has ``doc_id``, ``item_id``, and the ``cosine``, ``lcs_share`` and ``answer_found`` of the best
    match. Case and punctuation are ignored. Null and empty texts on either side never match. IDs and the
    ``carried`` columns are passed through and may be null or duplicated. There is no limit on text length.
    """
    texts_df = select_ids_and_texts(docs, *carried).withColumn(
        "text", make_valid_utf8("text")
    )
    answer_col = col("answer") if "answer" in benchmark.columns else lit(None)
    items_df = benchmark.select(
        col("item_id").cast("long").alias("item_id"),
        make_valid_utf8(col("text").cast("string")).alias("text"),
        make_valid_utf8(answer_col.cast("string")).alias("answer"),
    )
    items_df = settle(items_df.dropna(subset="text").distinct())
    space = fit_latent_space(texts_df, items_df, dimensions, corpus_passages)

    total_bytes = items_df.agg(
        F.sum(octet_length(concat_ws("", "text", "answer")))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    space_bc = broadcast(docs.sparkSession, space)
    leak_dfs = []
    passthrough_ddl = texts_df.drop("text").schema.toNullable().toDDL()
    schema = f"{passthrough_ddl}, item_id BIGINT, cosine DOUBLE, lcs_share DOUBLE, answer_found BOOLEAN"
    for block_id in range(num_blocks):
        block_items = items_df.filter(
            pmod(xxhash64(*items_df.columns), lit(num_blocks)) == block_id
        ).toArrow()
        queries_bc = broadcast(
            docs.sparkSession, _QueryBlock(block_items, space, rules)
        )
        leak_dfs.append(
            settle(
                texts_df.mapInArrow(
                    partial(_search_batches, space_bc, queries_bc), schema
                )
            )
        )
        queries_bc.unpersist()
    return reduce(DataFrame.union, leak_dfs)


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the best match from :func:`find_leaks` for each input row.

    Ties are broken by the smallest item ID. Rows with the same ``doc_id``, including null, are evaluated
    as a group. Other columns are ignored. An empty benchmark flags nothing, and an empty corpus gives
    an empty result.
    """
    match = struct("item_id", "cosine", "lcs_share", "answer_found")
    best_match = min_by(match, struct(-col("lcs_share"), match)).alias("match")
    matches_df = (
        find_leaks(docs, benchmark, rules)
        .groupBy(col("doc_id").alias("leaker"))
        .agg(best_match)
    )
    joined_df = (
        select_ids_and_texts(docs)
        .select("doc_id")
        .join(matches_df, col("doc_id").eqNullSafe(col("leaker")), "left")
    )
    return joined_df.select(
        "doc_id", col("match").isNotNull().alias("contaminated"), "match.*"
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop rows whose text leaks an item. Other rows are kept unchanged, even with null or duplicate IDs."""
    leak_keys_df = find_leaks(docs, benchmark, rules, carried=[text_hash()]).select(
        row_key()
    )
    keyed_df = docs.select(row_key(text_hash()), struct("*").alias("row"))
    return keyed_df.join(leak_keys_df, "row_key", "left_anti").select("row.*")


def longest_common_subsequence(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the LCS length, using the bit-parallel algorithm of Crochemore et al. (2001)."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    full_mask = unmatched = (1 << len(first)) - 1
    for mask in filter(None, map(position_masks.get, second)):
        matched = unmatched & mask
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(first) - unmatched.bit_count()


class _QueryBlock:
    """A block of benchmark items, embedded and indexed for search."""

    def __init__(self, items: pa.Table, space: LatentSpace, rules: LeakRules):
        self.rules = rules
        self.item_ids = items["item_id"].to_pylist()
        self._words, self._offsets = word_hashes(items["text"].combine_chunks())
        self._answers, self._answer_offsets = word_hashes(
            items["answer"].combine_chunks()
        )
        terms = space.vocabulary.terms(self._words)
        self._idf = space.vocabulary.idf[terms]
        passages = Passages.of(terms, self._offsets)
        sizes = np.diff(self._offsets)
        answer_sizes = np.diff(self._answer_offsets)
        is_eligible = sizes >= rules.min_item_words
        passage_mask = is_eligible[passages.texts]
        self._vectors = space.embed(passages)[passage_mask]
        self._items = passages.texts[passage_mask]
        self._starts = passages.starts[passage_mask]
        self._before = 2 * STRIDE + sizes // 2
        self._after = (
            sizes
            + np.where(answer_sizes > 0, answer_sizes, np.minimum(sizes, ANSWER_WORDS))
            + self._before
        )
        self._index = OverlapIndex(
            self._words,
            self._offsets,
            self._idf,
            is_eligible,
            self._before,
            self._after,
            rules.min_overlap,
        )

    def candidates(
        self, passages: Passages, vectors: np.ndarray
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, item index, estimated item start in the text, cosine) per similar passage pair."""
        chunk_size = max(_COSINE_BATCH_SIZE // max(len(self._vectors), 1), 1)
        for offset in range(0, len(vectors), chunk_size):
            cosines = vectors[offset : offset + chunk_size] @ self._vectors.T
            hits = np.flatnonzero(cosines >= self.rules.min_cosine)
            doc_rows, query_rows = (
                np.unravel_index(hits, cosines.shape) if len(hits) else (hits, hits)
            )
            starts = passages.starts[offset + doc_rows] - self._starts[query_rows]
            columns = (
                passages.texts[offset + doc_rows],
                self._items[query_rows],
                starts,
                cosines.ravel()[hits],
            )
            yield from zip(*[column.tolist() for column in columns], strict=True)

    def overlapping(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        passages: Passages,
        vectors: np.ndarray,
    ) -> Iterator[tuple[int, int, int, float]]:
        """Like :meth:`candidates`, but match on word overlap. The cosine is the maximum over aligned passages."""
        text_bounds = np.searchsorted(passages.texts, np.arange(len(offsets)))
        item_bounds = np.searchsorted(self._items, np.arange(len(self._offsets)))
        for text_idx, item_idx, start in self._index.stretches(words, offsets):
            doc_vecs = vectors[
                text_bounds[text_idx]
                + max(start // STRIDE, 0) : text_bounds[text_idx + 1]
            ]
            query_vecs = self._vectors[
                item_bounds[item_idx]
                + max(-start // STRIDE, 0) : item_bounds[item_idx + 1]
            ]
            if num_pairs := min(len(doc_vecs), len(query_vecs)):
                yield text_idx, item_idx, start, float(
                    np.vecdot(doc_vecs[:num_pairs], query_vecs[:num_pairs]).max()
                )

    def verify(
        self, item_idx: int, doc_words: np.ndarray, start: int
    ) -> tuple[float, bool] | None:
        """Return ``(lcs_share, answer_found)`` if the window around ``start`` leaks the item, otherwise None."""
        item_slice = slice(*self._offsets[item_idx : item_idx + 2])
        words = self._words[item_slice].tolist()
        answer = (
            self._answers[
                slice(*self._answer_offsets[item_idx : item_idx + 2])
            ].tolist()
            or words[-ANSWER_WORDS:]
        )
        window = doc_words[
            max(start - self._before[item_idx], 0) : max(
                start + self._after[item_idx], 0
            )
        ].tolist()

        weights = dict(zip(words, self._idf[item_slice].tolist(), strict=True))
        if sum(
            map(weights.get, weights.keys() & window)
        ) < self.rules.min_overlap * sum(weights.values()):
            return None
        lcs_share = longest_common_subsequence(words, window) / len(words)
        answer_found = any(
            window[i : i + len(answer)] == answer
            for i, word in enumerate(window)
            if word == answer[0]
        )
        threshold = (
            self.rules.min_lcs_with_answer if answer_found else self.rules.min_lcs
        )
        return (lcs_share, answer_found) if lcs_share >= threshold else None


def _search_batches(
    space: Broadcast, queries: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    space, queries = space.value, queries.value
    for batch in batches:
        words, offsets = word_hashes(batch["text"])
        passages = Passages.of(space.vocabulary.terms(words), offsets)
        best: dict[tuple[int, int], tuple[float, bool, float]] = {}
        vectors = space.embed(passages)
        cosine_hits = queries.candidates(passages, vectors)
        overlap_hits = queries.overlapping(words, offsets, passages, vectors)
        for text_idx, item_idx, start, cosine in chain(cosine_hits, overlap_hits):
            if match := queries.verify(
                item_idx, words[offsets[text_idx] : offsets[text_idx + 1]], start
            ):
                best[text_idx, item_idx] = max(
                    (*match, min(cosine, 1.0)), best.get((text_idx, item_idx), ())
                )
        matches = [
            (queries.item_ids[item_idx], cosine, lcs_share, answer_found)
            for (_, item_idx), (lcs_share, answer_found, cosine) in best.items()
        ]
        contaminated_rows = batch.drop_columns("text").take(
            pa.array([text_idx for text_idx, _ in best], "int64")
        )
        columns = [
            *contaminated_rows.columns,
            *pa.array(matches, _MATCH_TYPE).flatten(),
        ]
        yield pa.record_batch(
            columns, [*contaminated_rows.column_names, *_MATCH_TYPE.names]
        )
