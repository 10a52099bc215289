"""Text quality filters based on simple counts and distance from per-language reference distributions.

Prose in a given language has stable distributions of character classes (letters, digits, punctuation)
and of common words. Symbol-heavy or all-caps text skews the former; keyword lists and menus skew the latter.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    median,
    sort_array,
    struct,
    transform,
)

from quoteloom.llm import arrays
from quoteloom.llm.arrays import Texts
from quoteloom.llm.corpus import broadcast, select_ids_and_texts, settle
from quoteloom.llm.expressions import WHITESPACE
from quoteloom.operators.groups import top_n
from quoteloom.sources.scratch import scratch_scope

# A character belongs to the first class that contains its leading UTF-8 byte. Continuation bytes have no class.
CHARACTER_CLASSES = {
    "space": WHITESPACE.encode(),
    "symbol": b"#*$%&|<>",
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "pause": b".,;:'\"-()",
    "emphasis": b"!?",
    "other_ascii": bytes(range(0x80)),
    "accented_latin": bytes(range(0xC3, 0xCA)),
    "other_script": bytes(range(0xC0, 0x100)),
}

# Expected relative frequencies of the character classes and of `words`, with a final bin for all other words.
REFERENCE_SCHEMA = "lang STRING, class_shares ARRAY<DOUBLE>, words ARRAY<STRING>, word_shares ARRAY<DOUBLE>"

# Number of references to broadcast at a time.
REFERENCE_BLOCK_SIZE = 2000

REPEAT_WINDOW = 5

_COUNT_FIELDS = "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT"
_NEAREST_FIELDS = (
    "reference_lang STRING, character_distance DOUBLE, word_distance DOUBLE"
)
_COMPARISON_SCHEMA = f"doc_id BIGINT, text STRING, {_NEAREST_FIELDS}, word_bins INT"
_ASSESSMENT_SCHEMA = f"doc_id BIGINT, {_COUNT_FIELDS}, base_failed BOOLEAN, kept BOOLEAN, {_NEAREST_FIELDS}"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filters.

    A text fails the base rules if it has fewer than ``min_words`` words or more than ``max_repeat_percent``
    percent repeated words. The distance rules apply only to texts of at least ``guard_characters``
    characters or ``guard_words`` words respectively, because sampling noise dominates shorter texts.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_character_distance: float = 0.19
    max_word_distance: float = 0.33
    guard_characters: int = 80
    guard_words: int = 30


def language_references(docs: DataFrame, common_words: int = 24) -> DataFrame:
    """Build one ``REFERENCE_SCHEMA`` row per ``lang`` in ``docs`` from all its texts. A null language maps to ``und``.

    Each character class frequency is the median across documents, which is robust to outliers. Common
    words are those with the highest document frequency, after lowercasing and trimming punctuation.
    """
    texts_df = select_ids_and_texts(
        docs, coalesce(col("lang").cast("string"), lit("und")).alias("lang")
    )
    shares_df = texts_df.mapInArrow(_class_shares, "lang STRING, shares ARRAY<INT>")
    medians = array(
        *[median(col("shares")[index]) + 0.1 for index in range(len(CHARACTER_CLASSES))]
    )
    class_medians_df = shares_df.groupBy("lang").agg(medians.alias("medians"))

    with scratch_scope():
        word_counts_df = texts_df.mapInArrow(
            _word_counts, "lang STRING, word STRING, uses BIGINT, holders BIGINT"
        )
        word_counts_df = settle(
            word_counts_df.groupBy("lang", "word").agg(
                *[F.sum(name).alias(name) for name in ("uses", "holders")]
            )
        )
        totals_df = word_counts_df.groupBy("lang").agg(F.sum("uses").alias("total"))
        order = [desc("holders"), asc("word")]
        top_words_df = top_n(
            word_counts_df.filter(col("word").rlike(r"\p{L}")),
            ["lang"],
            order,
            common_words,
            "rank",
            "word",
        )
        words_by_rank = sort_array(collect_list(struct("rank", "word", "uses"))).alias(
            "common"
        )
        languages_df = class_medians_df.join(totals_df, "lang").join(
            top_words_df.groupBy("lang").agg(words_by_rank), "lang", "left"
        )

        common_word_counts = coalesce("common.uses", array())
        references = languages_df.select(
            "lang",
            _normalize_array(col("medians")).alias("class_shares"),
            coalesce("common.word", array()).alias("words"),
            _normalize_array(
                concat(
                    common_word_counts,
                    array(col("total") - _array_sum(common_word_counts)),
                )
            ).alias("word_shares"),
        )
        return settle(references, outlive_scope=True)


def assess_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
    references_at_once: int = REFERENCE_BLOCK_SIZE,
) -> DataFrame:
    """Compute quality metrics for each text and compare it with the nearest language reference.

    ``references`` is a DataFrame of any size from :func:`language_references`, built from ``docs`` by
    default. It is broadcast in blocks of ``references_at_once`` rows, with one pass over the texts per
    block. Distance ties resolve to the first language by name.

    Returns, per input row:

    - ``doc_id``, ``n_words``, ``word_chars`` (characters in words) and ``n_symbols``;
    - ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``, the number of words covered by 5-grams that occur more than once in the text;
    - ``base_failed``, and ``kept``: whether the text passes the base rules and both distance rules;
    - ``reference_lang``, ``character_distance`` and ``word_distance``. These Jensen-Shannon distances
      range from 0 to 1 and are null for texts below the corresponding minimum length. Their thresholds
      are widened by the expected sampling noise for the text's size.

    A null text is treated as empty and fails the base rules. If there are no references, only the base
    rules apply. Each row is evaluated independently of its id or language, including nulls and duplicates.
    Other columns are ignored. Texts may be of any length, and empty input produces an empty result.
    """
    if references is None:
        references = language_references(docs)
    initial_distance = lit(float("inf"))
    texts_df = select_ids_and_texts(docs).withColumns(
        dict(
            reference_lang=lit(""),
            character_distance=initial_distance,
            word_distance=initial_distance,
            word_bins=lit(0),
        )
    )
    while True:
        reference_rows = references.orderBy("lang").take(references_at_once + 1)
        broadcast_block = broadcast(
            docs.sparkSession, reference_rows[:references_at_once]
        )
        if len(reference_rows) <= references_at_once:
            return texts_df.mapInArrow(
                partial(_assess_batches, broadcast_block, rules), _ASSESSMENT_SCHEMA
            )
        texts_df = settle(
            texts_df.mapInArrow(
                partial(_compare_batches, broadcast_block), _COMPARISON_SCHEMA
            )
        )
        references = references.filter(col("lang") > reference_rows[-2].lang)


def jensen_shannon(counts: np.ndarray, reference_probs: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance between each normalized row of ``counts`` and ``reference_probs``."""

    def entropy(distribution: np.ndarray) -> np.ndarray:
        return -(
            distribution * np.log2(np.where(distribution > 0, distribution, 1))
        ).sum(axis=-1)

    observed_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(
        np.clip(
            entropy((observed_probs + reference_probs) / 2)
            - (entropy(observed_probs) + entropy(reference_probs)) / 2,
            0,
            1,
        )
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normalize_array(values: Column) -> Column:
    return transform(values, lambda x: x / _array_sum(values))


def _compare_batches(
    references: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Update each text's nearest reference using one block of references, retaining the text for the next pass."""
    for batch in batches:
        texts = Texts.of(batch["text"])
        words = texts.words()
        nearest_langs, distances, word_bins = _update_nearest_reference(
            references.value,
            batch,
            _class_counts(texts),
            *words.numbered(),
            words.offsets,
        )
        columns = [
            batch["doc_id"],
            batch["text"],
            pa.array(nearest_langs, pa.string()),
            *distances,
            word_bins,
        ]
        yield pa.record_batch(columns, batch.column_names)


def _assess_batches(
    references: Broadcast, rules: QualityRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = Texts.of(batch["text"])
        words = texts.words()
        class_counts = _class_counts(texts)
        word_ids, vocabulary = words.numbered()
        counts_by_class = dict(zip(CHARACTER_CLASSES, class_counts.T, strict=True))
        n_words = np.diff(words.offsets)
        n_characters = class_counts.sum(axis=1)
        n_repeat_words = _count_repeated_words(word_ids, words.offsets)
        base_failed = (n_words < rules.min_words) | (
            100 * n_repeat_words > rules.max_repeat_percent * n_words
        )

        nearest_langs, distances, word_bins = _update_nearest_reference(
            references.value, batch, class_counts, word_ids, vocabulary, words.offsets
        )
        n_bins = np.array([np.full_like(word_bins, len(CHARACTER_CLASSES)), word_bins])
        sample_sizes = np.array([n_characters, n_words])
        rule_applies = (
            sample_sizes >= [[rules.guard_characters], [rules.guard_words]]
        ) & np.isfinite(distances)
        # A sample of size n from a distribution over k bins has an expected divergence of about k / (8 n ln 2).
        sampling_noise = n_bins / (8 * np.log(2) * np.maximum(sample_sizes, 1))
        thresholds = np.array(
            [[rules.max_character_distance], [rules.max_word_distance]]
        )
        distance_failed = (
            rule_applies & (distances**2 > thresholds**2 + sampling_noise)
        ).any(axis=0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": n_words,
                "word_chars": n_characters - counts_by_class["space"],
                "n_symbols": counts_by_class["symbol"],
                "n_dup_lines": pa.array(
                    map(
                        _count_duplicate_lines,
                        batch["text"].cast(pa.large_binary()).to_pylist(),
                    ),
                    "int64",
                ),
                "n_repeat_words": n_repeat_words,
                "base_failed": base_failed,
                "kept": ~base_failed & ~distance_failed,
                "reference_lang": pa.array(
                    nearest_langs, pa.string(), mask=~rule_applies.any(axis=0)
                ),
                "character_distance": pa.array(distances[0], mask=~rule_applies[0]),
                "word_distance": pa.array(distances[1], mask=~rule_applies[1]),
            }
        )


def _update_nearest_reference(
    references: list[Row],
    previous_matches: pa.RecordBatch,
    class_counts: np.ndarray,
    word_ids: np.ndarray,
    vocabulary: pa.Array,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's nearest language, both distances and word bin count, updated against ``references``."""
    row_indices = arrays.parent_indices(offsets)
    n_texts = len(class_counts)
    normalized_words = _normalize_words(vocabulary)
    nearest_langs, word_bins = (
        previous_matches[name].to_numpy(False, writable=True)
        for name in ("reference_lang", "word_bins")
    )
    best_distances = np.array(
        [
            previous_matches[name].to_numpy()
            for name in ("character_distance", "word_distance")
        ]
    )
    for reference in references:
        class_shares = np.array(reference.class_shares)
        word_shares = np.array(reference.word_shares)
        n_bins = len(word_shares)
        word_to_bin = (
            pc.index_in(
                normalized_words, pa.array(reference.words, normalized_words.type)
            )
            .fill_null(n_bins - 1)
            .to_numpy()
        )
        word_counts = np.bincount(
            row_indices * n_bins + word_to_bin[word_ids], minlength=n_texts * n_bins
        ).reshape(n_texts, n_bins)
        distances = np.array(
            [
                jensen_shannon(class_counts, class_shares),
                jensen_shannon(word_counts, word_shares),
            ]
        )
        is_closer = distances.sum(axis=0) < best_distances.sum(axis=0)
        nearest_langs[is_closer], best_distances[:, is_closer], word_bins[is_closer] = (
            reference.lang,
            distances[:, is_closer],
            n_bins,
        )
    return nearest_langs, best_distances, word_bins


def _class_counts(texts: Texts) -> np.ndarray:
    """Count the characters of each class (columns) in each text (rows)."""
    class_bytes = [*CHARACTER_CLASSES.values(), bytes(range(256))]
    byte_to_class = bytes(
        next(index for index, members in enumerate(class_bytes) if byte in members)
        for byte in range(256)
    )
    row_starts = np.arange(len(texts.offsets) - 1) * len(class_bytes)
    flat_indices = np.repeat(row_starts, np.diff(texts.offsets)) + texts.translate(
        byte_to_class
    )
    return np.bincount(
        flat_indices, minlength=len(row_starts) * len(class_bytes)
    ).reshape(-1, len(class_bytes))[:, :-1]


def _normalize_words(vocabulary: pa.Array) -> pa.Array:
    """Lowercase words and trim common leading and trailing punctuation."""
    try:
        decoded = vocabulary.cast(pa.string())
    except pa.ArrowInvalid:
        decoded = pa.array(
            [word.decode(errors="replace") for word in vocabulary.to_pylist()],
            pa.string(),
        )
    return pc.ascii_trim(pc.utf8_lower(decoded), CHARACTER_CLASSES["pause"].decode())


def _count_repeated_words(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    starts, row_indices = arrays.window_starts(
        offsets, REPEAT_WINDOW
    ), arrays.parent_indices(offsets)
    # Prefilter by hash: only the few windows with a duplicate hash need an exact comparison.
    hashes = arrays.sliding_hashes(
        arrays.mix_bits((row_indices << 32 | word_ids).view(np.uint64)), REPEAT_WINDOW
    )[starts]
    sorted_hashes = np.sort(hashes)
    starts = starts[
        pc.is_in(
            hashes, pa.array(sorted_hashes[~arrays.changes(sorted_hashes)])
        ).to_numpy(zero_copy_only=False)
    ]
    key_cols = [
        row_indices[starts].astype(np.int32),
        *[word_ids[starts + step] for step in range(REPEAT_WINDOW)],
    ]
    packed_keys = pa.py_buffer(np.column_stack(key_cols))
    window_ids, _ = arrays.dictionary_encode(
        pa.Array.from_buffers(
            pa.binary(4 * len(key_cols)), len(starts), [None, packed_keys]
        )
    )
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    return arrays.segment_sums(
        arrays.coverage_mask(repeated_starts, REPEAT_WINDOW, len(word_ids)), offsets
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _class_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield character class frequencies per non-blank text, in thousandths to limit the memory used by exact medians."""
    for batch in batches:
        counts = _class_counts(Texts.of(batch["text"]))
        totals = counts.sum(axis=1, keepdims=True)
        shares = np.rint(1000 * counts / np.maximum(totals, 1)).astype(np.int32)
        share_lists = pa.ListArray.from_arrays(
            np.arange(0, shares.size + 1, shares.shape[1], np.int32), shares.ravel()
        )
        has_word = totals[:, 0] > counts[:, list(CHARACTER_CLASSES).index("space")]
        yield pa.record_batch({"lang": batch["lang"], "shares": share_lists}).filter(
            has_word
        )


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the term frequency (``uses``) and document frequency (``holders``) per batch, language and word."""
    for batch in batches:
        for lang in batch["lang"].unique():
            words = Texts.of(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ).words()
            word_ids, vocabulary = words.numbered()
            word_to_term, terms = arrays.dictionary_encode(_normalize_words(vocabulary))
            term_ids = word_to_term[word_ids]
            doc_term_pairs = np.sort(
                arrays.parent_indices(words.offsets) << 32 | term_ids
            )
            doc_frequencies = np.bincount(
                doc_term_pairs[arrays.changes(doc_term_pairs)] & (2**32 - 1)
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(terms)),
                    "word": terms,
                    "uses": np.bincount(term_ids),
                    "holders": doc_frequencies,
                }
            )
