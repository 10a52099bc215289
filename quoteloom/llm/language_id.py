"""Language identification with error-correcting output codes.

Each language is assigned a binary codeword, and each bit is predicted by a naive Bayes classifier over
hashed byte n-grams. Decoding selects the language whose codeword has the lowest loss, weighting each
bit by its training accuracy for that language. See Escalera, Pujol and Radeva, "On the
Decoding Process in Ternary Error-Correcting Output Codes" (2010).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count_if,
    inline,
    make_valid_utf8,
    shiftrightunsigned,
    when,
    xxhash64,
)

from quoteloom.llm import arrays
from quoteloom.llm.arrays import Texts
from quoteloom.llm.corpus import broadcast, configure_for_text, settle
from quoteloom.sources.scratch import scratch_scope

UNDETERMINED = "und"

NGRAM_BYTES = (2, 3, 4)
HASH_BITS = 16

# Approximate cap on the number of training texts per language.
TRAINING_TEXTS = 10_000

# N-gram count at which a text's margin is shrunk to half that of a very long text.
_SHRINKAGE_NGRAMS = 30

# Target margin for a typical training text, on the log-odds scale used by the loss.
_TYPICAL_MARGIN = 8.0

# Use an exhaustive code (one bit per binary split) for up to this many languages.
_FEW_LANGUAGES = 6

_NGRAMS_PER_TILE = 256
_SCORE_BATCH_SIZE = 2**21

_LETTERS_AND_SPACES = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """``codewords`` and ``reliability`` have shape (languages, bits); ``weights`` has shape (bits, n-gram hashes)."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted logistic loss for each text (rows) and codeword (columns)."""
        return sum(
            np.einsum(
                "tb,lb->tl",
                np.logaddexp(0, -sign * margins),
                self.reliability * (self.codewords == sign),
            )
            for sign in (1, -1)
        )


def codewords(num_languages: int) -> np.ndarray:
    """Build well-separated +1/-1 codewords: exhaustive for few languages, otherwise chosen by random search."""
    if num_languages <= _FEW_LANGUAGES:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.resize([1, -1], num_languages)[:, None],
        math.ceil(10 * math.log2(num_languages)),
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(50))
    return min(candidates, key=_max_codeword_similarity)


def train_language_model(
    labelled_df: DataFrame, texts_per_language: int = TRAINING_TEXTS
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows where either is null or the text has no letters.

    Languages with more than ``texts_per_language`` texts are downsampled to about that many by hashing
    the text. One pass over the sample counts n-grams, and a second evaluates each classifier.

    Every label is included, however rare. N-gram counts stay on the executors, and only their
    per-bit aggregates are collected to the driver.
    """
    spark = configure_for_text(labelled_df.sparkSession)
    valid_df = labelled_df.select(
        col("lang").cast("string").alias("lang"), _sanitized_text().alias("text")
    ).dropna()
    sizes = dict(valid_df.groupBy("lang").count().collect())
    languages = sorted(sizes)
    code = codewords(len(sizes))
    if len(languages) < 2:
        return LanguageModel(
            languages,
            code,
            np.zeros((0, 2**HASH_BITS), np.float32),
            np.zeros(code.shape),
        )

    labels = pa.table(
        {
            "lang": languages,
            "language": range(len(languages)),
            "size": [sizes[n] for n in languages],
        }
    )
    indexed_df = valid_df.join(F.broadcast(spark.createDataFrame(labels)), "lang")
    uniform_hash = shiftrightunsigned(xxhash64("text"), 11) / 2.0**53
    sample_df = indexed_df.filter(
        uniform_hash * col("size") < texts_per_language
    ).select(col("language").cast("int"), "text")
    weights = _fit_bit_weights(sample_df, code)

    margins_df = sample_df.mapInArrow(
        partial(_emit_margins, spark.sparkContext.broadcast(weights)),
        "language INT, bit INT, margin DOUBLE",
    )
    # Sum in fixed point so the result does not depend on row order.
    mean_abs_margin = F.sum((F.abs("margin") * 1e6).cast("long")) / 1e6 / F.count("*")
    positive_rate = (count_if(col("margin") > 0) + 1) / (F.count("*") + 2)
    metrics_df = margins_df.groupBy("language", "bit").agg(
        positive_rate, mean_abs_margin
    )
    positive_rates = np.full(code.shape, 0.5)
    mean_abs_margins = np.zeros(code.shape)
    language, bit, rates, means = (
        column.to_numpy() for column in metrics_df.toArrow().columns
    )
    positive_rates[language, bit], mean_abs_margins[language, bit] = rates, means
    accuracy = np.where(code > 0, positive_rates, 1 - positive_rates)
    # Each incorrect language trails by about half the margin. Grow it with their number to bound their total odds.
    target_margin = _TYPICAL_MARGIN + 2 * math.log(
        max(len(languages) / _FEW_LANGUAGES, 1)
    )
    scales = target_margin / np.maximum(mean_abs_margins.mean(axis=0), 1e-6)
    scaled_weights = (weights * scales[:, None]).astype(np.float32)
    return LanguageModel(
        languages, code, scaled_weights, accuracy / accuracy.sum(axis=1, keepdims=True)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.1
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, replacing existing columns with those names.

    Predictions depend only on the full ``text``, so other columns have no effect and duplicate rows get the
    same result. A text is ambiguous if its top two scores differ by less than ``min_score_gap``; ties go to
    the first language by name. Texts that are null or have no letters are labelled ``und`` and ambiguous with
    score 0, as are all texts if the model has no languages. Empty input gives an empty result.
    """
    output_names = ["lang_pred", "score", "ambiguous"]
    passthrough_cols = [
        docs[f"`{name}`"] for name in docs.columns if name.lower() not in output_names
    ]
    return docs.select(
        *passthrough_cols, inline(array(_predict_language(docs, model, min_score_gap)))
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.1
) -> DataFrame:
    """Drop rows that :func:`identify_languages` would flag as ambiguous, keeping the rest unchanged."""
    return docs.filter(~_predict_language(docs, model, min_score_gap)["ambiguous"])


def _predict_language(
    docs: DataFrame, model: LanguageModel, min_score_gap: float
) -> Column:
    model_bc = broadcast(configure_for_text(docs.sparkSession), model)

    @arrow_udf("lang_pred STRING, score DOUBLE, ambiguous BOOLEAN")
    def predict(texts: pa.Array) -> pa.Array:
        chunk_size = max(_SCORE_BATCH_SIZE // max(len(model_bc.value.languages), 1), 1)
        chunks = [
            texts[start : start + chunk_size]
            for start in range(0, max(len(texts), 1), chunk_size)
        ]
        return pa.concat_arrays(
            [_decode(model_bc.value, chunk, min_score_gap) for chunk in chunks]
        )

    return predict(_sanitized_text())


def _sanitized_text() -> Column:
    """Return ``text`` as valid UTF-8, or null if it contains no letters."""
    text = col("text").cast("string")
    return when(text.rlike(r"\p{L}"), make_valid_utf8(text))


def _decode(model: LanguageModel, texts: pa.Array, min_score_gap: float) -> pa.Array:
    losses = model.losses(_compute_margins(model.weights, texts))
    odds = np.exp(losses.min(axis=1, keepdims=True, initial=np.inf) - losses)
    # Two leading zero columns are placeholders for "undetermined" and for a missing runner-up.
    scores = np.zeros((len(texts), 2 + len(model.languages)))
    scores[:, 2:] = (
        odds
        / odds.sum(axis=1, keepdims=True)
        * texts.is_valid().to_numpy(zero_copy_only=False)[:, None]
    )
    runner_up, best = np.sort(scores, axis=1)[:, -2:].T
    names = pa.array([UNDETERMINED, UNDETERMINED, *model.languages]).take(
        scores.argmax(axis=1)
    )
    ambiguous = (best - runner_up < min_score_gap) | (best == 0)
    return pa.StructArray.from_arrays(
        [names, pa.array(best), pa.array(ambiguous)],
        ["lang_pred", "score", "ambiguous"],
    )


def _hash_ngrams(column: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return one array of hashes per n-gram length, and the per-text offsets shared by those arrays.

    Texts are lowercased, and non-letter ASCII characters become spaces. N-grams starting with two
    spaces are skipped, so none crosses the padding into the next text.
    """
    lowered = pc.utf8_lower(column.cast(pa.string()).fill_null(""))
    texts = Texts.of(pc.binary_join_element_wise(" ", lowered, "   ", ""))
    letters = np.append(
        texts.translate(_LETTERS_AND_SPACES), np.frombuffer(b"    ", np.uint8)
    )
    is_letter = letters != ord(" ")
    starts = np.flatnonzero(is_letter[:-4] | is_letter[1:-3])
    windows = np.ndarray(len(texts.data), "<u4", letters, strides=(1,)).copy()[starts]
    multiplier = np.uint32(arrays.GOLDEN_RATIO_64 >> 32)
    ngrams = [windows & np.uint32(256**length - 1) for length in NGRAM_BYTES]
    hashes = [
        (ngram * multiplier >> np.uint32(32 - HASH_BITS)).astype(np.intp)
        for ngram in ngrams
    ]
    return hashes, np.searchsorted(starts, texts.offsets)


def _compute_margins(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return the mean log-odds per n-gram for each text and classifier, shrunk towards zero for short texts."""
    hashes, offsets = _hash_ngrams(texts)
    sums = np.zeros((len(texts), len(weights)))
    for bit, bit_weights in enumerate(weights):
        for ngram_hashes in hashes:
            sums[:, bit] += arrays.segment_sums(bit_weights.take(ngram_hashes), offsets)
    return sums / (len(hashes) * np.diff(offsets)[:, None] + _SHRINKAGE_NGRAMS)


def _max_codeword_similarity(code: np.ndarray) -> float:
    """Return the largest dot product between the codewords of two different languages."""
    rows = code.astype(np.float32)
    chunk_size = max(_SCORE_BATCH_SIZE // len(code), 1)
    max_similarity = -math.inf
    for start in range(0, len(rows), chunk_size):
        similarities = rows[start : start + chunk_size] @ rows[start:].T
        np.fill_diagonal(similarities, -np.inf)
        max_similarity = max(max_similarity, similarities.max())
    return max_similarity


def _fit_bit_weights(sample_df: DataFrame, code: np.ndarray) -> np.ndarray:
    """For each bit, compute the log-ratio of each n-gram's mean relative frequency in +1 versus -1 languages."""
    # Quantise frequencies to multiples of this step so their sums do not depend on row order.
    step = 2.0 ** (len(code).bit_length() - 53)

    def fit_tile(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        class_masks, totals = masks_and_totals_bc.value
        sums = np.zeros((_NGRAMS_PER_TILE, class_masks.shape[1]))
        for batch in batches:
            language, ngram, count = (
                batch[name].to_numpy() for name in ("language", "ngram", "count")
            )
            batch_languages, language_idx = np.unique(language, return_inverse=True)
            frequencies = np.zeros((_NGRAMS_PER_TILE, len(batch_languages)))
            frequencies[ngram % _NGRAMS_PER_TILE, language_idx] = (
                np.rint(count / totals[language] / step) * step
            )
            sums += frequencies @ class_masks[batch_languages]
        pooled = np.add(*np.hsplit(sums, 2))[:, :1] / len(class_masks)
        # Smoothing towards the pooled frequency bounds each n-gram's weight and gives unseen n-grams zero weight.
        positive, negative = np.hsplit(
            sums / class_masks.sum(axis=0) + 0.05 * pooled + 1e-9, 2
        )
        yield pa.record_batch(
            {
                "first": [key[0].as_py()],
                "tile": [np.log(positive / negative).astype("f4").tobytes()],
            }
        )

    weights = np.zeros((code.shape[1], 2**HASH_BITS), np.float32)
    with scratch_scope():
        partial_counts_df = sample_df.mapInArrow(
            _count_ngrams, "language BIGINT, ngram BIGINT, count BIGINT"
        )
        counts_df = settle(
            partial_counts_df.groupBy("language", "ngram").agg(
                F.sum("count").alias("count")
            )
        )
        totals_by_language = dict(
            counts_df.groupBy("language").agg(F.sum("count")).collect()
        )
        totals = np.array(
            [totals_by_language.get(language, 0) for language in range(len(code))]
        )
        masks_and_totals_bc = sample_df.sparkSession.sparkContext.broadcast(
            (np.hstack([code > 0, code < 0]), totals)
        )
        tiles = counts_df.withColumn(
            "first", col("ngram") - col("ngram") % _NGRAMS_PER_TILE
        ).groupBy("first")
        for start, tile in tiles.applyInArrow(
            fit_tile, "first BIGINT, tile BINARY"
        ).collect():
            weights[:, start : start + _NGRAMS_PER_TILE] = (
                np.frombuffer(tile, "f4").reshape(_NGRAMS_PER_TILE, -1).T
            )
    masks_and_totals_bc.unpersist()
    return weights


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            hashes, _ = _hash_ngrams(
                batch["text"].filter(pc.equal(batch["language"], language))
            )
            counts = sum(
                np.bincount(ngram_hashes, minlength=2**HASH_BITS)
                for ngram_hashes in hashes
            )
            seen = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "language": np.full_like(seen, language),
                    "ngram": seen,
                    "count": counts[seen],
                }
            )


def _emit_margins(
    weights: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bit, margins in enumerate(_compute_margins(weights.value, batch["text"]).T):
            bits = np.full(len(margins), bit, np.int32)
            yield pa.record_batch(
                {"language": batch["language"], "bit": bits, "margin": margins}
            )
