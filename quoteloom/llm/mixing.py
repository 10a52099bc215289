"""Resample sources to target mixture weights using entropy balancing. Runs entirely in the JVM.

See Hainmueller, "Entropy Balancing for Causal Effects" (2012). Among all sampling rates that meet each
source's target word count, the one with the lowest relative entropy to using every document once
is ``rate = min(max_copies, exp(tilt * size))``. A source's ``tilt`` is the dual variable of its
constraint. Each document belongs to one source, so the Hessian of the dual is diagonal and a single
aggregation computes the Newton step for all sources.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    exp,
    explode,
    floor,
    get,
    least,
    lit,
    log,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from quoteloom.llm.corpus import configure_for_text, settle
from quoteloom.llm.expressions import word_count
from quoteloom.operators.scan import numbered, running_sum, scan
from quoteloom.sources.scratch import scratch_scope

# Newton's method stops when every source's expected word count is within this relative tolerance of its target.
TOLERANCE = 1e-6

# Split each source's sampling order into this many blocks to distribute large sources across tasks.
_SAMPLING_BLOCKS = 4096

_RESULT_COLUMNS = ["size", "source_size", "target", "rate", "copies"]


def plan_mix(
    docs: DataFrame, weights: Sequence[float], volume: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Compute each document's copy count so that source word counts are proportional to ``weights``.

    Weights must be positive and are assigned round-robin to sources in code point order, nulls last.
    The total budget is ``volume`` times the corpus word count. Each source is capped at ``max_copies``
    times its own word count; the excess is redistributed to the other sources by weight.

    Returns ``docs`` with ``size`` (word count), ``source_size``, the source's ``target``, the document's
    tilted sampling ``rate`` and ``copies``, the rate rounded to meet the target. Existing columns with
    these names are replaced. Rounding is seeded by a row hash, so it is deterministic across runs and
    partitionings.

    Null is treated as its own source. A null or blank text has zero words and gets one copy. The id only
    seeds the sampling and may be null. Duplicate rows are all counted and get the same number of copies.
    Texts may be of any length, and empty input produces an empty result.
    """
    if not weights or min(weights) <= 0 or volume <= 0 or max_copies < 1:
        raise ValueError("weights, volume and max_copies must be positive")
    configure_for_text(docs.sparkSession)
    # Build a null-safe join key. The prefix sorts every named source before the null sentinel.
    source_key = coalesce(
        concat(lit("+"), col("source").cast("string")), lit("~")
    ).alias("source")
    row_hash_cols = [
        xxhash64(lit(name), "doc_id", source_key, "text").alias(name)
        for name in ("draw", "check")
    ]
    with scratch_scope():
        doc_sizes_df = docs.select(
            *row_hash_cols, source_key, word_count("text").alias("size")
        )
        distinct_docs_df = settle(
            doc_sizes_df.groupBy(*doc_sizes_df.columns).agg(
                F.sum("size").alias("words")
            )
        )
        size_histogram_df = settle(
            distinct_docs_df.groupBy("source", "size").agg(
                F.sum("words").alias("words")
            )
        )
        tilts_df = _solve_tilts(
            size_histogram_df,
            _compute_targets(size_histogram_df, weights, volume, max_copies),
            max_copies,
        )
        rates_df = distinct_docs_df.join(tilts_df, "source").withColumn(
            "rate", _sampling_rate(max_copies)
        )
        plan_df = settle(
            _round_to_copies(rates_df, max_copies).select(
                "draw", "check", *_RESULT_COLUMNS
            ),
            outlive_scope=True,
        )
    joined_df = docs.select(*row_hash_cols, struct("*").alias("row")).join(
        plan_df, ["draw", "check"]
    )
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in _RESULT_COLUMNS
    ]
    return joined_df.select(*passthrough_cols, *_RESULT_COLUMNS)


def mix(
    docs: DataFrame, weights: Sequence[float], volume: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Return the rows of ``docs`` unchanged, each repeated by its copy count from :func:`plan_mix`."""
    nested_df = docs.select("doc_id", "source", "text", struct("*").alias("document"))
    plan_df = plan_mix(nested_df, weights, volume, max_copies)
    return plan_df.select(
        "document", explode(array_repeat(lit(0), col("copies")))
    ).select("document.*")


def _compute_targets(
    size_histogram_df: DataFrame,
    weights: Sequence[float],
    volume: float,
    max_copies: int,
) -> DataFrame:
    """Compute each source's size and target word count.

    The allocation per unit of weight is increased until the uncapped sources absorb the remaining budget.
    """
    totals_df = size_histogram_df.groupBy("source").agg(
        F.sum("words").alias("source_size")
    )
    weight = get(
        lit([float(weight) for weight in weights]),
        ((col("number") - 1) % len(weights)).cast("int"),
    )
    sources_df = settle(
        numbered(totals_df, ["source"], "number").select(
            "source", "source_size", weight.alias("weight")
        )
    )

    word_cap = col("source_size") * float(max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = word_cap <= words_per_weight * col("weight")
        remaining_budget = volume * F.sum("source_size") - F.sum(
            when(is_capped, word_cap).otherwise(0)
        )
        next_words_per_weight = sources_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources_df.select(
                "source",
                "source_size",
                least(word_cap, words_per_weight * col("weight")).alias("target"),
            )
        words_per_weight = next_words_per_weight


def _sampling_rate(max_copies: int) -> Column:
    exponent = col("tilt") * col("size")
    return when(exponent < math.log(max_copies), exp(exponent)).otherwise(
        float(max_copies)
    )


def _solve_tilts(
    size_histogram_df: DataFrame, targets_df: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's ``tilt`` using Newton's method on the log of its expected word count.

    ``low`` and ``high`` bracket the solution. A step outside the bracket falls back to bisection, so the
    iteration converges even though the rate cap makes the dual only piecewise smooth.
    """
    tilt = col("tilt")
    target = col("target")
    expected = col("expected")
    is_capped = target >= max_copies * col("source_size")
    log_max_copies = lit(math.log(max_copies))
    state_df = targets_df.withColumns(
        {
            "tilt": when(is_capped, log_max_copies).otherwise(0.0),
            "low": least(log(try_divide(target, "source_size")), lit(0.0)) - 1,
            "high": log_max_copies,
        }
    )
    weighted_words = col("words") * _sampling_rate(max_copies)
    curvature = F.sum(
        when(tilt * col("size") <= log_max_copies, weighted_words * col("size"))
    )
    has_converged = F.abs(expected - target) <= TOLERANCE * target
    low = when(expected < target, tilt).otherwise(col("low"))
    high = when(expected > target, tilt).otherwise(col("high"))
    newton_tilt = tilt + log(try_divide(target, expected)) * try_divide(
        expected, "curvature"
    )
    next_tilt = (
        when(has_converged, tilt)
        .when((low < newton_tilt) & (newton_tilt < high), newton_tilt)
        .otherwise((low + high) / 2)
    )
    while True:
        dual = size_histogram_df.join(state_df, "source").groupBy(*state_df.columns)
        dual = dual.agg(
            F.sum(weighted_words).alias("expected"), curvature.alias("curvature")
        )
        step_df = settle(
            dual.withColumns(
                {"tilt": next_tilt, "low": low, "high": high, "solved": has_converged}
            )
        )
        state_df = step_df.select(*state_df.columns)
        if step_df.filter(~col("solved")).isEmpty():
            return state_df.drop("low", "high")


def _round_to_copies(rates_df: DataFrame, max_copies: int) -> DataFrame:
    """Floor the sampling rates, then round up in Pareto sampling order while within the source's target.

    The probability of rounding up follows the rate's fractional part. A long document that no longer
    fits can leave a large shortfall, so a second pass samples from all documents below ``max_copies``.
    Any remaining shortfall is filled with the single best-fitting document.
    """
    fraction = col("rate") - floor("rate")
    uniform = (shiftrightunsigned("draw", 12) + 0.5) / 2.0**52
    odds = uniform * (1 - fraction)
    floored_df = settle(
        rates_df.withColumns(
            {"copies": floor("rate"), "turn": odds / (odds + fraction * (1 - uniform))}
        )
    )
    is_below_cap = col("copies") < max_copies
    is_below_rate = col("copies") < col("rate")
    sampled_df = _sample_extra_copies(floored_df, is_below_rate, col("turn"))
    sampled_df = _sample_extra_copies(
        sampled_df,
        is_below_cap,
        when(is_below_rate, col("turn")).otherwise(1 + uniform),
    )

    candidates_df = _with_gaps(sampled_df).filter(
        is_below_cap & (col("words") > 0) & (col("words") < 2 * col("gap"))
    )
    residual = F.abs(col("gap") - col("words"))
    best_fit_df = candidates_df.groupBy("source").agg(
        F.min(struct(residual, "turn", "draw", "check")).alias("best")
    )
    extra_copies_df = best_fit_df.select(
        "best.draw", "best.check", lit(1).alias("extra")
    )
    copies = col("copies") + coalesce("extra", lit(0))
    return sampled_df.join(extra_copies_df, ["draw", "check"], "left").withColumn(
        "copies", copies.cast("int")
    )


def _sample_extra_copies(
    plan_df: DataFrame, is_eligible: Column, sort_key: Column
) -> DataFrame:
    """Add one copy to eligible documents in ``sort_key`` order while their running word total fits the source's shortfall."""
    is_candidate = is_eligible & (col("words") > 0) & (col("words") <= col("gap"))
    cumulative_words = running_sum(when(is_candidate, col("words")))
    cumulative_df = scan(
        _with_gaps(plan_df),
        ["source"],
        [sort_key, "draw", "check"],
        floor(sort_key * _SAMPLING_BLOCKS),
        offered=cumulative_words,
    )
    is_selected = is_candidate & (col("offered") <= col("gap"))
    return settle(
        cumulative_df.withColumn(
            "copies", col("copies") + is_selected.cast("int")
        ).select(*plan_df.columns)
    )


def _with_gaps(plan_df: DataFrame) -> DataFrame:
    """Add a ``gap`` column with each source's shortfall: its target minus the words sampled so far."""
    shortfall = F.max("target") - F.sum(col("words") * col("copies"))
    return plan_df.join(
        settle(plan_df.groupBy("source").agg(shortfall.alias("gap"))), "source"
    )
