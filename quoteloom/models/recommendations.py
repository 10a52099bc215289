"""Symbol recommendations based on co-occurrence in other subscribers' watchlists."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    sequence,
    stack,
    struct,
    try_divide,
    when,
    xxhash64,
)

from quoteloom.analytics.cowatch import adds_of
from quoteloom.analytics.watches import EVENT_ORDER, WATCH_KEYS
from quoteloom.operators.baskets import SHORT_BASKET, repeated_pairs
from quoteloom.operators.groups import top_n
from quoteloom.operators.joins import lookup_join
from quoteloom.operators.scan import numbered
from quoteloom.sources.scratch import materialize
from quoteloom.sources.tables import save_table

NUM_RECOMMENDATIONS = 5

# Minimum symbols for a subscriber's latest add to be held out; minimum subscribers for a symbol to be recommended.
MIN_SYMBOLS = 3
MIN_AUDIENCE = 2

# A rule's confidence is shrunk as if this many more subscribers watched only its antecedent.
SHRINKAGE = 2
MIN_CONFIDENCE = 0.01

# The rules are used only if they beat the popularity baseline in validation by this many standard deviations.
MIN_LEAD = 3


@dataclass(frozen=True)
class Recommender:
    """Association rule recommender that uses symbol popularity as a tiebreaker and fallback.

    Every pair of symbols in a watchlist is counted. Symbols on exactly the same long watchlists form an
    itemset (``circle``) covered by one rule, so the cost of a long watchlist scales with its itemset pairs.

    ``rules`` holds the ``confidence`` that a subscriber watching the antecedent ``given`` adds a ``symbol``,
    or each symbol of a ``circle``. A symbol's total confidence is its own plus that of its itemset.
    ``candidates`` holds each eligible symbol's ``audience`` (subscriber count), ``popularity_rank``,
    ``circle`` and ``place`` (row number when ordered by itemset and popularity).
    """

    rules: DataFrame
    candidates: DataFrame

    @classmethod
    def fit(cls, adds: DataFrame) -> "Recommender":
        """Fit the model on distinct ``subscriber_id`` and ``symbol`` pairs."""
        size_flags = adds.groupBy("subscriber_id").agg(
            (count("*") > SHORT_BASKET).alias("is_long")
        )
        flagged = materialize(
            lookup_join(adds.select(*WATCH_KEYS), size_flags, ["subscriber_id"])
        )
        short_lists = flagged.filter(~col("is_long")).select(*WATCH_KEYS)
        long_lists = flagged.filter("is_long").select(*WATCH_KEYS)
        digest = concat_ws(
            ":",
            *[
                bit_xor(xxhash64(lit(seed), "subscriber_id"))
                for seed in ("high", "low")
            ],
        )
        itemsets = materialize(
            long_lists.groupBy("symbol").agg(
                digest.alias("circle"), count("*").alias("together")
            )
        )

        audience = col("audience")
        audiences = (
            flagged.groupBy("symbol")
            .agg(count("*").alias("audience"))
            .filter(audience >= MIN_AUDIENCE)
        )
        ranked = numbered(audiences, [-audience, "symbol"], "popularity_rank")
        ranked = ranked.join(itemsets.drop("together"), "symbol", "left").fillna(
            {"circle": ""}
        )
        candidates = materialize(
            numbered(ranked, ["circle", "popularity_rank"], "place")
        )

        cooccurrences = _count_symbol_cooccurrences(
            short_lists, long_lists
        ).unionByName(
            _count_itemset_cooccurrences(long_lists, itemsets), allowMissingColumns=True
        )
        confidence = (
            _confidence(col("together")) - _confidence(col("in_circle"))
        ).alias("confidence")
        rules = lookup_join(
            cooccurrences, audiences.withColumnRenamed("symbol", "given"), ["given"]
        )
        return cls(
            rules.select("given", "symbol", "circle", confidence).filter(
                col("confidence") > 0
            ),
            candidates,
        )

    @classmethod
    def fit_validated(cls, adds: DataFrame) -> "Recommender":
        """Like :meth:`fit`, but drop the rules unless they significantly beat popularity on held-out latest adds."""
        train, held_out = hold_out_latest(adds)
        trial_model = cls.fit(train)
        hits = [
            recommender.suggest(train)
            .join(held_out, list(WATCH_KEYS))
            .select("subscriber_id", lit(sign).alias("lead"))
            for recommender, sign in (
                (trial_model, 1),
                (trial_model.popularity_only(), -1),
            )
        ]
        hit_diffs = (
            hits[0]
            .union(hits[1])
            .groupBy("subscriber_id")
            .agg(F.sum("lead").alias("lead"))
        )
        wins, losses = hit_diffs.agg(
            count_if(col("lead") > 0), count_if(col("lead") < 0)
        ).first()
        model = cls.fit(adds)
        return (
            model
            if wins - losses > MIN_LEAD * math.sqrt(wins + losses)
            else model.popularity_only()
        )

    def save(self, folder: str) -> "Recommender":
        """Save the model and return a copy backed by the saved tables."""
        rules = save_table(self.rules, f"{folder}/rules")
        return Recommender(rules, save_table(self.candidates, f"{folder}/candidates"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Recommender":
        return cls(
            spark.read.parquet(f"{folder}/rules"),
            spark.read.parquet(f"{folder}/candidates"),
        )

    def popularity_only(self) -> "Recommender":
        return Recommender(self.rules.limit(0), self.candidates)

    def suggest(self, adds: DataFrame, k: int = NUM_RECOMMENDATIONS) -> DataFrame:
        """Return each subscriber's top ``k`` candidates by total confidence, excluding symbols already added."""
        matched_rules = adds.withColumnRenamed("symbol", "given").join(
            self.rules, "given"
        )
        # For a subscriber with n symbols, at least `k` of the n + `k` most popular ones are new.
        depths = adds.groupBy("subscriber_id").agg((count("*") + k).alias("depth"))
        ranks = depths.withColumn("popularity_rank", explode(sequence(lit(1), "depth")))
        popular = ranks.join(self.candidates, "popularity_rank").withColumn(
            "confidence", lit(0.0)
        )
        # Likewise, only an itemset's first n + `k` symbols can reach the top `k` without a symbol-level rule.
        itemset_scores = matched_rules.dropna(subset="circle").groupBy(
            "subscriber_id", "circle"
        )
        itemset_scores = itemset_scores.agg(F.sum("confidence").alias("of_circle"))
        bounds = self.candidates.groupBy("circle").agg(
            F.min("place").alias("first"), F.max("place").alias("last")
        )
        positions = explode(
            sequence("first", least("last", col("first") + col("depth") - 1))
        ).alias("place")
        top_members = lookup_join(
            itemset_scores.join(depths, "subscriber_id"), bounds, ["circle"]
        ).select("subscriber_id", positions)
        top_members = top_members.join(self.candidates, "place").select(
            *WATCH_KEYS, lit(0.0).alias("confidence")
        )
        already_added = adds.select(*WATCH_KEYS, lit(True).alias("is_owned"))
        candidate_pool = matched_rules.dropna(subset="symbol").select(
            *WATCH_KEYS, "confidence"
        )
        candidate_pool = candidate_pool.union(
            popular.select(*WATCH_KEYS, "confidence")
        ).union(top_members)
        scores = (
            candidate_pool.unionByName(already_added, allowMissingColumns=True)
            .groupBy(*WATCH_KEYS)
            .agg(
                F.sum("confidence").alias("confidence"),
                count("is_owned").alias("owned"),
            )
            .filter(col("owned") == 0)
            .join(self.candidates, "symbol")
            .join(itemset_scores, ["subscriber_id", "circle"], "left")
            .withColumn(
                "confidence", col("confidence") + coalesce("of_circle", lit(0.0))
            )
            .withColumn(
                "score",
                col("confidence") + MIN_CONFIDENCE / (1 + col("popularity_rank")),
            )
        )
        order_by = [desc("score"), asc("symbol")]
        ranked = top_n(
            scores, ["subscriber_id"], order_by, k, "suggestion_rank", salt="symbol"
        )
        return ranked.select("subscriber_id", "suggestion_rank", "symbol", "score")


def get_first_adds(watch_events: DataFrame) -> DataFrame:
    """Return the time and ``seq`` of the first add event for each subscriber and symbol."""
    first_adds = (
        adds_of(watch_events)
        .groupBy(*WATCH_KEYS)
        .agg(F.min(struct(*EVENT_ORDER)).alias("first"))
    )
    return first_adds.select(*WATCH_KEYS, "first.*")


def hold_out_latest(adds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of :func:`get_first_adds` into training rows and each subscriber's held-out latest add."""
    sort_key = struct(*EVENT_ORDER)
    latest = adds.groupBy("subscriber_id").agg(
        when(count("*") >= MIN_SYMBOLS, F.max(sort_key)).alias("latest")
    )
    is_held_out = sort_key.eqNullSafe(col("latest")).alias("is_held")
    flagged = materialize(
        lookup_join(adds, latest, ["subscriber_id"]).select(*adds.columns, is_held_out)
    )
    return flagged.filter(~col("is_held")).drop("is_held"), flagged.filter(
        "is_held"
    ).select(*WATCH_KEYS)


def train_and_test(watch_events: DataFrame, folder: str) -> DataFrame:
    """Fit and save a ``model``, save ``hit_rates`` for it and the popularity baseline, and return its suggestions."""
    train, held_out = hold_out_latest(get_first_adds(watch_events))
    model = Recommender.fit_validated(train).save(f"{folder}/model")

    def evaluate(recommender: Recommender) -> DataFrame:
        labels = held_out.withColumn("is_hit", lit(True))
        return (
            recommender.suggest(train)
            .join(labels, list(WATCH_KEYS), "left")
            .fillna({"is_hit": False})
        )

    def count_hits(model_name: str, suggestions: DataFrame) -> DataFrame:
        return suggestions.agg(
            lit(model_name).alias("model"), count_if("is_hit").alias("hit_count")
        )

    suggestions = save_table(evaluate(model), f"{folder}/suggestions")
    metrics = count_hits("cowatch", suggestions).union(
        count_hits("popularity", evaluate(model.popularity_only()))
    )
    metrics = metrics.withColumn("held_out_count", lit(held_out.count()))
    save_table(
        metrics.withColumn("hit_rate", try_divide("hit_count", "held_out_count")),
        f"{folder}/hit_rates",
    )
    return suggestions.select(
        "subscriber_id", "suggestion_rank", "symbol", "score", "is_hit"
    )


def _count_symbol_cooccurrences(
    short_lists: DataFrame, long_lists: DataFrame
) -> DataFrame:
    """Count total and long-watchlist co-occurrences for each symbol pair that shares a short watchlist."""
    pairs = short_lists.withColumnRenamed("symbol", "given").join(
        short_lists, "subscriber_id"
    )
    pairs = materialize(
        pairs.filter(col("given") != col("symbol")).groupBy("given", "symbol").count()
    )
    long_pairs = pairs.join(
        long_lists.withColumnRenamed("symbol", "given"), "given"
    ).join(long_lists, list(WATCH_KEYS))
    long_counts = long_pairs.groupBy("given", "symbol").agg(
        count("*").alias("in_circle")
    )
    support_count = (col("count") + coalesce("in_circle", lit(0))).alias("together")
    return pairs.join(long_counts, ["given", "symbol"], "left").select(
        "given", "symbol", support_count, "in_circle"
    )


def _count_itemset_cooccurrences(
    long_lists: DataFrame, itemsets: DataFrame
) -> DataFrame:
    """Count the long watchlists containing both the symbol ``given`` and an itemset, including its own itemset."""
    memberships = (
        lookup_join(long_lists, itemsets, ["symbol"])
        .select("subscriber_id", "circle")
        .distinct()
    )
    both_directions = stack(lit(2), "item_a", "item_b", "item_b", "item_a").alias(
        "circle", "other"
    )
    pairs = repeated_pairs(materialize(memberships.toDF("basket", "item"))).select(
        both_directions, "basket_count"
    )
    cross_itemset_counts = itemsets.join(pairs, "circle").select(
        "symbol", "other", "basket_count"
    )
    return itemsets.union(cross_itemset_counts).withColumnRenamed("symbol", "given")


def _confidence(support_count: Column) -> Column:
    """Return a rule's shrunk confidence, or zero if its support or confidence is below the minimum."""
    confidence = support_count / (col("audience") + SHRINKAGE)
    return when(
        (support_count >= MIN_AUDIENCE) & (confidence >= MIN_CONFIDENCE), confidence
    ).otherwise(0.0)
