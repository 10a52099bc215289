"""Tests for sketch error bounds and the accuracy of fitted models."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from quoteloom import schemas
from quoteloom.analytics import sketches
from quoteloom.analytics.similarity import NeighbourSearch
from quoteloom.models import clusters, factors, recommendations, volatility
from quoteloom.plans import estimates, sql
from quoteloom.sources.scratch import materialize
from quoteloom.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    to_sorted_rows,
    run_sql,
    table,
)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    daily_prices = brute_force.fetch_grouped_rows(
        f"SELECT symbol, ingest_time::DATE, price FROM {sql.VALID_TICKS}", data_dir, 2
    )
    actual = to_sorted_rows(estimates.approx_price_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (*key, len(prices)) for key, prices in daily_prices.items()
    ]
    for symbol, day, count, *quantiles in actual:
        for probability, price in zip((0.05, 0.5, 0.95), quantiles, strict=True):
            ranks = range(
                bisect_left(daily_prices[symbol, day], (price,)) + 1,
                bisect_right(daily_prices[symbol, day], (price,)) + 1,
            )
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_approx_distinct_trades_are_within_error_bound(spark, data_dir):
    statement = f"""SELECT symbol, coalesce(day::VARCHAR, 'all'), count(*), count(DISTINCT trade_time)
                    FROM (SELECT *, ingest_time::DATE AS day FROM {sql.VALID_TICKS}) GROUP BY symbol, ROLLUP (day)"""
    actual = to_sorted_rows(estimates.approx_distinct_trades(spark, data_dir))
    for estimated, exact in zip(
        actual, to_sorted_rows(run_sql(statement, data_dir)), strict=True
    ):
        assert estimated[:3] == exact[:3]
        assert abs(estimated[3] - exact[3]) <= 0.05 * exact[3] + 1


def test_heavy_hitters_are_detected_when_symbols_outnumber_counters(spark):
    symbol_expr = """CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 300 IN (1, 2, 4) THEN 'percent'
                WHEN id % 300 = 5 THEN 'light' ELSE string(id) END AS symbol"""
    ticks = spark.range(300_000).selectExpr(
        symbol_expr, "timestamp_millis(id) AS ingest_time"
    )
    missing_symbol_df = table(
        spark,
        [(None, timestamp_at(0)), ("", timestamp_at(0))],
        "symbol STRING, ingest_time TIMESTAMP",
    )
    actual = {
        row[1]: row[2:]
        for row in to_sorted_rows(
            sketches.heavy_hitter_symbols(ticks.union(missing_symbol_df))
        )
    }
    assert actual == {
        "third": (pytest.approx(100_000, abs=300), 300_000),
        "percent": (pytest.approx(3_000, abs=300), 300_000),
    }


def assert_neighbour_recall(actual, series):
    cosines = brute_force.cosine_similarities(series)
    exact_neighbours = defaultdict(list)
    actual_neighbours = defaultdict(list)
    for (symbol, neighbour), cosine in sorted(
        cosines.items(), key=lambda entry: (-round(entry[1], 12), entry[0])
    ):
        if cosine >= 0.3 and len(exact_neighbours[symbol]) < 5:
            exact_neighbours[symbol].append((symbol, neighbour))
    for symbol, neighbour, rank, cosine in actual:
        assert (
            cosine == pytest.approx(cosines[symbol, neighbour], abs=1e-10)
            and cosine >= 0.3
        )
        actual_neighbours[symbol].append((-cosine, neighbour, rank))
    assert all(
        [row[2] for row in sorted(rows)] == [1, 2, 3, 4, 5][: len(rows)]
        for rows in actual_neighbours.values()
    )
    expected_pairs = {pair for pairs in exact_neighbours.values() for pair in pairs}
    assert (
        len(expected_pairs & {row[:2] for row in actual})
        >= 0.9 * len(expected_pairs)
        > 0
    )


def test_neighbour_recall_with_split_cells_and_duplicate_vectors(spark):
    rng = np.random.default_rng(5)
    slots = rng.choice(10**6, 300, replace=False).tolist()
    sectors = rng.normal(size=(10, 300))
    vectors = [sectors[n % 10] + 1.2 * rng.normal(size=300) for n in range(100)]
    series = {
        f"S{n:03}": dict(zip(slots, v, strict=True))
        for n, v in enumerate(vectors + vectors[:1] * 50)
    }
    rows = [
        (symbol, slot, value)
        for symbol, values in series.items()
        for slot, value in values.items()
    ]
    neighbours_df = NeighbourSearch(tile_size=16).run(
        table(spark, rows, "symbol STRING, slot BIGINT, r DOUBLE"), "r"
    )
    assert_neighbour_recall(to_sorted_rows(neighbours_df), series)


def test_candidate_pair_count_scales_near_linearly(spark):
    def count_candidate_pairs(num_symbols):
        returns = spark.range(num_symbols * 200).selectExpr(
            "string(id DIV 200) AS symbol",
            "id % 200 AS slot",
            "(hash(id DIV 2000, id % 200) + 0.7 * hash(id)) / 1e9 AS r",
        )
        search = NeighbourSearch()
        cells = search.visits(materialize(search.sketches(returns, "r"))).groupBy(
            "cell"
        )
        return sum(
            pair_count
            for _, pair_count in cells.agg(
                F.count("*") * count_if("is_resident")
            ).collect()
        )

    small_count = count_candidate_pairs(500)
    large_count = count_candidate_pairs(2_000)
    assert large_count < 0.1 * 2_000**2 and large_count < 4**1.5 * small_count


def test_market_factors_match_numpy_svd_on_long_history(spark, folder):
    rng = np.random.default_rng(1)
    num_symbols = 45
    num_dates = 12_000
    returns = (
        rng.normal(size=(num_symbols, 3)) * [3, 2, 1] @ rng.normal(size=(3, num_dates))
    )
    returns += rng.normal(size=(num_symbols, num_dates))
    closes = np.exp(np.cumsum(returns, axis=1) / 1_000).astype(np.float32)
    symbol_ids, days = np.indices(closes.shape).reshape(2, -1)
    timestamps = pa.array(days * 86_400 * 10**6, pa.timestamp("us", "UTC"))
    prices = spark.createDataFrame(
        pa.table(
            {
                "stock_symbol": symbol_ids,
                "trade_time": timestamps,
                "trade_price": closes.ravel(),
            }
        )
    )

    left_vectors, singular_values, _ = np.linalg.svd(
        np.diff(np.log(closes.astype(float))), full_matrices=False
    )
    exposures = (
        left_vectors
        * singular_values
        * np.sign(left_vectors[abs(left_vectors).argmax(axis=0), range(num_symbols)])
    )
    expected = [
        (n, k + 1, exposures[n, k], singular_values[k] ** 2 / sum(singular_values**2))
        for n in range(num_symbols)
        for k in range(3)
    ]
    assert_rows_equal(
        factors.fit_market_factors(prices, folder), expected, tolerance=1e-7
    )


class TestClusters:
    BEHAVIOUR = "symbol INT, mean_move DOUBLE, flat_share DOUBLE"

    @staticmethod
    def standardized(rows):
        points = np.array([row[-3:-1] for row in rows])
        return (points - points.mean(axis=0)) / points.std(axis=0), np.array(
            [row[-1] for row in rows]
        )

    def test_assigns_each_symbol_to_nearest_centroid(self, spark, data_dir):
        actual = to_sorted_rows(estimates.symbol_clusters(spark, data_dir))
        statement = f"""SELECT symbol, count(*), avg(abs(r)), avg((r = 0)::INT)
                        FROM {sql.WINDOW_RETURNS} GROUP BY symbol HAVING count(*) >= 10"""
        assert_rows_equal([row[:-1] for row in actual], run_sql(statement, data_dir))
        points, labels = self.standardized(actual)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(4)]
        )
        assert (
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        ).all()

    def test_finds_optimal_clustering_for_small_input(self, spark, folder):
        rows = [
            (n, *point)
            for n, point in enumerate(np.random.default_rng(2).random((8, 2)))
        ]
        points, labels = self.standardized(
            to_sorted_rows(
                clusters.cluster_symbols(table(spark, rows, self.BEHAVIOUR), folder)
            )
        )

        def compute_inertia(assignments):
            return sum(
                points[assignments == label].var(axis=0).sum()
                * sum(assignments == label)
                for label in set(assignments)
            )

        assert compute_inertia(labels) == pytest.approx(
            min(
                compute_inertia(np.array([0, *rest]))
                for rest in product(range(4), repeat=7)
            )
        )
        assert spark.read.parquet(f"{folder}/centres").count() == 4

    @pytest.mark.parametrize(
        ("moves", "count"),
        [([1] * 3, 1), ([1, 1, 2], 2), ([1, 1.001, 1.002, 1.002, 900], 4)],
    )
    def test_low_cardinality_input_yields_one_cluster_per_distinct_point(
        self, spark, folder, moves, count
    ):
        features_df = table(
            spark, [(n, move, 0.1) for n, move in enumerate(moves)], self.BEHAVIOUR
        )
        actual = to_sorted_rows(
            clusters.cluster_symbols(features_df, folder)
            .select("cluster_no", "mean_move")
            .distinct()
        )
        assert [cluster_no for cluster_no, _ in actual] == list(range(count))


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_recommendations_exclude_watched_symbols_and_beat_popularity_baseline(
    spark, request, folder, data
):
    data_dir = request.getfixturevalue(data)
    statement = """SELECT subscriber_id, event_time, seq, symbol
                   FROM watch_events WHERE watch_action = 'add' AND symbol <> ''"""
    events = brute_force.fetch_grouped_rows(statement, data_dir)
    train = {
        subscriber_id: list(dict.fromkeys(row[2] for row in rows))
        for (subscriber_id,), rows in events.items()
    }
    held_out = {
        subscriber_id: symbols.pop()
        for subscriber_id, symbols in train.items()
        if len(symbols) >= 3
    }
    subscriber_counts = Counter(
        symbol for symbols in train.values() for symbol in symbols
    )
    candidates = sorted(
        (s for s in subscriber_counts if subscriber_counts[s] >= 2),
        key=lambda s: (-subscriber_counts[s], s),
    )
    eligible = {
        subscriber_id: [s for s in candidates if s not in symbols]
        for subscriber_id, symbols in train.items()
    }

    actual = to_sorted_rows(
        recommendations.train_and_test(
            read_table(spark, data_dir, "watch_events"), folder
        )
    )
    for subscriber_id, symbols in eligible.items():
        rows = [row[1:] for row in actual if row[0] == subscriber_id]
        assert [row[0] for row in rows] == [1, 2, 3, 4, 5][: len(symbols)]
        assert len({row[1] for row in rows} & set(symbols)) == len(rows)
        assert [row[2] for row in rows] == sorted(
            (row[2] for row in rows), reverse=True
        )
        assert [row[3] for row in rows] == [
            row[1] == held_out.get(subscriber_id) for row in rows
        ]

    hits = sum(row[4] for row in actual)
    baseline_hits = sum(
        symbol in eligible[subscriber_id][:5]
        for subscriber_id, symbol in held_out.items()
    )
    report = spark.read.parquet(f"{folder}/hit_rates").select(
        "model", "hit_count", "held_out_count"
    )
    assert_rows_equal(
        report,
        [
            ("cowatch", hits, len(held_out)),
            ("popularity", baseline_hits, len(held_out)),
        ],
    )
    assert len(held_out) < 100 or hits > baseline_hits
    assert recommendations.Recommender.load(
        spark, f"{folder}/model"
    ).candidates.count() == len(candidates)


@pytest.mark.parametrize("seed", range(3))
def test_recommender_falls_back_to_popularity_when_rules_are_uninformative(spark, seed):
    rng = np.random.default_rng(seed)
    weights = 1 / np.arange(1, 201)
    watchlists = [
        rng.choice(200, 5, replace=False, p=weights / weights.sum())
        for _ in range(1_000)
    ]
    events = [
        (5 * subscriber_id + n, subscriber_id, f"S{symbol_id}", "add", timestamp_at(n))
        for subscriber_id, watchlist in enumerate(watchlists)
        for n, symbol_id in enumerate(watchlist)
    ]
    train, _ = recommendations.hold_out_latest(
        recommendations.get_first_adds(table(spark, events, schemas.WATCH_EVENTS))
    )
    assert recommendations.Recommender.fit_validated(train).rules.isEmpty()


def test_recommendations_count_all_cooccurrences_in_long_watchlists(spark):
    rng = np.random.default_rng(0)
    lengths = [200, 150, 90, 70, 64, 40, 30, 30, 20, *[3] * 20, 1]
    watchlists = [
        [f"S{symbol_id}" for symbol_id in rng.choice(250, length, replace=False)]
        for length in lengths
    ]
    events = [
        (250 * subscriber_id + n, subscriber_id, s, "add", timestamp_at(n))
        for subscriber_id, watchlist in enumerate(watchlists)
        for n, s in enumerate(watchlist)
    ]
    subscriber_counts = Counter(
        symbol for watchlist in watchlists for symbol in watchlist
    )
    pair_counts = Counter(
        pair for watchlist in watchlists for pair in permutations(watchlist, 2)
    )
    candidates = sorted(
        (s for s in subscriber_counts if subscriber_counts[s] >= 2),
        key=lambda s: (-subscriber_counts[s], s),
    )

    def score(watchlist, symbol):
        confidences = [
            pair_counts[antecedent, symbol] / (subscriber_counts[antecedent] + 2)
            for antecedent in watchlist
            if pair_counts[antecedent, symbol] >= 2
        ]
        return sum(confidences) + 0.01 / (2 + candidates.index(symbol))

    expected = [
        (subscriber_id, rank, symbol, pytest.approx(score(watchlist, symbol)))
        for subscriber_id, watchlist in enumerate(watchlists)
        for rank, symbol in enumerate(
            sorted(
                set(candidates) - set(watchlist), key=lambda s: -score(watchlist, s)
            )[:5],
            1,
        )
    ]
    first_adds_df = recommendations.get_first_adds(
        table(spark, events, schemas.WATCH_EVENTS)
    )
    actual = to_sorted_rows(
        recommendations.Recommender.fit(first_adds_df).suggest(first_adds_df)
    )
    assert sum(row in expected for row in actual) == len(actual) == len(expected)


class TestVolatility:
    @staticmethod
    def simulate(symbol, alpha, beta, last_return=0.0):
        rng = np.random.default_rng(4)
        variance = 1.0
        price = 100.0
        for day, minute in product(range(30), range(300)):
            scaled_return = rng.normal() * math.sqrt(variance)
            variance = 1 - alpha - beta + alpha * scaled_return**2 + beta * variance
            price *= math.exp(scaled_return / 1_000)
            yield symbol, timestamp_at(day * 86_400 + minute * 60), price
        yield symbol, timestamp_at(29 * 86_400 + 300 * 60), price * math.exp(
            last_return
        )

    def test_recovers_garch_parameters_from_simulated_prices(self, spark, folder):
        rows = [
            *self.simulate("calm", 0.12, 0.82),
            *self.simulate("jumpy", 0.25, 0.42),
            *self.simulate("shaken", 0.12, 0.82, last_return=0.01),
            *self.simulate("steady", 0, 0),
            *(("flat", timestamp_at(60 * n), 5.0) for n in range(99)),
            ("thin", timestamp_at(0), 5.0),
            *(
                ("steady", timestamp_at(-60 * n), price)
                for n, price in enumerate([None, math.nan, -1.0, 1e4], 1)
            ),
        ]
        forecasts = volatility.fit_and_forecast(
            table(spark, rows, schemas.STORED_PRICES), folder
        )
        calm, flat, jumpy, shaken, steady, thin = forecasts.orderBy(
            "stock_symbol"
        ).collect()
        assert (calm.alpha, calm.beta) == pytest.approx((0.12, 0.82), abs=0.05)
        assert (jumpy.alpha, jumpy.beta) == pytest.approx((0.25, 0.42), abs=0.04)
        assert (
            flat.value_at_risk,
            thin.return_count,
            thin.alpha,
            thin.value_at_risk,
        ) == (0, 0, None, None)
        assert steady.alpha <= 0.02
        assert steady.forecast_volatility == pytest.approx(
            math.sqrt(300) / 1_000, rel=0.05
        )
        assert shaken.forecast_volatility > shaken.usual_volatility
        assert 0 < calm.value_at_risk < shaken.value_at_risk < 1

    def test_log_likelihoods_match_garch_recurrence(self):
        squared_returns_by_day = [np.array([0.5, 3.0, 0.0]), np.array([2.0])]
        candidates = [(0.0, 0.0), (0.1, 0.8), (0.4, 0.59)]
        alphas, betas = np.array([candidates] * len(squared_returns_by_day)).transpose(
            2, 0, 1
        )
        log_likelihoods, variances = volatility.evaluate_garch_by_day(
            squared_returns_by_day, alphas, betas, 1.5
        )
        for (day, squared_returns), (candidate_idx, (alpha, beta)) in product(
            enumerate(squared_returns_by_day), enumerate(candidates)
        ):
            log_likelihood, variance = 0.0, 1.5
            for squared_return in squared_returns:
                log_likelihood -= (math.log(variance) + squared_return / variance) / 2
                variance = 1 - alpha - beta + alpha * squared_return + beta * variance
            assert (
                log_likelihoods[day, candidate_idx],
                variances[day, candidate_idx],
            ) == pytest.approx((log_likelihood, variance))

    def test_forecasts_are_finite_on_dirty_prices(self, spark, data_dir):
        forecasts = to_sorted_rows(estimates.volatility_forecast(spark, data_dir))
        priced_symbols_sql = "SELECT DISTINCT stock_symbol FROM stored_prices WHERE isfinite(trade_price) AND trade_price > 0"
        assert_rows_equal(
            [row[:1] for row in forecasts], run_sql(priced_symbols_sql, data_dir)
        )
        risks = [
            risk
            for *_, baseline_volatility, _, risk in forecasts
            if baseline_volatility and risk is not None
        ]
        assert risks and all(0 < risk < 1 for risk in risks)
        assert all(
            (row[-1] is None) == (row[2] < volatility.MIN_RETURNS) for row in forecasts
        )
