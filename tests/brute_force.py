"""Brute-force reference implementations of the queries that cannot be expressed in SQL."""

from collections import defaultdict
from datetime import timedelta
from itertools import combinations
from statistics import fmean

import numpy as np

from quoteloom.plans import sql
from tests.support import to_sorted_rows, run_sql

WINDOW = timedelta(seconds=5)


def fetch_grouped_rows(
    query: str, data_dir: str, num_key_columns: int = 1
) -> dict[tuple, list[tuple]]:
    """Run a query and group its sorted rows by the first ``num_key_columns`` columns."""
    groups = defaultdict(list)
    for row in to_sorted_rows(run_sql(query, data_dir)):
        groups[row[:num_key_columns]].append(row[num_key_columns:])
    return groups


def window_returns(data_dir: str) -> dict[str, dict]:
    return {
        symbol: dict(rows)
        for (symbol,), rows in fetch_grouped_rows(
            f"SELECT * FROM {sql.WINDOW_RETURNS}", data_dir
        ).items()
    }


def exponential_averages(data_dir: str):
    query = f"SELECT symbol, window_end, average FROM {sql.WINDOW_AVERAGES}"
    for (symbol,), rows in fetch_grouped_rows(query, data_dir).items():
        fast_ema = slow_ema = rows[0][1]
        for window_end, average in rows:
            fast_ema = fast_ema + 2 / 13 * (average - fast_ema)
            slow_ema = slow_ema + 2 / 27 * (average - slow_ema)
            yield symbol, window_end, average, fast_ema, slow_ema


def price_alerts(data_dir: str):
    query = f"SELECT symbol, ingest_time, seq, price FROM {sql.DISTINCT_TICKS} WHERE price > 0"
    for (symbol,), ticks in fetch_grouped_rows(query, data_dir).items():
        reference_price = ticks[0][2]
        for time, seq, price in ticks[1:]:
            if price >= reference_price * 1.01 or price <= reference_price * 0.99:
                yield seq, symbol, time, (
                    "up" if price > reference_price else "down"
                ), price, reference_price
                reference_price = price


def simplified_lines(data_dir: str):
    def find_split_points(line, tolerance):
        (t0, p0), (t1, p1) = line[0], line[-1]
        errors = [
            abs(price - p0 - (p1 - p0) * ((time - t0) / (t1 - t0)))
            for time, price in line[1:-1]
        ]
        if not errors or (max_error := max(errors)) <= tolerance:
            return []
        split_index = next(
            index
            for index, error in enumerate(errors, 1)
            if error >= max_error * (1 - 1e-9)
        )
        return [
            *find_split_points(line[: split_index + 1], tolerance),
            line[split_index],
            *find_split_points(line[split_index:], tolerance),
        ]

    query = (
        f"SELECT stock_symbol, trade_date, trade_time, price FROM {sql.POSITIVE_PRICES}"
    )
    for (symbol, _), line in fetch_grouped_rows(query, data_dir, 2).items():
        for point in {line[0], line[-1], *find_split_points(line, 0.005 * line[0][1])}:
            yield symbol, *point


def price_levels(data_dir: str):
    def split_segments(closes):
        prices = np.array([price for _, price in closes])
        errors = {
            k: prices[:k].var() * k + prices[k:].var() * len(prices[k:])
            for k in range(10, len(prices) - 9)
        }
        if errors:
            min_error = min(errors.values())
            split_index = min(
                k for k, error in errors.items() if error <= min_error * (1 + 1e-9)
            )
            means = prices[:split_index].mean(), prices[split_index:].mean()
            if max(means) > 1.05 * min(means):
                return split_segments(closes[:split_index]) + split_segments(
                    closes[split_index:]
                )
        return [(closes[0][0], closes[-1][0], len(closes), prices.mean())]

    query = f"SELECT stock_symbol, minute_start, price FROM {sql.MINUTE_CLOSES}"
    for (symbol,), closes in fetch_grouped_rows(query, data_dir).items():
        for segment in split_segments(closes):
            yield symbol, *segment


def clipped_averages(data_dir: str):
    query = (
        f"SELECT symbol, date_trunc('hour', ingest_time), price FROM {sql.VALID_TICKS}"
    )
    for group_key, rows in fetch_grouped_rows(query, data_dir, 2).items():
        prices = inliers = np.array(rows).ravel()
        iterations = 0
        while (
            is_outlier := abs(inliers - inliers.mean())
            > 3 * inliers.std() + 1e-9 * abs(inliers.mean())
        ).any():
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        yield *group_key, len(prices), prices.mean(), len(
            inliers
        ), inliers.mean(), iterations


def cowatch_groups(data_dir: str):
    query = "SELECT symbol, subscriber_id FROM watch_events WHERE watch_action = 'add' AND symbol <> ''"
    subscribers = {
        symbol: set(subscriber_ids)
        for (symbol,), subscriber_ids in fetch_grouped_rows(query, data_dir).items()
    }
    components = {symbol: {symbol} for symbol in subscribers}
    for a, b in combinations(subscribers, 2):
        shared_count = len(subscribers[a] & subscribers[b])
        if shared_count >= 2 and 5 * shared_count >= len(
            subscribers[a] | subscribers[b]
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (symbol, len(subscribers[symbol]), min(component), len(component))
        for symbol, component in components.items()
    ]


def up_probabilities(data_dir: str):
    """Predict the last day's up-move probabilities with logistic regression.

    The model is fitted by gradient descent, scaling each step by the inverse of an upper bound on the loss Hessian.
    """
    returns = window_returns(data_dir)
    signs = defaultdict(list)
    for series in returns.values():
        for window_end, value in series.items():
            signs[window_end].append(np.sign(value))
    examples = [
        (
            symbol,
            window_end,
            value > 0,
            [
                1,
                *(np.sign(series.get(window_end - lag * WINDOW, 0)) for lag in (1, 2)),
                market_direction,
            ],
        )
        for symbol, series in returns.items()
        for window_end, value in series.items()
        for market_direction in [fmean(signs.get(window_end - WINDOW, [0]))]
        if value != 0
    ]
    days = np.array([(example[1] - WINDOW).date() for example in examples])
    x, y = (
        np.array([example[index] for example in examples], dtype=float)[
            days < days.max()
        ]
        for index in (3, 2)
    )
    weights, preconditioner = np.zeros(4), np.linalg.inv(x.T @ x / 4 + np.eye(4))
    for _ in range(500):
        weights -= preconditioner @ (
            x.T @ (1 / (1 + np.exp(-x @ weights)) - y) + weights
        )
    test_examples = [
        example
        for example, is_last_day in zip(examples, days == days.max(), strict=True)
        if is_last_day
    ]
    return [
        (*example[:3], 1 / (1 + np.exp(-weights @ example[3])))
        for example in test_examples
    ]


def factor_exposures(data_dir: str):
    query = f"SELECT stock_symbol, trade_date, arg_max(price, trade_time) FROM {sql.POSITIVE_PRICES} GROUP BY ALL"
    returns = defaultdict(dict)
    for (symbol,), closes in fetch_grouped_rows(query, data_dir).items():
        for (_, prev_close), (day, close) in zip(closes, closes[1:], strict=False):
            if prev_close / 2 <= close <= prev_close * 2:
                returns[symbol][day] = np.log(close / prev_close)
    days = sorted({day for row in returns.values() for day in row})
    matrix = np.array([[row.get(day, 0) for day in days] for row in returns.values()])
    left_vectors, singular_values, _ = np.linalg.svd(matrix, full_matrices=False)
    for index in np.flatnonzero(singular_values[:3] > 1e-6 * singular_values[0]):
        exposures = left_vectors[:, index] * singular_values[index]
        for symbol, exposure in zip(
            returns, exposures * np.sign(max(exposures, key=abs)), strict=True
        ):
            yield symbol, index + 1, exposure, singular_values[index] ** 2 / (
                matrix**2
            ).sum()


def cosine_similarities(series: dict[str, dict]) -> dict[tuple[str, str], float]:
    buckets = sorted({bucket for values in series.values() for bucket in values})
    matrix = np.array(
        [[values.get(bucket, 0) for bucket in buckets] for values in series.values()]
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = matrix @ matrix.T
    return {
        (a, b): similarities[i, j]
        for i, a in enumerate(series)
        for j, b in enumerate(series)
        if i != j
    }


def chart_edits(data_dir: str, max_points: int = 100):
    point_times = fetch_grouped_rows(
        f"SELECT channel, symbol, ingest_time FROM {sql.POINTS}", data_dir, 2
    )
    query = """SELECT DISTINCT subscriber_id, channel, connected_at, disconnected_at,
                       event_time, seq, symbol, watch_action
                   FROM watch_events JOIN subscribers USING (subscriber_id) WHERE symbol IS NOT NULL"""

    def count_points(subscriber, symbol, watched_since, event_time):
        _, channel, connected_at, disconnected_at = subscriber
        start = max(watched_since, connected_at)
        end = min(event_time, disconnected_at or event_time)
        return min(
            sum(start <= time < end for (time,) in point_times[channel, symbol]),
            max_points,
        )

    for subscriber, events in fetch_grouped_rows(query, data_dir, 4).items():
        watchlist = {}
        for event_time, seq, symbol, action in events:
            if action == "add" and symbol not in watchlist:
                watchlist[symbol], dropped_count = event_time, 0
            elif action == "remove" and symbol in watchlist:
                dropped_count = count_points(
                    subscriber, symbol, watchlist.pop(symbol), event_time
                )
            else:
                continue
            point_count = sum(
                count_points(subscriber, *watch, event_time)
                for watch in watchlist.items()
            )
            yield seq, subscriber[0], symbol, action, event_time, dropped_count, len(
                watchlist
            ), point_count


def backtests(data_dir: str):
    query = """SELECT stock_symbol, date_trunc('minute', trade_time), arg_max(trade_price::DOUBLE, trade_time)
                   FROM stored_prices WHERE isfinite(trade_price) AND trade_price > 0 GROUP BY ALL"""
    rules = [(fast, slow) for fast in (3, 5, 10) for slow in (20, 40, 80)]
    for (symbol,), rows in fetch_grouped_rows(query, data_dir).items():
        days, closes = [minute.date() for minute, _ in rows], [
            close for _, close in rows
        ]
        growth, trade_counts, was_long = (
            defaultdict(lambda: 1.0),
            defaultdict(int),
            defaultdict(bool),
        )
        for end in range(1, len(closes)):
            ratio = closes[end] / closes[end - 1]
            ratio = ratio if 0.5 <= ratio <= 2 else 1
            growth[days[end], "hold"] *= ratio
            for rule in rules:
                fast_sma, slow_sma = (
                    fmean(closes[max(end - period, 0) : end]) for period in rule
                )
                is_long = end >= rule[1] and fast_sma > 1.000000001 * slow_sma
                traded, was_long[rule] = is_long != was_long[rule], is_long
                growth[days[end], rule] *= ratio**is_long * 0.9995**traded
                trade_counts[days[end], rule] += traded
        dates = sorted(set(days))
        for day_index, day in enumerate(dates[1:], 1):
            cumulative_growth = {
                rule: np.prod(
                    [growth[prior_day, rule] for prior_day in dates[:day_index]]
                )
                for rule in rules
            }
            best_rule = min(
                rule
                for rule in rules
                if cumulative_growth[rule]
                >= max(cumulative_growth.values()) * (1 - 1e-9)
            )
            yield symbol, day, *best_rule, trade_counts[day, best_rule], growth[
                day, best_rule
            ], growth[day, "hold"]
