"""Test queries that cannot be expressed in SQL, using brute-force references or exact round trips."""

import json

import pytest
from pyspark.sql.functions import expr

from quoteloom.analytics import levels, outliers
from quoteloom.functions.summaries import extract_points
from quoteloom.maintenance.backfill import BackfilledSummaries
from quoteloom.maintenance.prices import merge_outcomes, merge_quotes
from quoteloom.maintenance.series import delete_unwatched
from quoteloom.plans import jobs, prices, quality, sql, streams, summaries, topics
from quoteloom.plans.catalog import get_query_sql
from quoteloom.sources.prices import PriceTable
from quoteloom.sources.tables import read_table
from quoteloom.sources.topics import open_quarantine_log
from quoteloom.streaming.series import SeriesTable
from tests import brute_force
from tests.support import assert_rows_equal, to_sorted_rows, run_sql


class TestGroupsTooLargeForOneTask:
    def test_price_spikes_match_sql(self, spark, odd_data):
        spikes_df = outliers.price_spikes(
            read_table(spark, odd_data, "ticks"), group_limit=16
        )
        assert_rows_equal(spikes_df, run_sql(quality.PRICE_SPIKES_SQL, odd_data))

    def test_clipped_average_matches_brute_force(self, spark, odd_data):
        clipped_df = outliers.clipped_average(
            read_table(spark, odd_data, "ticks"), group_limit=7
        )
        assert_rows_equal(clipped_df, brute_force.clipped_averages(odd_data))

    @pytest.mark.parametrize(
        "query", [streams.stream_first_point_wait, streams.stream_price_changes]
    )
    def test_skewed_minute_buckets_match_sql(self, spark, odd_data, monkeypatch, query):
        monkeypatch.setattr("quoteloom.operators.scan.CROWDED_ROWS", 12)
        assert_rows_equal(
            query(spark, odd_data), run_sql(get_query_sql(query), odd_data)
        )

    def test_level_shifts_match_brute_force(self, spark, odd_data):
        periods_df = levels.price_level_shifts(
            read_table(spark, odd_data, "stored_prices"), group_limit=150
        )
        assert_rows_equal(periods_df, brute_force.price_levels(odd_data))


def test_republished_ticks_round_trip(spark, data_dir):
    messages = to_sorted_rows(topics.tick_republish(spark, data_dir))
    statement = f"""SELECT seq, ingest_time, symbol, price, strftime(trade_time, {sql.WIRE_TIME_FORMAT})
                    FROM {sql.DISTINCT_TICKS}"""
    assert_rows_equal(
        [row[:2] + row[3:] for row in messages],
        run_sql(statement, data_dir),
        tolerance=0,
    )
    for _, _, payload, symbol, price, trade_time in messages:
        [fields] = json.loads(payload)
        assert float(fields.pop("LastTradePrice")) == price
        assert fields == {"StockSymbol": symbol, "LastTradeDateTime": trade_time}


def test_ingest_publishes_each_non_empty_response_once(spark, small_data):
    published_df = jobs.quote_ingest_job(spark, small_data).select(
        "poll_id", "payload_text"
    )
    statement = "SELECT DISTINCT poll_id, response AS payload_text FROM quote_responses WHERE response <> ''"
    assert_rows_equal(published_df, run_sql(statement, small_data))


def test_processing_time_summary_averages_entire_backlog(spark, small_data):
    published_df = jobs.processing_time_summary_job(spark, small_data)
    statement = (
        f"SELECT symbol, avg(price) AS average FROM {sql.TOPIC_QUOTES} GROUP BY symbol"
    )
    assert_rows_equal(
        published_df.select("symbol", "average"), run_sql(statement, small_data)
    )
    assert not spark.streams.active


class TestRepeatedMaintenance:
    @pytest.fixture
    def messages(self, spark, odd_data):
        return read_table(spark, odd_data, "quote_topic").filter(
            "topic = 'stock-price'"
        )

    def test_backfill_matches_full_recompute(self, spark, odd_data, folder, messages):
        table = BackfilledSummaries(spark, folder)
        for _ in range(2):
            table.load(messages, "load")
            table.backfill()
        quote_count = expr("on_time_count + late_count")
        price_sum = expr("on_time_sum + late_sum")
        statement = f"SELECT symbol, {sql.WINDOW_END}, count(*), sum(price) FROM {sql.TOPIC_QUOTES} GROUP BY ALL"
        windows_df = table.summaries.read().select(
            "symbol", "window_end", quote_count, price_sum
        )
        assert_rows_equal(windows_df, to_sorted_rows(run_sql(statement, odd_data)))

    def test_merge_quotes_is_idempotent(self, spark, odd_data, folder, messages):
        table = PriceTable(spark, f"{folder}/prices")
        table.import_prices(read_table(spark, odd_data, "stored_prices"), "stored")
        for label in ("load", "load", "again"):
            merge_quotes(
                table,
                messages,
                open_quarantine_log(spark, f"{folder}/quarantine"),
                label,
            )
        assert_rows_equal(
            table.prices(),
            run_sql(prices.PRICE_TABLE_MERGE_SQL, odd_data).drop_columns("outcome"),
        )
        assert_rows_equal(
            merge_outcomes(table, "again").select("outcome").distinct(),
            [("kept",), ("unchanged",)],
        )

    def test_delete_unwatched_preserves_watched_series(self, spark, small_data, folder):
        table_names = ("channel_messages", "subscribers", "watch_events")
        messages_df, *subscription_dfs = (
            read_table(spark, small_data, name) for name in table_names
        )
        table = SeriesTable(spark, folder)
        table.add_points(extract_points(messages_df), "points")
        original_df = table.read()
        deleted_df = delete_unwatched(table, *subscription_dfs, "first")
        assert deleted_df.count() > 0
        assert_rows_equal(
            table.read(),
            original_df.join(deleted_df, ["channel", "symbol"], "left_anti"),
        )
        assert delete_unwatched(table, *subscription_dfs, "second").isEmpty()
