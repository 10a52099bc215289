"""Test that physical plans push down filters and avoid single-partition shuffles and cross joins."""

import pytest

from quoteloom.plans import charts, prices, quality, summaries, topics, trades
from tests.support import settings_of


def get_executed_plan(spark, df) -> str:
    with settings_of(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        summaries.window_price_stats,
        summaries.summary_gap_fill,
        topics.topic_replay,
        topics.topic_offset_audit,
        trades.max_drawdown,
        charts.chart_series,
        quality.quote_staleness,
    ],
)
def test_plan_avoids_single_partition_cross_joins_and_python_udfs(
    spark, small_data, query
):
    plan = get_executed_plan(spark, query(spark, small_data))
    assert not [
        node
        for node in ("SinglePartition", "Cartesian", "NestedLoop", "Python")
        if node in plan
    ]


def test_window_price_stats_uses_one_shuffle_with_partial_aggregation(
    spark, small_data
):
    plan = get_executed_plan(spark, summaries.window_price_stats(spark, small_data))
    assert plan.count("Exchange") == 1 and "partial_sum" in plan


def test_topic_and_symbol_filters_are_pushed_down(spark, small_data):
    assert "EqualTo(topic,stock-price)" in get_executed_plan(
        spark, topics.topic_replay(spark, small_data)
    )
    assert "EqualTo(stock_symbol,AB)" in get_executed_plan(
        spark, prices.price_history(spark, small_data, "AB")
    )


def test_late_message_report_prunes_payload_column(spark, small_data):
    assert "payload" not in get_executed_plan(
        spark, topics.late_message_report(spark, small_data)
    )


def test_chart_series_applies_group_limit_before_shuffle(spark, small_data):
    plan = get_executed_plan(spark, charts.chart_series(spark, small_data))
    assert any(
        "WindowGroupLimit" in node and "Partial" in node for node in plan.splitlines()
    )


def test_price_spikes_does_not_recompute_minute_median_per_tick(spark, small_data):
    assert (
        get_executed_plan(spark, quality.price_spikes(spark, small_data)).count(
            "sort_array"
        )
        == 2
    )
