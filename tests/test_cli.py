"""End-to-end tests that chain the CLI commands as an operator would."""

import pytest

from quoteloom import schemas
from quoteloom.cli import main
from quoteloom.plans.catalog import get_named_queries
from quoteloom.sources.tables import table_path
from tests.odd_data import write_data
from tests.support import assert_rows_equal, timestamp_at, quote, summary


@pytest.fixture
def inputs(spark, tmp_path):
    responses = [
        quote("AB", "10").decode(),
        quote("AB", "20", traded=1).decode(),
        "<html>",
        None,
    ]
    data_dir = write_data(
        tmp_path,
        quote_responses=[
            (n, 1, "AB", "stock-price", timestamp_at(n), timestamp_at(n), response)
            for n, response in enumerate(responses)
        ],
        ticks=[
            (0, "AB", 10.0, timestamp_at(0), timestamp_at(0)),
            (1, "AB", 20.0, timestamp_at(1), timestamp_at(1)),
        ],
        channel_messages=[
            (3, "desk", summary("AB", 15, 5), timestamp_at(5)),
            (4, "floor", summary("CD", 1, 5), timestamp_at(5)),
        ],
        subscribers=[
            (7, "desk", timestamp_at(0), None),
            (8, "floor", timestamp_at(0), None),
        ],
        watch_events=[(1, 7, "AB", "add", timestamp_at(0))],
    )
    return {name: table_path(data_dir, name) for name in schemas.TABLE_SCHEMAS}


def test_pipeline_runs_from_ingest_to_charts(spark, inputs, folder, capsys):
    raw_dir, averages_dir, channels_dir = (
        f"{folder}/{name}" for name in ("raw", "averages", "channels")
    )
    for command in (
        ["ingest", inputs["quote_responses"], raw_dir],
        ["store", raw_dir, "cli_test", "stock"],
        ["summarize", raw_dir, averages_dir],
        ["relay", averages_dir, channels_dir, "--channel", "desk"],
        ["fanout", channels_dir, inputs["subscribers"], "--relayed"],
        ["series", channels_dir, "--relayed", "--channel", "desk"],
        [
            "charts",
            channels_dir,
            inputs["subscribers"],
            inputs["watch_events"],
            "--relayed",
        ],
        [
            "system",
            raw_dir,
            "cli_test",
            "recent",
            "--since",
            timestamp_at(1).isoformat(),
        ],
    ):
        main([*command, "--folder", f"{folder}/{command[0]}"])

    assert_rows_equal(
        spark.sql("SELECT trade_time, trade_price FROM cli_test.stock"),
        [(timestamp_at(0), 10.0), (timestamp_at(1), 20.0)],
    )
    assert_rows_equal(spark.sql("SELECT trade_price FROM cli_test.recent"), [(20.0,)])
    assert_rows_equal(
        spark.read.parquet(f"{folder}/fanout/deliveries").select("subscriber_id"),
        [(7,)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{folder}/series/series").select("symbol", "points.y"),
        [("AB", [15.0])],
    )
    assert_rows_equal(
        spark.read.parquet(f"{folder}/charts/series").select(
            "subscriber_id", "points.x"
        ),
        [(7, [timestamp_at(5)])],
    )

    main(["replay", raw_dir])
    assert "<html>" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "table", "column", "value"),
    [
        (["monitor", "board", "ticks"], "board", "day_high", 20.0),
        (["watchlists", "watch_events"], "watchlists", "symbol", "AB"),
        (
            ["waits", "channel_messages", "subscribers", "watch_events"],
            "waits",
            "wait_seconds",
            5.0,
        ),
        (
            ["series", "channel_messages", "--channel", "floor"],
            "series",
            "symbol",
            "CD",
        ),
    ],
)
def test_job_writes_table_to_job_directory(
    spark, inputs, folder, command, table, column, value
):
    main([*(inputs.get(arg, arg) for arg in command), "--folder", f"{folder}/job"])
    assert_rows_equal(
        spark.read.parquet(f"{folder}/job/{table}").select(column), [(value,)]
    )


def test_named_query_writes_to_output_path(spark, inputs, folder):
    main(["query", "poll_health", folder, "--output", f"{folder}/report"])
    assert_rows_equal(
        spark.read.parquet(f"{folder}/report").select("poll_count", "failed_count"),
        [(4, 1)],
    )


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        f"{name}: {query.__doc__}" in help_text
        for name, query in get_named_queries().items()
    )
