"""Command-line interface for running jobs and named queries."""

import argparse
import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from quoteloom import schemas
from quoteloom.analytics import topics
from quoteloom.analytics.charts import SERIES_LENGTH
from quoteloom.functions.times import WINDOW_SECONDS
from quoteloom.maintenance.retention import TieredHistory
from quoteloom.plans.catalog import get_named_queries
from quoteloom.session import get_session
from quoteloom.sources.channels import (
    ChannelLog,
    open_channels,
    stream_channel_messages,
)
from quoteloom.sources.prices import PriceTable
from quoteloom.sources.tables import stream_parquet
from quoteloom.sources.topics import (
    DEFAULT_PARTITIONS,
    DEFAULT_TOPIC,
    QUOTE_TOPIC,
    SUMMARY_TOPIC,
    Topics,
    open_topics,
    open_quarantine_log,
)
from quoteloom.streaming.board import TickerBoardJob
from quoteloom.streaming.delivery import FanoutJob, RelayJob, build_single_route
from quoteloom.streaming.ingest import IngestJob
from quoteloom.streaming.job import SideTable
from quoteloom.streaming.moves import PriceAlertJob, PriceChangeJob
from quoteloom.streaming.pages import ChartEditJob, WatchlistSeriesJob
from quoteloom.streaming.recovery import RecoveryJob
from quoteloom.streaming.series import SeriesJob
from quoteloom.streaming.sessions import FeedSessionJob
from quoteloom.streaming.storage import StorageJob
from quoteloom.streaming.summary import LiveSummaryJob, SummaryJob
from quoteloom.streaming.system import QuoteSystem
from quoteloom.streaming.tail import TailJob
from quoteloom.streaming.waits import FirstPointJob
from quoteloom.streaming.watchlists import WatchlistJob
from quoteloom.streaming.windows import ClosedWindowJob, SlidingAverageJob

TOPICS_HELP = "a folder of topics, or kafka://host:port"

MONITORS = {
    "closed-windows": ClosedWindowJob,
    "sliding-average": SlidingAverageJob,
    "board": TickerBoardJob,
    "changes": PriceChangeJob,
    "alerts": PriceAlertJob,
    "sessions": FeedSessionJob,
}


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Publish quote service responses from the landing folder to the raw topics."""
    IngestJob(
        spark, args.landing, _open_target(spark, args), args.folder, args.default_topic
    ).run(args.every)


def summarize(spark: SparkSession, args: Namespace) -> None:
    """Compute and publish average prices from a raw topic."""
    source = _open_source(spark, args)
    target = _open_target(spark, args)
    job_args = (source, args.topic, target, args.target_topic, args.folder)
    if args.wall_clock:
        LiveSummaryJob(*job_args, by_symbol=not args.across_symbols).run(args.every)
    else:
        SummaryJob(
            *job_args, args.window_seconds, not args.across_symbols, args.wait_seconds
        ).run(args.every)


def store(spark: SparkSession, args: Namespace) -> None:
    """Upsert quotes from a raw topic into a price table."""
    StorageJob(
        _open_source(spark, args), args.topic, args.namespace, args.table, args.folder
    ).run(args.every)


def relay(spark: SparkSession, args: Namespace) -> None:
    """Forward summary topics to channels."""
    source = _open_source(spark, args)
    target = open_channels(spark, args.target)
    if args.routes:
        job = RelayJob(
            source,
            _side_table_loader(spark, args.routes, schemas.RELAY_ROUTES),
            target,
            args.folder,
        )
    else:
        job = RelayJob(
            source,
            build_single_route(spark, args.topic, args.channel),
            target,
            args.folder,
            args.topic,
        )
    job.run(args.every)


def fanout(spark: SparkSession, args: Namespace) -> None:
    """Deliver channel messages to the connected pages."""
    subscribers = _side_table_loader(spark, args.subscribers, schemas.SUBSCRIBERS)
    FanoutJob(_open_channel_stream(spark, args), subscribers, args.folder).run(
        args.every
    )


def series(spark: SparkSession, args: Namespace) -> None:
    """Maintain the latest chart points per channel and symbol."""
    SeriesJob(
        _open_channel_stream(spark, args), args.folder, args.length, args.corrections
    ).run(args.every)


def charts(spark: SparkSession, args: Namespace) -> None:
    """Maintain the latest chart points for each symbol on each page's watchlist."""
    subscribers = _side_table_loader(spark, args.subscribers, schemas.SUBSCRIBERS)
    events = stream_parquet(spark, args.watch_events, schemas.WATCH_EVENTS)
    job_class = ChartEditJob if args.log_edits else WatchlistSeriesJob
    job_class(
        _open_channel_stream(spark, args), subscribers, events, args.folder, args.length
    ).run(args.every)


def tail(spark: SparkSession, args: Namespace) -> None:
    """Write newly published quotes to a table, starting from the latest offsets."""
    TailJob(
        open_topics(spark, args.source), args.topic, args.consumer, args.folder
    ).run(args.every)


def recover(spark: SparkSession, args: Namespace) -> None:
    """Repair formatting errors in quarantined quotes and republish them."""
    RecoveryJob(
        open_quarantine_log(spark, args.quarantine),
        _open_target(spark, args),
        args.topic,
        args.folder,
    ).run(args.every)


def retire(spark: SparkSession, args: Namespace) -> None:
    """Replace old trades in a price table with hourly bars."""
    TieredHistory(PriceTable(spark, args.prices), args.bars).retire(args.before)


def system(spark: SparkSession, args: Namespace) -> None:
    """Run the store, summarize, relay and series jobs together."""
    QuoteSystem(
        spark,
        _open_source(spark, args),
        args.topic,
        args.namespace,
        args.table,
        args.folder,
    ).run(args.every)


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Maintain a live table or feed derived from a tick log."""
    MONITORS[args.name](
        stream_parquet(spark, args.ticks, schemas.TICKS), args.folder
    ).run(args.every)


def watchlists(spark: SparkSession, args: Namespace) -> None:
    """Maintain the current watchlist for each page."""
    WatchlistJob(
        stream_parquet(spark, args.watch_events, schemas.WATCH_EVENTS), args.folder
    ).run(args.every)


def waits(spark: SparkSession, args: Namespace) -> None:
    """Track the latency between adding a symbol and receiving its first chart point."""
    events = stream_parquet(spark, args.watch_events, schemas.WATCH_EVENTS)
    subscribers = _side_table_loader(spark, args.subscribers, schemas.SUBSCRIBERS)
    FirstPointJob(
        events, _open_channel_stream(spark, args), subscribers, args.folder
    ).run(args.every)


def replay(spark: SparkSession, args: Namespace) -> None:
    """Read a topic as text."""
    _write_or_show(
        topics.replay(_open_source(spark, args).read(args.topic)), args.output
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a data folder."""
    _write_or_show(get_named_queries()[args.name](spark, args.data_dir), args.output)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="quoteloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        handler: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        for add_options in option_groups:
            add_options(subparser)
        subparser.set_defaults(run=handler)
        return subparser

    command = add_command(ingest, _job_options)
    command.add_argument("landing", help="the folder in which responses land")
    _add_target_options(command)
    command.add_argument(
        "--default-topic",
        default=DEFAULT_TOPIC,
        help="for responses that name no topic",
    )

    command = add_command(summarize, _consumer_options, _job_options)
    _add_target_options(command)
    command.add_argument("--target-topic", default=SUMMARY_TOPIC)
    command.add_argument(
        "--across-symbols", action="store_true", help="one average over all symbols"
    )
    command.add_argument(
        "--wait-seconds",
        type=int,
        default=0,
        help="how long a window waits for stragglers",
    )
    windowing = command.add_mutually_exclusive_group()
    windowing.add_argument("--window-seconds", type=int, default=WINDOW_SECONDS)
    windowing.add_argument(
        "--wall-clock",
        action="store_true",
        help="average each batch, ignoring message timestamps",
    )

    add_command(store, _consumer_options, _table_options, _job_options)

    command = add_command(relay, _consumer_options, _job_options)
    command.set_defaults(topic=SUMMARY_TOPIC)
    command.add_argument("target", help="a folder of channels, or redis://host:port")
    routing = command.add_mutually_exclusive_group(required=True)
    routing.add_argument("--channel", help="the channel to which --topic goes")
    routing.add_argument("--routes", help="a table of many relays")

    add_command(fanout, _channel_options, _job_options).add_argument("subscribers")

    command = add_command(series, _channel_options, _job_options)
    command.add_argument("--length", type=int, default=SERIES_LENGTH)
    command.add_argument(
        "--corrections",
        action=argparse.BooleanOptionalAction,
        help="whether a point replaces one with the same timestamp (default: only with --relayed)",
    )

    command = add_command(charts, _channel_options, _page_options, _job_options)
    command.add_argument("--length", type=int, default=SERIES_LENGTH)
    command.add_argument(
        "--log-edits",
        action="store_true",
        help="log what a chart holds after each add and remove",
    )

    command = add_command(tail, _job_options)
    command.add_argument("source", help=TOPICS_HELP)
    command.add_argument("consumer", help="a name; each has its own start and tables")
    command.add_argument("--topic", help="read only this topic")

    command = add_command(recover, _job_options)
    command.add_argument("quarantine", help="the quarantine table of another job")
    _add_target_options(command)
    command.add_argument(
        "--topic",
        default=QUOTE_TOPIC,
        help="the topic to publish to (default: %(default)s)",
    )

    command = add_command(retire)
    command.add_argument("prices", help="the folder of the price table")
    command.add_argument("bars", help="the folder of the table of bars")
    command.add_argument(
        "--before",
        type=date.fromisoformat,
        required=True,
        help="the first UTC date that stays",
    )

    add_command(system, _consumer_options, _table_options, _job_options)

    command = add_command(monitor, _job_options)
    command.add_argument("name", choices=MONITORS)
    command.add_argument("ticks", help="the folder in which ticks land")

    add_command(watchlists, _job_options).add_argument("watch_events")
    add_command(waits, _channel_options, _page_options, _job_options)
    add_command(replay, _topic_options, _output_options)

    command = add_command(query, _output_options)
    command.add_argument("name", choices=get_named_queries(), metavar="name")
    command.add_argument("data_dir", help="the folder that holds the input tables")
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}: {inspect.getdoc(query_fn)}"
        for name, query_fn in get_named_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.run(get_session(f"quoteloom {args.command}"), args)


def _job_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--folder",
        required=True,
        help="where the job keeps its checkpoint and its tables",
    )
    parser.add_argument(
        "--every",
        help="keep running at an interval like '5 seconds' instead of only catching up",
    )


def _topic_options(parser: ArgumentParser) -> None:
    parser.add_argument("source", help=TOPICS_HELP)
    parser.add_argument(
        "--topic", default=QUOTE_TOPIC, help="the topic to read (default: %(default)s)"
    )
    parser.add_argument(
        "--since", type=_instant, help="skip messages stamped before this ISO time"
    )
    parser.add_argument(
        "--batch-size", type=int, help="files, or Kafka messages, per micro-batch"
    )


def _consumer_options(parser: ArgumentParser) -> None:
    _topic_options(parser)
    parser.add_argument(
        "--from-newest",
        action="store_true",
        help="skip what the topics hold at the first start",
    )


def _add_target_options(parser: ArgumentParser) -> None:
    parser.add_argument("target", help=TOPICS_HELP)
    parser.add_argument(
        "--partitions",
        type=int,
        default=DEFAULT_PARTITIONS,
        help="of each topic in a target folder",
    )


def _table_options(parser: ArgumentParser) -> None:
    parser.add_argument("namespace")
    parser.add_argument("table")


def _channel_options(parser: ArgumentParser) -> None:
    parser.add_argument("messages", help="a folder of channel messages")
    parser.add_argument(
        "--relayed",
        action="store_true",
        help="the folder is the target of the relay command",
    )
    parser.add_argument("--channel", help="listen to this channel only")


def _page_options(parser: ArgumentParser) -> None:
    parser.add_argument("subscribers", help="the table of pages")
    parser.add_argument("watch_events", help="the table of their adds and removes")


def _output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its start",
    )


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _open_source(spark: SparkSession, args: Namespace) -> Topics:
    source = open_topics(spark, args.source, args.since, args.batch_size)
    return source.from_newest(args.folder) if vars(args).get("from_newest") else source


def _open_target(spark: SparkSession, args: Namespace) -> Topics:
    return open_topics(spark, args.target, partitions=args.partitions)


def _side_table_loader(spark: SparkSession, path: str, schema: str) -> SideTable:
    return lambda: spark.read.schema(schema).parquet(path)


def _open_channel_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.relayed:
        return ChannelLog(spark, args.messages).subscribe(args.channel)
    return stream_channel_messages(spark, args.messages, args.channel)


def _write_or_show(result: DataFrame, output_path: str | None) -> None:
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=False)
