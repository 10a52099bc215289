"""Maintain a table of window summaries and backfill it with late-arriving messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when

from quoteloom import schemas
from quoteloom.analytics.topics import is_later_than, with_lateness
from quoteloom.functions.quotes import accepted_quotes, decode_quotes
from quoteloom.functions.times import WINDOW_SECONDS, window_end
from quoteloom.sources.keyed import KeyedTable
from quoteloom.sources.log import CommitLog, label_of
from quoteloom.sources.scratch import cached

WINDOW = ("symbol", "window_end")
TOTAL_COLUMNS = ("on_time_count", "on_time_sum", "late_count", "late_sum")
SUMMARIES_SCHEMA = "symbol STRING, window_end TIMESTAMP, on_time_count BIGINT, on_time_sum DOUBLE, late_count BIGINT, late_sum DOUBLE"


class BackfilledSummaries:
    """Manages the ``summaries`` and ``late_messages`` tables under a base directory."""

    def __init__(self, spark: SparkSession, folder: str, seconds: int = WINDOW_SECONDS):
        self.seconds = seconds
        self.late_messages = CommitLog(
            spark, f"{folder}/late_messages", schemas.TOPIC_MESSAGES
        )
        self.summaries = KeyedTable.in_time(
            spark, f"{folder}/summaries", SUMMARIES_SCHEMA, WINDOW, "window_end"
        )

    def load(
        self, messages: DataFrame, batch_label: str, allowed_lateness_seconds: int = 10
    ) -> None:
        """Aggregate the messages a watermark would accept and store the late ones for backfill."""
        is_late = is_later_than(allowed_lateness_seconds)
        decoded_df = decode_quotes(with_lateness(messages))
        with cached(
            decoded_df.withColumn("payload", when(is_late, col("payload")))
        ) as cached_df:
            self.late_messages.append(cached_df.filter(is_late), batch_label)
            self._add(cached_df.filter(~is_late), "on_time", batch_label)

    def backfill(self) -> None:
        """Merge each batch's late messages into the summaries, skipping batches already merged."""
        for batch_label in map(label_of, self.late_messages.commits()):
            self._add(
                decode_quotes(self.late_messages.read(batch_label)), "late", batch_label
            )

    def corrections(self) -> DataFrame:
        """Return the count and average price before and after backfill for each window with late quotes."""
        on_time_count, on_time_sum, late_count, late_sum = map(col, TOTAL_COLUMNS)
        corrected_df = self.summaries.read().filter(late_count > 0)
        return corrected_df.select(
            *WINDOW,
            on_time_count.alias("old_count"),
            try_divide(on_time_sum, on_time_count).alias("old_average"),
            (on_time_count + late_count).alias("new_count"),
            ((on_time_sum + late_sum) / (on_time_count + late_count)).alias(
                "new_average"
            ),
        )

    def _add(
        self, decoded_df: DataFrame, arrival_status: str, batch_label: str
    ) -> None:
        agg_exprs = dict.fromkeys(TOTAL_COLUMNS, lit(0)) | {
            f"{arrival_status}_count": count("*"),
            f"{arrival_status}_sum": F.sum("price"),
        }
        window_end_col = window_end("ingest_time", self.seconds).alias("window_end")
        grouped_quotes = accepted_quotes(decoded_df).groupBy("symbol", window_end_col)
        window_totals_df = grouped_quotes.agg(
            *[expr.alias(name) for name, expr in agg_exprs.items()]
        )
        self.summaries.fold(
            window_totals_df, _sum_by_window, f"{batch_label}.{arrival_status}"
        )


def _sum_by_window(windows: DataFrame) -> DataFrame:
    return windows.groupBy(*WINDOW).agg(
        *[F.sum(name).alias(name) for name in TOTAL_COLUMNS]
    )
