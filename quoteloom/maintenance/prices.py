"""Bulk loads into the price table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from quoteloom.functions.quotes import (
    accepted_quotes,
    decode_quotes,
    rejected_messages,
    drop_accepted_payloads,
)
from quoteloom.sources.log import CommitLog
from quoteloom.sources.prices import PRICE_KEY, PriceTable
from quoteloom.sources.scratch import cached


def merge_quotes(
    table: PriceTable, messages: DataFrame, quarantine: CommitLog, label: str
) -> None:
    """Upsert the valid quotes in a batch of raw messages and quarantine the rest. Idempotent per ``label``."""
    with cached(drop_accepted_payloads(decode_quotes(messages))) as decoded:
        quarantine.append(rejected_messages(decoded), label)
        table.upsert_quotes(accepted_quotes(decoded), label)


def merge_outcomes(table: PriceTable, label: str) -> DataFrame:
    """Return the table snapshot as of the commit ``label``, with that commit's merge outcome for each key."""
    before, after = col("before"), col("after")
    outcome = (
        when(before.isNull(), "inserted")
        .when(~col("is_written"), "kept")
        .when(before["trade_price"] == after["trade_price"], "unchanged")
        .otherwise("updated")
    )
    snapshot = table.around(label).filter(after.isNotNull())
    return snapshot.select(*PRICE_KEY, "after.trade_price", outcome.alias("outcome"))


def compact_tick_log(table: PriceTable, ticks: DataFrame, label: str) -> None:
    """Upsert a batch from the tick log and compact the table to one stored row per key.

    Only trade dates that overlap with earlier batches are rewritten. Batches may arrive in any
    order, and an interrupted run is safe to retry.
    """
    table.upsert_ticks(ticks, label)
    table.compact()
