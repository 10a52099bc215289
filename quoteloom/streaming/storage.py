"""Ingest a raw quote topic into the price table."""

from pyspark.sql import DataFrame

from quoteloom.sources.prices import PriceCatalog, PriceTable
from quoteloom.sources.topics import Topics
from quoteloom.streaming.job import QuoteConsumer


class StorageJob(QuoteConsumer):
    """Upserts valid quotes into ``namespace.table``, creating the table under ``folder`` if it does not exist."""

    def __init__(
        self, source: Topics, topic: str, namespace: str, table: str, folder: str
    ):
        super().__init__(source.stream(topic), folder)
        self.prices = PriceTable(self.spark, f"{folder}/{namespace}/{table}")
        self.catalog = PriceCatalog(self.prices, namespace, table)
        self.catalog.create(namespace_folder=f"{folder}/{namespace}")

    def process_quotes(self, quotes: DataFrame, label: str) -> None:
        self.prices.upsert_quotes(quotes, label)
        self.catalog.refresh()
