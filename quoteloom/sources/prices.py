"""Price table with one 32-bit price per symbol and trade time, using last-write-wins semantics."""

import json
import re
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from quoteloom import schemas
from quoteloom.functions.ticks import valid_ticks
from quoteloom.sources import files
from quoteloom.sources.keyed import DELETED_COLUMN, KeyedTable
from quoteloom.sources.log import COMMIT_COLUMN, Partitioning

PRICE_KEY = ("stock_symbol", "trade_time")

# Ingestion order is stored with each price so that loads are idempotent and can run in any order.
WRITE_ORDER = ("ingest_time", "partition_id", "seq")


class PriceTable(KeyedTable):
    """Prices partitioned by trade date and clustered by symbol and trade time."""

    def __init__(self, spark: SparkSession, path: str, compact_after: int = 16):
        super().__init__(
            spark,
            path,
            f"{schemas.STORED_PRICES}, ingest_time TIMESTAMP, partition_id INT, seq BIGINT",
            keys=PRICE_KEY,
            partitioning=Partitioning.by_date(
                "trade_date", "trade_time", cluster_by=PRICE_KEY
            ),
            version=WRITE_ORDER,
            compact_after=compact_after,
        )

    def prices(self) -> DataFrame:
        return self.read().select(*PRICE_KEY, "trade_price")

    def import_prices(self, prices_df: DataFrame, label: str) -> None:
        """Import an existing price table. Its rows have no ingestion metadata, so any quote overrides them."""
        self.upsert(prices_df.withColumns(dict.fromkeys(WRITE_ORDER, lit(None))), label)

    def upsert_quotes(self, quotes_df: DataFrame, label: str) -> None:
        """Upsert quotes decoded from a topic."""
        self._upsert_last(quotes_df.withColumnRenamed("msg_offset", "seq"), label)

    def upsert_ticks(self, ticks_df: DataFrame, label: str) -> None:
        """Upsert the valid ticks from a tick log."""
        self._upsert_last(
            valid_ticks(ticks_df).withColumn("partition_id", lit(0)), label
        )

    def _upsert_last(self, updates_df: DataFrame, label: str) -> None:
        latest = F.max(
            struct(*WRITE_ORDER, col("price").cast("float").alias("trade_price"))
        )
        latest_df = updates_df.groupBy(
            "trade_time", col("symbol").alias("stock_symbol")
        ).agg(latest.alias("last"))
        self.upsert(latest_df.select(*PRICE_KEY, "last.*"), label)


class PriceCatalog:
    """Registers a price table in the Spark SQL catalog as ``namespace.table``.

    The name refers to a view that deduplicates the external table ``namespace.table_writes`` by key.
    Filters on symbol, trade time and trade date are pushed down to the scan.
    """

    def __init__(self, prices: PriceTable, namespace: str, table: str):
        for name in (namespace, table):
            if not re.fullmatch(r"[A-Za-z0-9_]+", name):
                raise ValueError(
                    f"a name may hold only letters, digits and '_': {name!r}"
                )
        self.prices = prices
        self.spark = prices.log.spark
        self.namespace = f"`{namespace}`"
        self.view = f"`{namespace}`.`{table}`"
        self.writes = f"`{namespace}`.`{table}_writes`"

    def create(self, namespace_folder: str) -> None:
        """Create the namespace, table and view if they do not exist. Raise ``ValueError`` on a name conflict."""
        log = self.prices.log
        location = files.qualify_path(self.spark, log.path)
        if self._is_taken(location):
            raise ValueError(
                f"{self.view} exists and is not the price table at {location}"
            )
        order_expr = f"struct({', '.join(WRITE_ORDER)}, {COMMIT_COLUMN})"
        files.make_folder(self.spark, log.path)
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION :folder",
            {"folder": files.qualify_path(self.spark, namespace_folder)},
        )
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.writes} ({log.schema}) USING parquet
                PARTITIONED BY ({log.folder_schema}) LOCATION :folder""",
            {"folder": location},
        )
        self.spark.sql(f"""CREATE VIEW IF NOT EXISTS {self.view} AS
                SELECT stock_symbol, trade_time, max_by(trade_price, {order_expr}) AS trade_price, trade_date
                FROM {self.writes}
                GROUP BY stock_symbol, trade_time, trade_date
                HAVING NOT max_by({DELETED_COLUMN}, {order_expr})""")
        self.refresh()

    def refresh(self) -> None:
        """Sync the catalog's partitions with the table's live folders. This is a metadata-only operation."""
        folders = chain.from_iterable(self.prices.live_folders())
        live_partitions = {
            folder.removeprefix(f"{self.prices.log.path}/") for folder in folders
        }
        catalog_partitions = {
            row.partition
            for row in self.spark.sql(f"SHOW PARTITIONS {self.writes}").collect()
        }
        if add_clauses := [
            _partition_clause(folder) for folder in live_partitions - catalog_partitions
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.writes} ADD IF NOT EXISTS {' '.join(add_clauses)}"
            )
        if drop_clauses := [
            _partition_clause(folder) for folder in catalog_partitions - live_partitions
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.writes} DROP IF EXISTS {', '.join(drop_clauses)}"
            )

    def read(self) -> DataFrame:
        return self.spark.table(self.view).select(*PRICE_KEY, "trade_price")

    def _is_taken(self, location: str) -> bool:
        if not self.spark.catalog.tableExists(self.writes):
            return self.spark.catalog.tableExists(self.view)
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.writes} AS JSON").first()[0]
        )
        return (
            metadata["type"] != "EXTERNAL"
            or files.qualify_path(self.spark, metadata["location"]) != location
        )


def _partition_clause(folder: str) -> str:
    assignments = (part.split("=") for part in folder.split("/"))
    return "PARTITION ({})".format(
        ", ".join(f"{name} = '{value}'" for name, value in assignments)
    )
