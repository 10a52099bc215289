"""Corpus tables, session configuration and materialization helpers for text processing."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from quoteloom.session import configure
from quoteloom.sources.scratch import materialize
from quoteloom.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

# Limit the Arrow batch size because the NumPy kernels use tens of bytes of memory per byte of text.
ARROW_BATCH_BYTES = "2m"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure_for_text(spark: SparkSession) -> SparkSession:
    """Apply the library's session settings, and set an Arrow batch size limit if none is configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, ARROW_BATCH_BYTES)
    return configure(spark)


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return (
        configure_for_text(spark)
        .read.schema(SCHEMAS[table_name])
        .parquet(table_path(data_dir, table_name))
    )


def select_ids_and_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_columns`` to avoid name collisions. Null text becomes empty."""
    configure_for_text(docs.sparkSession)
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_columns
    )


def text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def row_key(hash_col: Column | str = "text_hash") -> Column:
    """Build a join key that distinguishes documents with null or duplicate IDs. Duplicate rows share a key."""
    return struct(col("doc_id").cast("long").alias("doc_id"), hash_col).alias("row_key")


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size with its class definitions, so executors do not need them installed."""
    return spark.sparkContext.broadcast(_PickleWrapper(value))


class _PickleWrapper:
    """A wrapper that serializes a value with cloudpickle and unpickles as the original value."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def settle(rows: DataFrame, outlive_scope: bool = False) -> DataFrame:
    """Materialize ``rows`` in the shared folder and let Spark clean up the upstream shuffle files immediately.

    A multi-step job then needs only enough disk space for its largest step, rather than for all steps combined.
    """
    conf = rows.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        return materialize(rows, outlive_scope)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(rows, outlive_scope)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_SETTING)
