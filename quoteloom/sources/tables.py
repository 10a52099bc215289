"""Batch and streaming I/O for Parquet tables with explicit schemas."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quoteloom import schemas
from quoteloom.session import configure
from quoteloom.sources import files


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (
        configure(spark)
        .read.schema(schemas.TABLE_SCHEMAS[name])
        .parquet(table_path(data_dir, name))
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_parquet(
        spark, table_path(data_dir, name), schemas.TABLE_SCHEMAS[name]
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, oldest first.

    Partition discovery is disabled, so the files must contain every column.
    """
    reader = (
        configure(spark).readStream.schema(schema).option("recursiveFileLookup", True)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The streaming file source rejects a single file path, so use a glob that matches only that file.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    return reader.parquet(path)


def save_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new table partitioned by the given columns and read it back. The path must not exist."""
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    output_df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(0)
        .select(inline(lit(None).cast(f"ARRAY<STRUCT<{schema}>>")))
        .limit(0)
    )


def literal_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame with known size statistics from local rows, such as model parameters."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))
