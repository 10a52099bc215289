"""Spark session configuration that the library's queries depend on."""

from pyspark.sql import SparkSession

SQL_SETTINGS = {
    # Joins on hot symbols and channels rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, a small cached batch is not coalesced and writes one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Unlike INT96, this encoding has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Quote messages compress by more than 10x, so even a small file is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Keep the last value of a duplicate JSON key instead of failing to parse the message.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's default settings to a session without overriding explicitly set values."""
    for key, value in SQL_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_session(app_name: str = "quoteloom") -> SparkSession:
    """Return the active session or create one in the UTC time zone. Master and resources come from spark-submit."""
    builder = (
        SparkSession.builder.appName(app_name).config(
            "spark.sql.session.timeZone", "UTC"
        )
        # Capturing the call site of every column expression adds significant overhead to small micro-batches.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    return configure(SparkSession.getActiveSession() or builder.getOrCreate())
