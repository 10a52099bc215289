"""Models that are fitted on Spark and saved as Parquet tables."""
