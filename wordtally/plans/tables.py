"""Loading the corpus tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; Spark splits the scan by file size."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
