"""Intermediate results kept on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wordtally.session import run_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    Cuts the lineage, so a lost executor costs a reread and not a recomputation,
    and several uses of the rows compute them once.  The folder is new for every
    call and stays for as long as the cluster keeps its checkpoints, because the
    returned frame reads it lazily.  The shuffle files behind the write are of no
    further use, so Spark is asked to remove them as soon as it ends.
    """
    spark, folder = df.sparkSession, run_folder(df.sparkSession, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(folder)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(folder)
