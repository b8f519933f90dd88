"""A report history table: one report per corpus, prefix and run date.

The table is Parquet partitioned by ``corpus, prefix, run_date``.  Merging a
set of reports picks, per key, the latest report among those held and those
offered (latest ``written_at``, ties to the larger ``report_id``) and
rewrites only the partitions whose winner changed, with dynamic partition
overwrite.  A key's rows are therefore replaced whole, never mixed, and
merging the same reports again writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators.reports import KEY, deduplicated_rows, headers
from wordtally.sources import fs
from wordtally.session import checkpoint_root

HISTORY_SCHEMA = ("word string, report_id bigint, count bigint, written_at timestamp, "
                  "corpus string, prefix string, run_date date")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history rows; an empty frame when nothing was merged yet."""
    if not fs.exists(spark, path):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


def merge_reports(reports: DataFrame, path: str) -> int:
    """Upsert ``reports`` rows into the history at ``path``; returns the number of keys rewritten."""
    spark = reports.sparkSession
    checkpoint_root(spark)
    offered = headers(reports).select(*KEY, "report_id", "written_at")
    held = read_history(spark, path).select(*KEY, "report_id", "written_at").distinct()
    candidates = offered.withColumn("offered", F.lit(True)).unionByName(
        held.withColumn("offered", F.lit(False)))
    best = F.max_by(F.struct("report_id", "offered"), F.struct("written_at", "report_id", "offered"))
    winners = (candidates.groupBy(*KEY).agg(best.alias("b"))
                         .where(F.col("b.offered"))
                         .select(F.col("b.report_id").alias("report_id")))
    held_ids = held.select("report_id")
    changed = winners.join(held_ids, "report_id", "left_anti")
    rows = deduplicated_rows(reports.join(changed, "report_id", "left_semi"))
    rows = rows.join(offered, "report_id")
    # Cut the lineage to the history folder before overwriting parts of it.
    rows = rows.select("word", "report_id", "count", "written_at", *KEY).checkpoint()
    n_keys = rows.select(*KEY).distinct().count()
    if n_keys:
        # Range partitioning on (key, word) keeps a small report in one file and
        # splits a very large one over several tasks instead of one.
        (rows.repartitionByRange(*KEY, "word").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy(*KEY).parquet(path))
    return n_keys


def history_view(spark: SparkSession, path: str) -> DataFrame:
    """The merged history: ``[corpus, prefix, run_date, word, report_id, count]``."""
    return read_history(spark, path).select(*KEY, "word", "report_id", "count")
