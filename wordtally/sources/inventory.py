"""What the output folders of the report jobs hold, from file listings and Parquet footers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Output folder, report name, prefix, date, and the part file if the report is a folder.
REPORT_FILE = r"/([^/]+)/(([^/]+)_(\d{8})\.parquet)(/part-[^/]+)?$"


def report_files(spark: SparkSession, root: str) -> DataFrame:
    """``[folder, file_name, prefix, run_date, size_bytes, n_rows]`` of every report below ``root``.

    A report is a file ``<prefix>_<YYYYMMDD>.parquet``, or a folder of that name with
    part files, whose sizes and rows are added up.  Staging folders and any other files
    are left out.  No column is read, so the row counts come from the footers alone.
    """
    options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.parquet"}
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    stored = spark.read.format("binaryFile").options(**options).load(root).select(path.alias("path"), F.col("_metadata.file_size").alias("size"))
    counted = spark.read.schema("word string").options(**options).parquet(root).select(path.alias("path")).groupBy("path").count()
    part = lambda i: F.regexp_extract("path", REPORT_FILE, i)
    listed = stored.join(counted, "path", "left").select(
        part(1).alias("folder"), part(2).alias("file_name"), part(3).alias("prefix"),
        F.try_to_date(part(4), "yyyyMMdd").alias("run_date"), "size", F.coalesce("count", F.lit(0)).alias("count"))
    return listed.where("run_date is not null").groupBy("folder", "file_name", "prefix", "run_date").agg(
        F.sum("size").alias("size_bytes"), F.sum("count").alias("n_rows"))
