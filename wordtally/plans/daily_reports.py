"""One all-word report per publication day, kept right as late articles arrive.

The table is Parquet partitioned by ``day``.  A report states the last arrival date it
covers, so the table itself says which reports are out of date: those of days with later
arrivals.  A refresh replaces just these, each one whole, and a refresh that was stopped or
is run again finds only what is still left to do.  A day without words has one row without
a word, which states that arrival date and belongs to no report.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.text import words
from wordtally.functions.time import utc_date
from wordtally.session import checkpoint_root
from wordtally.sources import fs

SCHEMA = "word string, count bigint, revision bigint, run_date date, day date"


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path) if fs.exists(spark, path) else spark.createDataFrame([], SCHEMA)


def read_daily_reports(spark: SparkSession, path: str) -> DataFrame:
    """``[day, word, count, revision, run_date]``; empty when nothing was published yet."""
    return _stored(spark, path).where("word is not null").select("day", "word", "count", "revision", "run_date")


def refresh_daily_reports(articles: DataFrame, path: str, through: datetime.date) -> int:
    """Publish the reports that arrivals up to the UTC date ``through`` have outdated.

    Returns the number of days looked at anew: 0 when nothing has arrived since.  ``revision`` is
    the number of distinct arrival dates of a day's rows and ``run_date`` the last of them, so one
    refresh can catch up on several dates.  Articles without a publication time belong to no
    report, and days without words have none.  The outdated days are found from the two time
    columns alone, and only their texts are split into words.
    """
    spark = articles.sparkSession
    checkpoint_root(spark)
    end = datetime.datetime.combine(through, datetime.time(), datetime.timezone.utc) + datetime.timedelta(days=1)
    arrived = articles.where((F.col("ingested_at") < F.lit(end)) & F.col("published_at").isNotNull()).withColumn("day", utc_date(F.col("published_at")))
    days = arrived.groupBy("day").agg(
        F.count_distinct(utc_date(F.col("ingested_at"))).alias("revision"), F.max(utc_date(F.col("ingested_at"))).alias("run_date"),
        F.min("published_at").alias("first"))
    held = _stored(spark, path).groupBy("day").agg(F.max("run_date").alias("held"))
    # Cut the lineage to the table before parts of it are overwritten.
    outdated = days.join(held, "day", "left").where("held is null or held < run_date").drop("held").checkpoint()
    found = outdated.agg(F.count("*").alias("days"), F.unix_micros(F.min("first")).alias("first")).first()
    if found.days:
        recent = arrived.where(F.col("published_at") >= F.timestamp_micros(F.lit(found.first)))
        # One row per day of the calendar, so the list of outdated days fits every task.
        outdated_texts = recent.join(F.broadcast(outdated.select("day")), "day", "left_semi")
        counts = outdated_texts.select("day", F.explode(words("description")).alias("word")).groupBy("day", "word").agg(F.count("*").alias("count"))
        (outdated.join(counts, "day", "left").select("word", F.coalesce("count", F.lit(0)).alias("count"), "revision", "run_date", "day").repartitionByRange("day", "word")
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))
    return found.days
