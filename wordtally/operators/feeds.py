"""When feeds delivered, and when they fell silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtally.functions.time import MICROS_PER_SECOND, utc_date


def _gaps(arrivals: DataFrame, feed: str, time: str) -> DataFrame:
    """``[feed, silent_from, resumed_at, micros]`` between neighbouring arrivals of a feed.

    Arrivals are put in order within each day, and days by their first and last arrival,
    so no window holds all arrivals of a large feed.
    """
    dated = arrivals.select(F.col(feed).alias("feed"), F.col(time).alias("resumed_at")).distinct().withColumn("day", utc_date(F.col("resumed_at")))
    within = dated.select("feed", F.lag("resumed_at").over(Window.partitionBy("feed", "day").orderBy("resumed_at")).alias("silent_from"), "resumed_at")
    days = dated.groupBy("feed", "day").agg(F.min("resumed_at").alias("resumed_at"), F.max("resumed_at").alias("last"))
    between = days.select("feed", F.lag("last").over(Window.partitionBy("feed").orderBy("day")).alias("silent_from"), "resumed_at")
    return within.union(between).where("silent_from is not null").withColumn("micros", F.unix_micros("resumed_at") - F.unix_micros("silent_from"))


def _median_gap(gaps: DataFrame) -> DataFrame:
    """``[feed, usual]``: the exact median, found among the gaps of about its own length."""
    sized = gaps.select("feed", "micros", F.floor(16 * F.log2("micros")).alias("size"))
    sizes, past = sized.groupBy("feed", "size").agg(F.count("*").alias("n")), Window.partitionBy("feed").orderBy("size")
    ranked = sizes.select("feed", "size", F.sum("n").over(past).alias("last"), (F.sum("n").over(past) - F.col("n")).alias("before"), F.sum("n").over(Window.partitionBy("feed")).alias("all"))
    middle = F.array_distinct(F.array(F.floor((F.col("all") + 1) / 2), F.floor((F.col("all") + 2) / 2)))
    wanted = ranked.select("feed", "size", "before", F.filter(middle, lambda rank: (rank > F.col("before")) & (rank <= F.col("last"))).alias("ranks")).where(F.size("ranks") > 0)
    place = F.row_number().over(Window.partitionBy("feed", "size").orderBy("micros")) + F.col("before")
    found = sized.join(wanted, ["feed", "size"]).withColumn("place", place).where(F.array_contains("ranks", F.col("place")))
    return found.groupBy("feed").agg(F.avg("micros").alias("usual"))


def feed_outages(df: DataFrame, factor: float = 10.0, feed_col: str = "feed", arrival_col: str = "ingested_at") -> DataFrame:
    """``[feed, silent_from, resumed_at, silent_seconds]``: silences over ``factor`` times a feed's median gap.

    A silence that still lasts at the latest arrival of any feed has no ``resumed_at``.  A
    feed with a single arrival has no usual gap and no rows.
    """
    arrivals = df.select(feed_col, arrival_col).where(F.col(arrival_col).isNotNull())
    gaps = _gaps(arrivals, feed_col, arrival_col)
    last = arrivals.groupBy(F.col(feed_col).alias("feed")).agg(F.max(arrival_col).alias("silent_from"))
    end = F.max("silent_from").over(Window.partitionBy())  # one row per feed
    ongoing = last.select("feed", "silent_from", F.lit(None).cast("timestamp").alias("resumed_at"), (F.unix_micros(end) - F.unix_micros("silent_from")).alias("micros"))
    silences = gaps.union(ongoing).join(_median_gap(gaps), "feed").where(F.col("micros") > factor * F.col("usual"))
    return silences.select("feed", "silent_from", "resumed_at", (F.col("micros") / MICROS_PER_SECOND).alias("silent_seconds"))
