"""Periods in which unusually many articles mention a word.

Each day is quiet or in a burst.  Every article is assumed to mention the word with the
probability of its long-term share on quiet days and about twice that in a burst, and
entering a burst has a fixed cost.  The likeliest course of states is found by dynamic
programming over the days on which the word occurs; the days between two of them need one
step together, so the work follows the number of (word, day) pairs and not of all days.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtally.functions.text import words
from wordtally.functions.time import utc_date

RUNS = "array<struct<start_day: date, end_day: date, n_articles: bigint, weight: double>>"
LEAST_GAIN = 1e-9  # below rounding errors, so that a tie has fewest burst days


def _burst_runs(days: Column, share: Column, entry_cost: Column) -> Column:
    """The burst runs of one word from its days, each with ``day``, ``articles``, ``mentions`` and ``before``.

    ``articles`` counts the day's articles and ``before`` those of all earlier days.  The
    state holds the best gain over no bursts at all, once for courses that may be quiet now
    and once for those in a burst, with their runs.
    """
    cost = F.log1p(share)  # what an article of a burst day costs; a mention gains ln 2

    def step(state: Column, day: Column) -> Column:
        gain = day["mentions"] * math.log(2) - day["articles"] * cost
        between = (day["before"] - state["seen"]) * cost
        entered, stayed = state["quiet"] - entry_cost + gain, state["burst"] - between + gain
        last = F.get(state["burst_runs"], F.size(state["burst_runs"]) - 1)
        longer = F.struct(last["start_day"].alias("start_day"), day["day"].alias("end_day"), (last["n_articles"] + day["mentions"]).alias("n_articles"), (last["weight"] - between + gain).alias("weight"))
        new = F.struct(day["day"].alias("start_day"), day["day"].alias("end_day"), day["mentions"].alias("n_articles"), gain.alias("weight"))
        stays, burst = stayed > entered, F.greatest(stayed, entered)
        runs = F.when(stays, F.concat(F.slice(state["burst_runs"], 1, F.greatest(F.size(state["burst_runs"]) - 1, F.lit(0))), F.array(longer))).otherwise(F.concat(state["quiet_runs"], F.array(new)))
        better = burst > state["quiet"] + LEAST_GAIN
        return F.struct(F.when(better, burst).otherwise(state["quiet"]).alias("quiet"), F.when(better, runs).otherwise(state["quiet_runs"]).alias("quiet_runs"),
                        burst.alias("burst"), runs.alias("burst_runs"), (day["before"] + day["articles"]).alias("seen"))

    none = F.array().cast(RUNS)
    start = F.struct(F.lit(0.0).alias("quiet"), none.alias("quiet_runs"), F.lit(float("-inf")).alias("burst"), none.alias("burst_runs"), F.lit(0).cast("bigint").alias("seen"))
    return F.aggregate(days, start, step)["quiet_runs"]


def word_bursts(df: DataFrame, text_col: str = "description", time_col: str = "published_at", id_col: str = "article_id") -> DataFrame:
    """``[word, start_day, end_day, n_articles, weight]``: every burst of every word.

    Days are UTC dates with words.  An article counts once a day however often it was
    delivered.  ``weight`` is how much better the burst explains its days than the word's
    usual share does.  Words with too few mentions to pay for a burst are left out before
    their days are gathered, and a word has at most one entry per day of the calendar.
    """
    dated = df.where(F.col(time_col).isNotNull()).select(utc_date(F.col(time_col)).alias("day"), F.col(id_col).alias("article"), F.col(text_col).alias("text"))
    per_day = dated.where(F.lower("text").rlike("[a-z0-9_]")).select("day", "article").distinct().groupBy("day").agg(F.count("*").alias("articles"))
    earlier, everything = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    calendar = per_day.select("day", "articles", F.coalesce(F.sum("articles").over(earlier), F.lit(0).cast("bigint")).alias("before"),
                              F.sum("articles").over(everything).alias("all_articles"), F.count("*").over(everything).alias("n_days"))

    mentions = dated.select("day", "article", F.explode(F.array_distinct(words("text"))).alias("word")).distinct().groupBy("word", "day").agg(F.count("*").alias("mentions"))
    enough = F.col("total") * math.log(2) > F.log("n_days")
    by_word = mentions.join(F.broadcast(calendar), "day").groupBy("word").agg(
        F.sum("mentions").alias("total"), F.first("all_articles").alias("all_articles"), F.first("n_days").alias("n_days"),
        F.sort_array(F.collect_list(F.struct("day", "articles", "mentions", "before"))).alias("days")).where(enough)
    runs = by_word.select("word", F.explode(_burst_runs(F.col("days"), F.col("total") / F.col("all_articles"), F.log("n_days"))).alias("run"))
    return runs.select("word", "run.*")
