"""Distinct words over any range of days, from small daily summaries instead of the texts.

A summary is a HyperLogLog sketch, whose size does not grow with the words of its day.
Sketches of several days or feeds can be united, which counts their common words once.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtally.functions.text import words
from wordtally.functions.time import utc_date

SKETCH_BITS = 14  # 2 ** 14 registers: a relative standard error below 1%


def daily_vocabularies(df: DataFrame, by: str = "feed", text_col: str = "description", time_col: str = "published_at") -> DataFrame:
    """``[<by>, day, sketch]`` for every UTC day on which a ``by`` group has words; undated rows have no day.

    Words are added to a sketch in each task, so only sketches are shuffled.
    """
    tokens = df.where(F.col(time_col).isNotNull()).select(by, utc_date(F.col(time_col)).alias("day"), F.explode(words(text_col)).alias("word"))
    return tokens.groupBy(by, "day").agg(F.hll_sketch_agg("word", SKETCH_BITS).alias("sketch"))


def distinct_words(summaries: DataFrame, first: datetime.date, last: datetime.date, groups: Iterable[str] | None = None, by: str = "feed") -> float:
    """Estimated distinct words from ``first`` to ``last``, both included, over all or some ``by`` groups together."""
    chosen = summaries.where(F.col("day").between(F.lit(first), F.lit(last)))
    if groups is not None:
        chosen = chosen.where(F.col(by).isin(list(groups)))
    return float(chosen.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).first()[0] or 0)


def trailing_distinct_words(summaries: DataFrame, days: Sequence[int] = (7, 28), by: str = "feed") -> DataFrame:
    """``[<by>, day, words_<n>d, ...]``: for each day with words, the estimate over the ``n`` days ending with it.

    A window holds one sketch per day of a ``by`` group, so it is bounded by the calendar.
    """
    number = F.unix_date("day")
    span = lambda n: Window.partitionBy(by).orderBy(number).rangeBetween(1 - n, Window.currentRow)
    return summaries.select(by, "day", *(F.hll_sketch_estimate(F.hll_union_agg("sketch").over(span(n))).cast("double").alias(f"words_{n}d") for n in days))
