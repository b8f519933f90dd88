"""Top-k rows per group in a repeatable order.

``row_number() <= k`` over a window lets Spark insert a partial
WindowGroupLimit before the shuffle, so each map task ships at most ``k`` rows
per group and a hot group never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], by: Sequence[str] = (),
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each ``by`` group under ``order``, numbered 1..k."""
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return (df.withColumn(rank_col, F.row_number().over(w))
                  .where(F.col(rank_col) <= k))
    # Global top-k: TakeOrderedAndProject keeps k rows per task, then numbers
    # the (at most k) survivors.
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def by_count_then_word(count_col: str = "count", word_col: str = "word") -> list[Column]:
    """Count descending, then word ascending by bytes."""
    return [F.col(count_col).desc(), F.col(word_col).asc()]
