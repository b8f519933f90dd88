"""Running maximum along an ordered key, without a single-task window.

``max(v) over (partition by p order by k)`` sorts a whole partition in one
task, which fails when one partition value holds a large share of the rows.
``running_max`` cuts the order key into blocks: a window per (partition,
block) does the in-block part, and a window over the per-block maxima (a few
rows per block) supplies the carry from earlier blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_max(df: DataFrame, partition: Sequence[str], order: str, value: str, out: str,
                block: int = 65_536, inclusive: bool = True,
                block_expr: F.Column | None = None) -> DataFrame:
    """Add ``out``: max of ``value`` over rows of the same ``partition`` with ``order`` <= this row's.

    With ``inclusive=False`` only rows whose ``order`` is strictly smaller
    count (ties never see each other).  ``block_expr`` overrides the block of
    a row (default ``floor(order / block)``); it must not decrease with ``order``.
    """
    part = list(partition)
    blk = block_expr if block_expr is not None else F.floor(F.col(order) / F.lit(block))
    d = df.withColumn("_blk", blk)
    per_key = d.groupBy(*part, "_blk", order).agg(F.max(value).alias("_kmax"))
    frame_end = Window.currentRow if inclusive else -1
    in_block = Window.partitionBy(*part, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, frame_end)
    per_key = per_key.withColumn("_in", F.max("_kmax").over(in_block))
    per_block = per_key.groupBy(*part, "_blk").agg(F.max("_kmax").alias("_bmax"))
    earlier = Window.partitionBy(*part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*part, "_blk", F.max("_bmax").over(earlier).alias("_carry"))
    keyed = per_key.join(carry, [*part, "_blk"]).select(
        *part, "_blk", order, F.greatest("_in", "_carry").alias(out))
    return d.join(keyed, [*part, "_blk", order]).drop("_blk")
