"""Running totals over groups too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = 1024  # of each group, so that a group with most of the rows is spread over many tasks


def running_total(df: DataFrame, group: str, place: str, ties: tuple[str, ...], amount: str) -> DataFrame:
    """``df`` with ``start``: the total of ``amount`` over earlier rows of the same group.

    Rows of a group follow each other by part of the hash ``place``, then by ``place``
    and ``ties``.  Amounts are summed within parts by windows and over parts by a small
    table, so no window holds more than a part of a group.  ``group`` must not be null.
    """
    parted = df.withColumn("_part", F.pmod(place, F.lit(PARTS)))
    totals = parted.groupBy(group, "_part").agg(F.sum(amount).alias("_total"))
    earlier = F.coalesce(F.sum("_total").over(Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = F.coalesce(F.sum(amount).over(Window.partitionBy(group, "_part").orderBy(place, *ties).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (parted.withColumn("_within", within).join(totals.select(group, "_part", earlier.alias("_earlier")), [group, "_part"])
            .withColumn("start", F.col("_earlier") + F.col("_within")).drop("_part", "_within", "_earlier"))
