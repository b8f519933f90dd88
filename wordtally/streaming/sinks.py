"""An exactly-once table sink for ``foreachBatch``.

Each micro-batch writes its rows to ``<path>/batch=<id>`` with overwrite
and then creates ``<path>/_commits/<id>``.  Readers take only committed
batches, so a batch replayed after a failure (same id, same input, by
Structured Streaming's offset log) rewrites the same folder and nothing is
counted twice.  Two reading modes cover the jobs here:

- ``latest``: the row of the highest batch per key (for state stores that
  emit new totals in update mode);
- ``summed``: the sum of a value column per key (for batches that emit
  deltas).

Only the rows a batch changes are written, so storage grows with the
updates rather than with the full table per batch.  ``compact`` merges the
latest snapshot and the batches after it into a new committed snapshot
(``<path>/snapshot=<id>``), which bounds what a reader scans; readers use the
newest committed snapshot plus the batches committed after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.sources import fs


class BatchTable:
    def __init__(self, path: str, schema: str):
        self.path = path.rstrip("/")
        self.schema = schema

    def committed(self, spark: SparkSession) -> list[int]:
        return sorted(int(n) for n in fs.names(spark, f"{self.path}/_commits") if n.isdigit())

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch's rows and commit it; safe to repeat for the same batch id."""
        spark = df.sparkSession
        df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")
        fs.touch(spark, f"{self.path}/_commits/{batch_id}")

    def snapshots(self, spark: SparkSession) -> list[int]:
        return sorted(int(n) for n in fs.names(spark, f"{self.path}/_snapshots") if n.isdigit())

    def rows(self, spark: SparkSession) -> DataFrame:
        """Rows of every committed batch, with their ``batch`` number."""
        return self._batches_after(spark, None)

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Rows of the last committed batch before ``batch_id``, read from its folder alone."""
        earlier = [b for b in self.committed(spark) if b < batch_id]
        if not earlier:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.path}/batch={earlier[-1]}")

    def _batches_after(self, spark: SparkSession, after: int | None) -> DataFrame:
        done = [b for b in self.committed(spark) if after is None or b > after]
        full = f"{self.schema}, batch bigint"
        if not done:
            return spark.createDataFrame([], full)
        return spark.read.schema(full).option("basePath", self.path).parquet(
            *[f"{self.path}/batch={b}" for b in done])

    def current_rows(self, spark: SparkSession) -> DataFrame:
        """The newest snapshot (as batch ``id``) plus the batches committed after it."""
        snaps = self.snapshots(spark)
        if not snaps:
            return self.rows(spark)
        last = snaps[-1]
        base = spark.read.schema(self.schema).parquet(f"{self.path}/snapshot={last}")
        return base.withColumn("batch", F.lit(last).cast("bigint")).unionByName(
            self._batches_after(spark, last))

    def latest(self, spark: SparkSession, keys: Sequence[str]) -> DataFrame:
        rows = self.current_rows(spark)
        values = [c for c in rows.columns if c not in keys and c != "batch"]
        if len(values) == 1:  # a plain number keeps the aggregate free of sorting
            return rows.groupBy(*keys).agg(F.max_by(values[0], "batch").alias(values[0]))
        best = F.max_by(F.struct(*values), F.col("batch"))
        return rows.groupBy(*keys).agg(best.alias("v")).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])

    def summed(self, spark: SparkSession, keys: Sequence[str], value: str) -> DataFrame:
        rows = self.current_rows(spark)
        return rows.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))

    def compact(self, spark: SparkSession, current: DataFrame) -> int | None:
        """Commit ``current`` (this table's merged rows) as the snapshot of the last committed batch.

        A committed snapshot stays as it is: a replayed batch would overwrite what it reads.
        """
        done = self.committed(spark)
        if not done:
            return None
        last = done[-1]
        if last in self.snapshots(spark):
            return last
        current.write.mode("overwrite").parquet(f"{self.path}/snapshot={last}")
        fs.touch(spark, f"{self.path}/_snapshots/{last}")
        return last
