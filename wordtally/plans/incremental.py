"""Fold newly landed JSON Lines files into cumulative all-word counts.

Each run is a Structured Streaming query with the ``availableNow`` trigger:
it takes every file landed since the previous run (the file source's
checkpoint is the record of taken files), counts the words of those files
as one micro-batch, writes the counts as that batch's deltas and commits,
then stops.  The cumulative table is the sum of the committed deltas per
word.  A run stopped before its commit leaves the table as it was; the
restarted run replays the same batch with the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators.counts import word_counts
from wordtally.sources import jsonl
from wordtally.streaming.sinks import BatchTable

COUNTS_SCHEMA = "word string, count bigint"
FILES_SCHEMA = "file_name string, n_lines bigint"


class LandingCounts:
    def __init__(self, table_path: str):
        self.counts = BatchTable(f"{table_path}/counts", COUNTS_SCHEMA)
        self.files = BatchTable(f"{table_path}/taken_files", FILES_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.files.write(batch.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines")), batch_id)
        self.counts.write(word_counts(jsonl.parse_records(batch), "description"), batch_id)

    def run(self, spark: SparkSession, landing: str, checkpoint: str) -> None:
        """Take all files landed since the last run, fold them in, and return when done."""
        stream = (spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
                       .text(landing)
                       .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")))
        q = (stream.writeStream.trigger(availableNow=True)
                   .option("checkpointLocation", checkpoint).foreachBatch(self).start())
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
        done, snaps = self.counts.committed(spark), self.counts.snapshots(spark)
        if done and (not snaps or snaps[-1] < done[-1]):
            self.counts.compact(spark, self.cumulative(spark))

    def cumulative(self, spark: SparkSession) -> DataFrame:
        """``[word, count]`` over every taken file."""
        return self.counts.summed(spark, ["word"], "count")

    def taken_files(self, spark: SparkSession) -> DataFrame:
        return self.files.rows(spark)
