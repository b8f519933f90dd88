"""Ingest JSON Lines files as they land: parsed records plus a quarantine.

Spark's file stream source records every file it has taken in the query's
checkpoint, so each file is read exactly once across restarts.  Files are
read line by line, split across tasks like any text input; line numbers come
from each line's file split and its place in it (``jsonl.number_lines``), so
no file is ever held whole in one row.  Every micro-batch writes its good
records and its quarantined lines to two ``BatchTable`` sinks and its
per-reason counts to a third.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtally.functions.observed import observed
from wordtally.sources import fs, jsonl
from wordtally.streaming.sinks import BatchTable

RECORDS_SCHEMA = "file_name string, line_no bigint, title string, description string, label bigint, malformed boolean"
QUARANTINE_SCHEMA = "file_name string, line_no bigint, reason string, line string"
METRICS_SCHEMA = "records bigint, " + ", ".join(f"{r} bigint" for r in jsonl.REASONS)


def landed_lines(spark: SparkSession, landing: str, files_per_batch: int | None = None, bytes_per_batch: int | None = None) -> DataFrame:
    """A stream of the lines of newly landed files, with their split positions (LF ends a line).

    A micro-batch has a fixed cost, so where many small files land, ``bytes_per_batch``
    is the better bound.  Only one of the two bounds may be given.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return jsonl.split_lines(reader.text(landing))


def relative_names(lines: DataFrame, root: str) -> DataFrame:
    """Replace each ``file_name`` URI by its decoded path relative to the qualified ``root``.

    File URIs are percent-encoded but leave ``+`` as is, so ``+`` is protected
    before ``url_decode``, which would otherwise read it as a space.
    """
    prefix = root.rstrip("/") + "/"
    name = F.col("file_name")
    rel = F.when(name.startswith(prefix), F.expr(f"substring(file_name, {len(prefix) + 1})")).otherwise(name)
    return lines.withColumn("file_name", F.url_decode(F.regexp_replace(rel, r"\+", "%2B")))


class IngestSink:
    def __init__(self, out: str, landing_root: str):
        self.root = landing_root
        self.records = BatchTable(f"{out}/records", RECORDS_SCHEMA)
        self.quarantine = BatchTable(f"{out}/quarantine", QUARANTINE_SCHEMA)
        self.metrics = BatchTable(f"{out}/_metrics", METRICS_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        positions = jsonl.split_positions(batch).persist()
        recs, obs = jsonl.observed_records(relative_names(jsonl.number_lines(positions), self.root))
        recs = recs.persist()
        try:
            self.records.write(jsonl.good_records(recs), batch_id)
            m = observed(obs, records=0, **{r: 0 for r in jsonl.REASONS})
            self.quarantine.write(jsonl.quarantined(recs), batch_id)
        finally:
            recs.unpersist()
            positions.unpersist()
        self.metrics.write(spark.createDataFrame([tuple(int(m.get(k) or 0) for k in ["records", *jsonl.REASONS])],
                                                 METRICS_SCHEMA), batch_id)

    def read_records(self, spark: SparkSession) -> DataFrame:
        return self.records.rows(spark).drop("batch")

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        return self.quarantine.rows(spark).drop("batch")


def start_ingest(spark: SparkSession, landing: str, out: str, checkpoint: str,
                 files_per_batch: int | None = None, bytes_per_batch: int | None = None) -> tuple[StreamingQuery, IngestSink]:
    sink = IngestSink(out, fs.qualified(spark, landing))
    q = (landed_lines(spark, landing, files_per_batch, bytes_per_batch).writeStream
         .option("checkpointLocation", checkpoint).foreachBatch(sink).start())
    return q, sink
