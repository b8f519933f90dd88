"""Streaming counts over article records arriving in ``ingested_at`` order.

The source is any streaming DataFrame with the article columns, typically
``spark.readStream.schema(...).parquet(landing)``.  Progress and state live
in the query's checkpoint folder, so a restarted query neither loses nor
repeats rows; results go to ``BatchTable`` sinks.

Running counts use Spark's state store (``groupBy(word).count()`` in update
mode).  The late-row rule of the windowed jobs is stricter than Spark's
watermark: a row is late when its event time is before M minus the allowed
lateness, M being the largest event time among rows with a strictly earlier
arrival time, rows of the same micro-batch included.  Each batch computes M
per row with ``operators.scans.running_max`` (blocked by arrival minute, so
no single-task window) and passes a ``Carry`` of three numbers to the next
batch in its progress table (one row per batch), so the rule stays exact
wherever micro-batch boundaries fall.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtally.functions.observed import reported
from wordtally.functions.text import DEFAULT_TARGETS, words
from wordtally.functions.time import MICROS_PER_HOUR, utc_date, utc_floor
from wordtally.operators.scans import running_max
from wordtally.operators.topk import by_count_then_word, top_k
from wordtally.streaming.sinks import BatchTable

ARTICLE_SCHEMA = ("article_id bigint, feed string, title string, description string, label bigint, "
                  "published_at timestamp, ingested_at timestamp")
ARRIVAL_BLOCK_MICROS = 60 * 1_000_000


def article_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Article records from Parquet files as they land in ``landing``."""
    reader = spark.readStream.schema(ARTICLE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


# -- running counts -------------------------------------------------------------------

def running_word_counts(stream: DataFrame, out: str, checkpoint: str,
                        targets: Iterable[str] | None = None,
                        text_col: str = "description", compact_every: int = 20) -> StreamingQuery:
    """Start the running all-word (or target-word) counts; new totals per batch go to ``out``.

    Every ``compact_every`` batches the current totals become a snapshot.
    """
    toks = stream.select(F.explode(words(text_col)).alias("word"))
    if targets is not None:
        toks = toks.where(F.col("word").isin(list(targets)))
    counts = toks.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    table = BatchTable(out, "word string, count bigint")

    def write(df: DataFrame, batch_id: int) -> None:
        table.write(df, batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            table.compact(df.sparkSession, table.latest(df.sparkSession, ["word"]))

    return (counts.writeStream.outputMode("update")
                  .option("checkpointLocation", checkpoint)
                  .foreachBatch(write)
                  .start())


def read_running_counts(spark: SparkSession, out: str) -> DataFrame:
    """The current totals: each word's count from its latest committed batch."""
    return BatchTable(out, "word string, count bigint").latest(spark, ["word"])


# -- late rows and windowed counts ---------------------------------------------------

@dataclass(frozen=True)
class Carry:
    """What one batch passes to the next, as epoch microseconds (None before any row).

    ``max_event``: the largest event time so far; ``last_arrival``: the latest
    arrival time so far; ``before_last``: the largest event time among rows
    that arrived strictly before ``last_arrival``.  The last two keep the rule
    exact when rows with equal arrival times fall into two micro-batches.
    """
    max_event: int | None = None
    last_arrival: int | None = None
    before_last: int | None = None

    def earlier_max(self, arrival_us: F.Column) -> F.Column:
        """Largest event time of earlier batches among rows arriving strictly before ``arrival_us``."""
        if self.last_arrival is None:
            return F.lit(None).cast("bigint")
        return F.when(arrival_us > F.lit(self.last_arrival), F.lit(self.max_event).cast("bigint")) \
                .otherwise(F.lit(self.before_last).cast("bigint"))

    def then(self, batch_max: int | None, batch_last: int | None, batch_before_last: int | None) -> "Carry":
        """The carry after a batch with these figures (arrivals never go back in time)."""
        if batch_last is None:
            return self
        if self.last_arrival is None or batch_last > self.last_arrival:
            before = _max(self.max_event, batch_before_last)
        else:
            before = _max(self.before_last, batch_before_last)
        return Carry(_max(self.max_event, batch_max), _max(self.last_arrival, batch_last), before)


def _max(*values: int | None) -> int | None:
    present = [v for v in values if v is not None]
    return max(present) if present else None


def mark_late(batch: DataFrame, carry: Carry, lateness_micros: int,
              event_col: str = "published_at", arrival_col: str = "ingested_at") -> DataFrame:
    """Rows with an event time, flagged ``late`` by the strict rule.

    Adds ``_ev`` and ``_arr`` (event and arrival in epoch microseconds) and
    ``_seen``, the largest event time of this batch's rows that arrived
    strictly earlier.
    """
    rows = (batch.where(F.col(event_col).isNotNull())
                 .withColumn("_ev", F.unix_micros(F.col(event_col)))
                 .withColumn("_arr", F.unix_micros(F.col(arrival_col))))
    block = F.floor(F.col("_arr") / ARRIVAL_BLOCK_MICROS)
    rows = rows.withColumn("_all", F.lit(0))
    marked = running_max(rows, ["_all"], "_arr", "_ev", "_seen", inclusive=False, block_expr=block)
    m = F.greatest(F.col("_seen"), carry.earlier_max(F.col("_arr")))
    late = m.isNotNull() & (F.col("_ev") < m - F.lit(lateness_micros))
    return marked.withColumn("late", late).drop("_all")


PROGRESS_SCHEMA = ("max_event_us bigint, last_arrival_us bigint, before_last_us bigint, "
                   "late bigint, kept bigint")


class _LateRowJob:
    """Shared batch logic: mark late rows, write this batch's deltas, carry the maxima."""

    def __init__(self, out: str, lateness_micros: int, delta_schema: str):
        self.lateness = lateness_micros
        self.state = BatchTable(f"{out}/_progress", PROGRESS_SCHEMA)
        self.deltas = BatchTable(f"{out}/deltas", delta_schema)

    def carry(self, spark: SparkSession, batch_id: int) -> Carry:
        """The carry left by the last committed batch before ``batch_id``."""
        row = self.state.before(spark, batch_id).collect()
        if not row:
            return Carry()
        return Carry(row[0]["max_event_us"], row[0]["last_arrival_us"], row[0]["before_last_us"])

    def deltas_of(self, kept: DataFrame) -> DataFrame:
        raise NotImplementedError

    def after(self, spark: SparkSession, batch_id: int, prev: int | None, new_max: int | None) -> None:
        pass

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The late-row marking reads the batch more than once.
        batch = batch.persist()
        try:
            self._run(spark, batch, batch_id)
        finally:
            batch.unpersist()

    def _run(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        before = self.carry(spark, batch_id)
        marked = mark_late(batch, before, self.lateness)
        figures = [F.count(F.when(F.col("late"), 1)).alias("late"),
                   F.count(F.when(~F.col("late"), 1)).alias("kept"),
                   F.max("_ev").alias("max_ev"), F.max("_arr").alias("last_arr"),
                   F.max_by("_seen", "_arr").alias("before_last")]
        obs = Observation(f"late-{batch_id}")
        observed_rows = marked.observe(obs, *figures)
        self.deltas.write(self.deltas_of(observed_rows.where(~F.col("late"))), batch_id)
        # If no delta reached the write, Spark pruned the observed branch: recount
        # from the persisted batch, since the carry must still advance.
        got = reported(obs) or marked.agg(*figures).collect()[0].asDict()
        after = before.then(got.get("max_ev"), got.get("last_arr"), got.get("before_last"))
        self.after(spark, batch_id, before.max_event, after.max_event)
        self.state.write(spark.createDataFrame(
            [(after.max_event, after.last_arrival, after.before_last, int(got["late"] or 0), int(got["kept"] or 0))],
            PROGRESS_SCHEMA), batch_id)

    def progress(self, spark: SparkSession) -> DataFrame:
        """Per committed micro-batch: rows dropped as late, rows kept, and the watermark after it
        (the largest event time so far less the allowed lateness)."""
        rows = self.state.rows(spark)
        return rows.select(
            F.col("batch").alias("batch_id"), F.col("late").alias("n_late"), F.col("kept").alias("n_kept"),
            F.timestamp_micros(F.col("max_event_us") - F.lit(self.lateness)).alias("watermark"))

    def late_rows(self, spark: SparkSession) -> int:
        return int(self.state.rows(spark).agg(F.coalesce(F.sum("late"), F.lit(0))).collect()[0][0])


class WindowedTargetCounts(_LateRowJob):
    """Hourly target counts by event time; windows are emitted once past the watermark.

    Every ``compact_every`` batches the counts so far become a snapshot, so a batch
    reads one snapshot and fewer than that many earlier batches.
    """

    def __init__(self, out: str, lateness_micros: int = 2 * MICROS_PER_HOUR,
                 targets: Iterable[str] = DEFAULT_TARGETS, window_micros: int = MICROS_PER_HOUR,
                 compact_every: int = 20):
        super().__init__(out, lateness_micros, "window_start timestamp, word string, count bigint")
        self.targets = list(targets)
        self.window = window_micros
        self.compact_every = compact_every
        self.closed = BatchTable(f"{out}/closed",
                                 "window_start timestamp, window_end timestamp, word string, count bigint")

    def deltas_of(self, kept: DataFrame) -> DataFrame:
        toks = kept.select(utc_floor(F.col("published_at"), self.window).alias("window_start"),
                           F.explode(words("description")).alias("word"))
        toks = toks.where(F.col("word").isin(self.targets))
        return toks.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("count"))

    def after(self, spark: SparkSession, batch_id: int, prev: int | None, new_max: int | None) -> None:
        # Windows ending at or before the watermark can no longer change.  The
        # bounds are on the stored window_start column itself, so Parquet footer
        # statistics skip delta files of other times.
        if new_max is None:
            return
        hi = new_max - self.lateness - self.window
        start = F.col("window_start")
        closing = start <= F.timestamp_micros(F.lit(hi))
        if prev is not None:
            closing = closing & (start > F.timestamp_micros(F.lit(prev - self.lateness - self.window)))
        sums = self.deltas.summed(spark, ["window_start", "word"], "count")
        done = sums.where(closing)
        self.closed.write(done.select("window_start", F.timestamp_micros(
            F.unix_micros("window_start") + F.lit(self.window)).alias("window_end"), "word", "count"), batch_id)
        if batch_id and batch_id % self.compact_every == 0:
            self.deltas.compact(spark, sums)

    def result(self, spark: SparkSession) -> DataFrame:
        """Counts of every window, closed or still open: ``[window_start, window_end, word, count]``."""
        sums = self.deltas.summed(spark, ["window_start", "word"], "count")
        return sums.select("window_start", F.timestamp_micros(
            F.unix_micros("window_start") + F.lit(self.window)).alias("window_end"), "word", "count")

    def emitted(self, spark: SparkSession) -> DataFrame:
        return self.closed.rows(spark).drop("batch")


class DailyWordCounts(_LateRowJob):
    """Word counts per UTC event day, for a top-k per day."""

    def __init__(self, out: str, lateness_micros: int = 15 * 24 * MICROS_PER_HOUR):
        super().__init__(out, lateness_micros, "day date, word string, count bigint")

    def deltas_of(self, kept: DataFrame) -> DataFrame:
        toks = kept.select(utc_date(F.col("published_at")).alias("day"),
                           F.explode(words("description")).alias("word"))
        return toks.groupBy("day", "word").agg(F.count(F.lit(1)).alias("count"))

    def top(self, spark: SparkSession, k: int = 10) -> DataFrame:
        sums = self.deltas.summed(spark, ["day", "word"], "count")
        ranked = top_k(sums, k, by_count_then_word(), by=("day",))
        return ranked.select("day", F.col("rank").cast("int"), "word", "count")


def start_late_row_job(stream: DataFrame, job: _LateRowJob, checkpoint: str) -> StreamingQuery:
    """Run ``job`` on each micro-batch of ``stream``; progress is kept in ``checkpoint``."""
    return (stream.writeStream.option("checkpointLocation", checkpoint)
                  .foreachBatch(job).start())
