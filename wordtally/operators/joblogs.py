"""Job runs, outcomes and stage timings from raw job log lines.

A timestamped line is ``YYYY-MM-DD HH:MM:SS,mmm LEVEL [job] message`` (UTC).
A run starts at a timestamped line whose message starts with ``begin `` and
holds the following lines of its log file up to the next such line;
untimestamped lines (tracebacks) belong to their run.

Assigning lines to runs is a running maximum of begin line numbers within a
log file.  It is computed in blocks of line numbers (see
``operators.scans.running_max``), so one huge log file never lands in a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtally.functions.time import seconds_between
from wordtally.operators.scans import running_max

LINE_PATTERN = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}),(\d{3}) (\S+) \[([^\]]*)\] ?(.*)$"

# Stage of a timestamped line, by its message, in this order of precedence.
STAGES = [
    ("session", "session ready", "prefix"),
    ("read", "schema ", "prefix"),
    ("profile", "records=", "contains"),
    ("tokens", "tokens=", "contains"),
    ("tokens", "matched=", "contains"),
    ("write", "staging=", "contains"),
    ("move", "published=", "contains"),
    ("verify", "verified rows=", "contains"),
    ("stop", "end ok", "prefix"),
]


def parse_lines(logs: DataFrame) -> DataFrame:
    """Split each line into time, level, job and message; untimestamped lines keep nulls.

    A line dated by a day that does not exist counts as untimestamped.
    """
    line = F.col("line")
    stamped = line.rlike(LINE_PATTERN)

    def part(i: int) -> F.Column:
        return F.when(stamped, F.regexp_extract(line, LINE_PATTERN, i))

    ts_text = F.concat(part(1), F.lit("."), part(2), F.lit("+00:00"))
    ts = F.try_to_timestamp(ts_text, F.lit("yyyy-MM-dd HH:mm:ss.SSSXXX"))
    return logs.select(
        "log_file", "line_no", "line",
        ts.isNotNull().alias("stamped"),
        ts.alias("ts"),
        *(F.when(ts.isNotNull(), part(i)).alias(name) for i, name in ((3, "level"), (4, "job"), (5, "message"))))


def assign_runs(logs: DataFrame, block_lines: int = 65_536) -> DataFrame:
    """Parsed lines with ``begin_line_no`` of their run; lines before any run are dropped."""
    parsed = parse_lines(logs)
    is_begin = F.col("stamped") & F.col("message").startswith("begin ")
    marked = parsed.withColumn("begin_mark", F.when(is_begin, F.col("line_no")))
    runs = running_max(marked, ["log_file"], "line_no", "begin_mark", "begin_line_no", block_lines)
    return runs.where(F.col("begin_line_no").isNotNull()).drop("begin_mark")


def _outcome(has_ok: F.Column, has_error: F.Column) -> F.Column:
    return F.when(has_ok, "ok").when(has_error, "error").otherwise("stopped")


def run_summary(logs: DataFrame) -> DataFrame:
    """One row per run: job, input, start, last time, duration, outcome, logged records."""
    lines = assign_runs(logs)
    is_begin = F.col("line_no") == F.col("begin_line_no")
    records = F.regexp_extract(F.col("message"), r"records=(\d+)", 1)
    agg = lines.groupBy("log_file", "begin_line_no").agg(
        F.max(F.when(is_begin, F.col("job"))).alias("job"),
        F.max(F.when(is_begin, F.regexp_extract(F.col("message"), r"input=([^ ]*)", 1))).alias("input"),
        F.max(F.when(is_begin, F.col("ts"))).alias("started_at"),
        F.max_by(F.col("ts"), F.when(F.col("stamped"), F.col("line_no"))).alias("last_at"),
        F.max(F.when(F.col("stamped") & (F.col("message") == "end ok"), 1)).isNotNull().alias("has_ok"),
        F.max(F.when(~F.col("stamped") | (F.col("level") == "ERROR"), 1)).isNotNull().alias("has_error"),
        F.min_by(F.when(records != "", records.cast("bigint")),
                 F.when(records != "", F.col("line_no"))).alias("records"))
    return agg.select(
        "log_file", "begin_line_no", "job", "input", "started_at", "last_at",
        seconds_between(F.col("last_at"), F.col("started_at")).alias("duration_seconds"),
        _outcome(F.col("has_ok"), F.col("has_error")).alias("outcome"), "records")


def input_status(logs: DataFrame) -> DataFrame:
    """Per log file and input: runs, successes, failures and the last attempt's outcome."""
    runs = run_summary(logs)
    return runs.groupBy("log_file", "input").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count(F.when(F.col("outcome") == "ok", 1)).cast("bigint").alias("n_ok"),
        F.count(F.when(F.col("outcome") != "ok", 1)).cast("bigint").alias("n_failed"),
        F.max_by("outcome", "begin_line_no").alias("last_outcome"))


def _stage(message: F.Column) -> F.Column:
    expr = None
    for name, text, how in STAGES:
        cond = message.startswith(text) if how == "prefix" else message.contains(text)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def stage_seconds(logs: DataFrame) -> DataFrame:
    """Per job and stage: lines, total and mean seconds since the previous timestamped line of the run."""
    lines = assign_runs(logs).where(F.col("stamped"))
    w = Window.partitionBy("log_file", "begin_line_no").orderBy("line_no")
    timed = lines.select(
        "log_file", "begin_line_no", "line_no",
        F.first(F.when(F.col("line_no") == F.col("begin_line_no"), F.col("job")), ignorenulls=True)
         .over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("run_job"),
        _stage(F.col("message")).alias("stage"),
        seconds_between(F.col("ts"), F.lag("ts").over(w)).alias("seconds"))
    staged = timed.where(F.col("stage").isNotNull() & F.col("seconds").isNotNull())
    return (staged.groupBy(F.col("run_job").alias("job"), "stage")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("seconds").alias("total_seconds"))
                  .select("job", "stage", "n", "total_seconds",
                          (F.col("total_seconds") / F.col("n")).alias("mean_seconds")))
