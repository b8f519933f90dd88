"""Checks and history over published count reports.

A report is the rows of one ``report_id``.  For each corpus, prefix and run
date the latest report has the latest ``written_at``, ties to the larger
``report_id``; earlier ones are superseded.  A word listed twice in a report
takes the larger of its counts.

Report headers (one row per report) are small next to report rows, so the
windows and pivots run over headers and the rows are only joined by key.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtally.functions.text import DEFAULT_TARGETS
from wordtally.functions.time import utc_date

KEY = ["corpus", "prefix", "run_date"]
TARGET_PREFIX = "word_count"
FULL_PREFIX = "word_count_all"


def headers(rows: DataFrame) -> DataFrame:
    """One row per report: key, ``written_at`` and its row figures.

    Rows are first added up by report and key, which takes no memory for each row.  Taking
    the first key of a report from its rows would have every task sort all of its rows.
    """
    keyed = rows.groupBy("report_id", *KEY).agg(
        F.max("written_at").alias("written_at"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("count").alias("total_count"))
    return keyed.groupBy("report_id").agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in KEY],
        F.max("written_at").alias("written_at"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("total_count").cast("bigint").alias("total_count"))


def latest_headers(rows: DataFrame) -> DataFrame:
    """The latest report per corpus, prefix and run date: ``[*KEY, report_id, written_at]``."""
    h = headers(rows)
    best = F.max_by(F.struct("report_id", "written_at"), F.struct("written_at", "report_id"))
    return (h.groupBy(*KEY).agg(best.alias("b"))
             .select(*KEY, F.col("b.report_id").alias("report_id"), F.col("b.written_at").alias("written_at")))


def deduplicated_rows(rows: DataFrame) -> DataFrame:
    """``[report_id, word, count]`` with a repeated word taking its larger count."""
    return rows.groupBy("report_id", "word").agg(F.max("count").alias("count"))


def _of_prefix(rows: DataFrame, prefix: str) -> DataFrame:
    """Rows of one report kind; all rows of a report share its prefix, so this
    filter is exact and reaches the Parquet scan."""
    return rows.where(F.col("prefix") == prefix)


def latest_rows(rows: DataFrame, prefix: str | None = None,
                words: Iterable[str] | None = None) -> DataFrame:
    """Deduplicated rows of the latest reports, optionally of one prefix and some words."""
    if prefix is not None:
        rows = _of_prefix(rows, prefix)
    latest = latest_headers(rows)
    if words is not None:
        rows = rows.where(F.col("word").isin(list(words)))
    kept = rows.join(latest.select("report_id"), "report_id", "left_semi")
    return deduplicated_rows(kept).join(latest, "report_id")


def reconcile_counts(rows: DataFrame, targets: Iterable[str] = DEFAULT_TARGETS) -> DataFrame:
    """Per corpus and date with both latest reports: each target's counts and whether they agree."""
    targets = list(dict.fromkeys(targets))
    latest = latest_headers(rows)
    pairs = (latest.groupBy("corpus", "run_date")
                   .agg(F.max(F.when(F.col("prefix") == TARGET_PREFIX, F.col("report_id"))).alias("t_id"),
                        F.max(F.when(F.col("prefix") == FULL_PREFIX, F.col("report_id"))).alias("a_id"))
                   .where(F.col("t_id").isNotNull() & F.col("a_id").isNotNull()))
    probes = pairs.select("corpus", "run_date", "t_id", "a_id",
                          F.explode(F.array(*[F.lit(t) for t in targets])).alias("word"))
    hits = deduplicated_rows(rows.where(F.col("word").isin(targets)))
    t = hits.select(F.col("report_id").alias("t_id"), "word", F.col("count").alias("target_count"))
    a = hits.select(F.col("report_id").alias("a_id"), "word", F.col("count").alias("all_count"))
    joined = probes.join(t, ["t_id", "word"], "left").join(a, ["a_id", "word"], "left")
    tc = F.coalesce("target_count", F.lit(0)).cast("bigint")
    ac = F.coalesce("all_count", F.lit(0)).cast("bigint")
    return joined.select("corpus", "run_date", "word", tc.alias("target_count"),
                         ac.alias("all_count"), (tc == ac).alias("consistent"))


def missing_targets_per_report(rows: DataFrame, targets: Iterable[str] = DEFAULT_TARGETS) -> DataFrame:
    """Per latest target-word report: each target without a row in it."""
    targets = list(dict.fromkeys(targets))
    rows = _of_prefix(rows, TARGET_PREFIX)
    latest = latest_headers(rows)
    probes = latest.select("corpus", "run_date", "report_id",
                           F.explode(F.array(*[F.lit(t) for t in targets])).alias("word"))
    present = rows.where(F.col("word").isin(targets)).select("report_id", "word")
    return probes.join(present, ["report_id", "word"], "left_anti").select(
        "corpus", "run_date", "report_id", "word")


def targets_from_full_report(rows: DataFrame, targets: Iterable[str] = DEFAULT_TARGETS) -> DataFrame:
    """Each latest all-word report restricted to the targets."""
    got = latest_rows(rows, FULL_PREFIX, list(dict.fromkeys(targets)))
    return got.select("corpus", "run_date", "word", "count")


def published_report_validation(rows: DataFrame) -> DataFrame:
    """Per report: size, repeated and conflicting words, total count, superseded flag.

    The rows are read once: summed per word, then per report; only headers meet in a window.
    """
    header = ["report_id", *KEY, "written_at"]
    per_word = rows.groupBy(*header, "word").agg(
        F.count(F.lit(1)).alias("n"), F.min("count").alias("low"), F.max("count").alias("high"), F.sum("count").alias("total"))
    reports = per_word.groupBy(*header).agg(
        F.sum("n").alias("n_rows"), F.count_if(F.col("n") > 1).alias("n_repeated_words"),
        F.count_if(F.col("low") != F.col("high")).alias("n_conflicting_words"), F.sum("total").alias("total_count"))
    latest_first = Window.partitionBy(*KEY).orderBy(F.desc("written_at"), F.desc("report_id"))
    return reports.select("report_id", *KEY, "written_at", "n_rows", "n_repeated_words", "n_conflicting_words",
                          "total_count", (F.row_number().over(latest_first) > 1).alias("superseded"))


def day_over_day_change(rows: DataFrame, prefix: str = FULL_PREFIX) -> DataFrame:
    """Each latest report against the corpus's previous run date, word by word.

    Every latest report plays up to two roles: "current" for its own run date
    and "previous" for the corpus's next run date.  A small role table (two
    rows per report) is joined to the rows, and one aggregate per (corpus,
    run date, word) takes each role's count, the larger one for a word listed
    twice.  That replaces two joins and a full outer join with one shuffle, made
    before the aggregate: nearly every word of a scan task is a group of its own there,
    so a task that reads many well-compressed rows would hold all of them.
    The role table's size is only known once its stage has run, so the join
    is left to AQE, which broadcasts it at runtime when it is small.
    """
    rows = _of_prefix(rows, prefix)
    latest = latest_headers(rows)
    w = Window.partitionBy("corpus").orderBy("run_date")
    dated = latest.select("corpus", "run_date", "report_id",
                          F.lag("run_date").over(w).alias("prev_run_date"),
                          F.lead("run_date").over(w).alias("next_run_date"))
    current = dated.where(F.col("prev_run_date").isNotNull()).select(
        "report_id", "corpus", "run_date", "prev_run_date", F.lit("cur").alias("role"))
    previous = dated.where(F.col("next_run_date").isNotNull()).select(
        "report_id", "corpus", F.col("next_run_date").alias("run_date"),
        F.col("run_date").alias("prev_run_date"), F.lit("prev").alias("role"))
    roles = current.unionByName(previous)
    tagged = rows.select("report_id", "word", "count").join(roles, "report_id")
    group = ["corpus", "run_date", "prev_run_date", "word"]
    merged = tagged.repartition(*group).groupBy(*group).agg(
        F.max(F.when(F.col("role") == "cur", F.col("count"))).alias("c"),
        F.max(F.when(F.col("role") == "prev", F.col("count"))).alias("p"))
    c = F.coalesce("c", F.lit(0)).cast("bigint")
    p = F.coalesce("p", F.lit(0)).cast("bigint")
    return merged.select("corpus", "run_date", "prev_run_date", "word", c.alias("count"),
                         p.alias("prev_count"), (c - p).alias("change"))


def first_reports(articles: DataFrame, rows: DataFrame, id_col: str = "article_id", feed_col: str = "feed", arrival_col: str = "ingested_at") -> DataFrame:
    """Each delivery with the first all-word report that contains it: ``[<id>, <arrival>, report_id, written_at]``.

    A corpus is named by a code, a hyphen and the feed it holds, and its report contains
    what the feed had delivered when the report was written.  Deliveries that no report
    contains yet have nulls.  Reports are cut into days, so deliveries find theirs by an
    equality of feed and day, and a large feed is spread over as many groups as it has days.
    """
    deliveries = articles.select(id_col, F.col(arrival_col), F.col(feed_col).alias("_feed"), utc_date(F.col(arrival_col)).alias("_day")).distinct()
    begun = articles.groupBy(F.col(feed_col).alias("_feed")).agg(F.min(arrival_col).alias("begun"))
    written = headers(_of_prefix(rows, FULL_PREFIX)).where("instr(corpus, '-') > 0").select(F.expr("substring(corpus, instr(corpus, '-') + 1)").alias("_feed"), "report_id", "written_at")
    written = written.groupBy("_feed", "written_at").agg(F.min("report_id").alias("report_id"))
    covered = written.withColumn("after", F.lag("written_at").over(Window.partitionBy("_feed").orderBy("written_at"))).join(begun, "_feed")
    first_day, last_day = utc_date(F.coalesce("after", "begun")), utc_date(F.col("written_at"))
    spans = covered.where(first_day <= last_day).select("_feed", "report_id", "written_at", "after", F.explode(F.sequence(first_day, last_day)).alias("_day"))
    inside = (F.col(arrival_col) <= F.col("written_at")) & (F.col("after").isNull() | (F.col(arrival_col) > F.col("after")))
    same = (F.col("d._feed") == F.col("s._feed")) & (F.col("d._day") == F.col("s._day"))
    return deliveries.alias("d").join(spans.alias("s"), same & inside, "left").select(id_col, arrival_col, "report_id", "written_at")
