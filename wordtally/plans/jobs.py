"""The report jobs: JSON Lines corpus in, dated and verified Parquet reports out.

Each job makes one pass over the input and tokenizes each text once.  Record,
token and word totals are carried through the count and collected with ``observe``
during the report write, after the last shuffle, so tasks that run again add nothing.
The published file is then reopened and its schema and row count compared with what
was written.  Any mismatch raises.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.observed import observed, reported
from wordtally.functions.text import DEFAULT_TARGETS, words
from wordtally.sources import fs, jsonl
from wordtally.sources.parquet import (PublishError, fingerprint, path_exists, publish, report_path,
                                       schema_matches, stage, staged_file, staging_path)

TARGET_PREFIX = "word_count"
FULL_PREFIX = "word_count_all"


@dataclass
class Report:
    """A published report: where it is, what the run counted, and its rows read back."""
    path: str
    rows: DataFrame
    metrics: dict = field(default_factory=dict)


def read_corpus(spark: SparkSession, input_path: str) -> DataFrame:
    """JSON Lines records (malformed ones kept) of every file under ``input_path``."""
    return jsonl.parse_records(jsonl.read_jsonl_lines(spark, input_path))


def _input_schema(records: DataFrame, obs: Observation) -> str | None:
    """The schema of the good records, seen during the write; read again only if Spark pruned the observation.

    Rows that a repeated task shows twice do not change a schema, so it may be observed below the shuffle.
    """
    got = reported(obs)
    return (got or records.agg(_schema_metric()).first().asDict())["schema"]


def _schema_metric() -> F.Column:
    return F.schema_of_variant_agg(F.when(~F.col("malformed"), F.col("_v"))).alias("schema")


def _report_metrics() -> list[F.Column]:
    listed = F.when(F.col("word").isNotNull(), F.col("count"))
    return [F.count("word").alias("rows"), F.coalesce(F.sum(listed), F.lit(0)).alias("occurrences"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("tokens")]


def _input_metrics() -> list[F.Column]:
    return [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("records", "malformed")]


def _counted(records: DataFrame, targets: Iterable[str] | None) -> tuple[DataFrame, Observation]:
    """Counts per word, with the records (and malformed ones among them) whose first word it is.

    Everything that is not listed comes together under null: records without words and,
    with ``targets``, all other words.  Records are added up in the aggregate itself, so
    the totals stay right when a lost executor's tasks run again.
    """
    obs = Observation("schema")
    tokens = records.observe(obs, _schema_metric()).select("malformed", F.posexplode_outer(words("description")).alias("place", "token"))
    first = F.coalesce(F.col("place") == 0, F.lit(True))
    word = F.col("token") if targets is None else F.when(F.col("token").isin(list(targets)), F.col("token"))
    return tokens.groupBy(word.alias("word")).agg(F.count("token").alias("count"), F.count_if(first).alias("records"),
                                                  F.count_if(first & F.col("malformed")).alias("malformed")), obs


def _verified(back: DataFrame, path: str, expected_rows: int) -> DataFrame:
    """``back``, the rows read from ``path``, if their schema and number are right."""
    if not schema_matches(back):
        raise PublishError(f"{path} has schema {back.schema.simpleString()}, expected word string, count bigint")
    n = back.count()
    if n != expected_rows:
        raise PublishError(f"{path} holds {n} rows, {expected_rows} were written")
    return back


def report_job(spark: SparkSession, input_path: str, output_dir: str, prefix: str,
               targets: Iterable[str] | None = None, run_date: datetime.date | None = None,
               single_file: bool = True) -> Report:
    """Count words of the corpus (all, or only ``targets``) and publish one dated report."""
    run_date = run_date or datetime.date.today()
    # A stopped earlier run may have left this report's staging folder; the
    # staging write below overwrites it and publishing removes it.
    recovered = path_exists(spark, staging_path(output_dir, prefix, run_date))
    _finish_pair(spark, output_dir, run_date)
    corpus = read_corpus(spark, input_path)
    counts, schema_obs = _counted(corpus, targets)
    out_obs = Observation("report")
    staged = stage(counts, output_dir, prefix, run_date, single_file, out_obs, [*_report_metrics(), *_input_metrics()], F.col("word").isNotNull())
    out = observed(out_obs, rows=0, occurrences=0, tokens=0, records=0, malformed=0)
    written = out["rows"]
    _verified(staged.read(), staged.staging, written)  # before the old report is touched
    path = staged.publish()
    rows = _verified(spark.read.parquet(path), path, written)
    metrics = {"records": out["records"], "malformed": out["malformed"], "schema": _input_schema(corpus, schema_obs), "tokens": out["tokens"], "report_rows": written,
               "occurrences": out["occurrences"], "recovered_staging": recovered}
    if targets is not None:
        metrics["matched"] = metrics["occurrences"]
    return Report(path, rows, metrics)


def target_word_report(spark: SparkSession, input_path: str, output_dir: str,
                       run_date: datetime.date | None = None,
                       targets: Iterable[str] = DEFAULT_TARGETS) -> Report:
    """The target-word report ``word_count_<date>.parquet``."""
    return report_job(spark, input_path, output_dir, TARGET_PREFIX, list(targets), run_date)


def all_word_report(spark: SparkSession, input_path: str, output_dir: str,
                    run_date: datetime.date | None = None, single_file: bool = True) -> Report:
    """The all-word report ``word_count_all_<date>.parquet`` (a folder with ``single_file=False``)."""
    return report_job(spark, input_path, output_dir, FULL_PREFIX, None, run_date, single_file)


def _pair_marker(output_dir: str, run_date: datetime.date) -> str:
    return f"{output_dir.rstrip('/')}/_pair_{run_date:%Y%m%d}"


def read_pair(spark: SparkSession, output_dir: str, run_date: datetime.date) -> tuple[DataFrame, DataFrame]:
    """The target-word and the all-word report of a date, always from the same run of ``both_reports``.

    A marker stands in ``output_dir`` while the two checked files are moved.  If the run
    stopped there, a report that was not moved yet is read from its staging folder.
    """
    moving = fs.exists(spark, _pair_marker(output_dir, run_date))
    found = []
    for prefix in (TARGET_PREFIX, FULL_PREFIX):
        staged = staged_file(spark, output_dir, prefix, run_date)
        found.append(staged.read() if moving and staged.data_files() else spark.read.parquet(report_path(output_dir, prefix, run_date)))
    return found[0], found[1]


def _finish_pair(spark: SparkSession, output_dir: str, run_date: datetime.date) -> None:
    """Make the moves that a stopped run of ``both_reports`` left open, before its staging folders are used again."""
    marker = _pair_marker(output_dir, run_date)
    if fs.exists(spark, marker):
        for prefix in (FULL_PREFIX, TARGET_PREFIX):
            staged = staged_file(spark, output_dir, prefix, run_date)
            for file in staged.data_files():
                fs.replace(spark, fs.path(spark, file), fs.path(spark, staged.final))
        fs.touch(spark, marker)  # this run's own marker takes the place of the old one
        fs.remove_marker(spark, marker)


def both_reports(spark: SparkSession, input_path: str, output_dir: str,
                 run_date: datetime.date | None = None,
                 targets: Iterable[str] = DEFAULT_TARGETS) -> tuple[Report, Report]:
    """Both reports from one read of the corpus, published only when both verify.

    The all-word report is staged first; the target report is derived from
    the staged file, so the input is read once.  Both staged files are
    checked before either is moved into place.  One marker commits the pair: before
    it is set the old reports stand, and from then on ``read_pair`` gives the new ones.
    """
    run_date = run_date or datetime.date.today()
    _finish_pair(spark, output_dir, run_date)
    corpus = read_corpus(spark, input_path)
    counts, schema_obs = _counted(corpus, None)
    out_obs = Observation("report")
    full = stage(counts, output_dir, FULL_PREFIX, run_date, True, out_obs, [*_report_metrics(), *_input_metrics()], F.col("word").isNotNull())
    out = observed(out_obs, rows=0, occurrences=0, records=0, malformed=0)
    full_rows = out["rows"]
    staged_full = full.read()
    hits = staged_full.where(F.col("word").isin(list(targets)))
    hit_obs = Observation("targets")
    part = stage(hits, output_dir, TARGET_PREFIX, run_date, True, hit_obs, _report_metrics())
    hit = observed(hit_obs, rows=0, occurrences=0)
    target_rows = hit["rows"]
    for staged, n in ((full, full_rows), (part, target_rows)):
        _verified(staged.read(), staged.staging, n)
    marker = _pair_marker(output_dir, run_date)
    fs.touch(spark, marker)
    full_path = full.publish()
    target_path = part.publish()
    fs.remove_marker(spark, marker)
    base = {"records": out["records"], "malformed": out["malformed"], "schema": _input_schema(corpus, schema_obs), "tokens": out["occurrences"]}
    full_report = Report(full_path, _verified(spark.read.parquet(full_path), full_path, full_rows),
                         {**base, "report_rows": full_rows, "occurrences": out["occurrences"]})
    target_report = Report(target_path, _verified(spark.read.parquet(target_path), target_path, target_rows),
                           {**base, "report_rows": target_rows, "matched": hit["occurrences"]})
    return target_report, full_report


def both_reports_rows(target: Report, full: Report) -> DataFrame:
    """The two reports' rows, tagged ``word_count`` / ``word_count_all``."""
    return (target.rows.select(F.lit(TARGET_PREFIX).alias("report"), "word", "count")
            .unionByName(full.rows.select(F.lit(FULL_PREFIX).alias("report"), "word", "count")))


def readback_check(counts: DataFrame, output_dir: str, prefix: str = FULL_PREFIX,
                   run_date: datetime.date | None = None) -> DataFrame:
    """Publish ``counts`` and compare the reopened file with what was written.

    Content is compared through an order-independent fingerprint (row count
    and sum of row hashes) observed during the write and recomputed from the
    file, so neither copy is collected or joined.  Raises when a check fails;
    otherwise returns one row ``[rows_written, rows_read, schema_ok, content_ok]``.
    """
    spark = counts.sparkSession
    obs = Observation("written")
    path, back = publish(counts, output_dir, prefix, run_date, True, obs, fingerprint(counts))
    written = observed(obs, rows=0, hash_sum=0)
    read = back.agg(*fingerprint(back)).collect()[0]
    schema_ok = schema_matches(back)
    content_ok = schema_ok and read["rows"] == written["rows"] and read["hash_sum"] == written["hash_sum"]
    result = spark.createDataFrame(
        [(int(written["rows"]), int(read["rows"]), bool(schema_ok), bool(content_ok))],
        "rows_written bigint, rows_read bigint, schema_ok boolean, content_ok boolean")
    if not (schema_ok and content_ok and read["rows"] == written["rows"]):
        raise PublishError(f"read-back check failed for {path}")
    return result
