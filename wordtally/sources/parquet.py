"""Parquet sinks: plain overwrite, and dated single-file publishing.

Publishing stages the report in ``<dir>/_staging_<prefix>_<YYYYMMDD>``,
requires a data file there, checks it, moves it to
``<dir>/<prefix>_<YYYYMMDD>.parquet`` (replacing a report of the same name)
and removes the staging folder.  The staging name is fixed per report, so a
rerun after a stopped run overwrites that run's leftover staging folder and
then removes it.  The leading underscore keeps staging folders invisible to
Spark readers of ``<dir>``.

File moves use the Hadoop FileSystem of the path, so the same code works on
HDFS, object stores and local disks.
"""

from __future__ import annotations

import datetime
import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from wordtally.sources import fs

REPORT_COLUMNS = [("word", StringType()), ("count", LongType())]


class PublishError(RuntimeError):
    """A report could not be written, moved or verified."""


def path_exists(spark: SparkSession, path: str) -> bool:
    return fs.exists(spark, path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` to the folder ``path``, replacing its earlier content."""
    df.write.mode("overwrite").parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def report_name(prefix: str, run_date: datetime.date) -> str:
    return f"{prefix}_{run_date:%Y%m%d}"


def staging_path(output_dir: str, prefix: str, run_date: datetime.date) -> str:
    return f"{output_dir.rstrip('/')}/_staging_{report_name(prefix, run_date)}"


def report_path(output_dir: str, prefix: str, run_date: datetime.date) -> str:
    return f"{output_dir.rstrip('/')}/{report_name(prefix, run_date)}.parquet"


def _replaced(final: str) -> str:
    """How the hidden names begin to which earlier versions of a folder report move."""
    folder, name = final.rsplit("/", 1)
    return f"{folder}/_replaced_{name}_"


def _move(hadoop, source, target) -> None:
    if not hadoop.rename(source, target):
        raise PublishError(f"could not move {source} to {target}")


def read_report(spark: SparkSession, output_dir: str, prefix: str, run_date: datetime.date) -> DataFrame:
    """The published report of a date, file or folder, also while or after a run stops replacing it."""
    final = report_path(output_dir, prefix, run_date)
    earlier = [] if fs.exists(spark, final) else fs.glob(spark, f"{_replaced(final)}*")
    # A run may have put the new folder in place between the two looks.
    return spark.read.parquet(earlier[-1] if earlier and not fs.exists(spark, final) else final)


def schema_matches(df: DataFrame, columns=REPORT_COLUMNS) -> bool:
    """True when ``df`` has exactly these column names and types (nullability ignored)."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    return got == list(columns)


@dataclass
class Staged:
    """A report written to its staging folder, not yet published."""
    spark: SparkSession
    staging: str
    final: str
    single_file: bool

    def data_files(self) -> list[str]:
        return fs.glob(self.spark, self.staging + "/part-*")

    def read(self) -> DataFrame:
        files = self.data_files()
        if not files:
            raise PublishError(f"the write produced no data file under {self.staging}")
        if self.single_file and len(files) != 1:
            raise PublishError(f"expected one data file under {self.staging}, found {len(files)}")
        return self.spark.read.parquet(*files) if self.single_file else self.spark.read.parquet(self.staging)

    def publish(self) -> str:
        """Move the staged report to its final name, replacing a report of that name.

        A single file replaces the old one in one step, so readers find one of the two.
        A folder cannot: the old one moves aside to a hidden name first, where
        ``read_report`` finds it until the new one is in place.  It stays there for
        the caller to go back to or to remove.
        """
        files = self.data_files()
        if not files:
            raise PublishError(f"the write produced no data file under {self.staging}")
        hadoop, final = fs.filesystem(self.spark, self.final)
        source = fs.path(self.spark, files[0] if self.single_file else self.staging)
        if self.single_file:
            fs.replace(self.spark, source, final)
        else:
            if hadoop.exists(final):
                _move(hadoop, final, fs.path(self.spark, f"{_replaced(self.final)}{time.time_ns():020d}"))
            _move(hadoop, source, final)
        if self.single_file:
            hadoop.delete(fs.path(self.spark, self.staging), True)
        return self.final


def staged_file(spark: SparkSession, output_dir: str, prefix: str, run_date: datetime.date) -> Staged:
    """The single-file report of a run as it may stand in its staging folder."""
    return Staged(spark, staging_path(output_dir, prefix, run_date), report_path(output_dir, prefix, run_date), True)


def stage(df: DataFrame, output_dir: str, prefix: str, run_date: datetime.date,
          single_file: bool = True, observation: Observation | None = None, metrics: Sequence[F.Column] = (),
          where: F.Column | None = None) -> Staged:
    """Write ``df`` to the report's staging folder (overwriting a stopped run's leftovers).

    ``single_file`` funnels only the final write through one task; the
    aggregate above it keeps its own parallelism.  ``observation`` collects
    ``metrics`` over the rows as they are written, after the last shuffle, so a
    repeated task does not count its rows twice.  Rows that fail ``where`` and columns
    that a report does not have are observed and not written.
    """
    spark = df.sparkSession
    staging = staging_path(output_dir, prefix, run_date)
    out = df.repartition(1) if single_file else df
    if observation is not None:
        out = out.observe(observation, *metrics)
    if where is not None:
        out = out.where(where).select(*(name for name, _ in REPORT_COLUMNS))
    out.write.mode("overwrite").parquet(staging)
    return Staged(spark, staging, report_path(output_dir, prefix, run_date), single_file)


def fingerprint(df: DataFrame, columns=("word", "count")) -> list[F.Column]:
    """Order-independent row count and hash sum of a report, for comparing two copies."""
    h = F.xxhash64(*columns).cast("decimal(38,0)")
    return [F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(h), F.lit(0)).alias("hash_sum")]


def publish(df: DataFrame, output_dir: str, prefix: str, run_date: datetime.date | None = None,
            single_file: bool = True, observation: Observation | None = None, metrics: Sequence[F.Column] = ()) -> tuple[str, DataFrame]:
    """Stage, verify the schema, publish; returns the final path and the report as read back."""
    run_date = run_date or datetime.date.today()
    staged = stage(df, output_dir, prefix, run_date, single_file, observation, metrics)
    if not schema_matches(staged.read()):
        raise PublishError(f"staged report {staged.staging} has schema {staged.read().schema.simpleString()}")
    final = staged.publish()
    return final, df.sparkSession.read.parquet(final)


def publish_reports(rows: DataFrame, root: str, places: Mapping[int, tuple[str, str, datetime.date]]) -> list[str]:
    """Publish many reports with one write: the rows of each ``report_id`` as a single file.

    ``rows`` has ``[report_id, word, count]``, and ``places`` the folder below ``root``, the
    prefix and the date of every report.  The files are written and checked under ``root``
    first and then moved one by one, each replacing a report of its name in one step.
    """
    spark, staging = rows.sparkSession, f"{root.rstrip('/')}/_staging_{uuid.uuid4().hex}"
    if not schema_matches(rows.drop("report_id")):
        raise PublishError(f"the reports have schema {rows.schema.simpleString()}")
    rows.repartition("report_id").write.partitionBy("report_id").parquet(staging)
    files = {int(file.rsplit("/", 2)[1].removeprefix("report_id=")): file for file in fs.glob(spark, f"{staging}/report_id=*/part-*")}
    if files.keys() != places.keys():
        raise PublishError(f"{len(places)} reports were expected under {staging}, found {len(files)}")
    published, folders = [], set()
    for report_id, (folder, prefix, run_date) in places.items():
        final = report_path(f"{root.rstrip('/')}/{folder}", prefix, run_date)
        hadoop, target = fs.filesystem(spark, final)
        if folder not in folders:
            hadoop.mkdirs(target.getParent())
            folders.add(folder)
        fs.replace(spark, fs.path(spark, files[report_id]), target)
        published.append(final)
    hadoop, made = fs.filesystem(spark, staging)
    hadoop.delete(made, True)
    return published
