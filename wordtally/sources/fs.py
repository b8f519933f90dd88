"""File operations through the Hadoop FileSystem of a path.

Spark already resolves every path through Hadoop's FileSystem API, so moves,
listings and markers made here work the same on HDFS, object stores and
local disks.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def path(spark: SparkSession, location: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)


def filesystem(spark: SparkSession, location: str):
    """The FileSystem of ``location`` and its Hadoop ``Path``."""
    p = path(spark, location)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, location: str) -> bool:
    fs, p = filesystem(spark, location)
    return bool(fs.exists(p))


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly under ``folder`` (empty when it does not exist)."""
    fs, p = filesystem(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, p = filesystem(spark, pattern)
    return sorted(s.getPath().toString() for s in (fs.globStatus(p) or []))


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, replacing one of the same name."""
    fs, p = filesystem(spark, location)
    fs.create(p, True).close()


def remove_marker(spark: SparkSession, location: str) -> None:
    """Delete a marker file that ``touch`` made."""
    fs, p = filesystem(spark, location)
    fs.delete(p, False)


def replace(spark: SparkSession, source, target) -> None:
    """Move the file ``source`` to ``target`` (Hadoop paths), replacing a file there in one step."""
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    options = sc._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    options[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    configuration = sc._jsc.hadoopConfiguration()
    files = target.getFileSystem(configuration)
    hadoop.FileContext.getFileContext(files.getUri(), configuration).rename(files.makeQualified(source), files.makeQualified(target), options)


def qualified(spark: SparkSession, location: str) -> str:
    """The fully qualified URI of ``location``, without a trailing slash."""
    fs, p = filesystem(spark, location)
    return fs.makeQualified(p).toString().rstrip("/")


def path_of_uri(spark: SparkSession, uri: str):
    """A Hadoop ``Path`` for a URI string such as Spark's ``_metadata.file_path`` (percent-encoded)."""
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
