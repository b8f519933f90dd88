"""JSON Lines records from landed lines.

``parse_records`` works on any DataFrame with one row per line: the landed
``raw_lines`` table, or text files read by ``read_jsonl_lines``.  Parsing is
a narrow per-row projection, so it runs where the lines are, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.functions import jsonline as J
from wordtally.functions.observed import observed
from wordtally.functions.text import word_total
from wordtally.functions.time import utc_date

RECORD_COLUMNS = ["title", "description", "label", "malformed"]
COMPRESSED = r"\.(gz|bz2|zst|snappy|lz4|deflate)$"
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"
REASONS = ["malformed", "description_missing", "description_null", "description_not_string"]


def read_jsonl_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every file under ``path``: ``[file_name, line]``; only LF ends a line."""
    df = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
               .text(path))
    return df.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def split_lines(text: DataFrame) -> DataFrame:
    """``[file_name, _block, _size, line]`` of a text scan: the byte offset of the line's
    file split and the file's stored size come from the scan's metadata."""
    return text.select(F.col("_metadata.file_path").alias("file_name"),
                       F.col("_metadata.file_block_start").alias("_block"),
                       F.col("_metadata.file_size").alias("_size"),
                       F.col("value").alias("line"))


def split_positions(lines: DataFrame) -> DataFrame:
    """Add ``_row``, a per-task increasing id, to ``split_lines`` output straight from the scan.

    It must be applied before any shuffle, so that the consecutive lines of a
    split have consecutive ids.  Persist the result before ``number_lines``,
    which reads it twice.
    """
    return lines.withColumn("_row", F.monotonically_increasing_id())


def number_lines(positions: DataFrame) -> DataFrame:
    """``[file_name, line_no, line]``: 1-based line numbers without reading a file whole.

    A large file is read as several splits by several tasks.  A line's number
    is the lines of the file's earlier splits plus its place in its own
    split; the per-split counts are one small aggregate and a window over a
    file's splits.

    Hadoop's line reader drops a byte-order mark at the start of a file.  The
    same aggregate restores it: a file's stored size less the bytes of its
    lines and of the separators between them is 0 or 1 (a final line feed),
    and 3 or 4 when a three-byte mark was dropped.  The size of a compressed file says
    nothing about its lines, so its mark is not restored.
    """
    splits = positions.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"),
        F.sum(F.octet_length("line")).alias("_bytes"), F.max("_size").alias("_size"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file_name")
    unread = F.col("_size") - F.sum("_bytes").over(whole) - (F.sum("_n").over(whole) - 1)
    splits = splits.select("file_name", "_block", "_first",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
                           (unread.isin(3, 4) & ~F.col("file_name").rlike(COMPRESSED)).alias("_bom"))
    joined = positions.drop("_size").join(splits, ["file_name", "_block"])
    line_no = (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("bigint")
    line = F.when(F.col("_bom") & (line_no == 1), F.concat(F.lit("\ufeff"), F.col("line"))).otherwise(F.col("line"))
    return joined.select("file_name", line_no.alias("line_no"), line.alias("line"))


def _allow_repeated_keys(lines: DataFrame) -> None:
    """Let the session's JSON parser take objects that repeat a key; the last value counts.

    Spark has only a session setting for this, and reads it when it plans a query.
    """
    lines.sparkSession.conf.set(REPEATED_KEYS, "true")


def parse_records(lines: DataFrame, line_col: str = "line", keep_line: bool = False) -> DataFrame:
    """One row per record (blank lines dropped), with its columns and the quarantine reason.

    Adds ``title, description, label, malformed, reason``; other columns of
    ``lines`` are kept.  ``reason`` is null for a record that gives words from
    a JSON string description.
    """
    _allow_repeated_keys(lines)
    text = J.stripped(F.col(line_col))
    staged = lines.withColumn("_text", text).where(F.col("_text") != "")
    staged = staged.withColumn("_v", J.parsed(F.col("_text")))
    obj = J.is_object(F.col("_text"), F.col("_v"))
    staged = staged.withColumn("malformed", ~obj)
    v = F.when(obj, F.col("_v"))
    desc = J.field(v, "description")
    reason = (F.when(~obj, "malformed")
               .when(desc.isNull(), "description_missing")
               .when(F.is_variant_null(desc), "description_null")
               .when(J.json_type(desc) != "string", "description_not_string"))
    out = staged.select(
        *[c for c in lines.columns if keep_line or c != line_col],
        J.text_field(F.col("_text"), v, "title").alias("title"),
        J.text_field(F.col("_text"), v, "description").alias("description"),
        J.integer_field(v, "label").alias("label"),
        F.col("malformed"),
        reason.alias("reason"),
        F.col("_v"))
    return out


def scan(lines: DataFrame) -> DataFrame:
    """``[file_name, line_no, title, description, label, malformed]`` for every record."""
    return parse_records(lines).select("file_name", "line_no", *RECORD_COLUMNS)


def quarantine(lines: DataFrame) -> DataFrame:
    """Records that cannot give words from a JSON string description, with the raw line."""
    return quarantined(parse_records(lines, keep_line=True))


def observed_records(lines: DataFrame) -> tuple[DataFrame, Observation]:
    """Parsed records with an observation counting records and each quarantine reason.

    The observation fills in with the first action over the records.
    """
    obs = Observation("jsonl_reasons")
    recs = parse_records(lines, keep_line=True).observe(
        obs, F.count(F.lit(1)).alias("records"),
        *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in REASONS])
    return recs, obs


def good_records(recs: DataFrame) -> DataFrame:
    return recs.select("file_name", "line_no", *RECORD_COLUMNS)


def quarantined(recs: DataFrame) -> DataFrame:
    return recs.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")


def input_profile(lines: DataFrame) -> DataFrame:
    """Per top-level field of any well-formed record: presence, nulls and JSON types.

    Fields come from casting each object to ``map<string, variant>``.  Every
    record contributes one marker row (its first field, or a null field for
    malformed and empty records), so the record count comes from the same
    pass; it is spread over the per-field rows by a window over the
    aggregated fields only.
    """
    recs = parse_records(lines)
    fields = F.when(~F.col("malformed"), F.col("_v").cast("map<string,variant>"))
    exploded = recs.select(F.posexplode_outer(fields).alias("pos", "field", "val"))
    first = F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1).otherwise(0)
    per_field = exploded.groupBy("field").agg(
        F.sum(first).alias("records"),
        F.count("val").alias("n_present"),
        F.count(F.when(F.is_variant_null("val"), 1)).alias("n_null"),
        F.array_sort(F.collect_set(F.when(~F.is_variant_null("val"), J.json_type(F.col("val"))))).alias("types"))
    everything = Window.partitionBy()
    return (per_field.withColumn("n_records", F.sum("records").over(everything))
                     .where(F.col("field").isNotNull())
                     .select("field", F.col("n_records").cast("bigint"), F.col("n_present").cast("bigint"),
                             F.col("n_null").cast("bigint"), "types"))


def _preceding_files(lines: DataFrame) -> DataFrame:
    """``[file_name, previous]``: files in landing order, ties by name.

    Files are ordered within their landing day, and days among themselves, so no
    window holds all files.
    """
    files = lines.groupBy("file_name").agg(F.max("landed_at").alias("landed_at")).withColumn("day", utc_date(F.col("landed_at")))
    days = files.groupBy("day").agg(F.max(F.struct("landed_at", "file_name")).alias("last"))
    days = days.select(F.col("day").alias("_day"), F.lag("last.file_name").over(Window.orderBy("day")).alias("_before"))
    within = F.lag("file_name").over(Window.partitionBy("day").orderBy("landed_at", "file_name"))
    return (files.withColumn("_within", within).join(days, F.col("day").eqNullSafe(F.col("_day")))
                 .select("file_name", F.coalesce("_within", "_before").alias("previous")))


def schema_changes(lines: DataFrame) -> DataFrame:
    """``[file_name, field, types, prev_types, change]``: each file's fields against the file before.

    ``types`` are the JSON types of a field's non-null values, an empty list when all
    are null; null where the file lacks the field.  ``change`` is added, removed,
    retyped or same.
    """
    objects = parse_records(lines).where(~F.col("malformed"))
    fields = objects.select("file_name", F.explode(F.col("_v").cast("map<string,variant>")).alias("field", "value"))
    kind = F.when(~F.is_variant_null("value"), J.json_type(F.col("value")))
    types = fields.groupBy("file_name", "field").agg(F.array_sort(F.collect_set(kind)).alias("types"))
    before = (types.withColumnsRenamed({"file_name": "previous", "types": "prev_types"})
                   .join(_preceding_files(lines), "previous").select("file_name", "field", "prev_types"))
    change = (F.when(F.col("prev_types").isNull(), "added").when(F.col("types").isNull(), "removed")
               .when(F.col("types") != F.col("prev_types"), "retyped").otherwise("same"))
    return types.join(before, ["file_name", "field"], "full").select("file_name", "field", "types", "prev_types", change.alias("change"))


def landing_file_stats(lines: DataFrame) -> DataFrame:
    """Per landed file: lines, records, malformed records, records without words, word occurrences."""
    _allow_repeated_keys(lines)
    text = J.stripped(F.col("line"))
    v = J.parsed(text)
    obj = J.is_object(text, v)
    record = text != ""
    desc = J.text_field(text, F.when(obj, v), "description")
    per_line = lines.select(
        "file_name", "landed_at", record.alias("record"), (record & ~obj).alias("malformed"),
        F.when(record, word_total(desc)).alias("n_words"))
    return per_line.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("record"), 1)).cast("bigint").alias("n_records"),
        F.count(F.when(F.col("malformed"), 1)).cast("bigint").alias("n_malformed"),
        F.count(F.when(F.col("n_words") == 0, 1)).cast("bigint").alias("n_no_words"),
        F.coalesce(F.sum("n_words"), F.lit(0)).cast("bigint").alias("n_tokens"))


def ingest(lines: DataFrame, records_path: str, quarantine_path: str) -> dict:
    """Write parsed records and quarantined lines to separate Parquet folders.

    Returns the run's metrics: records and the count per quarantine reason.
    The parsed records are persisted between the two writes, so each line is
    parsed once.
    """
    recs, obs = observed_records(lines)
    recs = recs.persist()
    try:
        good_records(recs).write.mode("overwrite").parquet(records_path)
        metrics = observed(obs, records=0, **{r: 0 for r in REASONS})
        quarantined(recs).write.mode("overwrite").parquet(quarantine_path)
    finally:
        recs.unpersist()
    return metrics
