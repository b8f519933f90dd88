"""Removal of lines that many documents share."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordtally.llm.storage import stored

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORT_LIST = 100_000  # common lines that may pass through the Spark driver on their way to every task


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends and with A-Z lower-cased.

    ``lower`` also changes letters beyond A-Z, so it serves only all-ASCII lines,
    where it is the faster of the two.
    """
    trimmed = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(F.octet_length(trimmed) == F.char_length(trimmed), F.lower(trimmed)).otherwise(F.translate(trimmed, UPPER, LOWER))


@F.arrow_udf(T.StringType())
def _without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    kept = []
    for text, places in zip(texts, dropped):
        gone = set(places.as_py())
        kept.append("\n".join(line for i, line in enumerate(text.as_py().split("\n")) if i not in gone))
    return pa.array(kept, pa.string())


def drop_common_lines(docs: DataFrame, min_documents: int = 10, min_key_chars: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with common lines taken out of the text, plus ``n_lines`` and ``n_dropped``.

    A line goes from every document when its key (see ``line_key``) has at least
    ``min_key_chars`` code points and occurs in at least ``min_documents`` documents.
    The other lines stay as they are, joined by newlines.  Only key hashes of 96 bits
    are counted and joined; texts move once, to meet the places of their dropped lines.
    A key is counted once per document before the shuffle, so one common line does
    not gather in a task.  The common keys are stored before they meet the lines: Spark
    then sends a list of up to ``SHORT_LIST`` to every task, so no line moves, and joins a
    longer one by key, splitting the places of a very common line.  The places have a row
    for each document, so they are never broadcast.  A null or empty text is one empty line, and a text that
    loses all lines becomes empty; a null text with nothing dropped stays null.
    A row with a null id keeps its lines, and rows that share an id count as one document:
    a place dropped in one of them is dropped in all.  Input columns named ``n_lines`` or
    ``n_dropped`` are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = docs.select(F.col(id_col).alias("_id"), F.posexplode(F.split(text, "\n")).alias("_place", "_line"))
    key = line_key(F.col("_line"))
    keyed = stored(lines.select("_id", "_place", key.alias("_key")).where(F.char_length("_key") >= min_key_chars)
                   .select("_id", "_place", F.xxhash64("_key").alias("_h1"), F.hash("_key").alias("_h2")), "lines")
    common = stored(keyed.select("_id", "_h1", "_h2").distinct().groupBy("_h1", "_h2").count().where(F.col("count") >= min_documents).drop("count"), "common-lines")
    common = common if common.count() <= SHORT_LIST else common.hint("merge")
    gone = keyed.join(common, ["_h1", "_h2"]).groupBy("_id").agg(F.collect_set("_place").alias("_gone"))
    met = docs.select(F.struct("*").alias("doc")).join(gone.hint("merge"), F.col("doc")[id_col] == F.col("_id"), "left")
    text = F.coalesce(F.col("doc")[text_col], F.lit(""))
    kept = F.when(F.col("_gone").isNull(), F.col("doc")[text_col]).otherwise(_without_lines(text, F.coalesce("_gone", F.array().cast("array<int>"))))
    return met.select(*((kept if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")),
                      F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
                      F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_dropped"))
