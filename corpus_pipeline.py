"""A pipeline that turns a table of documents into training tokens.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame.  All but the
last return the columns of ``docs``.  ``run`` stores each stage's result before the next
one starts, so a lost executor costs a reread and not the stages before.  A null text is
an empty one, columns beyond those of the documents pass through, and an empty table stays
empty.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm import bpe, lines, mixing, quality, simhash
from wordtally.llm.queries import token_ranks
from wordtally.llm.storage import stored


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``kept``, which may be nearly as many: they are not broadcast."""
    met = docs.select(F.struct("*").alias("doc")).join(kept.select("doc_id").hint("merge"), F.col("doc.doc_id").eqNullSafe(F.col("doc_id")), "left_semi")
    return met.select("doc.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a rejected source."""
    return _only(docs, quality.assess_quality(docs).where("kept"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that ten or more documents share; documents stay, even if emptied."""
    kept = lines.drop_common_lines(docs)
    return kept.select(*(F.char_length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else c for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    groups = simhash.near_duplicates(docs, shingle_words=4, max_bits=4)
    return _only(docs, groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of the mix.

    A document comes as often as the mix takes its words, rounded to whole copies.
    """
    copies = F.round(F.sum("taken") / F.sum("size")).cast("int")
    mix = mixing.mix_sources(docs).where("taken > 0").groupBy("doc_id").agg(copies.alias("copies")).where("copies > 0")
    met = docs.select(F.struct("*").alias("doc")).join(mix.hint("merge"), F.col("doc.doc_id").eqNullSafe(F.col("doc_id")))
    return met.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document in the mix."""
    return bpe.encode(docs, token_ranks())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near-duplicate documents", keep_one_of_each_group),
    ("source mix", mix_to_weights),
    ("tokens", encode_tokens),
]


def _results(spark: SparkSession, folder: str) -> Iterator[tuple[str, DataFrame]]:
    """The documents of ``folder``, then what each stage makes of them; all but the last are stored."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    yield "documents", docs
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
        yield name, docs
    name, stage = STAGES[-1]
    yield name, stage(spark, docs, folder)


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over the documents of ``folder``."""
    *_, (_, tokens) = _results(spark, folder)
    return tokens


def report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, words and bytes before and after each stage, to see what each one costs.

    Words are runs of anything but ASCII whitespace.  The last stage leaves tokens in place
    of words, and its bytes are those of the token ids.
    """
    rows = []
    for name, docs in _results(spark, folder):
        words, content = (F.col("n_tokens"), "tokens") if "tokens" in docs.columns else (F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), "text")
        rows.append((name, *docs.agg(F.count("*"), F.coalesce(F.sum(words), F.lit(0)), F.coalesce(F.sum(F.octet_length(content)), F.lit(0))).first()))
    steps = [(number, after[0], before[1], after[1], before[2], after[2], before[3], after[3]) for number, (before, after) in enumerate(zip(rows, rows[1:]), 1)]
    return spark.createDataFrame(steps, "step int, stage string, documents_before long, documents_after long, words_before long, words_after long, bytes_before long, bytes_after long")
