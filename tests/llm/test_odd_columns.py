"""Every operator and stage on a table whose extra columns have the names of helper columns."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wordtally.llm import bpe, lines, mixing, quality, quality_model, repeats, resharding, secret_scan, simhash, toxicity, vectors
from wordtally.session import run_folder

EXTRA = ["_id", "_gone", "_copies", "_kept", "_label", "_doc", "n_lines", "copies", "row", "place", "size", "number", "key", "count", "doc", "h1", "word", "start"]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: one twice, a null text, an empty one, null ids and sources, and lines that many share."""
    rows = [(i % 29 if i else None, None if i == 3 else "" if i == 4 else " ".join(f"w{i}x{k}" for k in range(70)) + "\nshared by all", f"s{i % 3}" if i % 5 else None) for i in range(30)]
    columns = "doc_id long, text string, source string, lang string, n_chars long"
    return spark.createDataFrame([(*row, "en", len(row[1] or ""), *EXTRA) for row in rows], columns + "".join(f", {c} string" for c in EXTRA))


@pytest.mark.parametrize("operator", [
    simhash.near_duplicates, repeats.remove_repeats, quality.assess_quality, mixing.mix_sources, lines.drop_common_lines,
    lambda docs: secret_scan.scan_secrets(docs, run_folder(docs.sparkSession, "ledger")),
    lambda docs: resharding.reshard(docs.withColumn("shard", F.lit(0)), 2),
], ids=["near duplicates", "repeats", "quality", "mix", "lines", "secrets", "shards"])
def test_each_document_has_one_row(docs, operator):
    rows = operator(docs)
    assert len(set(rows.columns)) == len(rows.columns)
    assert len(rows.collect()) == 30


def test_models_and_tokens(spark, docs, ranks_path):
    labels = docs.select("doc_id", F.lit(1).alias("toxic"), F.lit("x").alias("_id"), F.lit("x").alias("_label"))
    scores = docs.select(toxicity.toxicity(F.col("text"), toxicity.fit_toxicity(docs, labels), spark).alias("a"), quality_model.quality_score(F.col("text"), quality_model.fit_quality(docs, labels), spark).alias("b"))
    assert scores.where("a between 0 and 1 and b between 0 and 1").count() == 30
    assert bpe.encode(docs, ranks_path).count() == 30


def test_vectors(spark):
    rows = spark.createDataFrame([(i, 1, [1.0, float(i % 2)], *EXTRA) for i in range(6)], "vec_id long, label long, embedding array<float>" + "".join(f", {c} string" for c in EXTRA))
    assert sorted((row.n_links, row.component_id) for row in vectors.near_duplicate_vectors(rows).collect()) == [(2, 0)] * 3 + [(2, 1)] * 3


def test_equal_rows_lose_a_common_line_once(docs):
    dropped = [row.n_dropped for row in lines.drop_common_lines(docs).where("doc_id = 0 or doc_id = 1").collect()]
    assert dropped == [1] * len(dropped)


def test_stages_keep_the_columns(spark, docs):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for table, rows in ((docs, docs.count()), (docs.limit(0), 0)):
            kept = stage(spark, table, "")
            assert kept.columns == docs.columns
            assert (name, kept.count() > 0) == (name, rows > 0)
