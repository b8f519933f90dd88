"""Each operator applied to a folder of tables; every function takes (spark, folder)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm import bpe, codebooks, lines, mixing, quality, quality_model, repeats, resharding, secret_scan, simhash, toxicity, vectors
from wordtally.llm.running import running_total
from wordtally.llm.storage import stored
from wordtally.session import run_folder

OLD_SHARDS, NEW_SHARDS = 20, 24
BASE_SECRETS = 3  # of the secret rules: assignments, access keys, hexadecimal strings


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def token_ranks() -> str:
    """Path of the multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, by four-word shingles and four bits."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    ranks = token_ranks()
    encoded = bpe.encode(_table(spark, folder, "documents"), ranks)
    return encoded.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), F.sha2(bpe.decode(F.col("tokens"), spark, ranks), 256).alias("decoded_sha256"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document when repeated strings of 100 bytes go, with a digest of it."""
    kept = repeats.remove_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents moved from 20 shards by id to 24 of equal bytes, with each one's place in its shard."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(OLD_SHARDS)).cast("int").alias("shard"))
    text = F.coalesce("text", F.lit(""))
    rows = stored(resharding.reshard(docs, NEW_SHARDS).select("doc_id", "shard", (F.octet_length(text) + resharding.ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
                  .withColumn("row", F.monotonically_increasing_id()), "resharded")
    placed = running_total(rows.withColumn("place", F.xxhash64("doc_id")).withColumn("one", F.lit(1).cast("long")), "shard", "place", ("doc_id", "row"), "one")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("start").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept, its source judged as a host."""
    return quality.assess_quality(_table(spark, folder, "documents")).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_failed")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds and all spans, scanned with a fresh ledger."""
    found = secret_scan.scan_secrets(_table(spark, folder, "documents"), run_folder(spark, "ledger"))
    kinds = F.array(*(F.lit(rule.kind) for rule in secret_scan.RULES))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rule"]), s["start"], s["end"])), ",")
    count = lambda rule: F.size(F.filter("spans", lambda s: s["rule"] == rule)).cast("long")
    base = F.filter("spans", lambda s: s["rule"] < BASE_SECRETS)
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of the labels that are learned."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.fit_toxicity(docs.where(~held_out), _table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document, sources weighing 5, 2, 1 in turn."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, compared within its label."""
    return vectors.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of every document and a digest of it without the lines that ten or more documents share."""
    kept = lines.drop_common_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A code of four bytes for every embedding, what it loses, and a digest of the codebooks."""
    codes, books = codebooks.compress_vectors(_table(spark, folder, "embeddings").select("vec_id", "label", "embedding"))
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book.tolist() for x in entry).encode()).hexdigest()
    rows = stored(codes, "codes")
    totals = rows.groupBy(F.struct("label").alias("group")).agg(F.sum("error").alias("label_error"))
    written = F.lower(F.array_join(F.transform("code", lambda entry: F.lpad(F.hex(entry), 2, "0")), ""))
    return rows.join(totals, F.struct("label").eqNullSafe(F.col("group"))).select("vec_id", written.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality of every document; a third of the ids is held out of the labels that are learned."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = quality_model.fit_quality(docs, _table(spark, folder, "labels").where(~held_out & (F.col("quality") == 1)))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_model.quality_score(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
