"""Scanning texts for secrets with a ledger of what was scanned before.

A text version is named by the SHA-256 of its bytes.  The ledger holds, for each such
blob, the rules it was scanned with and what they found.  A scan reads only blobs that
some current rule has not seen, however many documents hold them, and then joins the
findings back to every document.  A changed pattern gets a new version, which makes its
pairs with all blobs unseen.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordtally.llm.storage import stored
from wordtally.sources import fs


@dataclass(frozen=True)
class Rule:
    """A pattern; a match counts if ``group`` of it has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
LEDGER = "blob binary, rules array<string>, findings array<struct<start int, rule string, end int>>"


def _scanner(rules: tuple[Rule, ...]):
    @F.arrow_udf(T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("rule", T.StringType()), T.StructField("end", T.IntegerType())])))
    def scan(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        compiled = {rule.name: (re.compile(rule.pattern, re.ASCII), rule) for rule in rules}
        found = []
        for text, names in zip(texts, wanted):
            string = text.as_py()
            found.append([{"start": m.start(), "rule": name, "end": m.end()} for name in names.as_py()
                          for pattern, rule in [compiled[name]] for m in pattern.finditer(string) if len(m[rule.group]) >= rule.least])
        return pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("rule", pa.string()), ("end", pa.int32())])))

    return scan


def ledger_rows(spark: SparkSession, ledger: str, blobs: DataFrame) -> DataFrame:
    """The ledger's rows about ``blobs``; Spark sends a short list of blobs to where the ledger is read."""
    return spark.read.schema(LEDGER).parquet(ledger).join(blobs.select("blob"), "blob", "left_semi")


def scan_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) of every row; ``spans`` are structs of start, rule number, end in that order.

    Offsets count code points and exclude the end.  ``ledger`` is a folder on shared
    storage; the scan reads it, appends what it scanned and changes nothing else there.
    Only its rows about blobs of this scan are grouped, so the cost follows the new texts
    and not the history.  Ids may repeat, once per version of a document.  A null text is an empty one.  Texts
    move once, to meet the list of blobs to scan; a blob that many documents hold is
    known by its smallest id, so its copies do not gather in a task.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("blob", F.unhex(F.sha2("text", 256)))
    versions = stored(texts.select("id", "blob"), "versions")
    blobs = stored(versions.groupBy("blob").agg(F.min("id").alias("id")), "blobs")
    known = ledger_rows(spark, ledger, blobs) if fs.names(spark, ledger) else spark.createDataFrame([], LEDGER)
    current = F.array(*(F.lit(rule.name) for rule in rules))
    seen = known.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    unseen = (blobs.join(seen, "blob", "left")
              .select("blob", "id", F.array_except(current, F.coalesce("seen", F.array().cast("array<string>"))).alias("rules")).where("size(rules) > 0"))
    todo = stored(unseen, "unseen").withColumnsRenamed({"blob": "_blob", "id": "_id"})
    met = texts.join(todo, texts["id"].eqNullSafe(todo["_id"]) & (texts["blob"] == todo["_blob"]))
    scanned = met.select("blob", "rules", _scanner(rules)("text", "rules").alias("findings")).dropDuplicates(["blob"])
    scanned.write.mode("append").parquet(ledger)

    number = F.array_position(current, F.col("finding.rule")).cast("int") - 1
    spans = (ledger_rows(spark, ledger, blobs).select("blob", F.explode("findings").alias("finding")).where(F.col("finding.rule").isin([rule.name for rule in rules]))
             .groupBy("blob").agg(F.sort_array(F.collect_set(F.struct(F.col("finding.start").alias("start"), number.alias("rule"), F.col("finding.end").alias("end")))).alias("spans")))
    none = F.array().cast("array<struct<start int, rule int, end int>>")
    return versions.join(spans, "blob", "left").select(F.col("id").alias(id_col), F.coalesce("spans", none).alias("spans"))
