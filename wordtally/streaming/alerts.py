"""Alerts for articles that mention every word of a caller's target list.

Each micro-batch finds the articles whose description has all of a list's targets among
its words and writes those that were not alerted before.  A batch that runs again after a
stop finds itself committed and writes nothing, so every alert is written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtally.functions.text import words
from wordtally.operators.targets import normalize_target_lists
from wordtally.streaming.sinks import BatchTable

SCHEMA = "list_id string, article_id bigint, alerted_at timestamp, title string"
KEY = ["list_id", "article_id"]


def matching_articles(articles: DataFrame, target_words: DataFrame) -> DataFrame:
    """Per list and article with all of the list's targets in one delivery: the earliest such delivery.

    Only occurrences of targets are shuffled.  A list without targets matches nothing.
    """
    targets = normalize_target_lists(target_words)
    sizes = targets.groupBy("list_id").agg(F.count("*").alias("n_targets"))
    found = articles.select("article_id", "ingested_at", "title", F.explode(F.array_distinct(words("description"))).alias("target"))
    hits = found.join(targets, "target").groupBy("list_id", "article_id", "ingested_at", "title").agg(F.count_distinct("target").alias("n_found"))
    full = hits.join(sizes, "list_id").where("n_found = n_targets")
    first = full.groupBy(*KEY).agg(F.min(F.struct("ingested_at", "title")).alias("first"))
    return first.select(*KEY, F.col("first.ingested_at").alias("alerted_at"), "first.title")


class TargetAlerts:
    """Writes each (list, article) once to the table at ``out``."""

    def __init__(self, out: str, target_words: DataFrame, compact_every: int = 20):
        self.table = BatchTable(out, SCHEMA)
        self.target_words = target_words
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id in self.table.committed(spark):
            return
        known = self.table.current_rows(spark).select(*KEY)
        self.table.write(matching_articles(batch, self.target_words).join(known, KEY, "left_anti"), batch_id)
        if batch_id and batch_id % self.compact_every == 0:
            self.table.compact(spark, self.alerts(spark))

    def alerts(self, spark: SparkSession) -> DataFrame:
        """``[list_id, article_id, alerted_at, title]`` of every alert so far."""
        return self.table.current_rows(spark).drop("batch")


def start_target_alerts(stream: DataFrame, alerts: TargetAlerts, checkpoint: str) -> StreamingQuery:
    """Alert on each micro-batch of ``stream``, whose rows arrive in ``ingested_at`` order."""
    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(alerts).start()
