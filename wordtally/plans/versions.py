"""Every version of each article with the time it was current.

An article's first delivery starts version 1, and a later one starts the next version if
its content differs from the delivery before it.  The history only ever gains versions:
an update writes the new ones to a folder of their own and then commits it with a marker,
so a stopped update leaves the history as it was.  When a version ended is read off the
start of the next one.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.streaming.sinks import BatchTable

CONTENT = ("feed", "title", "description", "label", "published_at")
SCHEMA = ("article_id bigint, version bigint, feed string, title string, description string, label bigint, "
          "published_at timestamp, valid_from timestamp, digest string")


def _digest() -> F.Column:
    """A digest of a delivery's content that tells null from empty and keeps microseconds."""
    parts = F.struct("feed", "title", "description", "label", F.unix_micros("published_at").alias("published_at"))
    return F.sha2(F.to_json(parts, {"ignoreNullFields": "false"}), 256)


class ArticleHistory:
    """The history stored at ``path``; every ``compact_every`` updates it is merged into one folder."""

    def __init__(self, path: str, compact_every: int = 20):
        self.table = BatchTable(path, SCHEMA)
        self.compact_every = compact_every

    def update(self, articles: DataFrame) -> int:
        """Add the versions that newly arrived ``articles`` start; returns how many there are.

        Deliveries come in the order of ``ingested_at``; rows equal in it and ``article_id`` are
        one delivery, and rows without either are left out.  Deliveries that the history has
        already taken add nothing.  Versions are found from ids, times and digests, and only
        rows that start one bring their text along.
        """
        spark = articles.sparkSession
        rows = articles.where("article_id is not null and ingested_at is not null").select("article_id", "ingested_at", *CONTENT)
        arrived = rows.select("article_id", "ingested_at", _digest().alias("digest")).groupBy("article_id", "ingested_at").agg(F.min("digest").alias("digest"))
        held = (self.table.current_rows(spark).join(arrived.select("article_id"), "article_id", "left_semi").groupBy("article_id")
                    .agg(F.max(F.struct("version", "valid_from", "digest")).alias("held")))
        order = Window.partitionBy("article_id").orderBy("ingested_at")
        new = arrived.join(held, "article_id", "left").where("held is null or ingested_at > held.valid_from")
        before = F.coalesce(F.lag("digest").over(order), "held.digest")
        starts = new.withColumn("starts", before.isNull() | (before != F.col("digest"))).where("starts")
        numbered = starts.select("article_id", "ingested_at", "digest", (F.coalesce("held.version", F.lit(0)) + F.row_number().over(order)).cast("bigint").alias("version"))
        texts = rows.withColumn("digest", _digest()).join(numbered, ["article_id", "ingested_at", "digest"]).dropDuplicates(["article_id", "ingested_at"])
        done = self.table.committed(spark)
        number = done[-1] + 1 if done else 0
        self.table.write(texts.select("article_id", "version", *CONTENT, F.col("ingested_at").alias("valid_from"), "digest"), number)
        if number and number % self.compact_every == 0:
            self.table.compact(spark, self.table.current_rows(spark).drop("batch"))
        return self.table.rows(spark).where(F.col("batch") == number).count()

    def versions(self, spark: SparkSession) -> DataFrame:
        """``[article_id, version, feed, title, description, label, published_at, valid_from, valid_to]``."""
        until = F.lead("valid_from").over(Window.partitionBy("article_id").orderBy("version"))
        return self.table.current_rows(spark).select("article_id", "version", *CONTENT, "valid_from", until.alias("valid_to"))

    def as_of(self, spark: SparkSession, when: datetime.datetime) -> DataFrame:
        """The articles as they stood at ``when``: the version of each that was current then."""
        return self.versions(spark).where((F.col("valid_from") <= F.lit(when)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(when))))
