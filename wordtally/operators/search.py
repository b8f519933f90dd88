"""A stored search index of articles, and ranked answers from it.

The index holds one row per word and article that has it, in folders by a hash of the
word.  A search reads only the folders of the words it asks for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.text import words
from wordtally.operators.counts import latest_deliveries
from wordtally.operators.targets import normalize_target_lists
from wordtally.operators.topk import top_k

BUCKETS = 64
TASKS_PER_BUCKET = 8  # a word that most articles have is written by this many tasks


def _bucket(word: str) -> Column:
    return F.pmod(F.hash(word), F.lit(BUCKETS))


def _postings(latest: DataFrame, text_col: str) -> DataFrame:
    """One row per word and article; ``first`` marks one of each article's rows.

    An article's words are sorted and its runs of equal words counted within its row, so a
    task holds the words of one article at a time.
    """
    sized = latest.select("article_id", F.sort_array(words(text_col)).alias("words")).where(F.size("words") > 0)
    last = lambda i: (i == F.size("words")) | (F.get("words", i - 1) != F.get("words", i))
    ended = sized.select("article_id", "words", F.filter(F.sequence(F.lit(1), F.size("words")), last).alias("ends"))
    runs = F.transform("ends", lambda end, i: F.struct(F.get("words", end - 1).alias("word"), (end - F.coalesce(F.get("ends", i - 1), F.lit(0))).cast("bigint").alias("uses"), (i == 0).alias("first")))
    return ended.select("article_id", F.size("words").alias("n_words"), F.explode(runs).alias("run")).select("run.word", "article_id", "run.uses", "n_words", "run.first")


def build_index(df: DataFrame, path: str, text_col: str = "description", id_col: str = "article_id", arrival_col: str = "ingested_at") -> None:
    """Write the index of each article's latest delivery to ``path``, replacing an index there.

    ``postings`` has ``[bucket, word, article_id, uses, n_words, first]`` with the article's own
    length and a mark on one row of each article, and ``totals`` the number of articles with words and of their words.
    """
    latest = latest_deliveries(df.select(id_col, arrival_col, text_col), id_col, arrival_col)
    postings = _postings(latest.withColumnRenamed(id_col, "article_id"), text_col)
    spread = postings.withColumn("bucket", _bucket("word")).repartition("bucket", F.pmod(F.hash("article_id"), F.lit(TASKS_PER_BUCKET)))
    spread.sortWithinPartitions("bucket", "word").write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/postings")
    stored = df.sparkSession.read.parquet(f"{path}/postings")
    stored.agg(F.count(F.when(F.col("first"), F.col("article_id"))).alias("n_articles"), F.sum("uses").alias("n_words")).write.mode("overwrite").parquet(f"{path}/totals")


def search(spark: SparkSession, path: str, target_words: DataFrame, k: int = 10, saturation: float = 1.2, length_share: float = 0.75) -> DataFrame:
    """``[list_id, rank, article_id, score]``: the ``k`` best articles for the words of each list.

    Scores follow Okapi BM25.  Rare words count more, repeats of a word count less and
    less, and long articles need more of them.  Equal scores (six decimals) go by article id.
    """
    targets = normalize_target_lists(target_words).withColumnRenamed("target", "word")
    wanted = targets.select("word").distinct().withColumn("bucket", _bucket("word"))
    found = spark.read.parquet(f"{path}/postings").join(wanted, ["bucket", "word"], "left_semi")
    held = found.groupBy("word").agg(F.count("*").alias("n"))
    totals = spark.read.parquet(f"{path}/totals").first()
    rarity = F.log(1 + (totals.n_articles - F.col("n") + 0.5) / (F.col("n") + 0.5))
    length = 1 - length_share + length_share * F.col("n_words") * (totals.n_articles / (totals.n_words or 1))
    part = rarity * (saturation + 1) * F.col("uses") / (F.col("uses") + saturation * length)
    scores = found.join(held, "word").select("word", "article_id", part.alias("part")).join(targets, "word")
    scores = scores.groupBy("list_id", "article_id").agg(F.round(F.sum("part"), 6).alias("score"))
    ranked = top_k(scores, k, [F.col("score").desc(), F.col("article_id").asc()], by=("list_id",))
    return ranked.select("list_id", F.col("rank").cast("int"), "article_id", "score")
