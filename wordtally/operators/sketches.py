"""Approximate answers from compact summaries.

- distinct words: HyperLogLog++ (``approx_count_distinct``), no word shuffle;
- most frequent words: a frequent-items sketch (``approx_top_k``);
- words-per-record quantiles: Greenwald-Khanna (``percentile_approx``);
- word lookups: a count-min sketch (``count_min_sketch``), one fixed-size value
  whatever the corpus.  A lookup takes the minimum over the word's cells, one in
  each of ``depth`` rows, which never undercounts.  With
  ``width = 10 e / relative_error`` a row overcounts by more than
  ``relative_error`` of all occurrences with probability at most 1/(10 e)
  (Markov), so all ``depth`` rows do with probability below ``27^-depth``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.text import DEFAULT_TARGETS, word_total, words


def approx_distinct_words(df: DataFrame, text_col: str = "description",
                          rsd: float = 0.01) -> DataFrame:
    """One row: estimated number of distinct words (relative standard deviation ``rsd``)."""
    toks = df.select(F.explode(words(text_col)).alias("word"))
    return toks.agg(F.approx_count_distinct("word", rsd).cast("double").alias("n_words_estimate"))


def approx_top_words(df: DataFrame, text_col: str = "description", k: int = 20, tracked: int = 100_000) -> DataFrame:
    """The ``k`` most frequent words with estimates of their counts.

    Every task keeps a frequent-items sketch of ``tracked`` words at most, so what is
    shuffled does not grow with the vocabulary.  Counts are exact while all words fit,
    and otherwise off by less than 4 / ``tracked`` of all occurrences.
    """
    toks = df.select(F.explode(words(text_col)).alias("word"))
    top = toks.agg(F.expr(f"approx_top_k(word, {k}, {tracked})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(F.col("t.item").alias("word"), F.col("t.count").cast("double").alias("est_count"))


def words_per_record_quantiles(df: DataFrame, text_col: str = "description",
                               quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                               accuracy: int = 10_000) -> DataFrame:
    """One row per quantile: an approximate number of words per record (rank error 1/accuracy)."""
    n = df.select(word_total(text_col).alias("n"))
    qs = n.agg(F.percentile_approx("n", list(quantiles), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"),
                         F.col("v").alias("n_words"))
    return (qs.select(F.explode(pairs).alias("p"))
              .select(F.col("p.quantile").alias("quantile"),
                      F.col("p.n_words").cast("bigint").alias("n_words")))


def count_min_sketch(df: DataFrame, text_col: str = "description",
                     relative_error: float = 0.001, depth: int = 4) -> DataFrame:
    """One row with the ``sketch`` of the words of ``text_col``."""
    toks = df.select(F.explode(words(text_col)).alias("word"))
    eps, confidence = relative_error / (5 * math.e), 1 - 2.0 ** -depth  # a row has 2 / eps cells
    return toks.agg(F.count_min_sketch("word", F.lit(eps), F.lit(confidence), F.lit(0)).alias("sketch"))


def sketch_lookup(spark: SparkSession, sketch: DataFrame, targets: Iterable[str]) -> DataFrame:
    """``[word, est_count]`` for each target, read from a sketch of fixed size on the Spark driver."""
    reader = spark.sparkContext._jvm.org.apache.spark.util.sketch.CountMinSketch
    counts = reader.readFrom(bytearray(sketch.first()[0]))
    found = [(word, counts.estimateCount(word)) for word in dict.fromkeys(targets)]
    return spark.createDataFrame(found, "word string, est_count bigint")


def approx_word_lookup(df: DataFrame, text_col: str = "description",
                       targets: Iterable[str] = DEFAULT_TARGETS,
                       relative_error: float = 0.001, depth: int = 4) -> DataFrame:
    return sketch_lookup(df.sparkSession, count_min_sketch(df, text_col, relative_error, depth), targets)
