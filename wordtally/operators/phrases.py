"""Words in relation to others: neighbours in a text, and words that set a group apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.functions.text import words
from wordtally.operators.counts import word_counts


def two_word_phrases(df: DataFrame, text_col: str = "description") -> DataFrame:
    """Every ordered pair of neighbouring words: ``[first_word, second_word, count, lift]``.

    ``lift`` is how much more often the two follow each other than their frequencies
    as first and as second word would give.
    """
    tokens = df.select(words(text_col).alias("w")).where(F.array_size("w") > 1)
    n = F.array_size("w")
    pairs = tokens.select(F.explode(F.arrays_zip(F.slice("w", F.lit(1), n - 1).alias("first_word"), F.slice("w", F.lit(2), n - 1).alias("second_word"))).alias("p"))
    counts = pairs.groupBy("p.first_word", "p.second_word").agg(F.count(F.lit(1)).alias("count"))
    firsts = counts.groupBy("first_word").agg(F.sum("count").alias("n_first"))
    seconds = counts.groupBy("second_word").agg(F.sum("count").alias("n_second"))
    total = firsts.agg(F.sum("n_first")).scalar()
    lift = F.col("count") * total.cast("double") / (F.col("n_first").cast("double") * F.col("n_second"))
    return counts.join(firsts, "first_word").join(seconds, "second_word").select("first_word", "second_word", "count", lift.alias("lift"))


def distinctive_words(df: DataFrame, groups: DataFrame, key: str = "label", text_col: str = "description", least_score: float = 10.83) -> DataFrame:
    """Words more frequent in one group than in the others, by a log-likelihood ratio.

    ``groups`` names the known groups; rows of other groups enter no total.  The
    default ``least_score`` is the 0.1% level of significance.
    """
    counts = word_counts(df.join(groups.select(key).distinct(), key, "left_semi"), text_col, by=(key,))
    by_word = counts.groupBy("word").agg(F.sum("count").alias("everywhere"))
    by_group = counts.groupBy(key).agg(F.sum("count").alias("in_group"))
    share = F.col("in_group") / by_group.agg(F.sum("in_group")).scalar()
    other = F.col("everywhere") - F.col("count")
    expected, elsewhere = F.col("everywhere") * share, F.col("everywhere") * (1 - share)
    rest = F.when(other > 0, other * F.ln(other / elsewhere)).otherwise(0.0)
    scored = counts.join(by_word, "word").join(by_group, key).select(
        key, "word", "count", other.alias("other_count"), expected.alias("expected"), (2 * (F.col("count") * F.ln(F.col("count") / expected) + rest)).alias("score"))
    return (scored.where((F.col("count") > F.col("expected")) & (F.col("score") >= least_score)).join(groups, key)
            .select(key, *[c for c in groups.columns if c != key], "word", "count", "other_count", "score"))
