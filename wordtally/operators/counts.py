"""Word counts and the corpus totals derived from them.

Counting is ``explode(words) -> groupBy(word).count()``: a partial hash
aggregate in every task (so a hot word such as ``the`` is combined before the
shuffle), one hash exchange on the word, and a final aggregate.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtally.functions.text import DEFAULT_TARGETS, word_list, word_total, words
from wordtally.functions.time import utc_date
from wordtally.operators.topk import by_count_then_word, top_k


def word_counts(df: DataFrame, text_col: str = "description",
                by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of every word of ``text_col``, per ``by`` group: ``[*by, word, count]``."""
    toks = df.select(*by, F.explode(words(text_col)).alias("word"))
    return toks.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def target_counts(df: DataFrame, text_col: str = "description",
                  targets: Iterable[str] = DEFAULT_TARGETS,
                  by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of the given normalized targets; absent targets have no row.

    The filter sits between the explode and the partial aggregate, so only
    target occurrences reach the shuffle.
    """
    toks = df.select(*by, F.explode(words(text_col)).alias("word"))
    toks = toks.where(F.col("word").isin(list(targets)))
    return toks.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def lookup(counts: DataFrame, targets: Iterable[str] = DEFAULT_TARGETS) -> DataFrame:
    """Each target with its count in ``counts``, 0 when absent: exactly one row per target."""
    wanted = word_list(counts.sparkSession, targets)
    hits = counts.join(wanted, "word", "left_semi")
    return (wanted.join(hits, "word", "left")
                  .select("word", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def word_share(df: DataFrame, text_col: str = "description") -> DataFrame:
    """Each word's count and its share of all occurrences.

    The total is a scalar subquery over the same counts, so the main plan and
    the subquery share one exchange instead of a global window.
    """
    counts = word_counts(df, text_col)
    total = counts.agg(F.sum("count").alias("total"))
    return counts.select("word", "count",
                         (F.col("count") / total.scalar()).cast("double").alias("share"))


def top_words(df: DataFrame, text_col: str = "description", k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, count descending then word: ``[rank, word, count]``."""
    top = top_k(word_counts(df, text_col), k, by_count_then_word())
    return top.select(F.col("rank").cast("int"), "word", "count")


def preview(counts: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` true rows of a count table (the cheapest rows to reach)."""
    return counts.limit(n)


def _stats(df: DataFrame, text_col: str, targets: Iterable[str], by: Sequence[str]) -> DataFrame:
    # posexplode_outer gives every record exactly one row with pos null or 0,
    # so records, tokens, distinct words and target hits come from one pass
    # and one shuffle on (by, word).
    toks = df.select(*by, F.posexplode_outer(words(text_col)).alias("pos", "word"))
    first = F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1).otherwise(0)
    per_word = toks.groupBy(*by, "word").agg(
        F.sum(first).alias("records"),
        F.count("word").alias("occurrences"))
    hit = F.col("word").isin(list(targets))
    return per_word.groupBy(*by).agg(
        F.sum("records").cast("bigint").alias("n_records"),
        F.coalesce(F.sum("occurrences"), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.count("word").cast("bigint").alias("n_words"),
        F.coalesce(F.sum(F.when(hit, F.col("occurrences"))), F.lit(0)).cast("bigint")
         .alias("n_target_tokens"))


def corpus_stats(df: DataFrame, text_col: str = "description",
                 targets: Iterable[str] = DEFAULT_TARGETS) -> DataFrame:
    """One row: records, word occurrences, distinct words, target occurrences."""
    return _stats(df, text_col, targets, ())


def corpus_stats_by(df: DataFrame, by: Sequence[str], text_col: str = "description",
                    targets: Iterable[str] = DEFAULT_TARGETS) -> DataFrame:
    """The corpus totals per ``by`` group."""
    return _stats(df, text_col, targets, by)


def target_counts_by_day(df: DataFrame, ts_col: str = "published_at",
                         text_col: str = "description",
                         targets: Iterable[str] = DEFAULT_TARGETS) -> DataFrame:
    """Target occurrences per UTC day of ``ts_col``; null times form the null day."""
    dated = df.select(utc_date(F.col(ts_col)).alias("day"), text_col)
    return target_counts(dated, text_col, targets, by=("day",)).select("day", "word", "count")


def vocabulary_growth_by_day(df: DataFrame, ts_col: str = "published_at",
                             text_col: str = "description") -> DataFrame:
    """New distinct words per UTC day and the running distinct total.

    Texts are tokenized once, for each word's first day.  A day counts when one of its
    texts has a word character, which needs no tokenizing.  Only per-day rows, bounded
    by the calendar, meet in the final join and running-sum window.
    """
    dated = df.where(F.col(ts_col).isNotNull()).select(utc_date(F.col(ts_col)).alias("day"), text_col)
    first_day = dated.select("day", F.explode(words(text_col)).alias("word")).groupBy("word").agg(F.min("day").alias("day"))
    new_per_day = first_day.groupBy("day").agg(F.count(F.lit(1)).alias("n_new_words"))
    days = dated.where(F.lower(text_col).rlike("[a-z0-9_]")).select("day").distinct()
    per_day = days.join(new_per_day, "day", "left").select(
        "day", F.coalesce("n_new_words", F.lit(0)).cast("bigint").alias("n_new_words"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("day", "n_new_words",
                          F.sum("n_new_words").over(running).cast("bigint").alias("n_words_to_date"))


def top_words_by_group(df: DataFrame, groups: DataFrame, key: str = "label",
                       text_col: str = "description", k: int = 20) -> DataFrame:
    """Top ``k`` words per known group of ``groups`` (e.g. topic labels with names).

    Rows whose key is not in ``groups`` are left out before tokenizing.  The
    per-group ranking gets a partial WindowGroupLimit below its shuffle, so a
    hot group sends at most ``k`` rows per task.
    """
    known = groups.select(key).distinct()
    kept = df.join(known, key, "left_semi")
    ranked = top_k(word_counts(kept, text_col, by=(key,)), k, by_count_then_word(), by=(key,))
    return ranked.join(groups, key).select(key, *[c for c in groups.columns if c != key],
                                          F.col("rank").cast("int"), "word", "count")


def latest_deliveries(df: DataFrame, key: str = "article_id", arrival_col: str = "ingested_at") -> DataFrame:
    """Each record's latest delivery: a redelivery replaces the earlier copy (and corrects its text).

    ``max_by`` is a partial aggregate, so a record delivered many times is
    combined in every task before the shuffle on ``key``.
    """
    cols = [c for c in df.columns if c != key]
    latest = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(arrival_col)).alias("r"))
    return latest.select(key, *[F.col(f"r.{c}").alias(c) for c in cols])


def delivery_inflation(df: DataFrame, by: str = "feed", text_col: str = "description",
                       key: str = "article_id", arrival_col: str = "ingested_at") -> DataFrame:
    """Per ``by`` group: rows and words as delivered against each record's latest delivery.

    Shows how much repeated and corrected deliveries change the counts.
    """
    all_rows = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(word_total(text_col)).cast("bigint").alias("n_tokens"))
    latest = latest_deliveries(df.select(key, arrival_col, by, text_col), key, arrival_col)
    latest_rows = latest.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_latest_rows"),
        F.sum(word_total(text_col)).cast("bigint").alias("n_latest_tokens"))
    joined = all_rows.join(latest_rows, by, "left")
    return joined.select(
        by, "n_rows", F.coalesce("n_latest_rows", F.lit(0)).cast("bigint").alias("n_latest_rows"),
        "n_tokens", F.coalesce("n_latest_tokens", F.lit(0)).cast("bigint").alias("n_latest_tokens"),
        F.try_divide("n_tokens", "n_latest_tokens").cast("double").alias("token_inflation"))
