"""Counting caller-supplied target lists.

A typed target is normalized like one piece of text (full Unicode lowercase,
then only ``a-z0-9_`` kept, inner spaces deleted too).  Empty and null targets
are dropped and equal results count once per list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.functions.text import normalize_word
from wordtally.operators.counts import word_counts


def normalize_target_lists(target_words: DataFrame, list_col: str = "list_id",
                           word_col: str = "word") -> DataFrame:
    """Distinct ``(list_id, target)`` pairs of normalized, non-empty targets."""
    norm = target_words.select(F.col(list_col).alias("list_id"),
                               normalize_word(word_col).alias("target"))
    return norm.where(F.col("target").isNotNull() & (F.col("target") != "")).distinct()


def _target_hits(df: DataFrame, text_col: str, targets: DataFrame) -> DataFrame:
    """Occurrence counts of the distinct targets of all lists.

    The join follows the count, so it moves one row per word however long the lists
    are, and Spark chooses its kind from their size.
    """
    wanted = targets.select(F.col("target").alias("word")).distinct()
    return word_counts(df, text_col).join(wanted, "word", "left_semi")


def custom_target_counts(df: DataFrame, target_words: DataFrame, text_col: str = "description") -> DataFrame:
    """Per list and normalized target that occurs: its occurrences."""
    targets = normalize_target_lists(target_words)
    hits = _target_hits(df, text_col, targets).withColumnRenamed("word", "target")
    return targets.join(hits, "target").select("list_id", "target", "count")


def missing_targets(df: DataFrame, target_words: DataFrame, text_col: str = "description") -> DataFrame:
    """Per list, the normalized targets with no occurrence."""
    targets = normalize_target_lists(target_words)
    hits = _target_hits(df, text_col, targets).select(F.col("word").alias("target"))
    return targets.join(hits, "target", "left_anti").select("list_id", "target")
