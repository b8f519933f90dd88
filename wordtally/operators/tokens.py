"""Token-level operators: one row per token or per distinct token."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.functions.text import (DEFAULT_TARGETS, has_non_ascii, normalize_word,
                                      pieces, word_total, words)


def split_tokens(df: DataFrame, text_col: str = "description",
                 keep: Sequence[str] = ("article_id",)) -> DataFrame:
    """One row per raw piece of ``text_col``, unchanged, with the ``keep`` columns."""
    return df.select(*keep, F.explode(pieces(text_col)).alias("token"))


def clean_tokens(df: DataFrame, text_col: str = "description",
                 keep: Sequence[str] = ("article_id",)) -> DataFrame:
    """One row per normalized non-empty word of ``text_col``, with the ``keep`` columns."""
    return df.select(*keep, F.explode(words(text_col)).alias("word"))


def target_tokens(df: DataFrame, text_col: str = "description",
                  targets: Iterable[str] = DEFAULT_TARGETS,
                  keep: Sequence[str] = ("article_id",)) -> DataFrame:
    """Occurrences of already-normalized target words only."""
    return clean_tokens(df, text_col, keep).where(F.col("word").isin(list(targets)))


def normalize_tokens(df: DataFrame, text_col: str = "description") -> DataFrame:
    """Each distinct raw piece with its normalized word (possibly empty).

    Distinct pieces are found first, so the normalizing regex runs once per
    distinct piece rather than once per occurrence.
    """
    distinct = split_tokens(df, text_col, keep=()).distinct()
    return distinct.select("token", normalize_word("token").alias("word"))


def non_ascii_token_audit(df: DataFrame, text_col: str = "description") -> DataFrame:
    """Distinct pieces holding a character above U+007F, with word and occurrences."""
    toks = split_tokens(df, text_col, keep=()).where(has_non_ascii("token"))
    counted = toks.groupBy("token").agg(F.count(F.lit(1)).alias("count"))
    return counted.select("token", normalize_word("token").alias("word"), "count")


def tokens_per_record(df: DataFrame, text_col: str = "description") -> DataFrame:
    """How many records have each number of words; no explode, one small shuffle."""
    return (df.select(word_total(text_col).cast("bigint").alias("n_words"))
              .groupBy("n_words").agg(F.count(F.lit(1)).alias("n_records")))
