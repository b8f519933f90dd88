"""Input validation of landed article records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.functions.text import is_blank, word_total
from wordtally.functions.time import seconds_between


def _n(cond) -> F.Column:
    return F.count(F.when(cond, 1)).cast("bigint")


def input_quality_profile(df: DataFrame, by: str = "feed", text_col: str = "description",
                          label_col: str = "label", valid_labels: tuple[int, ...] = (1, 2, 3, 4),
                          ts_col: str = "published_at", id_col: str = "article_id",
                          arrival_col: str = "ingested_at") -> DataFrame:
    """Per ``by`` group: text, label and time problems, repeated rows and extra ids.

    Rows equal in ``(id_col, arrival_col)`` are copies of one delivery, so
    distinct rows are counted on that key instead of shuffling whole rows.
    Both distinct counts come from one (group, id, arrival) aggregate.
    """
    text = F.col(text_col)
    label = F.col(label_col)
    per_row = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_records"),
        _n(text.isNull()).alias("n_null_description"),
        _n(text.isNotNull() & is_blank(text)).alias("n_blank_description"),
        _n(word_total(text) == 0).alias("n_no_words"),
        _n(label.isNull()).alias("n_null_label"),
        _n(label.isNotNull() & ~label.isin(list(valid_labels))).alias("n_bad_label"),
        _n(F.col(ts_col).isNull()).alias("n_null_published"))
    deliveries = df.groupBy(by, id_col, arrival_col).agg(F.count(F.lit(1)).alias("c"))
    per_id = deliveries.groupBy(by, id_col).agg(F.sum("c").alias("rows"),
                                                F.count(F.lit(1)).alias("distinct_rows"))
    repeats = per_id.groupBy(by).agg(
        (F.sum("rows") - F.sum("distinct_rows")).cast("bigint").alias("n_repeated_rows"),
        (F.sum("rows") - F.count(F.lit(1))).cast("bigint").alias("n_extra_ids"))
    return per_row.join(repeats, by).select(
        by, "n_records", "n_null_description", "n_blank_description", "n_no_words",
        "n_null_label", "n_bad_label", "n_null_published", "n_repeated_rows", "n_extra_ids")


def late_row_audit(df: DataFrame, by: str = "feed", event_col: str = "published_at",
                   arrival_col: str = "ingested_at", threshold_seconds: float = 3600.0) -> DataFrame:
    """Per ``by`` group: rows with an event time, late rows, early (skewed) rows, max delay."""
    delay = seconds_between(F.col(arrival_col), F.col(event_col))
    rows = df.where(F.col(event_col).isNotNull()).select(by, delay.alias("delay"))
    return rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        _n(F.col("delay") > threshold_seconds).alias("n_late"),
        _n(F.col("delay") < 0).alias("n_early"),
        F.max("delay").cast("double").alias("max_delay_seconds"))
