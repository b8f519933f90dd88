"""Input audits on small made-up article rows."""

import datetime

from wordtally.operators import quality

SCHEMA = ("article_id bigint, feed string, title string, description string, label bigint, "
          "published_at timestamp, ingested_at timestamp")
T = datetime.datetime(2026, 2, 1, 12, 0)
H = datetime.timedelta(hours=1)

ROWS = [
    (1, "a", "t", "The text", 1, T, T + 2 * H),          # late by two hours
    (1, "a", "t", "The text", 1, T, T + 2 * H),          # the same delivery twice
    (1, "a", "t", "The text, corrected", 1, T, T + 5 * H),  # redelivered, corrected
    (2, "a", "t", None, None, None, T),                   # no text, no label, no time
    (3, "a", "t", " \x0b\t", 0, T + H, T),                # blank text, bad label, clock skew
    (4, "b", "t", "!!! ...", 9, T, T + datetime.timedelta(minutes=30)),  # no words, bad label
    (5, "b", "t", "", 4, T, T + H),                       # empty text; exactly one hour is not late
]


def test_input_quality_profile(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.feed: r.asDict() for r in quality.input_quality_profile(df).collect()}
    a, b = got["a"], got["b"]
    assert (a["n_records"], a["n_null_description"], a["n_blank_description"], a["n_no_words"]) == (5, 1, 1, 2)
    assert (a["n_null_label"], a["n_bad_label"], a["n_null_published"]) == (1, 1, 1)
    assert (a["n_repeated_rows"], a["n_extra_ids"]) == (1, 2)
    assert (b["n_records"], b["n_blank_description"], b["n_no_words"], b["n_bad_label"]) == (2, 1, 2, 1)
    assert (b["n_repeated_rows"], b["n_extra_ids"]) == (0, 0)


def test_late_row_audit(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.feed: r.asDict() for r in quality.late_row_audit(df).collect()}
    assert (got["a"]["n_rows"], got["a"]["n_late"], got["a"]["n_early"]) == (4, 3, 1)
    assert got["a"]["max_delay_seconds"] == 5 * 3600.0
    assert (got["b"]["n_rows"], got["b"]["n_late"], got["b"]["n_early"]) == (2, 0, 0)
    assert got["b"]["max_delay_seconds"] == 3600.0
