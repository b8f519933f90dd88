"""Expressions that must not depend on the session's ANSI mode, nor fail on odd values."""

import datetime

import pytest

from wordtally.functions.text import is_blank, word_total
from wordtally.operators.counts import delivery_inflation
from wordtally.operators.joblogs import parse_lines
from wordtally.plans.tables import load


@pytest.fixture(params=["true", "false"])
def ansi(request, spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_odd_values_in_either_mode(spark, ansi):
    texts = spark.createDataFrame([(None,), ("",), ("  \x85",), (" \n",), ("a b",)], "t string")
    assert [tuple(r) for r in texts.select(word_total("t"), is_blank("t")).collect()] == [(0, None), (0, True), (0, False), (0, True), (2, False)]
    day = datetime.datetime(2026, 1, 1)
    rows = spark.createDataFrame([(1, "f", "a b", day), (1, "f", "", day + datetime.timedelta(1))], "article_id long, feed string, description string, ingested_at timestamp")
    assert [tuple(r) for r in delivery_inflation(rows).collect()] == [("f", 2, 1, 2, 0, None)]
    logs = spark.createDataFrame([("l", 1, "2026-02-30 10:00:00,000 INFO [word_count] begin input=a")], "log_file string, line_no long, line string")
    assert [(r.stamped, r.ts, r.message) for r in parse_lines(logs).collect()] == [(False, None, None)]


def test_loading_a_table_adds_no_shuffle(spark, sf001):
    assert "Exchange" not in load(spark, sf001, "articles")._jdf.queryExecution().executedPlan().toString()
