"""Plan shape: pruned scans, one exchange per count, no Python, partial top-k; and the split law."""

import re

from pyspark.sql import functions as F

from wordtally.operators import counts, reports, search
from wordtally.plans.tables import load


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_plan(spark, sf001):
    articles = load(spark, sf001, "articles")
    plan = _plan(counts.word_counts(articles))
    assert re.findall(r"ReadSchema: (struct<[^>]*>)", plan) == ["struct<description:string>"]
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_target_filter_before_the_shuffle(spark, sf001):
    articles = load(spark, sf001, "articles")
    plan = _plan(counts.target_counts(articles))
    # The plan prints top-down, so the filter runs before the shuffle when it prints after it.
    assert plan.index("Exchange hashpartitioning") < plan.index("Filter")
    assert plan.count("Exchange hashpartitioning") == 1


def test_top_k_per_group_limits_before_the_shuffle(spark, sf001):
    articles = load(spark, sf001, "articles")
    categories = load(spark, sf001, "categories")
    plan = _plan(counts.top_words_by_group(articles, categories))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_report_filters_reach_the_scan(spark, sf001):
    rows = load(spark, sf001, "published_reports")
    plan = _plan(reports.targets_from_full_report(rows))
    assert "EqualTo(prefix,word_count_all)" in plan and "In(word," in plan


def test_report_validation_reads_the_rows_once(spark, sf001):
    plan = _plan(reports.published_report_validation(load(spark, sf001, "published_reports")))
    assert plan.count("FileScan") == 1 and plan.count("Exchange hashpartitioning") == 3 and "Join" not in plan


def test_splitting_the_input_changes_nothing(spark, sf001):
    articles = load(spark, sf001, "articles")
    whole = counts.word_counts(articles)
    parts = articles.randomSplit([0.2, 0.3, 0.5], seed=7)
    summed = (parts[0].transform(counts.word_counts)
              .unionByName(parts[1].transform(counts.word_counts))
              .unionByName(parts[2].transform(counts.word_counts))
              .groupBy("word").agg(F.sum("count").alias("count")))
    assert whole.exceptAll(summed).count() == 0 and summed.exceptAll(whole).count() == 0
    total = whole.agg(F.sum("count")).collect()[0][0]
    assert total == counts.corpus_stats(articles).collect()[0].n_tokens


def test_report_changes_hold_no_scan_row_in_memory(spark, sf001):
    rows = load(spark, sf001, "published_reports")
    lowest = re.findall(r"(\w+Aggregate)\(", _plan(reports.headers(rows)))[-1]
    assert lowest == "HashAggregate"
    plan = _plan(reports.day_over_day_change(rows))
    below = plan[plan.index("REPARTITION_BY_COL"):]
    assert not re.search(r"Aggregate\(keys=\[[^\]]*word#", below)


def test_postings_are_counted_within_each_article(spark):
    rows = spark.createDataFrame([(1, "b a B, a a"), (2, "c"), (3, ""), (4, None)], "article_id long, description string")
    postings = search._postings(rows, "description")
    assert "Aggregate" not in _plan(postings)
    assert sorted(map(tuple, postings.collect())) == [("a", 1, 3, 5, True), ("b", 1, 2, 5, False), ("c", 2, 1, 1, True)]
