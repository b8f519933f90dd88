"""Approximate answers stay within their stated bounds of the exact ones."""

import pytest
from pyspark.sql import functions as F

from wordtally.operators import counts, sketches
from wordtally.plans.tables import load


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def articles(request, spark, sf001, odd_dir):
    return load(spark, sf001 if request.param == "sf0.001" else odd_dir, "articles")


def test_distinct_words_within_five_percent(articles):
    exact = counts.word_counts(articles).count()
    est = sketches.approx_distinct_words(articles).collect()[0].n_words_estimate
    assert abs(est - exact) <= 0.05 * exact


def test_top_words_bounds(articles):
    exact = {r.word: r["count"] for r in counts.word_counts(articles).collect()}
    ranked = sorted(exact.values(), reverse=True)
    kth = ranked[min(20, len(ranked)) - 1]
    got = {r.word: r.est_count for r in sketches.approx_top_words(articles).collect()}
    assert len(got) == min(20, len(exact))
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.01 * exact[w]
        assert exact[w] >= 0.99 * kth
    for w, c in exact.items():
        if c > 1.01 * kth:
            assert w in got


def test_quantiles_rank_bounds(articles):
    n = [r.n for r in articles.select(F.coalesce(F.size(
        sketches.words("description")), F.lit(0)).alias("n")).collect()]
    total = len(n)
    for r in sketches.words_per_record_quantiles(articles).collect():
        at_most = sum(1 for x in n if x <= r.n_words) / total
        below = sum(1 for x in n if x < r.n_words) / total
        assert at_most >= r.quantile - 0.01 and below <= r.quantile + 0.01


def test_count_min_lookup_is_one_sided(spark, articles):
    exact = {r.word: r["count"] for r in counts.word_counts(articles).collect()}
    total = sum(exact.values())
    targets = ["president", "the", "asia", "zzzz_absent"]
    got = {r.word: r.est_count for r in sketches.approx_word_lookup(articles, targets=targets).collect()}
    assert set(got) == set(targets)
    for w in targets:
        assert exact.get(w, 0) <= got[w] <= exact.get(w, 0) + 0.001 * total


def test_lookup_reads_one_sketch_of_fixed_size(spark):
    df = spark.createDataFrame([("the cat the",), (None,), ("asia " * 70000,)], "description string")
    sketch = sketches.count_min_sketch(df)
    assert len(sketch.collect()) == 1 and sketch.dtypes == [("sketch", "binary")]
    got = sketches.sketch_lookup(spark, sketch, ["the", "cat", "asia", "absent"]).collect()
    assert {r.word: r.est_count for r in got} == {"the": 2, "cat": 1, "asia": 70000, "absent": 0}
    assert {r.est_count for r in sketches.approx_word_lookup(df.where("false")).collect()} == {0}
