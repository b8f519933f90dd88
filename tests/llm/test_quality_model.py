import random

import numpy as np
from pyspark.sql import functions as F

from wordtally.llm.quality_model import PIECE, estimate_prior, fit_quality, measures, quality_score


def texts(rng: random.Random, n: int) -> list[tuple[int, str, int]]:
    """(id, text, 1 if good): four in five are prose, the others lists or repeated lines, made up for the test."""
    found = []
    for i in range(n):
        words = [rng.choice("the a one of green round house river stone walks sings".split()) + rng.choice(["", "s", "ly", "er"]) for _ in range(rng.randrange(20, 200))]
        good = rng.random() < 0.8
        sentences = ". ".join(" ".join(words[k:k + 9]) for k in range(0, len(words), 9)) + "."
        found.append((i, sentences if good else " | ".join(words) if i % 2 else "\n".join([" ".join(words[:6])] * 20), int(good)))
    return found


def test_held_out_texts_are_told_apart_without_bad_examples(spark):
    rows = texts(random.Random(5), 3000)
    docs = spark.createDataFrame(rows, "doc_id long, text string, good int").withColumn("measures", F.lit(0)).withColumn("chosen", F.lit(0))
    model = fit_quality(docs, docs.where("good = 1 and doc_id % 3 <> 1"), max_rows=1500)
    assert abs(model.prior - 0.8) < 0.06
    found = docs.where("doc_id % 3 = 1").select("good", quality_score(F.col("text"), model, spark).alias("score")).collect()
    good, bad = ([row.score >= 0.5 for row in found if row.good == kind] for kind in (1, 0))
    assert np.mean(good) > 0.95 and np.mean(bad) < 0.15


def test_prior_from_scores():
    rng = np.random.default_rng(6)
    good = lambda n: rng.normal(2, 1, n)
    assert abs(estimate_prior(good(4000), np.concatenate([good(2800), rng.normal(-2, 1, 1200)])) - 0.7) < 0.05


def test_odd_texts_have_scores(spark, odd_docs, no_docs):
    model = fit_quality(odd_docs, odd_docs)
    scores = [row[0] for row in odd_docs.select(quality_score(F.col("text"), model, spark)).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= score <= 1 for score in scores)
    empty = fit_quality(no_docs, no_docs)
    assert {row[0] for row in odd_docs.select(quality_score(F.col("text"), empty, spark)).collect()} == {0.5}
    long = "añ b\n" * (PIECE // 4)
    assert np.allclose(measures(long)[:50], measures(long[:PIECE // 5 * 5])[:50], atol=1e-4)
