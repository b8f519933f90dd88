"""Phrases and distinctive words against a plain-Python count."""

import math
from collections import Counter

import pytest

from wordtally.operators.phrases import distinctive_words, two_word_phrases


def test_phrases(spark):
    texts = ["a a a", "The cat, the CAT", None, "one", "-- cat\nthe", ""]
    found = {(r.first_word, r.second_word): (r["count"], r.lift) for r in two_word_phrases(spark.createDataFrame([(t,) for t in texts], "description string")).collect()}
    pairs = Counter({("a", "a"): 2, ("the", "cat"): 2, ("cat", "the"): 2})
    assert found == {p: (n, pytest.approx(n * 6 / (2 * 2))) for p, n in pairs.items()}


def test_distinctive_words(spark):
    rows = [(1, "goal " * 30 + "the " * 40), (2, "bank " * 20 + "the " * 50 + "goal"), (9, "goal " * 99), (None, "bank")]
    topics = spark.createDataFrame([(1, "sports"), (2, "business")], "label long, name string")
    found = {(r.label, r.name, r.word): (r["count"], r.other_count, r.score) for r in distinctive_words(spark.createDataFrame(rows, "label long, description string"), topics).collect()}
    score = lambda a, b, group, rest: 2 * (a * math.log(a * (group + rest) / (group * (a + b))) + (b * math.log(b * (group + rest) / (rest * (a + b))) if b else 0))
    assert found == {(1, "sports", "goal"): (30, 1, pytest.approx(score(30, 1, 70, 71))), (2, "business", "bank"): (20, 0, pytest.approx(score(20, 0, 71, 70)))}
