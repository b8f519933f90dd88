import datetime
import itertools
import math
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from wordtally.functions.text import words
from wordtally.functions.time import utc_date
from wordtally.operators.bursts import word_bursts
from wordtally.operators.vocabularies import daily_vocabularies, distinct_words, trailing_distinct_words

START = datetime.datetime(2026, 1, 1, 12, tzinfo=datetime.timezone.utc)


def cheapest_runs(days: list[tuple[int, int]]) -> list[tuple[int, int, int, float]]:
    """(first day, last day, mentions, weight) of the burst runs, day by day over all days of (articles, mentions)."""
    share = sum(r for _, r in days) / sum(d for d, _ in days)
    log = lambda n, p: n * math.log(p) if n else 0.0
    cost = lambda d, r, p: -log(r, p) - log(d - r, 1 - p)
    costs = [(cost(d, r, share), cost(d, r, 2 * share / (1 + share))) for d, r in days]
    courses = {0: (0.0, 0, ())}
    for quiet, burst in costs:
        new = defaultdict(list)
        for state, (total, n, course) in courses.items():
            new[0].append((total + quiet, n, (*course, 0)))
            new[1].append((total + burst + (0 if state else math.log(len(days))), n + 1, (*course, 1)))
        courses = {state: min(found, key=lambda c: (round(c[0], 9), c[1])) for state, found in new.items()}
    best = min(courses.values(), key=lambda c: (round(c[0], 9), c[1]))[2]
    runs = []
    for state, group in itertools.groupby(range(len(days)), key=lambda i: best[i]):
        if state:
            places = list(group)
            runs.append((places[0], places[-1], sum(days[i][1] for i in places), sum(costs[i][0] - costs[i][1] for i in places)))
    return runs


@pytest.mark.parametrize("seed", range(2))
def test_bursts_are_the_cheapest_course_of_all_days(spark, seed):
    # Made-up articles: each word is frequent on some days, some articles arrive twice, one word is in all of them.
    rng, rows, seen = random.Random(seed), [], defaultdict(lambda: defaultdict(set))
    for day in set(rng.choices(range(60), k=40)):
        for article in range(rng.randrange(1, 30)):
            text = ["Each"] + [f"w{k}" for k in range(25) if rng.random() < (0.6 if (day // 7 + k) % 6 == 0 else 0.08)]
            rows += [(100 * day + article, START + datetime.timedelta(days=day), " ".join(text))] * rng.choice([1, 1, 2])
            for word in text:
                seen[word.lower()][day].add(article)
    articles = spark.createDataFrame([*rows, (1, None, "w1 " * 50), (2, START, None)], "article_id long, published_at timestamp, description string")
    found = defaultdict(list)
    for row in word_bursts(articles).collect():
        found[row.word].append(((row.start_day - START.date()).days, (row.end_day - START.date()).days, row.n_articles, row.weight))
    days = sorted(seen["each"])
    assert found and "each" not in found
    for word, by_day in seen.items():
        want = cheapest_runs([(len(seen["each"][day]), len(by_day[day])) for day in days])
        want = [(days[first], days[last], n, pytest.approx(weight, abs=1e-6)) for first, last, n, weight in want]
        assert sorted(found[word]) == want, word


def test_vocabulary_estimates_are_close(spark, sf01):
    articles = spark.read.parquet(os.path.join(sf01, "articles.parquet"))
    summaries = daily_vocabularies(articles)
    tokens = articles.where("published_at is not null").select("feed", utc_date(F.col("published_at")).alias("day"), F.explode(words("description")).alias("word")).distinct().toPandas()
    estimates = trailing_distinct_words(summaries).collect()
    assert len(estimates) == len(tokens[["feed", "day"]].drop_duplicates())
    for row in random.Random(1).sample(estimates, 60):
        mine = tokens[tokens.feed == row.feed]
        for n, estimate in ((7, row.words_7d), (28, row.words_28d)):
            exact = mine[(mine.day <= row.day) & (mine.day > row.day - datetime.timedelta(days=n))].word.nunique()
            assert abs(estimate - exact) <= 0.05 * exact
    first, last, feeds = datetime.date(2026, 1, 20), datetime.date(2026, 3, 2), ["wire-central", "river-bulletin"]
    exact = tokens[(tokens.day >= first) & (tokens.day <= last) & tokens.feed.isin(feeds)].word.nunique()
    assert abs(distinct_words(summaries, first, last, feeds) - exact) <= 0.05 * exact
    assert distinct_words(summaries, last, first) == 0
