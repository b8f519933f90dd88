import random
from collections import defaultdict
from pathlib import Path

import pytest

from wordtally.operators.recurring import recurring_phrases
from wordtally.session import checkpoint_root


@pytest.mark.parametrize("least", [2, 4])
def test_phrases_equal_those_of_a_full_search(spark, least):
    # Made-up articles that share passages of different lengths, some delivered twice or repeating themselves.
    rng = random.Random(least)
    text = lambda n: [rng.choice("abcdefghijklmnop") + str(rng.randrange(9)) for _ in range(n)]
    shared = [text(n) for n in (3, 4, 7, 13, 30, 55)]
    rows = []
    for article in range(25):
        body = []
        for passage in rng.choices(shared, k=3):
            body += text(rng.randrange(6)) + passage[rng.randrange(3):len(passage) - rng.randrange(3)]
        rows += [(article, " ".join(body).upper() + ".")] * rng.choice([1, 1, 2])
    rows += [(30, "a b"), (31, None), (32, ""), (33, "x y " * 9), (34, "x y " * 7), (35, "x y " * 7), (36, "x y " * 7)]

    holders = defaultdict(set)
    for article, body in rows:
        found = (body or "").lower().replace(".", "").split()
        for start in range(len(found)):
            for end in range(start + 3, len(found) + 1):
                holders[tuple(found[start:end])].add(article)
    counts = {phrase: len(articles) for phrase, articles in holders.items() if len(articles) >= least}
    extended = {(part, n) for phrase, n in counts.items() for part in (phrase[1:], phrase[:-1])}
    want = {(" ".join(phrase), len(phrase), n) for phrase, n in counts.items() if (phrase, n) not in extended}
    got = recurring_phrases(spark.createDataFrame(rows, "article_id long, description string"), least).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_no_articles_have_no_phrases(spark):
    assert recurring_phrases(spark.createDataFrame([], "article_id long, description string")).count() == 0


def test_articles_with_equal_texts_are_followed_once(spark):
    # Made-up articles with one text of 400 different words.
    text = " ".join(f"word{i}" for i in range(400))
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    size = lambda: sum(path.stat().st_size for path in root.rglob("*") if path.is_file())
    written = []
    for articles in (5, 100):
        before = size()
        found = recurring_phrases(spark.range(articles).selectExpr("id as article_id", f"'{text}' as description")).collect()
        assert [tuple(row) for row in found] == [(text, 400, articles)]
        written.append(size() - before)
    assert written[1] < 1.5 * written[0]
