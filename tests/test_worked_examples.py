"""Queries over five made-up articles, against rows worked out by hand."""

import datetime

import pytest

from wordtally.plans import queries

MONDAY, TUESDAY = datetime.date(2026, 1, 5), datetime.date(2026, 1, 6)

# Article 1 was delivered again with a corrected text; article 3 came without any text.
ARTICLES = [
    (1, "a", "Asia news", "The cat, the dog", 1, "2026-01-05 10:00:00", "2026-01-05 11:00:00"),
    (1, "a", "Asia news", "The cat", 1, "2026-01-05 10:00:00", "2026-01-05 12:00:00"),
    (2, "b", "", "café president", 2, "2026-01-06 23:30:00", "2026-01-07 00:00:00"),
    (3, "b", None, None, None, None, "2026-01-07 00:00:00"),
    (4, "b", "The", "-- dog", 9, "2026-01-06 01:00:00", "2026-01-06 02:00:00"),
]

EXPECTED = {
    "top_words": [(1, "the", 3), (2, "cat", 2), (3, "dog", 2), (4, "caf", 1), (5, "president", 1)],
    "word_share": [("the", 3, 3 / 9), ("cat", 2, 2 / 9), ("dog", 2, 2 / 9), ("caf", 1, 1 / 9), ("president", 1, 1 / 9)],
    "corpus_stats_by_feed": [("a", 2, 6, 3, 3), ("b", 3, 3, 3, 1)],
    "word_count_by_feed": [("a", "the", 3), ("a", "cat", 2), ("a", "dog", 1), ("b", "caf", 1), ("b", "president", 1), ("b", "dog", 1)],
    "word_count_by_label": [(1, "the", 3), (1, "cat", 2), (1, "dog", 1), (2, "caf", 1), (2, "president", 1), (9, "dog", 1)],
    "title_word_count": [("asia", 2), ("news", 2), ("the", 1)],
    "word_count_latest_articles": [("the", 1), ("cat", 1), ("caf", 1), ("president", 1), ("dog", 1)],
    "delivery_inflation_by_feed": [("a", 2, 1, 6, 2, 3.0), ("b", 3, 3, 3, 3, 1.0)],
    "target_counts_by_day": [(MONDAY, "the", 3), (TUESDAY, "president", 1)],
    "vocabulary_growth_by_day": [(MONDAY, 3, 3), (TUESDAY, 2, 5)],
    "top_words_by_label": [(1, "World", 1, "the", 3), (1, "World", 2, "cat", 2), (1, "World", 3, "dog", 1),
                           (2, "Sports", 1, "caf", 1), (2, "Sports", 2, "president", 1)],
    "normalize_tokens": [("The", "the"), ("the", "the"), ("cat,", "cat"), ("cat", "cat"), ("dog", "dog"), ("café", "caf"), ("president", "president"), ("--", "")],
    "non_ascii_token_audit": [("café", "caf", 1)],
    "approx_top_words": [("the", 3.0), ("cat", 2.0), ("dog", 2.0), ("caf", 1.0), ("president", 1.0)],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    articles = spark.createDataFrame(ARTICLES, "article_id long, feed string, title string, description string, label long, published_at string, ingested_at string")
    for name in ("published_at", "ingested_at"):
        articles = articles.withColumn(name, articles[name].cast("timestamp"))
    articles.write.parquet(f"{folder}/articles.parquet")
    spark.createDataFrame([(1, "World"), (2, "Sports")], "label long, name string").write.parquet(f"{folder}/categories.parquet")
    return folder


@pytest.mark.parametrize("name", EXPECTED)
def test_rows_worked_out_by_hand(spark, tables, name):
    assert sorted(map(tuple, getattr(queries, name)(spark, tables).collect())) == sorted(EXPECTED[name])


def test_words_of_the_documents_table(spark, sf01):
    found = queries.documents_word_count(spark, sf01).selectExpr("count(*)", "sum(count)").first()
    assert tuple(found) == (55_980, 382_191)
