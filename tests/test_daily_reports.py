"""Daily reports under late arrivals, on made-up rows."""

import datetime

from pyspark.sql import functions as F

from wordtally.plans import daily_reports
from wordtally.plans.daily_reports import read_daily_reports, refresh_daily_reports
from wordtally.session import run_folder

DAYS = [datetime.date(2026, 1, d) for d in range(1, 5)]


def _at(day, hour=12):
    return datetime.datetime.combine(DAYS[day], datetime.time(hour), datetime.timezone.utc)


def test_only_days_with_new_arrivals_are_published_again(spark):
    rows = [("the cat", _at(0), _at(0)), ("The dog", _at(1), _at(1)), ("late cat", _at(0), _at(2)),
            (None, _at(1), _at(3)), ("undated", None, _at(1)), ("...", _at(2), _at(2))]
    articles = spark.createDataFrame(rows, "description string, published_at timestamp, ingested_at timestamp")
    path = run_folder(spark, "test-daily")
    read = lambda: {(r.day, r.word): (r["count"], r.revision, r.run_date) for r in read_daily_reports(spark, path).collect()}
    assert read() == {}

    refresh_daily_reports(articles, path, DAYS[1])
    early = {(DAYS[0], "the"): (1, 1, DAYS[0]), (DAYS[0], "cat"): (1, 1, DAYS[0]),
             (DAYS[1], "the"): (1, 1, DAYS[1]), (DAYS[1], "dog"): (1, 1, DAYS[1])}
    assert read() == early and refresh_daily_reports(articles, path, DAYS[1]) == 0

    refresh_daily_reports(articles, path, DAYS[3])
    final = {(DAYS[0], "the"): (1, 2, DAYS[2]), (DAYS[0], "cat"): (2, 2, DAYS[2]), (DAYS[0], "late"): (1, 2, DAYS[2]),
             (DAYS[1], "the"): (1, 2, DAYS[3]), (DAYS[1], "dog"): (1, 2, DAYS[3])}
    assert read() == final
    assert refresh_daily_reports(articles, path, DAYS[3]) == 0  # one of the days has no words
    refresh_daily_reports(articles, path, DAYS[1])  # an earlier date again changes nothing
    assert read() == final


def test_a_late_article_has_only_its_own_day_tokenized(spark, monkeypatch):
    rows = [(f"word{d}", _at(d), _at(d)) for d in range(4)]
    schema = "description string, published_at timestamp, ingested_at timestamp"
    path, seen, split = run_folder(spark, "test-daily"), spark.sparkContext.accumulator(0), daily_reports.words

    @F.udf("string")
    def watched(text):
        seen.add(1)
        return text

    refresh_daily_reports(spark.createDataFrame(rows, schema), path, DAYS[3])
    monkeypatch.setattr(daily_reports, "words", lambda text: split(watched(text)))
    late = spark.createDataFrame([*rows, ("late", _at(0), _at(3, 20))], schema)
    assert refresh_daily_reports(late, path, DAYS[3]) == 1
    assert seen.value == 2 and {r.word for r in read_daily_reports(spark, path).where("run_date = '2026-01-04'").collect()} == {"word0", "late", "word3"}
