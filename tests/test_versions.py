"""Article versions across updates, repeated arrivals and a stopped update, on made-up rows."""

import datetime

import pytest

from wordtally.plans.versions import ArticleHistory
from wordtally.session import run_folder
from wordtally.sources import fs

SCHEMA = "article_id long, feed string, title string, description string, label long, published_at timestamp, ingested_at timestamp"


def _at(hour):
    return datetime.datetime(2026, 1, 1, hour)


def _articles(spark, rows):
    return spark.createDataFrame([(i, "f", None, text, 1, None, _at(hour)) for i, text, hour in rows], SCHEMA)


def _read(history, spark):
    hours = lambda t: t and t.hour
    return sorted((r.article_id, r.version, r.description, hours(r.valid_from), hours(r.valid_to)) for r in history.versions(spark).collect())


def test_versions_follow_changes_and_survive_a_stop(spark, monkeypatch):
    history = ArticleHistory(run_folder(spark, "test-versions"), compact_every=2)
    first = _articles(spark, [(1, "a", 1), (1, "a", 1), (1, "b", 2), (1, "b", 3), (2, None, 1), (2, "", 2)])
    later = _articles(spark, [(1, "b", 4), (1, "a", 5), (2, "", 6), (3, "c", 6)])
    assert history.update(first) == 4
    early = [(1, 1, "a", 1, 2), (1, 2, "b", 2, None), (2, 1, None, 1, 2), (2, 2, "", 2, None)]
    assert _read(history, spark) == early and history.update(first) == 0

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patched:
        patched.setattr(fs, "touch", stop)
        with pytest.raises(RuntimeError):
            history.update(later)
    assert _read(history, spark) == early

    assert history.update(later) == 2 and history.update(later) == 0
    final = [(1, 1, "a", 1, 2), (1, 2, "b", 2, 5), (1, 3, "a", 5, None), *early[2:], (3, 1, "c", 6, None)]
    assert _read(history, spark) == final
    assert {r.article_id: r.description for r in history.as_of(spark, _at(2)).collect()} == {1: "b", 2: ""}


def test_an_empty_history(spark):
    history = ArticleHistory(run_folder(spark, "test-versions"))
    assert _read(history, spark) == [] and history.update(_articles(spark, [])) == 0 and _read(history, spark) == []
