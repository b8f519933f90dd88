"""Published-report checks and the report history, on small made-up reports."""

import datetime
import os
import tempfile

from wordtally.operators import reports
from wordtally.sources import history

D1, D2 = datetime.date(2026, 1, 5), datetime.date(2026, 1, 6)
T = datetime.datetime(2026, 1, 6, 12, 0)
SCHEMA = ("report_id bigint, corpus string, prefix string, run_date date, written_at timestamp, "
          "word string, count bigint")


def _rows(spark, reports_rows):
    return spark.createDataFrame(reports_rows, SCHEMA)


def _report(rid, prefix, day, written, words, corpus="news"):
    return [(rid, corpus, prefix, day, written, w, c) for w, c in words]


def test_reconcile_with_superseded_rerun_and_repeated_word(spark):
    rows = (_report(1, "word_count", D1, T, [("the", 4), ("president", 2)])
            + _report(2, "word_count_all", D1, T, [("the", 4), ("president", 1), ("asia", 1), ("us", 1)])
            # a same-day rerun of the full report, written later, with a repeated word
            + _report(3, "word_count_all", D1, T + datetime.timedelta(hours=1),
                      [("the", 4), ("president", 2), ("president", 1)]))
    got = {r.word: (r.target_count, r.all_count, r.consistent)
           for r in reports.reconcile_counts(_rows(spark, rows)).collect()}
    assert got == {"the": (4, 4, True), "president": (2, 2, True), "asia": (0, 0, True)}


def test_reconcile_inconsistent(spark):
    rows = (_report(1, "word_count", D1, T, [("the", 4), ("president", 2)])
            + _report(2, "word_count_all", D1, T, [("the", 4), ("president", 1), ("asia", 1), ("us", 1)]))
    got = {r.word: (r.target_count, r.all_count, r.consistent)
           for r in reports.reconcile_counts(_rows(spark, rows)).collect()}
    assert got == {"the": (4, 4, True), "president": (2, 1, False), "asia": (0, 1, False)}


def test_validation_flags(spark):
    rows = (_report(1, "word_count_all", D1, T, [("a", 1), ("a", 2), ("b", 3), ("b", 3)])
            + _report(2, "word_count_all", D1, T, [("a", 5)]))
    got = {r.report_id: r for r in reports.published_report_validation(_rows(spark, rows)).collect()}
    assert (got[1].n_rows, got[1].n_repeated_words, got[1].n_conflicting_words, got[1].total_count) == (4, 2, 1, 9)
    assert got[1].superseded is True and got[2].superseded is False  # equal times: larger id wins


def test_targets_of_the_latest_reports(spark):
    later = T + datetime.timedelta(hours=1)
    rows = _rows(spark, _report(1, "word_count", D1, T, [("the", 4), ("president", 2)]) + _report(2, "word_count", D1, later, [("the", 4)])
                 + _report(3, "word_count_all", D1, T, [("asia", 9)]) + _report(4, "word_count_all", D1, later, [("the", 4), ("the", 3), ("us", 1)]))
    assert sorted(map(tuple, reports.missing_targets_per_report(rows).collect())) == [("news", D1, 2, "asia"), ("news", D1, 2, "president")]
    assert [tuple(r) for r in reports.targets_from_full_report(rows).collect()] == [("news", D1, "the", 4)]


def test_day_over_day(spark):
    rows = (_report(1, "word_count_all", D1, T, [("a", 1), ("b", 2)])
            + _report(2, "word_count_all", D2, T, [("b", 5), ("c", 1), ("c", 3)]))
    got = {r.word: (r["count"], r.prev_count, r.change, r.prev_run_date)
           for r in reports.day_over_day_change(_rows(spark, rows)).collect()}
    assert got == {"a": (0, 1, -1, D1), "b": (5, 2, 3, D1), "c": (3, 0, 3, D1)}


def test_history_merge_replaces_whole_reports_and_is_idempotent(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="wordtally-history-"), "history")
    first = _report(1, "word_count_all", D1, T, [("a", 1), ("b", 2)])
    newer = _report(2, "word_count_all", D1, T + datetime.timedelta(hours=1), [("b", 7)])
    older_late = _report(3, "word_count_all", D1, T - datetime.timedelta(hours=1), [("z", 9)])
    other = _report(4, "word_count", D2, T, [("the", 3), ("the", 4)])
    assert history.merge_reports(_rows(spark, first + other), path) == 2
    assert history.merge_reports(_rows(spark, newer), path) == 1
    assert history.merge_reports(_rows(spark, older_late), path) == 0
    assert history.merge_reports(_rows(spark, first + newer + other), path) == 0
    got = sorted(tuple(r) for r in history.history_view(spark, path).collect())
    assert got == [("news", "word_count", D2, "the", 4, 4), ("news", "word_count_all", D1, "b", 2, 7)]
