"""The strict late-row rule, driven batch by batch on made-up rows."""

import datetime
import os
import tempfile

from wordtally.streaming.articles import Carry, DailyWordCounts, WindowedTargetCounts

SCHEMA = ("article_id bigint, feed string, title string, description string, label bigint, "
          "published_at timestamp, ingested_at timestamp")
T0 = datetime.datetime(2026, 1, 10, 0, 0)


def _row(i, published_h, arrived_min, text="the president"):
    return (i, "f", "t", text, 1, T0 + datetime.timedelta(hours=published_h),
            T0 + datetime.timedelta(hours=200, minutes=arrived_min))


def _job(cls):
    return cls(os.path.join(tempfile.mkdtemp(prefix="wordtally-late-"), "out"))


def test_equal_arrivals_split_over_batches_do_not_see_each_other(spark):
    job = _job(WindowedTargetCounts)
    # Same arrival minute: the second row is far older but arrived at the same time.
    job(spark.createDataFrame([_row(1, 100, 0)], SCHEMA), 0)
    job(spark.createDataFrame([_row(2, 50, 0)], SCHEMA), 1)
    assert job.late_rows(spark) == 0
    # A later arrival is judged against both.
    job(spark.createDataFrame([_row(3, 97, 1), _row(4, 99, 1)], SCHEMA), 2)
    assert job.late_rows(spark) == 1
    got = {(r.window_start.hour, r.word): r["count"] for r in job.result(spark).collect()}
    assert sum(got.values()) == 6


def test_rows_within_one_batch_and_replays(spark):
    job = _job(DailyWordCounts)
    rows = [_row(1, 24 * 20, 0, "a b"), _row(2, 24 * 2, 1, "late words"), _row(3, 24 * 19, 1, "a")]
    batch = spark.createDataFrame(rows, SCHEMA)
    job(batch, 0)
    job(batch, 0)  # a replayed batch changes nothing
    assert job.late_rows(spark) == 1
    top = {(r.day.isoformat(), r.word): (r["rank"], r["count"]) for r in job.top(spark, 10).collect()}
    assert top == {("2026-01-30", "a"): (1, 1), ("2026-01-30", "b"): (2, 1), ("2026-01-29", "a"): (1, 1)}


def test_carry_bookkeeping():
    c = Carry().then(10, 5, None)
    assert (c.max_event, c.last_arrival, c.before_last) == (10, 5, None)
    c = c.then(3, 5, None)
    assert (c.max_event, c.last_arrival, c.before_last) == (10, 5, None)
    c = c.then(7, 9, 4)
    assert (c.max_event, c.last_arrival, c.before_last) == (10, 9, 10)


def test_batches_without_target_words_still_advance_the_carry(spark):
    job = _job(WindowedTargetCounts)
    job(spark.createDataFrame([_row(1, 100, 0, "no targets here")], SCHEMA), 0)
    job(spark.createDataFrame([_row(2, 50, 1, "the")], SCHEMA), 1)
    assert job.late_rows(spark) == 1
    assert job.result(spark).count() == 0


def test_progress_per_batch(spark):
    job = _job(WindowedTargetCounts)
    job(spark.createDataFrame([_row(1, 100, 0)], SCHEMA), 0)
    job(spark.createDataFrame([_row(2, 50, 1), _row(3, 101, 1)], SCHEMA), 1)
    got = sorted((r.batch_id, r.n_late, r.n_kept, r.watermark.hour) for r in job.progress(spark).collect())
    assert got == [(0, 0, 1, 2), (1, 1, 1, 3)]


def test_a_batch_reads_few_folders_however_many_came_before(spark):
    job = WindowedTargetCounts(os.path.join(tempfile.mkdtemp(prefix="wordtally-late-"), "out"), compact_every=3)
    for i in range(11):
        batch = spark.createDataFrame([_row(i, i, i)], SCHEMA)
        job(batch, i)
        if i in (3, 9):
            job(batch, i)  # replayed after its snapshot was committed
    folders = {os.path.dirname(name) for name in job.deltas.current_rows(spark).inputFiles()}
    assert len(folders) <= 3
    hours = {r.window_start: r["count"] for r in job.result(spark).where("word = 'the'").collect()}
    assert len(hours) == 11 and set(hours.values()) == {1}
    closed = job.closed.rows(spark).where("word = 'the'")
    assert closed.count() == 8 and closed.select("window_start").distinct().count() == 8
