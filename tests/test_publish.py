"""Parquet sinks, dated publishing and the report jobs on small made-up inputs."""

import datetime
import os
import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from wordtally.operators import counts
from wordtally.plans import jobs
from wordtally.sources import fs, parquet

DAY = datetime.date(2026, 4, 1)

# Made-up JSON Lines for the test, with blank, malformed and non-string records.
LINES = [
    '{"title":"a","description":"The president met Asia","label":1}',
    '{"title":"b","label":2}',
    '{"title":"c","description":null,"label":3}',
    '{"title":"d","description":',
    "",
    '{"title":"e","description":42,"label":4}',
    '{"description":"the THE the, (the)"}\r',
]


def _visible(folder):
    """Entries of a folder, without the local file system's hidden checksum files."""
    return sorted(n for n in os.listdir(folder) if not n.startswith("."))


def _write_lines(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="wordtally-publish-")


def _frame(spark):
    return spark.createDataFrame([("The president, the",), ("asia the",), (None,)], "description string")


def test_publish_one_dated_file(spark, workdir):
    path, rows = parquet.publish(counts.word_counts(_frame(spark)), workdir, "word_count", DAY)
    assert path.endswith("word_count_20260401.parquet")
    assert _visible(workdir) == ["word_count_20260401.parquet"]
    assert os.path.isfile(os.path.join(workdir, "word_count_20260401.parquet"))
    assert {r.word: r["count"] for r in rows.collect()} == {"the": 3, "president": 1, "asia": 1}
    assert parquet.schema_matches(rows)


def test_same_day_rerun_replaces(spark, workdir):
    parquet.publish(counts.word_counts(_frame(spark)), workdir, "word_count", DAY)
    smaller = spark.createDataFrame([("asia",)], "description string")
    _, rows = parquet.publish(counts.word_counts(smaller), workdir, "word_count", DAY)
    assert [tuple(r) for r in rows.collect()] == [("asia", 1)]
    assert _visible(workdir) == ["word_count_20260401.parquet"]


def test_empty_result_is_a_readable_file(spark, workdir):
    empty = spark.createDataFrame([(None,)], "description string")
    _, rows = parquet.publish(counts.word_counts(empty), workdir, "word_count", DAY)
    assert rows.count() == 0 and parquet.schema_matches(rows)


def test_leftover_staging_is_taken_over_and_removed(spark, workdir):
    staging = parquet.staging_path(workdir, "word_count_all", DAY)
    spark.createDataFrame([("stale", 9)], "word string, count bigint").write.parquet(staging)
    _, rows = parquet.publish(counts.word_counts(_frame(spark)), workdir, "word_count_all", DAY)
    assert "stale" not in {r.word for r in rows.collect()}
    assert _visible(workdir) == ["word_count_all_20260401.parquet"]


def test_roundtrip_overwrites(spark, workdir):
    target = os.path.join(workdir, "counts")
    parquet.write_parquet(spark.createDataFrame([("old", 1)], "word string, count bigint"), target)
    parquet.write_parquet(counts.word_counts(_frame(spark)), target)
    back = parquet.read_parquet(spark, target)
    assert {r.word for r in back.collect()} == {"the", "president", "asia"}
    assert [(f.name, f.dataType.simpleString()) for f in back.schema.fields] == [("word", "string"), ("count", "bigint")]


def test_report_jobs_on_jsonl(spark, workdir):
    inbound = os.path.join(workdir, "in")
    _write_lines(inbound, "a.jsonl", LINES)
    out = os.path.join(workdir, "out")
    target = jobs.target_word_report(spark, inbound, out, DAY)
    assert {r.word: r["count"] for r in target.rows.collect()} == {"the": 5, "president": 1, "asia": 1}
    assert target.metrics["records"] == 6 and target.metrics["malformed"] == 1
    assert target.metrics["matched"] == 7 and target.metrics["tokens"] == 9
    assert {name in target.metrics["schema"] for name in ("title", "description", "label")} == {True}
    full = jobs.all_word_report(spark, inbound, out, DAY)
    got = {r.word: r["count"] for r in full.rows.collect()}
    assert got["42"] == 1 and got["met"] == 1 and sum(got.values()) == full.metrics["tokens"]
    assert _visible(out) == ["word_count_20260401.parquet", "word_count_all_20260401.parquet"]


def test_both_reports_agree(spark, workdir):
    inbound = os.path.join(workdir, "in")
    _write_lines(inbound, "a.jsonl", LINES)
    out = os.path.join(workdir, "out")
    target, full = jobs.both_reports(spark, inbound, out, DAY)
    t = {r.word: r["count"] for r in target.rows.collect()}
    f = {r.word: r["count"] for r in full.rows.collect()}
    assert t == {w: f[w] for w in ("president", "the", "asia") if w in f}
    assert _visible(out) == ["word_count_20260401.parquet", "word_count_all_20260401.parquet"]
    rows = jobs.both_reports_rows(target, full)
    assert rows.where(F.col("report") == "word_count").count() == 3


@pytest.mark.parametrize("moves", [0, 1])
def test_a_pair_stays_whole_when_a_run_stops_between_its_moves(spark, workdir, monkeypatch, moves):
    old, new, out = (os.path.join(workdir, name) for name in ("old", "new", "out"))
    _write_lines(old, "a.jsonl", ['{"description":"asia"}'])
    _write_lines(new, "a.jsonl", ['{"description":"the the president"}'])
    jobs.both_reports(spark, old, out, DAY)
    pair = lambda: [{r.word: r["count"] for r in rows.collect()} for rows in jobs.read_pair(spark, out, DAY)]
    assert pair() == [{"asia": 1}, {"asia": 1}]

    replace, made = fs.replace, []

    def stopping(*args):
        if len(made) == moves:
            raise InterruptedError
        made.append(replace(*args))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(fs, "replace", stopping)
        jobs.both_reports(spark, new, out, DAY)
    assert pair() == [{"the": 2, "president": 1}] * 2
    jobs.all_word_report(spark, old, out, DAY)  # finishes the pair before it replaces one report
    assert pair() == [{"the": 2, "president": 1}, {"asia": 1}]
    jobs.both_reports(spark, old, out, DAY)
    assert pair() == [{"asia": 1}, {"asia": 1}]
    assert _visible(out) == ["word_count_20260401.parquet", "word_count_all_20260401.parquet"]


def test_readback_check(spark, workdir):
    row = jobs.readback_check(counts.word_counts(_frame(spark)), workdir, run_date=DAY).collect()[0]
    assert (row.rows_written, row.rows_read, row.schema_ok, row.content_ok) == (3, 3, True, True)


def test_publish_fails_without_a_data_file(spark, workdir):
    staging = os.path.join(workdir, "_staging_word_count_20260401")
    os.makedirs(staging)
    staged = parquet.Staged(spark, staging, os.path.join(workdir, "word_count_20260401.parquet"), True)
    with pytest.raises(parquet.PublishError):
        staged.publish()
    assert not os.path.exists(os.path.join(workdir, "word_count_20260401.parquet"))


def test_folder_report_when_asked(spark, workdir):
    inbound = os.path.join(workdir, "in")
    _write_lines(inbound, "a.jsonl", LINES)
    out = os.path.join(workdir, "out")
    full = jobs.all_word_report(spark, inbound, out, DAY, single_file=False)
    assert os.path.isdir(full.path) and _visible(out) == ["word_count_all_20260401.parquet"]
    assert parquet.read_report(spark, out, "word_count_all", DAY).count() == full.rows.count()
    again = jobs.all_word_report(spark, inbound, out, DAY, single_file=False)
    assert again.rows.count() == full.metrics["report_rows"]


def test_empty_input_gives_an_empty_report(spark, workdir):
    inbound = os.path.join(workdir, "in")
    # Made-up input: only blank lines and a record without a description.
    _write_lines(inbound, "a.jsonl", ["", "   ", '{"title": "no text"}'])
    out = os.path.join(workdir, "out")
    full = jobs.all_word_report(spark, inbound, out, DAY)
    assert full.rows.count() == 0 and parquet.schema_matches(full.rows)
    assert full.metrics["records"] == 1 and full.metrics["tokens"] == 0
    assert spark.range(3).count() == 3  # the caller's session is still usable


@pytest.mark.parametrize("moves", [0, 1])
def test_a_folder_report_is_found_when_a_run_stops_while_replacing_it(spark, workdir, monkeypatch, moves):
    report = lambda *words: spark.createDataFrame([(w, 1) for w in words], "word string, count bigint")
    publish = lambda rows: parquet.publish(rows, workdir, "word_count_all", DAY, single_file=False)
    words = lambda: {row.word for row in parquet.read_report(spark, workdir, "word_count_all", DAY).collect()}
    publish(report("old"))
    move, made = parquet._move, []

    def stopping(*args):
        if len(made) == moves:
            raise InterruptedError
        made.append(move(*args))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(parquet, "_move", stopping)
        publish(report("new", "newer"))
    assert words() == {"old"}
    publish(report("newest"))
    assert words() == {"newest"}
    assert [name for name in _visible(workdir) if not name.startswith("_")] == ["word_count_all_20260401.parquet"]


def test_records_count_once_when_tasks_run_again(spark, workdir):
    inbound, lost = os.path.join(workdir, "in"), []
    for part in range(4):
        _write_lines(inbound, f"{part}.jsonl", ['{"description":"the president spoke"}', '{"description":', '{"title":"x"}'] * 500)
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    shuffled = lambda: {os.path.join(at, name) for folder in folders for at, _, names in os.walk(str(folder)) for name in names if name.startswith("shuffle_")}
    before, stop = shuffled(), threading.Event()

    def lose_first_shuffle():
        """Deletes the job's first shuffle files, so that their map tasks must run again."""
        while not stop.is_set() and len(lost) < 2:
            for path in shuffled() - before - set(lost):
                if path.endswith(".index"):
                    os.remove(path)
                    lost.append(path)

    loser = threading.Thread(target=lose_first_shuffle)
    loser.start()
    report = jobs.all_word_report(spark, inbound, os.path.join(workdir, "out"), DAY)
    stop.set()
    loser.join()
    assert lost and (report.metrics["records"], report.metrics["malformed"], report.metrics["tokens"]) == (6000, 2000, 6000)
