"""Job runs, outcomes and stage times from small made-up log files."""

from wordtally.operators import joblogs

# Made-up log lines for the test.
LOG = [
    "2026-01-05 22:40:22,310 INFO [word_count] begin input=in/a.jsonl out=/o",
    "2026-01-05 22:40:23,728 INFO [word_count] session ready",
    "2026-01-05 22:40:29,406 INFO [word_count] schema struct<description:string>",
    "2026-01-05 22:40:30,652 INFO [word_count] records=15",
    "2026-01-05 22:40:31,490 INFO [word_count] matched=26",
    "2026-01-05 22:40:35,024 INFO [word_count] end ok",
    "2026-01-06 10:00:00,000 INFO [word_count] begin input=in/b.jsonl out=/o",
    "2026-01-06 10:00:02,500 INFO [word_count] session ready",
    "Traceback (most recent call last):",
    "OSError: read-back failed",
    "2026-01-06 11:00:00,000 INFO [word_count] begin input=in/b.jsonl out=/o",
    "2026-01-06 11:00:01,000 WARN [word_count] shuffle spill to disk",
    "2026-01-06 12:00:00,000 INFO [word_count] begin input=in/c.jsonl out=/o",
    "2026-01-06 12:00:04,000 ERROR [word_count] no output file under /o/temp",
]


def _logs(spark):
    return spark.createDataFrame([("logs/h/word_count.log", i + 1, line) for i, line in enumerate(LOG)],
                                 "log_file string, line_no bigint, line string")


def test_run_summary(spark):
    got = {r.begin_line_no: r for r in joblogs.run_summary(_logs(spark)).collect()}
    assert [got[k].outcome for k in (1, 7, 11, 13)] == ["ok", "error", "stopped", "error"]
    assert got[1].input == "in/a.jsonl" and got[1].records == 15 and got[1].job == "word_count"
    assert abs(got[1].duration_seconds - 12.714) < 1e-9
    assert got[11].records is None and got[11].duration_seconds == 1.0


def test_input_status(spark):
    got = {r.input: r for r in joblogs.input_status(_logs(spark)).collect()}
    assert (got["in/b.jsonl"].n_runs, got["in/b.jsonl"].n_ok, got["in/b.jsonl"].n_failed) == (2, 0, 2)
    assert got["in/b.jsonl"].last_outcome == "stopped" and got["in/a.jsonl"].last_outcome == "ok"


def test_stage_seconds(spark):
    got = {r.stage: r for r in joblogs.stage_seconds(_logs(spark)).collect()}
    assert got["session"].n == 2 and abs(got["session"].total_seconds - (1.418 + 2.5)) < 1e-9
    assert got["stop"].n == 1 and abs(got["stop"].mean_seconds - 3.534) < 1e-9
    assert "begin" not in got


def test_last_at_is_the_last_timestamped_line(spark):
    # Made-up run whose clock steps back before its last line.
    lines = ["2026-01-06 10:00:05,000 INFO [word_count] begin input=x out=/o",
             "2026-01-06 10:00:09,000 INFO [word_count] session ready",
             "2026-01-06 10:00:07,000 INFO [word_count] end ok",
             "Traceback (most recent call last):"]
    df = spark.createDataFrame([("l", i + 1, t) for i, t in enumerate(lines)],
                               "log_file string, line_no bigint, line string")
    r = joblogs.run_summary(df).collect()[0]
    assert r.duration_seconds == 2.0 and r.outcome == "ok"
