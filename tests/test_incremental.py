"""Folding landed files into cumulative counts: each file once, through a failed run."""

import os
import tempfile

import pytest

from wordtally.plans.incremental import LandingCounts


def _land(folder, name, lines):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


class _FailsBeforeCommit(LandingCounts):
    """A run that stops after recording its files, before its counts are committed."""

    def __call__(self, batch, batch_id):
        self.files.write(batch.groupBy("file_name").count().withColumnRenamed("count", "n_lines"), batch_id)
        raise RuntimeError("stopped")


def _counts(spark, table):
    return {r.word: r["count"] for r in table.cumulative(spark).collect()}


def test_each_file_once_across_a_failed_run(spark):
    root = tempfile.mkdtemp(prefix="wordtally-incremental-")
    landing, table_path, checkpoint = (os.path.join(root, p) for p in ("landing", "table", "checkpoint"))
    os.makedirs(landing)
    table = LandingCounts(table_path)
    # Made-up landed files for the test.
    _land(landing, "d1/a.jsonl", ['{"description": "the president"}', '{"description": "the"}'])
    _land(landing, "d1/b.jsonl", ['{"description": "asia"}', "", "not json"])
    table.run(spark, landing, checkpoint)
    first = _counts(spark, table)
    assert first == {"the": 2, "president": 1, "asia": 1}

    _land(landing, "d2/c.jsonl", ['{"description": "The ASIA, the"}'])
    with pytest.raises(Exception):
        _FailsBeforeCommit(table_path).run(spark, landing, checkpoint)
    assert _counts(spark, table) == first

    table.run(spark, landing, checkpoint)
    assert _counts(spark, table) == {"the": 4, "president": 1, "asia": 2}
    table.run(spark, landing, checkpoint)
    assert _counts(spark, table) == {"the": 4, "president": 1, "asia": 2}
    taken = table.taken_files(spark).select("file_name").distinct().count()
    assert taken == 3
