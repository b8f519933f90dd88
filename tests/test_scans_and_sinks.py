"""The blocked running maximum against a plain window; the batch sink's replays."""

import os
import random
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from wordtally.operators.scans import running_max
from wordtally.streaming.sinks import BatchTable


def test_running_max_matches_window(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("ab"), rnd.randrange(0, 500), rnd.choice([None, rnd.randrange(1000)])) for _ in range(3000)]
    df = spark.createDataFrame(rows, "p string, k bigint, v bigint")
    for inclusive in (True, False):
        got = running_max(df, ["p"], "k", "v", "m", block=37, inclusive=inclusive)
        per_key = df.groupBy("p", "k").agg(F.max("v").alias("kv"))
        end = Window.currentRow if inclusive else -1
        w = Window.partitionBy("p").orderBy("k").rowsBetween(Window.unboundedPreceding, end)
        want = df.join(per_key.withColumn("m", F.max("kv").over(w)).drop("kv"), ["p", "k"])
        assert sorted(map(tuple, got.select("p", "k", "v", "m").collect()),
                      key=str) == sorted(map(tuple, want.select("p", "k", "v", "m").collect()), key=str)


def test_batch_table_replay_is_idempotent(spark):
    table = BatchTable(os.path.join(tempfile.mkdtemp(prefix="wordtally-sink-"), "t"), "word string, count bigint")
    table.write(spark.createDataFrame([("a", 1), ("b", 2)], "word string, count bigint"), 0)
    table.write(spark.createDataFrame([("a", 3)], "word string, count bigint"), 1)
    table.write(spark.createDataFrame([("a", 3)], "word string, count bigint"), 1)  # replayed batch
    assert table.committed(spark) == [0, 1]
    assert sorted(map(tuple, table.latest(spark, ["word"]).collect())) == [("a", 3), ("b", 2)]
    assert sorted(map(tuple, table.summed(spark, ["word"], "count").collect())) == [("a", 4), ("b", 2)]


def test_compaction_keeps_the_same_answers(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="wordtally-sink-"), "t")
    sums = BatchTable(path, "word string, count bigint")
    schema = "word string, count bigint"
    sums.write(spark.createDataFrame([("a", 1), ("b", 2)], schema), 0)
    sums.write(spark.createDataFrame([("a", 3)], schema), 1)
    assert sums.compact(spark, sums.summed(spark, ["word"], "count")) == 1
    sums.write(spark.createDataFrame([("b", 5), ("c", 1)], schema), 2)
    assert sums.snapshots(spark) == [1]
    assert sorted(map(tuple, sums.summed(spark, ["word"], "count").collect())) == [("a", 4), ("b", 7), ("c", 1)]
    latest = BatchTable(os.path.join(os.path.dirname(path), "l"), schema)
    latest.write(spark.createDataFrame([("a", 1), ("b", 2)], schema), 0)
    latest.compact(spark, latest.latest(spark, ["word"]))
    latest.write(spark.createDataFrame([("a", 9)], schema), 1)
    assert sorted(map(tuple, latest.latest(spark, ["word"]).collect())) == [("a", 9), ("b", 2)]


def test_relative_names_are_decoded(spark):
    from wordtally.streaming.ingest import relative_names
    root = "file:/data/landing"
    df = spark.createDataFrame([(root + "/in/a%20b+c%25.jsonl",), ("file:/other/x.jsonl",)], "file_name string")
    assert [r.file_name for r in relative_names(df, root).collect()] == ["in/a b+c%.jsonl", "file:/other/x.jsonl"]
