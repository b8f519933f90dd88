import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wordtally.llm.mixing import mix_sources
from wordtally.llm.resharding import cheapest_transfers, equal_capacities, reshard


def test_transfers_fill_the_capacities_and_move_the_fewest_bytes():
    rng = random.Random(6)
    for _ in range(30):
        sizes = [rng.randrange(1000) for _ in range(rng.randrange(1, 9))]
        capacities = equal_capacities(sum(sizes), rng.randrange(1, 9))
        moves = cheapest_transfers(sizes, capacities)
        assert [sum(n for i, _, n in moves if i == k) for k in range(len(sizes))] == sizes
        assert [sum(n for _, j, n in moves if j == k) for k in range(len(capacities))] == capacities
        assert sum(n for i, j, n in moves if i == j) == sum(map(min, sizes, capacities))
    with pytest.raises(ValueError):
        cheapest_transfers([1], [2])


def test_resharding_keeps_every_row_and_evens_out_bytes(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(i, "x" * (i % 90), i % 3 if i % 7 else None) for i in range(3000)], "doc_id long, text string, shard int")
    rows = reshard(docs, 5).collect()
    assert sorted((r.doc_id, r.text) for r in rows) == sorted((r.doc_id, r.text) for r in docs.collect())
    sizes = [sum(len(r.text) + 8 for r in rows if r.shard == k) for k in range(5)]
    assert max(sizes) - min(sizes) < 1000
    assert reshard(odd_docs.withColumnRenamed("id", "shard"), 2).count() == 8
    assert reshard(no_docs.withColumnRenamed("id", "shard"), 2).count() == 0


def test_shards_that_give_rows_away_are_written_whole(spark):
    docs = spark.range(900).selectExpr("id as doc_id", "repeat('x', 50) as text", "cast(id % 3 as int) as shard")
    moved = reshard(docs, 5)
    written = spark.read.parquet(moved.inputFiles()[0].split("/shard=")[0])
    rows = lambda df: sorted((r.doc_id, r.text, r.shard) for r in df.collect())
    assert len(rows(written)) == 900 and rows(written) == rows(moved)


def test_sources_come_near_their_targets(spark, odd_docs, no_docs):
    rng = random.Random(7)
    rows = [(i, "w " * rng.randrange(60), None if i % 10 == 9 else f"s{min(i % 10, 4)}") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    source = {i: s for i, _, s in rows}
    mix = mix_sources(docs).collect()
    totals = {s: [r for r in mix if source[r.doc_id] == s] for s in set(source.values())}
    sizes = {s: sum(r.size for r in found) for s, found in totals.items()}
    weights = dict(zip(["s0", "s1", "s2", "s3", "s4", None], [5, 2, 1, 5, 2, 1]))
    target, free, left = {}, dict(weights), 1.5 * sum(sizes.values())
    while over := [s for s in free if left * free[s] / sum(free.values()) > 2 * sizes[s]]:
        target |= {s: 2.0 * sizes[s] for s in over}
        free = {s: w for s, w in free.items() if s not in over}
        left = 1.5 * sum(sizes.values()) - sum(target.values())
    target |= {s: left * w / sum(free.values()) for s, w in free.items()}
    for s, found in totals.items():
        assert found[0].target == pytest.approx(target[s])
        assert sum(r.taken for r in found) == pytest.approx(target[s], rel=0.01)
    assert all(r.taken <= 2 * r.size for r in mix) and sorted(mix) == sorted(mix_sources(docs.repartition(3)).collect())
    assert mix_sources(odd_docs).count() == 8 and mix_sources(no_docs).count() == 0


def test_small_sources_beside_a_large_one_come_near_their_targets(spark):
    large = spark.range(60).select("id", F.expr("repeat('w ', 100000)").alias("text"), F.lit("large").alias("source"))
    small = spark.range(100, 700).select("id", F.expr("repeat('w ', 1 + cast(id % 40 as int))").alias("text"), F.concat(F.lit("small"), F.col("id") % 300).alias("source"))
    mix = mix_sources(large.union(small), id_col="id").groupBy((F.col("id") < 100).alias("large"), "source_size", "target", F.when(F.col("id") >= 100, F.col("id") % 300).alias("source")).agg(F.sum("taken").alias("taken")).collect()
    assert len(mix) == 301
    for row in mix:
        assert abs(row.taken - row.target) <= max(1, 0.01 * row.target)


def test_the_pipeline_keeps_clean_documents_and_one_of_each_copy(spark):
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(80)) for _ in range(60)]
    rows = [(i, texts[i % 60] + "\nsubscribe now", "en", f"s{i % 3}", 0) for i in range(80)] + [(99, "short", "en", "s0", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({row.doc_id for row in docs.collect()})
    assert kept[:3] == [set(range(80)), set(range(80)), set(range(60))]
    assert "subscribe" not in "".join(row.text for row in docs.collect())
