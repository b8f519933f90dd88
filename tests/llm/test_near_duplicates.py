import numpy as np
import pytest

from wordtally.llm import components, simhash
from wordtally.llm.components import connected_components
from wordtally.llm.simhash import first_links, near_duplicates, similar_fingerprints
from wordtally.llm.vectors import hash_shape, near_duplicate_vectors


def _components(ids, linked):
    label = {i: i for i in ids}
    while True:
        new = {i: min(label[j] for j in ids if j == i or linked(i, j)) for i in ids}
        if new == label:
            return label
        label = new


def test_every_pair_within_the_distance_is_found_and_no_other(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 64, 60, dtype=np.uint64)
    prints = {int(p) for p in base} | {0, (1 << 64) - 1}
    for p in base:
        for errors in range(1, 7):
            for _ in range(3):
                prints.add(int(p) ^ sum(1 << int(bit) for bit in rng.choice(64, errors, replace=False)))
    prints = sorted(prints)
    df = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)], "rep long, print long")
    for bits in (4, 2):
        found = {tuple(row) for row in similar_fingerprints(df, bits).collect()}
        assert found == {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints)) if (prints[i] ^ prints[j]).bit_count() <= bits}
    with pytest.raises(ValueError):
        similar_fingerprints(df, 5)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(200, 200), (7, 6), (6, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)}


def test_documents_with_odd_texts_group_by_fingerprint(odd_docs, no_docs):
    rows = {row.doc_id: row for row in near_duplicates(odd_docs, 4, 4).collect()}
    assert {i: rows[i].component_id for i in rows} == {1: 1, 4: 1, 2: 2, 3: 2, 5: 2, 6: 6, 7: 7, 8: 7}
    assert rows[2].fingerprint == "0" * 16
    assert near_duplicates(no_docs).count() == 0


def test_vectors_link_within_their_label(spark):
    rng = np.random.default_rng(2)
    rows = []
    for label in (1, 2):
        for _ in range(15):
            centre = rng.standard_normal(16)
            rows += [(centre + rng.standard_normal(16) * spread, label) for spread in (0, 0, 0.05, 0.1, 0.1)]
    data = [(i, [float(np.float32(x)) for x in v], label) for i, (v, label) in enumerate(rows)]
    data += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, [], 1), (905, data[0][1], None), (906, data[0][1][:8], 1)]
    df = spark.createDataFrame(data, "vec_id long, embedding array<float>, label int")
    good = {i: np.array(v) for i, v, label in data if i < 900}

    def linked(i, j):
        a, b = good[i], good[j]
        return i != j and data[i][2] == data[j][2] and a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.93

    groups = _components(list(good), linked)
    expected = {i: (sum(linked(i, j) for j in good), groups[i], groups[i] == i) for i in good} | {i: (0, i, True) for i in range(900, 907)}
    assert {row[0]: tuple(row)[1:] for row in near_duplicate_vectors(df).collect()} == expected
    assert near_duplicate_vectors(df.where("false")).count() == 0


def test_pairs_within_a_large_group_of_near_copies_are_not_written(spark):
    rng = np.random.default_rng(4)
    base = int(rng.integers(0, 1 << 62))
    prints = sorted({base} | {base ^ sum(1 << int(bit) for bit in rng.choice(62, 2, replace=False)) for _ in range(400)})
    df = spark.createDataFrame(list(enumerate(prints)), "rep long, print long")
    links = first_links(df)
    assert links.count() <= 3 * len(prints)
    assert all((prints[a] ^ prints[b]).bit_count() <= 4 for a, b in links.collect())
    root = dict(connected_components(links, "a", "b").collect())
    groups = spark.createDataFrame([(root.get(i, i), p) for i, p in enumerate(prints)], "rep long, print long")
    between = similar_fingerprints(groups)
    assert between.count() < similar_fingerprints(df).count() / 100
    joined = connected_components(links.union(between), "a", "b")
    assert joined.count() == len(prints) and joined.where("component <> 0").count() == 0


def test_hashes_grow_with_the_vectors_and_keep_their_recall():
    rng = np.random.default_rng(5)
    shapes = [hash_shape(rows, 0.93, 0.997) for rows in (0, 1000, 100_000, 10 ** 9)]
    assert shapes == sorted(shapes)
    for tables, bits in shapes[:3]:
        a, other = rng.standard_normal((2, 4000, 16))
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        other -= (a * other).sum(axis=1, keepdims=True) * a
        b = 0.93 * a + np.sqrt(1 - 0.93 ** 2) * other / np.linalg.norm(other, axis=1, keepdims=True)
        planes = rng.standard_normal((16, tables * bits))
        equal = ((a @ planes > 0) == (b @ planes > 0)).reshape(len(a), tables, bits)
        assert equal.all(axis=2).any(axis=1).mean() > 0.99


def test_no_table_of_documents_is_broadcast(spark, monkeypatch):
    plans = []

    def seen(df, name, stored=components.stored):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, name)

    for module in (components, simhash):
        monkeypatch.setattr(module, "stored", seen)
    texts = ["one two three four five six seven"] * 3 + ["one two three four five six seven eight", "", "other words"]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4, 4)
    connected_components(spark.createDataFrame([(1, 2), (2, 3)], "a long, b long"), "a", "b")
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert sum("SortMergeJoin" in plan for plan in plans) >= 4
    assert not any("Broadcast" in plan for plan in plans)
