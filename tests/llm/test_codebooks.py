import numpy as np
from pyspark.sql import functions as F

from wordtally.llm.codebooks import compress_vectors


def lloyd(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int, scale: int) -> tuple[dict, list]:
    """The same codes, with all vectors in one array."""
    ids = sorted(vectors)
    whole = np.array([[int(np.floor(scale * x)) for x in vectors[i]] for i in ids])
    columns = np.split(whole, parts, axis=1)
    books = [part[:entries].copy() for part in columns]
    distances = lambda part, book: ((part[:, None] - book[None]) ** 2).sum(axis=2)
    for _ in range(rounds):
        for part, book in zip(columns, books):
            nearest = distances(part, book).argmin(axis=1)
            for entry in set(nearest):
                book[entry] = part[nearest == entry].sum(axis=0) // (nearest == entry).sum()
    found = [distances(part, book) for part, book in zip(columns, books)]
    return {i: ([int(d[k].argmin()) for d in found], int(sum(d[k].min() for d in found))) for k, i in enumerate(ids)}, [book.tolist() for book in books]


def test_codes_equal_those_of_lloyds_algorithm_in_one_place(spark):
    rng = np.random.default_rng(4)
    vectors = {i: [float(np.float32(x)) for x in rng.normal(size=8) + i % 5] for i in range(400)}
    vectors |= {i: vectors[7] for i in range(400, 600)}  # one vector with a third of all rows
    docs = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>").withColumn("row", F.lit("x")).withColumn("part", F.lit(1))
    codes, books = compress_vectors(docs.repartition(7), parts=2, entries=16, rounds=3, scale=100)
    want, want_books = lloyd(vectors, 2, 16, 3, 100)
    assert codes.columns == ["vec_id", "row", "part", "code", "error"]
    assert {row.vec_id: (list(row.code), row.error) for row in codes.collect()} == want
    assert [book.tolist() for book in books] == want_books


def test_unusable_vectors_are_left_out(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [1.0]), (None, [0.5, 9.0]), (7, [])]
    vectors = spark.createDataFrame(rows, "id long, v array<double>")
    codes, books = compress_vectors(vectors, parts=2, entries=4, id_col="id", vector_col="v")
    assert sorted((row.id or 0, row.error) for row in codes.collect()) == [(0, 0), (1, 0), (1, 0)] and len(books) == 2
    codes, books = compress_vectors(vectors.limit(0), id_col="id", vector_col="v")
    assert codes.count() == 0 and books == []
