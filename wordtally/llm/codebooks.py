"""Short codes for vectors: each part of a vector is replaced by the number of a similar part.

The entries of a codebook come from Lloyd's algorithm.  Between its rounds the parts of
all vectors stay on storage with the entry that they belong to, in groups by (position,
entry, salt).  Each group adds up its own members, so an entry moves to the mean of its
parts without a shuffle of parts, and only parts that change entry move to another group.
The salt cuts an entry that many vectors share into as many groups as there are tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordtally.llm.storage import stored

LARGEST = 1 << 21  # distances between integers up to here are exact as doubles, for parts of up to 512 components
Codebooks = list[np.ndarray]


def _usable(vector: F.Column) -> F.Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def _integers(vector: F.Column, scale: int) -> F.Column:
    bounded = lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(F.lit(float(scale)) * x.cast("double"))))
    return F.transform(vector, lambda x: bounded(x).cast("int"))


def _cuts(length: int, parts: int) -> list[int]:
    return [length * i // parts for i in range(parts + 1)]


def _split(cuts: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per part of a vector; the first one keeps the vector's other columns."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = pa.compute.list_flatten(batch.column("vector")).to_numpy().astype("<i4").reshape(batch.num_rows, cuts[-1])
            for position, (start, end) in enumerate(zip(cuts, cuts[1:])):
                same = lambda value, kind: pa.array(np.full(batch.num_rows, value), kind)
                kept = batch.column("kept")
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), kept if position == 0 else pa.nulls(batch.num_rows, kept.type), same(position, pa.int32()), same(-1, pa.int32()),
                     pa.array([part.tobytes() for part in vectors[:, start:end]], pa.binary()), same(0, pa.int64()), same(True, pa.bool_())],
                    ["row", "kept", "position", "entry", "part", "error", "moved"])
    return split


def _by_position(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(position, places in the batch, parts as rows of integers) for each position in a batch."""
    positions = batch.column("position").to_numpy()
    for position in np.unique(positions):
        places = np.flatnonzero(positions == position)
        joined = b"".join(batch.column("part").take(pa.array(places)).to_pylist())
        yield int(position), places, np.frombuffer(joined, "<i4").reshape(len(places), -1).astype(np.int64)


def _assign(codebooks: Codebooks) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Give every part its nearest entry, the lowest of equally near ones, and note whether that is a new one."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries, errors = np.zeros(batch.num_rows, np.int32), np.zeros(batch.num_rows, np.int64)
            for position, places, parts in _by_position(batch):
                book = codebooks[position].astype(float)
                distances = (book ** 2).sum(axis=1) - 2 * (parts.astype(float) @ book.T)
                nearest = distances.argmin(axis=1)
                entries[places] = nearest
                errors[places] = distances[np.arange(len(places)), nearest].astype(np.int64) + (parts ** 2).sum(axis=1)
            new = {"entry": pa.array(entries), "error": pa.array(errors), "moved": pa.array(entries != batch.column("entry").to_numpy())}
            yield pa.RecordBatch.from_arrays([new.get(name, batch.column(name)) for name in batch.schema.names], batch.schema.names)
    return assign


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and componentwise sum of a task's members for each of their entries."""
    totals: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        entries = batch.column("entry").to_numpy()
        for position, places, parts in _by_position(batch):
            found, owner = np.unique(entries[places], return_inverse=True)
            sums = np.zeros((len(found), parts.shape[1] + 1), np.int64)
            np.add.at(sums, owner, np.column_stack([np.ones(len(places), np.int64), parts]))
            for entry, total in zip(found.tolist(), sums):
                totals[position, entry] = totals.get((position, entry), 0) + total
    if totals:
        columns = [[p for p, _ in totals], [e for _, e in totals], [total.tolist() for total in totals.values()]]
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.int32(), pa.int32(), pa.list_(pa.int64())))], ["position", "entry", "total"])


def _with_owners(members: DataFrame) -> DataFrame:
    """``members`` with those that changed entry moved to the groups of their new one; the others are read where they are."""
    groups = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    moved = members.where("moved").repartition("position", "entry", F.pmod("row", F.lit(groups)))
    return members.where("not moved").union(moved)


def _updated(members: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Codebooks whose entries are the floored means of their members; an entry without any stays."""
    sums = members.select("position", "entry", "part").mapInArrow(_add_up, "position int, entry int, total array<long>")
    add = lambda left, right: F.zip_with(left, right, lambda x, y: x + y)
    by_task = F.collect_list("total")  # one short array per task
    sums = sums.groupBy("position", "entry").agg(F.aggregate(F.slice(by_task, 2, F.size(by_task)), F.get(by_task, F.lit(0)), add).alias("total"))
    totals = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in codebooks]
    for row in sums.collect():
        totals[row.position][row.entry] = row.total
    return [np.where(total[:, :1] > 0, total[:, 1:] // np.maximum(total[:, :1], 1), book) for total, book in zip(totals, codebooks)]


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
                     id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, Codebooks]:
    """``vectors`` with ``code`` and ``error`` in place of the vector, and the codebook of each part.

    Components become integers, ``floor(scale * x)`` (at most 2 ** 21 in size), and a vector
    is cut into ``parts`` consecutive parts.  Codebooks start from the ``entries`` vectors with
    the smallest ids (equal ids: by vector) and follow ``rounds`` rounds of Lloyd's algorithm in
    whole numbers, so reruns agree.  ``code`` lists an entry per part, and ``error`` is the
    squared distance between the vector and what its code stands for.

    Left out are vectors that are null or empty, that hold null or non-finite components, or
    whose length differs from that of the vector with the smallest id.  Repeated rows count as
    often as they come and each get a row.  An empty table gives no rows and no codebooks.
    Input columns named ``code`` or ``error`` are replaced.  Only the codebooks, whose size the
    parameters fix, reach the Spark driver.
    """
    others = [c for c in vectors.columns if c not in (vector_col, "code", "error")]
    usable = vectors.where(_usable(F.col(vector_col))).select(
        F.monotonically_increasing_id().alias("row"), F.struct(*others).alias("kept"), F.col(id_col).alias("id"), _integers(F.col(vector_col), scale).alias("vector"))
    first = [row.vector for row in usable.orderBy("id", "vector").select("vector").limit(entries).collect()]
    cuts = _cuts(len(first[0]) if first else parts, parts)
    table = np.array([vector for vector in first if len(vector) == cuts[-1]], np.int64).reshape(-1, cuts[-1])
    codebooks = [table[:, start:end] for start, end in zip(cuts, cuts[1:])]

    schema = T.StructType([T.StructField("row", T.LongType()), T.StructField("kept", usable.schema["kept"].dataType)])
    for name, kind in (("position", T.IntegerType()), ("entry", T.IntegerType()), ("part", T.BinaryType()), ("error", T.LongType()), ("moved", T.BooleanType())):
        schema = schema.add(name, kind)
    members = usable.where(F.size("vector") == cuts[-1]).drop("id").mapInArrow(_split(cuts), schema)
    members = stored(members.mapInArrow(_assign(codebooks), schema), "members")
    for _ in range(rounds):
        settled = _with_owners(members)
        codebooks = _updated(settled, codebooks)
        members = stored(settled.mapInArrow(_assign(codebooks), schema), "members")
    code = F.transform(F.sort_array(F.collect_list(F.struct("position", "entry"))), lambda part: part["entry"])
    codes = members.groupBy("row").agg(F.first("kept", ignorenulls=True).alias("kept"), code.alias("code"), F.sum("error").alias("error"))
    return codes.select("kept.*", "code", "error"), codebooks if first else []
