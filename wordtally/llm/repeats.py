"""Removal of long strings that occur earlier in the corpus, by sparse prefix doubling.

A suffix array of every byte position would take many times the size of the corpus, so
positions are sampled in a way that equal strings share.  Each string of ``LENGTH`` bytes
has a smallest 32-byte piece, by hash; strings one byte apart mostly have the same one,
and a run of such strings becomes one row.  Equal strings have equal smallest pieces at
equal distances, so they are found by comparing rows.

Ranks are names made by doubling: the name of 2h bytes comes from the names of its two
halves, h bytes apart, so longer names need no exchange.  Spark sorts (name, position)
pairs at growing lengths and goes on only with names that are still tied:

1. by the 32-byte piece: a run alone with its piece holds no repeated string;
2. by all bytes that a run covers, past the threshold: every run but the first of each
   kind consists of repeated strings;
3. first runs that share their piece with other kinds repeat them in part, so their
   single strings are named and sorted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordtally.llm.storage import stored

LENGTH = 100  # bytes of a string that may not repeat
PIECE = 32
SPAN = LENGTH - PIECE + 1  # pieces in a string
MOST_COMMON = 1000  # pieces at most that are spread over tasks
STEP = 1 << 19  # strings that are hashed at once, so that the arrays stay in a CPU's cache
Chunk = tuple[int, int, bytes]  # number of a text, first byte, and the bytes from there


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The name of two neighbouring stretches, from their names."""
    mixed = a * np.uint64(0x9E3779B97F4A7C15)
    mixed += b
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed


def _names(data: bytes) -> dict[int, np.ndarray]:
    """The names of the 1, 2, 4 ... 64 bytes from each position on."""
    names = {1: (np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9FB21C651E98DF25)}
    length = 1
    while length < 64:
        names[2 * length] = _pair(names[length][:-length], names[length][length:])
        length *= 2
    return names


def _joined(chunks: Iterable[Chunk]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, bytes]]:
    """Chunks put together up to ``STEP`` bytes: text numbers, first bytes, ends, and the bytes, padded."""
    group: list[Chunk] = []
    size = 0
    for chunk in chunks:
        group.append(chunk)
        size += len(chunk[2])
        if size >= STEP:
            yield _group(group)
            group, size = [], 0
    if group:
        yield _group(group)


def _group(group: list[Chunk]) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes]:
    return (np.array([c[0] for c in group]), np.array([c[1] for c in group]), np.cumsum([len(c[2]) for c in group]), b"".join(c[2] for c in group) + bytes(LENGTH))


def _text_chunks(texts: pa.Array) -> Iterator[Chunk]:
    for i, text in enumerate(texts):
        data = text.as_py().encode()
        for first in range(0, len(data) - LENGTH + 1, STEP):
            yield i, first, data[first:first + STEP + LENGTH - 1]


def _lists(owners: np.ndarray, count: int, fields: dict[str, np.ndarray]) -> pa.Array:
    """One list of structs per text; ``owners`` is sorted."""
    offsets = np.searchsorted(owners, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(v) for v in fields.values()], list(fields)))


def _concat(parts: list[tuple[np.ndarray, ...]], kinds: tuple) -> list[np.ndarray]:
    return [np.concatenate([np.zeros(0, kind), *(part[i] for part in parts)]).astype(kind) for i, kind in enumerate(kinds)]


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField("piece", T.LongType()), T.StructField("bytes", T.LongType()), T.StructField("first", T.IntegerType()), T.StructField("n", T.IntegerType())])))
def _runs(texts: pa.Array) -> pa.Array:
    """Runs of neighbouring strings with the same smallest piece: its name, the name of all bytes, first start, starts."""
    parts = []
    for numbers, firsts, ends, data in _joined(_text_chunks(texts)):
        names = _names(data)
        pieces = smallest = names[PIECE]
        width, count = 1, ends[-1]
        while 2 * width <= SPAN:
            smallest = np.minimum(smallest[:-width], smallest[width:])
            width *= 2
        smallest = np.minimum(smallest[:count], smallest[SPAN - width:SPAN - width + count])
        inside = np.zeros(count, dtype=bool)
        chunk = np.searchsorted(ends, np.arange(count), side="right")
        inside[:] = np.arange(count) + LENGTH <= ends[chunk]
        new = np.ones(count, dtype=bool)
        new[1:] = (smallest[1:] != smallest[:-1]) | (pieces[:count - 1] == smallest[:-1]) | (inside[1:] != inside[:-1])
        start = np.flatnonzero(new)
        last = np.append(start[1:], count) - 1
        start, last = start[inside[start]], last[inside[start]]
        more = last - start
        whole = _pair(names[64][start], names[64][last + LENGTH - 64])
        whole = _pair(whole, np.where(more + LENGTH > 128, names[64][start + 64], np.uint64(0))) + more.astype(np.uint64)
        owner = chunk[start]
        begin = np.concatenate([[0], ends[:-1]])
        parts.append((numbers[owner], smallest[start].view(np.int64), whole.view(np.int64), start - begin[owner] + firsts[owner], more + 1))
    owners, piece, whole, first, n = _concat(parts, (np.int64, np.int64, np.int64, np.int32, np.int32))
    return _lists(owners, len(texts), {"piece": piece, "bytes": whole, "first": first, "n": n})


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField("name", T.LongType()), T.StructField("first", T.IntegerType())])))
def _strings(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """The name and start of each string in the given runs."""
    def chunks() -> Iterator[Chunk]:
        for i, (text, own) in enumerate(zip(texts, runs)):
            data = text.as_py().encode()
            for run in own.as_py():
                yield i, run["first"], data[run["first"]:run["first"] + run["n"] + LENGTH - 1]

    parts = []
    for numbers, firsts, ends, data in _joined(chunks()):
        names, at = _names(data), np.arange(ends[-1])
        chunk = np.searchsorted(ends, at, side="right")
        inside = at + LENGTH <= ends[chunk]
        at, chunk = at[inside], chunk[inside]
        name = _pair(_pair(names[64][at], names[32][at + 64]), names[4][at + 96])
        parts.append((numbers[chunk], name.view(np.int64), at - np.concatenate([[0], ends[:-1]])[chunk] + firsts[chunk]))
    owners, name, first = _concat(parts, (np.int64, np.int64, np.int32))
    return _lists(owners, len(texts), {"name": name, "first": first})


@F.arrow_udf(T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType())]))
def _cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """What is left of each text without the strings that start in the given runs."""
    out = []
    for text, own in zip(texts, runs):
        data = np.frombuffer(text.as_py().encode(), np.uint8)
        first, n = (own.values.field(name).to_numpy(zero_copy_only=False) for name in ("first", "n"))
        depth = np.bincount(first, minlength=len(data) + 1) - np.bincount(first + n + LENGTH - 1, minlength=len(data) + 1)
        gone = np.cumsum(depth)[:-1] > 0
        out.append({"kept": data[~gone].tobytes(), "n_removed": int(gone.sum()), "n_spans": int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())})
    return pa.array(out, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))


def _common_pieces(runs: DataFrame, hot_rows: int) -> list[int]:
    """Pieces that ``hot_rows`` runs or more have, as far as a sketch of fixed size sees them."""
    found = runs.agg(F.expr(f"approx_top_k(piece, {MOST_COMMON}, {8 * MOST_COMMON})")).first()[0] or []
    return [row["item"] for row in found if row["count"] >= hot_rows]


def _tied_runs(runs: DataFrame, hot_rows: int) -> DataFrame:
    """(id, first, n, again) of the runs that hold repeated strings.

    ``again`` says that a run with the same bytes starts earlier.  The runs of a piece
    are compared in one window, unless the piece is very common: those runs are
    summed up within tasks and compared with the summary, which gives the same rows.
    """
    common = F.col("piece").isin(_common_pieces(runs, hot_rows))
    order = Window.partitionBy("piece", "bytes").orderBy("id", "first")
    piece = Window.partitionBy("piece")
    windowed = (runs.where(~common).withColumn("again", F.rank().over(order) > 1)
                .withColumn("kinds", F.min("bytes").over(piece) != F.max("bytes").over(piece)))

    hot, start = runs.where(common), F.struct("id", "first")
    kinds = hot.groupBy("piece").agg((F.min("bytes") != F.max("bytes")).alias("kinds"))
    firsts = hot.groupBy("piece", "bytes").agg(F.min(start).alias("start"))
    compared = hot.join(firsts, ["piece", "bytes"]).join(F.broadcast(kinds), "piece").withColumn("again", start != F.col("start"))
    columns = ["id", "first", "n", "again"]
    return windowed.where("again or kinds").select(columns).union(compared.where("again or kinds").select(columns))


def remove_repeats(docs: DataFrame, hot_rows: int = 100_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, kept, n_removed, n_spans) of every document.

    A byte goes when a string of 100 bytes that covers it also starts earlier: in a
    document with a smaller id, or further up in the same one.  Strings are judged on
    the input and never cross documents.  ``kept`` holds the other bytes; a cut may
    fall within a character.  ``n_spans`` counts the gaps.  Null texts are empty, and
    texts under 100 bytes stay whole, as do rows with a null id.  Rows with the same id
    count as one document.  Names have 64 bits; two different strings get the same one
    with a probability of about n^2 / 2^65 for n strings that reach the last step.
    A piece with ``hot_rows`` runs or more is spread over tasks; results do not depend on it.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    runs = stored(texts.where("id is not null").select("id", F.explode(_runs("text")).alias("run")).select("id", "run.*"), "runs")
    tied = stored(_tied_runs(runs, hot_rows), "tied")

    partly = tied.where("not again").groupBy(F.col("id").alias("_id")).agg(F.collect_list(F.struct("first", "n")).alias("runs"))
    strings = texts.join(partly, F.col("id") == F.col("_id")).select("id", F.explode(_strings("text", "runs")).alias("string")).select("id", "string.*")
    single = stored(strings.withColumn("rank", F.rank().over(Window.partitionBy("name").orderBy("id", "first"))).where("rank > 1").select("id", "first", F.lit(1).alias("n")), "strings")

    repeated = tied.where("again").select("id", "first", "n").union(single).groupBy(F.col("id").alias("_id")).agg(F.collect_list(F.struct("first", "n")).alias("runs"))
    met = texts.join(repeated, F.col("id") == F.col("_id"), "left")
    left = _cut("text", F.coalesce("runs", F.array().cast("array<struct<first int, n int>>")))
    return met.select(F.col("id").alias(id_col), F.octet_length("text").cast("long").alias("n_bytes"), left.alias("left")).select(id_col, "n_bytes", "left.*")
