"""Byte-level BPE encoding and decoding of whole tables.

Texts are split into pre-tokens, and each distinct pre-token of the corpus is encoded
once.  Texts are read in blocks.  A block keeps the places of its pre-tokens as numbers
into its own list of distinct ones; the lists are dealt over buckets by hash, so all
occurrences of a pre-token meet in one bucket, and its ids go back to the blocks that
asked for it.  There the ids are put in place.  Between blocks and buckets only distinct
pre-tokens move, and texts never do.
"""

from __future__ import annotations

import base64
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 8 << 20  # of text in a block, or one text if it is longer


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: per line a token in base64 and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pack(lengths: np.ndarray, data: bytes) -> bytes:
    return zstandard.compress(np.uint32(len(lengths)).tobytes() + lengths.astype("<u4").tobytes() + data)


def _unpack(packed: bytes) -> tuple[np.ndarray, bytes]:
    raw = zstandard.decompress(packed)
    end = 4 + 4 * int.from_bytes(raw[:4], "little")
    return np.frombuffer(raw[4:end], "<u4"), raw[end:]


def _gather(values: np.ndarray, lengths: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of ``values`` that ``picks`` names, one after the other, and the end of each."""
    starts = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    ends = np.cumsum(lengths[picks], dtype=np.int64)
    shift = starts[picks] - np.concatenate([[0], ends[:-1]])
    return values[np.repeat(shift, lengths[picks]) + np.arange(ends[-1] if len(ends) else 0)], ends


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    for batch in batches:
        ids, texts, size = [], [], 0
        for key, text in zip(batch.column(0), batch.column(1)):
            ids.append(key.as_py())
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= BLOCK_BYTES:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts


def _splitter(buckets: int, pattern: str, schema: pa.Schema):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per block a row with its texts as pre-token numbers, and one per bucket with distinct pre-tokens."""
        find = regex.compile(pattern).findall
        first = TaskContext.get().partitionId() << 32
        for number, (ids, texts) in enumerate(_blocks(batches)):
            known: defaultdict[str, int] = defaultdict()
            known.default_factory = known.__len__
            places, ends = array("I"), []
            for text in texts:
                places.extend(map(known.__getitem__, find(text)))
                ends.append(len(places))
            pieces = [piece.encode() for piece in known]
            bucket = np.array([zlib.crc32(piece) % buckets for piece in pieces], dtype=np.int64)
            order = np.argsort(bucket, kind="stable")
            renumbered = np.empty(len(order), dtype="<u4")
            renumbered[order] = np.arange(len(order))
            data = [_pack(np.diff([0, *ends]), renumbered[np.frombuffer(places, np.uint32)].tobytes())]
            rows = [-1]
            for b, members in zip(*_runs(bucket[order], order)):
                rows.append(int(b))
                data.append(_pack(np.array([len(pieces[i]) for i in members]), b"".join(pieces[i] for i in members)))
            yield pa.RecordBatch.from_arrays([
                pa.array([first + number] * len(rows), pa.int64()), pa.array(rows, pa.int32()),
                pa.array([ids] + [[]] * (len(rows) - 1), schema.field("ids").type), pa.array(data, pa.binary())], schema=schema)
    return split


def _runs(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct keys of a sorted array, and the values of each."""
    if not len(keys):
        return keys, []
    cuts = np.flatnonzero(np.diff(keys)) + 1
    return keys[np.concatenate([[0], cuts])], np.split(values, cuts)


def _only_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.compute.greater_equal(batch.column(1), 0)).select([0, 1, 3])


def _encoder(ranks):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ids of each bucket's pre-tokens; a pre-token is encoded when it is first met."""
        whole = tiktoken.Encoding("ranks", pat_str=r"(?s).+", mergeable_ranks=ranks.value, special_tokens={})
        known: dict[bytes, bytes] = {}
        for batch in batches:
            answers = []
            for packed in batch.column(2):
                lengths, data = _unpack(packed.as_py())
                start, found = 0, []
                for end in np.cumsum(lengths).tolist():
                    piece = data[start:end]
                    ids = known.get(piece)
                    if ids is None:
                        ids = known[piece] = np.array(whole.encode_ordinary(piece.decode()), "<u4").tobytes()
                    found.append(ids)
                    start = end
                answers.append(_pack(np.array([len(ids) // 4 for ids in found]), b"".join(found)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(answers, pa.binary())], names=["block", "bucket", "data"])
    return encode


def _assembler(schema: pa.Schema):
    def assemble(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        """A block's texts as ids, from its pre-token numbers and the ids of every bucket."""
        texts = blocks.filter(pa.compute.equal(blocks.column("bucket"), -1))
        keys = texts.column("ids")[0].as_py()
        counts, places = _unpack(texts.column("data")[0].as_py())
        parts = [_unpack(data.as_py()) for data in answers.sort_by("bucket").column("data")]
        lengths = np.concatenate([np.zeros(0, np.int64), *(part[0] for part in parts)]).astype(np.int64)
        ids, ends = _gather(np.frombuffer(b"".join(part[1] for part in parts), "<u4"), lengths, np.frombuffer(places, "<u4"))
        stops = np.concatenate([[0], ends])[np.cumsum(counts, dtype=np.int64)].tolist()
        return pa.Table.from_arrays([
            pa.array(keys, schema.field(0).type), pa.array([b - a for a, b in zip([0, *stops], stops)], pa.int64()),
            pa.array((ids[a:b].tobytes() for a, b in zip([0, *stops], stops)), pa.binary())], schema=schema)
    return assemble


def encode(docs: DataFrame, ranks_path: str, buckets: int | None = None, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, tokens) of every document; ``tokens`` holds its ids as little-endian 32-bit integers.

    Each match of ``pattern`` is encoded separately by the merge ranks of
    ``ranks_path``, without special tokens.  Null and empty texts have no tokens.
    ``buckets`` (the session's number of shuffle partitions, unless given) bounds
    memory: a task holds the distinct pre-tokens of its buckets.  Blocks are numbered
    by scan partition, so the rows of ``docs`` must come in the same partitions
    when a task is repeated, as they do from files.
    """
    spark = docs.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))
    kind = docs.schema[id_col].dataType
    block_type = T.StructType([T.StructField("block", T.LongType()), T.StructField("bucket", T.IntegerType()), T.StructField("ids", T.ArrayType(kind)), T.StructField("data", T.BinaryType())])
    out_type = T.StructType([T.StructField(id_col, kind), T.StructField("n_tokens", T.LongType()), T.StructField("tokens", T.BinaryType())])
    arrow = _arrow_schema
    blocks = docs.select(id_col, text_col).mapInArrow(_splitter(buckets, pattern, arrow(block_type)), block_type).repartition("block")
    asked = blocks.mapInArrow(_only_pieces, "block bigint, bucket int, data binary").repartition("bucket")
    answers = asked.mapInArrow(_encoder(ranks), "block bigint, bucket int, data binary")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_assembler(arrow(out_type)), out_type)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def decode(tokens: Column, spark: SparkSession, ranks_path: str) -> Column:
    """The bytes of a column of little-endian 32-bit ids; null for null.

    The token-byte table is as long as the vocabulary, so every task gets a copy
    and looks up the ids of a whole batch at once.
    """
    by_id = sorted((rank, token) for token, rank in read_ranks(ranks_path).items())
    lengths = np.zeros(by_id[-1][0] + 1, dtype=np.int64)
    lengths[[rank for rank, _ in by_id]] = [len(token) for _, token in by_id]
    table = spark.sparkContext.broadcast((np.frombuffer(b"".join(token for _, token in by_id), np.uint8), lengths))

    @F.arrow_udf(T.BinaryType())
    def look_up(batch: pa.Array) -> pa.Array:
        values, sizes = table.value
        return pa.array((None if ids.as_py() is None else _gather(values, sizes, np.frombuffer(ids.as_py(), "<u4"))[0].tobytes() for ids in batch), pa.binary())

    return look_up(tokens)
