"""Near-duplicate vectors: random-hyperplane sign hashing, exact cosines, components."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordtally.llm.components import connected_components
from wordtally.llm.storage import stored


def _signs(tables: int, bits: int, seed: int):
    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def signs(vectors: pa.Array) -> pa.Array:
        """Per vector one number per table: on which sides of the table's hyperplanes it lies."""
        rows = [np.asarray(v.as_py(), dtype=np.float64) for v in vectors]
        out = np.zeros((len(rows), tables), dtype=np.int32)
        lengths = np.array([len(row) for row in rows])
        for length in np.unique(lengths):
            planes = np.random.default_rng([seed, int(length)]).standard_normal((int(length), tables * bits))
            same = np.flatnonzero(lengths == length)
            sides = (np.stack([rows[i] for i in same]) @ planes > 0).reshape(len(same), tables, bits)
            out[same] = sides @ (1 << np.arange(bits))
        return pa.array(list(out), pa.list_(pa.int32()))

    return signs


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda total, x: total + x)


def hash_shape(rows: int, min_cosine: float, recall: float) -> tuple[int, int]:
    """(tables, bits) for ``rows`` vectors that are compared with each other.

    The bits grow with the logarithm of the rows, so a vector meets about one unrelated
    vector per table at any size.  There are enough tables for pairs at exactly
    ``min_cosine`` to share one with probability ``recall``; closer pairs share more.
    """
    bits = min(max(8, math.ceil(math.log2(rows + 1))), 31)
    equal = (1 - math.acos(min_cosine) / math.pi) ** bits
    return math.ceil(math.log(1 - recall) / math.log(1 - equal)), bits


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.93, recall: float = 0.997, seed: int = 7,
                           id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(id, n_links, component_id, kept) of every vector.

    Two vectors are linked when their labels are equal and not null, they share the
    number of at least one sign hash, and their cosine in double precision is at least
    ``min_cosine``, which lies between 0 and 1.  The largest label decides on the number
    and length of the hashes, so that pairs at ``min_cosine`` are found with probability
    ``recall`` and closer ones more often.  Vectors that are null, empty, zero
    or hold null or non-finite numbers have no links and are their own component.

    Equal vectors of a label form one class, and only classes are compared, so copies
    are counted and never paired.  A pair of classes is compared in the first table
    that it shares.  Vectors travel with their hashes and not to each candidate pair,
    since a large group of near copies has far more pairs than hashes.
    """
    zero = F.lit(0).cast(vectors.schema[vector_col].dataType.elementType)
    unsigned = F.transform(vector_col, lambda x: x + zero)  # -0.0 becomes 0.0
    finite = F.forall(vector_col, lambda x: F.coalesce(x.cast("double").between(-1.7976931348623157e308, 1.7976931348623157e308), F.lit(False)))
    usable = F.coalesce(F.col(label_col).isNotNull() & finite & F.exists(vector_col, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.when(usable, unsigned).alias("vector"))
    members = stored(rows.select("id", F.when(F.col("vector").isNotNull(), F.struct("label", "vector")).alias("key")), "vectors")

    classes = members.where("key is not null and id is not null").groupBy("key").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
    largest = members.where("key is not null").groupBy("key.label").count().agg(F.max("count")).first()[0] or 0
    tables, bits = hash_shape(largest, min_cosine, recall)
    length = F.sqrt(_dot("key.vector", "key.vector"))
    hashed = stored(classes.select("rep", "copies", "key", length.alias("length"), _signs(tables, bits, seed)("key.vector").alias("signs")), "classes")
    dealt = hashed.select("rep", "copies", F.col("key.label").alias("label"), F.col("key.vector").alias("vector"), "length", "signs", F.posexplode("signs").alias("table", "sign"))
    a, b = dealt.alias("a"), dealt.alias("b")
    first = F.array_position(F.zip_with("a.signs", "b.signs", lambda x, y: x == y), True) == F.col("a.table") + 1
    close = F.when(first & (F.size("a.vector") == F.size("b.vector")), _dot("a.vector", "b.vector") / (F.col("a.length") * F.col("b.length")) >= min_cosine).otherwise(False)
    same = (F.col("a.label") == F.col("b.label")) & (F.col("a.table") == F.col("b.table")) & (F.col("a.sign") == F.col("b.sign"))
    links = stored(a.join(b, same & (F.col("a.rep") < F.col("b.rep")) & close).select(
        F.col("a.rep").alias("a"), F.col("b.rep").alias("b"), F.col("a.copies").alias("copies_a"), F.col("b.copies").alias("copies_b")), "pairs")

    others = links.select(F.col("a").alias("rep"), F.col("copies_b").alias("n")).union(links.select("b", "copies_a")).groupBy("rep").agg(F.sum("n").alias("others"))
    roots = connected_components(links, "a", "b")
    found = (hashed.select("key", "rep", "copies").join(others, "rep", "left").join(roots, F.col("rep") == F.col("node"), "left")
             .select("key", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "rep").alias("component_id")))
    alone = F.col("key").isNull() | F.col("id").isNull()
    result = members.join(found, "key", "left").select("id", F.when(alone, 0).otherwise(F.col("n_links")).cast("long").alias("n_links"), F.when(alone, F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
    return result.select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
