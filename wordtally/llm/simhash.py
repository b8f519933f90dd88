"""Near-duplicate documents by SimHash, with candidate search through a Golay code.

A fingerprint holds 64 majority votes over the hashes of a text's word shingles.
Two fingerprints are linked when they differ in at most four bits.

Candidate search.  The fingerprint is cut into three segments.  The perfect binary
Golay code of length 23 has exactly one codeword within three bits of every word, and
five or six within four bits.  So the nearest codeword of a segment is among those
within four bits of any segment that differs in one bit at most.  Two segments that
differ in two bits share a codeword within four bits: the nearest to their midpoint.

Four errors fall on three segments in one of two ways.  Either two segments have one
error at most, and one fingerprint's nearest codewords for them are met among the near
codewords of the other.  Or the errors are 0, 2 and 2: then one segment is equal and
the next one shares a near codeword.  Each way and choice of segments is a family of
keys.  A linked pair is taken from one family only, and the join on the keys checks
its exact distance.

All joins are merge joins: their tables have a row for each fingerprint or more, and a
broadcast join would gather them in the Spark driver.

Large groups of near copies are joined up beforehand: each fingerprint is compared with
the first one that has the same nearest codewords.  The search then compares groups, and
writes no pair whose ends are in one group already.
"""

from __future__ import annotations

import re
from functools import cache
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordtally.llm.components import connected_components
from wordtally.llm.storage import stored

WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
ASCII_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
SEED = 42
MAX_BITS = 4
SEGMENTS = ((0, 21), (21, 21), (42, 22))  # first bit and width of each segment
PAIRS = tuple(combinations(range(3), 2))
GOLAY_POLYNOMIAL = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1


def _fingerprint(text: str, shingle_words: int) -> int:
    words = WORDS.findall(text.encode().translate(ASCII_LOWER))
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end + i for i, end in enumerate(accumulate(map(len, words)))]
    starts = [0, *(end + 1 for end in ends)]
    digest = xxhash.xxh64_intdigest
    last = ends[min(shingle_words, len(ends)) - 1:]
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, last)], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The 64-bit fingerprint of a text as a bigint; 0 for null texts and texts without words.

    Words are runs of characters other than ASCII white space, A-Z lower-cased; a
    shingle is ``shingle_words`` of them joined by spaces, repeats included, or the
    whole sequence when there are fewer.
    """
    @F.arrow_udf(T.LongType())
    def majority(texts: pa.Array) -> pa.Array:
        return pa.array((_fingerprint(t.as_py(), shingle_words) for t in texts), pa.int64())

    return majority(F.coalesce(text, F.lit("")))


@cache
def _near_codewords() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of each 12-bit head, and per syndrome the errors of up to four bits.

    A word's syndrome is its remainder by the generator polynomial; word XOR error
    is a codeword for every error with that syndrome.
    """
    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GOLAY_POLYNOMIAL << (bit - 11)
        return word

    unit = [remainder(1 << i) for i in range(23)]
    errors: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(MAX_BITS + 1):
        for bits in combinations(range(23), weight):
            syndrome = 0
            for i in bits:
                syndrome ^= unit[i]
            errors[syndrome].append(sum(1 << i for i in bits))
    most = max(map(len, errors))
    padded = np.array([e + [e[0]] * (most - len(e)) for e in errors], dtype=np.int64)
    return np.array([remainder(head << 11) for head in range(1 << 12)], dtype=np.int64), padded


def _codeword_numbers(words: np.ndarray) -> np.ndarray:
    """Per 23-bit word the numbers (leading 12 bits) of the codewords within four bits."""
    heads, errors = _near_codewords()
    return (words[:, None] ^ errors[heads[words >> 11] ^ (words & 0x7FF)]) >> 11


def _keys(prints: np.ndarray, nearest_only: bool) -> np.ndarray:
    """The keys of each fingerprint, a row each; ``nearest_only`` for the side that is looked up."""
    parts = [(prints >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64) for first, width in SEGMENTS]
    near = [_codeword_numbers(part) for part in parts]  # the nearest codeword comes first
    some = [codewords[:, :1] for codewords in near] if nearest_only else near
    keys = [(family << 40 | some[a][:, :, None] << 12 | some[b][:, None, :]).reshape(len(prints), -1) for family, (a, b) in enumerate(PAIRS)]
    keys += [len(PAIRS) + i << 40 | parts[i][:, None] << 12 | near[(i + 1) % 3] for i in range(3)]
    return np.concatenate(keys, axis=1)


def _search_keys(nearest_only: bool):
    @F.arrow_udf(T.ArrayType(T.LongType()))
    def search_keys(fingerprints: pa.Array) -> pa.Array:
        keys = np.sort(_keys(fingerprints.to_numpy(zero_copy_only=False).view(np.uint64), nearest_only), axis=1)
        fresh = np.ones(keys.shape, dtype=bool)
        fresh[:, 1:] = keys[:, 1:] != keys[:, :-1]
        offsets = np.concatenate([[0], np.cumsum(fresh.sum(axis=1))]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pa.array(keys[fresh]))

    return search_keys


def _family(differing: Column) -> Column:
    """The family of keys from which a pair is taken, given the bits that differ."""
    errors = [F.bit_count(F.shiftrightunsigned(differing, first).bitwiseAND((1 << width) - 1)) for first, width in SEGMENTS]
    family = F.lit(None)
    for i in reversed(range(3)):
        family = F.when(errors[i] == 0, len(PAIRS) + i).otherwise(family)
    for i, (a, b) in reversed(list(enumerate(PAIRS))):
        family = F.when((errors[a] <= 1) & (errors[b] <= 1), i).otherwise(family)
    return family


def similar_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of the ``rep`` values whose ``print`` values differ in at most ``max_bits`` bits.

    ``prints`` has one row per distinct fingerprint; those with equal ``rep`` are not
    compared.  Spark splits the partitions of a very common key, since the join is an
    inner one.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    left, right = (prints.select(F.explode(_search_keys(nearest_only)("print")).alias(f"key_{side}"), F.col("rep").alias(side), F.col("print").alias(f"print_{side}"))
                   for side, nearest_only in (("a", True), ("b", False)))
    differing = F.col("print_a").bitwiseXOR(F.col("print_b"))
    taken = (F.bit_count(differing) <= max_bits) & (_family(differing) == F.shiftright("key_a", 40))
    return left.join(right.hint("merge"), (F.col("key_a") == F.col("key_b")) & (F.col("a") < F.col("b")) & taken).select("a", "b").distinct()


def first_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) from each ``rep`` to the first one with equal nearest codewords, if close enough.

    There are at most three for each fingerprint, however many share the codewords.
    """
    nearest = F.filter(_search_keys(True)("print"), lambda key: F.shiftright(key, 40) < len(PAIRS))
    keyed = prints.select("rep", "print", F.explode(nearest).alias("key"))
    first = keyed.groupBy("key").agg(F.min(F.struct("rep", "print")).alias("first"))
    close = F.bit_count(F.col("print").bitwiseXOR(F.col("first.print"))) <= max_bits
    return keyed.join(first.hint("merge"), "key").where(close & (F.col("rep") != F.col("first.rep"))).select(F.col("rep").alias("a"), F.col("first.rep").alias("b")).distinct()


def _joined_up(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` with each ``rep`` replaced by the smallest one that ``links`` lead to."""
    return classes.join(connected_components(links, "a", "b").hint("merge"), F.col("rep") == F.col("node"), "left").select("print", F.coalesce("component", "rep").alias("rep"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) of every document.

    ``component_id`` is the smallest id reachable over links, a document's own
    included.  Equal fingerprints form one class, so copies are never paired with
    each other.  Texts without words all have fingerprint 0 and link like any other.
    Repeated rows stay; rows with a null id count for no component and get a null one.
    """
    prints = stored(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("print")), "fingerprints")
    classes = stored(prints.where("id is not null").groupBy("print").agg(F.min("id").alias("rep")), "classes")
    groups = stored(_joined_up(classes, first_links(classes, max_bits)), "groups")
    roots = _joined_up(groups, similar_fingerprints(groups, max_bits)).withColumnRenamed("rep", "root")
    return prints.join(roots.hint("merge"), "print", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("root")).alias("component_id"))
