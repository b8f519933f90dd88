"""Quality rules for documents and for the hosts they come from, in built-in Spark functions.

A host is judged by how often its documents fail each rule.  A raw rate says little
about a host with few documents, so rates are shrunk towards the rate of all hosts
with a beta prior fitted to the hosts themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtally.llm.storage import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
NOT_SYMBOL = r"[^#*$%&|<>]+"
WINDOW_WORDS = 3
# A host's rate of failures counts as much as this many documents at least and at most.
PRIOR_DOCUMENTS = (1.0, 1000.0)


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space, in order; none for null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _beside_equals(sorted_items: Column, key: Callable[[Column], Column]) -> Column:
    """The items of a sorted array whose key equals that of a neighbour."""
    same = lambda s, x, i: F.coalesce(key(F.get(s, i)) == key(x), F.lit(False))
    return _with(sorted_items, lambda s: F.filter(s, lambda x, i: same(s, x, i - 1) | same(s, x, i + 1)))


def _covered_words(word_array: Column, hashes: Column) -> Column:
    """Words in windows that occur more than once; ``hashes`` has one hash per start of a window.

    Start positions are packed below the hashes, so that one sort of numbers puts equal
    windows side by side.  That costs the hashes of a long text their highest bits, so the
    windows found are then compared by their words.
    """
    bits = F.length(F.bin(F.size(hashes).cast("long")))
    shift = lambda way, value: F.call_function(way, value, bits)
    packed = F.sort_array(F.transform(hashes, lambda h, i: shift("shiftleft", h).bitwiseOR(i.cast("long"))))
    mask = shift("shiftleft", F.lit(1).cast("long")) - 1
    window = lambda start: F.struct(*(F.get(word_array, start + k).alias(f"w{k}") for k in range(WINDOW_WORDS)))
    likely = F.transform(_beside_equals(packed, lambda x: shift("shiftright", x)), lambda x: x.bitwiseAND(mask).cast("int"))
    equal = _beside_equals(F.sort_array(F.transform(likely, lambda start: F.struct(window(start).alias("words"), start.alias("start")))), lambda x: x["words"])
    return _with(F.sort_array(F.transform(equal, lambda x: x["start"])), lambda s: F.aggregate(
        F.transform(s, lambda p, i: F.least(F.coalesce(F.get(s, i + 1) - p, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)).cast("long")),
        F.lit(0).cast("long"), lambda total, n: total + n))


def repeated_words(word_array: Column, hash_of: Callable[..., Column] = F.xxhash64) -> Column:
    """Number of words that lie in a three-word window found twice or more in the text."""
    none = F.lit(0).cast("long")

    def count(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW_WORDS),
                             lambda i: hash_of(*(F.get(w, i + k) for k in range(WINDOW_WORDS))))
        return F.when(F.size(w) <= WINDOW_WORDS, none).otherwise(_with(
            hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), none).otherwise(_covered_words(w, h))))

    return _with(word_array, count)


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """(id, host) and per document n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words.

    Null and empty texts have zero of each and one line.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.split(text, "\n")
    worded = F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    array = words(F.col(text_col))
    return docs.select(
        F.col(id_col).alias("id"), F.col(host_col).alias("host"),
        F.size(array).cast("long").alias("n_words"),
        F.char_length(F.regexp_replace(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace(text, NOT_SYMBOL, "")).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        _with(worded, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(array).alias("n_repeat_words"))


# Each rule is true for a document that fails it; the first two reject the document itself.
DOCUMENT_RULES = {
    "few_words": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}
HOST_RULES = DOCUMENT_RULES | {
    "symbols": "10 * n_symbols > word_chars",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
}


def host_verdicts(measures: DataFrame, max_rate: float = 0.8) -> DataFrame:
    """(host, host_failed): whether a host's shrunk failure rate exceeds ``max_rate`` for any rule.

    The beta prior of a rule has the mean and variance of the hosts' own rates, so
    only four numbers per rule reach the Spark driver.  Rows are summed per task
    before the shuffle, so a dominant host is no burden.  Null is a host of its own.
    """
    hosts = measures.groupBy("host").agg(F.count("*").alias("n"), *(F.count_if(F.expr(rule)).alias(name) for name, rule in HOST_RULES.items()))
    prior = hosts.agg(*(f(F.col(name) / F.col("n")).alias(f"{name}_{what}") for name in HOST_RULES for what, f in (("mean", F.avg), ("var", F.var_pop)))).first()
    failed = F.lit(False)
    for name in HOST_RULES:
        mean, var = prior[f"{name}_mean"] or 0.0, prior[f"{name}_var"] or 0.0
        least, most = PRIOR_DOCUMENTS
        weight = min(most, max(least, mean * (1 - mean) / var - 1)) if var else most
        failed = failed | ((F.col(name) + mean * weight) / (F.col("n") + weight) > max_rate)
    return hosts.select("host", failed.alias("host_failed"))


def assess_quality(docs: DataFrame, max_host_rate: float = 0.8, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """One row per document: id, its measures, ``base_failed``, ``host_failed`` and ``kept``.

    A document is kept when it passes the document rules and its host is not rejected.
    Texts are measured whole, however long they are.  Repeated rows count as often as they
    come, for their host too, and each get a row; an empty table gives none.
    """
    measures = stored(text_measures(docs, id_col, text_col, host_col), "measures")
    verdicts = host_verdicts(measures, max_host_rate).withColumnRenamed("host", "_host")
    base = F.expr(" or ".join(f"({rule})" for rule in DOCUMENT_RULES.values()))
    return (measures.join(verdicts, measures["host"].eqNullSafe(verdicts["_host"]), "left").drop("_host")
            .withColumn("base_failed", base).withColumn("kept", ~(F.col("base_failed") | F.coalesce("host_failed", F.lit(False))))
            .withColumnRenamed("id", id_col))
