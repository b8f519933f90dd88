"""The tokenizer, as built-in Spark column expressions.

A text is split into pieces at runs of ASCII whitespace (space, tab, LF, VT,
FF, CR).  A piece becomes a word by lowercasing it with full Unicode case
rules and deleting every character except ``a-z``, ``0-9`` and ``_``.  Empty
words are dropped.  A null text has no pieces.

``words`` lowercases and cleans the whole text once and then splits it.  This
gives the same bag of words as working piece by piece, because neither step
creates or removes whitespace, and it runs the regular expression once per
text instead of once per token.  Everything stays inside whole-stage codegen;
no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The default target words of the target-word report.
DEFAULT_TARGETS: tuple[str, ...] = ("president", "the", "asia")

# Java regular expressions.  Without UNICODE_CHARACTER_CLASS, Java's \s is
# exactly the six ASCII whitespace characters [ \t\n\x0B\f\r] and \w is
# [a-zA-Z_0-9].  Applied after lower(), which leaves no A-Z, [^\w] deletes
# everything but a-z, 0-9 and _.  The predefined classes match about three
# times faster than the equivalent explicit character classes.
SPLIT_PATTERN = r"\s+"
NOT_WORD_PATTERN = r"[^\w]+"
NOT_WORD_OR_SPACE_PATTERN = r"[^\w\s]+"
BLANK_PATTERN = r"\A\s*\z"
NON_ASCII_PATTERN = r"[^\x00-\x7F]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pieces(text: Column | str) -> Column:
    """Raw whitespace-separated tokens of a text, unchanged; null for null text."""
    return F.array_remove(F.split(_col(text), SPLIT_PATTERN), "")


def normalize_word(piece: Column | str) -> Column:
    """Normalized form of one piece (or of a caller-typed target); may be empty."""
    return F.regexp_replace(F.lower(_col(piece)), NOT_WORD_PATTERN, "")


def words(text: Column | str) -> Column:
    """Normalized non-empty words of a text, in order; null for null text."""
    cleaned = F.regexp_replace(F.lower(_col(text)), NOT_WORD_OR_SPACE_PATTERN, "")
    return F.array_remove(F.split(cleaned, SPLIT_PATTERN), "")


def word_total(text: Column | str) -> Column:
    """Number of words in a text; 0 for null, empty or blank text."""
    return F.coalesce(F.array_size(words(text)), F.lit(0))


def is_blank(text: Column | str) -> Column:
    """True when a non-null text is empty or holds only ASCII whitespace."""
    return _col(text).rlike(BLANK_PATTERN)


def has_non_ascii(text: Column | str) -> Column:
    return _col(text).rlike(NON_ASCII_PATTERN)


def word_list(spark: SparkSession, targets: Iterable[str]) -> DataFrame:
    """A one-column ``word`` frame of the given words (duplicates dropped), built inside Spark."""
    unique = list(dict.fromkeys(targets))
    words_array = F.array(*[F.lit(t) for t in unique]) if unique else F.array().cast("array<string>")
    return spark.range(1).select(F.explode(words_array).alias("word"))
