"""Words that may be misspellings of a caller's targets.

Comparing every word with every target grows with both.  Instead a word is cut into one
piece more than the edits allowed, so at least one piece survives any such edits, moved
by as many places at most.  Words and targets meet where they share a piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtally.operators.counts import word_counts
from wordtally.operators.targets import normalize_target_lists


def _cut(length: Column, piece: Column, pieces: int) -> Column:
    return F.floor(length * piece / pieces).cast("int")


def _word_keys(word: Column, pieces: int) -> Column:
    """(word length, number of the piece, piece) for each piece of a word."""
    length = F.char_length(word)
    return F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)), lambda i: F.struct(
        length.alias("length"), i.alias("piece"), F.substring(word, _cut(length, i, pieces) + 1, _cut(length, i + 1, pieces) - _cut(length, i, pieces)).alias("text")))


def _target_keys(target: Column, most_edits: int) -> Column:
    """The keys of every word that the target may share a piece with."""
    pieces, size = most_edits + 1, F.char_length(target)

    def places(length: Column, i: Column) -> Column:
        start, end = _cut(length, i, pieces), _cut(length, i + 1, pieces)
        shifts = F.transform(F.sequence(F.lit(-most_edits), F.lit(most_edits)), lambda shift: start + shift)
        inside = F.filter(shifts, lambda at: (at >= 0) & (at + end - start <= size))
        return F.transform(inside, lambda at: F.struct(length.alias("length"), i.alias("piece"), F.substring(target, at + 1, end - start).alias("text")))

    lengths = F.sequence(F.greatest(size - most_edits, F.lit(1)), size + most_edits)
    return F.array_distinct(F.flatten(F.transform(lengths, lambda length: F.flatten(F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)), lambda i: places(length, i))))))


def misspelled_targets(df: DataFrame, target_words: DataFrame, text_col: str = "description", most_edits: int = 2) -> DataFrame:
    """``[list_id, target, word, edits, count]``: distinct words 1 to ``most_edits`` edits away from a target.

    An edit inserts, deletes or replaces a character.  The text's words are counted first,
    so the join moves a few short keys per distinct word.
    """
    targets = normalize_target_lists(target_words)
    wanted = targets.select("target").distinct().select("target", F.explode(_target_keys(F.col("target"), most_edits)).alias("key"))
    counted = word_counts(df, text_col)
    met = counted.select("word", "count", F.explode(_word_keys(F.col("word"), most_edits + 1)).alias("key")).join(wanted, "key")
    edits = F.levenshtein("target", "word", most_edits)  # -1 beyond the threshold
    near = met.withColumn("edits", edits).where("edits > 0").select("target", "word", "edits", "count").distinct()
    return targets.join(near, "target").select("list_id", "target", "word", "edits", "count")
