"""The Spark tokenizer against a plain-Python one on random texts."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from wordtally.functions.text import pieces, words

SEPARATORS = re.compile(r"[ \t\n\x0b\f\r]+")
ALPHABET = list("aZz09_-'.,;:!?()\"\\/#&%$") + [
    " ", "\t", "\n", "\x0b", "\x0c", "\r", "\x1c", "\x1f", "\x85", " ", " ",
    "İ", "K", "é", "ß", "Σ", "日", "\U0001f600"]


def python_words(text):
    out = []
    for piece in SEPARATORS.split(text):
        w = re.sub(r"[^a-z0-9_]", "", piece.lower())
        if w:
            out.append(w)
    return out


def python_pieces(text):
    return [p for p in SEPARATORS.split(text) if p]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=60))
def test_words_and_pieces_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: (r.w, r.p) for r in df.select("i", words("t").alias("w"), pieces("t").alias("p")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == (python_words(t), python_pieces(t)), repr(t)
