"""Tokenizer edge cases, built as small in-memory rows."""

from pyspark.sql import functions as F

from wordtally.functions.text import normalize_word, pieces, words
from wordtally.operators import counts, tokens

EDGE_CASES = [
    ("The THE the, (the)", ["the", "the", "the", "the"]),
    ("President's president.", ["presidents", "president"]),
    ("Asia-Pacific ASIA", ["asiapacific", "asia"]),
    ("U.S. 3.5% $1,000", ["us", "35", "1000"]),
    ("snake_case __ _", ["snake_case", "__", "_"]),
    ("  a\tb\nc  ", ["a", "b", "c"]),
    ("-- ... !!!", []),
    ("", []),
    (None, None),
    ("café über 日本", ["caf", "ber"]),
    ("a b", ["ab"]),
    ("a\u000bb", ["a", "b"]),
    ("K İ", ["k", "i"]),
    ("#39;s &lt;b&gt;", ["39s", "ltbgt"]),
    ("end\\the", ["endthe"]),
    ("x\r\ny\fz", ["x", "y", "z"]),
]


def _frame(spark):
    return spark.createDataFrame([(i, t) for i, (t, _) in enumerate(EDGE_CASES)],
                                 "article_id bigint, description string")


def test_words_per_text(spark):
    got = {r.article_id: r.w for r in _frame(spark).select("article_id", words("description").alias("w")).collect()}
    for i, (_, want) in enumerate(EDGE_CASES):
        assert got[i] == want, (EDGE_CASES[i][0], got[i], want)


def test_whole_text_normalizing_equals_piece_by_piece(spark):
    df = _frame(spark)
    per_piece = (df.select("article_id", F.explode(pieces("description")).alias("p"))
                   .select("article_id", normalize_word("p").alias("word")).where("word != ''"))
    whole = tokens.clean_tokens(df)
    assert sorted(per_piece.collect()) == sorted(whole.collect())


def test_counts_of_edge_cases(spark):
    got = {r.word: r["count"] for r in counts.word_counts(_frame(spark)).collect()}
    assert got["the"] == 4 and got["president"] == 1 and got["asia"] == 1
    assert "" not in got
    assert sum(got.values()) == sum(len(w or []) for _, w in EDGE_CASES)


def test_split_tokens_keep_pieces_unchanged(spark):
    got = [r.token for r in tokens.split_tokens(_frame(spark)).where("article_id = 10").collect()]
    assert got == ["a b"]


def test_corpus_stats_counts_null_and_empty_records(spark):
    row = counts.corpus_stats(_frame(spark)).collect()[0]
    assert row.n_records == len(EDGE_CASES)
    assert row.n_tokens == sum(len(w or []) for _, w in EDGE_CASES)
    assert row.n_target_tokens == 6


def test_tokens_per_record_laws(spark):
    df = _frame(spark)
    rows = tokens.tokens_per_record(df).collect()
    assert sum(r.n_records for r in rows) == len(EDGE_CASES)
    assert sum(r.n_words * r.n_records for r in rows) == tokens.clean_tokens(df).count()


def test_lookup_with_no_targets_and_repeated_targets(spark):
    df = _frame(spark)
    assert counts.lookup(counts.word_counts(df), []).count() == 0
    got = {r.word: r["count"] for r in counts.lookup(counts.word_counts(df), ["the", "the", "absent"]).collect()}
    assert got == {"the": 4, "absent": 0}


def test_preview_rows_are_true_counts(spark):
    df = _frame(spark)
    full = {r.word: r["count"] for r in counts.word_counts(df).collect()}
    shown = counts.preview(counts.word_counts(df), 20).collect()
    assert len(shown) == min(20, len(full))
    assert all(full[r.word] == r["count"] for r in shown)
    assert len({r.word for r in shown}) == len(shown)
