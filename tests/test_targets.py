"""Caller-supplied target lists: worked-out counts; typed targets normalize."""

from wordtally.operators import targets


def test_counts_and_missing_targets_of_every_list(spark):
    # Made-up articles and target lists for the test.
    articles = spark.createDataFrame([("The Asia-Pacific, the ASIA.",), ("the market",), (None,), ("the market",)], "description string")
    typed = spark.createDataFrame([("a", "THE"), ("a", "asia "), ("a", "the"), ("a", "moon"), ("b", "Market!"), ("b", ""), ("b", None), ("b", "sun")], "list_id string, word string")
    assert sorted(map(tuple, targets.custom_target_counts(articles, typed).collect())) == [("a", "asia", 1), ("a", "the", 4), ("b", "market", 2)]
    assert sorted(map(tuple, targets.missing_targets(articles, typed).collect())) == [("a", "moon"), ("b", "sun")]


def test_typed_targets_normalize_like_pieces(spark):
    # Made-up target lists for the test: odd case, spaces, punctuation, empty and null.
    typed = spark.createDataFrame(
        [("l", " Asia "), ("l", "PRESIDENT"), ("l", "President's"), ("l", "the"), ("l", "the"),
         ("l", ""), ("l", None), ("l", "K"), ("l", "Market\t")], "list_id string, word string")
    got = sorted(r.target for r in targets.normalize_target_lists(typed).collect())
    assert got == ["asia", "k", "market", "president", "presidents", "the"]
