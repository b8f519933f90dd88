import hashlib
import itertools
import random

import pytest

from wordtally.llm.conversations import NEXT, SOUND, apply_edits, lightest_repairs, repair_conversations

COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}


def all_repairs(turns: str, most_inserts: int) -> tuple[int, str]:
    """The cheapest audit, found by trying every list of edits."""
    found = []
    n = len(turns) // 2
    for inserts in range(most_inserts + 1):
        for audit in map("".join, itertools.product("DIKR", repeat=n + inserts)):
            if audit.count("I") != inserts:
                continue
            states, cost, at = {0}, 0, 0
            for edit in audit:
                initial, fault = ("", "") if edit == "I" else (turns[2 * at], turns[2 * at + 1])
                at += edit != "I"
                cost += COSTS[edit] + (edit in "KR" and fault == "t")
                if edit in "KR" and fault in "bd":
                    states = set()
                elif edit != "D":
                    states = {NEXT[s][r] for s in states for r in (initial if edit == "K" else "ua") if r in NEXT[s]}
            if states & set(SOUND):
                found.append((cost, audit))
    return min(found)


@pytest.mark.parametrize("seed", range(40))
def test_the_lightest_repair_is_the_best_of_all(seed):
    rng = random.Random(seed)
    turns = "".join(rng.choice("suua-a") + rng.choice("---tbd") for _ in range(rng.randrange(5)))
    repairs = lightest_repairs(turns, 0)
    assert min(repairs[state] for state in SOUND if state in repairs) == all_repairs(turns, 3)


def test_a_conversation_in_many_segments_is_repaired_as_in_one(spark):
    # Made-up chat turns with repeats, blanks, open ends and wrong roles.
    rng = random.Random(9)
    texts = ["Hello.", "What is it?", "", " \n", "It is a", "Fine!", None] + [f"Turn {i}." for i in range(60)]
    rows = [(c, rng.choice([None, *range(50)]), rng.choice(["user", "assistant", "assistant", "user", "system", None, ""]), rng.choice(texts), "x") for c in (1, 2, None) for _ in range(70)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, block string")
    whole, cut = repair_conversations(turns), repair_conversations(turns.repartition(5), segment_turns=3)
    assert sorted(map(str, whole.conversations.collect())) == sorted(map(str, cut.conversations.collect()))
    digests = {row.conversation: row.sha256 for row in cut.digests().collect()}
    assert digests == {row.conversation: row.sha256 for row in whole.digests().collect()} and len(digests) == 3
    for conversation in (1, None):
        mine = sorted((row for row in cut.turns().collect() if row.conversation == conversation), key=lambda row: (row.block, row.piece, row.place))
        initials = "".join(row.role[0] for row in mine)
        assert initials.removeprefix("s") == "ua" * (len(initials) // 2)
        assert hashlib.sha256("\n".join(f"{row.role}:{row.text}" for row in mine).encode()).hexdigest() == digests[conversation]


def test_faults_and_gaps_are_counted(spark):
    # Made-up chat turns.
    rows = [(1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Well"), (1, 5, "user", " "), (2, None, "system", "Be kind.")]
    found = {r.conversation: r for r in repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).conversations.collect()}
    assert found[1][1:] == (2, 1, 1, 1, 1, 7, "KDKD") and found[2][1:] == (0, 0, 0, 0, 0, 3, "D")
    assert list(apply_edits(["user"], ["Hi."], "KI", 0)) == [("K", "user", "Hi."), ("I", "assistant", "")]
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).conversations.count() == 0
