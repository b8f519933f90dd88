"""Repairing conversations whose turns do not alternate between user and assistant.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn.  Its cheapest repair is a lightest derivation.  Items state how the first
turns end up, and a deduction joins such an item with one edit of the next turn or with an
inserted turn.  An agenda pops items by (cost, audit), where the audit lists the edits'
initials.  Both only grow along a derivation, so an item is final when it is popped.

Conversations are cut into segments of bounded size that are worked on side by side.  A
segment is repaired for every state in which the conversation may reach it, and one pass
over the segments' results picks the cheapest way through.  So even a conversation with a
large share of all turns is spread over many tasks, and only its audit stays in one piece.
"""

from __future__ import annotations

import hashlib
import heapq
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from wordtally.llm.storage import stored

NOT_SPACE = r"[^\x20\x09-\x0D]"
ENDS_OPEN = r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*\z"
ROLES = {"s": "system", "u": "user", "a": "assistant"}
# What each state of a repaired conversation allows next: 0 start, 1 after system, 2 after user, 3 after assistant.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
SOUND = (0, 3)
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
SEGMENT_CHARS = 1 << 20
FAULTS = ("blank", "duplicate", "truncated")
LEGAL_PAIRS = ("su", "ua", "au")
EDITED = ("edit", "role", "text")


def _edits(initial: str, fault: str) -> list[tuple[int, str, str]]:
    """(cost, edit, resulting role) for one turn; a deleted one gives no role."""
    edits = [(DELETE, "D", "")]
    if fault in "-t":
        extra = TRUNCATED if fault == "t" else 0
        edits += [(REROLE + extra, "R", "u"), (REROLE + extra, "R", "a")]
        if initial in ROLES:
            edits.append((extra, "K", initial))
    return edits


@lru_cache(maxsize=1024)
def lightest_repairs(turns: str, start: int, ends: tuple[int, ...] = (0, 1, 2, 3)) -> dict[int, tuple[int, str]]:
    """Cheapest (cost, audit) from state ``start`` to each of the states ``ends`` that can be reached.

    ``turns`` has two characters per turn: its role's initial and its fault ("-" for none,
    "b" blank, "d" duplicate, "t" truncated).
    """
    final: dict[tuple[int, int], tuple[int, str]] = {}
    agenda, last, wanted = [(0, "", 0, start)], len(turns) // 2, set(ends)
    while agenda and wanted:
        cost, audit, done, state = heapq.heappop(agenda)
        if (done, state) in final:
            continue
        final[done, state] = cost, audit
        if done == last:
            wanted.discard(state)
        else:
            for extra, edit, role in _edits(turns[2 * done], turns[2 * done + 1]):
                after = NEXT[state].get(role) if role else state
                if after is not None and (done + 1, after) not in final:
                    heapq.heappush(agenda, (cost + extra, audit + edit, done + 1, after))
        for role in "ua":
            after = NEXT[state].get(role)
            if after is not None and (done, after) not in final:
                heapq.heappush(agenda, (cost + INSERT, audit + "I", done, after))
    return {state: final[last, state] for state in ends if (last, state) in final}


def apply_edits(roles: list[str], texts: list[str], audit: str, state: int) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of every turn that the edits leave, beginning in ``state``."""
    turns = iter(zip(roles, texts))
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        initial = role[:1] if edit == "K" else "a" if state == 2 else "u"
        yield edit, role if edit == "K" else ROLES[initial], text
        state = NEXT[state][initial]


@dataclass
class _Segment:
    """Neighbouring turns of one conversation and block, as they are read in order."""

    conversation: object
    block: int
    piece: int
    roles: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    faults: list[str] = field(default_factory=list)
    numbers: list[int] = field(default_factory=list)  # turn numbers that no earlier segment has
    chars: int = 0

    def row(self) -> dict:
        turns = "".join((role[:1] or "-") + fault for role, fault in zip(self.roles, self.faults))
        repairs = [(start, end, *best) for start in range(len(NEXT)) for end, best in lightest_repairs(turns, start).items()]
        return {"conversation": self.conversation, "block": self.block, "piece": self.piece, "roles": self.roles, "texts": self.texts, "turns": turns,
                "first_turn": min(self.numbers, default=None), "last_turn": max(self.numbers, default=None), "n_numbers": len(self.numbers),
                "repairs": [dict(zip(("start", "end", "cost", "audit"), repair)) for repair in repairs]}


def _cut(schema: pa.Schema, most_turns: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns in order as segments: a block of turn numbers each, cut further at a number of turns or characters."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_, last = None, None
        for batch in batches:
            done = []
            for conversation, block, turn, role, text, fault in zip(*(batch.column(c).to_pylist() for c in ("conversation", "block", "turn", "role", "text", "fault"))):
                if open_ is None or (conversation, block) != (open_.conversation, open_.block):
                    done += [open_] if open_ else []
                    open_, last = _Segment(conversation, block, 0), None
                elif len(open_.roles) >= most_turns or open_.chars >= SEGMENT_CHARS:
                    done.append(open_)
                    open_ = _Segment(conversation, block, open_.piece + 1)
                if turn is not None and (last is None or turn != last[0]):
                    open_.numbers.append(turn)
                open_.roles.append(role)
                open_.texts.append(text)
                open_.faults.append("d" if (turn, role, text) == last and fault != "b" else fault)
                last = turn, role, text
                open_.chars += len(text)
            if done:
                yield pa.RecordBatch.from_pylist([segment.row() for segment in done], schema)
        if open_:
            yield pa.RecordBatch.from_pylist([open_.row()], schema)
    return cut


@dataclass
class _Way:
    """The cheapest repair of the segments so far that ends in one state."""

    cost: int
    audit: str
    steps: tuple | None = None  # (steps before, block, piece, starting state, audit of the segment)

    def unwound(self) -> list[dict]:
        found, steps = [], self.steps
        while steps:
            steps, *step = steps
            found.append(dict(zip(("block", "piece", "state", "edits"), step)))
        return found


def _join_up(schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per conversation from its segments in order: totals, the cheapest repair and its share in each segment."""
    def finished(conversation: object, ways: dict[int, _Way], totals: Counter, numbers: list[int]) -> dict:
        best = min((ways[state] for state in SOUND if state in ways), key=lambda way: (way.cost, way.audit))
        gaps = max(numbers) - min(numbers) + 1 - totals["numbers"] if numbers else 0
        return {"conversation": conversation, "gaps": gaps, **{name: totals[name] for name in (*FAULTS, "illegal")}, "cost": best.cost, "audit": best.audit, "steps": best.unwound()}

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        started = False
        for batch in batches:
            done = []
            for segment in batch.to_pylist():
                if not started or segment["conversation"] != conversation:
                    if started:
                        done.append(finished(conversation, ways, totals, numbers))
                    started, conversation, ways, totals, numbers, last = True, segment["conversation"], {0: _Way(0, "")}, Counter(), [], ""
                initials, faults = last + segment["turns"][::2], segment["turns"][1::2]
                last = initials[-1]
                totals.update({name: faults.count(name[0]) for name in FAULTS} | {"numbers": segment["n_numbers"]})
                totals["illegal"] += sum(pair not in LEGAL_PAIRS for pair in map("".join, zip(initials, initials[1:])))
                numbers += [n for n in (segment["first_turn"], segment["last_turn"]) if n is not None]
                longer: dict[int, _Way] = {}
                for repair in segment["repairs"]:
                    before = ways.get(repair["start"])
                    if before and ((held := longer.get(repair["end"])) is None or (before.cost + repair["cost"], before.audit + repair["audit"]) < (held.cost, held.audit)):
                        steps = before.steps, segment["block"], segment["piece"], repair["start"], repair["audit"]
                        longer[repair["end"]] = _Way(before.cost + repair["cost"], before.audit + repair["audit"], steps)
                ways = longer
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if started:
            yield pa.RecordBatch.from_pylist([finished(conversation, ways, totals, numbers)], schema)
    return join_up


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in EDITED])))
def _edited(roles: pa.Array, texts: pa.Array, edits: pa.Array, states: pa.Array) -> pa.Array:
    turns = ([dict(zip(EDITED, turn)) for turn in apply_edits(*row)] for row in zip(*(column.to_pylist() for column in (roles, texts, edits, states))))
    return pa.array(turns, pa.list_(pa.struct([(name, pa.string()) for name in EDITED])))


def _with_faults(turns: DataFrame) -> DataFrame:
    """Each turn's first fault; a turn repeats an earlier one if role and text do."""
    same = F.xxhash64("role", "text").alias("h1"), F.hash("text", "role").alias("h2")
    keyed = turns.select("*", *same, F.struct(F.col("turn").isNotNull().alias("numbered"), "turn").alias("at"))
    # Equal turns of one number stand side by side, so only the first number of a text matters here.
    repeated = keyed.groupBy(F.struct("conversation", "h1", "h2").alias("key")).agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    met = keyed.join(repeated, F.struct("conversation", "h1", "h2").eqNullSafe(F.col("key")), "left")
    fault = F.when(~F.col("text").rlike(NOT_SPACE), "b").when(F.col("at") > F.col("first"), "d").when(F.col("text").rlike(ENDS_OPEN), "t").otherwise("-")
    return met.select("conversation", "block", "turn", "role", "text", fault.alias("fault"))


@dataclass(frozen=True)
class Repairs:
    """``conversations`` has a row for each conversation, ``segments`` the repaired turns in bounded pieces."""

    conversations: DataFrame
    segments: DataFrame

    def turns(self) -> DataFrame:
        """One row per repaired turn; (block, piece, place) is its order in the conversation."""
        return self.segments.select("conversation", "block", "piece", F.posexplode("turns").alias("place", "turn")).select("conversation", "block", "piece", "place", "turn.*")

    def digests(self) -> DataFrame:
        """SHA-256 of each conversation's repaired ``role:text`` lines, read in order and never held whole."""
        written = self.segments.where(F.size("turns") > 0).select(
            "conversation", "block", "piece", F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n").alias("written"))
        schema = T.StructType([self.segments.schema["conversation"], T.StructField("sha256", T.StringType())])
        return _in_order(written).mapInArrow(_digest(to_arrow_schema(schema)), schema)


def _digest(schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running, conversation = None, None
        for batch in batches:
            done = []
            for owner, written in zip(batch.column("conversation").to_pylist(), batch.column("written").to_pylist()):
                if running and owner == conversation:
                    running.update(b"\n")
                else:
                    if running:
                        done.append({"conversation": conversation, "sha256": running.hexdigest()})
                    running, conversation = hashlib.sha256(), owner
                running.update(written.encode())
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if running:
            yield pa.RecordBatch.from_pylist([{"conversation": conversation, "sha256": running.hexdigest()}], schema)
    return digest


def _in_order(segments: DataFrame) -> DataFrame:
    return segments.repartition("conversation").sortWithinPartitions("conversation", "block", "piece")


def repair_conversations(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                         segment_turns: int = 512) -> Repairs:
    """The cheapest repair of every conversation.

    Turns are taken by number, null first; equal numbers by role, then text.  A turn's first
    fault counts: blank, a repeat of an earlier turn's role and text, or truncated (no ``.``,
    ``!`` or ``?`` at its end).  Keeping a turn is free, a new role costs 2, deleting 3 (the only
    way for blank and repeated turns) and inserting an empty turn 2; a truncated turn that
    stays costs 1.  Of equally cheap repairs, that with the smallest audit wins.

    ``conversations`` has ``gaps`` (missing turn numbers), the number of turns with each fault,
    ``illegal`` (neighbours in an illegal order), ``cost`` and ``audit``.  A null role or text
    counts as one space, and rows with a null id are one conversation.  Other columns are left
    aside, and an empty table gives no conversations.  ``segment_turns`` bounds the turns that
    one step of work sees and changes no result.
    """
    spaced = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    number = F.col(turn_col).cast("long")
    plain = turns.select(F.col(conversation_col).alias("conversation"), F.coalesce(F.floor(number / segment_turns), F.lit(-(1 << 62))).alias("block"),
                         number.alias("turn"), spaced(role_col).alias("role"), spaced(text_col).alias("text"))
    owner = T.StructType([plain.schema["conversation"]])
    with_owner = lambda ddl: T.StructType([*owner.fields, *T.StructType.fromDDL(ddl).fields])
    cut = with_owner("block long, piece int, roles array<string>, texts array<string>, turns string, first_turn long, last_turn long, n_numbers long, "
                     "repairs array<struct<start: int, end: int, cost: long, audit: string>>")
    ordered = _with_faults(plain).repartition("conversation", "block").sortWithinPartitions("conversation", "block", "turn", "role", "text")
    segments = stored(ordered.mapInArrow(_cut(to_arrow_schema(cut), segment_turns), cut), "segments")

    joined = with_owner("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                        "steps array<struct<block: long, piece: int, state: int, edits: string>>")
    whole = stored(_in_order(segments.drop("roles", "texts")).mapInArrow(_join_up(to_arrow_schema(joined)), joined), "repairs")
    steps = whole.select("conversation", F.explode("steps").alias("step")).select(F.struct("conversation", "step.block", "step.piece").alias("key"), "step.state", "step.edits")
    edited = segments.join(steps, F.struct("conversation", "block", "piece").eqNullSafe(F.col("key")))
    return Repairs(whole.drop("steps"), edited.select("conversation", "block", "piece", _edited("roles", "texts", "edits", "state").alias("turns")))
