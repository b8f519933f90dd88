"""Moving a sharded table to new shard capacities with the fewest bytes moved.

Only shard sizes reach the Spark driver.  A minimum-cost flow from the old shards to
the new capacities says how many bytes go from each shard to each other one; the rows
of an old shard are then cut, in a fixed order, into one block per transfer.  Every
shard that gives rows away is written anew: the blocks it gives to their new shards, and
the rest without them.  Shards that give nothing stay where they are.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.llm.running import running_total
from wordtally.llm.storage import stored
from wordtally.session import run_folder

ROW_BYTES = 8  # of a row besides its text


def equal_capacities(total: int, shards: int) -> list[int]:
    """``total`` bytes divided over the shards, at most one byte apart."""
    return [total * (i + 1) // shards - total * i // shards for i in range(shards)]


def cheapest_transfers(sizes: list[int], capacities: list[int]) -> list[tuple[int, int, int]]:
    """(old shard, new shard, bytes) that fill the capacities at the least cost.

    A byte that stays in its shard is free, and one that moves costs 1.  Sends as much
    as possible along a cheapest path from a shard with bytes left to one with room,
    where a path may take back earlier transfers, until everything is placed.
    """
    if sum(sizes) != sum(capacities):
        raise ValueError("capacities must hold exactly the bytes there are")
    n, left, room = len(sizes), list(sizes), list(capacities)
    flow = [[0] * len(capacities) for _ in sizes]
    while any(left):
        cost = {i: 0 for i in range(n) if left[i]}  # new shard j is node n + j
        came: dict[int, int] = {}
        queue = deque(cost)
        while queue:
            node = queue.popleft()
            if node < n:
                steps = [(n + j, int(node != j)) for j in range(len(room))]
            else:
                steps = [(i, -int(i != node - n)) for i in range(n) if flow[i][node - n]]
            for other, price in steps:
                if cost[node] + price < cost.get(other, len(room) + n):
                    cost[other], came[other] = cost[node] + price, node
                    queue.append(other)
        end = min((n + j for j in range(len(room)) if room[j]), key=lambda node: cost[node])
        path = [end]
        while path[-1] in came:
            path.append(came[path[-1]])
        path.reverse()
        pairs = list(zip(path, path[1:]))
        amount = min([left[path[0]], room[end - n], *(flow[b][a - n] for a, b in pairs if a >= n)])
        for a, b in pairs:
            if a < n:
                flow[a][b - n] += amount
            else:
                flow[b][a - n] -= amount
        left[path[0]] -= amount
        room[end - n] -= amount
    return [(i, j, flow[i][j]) for i in range(n) for j in sorted(range(len(room)), key=lambda j: (j != i, j)) if flow[i][j]]


def plan_moves(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", shard_col: str = "shard") -> DataFrame:
    """(id, old_shard, new_shard) for every id of a table whose ``shard_col`` names its shard.

    New shards have nearly equal bytes: a cut between two blocks falls within one row
    at most.  A row has the bytes of its text (null: none) and eight more.  Rows with
    the same id and shard stay together.  A null shard counts as shard 0.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + ROW_BYTES
    old = F.coalesce(F.col(shard_col), F.lit(0)).cast("int")
    rows = stored(docs.select(F.col(id_col).alias("id"), old.alias("old_shard"), size.alias("size")).groupBy("id", "old_shard").agg(F.sum("size").alias("size")), "sizes")
    held = {row.old_shard: row.bytes for row in rows.groupBy("old_shard").agg(F.sum("size").alias("bytes")).collect()}
    sizes = [held.get(i, 0) for i in range(max([0, *held]) + 1)]
    blocks, reached = [], {}
    for i, j, amount in cheapest_transfers(sizes, equal_capacities(sum(sizes), shards)):
        first = reached.get(i, 0)
        reached[i] = first + amount
        blocks.append((i, j, first, reached[i]))
    table = docs.sparkSession.createDataFrame(blocks, "_shard int, new_shard int, first long, past long")
    placed = running_total(rows.withColumn("place", F.xxhash64("id")), "old_shard", "place", ("id",), "size")
    return placed.join(table, (F.col("old_shard") == F.col("_shard")) & (F.col("start") >= F.col("first")) & (F.col("start") < F.col("past"))).select("id", "old_shard", "new_shard")


def reshard(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", shard_col: str = "shard") -> DataFrame:
    """``docs`` with ``shard_col`` changed to the new shards.

    All rows of shards that give some away are written to new files, one folder per new
    shard, under the shared checkpoint folder; the others are read from where they are.
    """
    moves = stored(plan_moves(docs, shards, id_col, text_col, shard_col).where("old_shard <> new_shard"), "moves")
    giving = [row.old_shard for row in moves.select("old_shard").distinct().collect()]
    old = F.coalesce(docs[shard_col], F.lit(0)).cast("int")
    others = [c for c in docs.columns if c != shard_col]
    folder = run_folder(docs.sparkSession, "shards")
    same = docs[id_col].eqNullSafe(moves["id"]) & (old == moves["old_shard"])
    changed = docs.where(old.isin(giving)).join(moves, same, "left").select(*(docs[c] for c in others), F.coalesce(moves["new_shard"], old).alias(shard_col))
    changed.write.partitionBy(shard_col).parquet(folder)
    changed = docs.sparkSession.read.schema(changed.schema).parquet(folder)
    return docs.where(~old.isin(giving)).select(*others, old.alias(shard_col)).union(changed.select(*others, shard_col))
