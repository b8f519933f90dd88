"""Mixing sources to target weights with a low-discrepancy schedule, in built-in Spark functions.

Sources whose targets are within a factor of two form a class.  Each class has its own
sequence of slots, spread evenly over the mix and each filled with one block of words.
Blocks are a small part of the targets in their class, so small sources come as near to
their targets as large ones.  The points of a golden-ratio sequence, mapped through the
cumulative targets of a class, name the source of each slot, so every stretch of the mix
is close to the target weights.  A source's slots take its blocks in turn, from the
source's documents in a shuffled order, and start over when the blocks are used up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtally.llm.quality import words
from wordtally.llm.running import running_total
from wordtally.llm.storage import stored

POINTS = 1 << 32  # that the golden-ratio sequence can take, as integers to be exact for any slot
GOLDEN_STEP = 2654435769  # POINTS times the golden ratio
SLOTS_PER_RUN = 1 << 16  # slots of an average source that one window numbers


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, max_repeats: int) -> DataFrame:
    """(source, number, source_size, target) from rows of (source, size).

    Sources in code-point order, null last, take the weights in turn and divide
    ``share`` times all words by them.  No target exceeds ``max_repeats`` times its
    source's size; the excess goes to the others by weight.  That fills them to one
    level of words per unit of weight: with sources sorted by the level at which they
    are full, it is the largest of the levels left after filling each source before.
    """
    if not 0 <= share <= max_repeats:
        raise ValueError("share must be from 0 to max_repeats")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    numbered = totals.withColumn("number", number).withColumn("weight", F.get(cycle, (F.col("number") - 1) % len(weights))).withColumn("full", F.col("source_size") * float(max_repeats))
    everything, by_level = Window.partitionBy(), Window.orderBy(F.col("full") / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(by_level), F.lit(0.0))
    level = (share * F.sum("source_size").over(everything) - before("full")) / (F.sum("weight").over(everything) - before("weight"))
    return numbered.withColumn("level", level).select("source", "number", "source_size", F.least("full", F.max("level").over(everything) * F.col("weight")).alias("target"))


def slot_schedule(targets: DataFrame) -> DataFrame:
    """(class, slot, number, rank): the source of each slot, and how many of its slots came before.

    ``targets`` has (number, target, class, block), with one size of block per class.
    The unit interval of a class has as many bins as sources, so that points meet the
    few sources near them in an equi-join.
    """
    found = targets.where("target > 0")
    order, whole = Window.partitionBy("class").orderBy("number"), Window.partitionBy("class")
    start = F.coalesce(F.sum("target").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)) / F.sum("target").over(whole)
    spans = found.select("class", "number", start.alias("start"), F.count("*").over(whole).alias("sources")).withColumn("end", F.lead("start", 1, 1.0).over(order))
    spans = spans.select("class", "number", "start", "end", F.explode(F.sequence(F.floor(F.col("start") * F.col("sources")), F.least(F.floor(F.col("end") * F.col("sources")), F.col("sources") - 1))).alias("bin"))

    classes = found.groupBy("class").agg(F.count("*").alias("sources"), F.ceil(F.sum("target") / F.first("block")).alias("slots"))
    classes = classes.withColumn("past", F.sum("slots").over(Window.orderBy("class"))).withColumn("first", F.col("past") - F.col("slots"))
    ids = targets.sparkSession.range(classes.agg(F.max("past")).first()[0] or 0)
    slots = ids.join(F.broadcast(classes), (F.col("id") >= F.col("first")) & (F.col("id") < F.col("past"))).withColumn("slot", F.col("id") - F.col("first"))
    point = (F.col("slot") + 1) % (POINTS // 2) * GOLDEN_STEP % POINTS / POINTS
    dealt = slots.select("class", "slot", point.alias("point"), F.floor(point * F.col("sources")).alias("bin"), F.floor(F.col("slot") / (F.col("sources") * SLOTS_PER_RUN)).alias("run"))
    dealt = dealt.join(spans, ["class", "bin"]).where("point >= start and point < end").select("class", "slot", "number", "run")
    runs = dealt.groupBy("number", "run").count()
    earlier = F.coalesce(F.sum("count").over(Window.partitionBy("number").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = F.row_number().over(Window.partitionBy("number", "run").orderBy("slot")) - 1
    return dealt.withColumn("within", within).join(runs.withColumn("earlier", earlier), ["number", "run"]).select("class", "slot", "number", (F.col("earlier") + F.col("within")).alias("rank"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, max_repeats: int = 2,
                block_words: int = 1_000_000, source_slots: int = 1 << 10, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: id, size, source_size, target and taken.

    ``taken`` is the number of words that the mix takes from the document, repeats
    counted; it is at most ``max_repeats`` times its ``size``.  Blocks are cut by
    words, so a document at the end of what a source gives may be taken in part.  A
    block has ``block_words`` words, or fewer if a source of its class would have fewer
    than ``source_slots`` slots; in the smallest sources it is part of a word, and what
    is taken is rounded to words.  The shuffled order depends on ids and ``seed`` alone, so
    reruns agree.  Null texts and texts without words have size 0 and are not taken;
    a null source is a source of its own; repeated rows count as documents.
    """
    sizes = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.size(words(F.col(text_col))).cast("long").alias("size"))
                   .withColumn("row", F.monotonically_increasing_id()), "sizes")
    level = F.floor(F.log2("target"))
    block = F.least(F.lit(float(block_words)), F.pow(F.lit(2.0), level) / source_slots)
    targets = stored(source_targets(sizes, weights, share, max_repeats).withColumn("class", level).withColumn("block", block), "targets")

    n_blocks = F.ceil(F.col("source_size") / F.col("block"))
    schedule = slot_schedule(targets).join(targets.select("number", n_blocks.alias("n_blocks")), "number")
    uses = schedule.where(F.col("rank") < max_repeats * F.col("n_blocks")).groupBy("number", (F.col("rank") % F.col("n_blocks")).alias("place")).agg(F.count("*").alias("uses"))

    dealt = sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).withColumn("place", F.xxhash64(F.lit(seed), "id"))
    placed = running_total(dealt.where("size > 0 and target > 0").select("row", "number", "size", "place", "id", "target", "block"), "number", "place", ("id", "size", "row"), "size").withColumn("end", F.col("start") + F.col("size"))
    reached = F.least("end", 2 * F.col("target"))  # slots are off by a few, so none takes words past twice the target
    pieces = placed.where("start < 2 * target").select("row", "number", "start", "end", "block", F.explode(F.sequence(F.floor(F.col("start") / F.col("block")), F.ceil(reached / F.col("block")) - 1)).alias("place"))
    overlap = F.least("end", (F.col("place") + 1) * F.col("block")) - F.greatest("start", F.col("place") * F.col("block"))
    taken = pieces.join(uses, ["number", "place"]).groupBy("row").agg(F.round(F.sum(overlap * F.col("uses"))).alias("taken"))
    return dealt.join(taken.hint("merge"), "row", "left").select(F.col("id").alias(id_col), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
