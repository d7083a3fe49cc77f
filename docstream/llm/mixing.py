"""Mixing document sources to target weights with a low-discrepancy schedule.

The documents of a source, in shuffled order, form a line of words that is cut into blocks of
equal size. Slots of the mix are numbered; the golden-ratio sequence spreads them evenly over
the cumulative targets of the sources, so every stretch of the mix has the right
proportions. The n-th slot of a source takes its n-th block, starting over after the last.
Slots at the end of the mix take the blocks that a source still lacks to reach its target.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docstream.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = (math.sqrt(5) - 1) / 2
# Words are laid out in this many shuffled parts per source, so no task has to order a whole source.
PARTS = 512
# The mix is cut into about this many blocks, whatever its size; slots are ranked in runs of RUN.
BLOCKS, RUN = 200_000, 4096


def target_sizes(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Share ``share`` times the total of ``sizes`` by weight, no source above ``most`` times its size.

    What a full source cannot take is shared among the others by weight.
    """
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total > most * sizes[i]} if total else set()
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / total if total else 0.0
            break
        for i in full:
            targets[i] = most * sizes[i]
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def blocks_to_take(size: int, whole: int, block: int) -> int:
    """Blocks that give ``whole`` words of a source of ``size`` words; every pass over it ends with a partial one."""
    return whole // size * -(-size // block) + -(-(whole % size) // block) if size else 0


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    Takes ``doc_id, text, source``. Sources in code-point order, null last, weigh
    ``weights``, repeating; the mix has ``share`` times all words, and a source gives at most
    ``most`` times its own. Returns for every row ``doc_id, size, source_size, target,
    taken, first_slot``: words in the text (0 for null), words and target of its source, words
    taken with repeats, and the slot of the mix where the document first appears (null if it
    does not). One row per source passes through the driver.
    """
    spark = documents.sparkSession
    order = F.xxhash64(F.lit(17), "doc_id", "source", "size")
    rows = stored(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("place", order).withColumn("part", F.pmod("place", F.lit(PARTS)).cast("int")), "document-sizes")
    parts = stored(rows.groupBy("source", "part").agg(F.sum("size").alias("words")), "part-sizes")
    sources = sorted((r for r in parts.groupBy("source").agg(F.sum("words").alias("words")).collect()),
                     key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-8")))
    sizes = [r["words"] for r in sources]
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(sources))], share, most)
    block = max(1, round(sum(targets) / BLOCKS))
    total, ends, end = sum(targets) or 1.0, [], 0.0
    for target in targets:
        end += target / total
        ends.append(end)
    plan = spark.createDataFrame(
        [(i, r["source"], r["words"], float(t), int(round(t)), blocks_to_take(r["words"], int(round(t)), block),
          ends[i] - t / total, ends[i] if i + 1 < len(ends) else 2.0)
         for i, (r, t) in enumerate(zip(sources, targets))],
        "number int, source string, source_size long, target double, whole long, needed long, low double, high double")
    offsets = parts.withColumn("before", F.sum("words").over(
        Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
    lined = (rows.join(offsets.select(F.col("source").alias("s"), F.col("part").alias("p"), "before"),
                       F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
                 .join(F.broadcast(plan.withColumnRenamed("source", "q")), F.col("source").eqNullSafe(F.col("q")))
                 .withColumn("end", F.coalesce("before", F.lit(0)) + F.sum("size").over(
                     Window.partitionBy("number", "part").orderBy("place", "doc_id")
                           .rowsBetween(Window.unboundedPreceding, 0)))
                 .withColumn("start", F.col("end") - F.col("size"))
                 .select("doc_id", "number", "size", "source_size", "target", "whole", "start", "end"))
    lined = stored(lined, "source-lines")
    n_slots = math.ceil(total / block * 1.01) + 64 * len(sources)
    slots = spark.range(n_slots).select(
        F.col("id").alias("slot"), (F.col("id") * F.lit(GOLDEN) % 1.0).alias("point"))
    slots = stored(slots.join(F.broadcast(plan), (F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")))
                        .select("slot", "number", "source_size", "whole", F.floor(F.col("slot") / RUN).alias("run")), "slots")
    runs = slots.groupBy("number", "run").agg(F.count("*").alias("n")).withColumn("earlier", F.coalesce(F.sum("n").over(
        Window.partitionBy("number").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    rank = F.row_number().over(Window.partitionBy("number", "run").orderBy("slot")) - 1
    have = F.coalesce("have", F.lit(0))
    lacking = (plan.join(runs.groupBy("number").agg(F.sum("n").alias("have")), "number", "left").filter(have < F.col("needed"))
                   .select("number", "source_size", "whole", have.alias("have"),
                           F.explode(F.sequence(have, F.col("needed") - 1)).alias("rank"))
                   .withColumn("slot", n_slots + (F.col("rank") - F.col("have")) * len(sources) + F.col("number")).drop("have"))
    per_pass = F.ceil(F.col("source_size") / block)
    ranked = (slots.join(runs, ["number", "run"]).withColumn("rank", F.col("earlier") + rank)
                   .select("number", "source_size", "whole", "rank", "slot").unionByName(lacking)
                   .withColumn("block", F.col("rank") % per_pass)
                   .withColumn("from", F.col("block") * block)
                   .withColumn("to", F.least(F.col("from") + block, "source_size",
                                             F.col("whole") - F.floor(F.col("rank") / per_pass) * F.col("source_size")))
                   .filter("to > from"))
    taken = ranked.groupBy("number", "block").agg(
        F.min("slot").alias("slot"), F.collect_list(F.struct("from", "to")).alias("takes"))
    pieces = lined.filter("size > 0").select(
        "doc_id", "number", "start", "end",
        F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("end") - 1) / block))).alias("block"))
    got = F.aggregate("takes", F.lit(0).cast("long"), lambda n, x: n + F.greatest(
        F.lit(0).cast("long"), F.least(x["to"], "end") - F.greatest(x["from"], "start")))
    sums = (pieces.join(taken, ["number", "block"]).withColumn("got", got).groupBy("number", "start", "end")
                  .agg(F.sum("got").alias("taken"), F.min(F.when(F.col("got") > 0, F.col("slot"))).alias("first_slot")))
    return (lined.join(sums, ["number", "start", "end"], "left")
                 .select("doc_id", "size", "source_size", "target",
                         F.coalesce("taken", F.lit(0).cast("long")).alias("taken"), "first_slot"))
