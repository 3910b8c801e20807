"""Mixing sources to target weights by weighted fair queueing.

Each source queues its shuffled documents, over and over up to a number of
passes. A queued document's virtual finish time is the source's words up to
its end, divided by the source's target. Documents sorted by finish time
interleave the sources in proportion to their targets; since the targets are
the weights, every source reaches its own at virtual time 1, which is where
the total budget cuts the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from candlewick.session import materialize, read_table

WORD = r"[^\x20\x09-\x0D]+"
# The shuffled order is cut twice, by the first 12 and by the first 24 bits of
# a document's draw. No window below then holds more than 4096 rows, or a
# 2^24th of a source, whatever the size of a source.
COARSE_SHIFT, FINE_SHIFT = 51, 39


def _lane(source: Column) -> Column:
    """A join key that keeps null apart from the empty name."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def source_targets(sources: DataFrame, budget: float, passes: int = 2) -> DataFrame:
    """Add ``target``: the budget shared by ``weight``, none above ``passes`` times ``source_size``.

    What a capped source leaves is shared again among the others by weight.
    """
    cap, level = F.col("source_size") * F.lit(float(passes)), 0.0
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        capped, weight = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        if not weight or (budget - (capped or 0.0)) / weight <= level:
            break
        level = (budget - (capped or 0.0)) / weight
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def running_size(items: DataFrame) -> DataFrame:
    """Add ``before``: the summed size of the items ahead of this one in its lane's shuffled order."""
    ahead = lambda *by: W.partitionBy(*by).rowsBetween(W.unboundedPreceding, -1)
    so_far = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0))
    fine = items.groupBy("lane", F.shiftright("draw", FINE_SHIFT).alias("fine")).agg(F.sum("size").alias("total"))
    fine = fine.withColumn("coarse", F.shiftright("fine", COARSE_SHIFT - FINE_SHIFT))
    coarse = fine.groupBy("lane", "coarse").agg(F.sum("total").alias("total"))
    coarse = coarse.select("lane", "coarse", so_far("total", ahead("lane").orderBy("coarse")).alias("base"))
    fine = fine.withColumn("within", so_far("total", ahead("lane", "coarse").orderBy("fine")))
    fine = fine.join(coarse, ["lane", "coarse"]).select("lane", "fine", (F.col("base") + F.col("within")).alias("base"))
    return (items.withColumn("fine", F.shiftright("draw", FINE_SHIFT)).join(fine, ["lane", "fine"])
            .withColumn("before", F.col("base") + so_far("size", ahead("lane", "fine").orderBy("draw", "id", "size")))
            .drop("fine", "base"))


def fair_mix(items: DataFrame, sources: DataFrame, passes: int = 2) -> DataFrame:
    """The mix in order: one row (id, size, pass, finish) for each time that a document is taken.

    ``items`` has (id, lane, size, draw), ``sources`` has (lane, source_size,
    target). Whole documents are taken; the last one of a source is taken if
    more than half of it lies within the target. Empty documents are taken
    with their place in the order; an empty table gives an empty mix.
    """
    queued = (running_size(items).join(sources.select("lane", "source_size", "target"), "lane")
              .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
              .withColumn("start", F.col("pass") * F.col("source_size") + F.col("before")))
    taken = queued.filter(F.col("start") + F.col("size") / 2 <= F.col("target")).withColumn(
        "finish", F.try_divide(F.col("start") + F.col("size"), F.col("target")))
    return taken.select("id", "size", "pass", "finish").orderBy("finish", "id", "pass")


def plan_mix(documents: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
             passes: int = 2, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """(items, sources) of a table with doc_id, text and source, ready for :func:`fair_mix`.

    Sources in code-point order, null last, take the weights in turn. The mix
    holds ``share`` times all words. Null texts have size 0. The shuffle
    depends on the seed and the ids alone, so reruns agree.
    """
    items = materialize(documents.select(
        F.col("doc_id").alias("id"), "source", _lane(F.col("source")).alias("lane"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1).alias("draw")), "sizes")
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    sources = materialize(items.groupBy("lane", "source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.get(F.array(*map(F.lit, weights)), (place % len(weights)).cast("int"))), "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    return items, source_targets(sources, share * total, passes)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its size, its source's size and target, and the words that the mix takes of it."""
    items, sources = plan_mix(read_table(spark, folder, "documents"))
    taken = fair_mix(items, sources).groupBy("id").agg(F.sum("size").alias("taken"))
    return (items.join(sources.select("lane", "source_size", "target"), "lane").join(taken, "id", "left")
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))
