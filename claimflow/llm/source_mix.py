"""Mixing sources to target weights: a proportionate-fair order of source blocks."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters of a source that are placed at once.
BLOCK_CHARS = 1 << 16
#: Target weights are whole shares of this period.
PERIOD = 1000
#: Sources are weighted by their size to this power, which lifts the small ones.
FLATTEN = 0.7
#: Epochs of a document that are listed at once.
EPOCHS = 4096


def target_units(weights: DataFrame, period: int = PERIOD) -> DataFrame:
    """Round positive ``weight`` of each ``source`` to whole ``units`` that add up to the period.

    Largest remainders are rounded up.  Every source gets at least one unit; where there are
    too many sources for that, the period is their number times four.  ``filled`` is the part of
    its units that a source is due, so that its share can be exact: a source with a millionth of
    the weight runs once in a period of 1000, in a thousandth of a block.
    """
    everything = Window.partitionBy()
    share = F.col("weight") / F.sum("weight").over(everything)
    long_enough = F.greatest(F.lit(period), 4 * F.count("*").over(everything)).cast("long")
    spread = weights.select("source", share.alias("share"), long_enough.alias("period")).withColumn(
        "exact", F.expr("share * (period - count(*) over ())")).withColumn("least", F.floor("exact") + 1)
    left = F.col("period") - F.sum("least").over(everything)
    order = F.row_number().over(Window.orderBy((F.col("exact") - F.floor("exact")).desc(), "source"))
    return spread.withColumn("units", F.col("least") + F.when(order <= left, 1).otherwise(0)).select(
        "source", "period", "units", F.expr("share * period / units").alias("filled"))


def _earliest_deadline_first(units: Column, period: Column) -> Column:
    """For each slot of a period, which source runs in it.

    A source with ``u`` units releases its block ``j`` at ``floor(j * period / u)`` and must run
    it before ``ceil((j + 1) * period / u)``.  Of the released blocks, the one with the earliest
    deadline runs.  No source is then ever a whole block ahead of or behind its share.
    """
    def step(state: Column, slot: Column) -> Column:
        done = state["done"]
        waiting = F.filter(F.transform(units, lambda u, i: F.struct(
            F.ceil((F.get(done, i) + 1) * period / u).alias("deadline"), i.alias("i"),
            F.floor(F.get(done, i) * period / u).alias("release"))), lambda x: x["release"] <= slot)
        return F.transform(F.array(F.array_min(waiting)["i"]), lambda next: F.struct(
            F.transform(done, lambda d, i: d + F.when(i == next, 1).otherwise(0)).alias("done"),
            F.concat(state["order"], F.array(next)).alias("order")))[0]

    start = F.struct(F.transform(units, lambda u: F.lit(0)).alias("done"), F.expr("array()").cast("array<int>").alias("order"))
    return F.aggregate(F.sequence(F.lit(0), (period - 1).cast("int")), start, step, lambda state: state["order"])


def schedule(units: DataFrame) -> DataFrame:
    """One period of the order: ``source``, ``turn`` (its blocks so far), ``slot``, ``units``, ``filled``, ``period``."""
    row = units.agg(F.sort_array(F.collect_list(F.struct("source", "units", "filled"))).alias("sources"),
                    F.first("period").alias("period"))
    slots = row.select("sources", "period", F.posexplode(_earliest_deadline_first(
        F.col("sources.units"), F.col("period"))).alias("slot", "i"))
    placed = slots.select(F.expr("sources[i].source").alias("source"), F.expr("sources[i].units").alias("units"),
                          F.expr("sources[i].filled").alias("filled"), "slot", "period")
    return placed.withColumn("turn", F.row_number().over(Window.partitionBy("source").orderBy("slot")) - 1)


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, *,
                block_chars: int = BLOCK_CHARS, period: int = PERIOD) -> DataFrame:
    """Order the documents so that every stretch of the corpus has the sources in their target shares.

    A source's documents, shuffled by a hash, form one stream that starts again at its end and is
    cut into blocks; a document belongs to the block in which it begins.  So a small source fills
    its blocks too, if need be with several epochs in one.  A block has about ``block_chars``
    characters, and fewer where a source is due less than a block in each ``period`` of blocks (one
    character at least).  The blocks of all sources are interleaved by release times and deadlines.
    Every document appears.  The mix ends when each source has been used up once.  The documents of
    a source without any text appear once.

    ``weights`` gives a positive target weight to each source, the null source included (key
    None); by default a source weighs its characters to the power 0.7.  Sources without a weight
    get that default in proportion too.

    Returns all columns of ``docs`` with ``mix_slot`` (a block's place in the order, from 0) and
    ``mix_epoch`` (from 0).  Input columns whose names begin with ``mix_`` are left out.
    """
    docs = docs.select(*(F.col(f"`{name}`") for name in docs.columns if not name.startswith("mix_")))
    # A source may hold most rows, so its stream is numbered in parts, whose number and size
    # both grow with the square root of the table.
    parts = max(1, math.isqrt(docs.count()))
    marked = docs.withColumns({
        "mix_source": F.struct(F.coalesce("source", F.lit("")).alias("name"), F.isnull("source").alias("missing")),
        "mix_size": F.coalesce(F.length("text"), F.lit(0)).cast("long"),
        "mix_hash": F.xxhash64("doc_id", F.length("text"))}).withColumn("mix_part", F.expr(f"pmod(mix_hash, {parts})"))

    sizes = marked.groupBy("mix_source", "mix_part").agg(F.sum("mix_size").alias("size"))
    before = Window.partitionBy("mix_source").orderBy("mix_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("mix_source", "mix_part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("mix_start"))
    totals = sizes.groupBy(F.col("mix_source").alias("source")).agg(F.sum("size").alias("total"))
    weight = F.pow(F.greatest("total", F.lit(1)), F.lit(FLATTEN))
    for name, value in (weights or {}).items():
        same = F.col("source.missing") if name is None else (F.col("source.name") == name) & ~F.col("source.missing")
        weight = F.when(same, F.lit(float(value))).otherwise(weight)
    order = schedule(target_units(totals.select("source", weight.alias("weight")), period))
    turns = order.groupBy("source").agg(F.array_sort(F.collect_list(F.struct("turn", "slot"))).alias("mix_turns"),
                                        F.first("units").alias("mix_units"), F.first("period").alias("mix_period"),
                                        F.expr(f"greatest(1, cast(round({block_chars} * first(filled)) AS bigint))").alias("mix_chars"))
    slot = lambda run: F.expr(
        f"({run}) div mix_units * mix_period + mix_turns[cast(({run}) % mix_units as int)].slot")
    plan = totals.withColumn("mix_empty", F.col("total") == 0).withColumn("mix_total", F.greatest("total", F.lit(1))).join(
        turns, "source").withColumn("mix_end", F.max(slot("(mix_total - 1) div mix_chars")).over(
            Window.partitionBy())).withColumnRenamed("source", "mix_source").drop("total")

    within = Window.partitionBy("mix_source", "mix_part").orderBy("mix_hash").rowsBetween(Window.unboundedPreceding, -1)
    numbered = marked.withColumn("mix_offset", F.coalesce(F.sum("mix_size").over(within), F.lit(0)))
    placed = numbered.join(starts, ["mix_source", "mix_part"]).join(F.broadcast(plan), "mix_source").withColumn(
        "mix_begin", F.least(F.col("mix_start") + F.col("mix_offset"), F.col("mix_total") - 1))
    # A short text may come very often, so its epochs are listed in runs of bounded length.
    last = F.expr("if(mix_empty, 0, greatest(0, ((mix_end div mix_period + 1) * mix_units * mix_chars - 1 - mix_begin) div mix_total))")
    runs = placed.withColumn("mix_last", last).withColumn("mix_run", F.explode(F.expr(f"sequence(0, mix_last, {EPOCHS})")))
    epochs = runs.withColumn("mix_epoch", F.explode(F.expr(f"sequence(mix_run, least(mix_run + {EPOCHS - 1}, mix_last))")))
    return epochs.withColumn("mix_block", F.expr("(mix_begin + mix_epoch * mix_total) div mix_chars")).withColumn(
        "mix_slot", slot("mix_block")).where("mix_slot <= mix_end").select(
        *(F.col(f"`{name}`") for name in docs.columns), F.col("mix_epoch").cast("int"), "mix_slot")
