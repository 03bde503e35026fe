"""Dealing documents to shards of almost equal size by Karmarkar-Karp differencing."""

from __future__ import annotations

import heapq
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.storage import saved, written_place

SHARDS = 16
#: Groups with less than this share of a shard are dealt in bundles of about that size.  So one
#: task differences about twice as many sizes for each shard at most, however many groups there are.
BUNDLES = 1024


def difference(sizes: Iterable[int], shards: int) -> list[int]:
    """The shard of each size, so that the shards' sums are almost equal.

    Every size begins as a partition of its own, with all other shards empty.  The two partitions
    with the largest spread between their fullest and emptiest shard are combined, the fullest
    shard of one with the emptiest of the other, until one partition is left.
    """
    partitions = [(-size, i, [(size, i)] + [(0, None)] * (shards - 1)) for i, size in enumerate(sizes)]
    shard_of, made = [0] * len(partitions), len(partitions)
    heapq.heapify(partitions)
    while len(partitions) > 1:
        first, second = heapq.heappop(partitions)[2], heapq.heappop(partitions)[2]
        both = sorted(((a + b, x if y is None else y if x is None else (x, y))
                       for (a, x), (b, y) in zip(first, reversed(second))), key=lambda part: -part[0])
        heapq.heappush(partitions, (both[-1][0] - both[0][0], made, both))
        made += 1
    for shard, (_, held) in enumerate(partitions[0][2] if partitions else []):
        left = [held]
        while left:
            held = left.pop()
            if isinstance(held, tuple):
                left.extend(held)
            elif held is not None:
                shard_of[held] = shard
    return shard_of


def _deal(shards: int):
    def run(parcels: pd.DataFrame) -> pd.DataFrame:
        parcels = parcels.sort_values(["size", "alone", "parcel"])
        return parcels.assign(shard=difference(parcels["size"].tolist(), shards))[["alone", "parcel", "shard"]]
    return run


def _assigned(rows: DataFrame, shards: int) -> DataFrame:
    """Add each row's ``shard``, by its ``group`` and ``size``."""
    groups = saved(rows.groupBy("group").agg(F.sum("size").alias("size")), "groups")
    least = max(1, (groups.agg(F.sum("size")).first()[0] or 0) // (BUNDLES * shards))
    bundle = F.pmod("group", F.lit(BUNDLES * shards))
    alone = F.col("size") >= least
    parcels = groups.groupBy(alone.alias("alone"), F.when(alone, F.col("group")).otherwise(bundle).alias("parcel")).agg(
        F.sum("size").alias("size"))
    dealt = saved(parcels.groupBy().applyInPandas(_deal(shards), "alone boolean, parcel long, shard int"), "dealt")
    # Both tables have a number of rows that BUNDLES and the shards bound.
    large = dealt.where("alone").select(F.col("parcel").alias("group"), F.col("shard").alias("own_shard"))
    small = dealt.where("NOT alone").select(F.col("parcel").alias("bundle"), F.col("shard").alias("bundle_shard"))
    return rows.withColumn("bundle", bundle).join(F.broadcast(large), "group", "left").join(
        F.broadcast(small), "bundle", "left").withColumn("shard", F.coalesce("own_shard", "bundle_shard")).drop(
        "group", "bundle", "own_shard", "bundle_shard")


def _numbered(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0, in the order in which they were written.

    The rows are counted for each file, and sums of the counts tell where a file's rows begin, so
    no task needs to see a whole shard.
    """
    rows = rows.withColumn("place", written_place()).withColumn("file", F.shiftright("place", 40))
    before = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    begins = rows.groupBy("shard", "file").count().select(
        "shard", "file", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begin"))
    within = F.row_number().over(Window.partitionBy("shard", "file").orderBy("place")) - 1
    return rows.withColumn("within", within).join(begins, ["shard", "file"]).withColumn("slot", F.col("begin") + F.col("within"))


def shard_documents(docs: DataFrame, *, shards: int = SHARDS, keep: list[Column | str] | None = None) -> DataFrame:
    """Deal documents to shards of almost the same number of bytes; equal texts share a shard.

    ``docs`` has ``text``.  A document's size is its text's UTF-8 bytes and one more; a null text
    counts as empty.  A shard holds more than its share only if the copies of a single text do.

    Returns the columns ``keep`` (all by default) and ``size``, ``shard`` and ``slot``, the
    document's place in its shard, counted from 0; these replace columns with their names.  Repeated
    rows are dealt each.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct(*(keep or docs.columns)).alias("row"), F.xxhash64(text).alias("group"),
                       (F.octet_length(text) + 1).cast("long").alias("size"))
    added = ["size", "shard", "slot"]
    kept = [f"row.`{name}`" for name in rows.select("row.*").columns if name.lower() not in added]
    return _numbered(saved(_assigned(rows, shards), "dealt-rows")).select(*kept, *added)
