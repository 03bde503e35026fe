"""Near-duplicate documents by MinHash signatures, exact checks and connected components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.components import connected_components
from claimflow.llm.storage import discard, saved
from claimflow.llm.words import hash_runs, hash_words, mix, slices

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
#: A pair at the threshold shares no band with a probability of (1 - 0.8**5)**30, under 1 in 100,000.
BANDS = 30
BAND_ROWS = 5
#: Documents that one task compares at once.
BLOCK = 1000
#: Documents of a large candidate group that are compared with each of its blocks.
PIVOTS = 16
#: Tasks that the documents of one large candidate group are spread over when facts about it are added.
SPREAD = 256

_SEEDS = np.random.Generator(np.random.PCG64(11)).integers(
    1, 1 << 32, (3, BANDS * BAND_ROWS), dtype=np.uint64).astype(np.uint32)
_FACTORS, _SHIFTS = _SEEDS[0] | np.uint32(1), _SEEDS[1]


def _shingles(words: np.ndarray, k: int) -> np.ndarray:
    """The sorted distinct shingles; a text with fewer than ``k`` words is one shingle."""
    if not len(words):
        return np.zeros(0, np.uint64)
    return np.unique(hash_runs(words, min(k, len(words))))


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of every universal hash function over a set of shingles."""
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), np.uint32(0xFFFFFFFF))
    for i in range(0, len(keys), 1024):
        hashed = keys[None, i:i + 1024] * _FACTORS[:, None] + _SHIFTS[:, None]
        np.minimum(least, hashed.min(axis=1), out=least)
    return least


def _band_keys(signature: np.ndarray) -> np.ndarray:
    """One key for each band of the signature, different from band to band."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in signature.reshape(BANDS, BAND_ROWS).T.astype(np.uint64):
        keys = mix(keys + column)
    return keys.view(np.int64)


def _sketches(k: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_low", pa.int64()),
                        ("set_high", pa.int64()), ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, bounds = hash_words(part.column("text"))
                rows = []
                for i in range(part.num_rows):
                    own = _shingles(words[bounds[i]:bounds[i + 1]], k)
                    rows.append((len(own), own.sum().view(np.int64), mix(own).sum().view(np.int64),
                                 _band_keys(_signature(own)) if len(own) else None))
                yield pa.record_batch([part.column("doc_id"), *(
                    pa.array(column, field.type) for column, field in zip(zip(*rows), list(schema)[1:]))],
                    schema=schema)
    return run


def _shingle_sets(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, bounds = hash_words(part.column("text"))
                sets = [_shingles(words[a:b], k) for a, b in zip(bounds, bounds[1:])]
                signatures = [_signature(own).astype(np.uint8).tobytes() for own in sets]
                yield pa.record_batch([part.column("doc_id"), part.column("cluster"), pa.array(signatures, pa.binary()),
                                       pa.array([own.tobytes() for own in sets], pa.binary())],
                                      ["doc_id", "cluster", "signature", "shingles"])
    return run


def least_agreement(percent: int) -> int:
    """How many values the signatures of sets at the threshold share, but for one such pair in millions."""
    share = percent / 100
    return math.floor(len(_FACTORS) * share - 6 * math.sqrt(len(_FACTORS) * share * (1 - share)))


def links(sets: list[np.ndarray], signatures: np.ndarray, percent: int, first: np.ndarray,
          rest: bool = True) -> list[tuple[int, int]]:
    """Links that connect the sets whose similarity is at least ``percent`` in a hundred.

    The result leaves out links between sets that other links connect already.  Each set in
    ``first`` is compared with all others; with ``rest``, so is then each set outside the
    largest component.  Two sets that are never compared are then both in that component.
    ``signatures`` has a row for each set; only sets whose rows agree enough are compared in full.
    """
    sizes = np.array([len(s) for s in sets])
    columns, agreement = np.ascontiguousarray(signatures.T), least_agreement(percent)
    component = np.arange(len(sets))
    compared = np.zeros(len(sets), dtype=bool)
    found = []

    def compare(i: int) -> None:
        compared[i] = True
        agreeing = (columns == columns[:, i, None]).sum(axis=0, dtype=np.uint8)
        near = np.flatnonzero((agreeing >= agreement) & (component != component[i]))
        if not len(near):
            return
        items = np.concatenate([sets[j] for j in near])
        at = np.minimum(np.searchsorted(sets[i], items), len(sets[i]) - 1)
        common = np.add.reduceat((sets[i][at] == items).astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
        for j in near[100 * common >= percent * (sizes[near] + sizes[i] - common)]:
            if component[i] != component[j]:
                found.append((i, int(j)))
                component[component == component[j]] = component[i]

    for i in first:
        compare(int(i))
    if rest:
        largest = np.bincount(component).argmax()
        for i in np.flatnonzero((component != largest) & ~compared):
            compare(int(i))
    return found


def _block_links(percent: int, rest: bool):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["probe", "doc_id", "shingles"], ascending=[False, True, True])
        block = block.drop_duplicates("doc_id")
        sets = [np.frombuffer(s, np.uint64) for s in block["shingles"]]
        ids = block["doc_id"].to_numpy()
        # A group that fits in one block comes without pivots; its first documents serve as such.
        first = np.flatnonzero(block["probe"].to_numpy()) if not rest or block["probe"].any() else np.arange(min(PIVOTS, len(ids)))
        signatures = np.frombuffer(b"".join(block["signature"]), np.uint8).reshape(len(ids), -1)
        found = links(sets, signatures, percent, first, rest)
        return pd.DataFrame([(ids[i], ids[j]) for i, j in found], columns=["a", "b"], dtype="int64")
    return run


def _with_facts(members: DataFrame, facts: DataFrame, how: str) -> DataFrame:
    """Add a row of ``facts`` about each large cluster to its members, without gathering them in one task."""
    spread = facts.withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return members.withColumn("spread", F.expr(f"cast(pmod(xxhash64(doc_id, 3), {SPREAD}) AS int)")).join(
        spread, ["cluster", "spread"], how).drop("spread")


def _linked(members: DataFrame, percent: int) -> DataFrame:
    """Edges that connect exactly the similar sets of each cluster.

    A cluster is cut into blocks of bounded size.  All its blocks hold the same few pivots,
    which ties most of a group of copies together.  What is still outside the cluster's largest
    component is then compared with every block; pairs inside that component need no comparison.
    """
    sizes = members.groupBy("cluster").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
    members = _with_facts(members, sizes, "left").withColumns({
        "blocks": F.coalesce(F.ceil(F.col("n") / BLOCK), F.lit(1)).cast("int"),
        "probe": F.expr(f"coalesce(pmod(xxhash64(doc_id), n) < {PIVOTS}, false)")})
    every_block = F.sequence(F.lit(0), F.col("blocks") - 1)
    own_block = F.expr("pmod(xxhash64(doc_id, 1), blocks)").cast("int")
    edges = saved(
        members.withColumn("block", F.explode(F.when(F.col("probe"), every_block).otherwise(F.array(own_block))))
        .groupBy("cluster", "block").applyInPandas(_block_links(percent, rest=True), "a long, b long"), "links")

    large = members.where("blocks > 1")
    if large.isEmpty():
        return edges
    labels = connected_components(edges)
    large = large.join(labels, large.doc_id == labels.node, "left").withColumn(
        "component", F.coalesce("component", "doc_id")).drop("node")
    largest = large.groupBy("cluster", "component").count().groupBy("cluster").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"), F.sum("count").alias("all"),
        F.max("count").alias("in_largest")).withColumn(
        "probes", F.ceil((F.col("all") - F.col("in_largest")) / BLOCK).cast("int"))
    large = _with_facts(large, largest.where("probes > 0"), "inner").withColumn("probe", F.expr("component <> largest"))
    every_probe = F.sequence(F.lit(0), F.col("probes") - 1)
    targets = large.withColumn("probe", F.lit(False)).withColumn("block", own_block).withColumn(
        "with", F.explode(every_probe))
    probes = large.where("probe").withColumn("block", F.explode(every_block)).withColumn(
        "with", F.expr("pmod(xxhash64(doc_id, 2), probes)").cast("int"))
    rest = targets.unionByName(probes).groupBy("cluster", "block", "with").applyInPandas(
        _block_links(percent, rest=False), "a long, b long")
    return edges.union(rest)


def near_duplicates(docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS,
                    percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group the documents whose sets of word shingles are similar, directly or through others.

    ``docs`` has ``doc_id``, unique, and ``text``; other columns are ignored.  Two documents are linked
    if their sets share at least ``percent`` in a hundred of their union.  A text with fewer
    words than a shingle is one shingle; a null or blank text is linked with nothing.
    Rows that repeat a ``doc_id`` fall in one group, and only one of their texts is compared.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the least ``doc_id`` of the group) and
    ``kept`` (true for that document). 

    Equal sets are merged first, so that thousands of copies cost one row.  The others meet if
    they share a band of their signatures.  In the groups this forms, pairs whose whole signatures
    agree enough are compared on their full sets.
    """
    sketches = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _sketches(shingle_words),
        "doc_id long, n_shingles long, set_low long, set_high long, bands array<long>"), "sketches")
    key = ["set_low", "set_high", "n_shingles"]
    filled = sketches.where("n_shingles > 0")
    classes = filled.groupBy(*key).agg(F.min("doc_id").alias("class_id"),
                                       F.min_by("bands", "doc_id").alias("bands"))
    classes = sized = saved(classes, "classes")

    banded = classes.where("class_id IS NOT NULL").select("class_id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("class_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    candidates = connected_components(banded.join(hubs, "band").select(
        F.col("class_id").alias("a"), F.col("hub").alias("b")))

    clusters = candidates.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    # The clusters grow with the corpus, so they are never broadcast.
    members = saved(docs.select(F.col("doc_id").cast("long"), "text").join(clusters.hint("merge"), "doc_id").mapInArrow(
        _shingle_sets(shingle_words), "doc_id long, cluster long, signature binary, shingles binary"), "shingles")
    groups = connected_components(_linked(members, percent))

    classes = classes.select(*key, "class_id").join(groups, F.col("class_id") == F.col("node"), "left").select(
        *key, F.coalesce("component", "class_id").alias("component_id"))
    named = filled.drop("bands").join(classes, key).select("doc_id", "n_shingles", "component_id")
    blank = sketches.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    found = saved(named.union(blank).withColumn("kept", F.expr("doc_id <=> component_id")), "near-duplicates")
    for table in (sketches, sized, members):
        discard(table)
    return found


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the least ``doc_id``, with all its columns.

    Only texts are compared: rows that share a ``doc_id``, or have none, stay if their texts differ.
    """
    keyed = saved(docs.withColumn("near_row", F.monotonically_increasing_id()), "keyed")
    groups = near_duplicates(keyed.select(F.col("near_row").alias("doc_id"), "text"), **options).select(
        F.col("doc_id").alias("near_row"), "component_id")
    first = F.min(F.struct(F.isnull("doc_id").alias("missing"), "doc_id", "near_row"))
    kept = groups.join(keyed.select("near_row", "doc_id").hint("merge"), "near_row").groupBy("component_id").agg(
        first.alias("first")).select("first.near_row")
    return keyed.join(kept.hint("merge"), "near_row", "left_semi").drop("near_row")
