"""Claimants registered under several ids with almost the same name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Claimants with the same names are held in so many lists.
PARTS = 64


def _shuffle_partitions(rows: DataFrame) -> int:
    """For rows that each give many more: a shuffle told this number isn't cut down to the few tasks their bytes need."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def registered_names(claimants: DataFrame) -> DataFrame:
    """Each claimant's distinct names (``claimant_id``, ``name``), in lower case and with single spaces.

    Missing and blank names are left out.
    """
    name = F.trim(F.regexp_replace(F.lower("claimant_name"), " +", " "))
    return claimants.select("claimant_id", name.alias("name")).where("name <> ''").distinct()


def similar_names(names: DataFrame, max_distance: int) -> DataFrame:
    """Pairs of names (``name_a``, ``name_b``, ``distance``) at most ``max_distance`` edits apart.

    ``names`` has each name once.  Each is also paired with itself, at distance 0; two different
    ones are paired in either order.  Two names at most ``max_distance`` edits apart become equal if
    at most that many characters are left out of each.  So every name is joined on what is left of
    it after each choice of characters, and only names that meet are compared.  Words that many
    names share ("hospital", "centro médico") bring none of them together.  A name of n characters
    has about n ** max_distance such rests, so these are kept as numbers, in as many parts as a
    shuffle has, however few bytes the names take.
    """
    tasks = _shuffle_partitions(names)
    names = names.select("name", F.xxhash64("name").alias("id"))
    left = rests = names.repartition(tasks).selectExpr("id", "name AS rest", "1 AS place")
    for _ in range(max_distance):
        left = left.where("place <= char_length(rest)").selectExpr(
            "id", "rest", "explode(sequence(place, char_length(rest))) AS place").selectExpr(
            "id", "concat(left(rest, place - 1), substr(rest, place + 1)) AS rest", "place")
        rests = rests.union(left)
    keys = rests.select("id", F.xxhash64("rest").alias("key")).repartition(tasks, "key").distinct()
    met = keys.withColumnRenamed("id", "id_a").join(keys.withColumnRenamed("id", "id_b"), "key").where(
        "id_a < id_b").select("id_a", "id_b").distinct()
    # An id stands for all names that hash to it.
    pairs = met.union(names.select("id", "id").distinct())
    a, b = (names.toDF(f"name_{side}", f"id_{side}") for side in "ab")
    return pairs.join(a, "id_a").join(b, "id_b").select(
        "name_a", "name_b", F.levenshtein("name_a", "name_b", max_distance).alias("distance")).where("distance >= 0")


def similar_claimants(claimants: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs of claimants whose closest names are at most ``max_distance`` edits apart, each pair once.

    Returns ``claimant_a``, ``claimant_b`` (the greater id) and ``distance``.  Claimants with the
    same names are compared as one, so a pair of ids is made only once and none is held in memory.
    """
    own = registered_names(claimants).where("claimant_id IS NOT NULL").groupBy("claimant_id").agg(
        F.sort_array(F.collect_set("name")).alias("names"))
    members = own.groupBy("names", F.expr(f"pmod(xxhash64(claimant_id), {PARTS})").alias("part")).agg(
        F.collect_list("claimant_id").alias("ids"))
    named = members.select("names").distinct().select("names", F.explode("names").alias("name"))
    a, b = (named.toDF(f"names_{side}", f"name_{side}") for side in "ab")
    pairs = similar_names(named.select("name").distinct(), max_distance).join(a, "name_a").join(b, "name_b").groupBy(
        F.least("names_a", "names_b").alias("names_a"), F.greatest("names_a", "names_b").alias("names_b")).agg(
        F.min("distance").alias("distance"))
    a, b = (members.select(F.col("names").alias(f"names_{side}"), F.col("ids").alias(f"ids_{side}")) for side in "ab")
    met = pairs.join(a, "names_a").join(b, "names_b").select("ids_a", "ids_b", "distance", F.expr("names_a = names_b").alias("same"))
    return (met.repartition(_shuffle_partitions(met)).select(F.explode("ids_a").alias("id_a"), "ids_b", "distance", "same")
            .select("id_a", F.explode("ids_b").alias("id_b"), "distance", "same").where("NOT same OR id_a < id_b")
            .select(F.least("id_a", "id_b").alias("claimant_a"), F.greatest("id_a", "id_b").alias("claimant_b"), "distance"))
