from pyspark.sql import functions as F

from claimflow.operators.relational import left_join_present_keys, latest_per_key, next_sequence, numbered


def test_left_join_present_keys_equals_a_plain_left_join(spark):
    left = spark.createDataFrame(
        [(1, "a", 10), (2, None, 20), (3, "b", None), (4, None, None), (5, "a", 10), (6, "z", 1)],
        "id int, inv string, cl int")
    right = spark.createDataFrame([("a", 10, "first"), ("b", 30, "x"), (None, None, "never")],
                                  "inv string, cl int, v string")
    got = sorted(tuple(r) for r in left_join_present_keys(left, right, ["inv", "cl"])
                 .select("id", "inv", "cl", "v").collect())
    plain = sorted(tuple(r) for r in left.join(right, ["inv", "cl"], "left")
                   .select("id", "inv", "cl", "v").collect())
    assert got == plain
    assert got == [(1, "a", 10, "first"), (2, None, 20, None), (3, "b", None, None),
                   (4, None, None, None), (5, "a", 10, "first"), (6, "z", 1, None)]


def test_latest_per_key_keeps_ties_and_next_sequence_numbers_after_them(spark):
    hist = spark.createDataFrame([(1, 1), (1, 3), (1, 3), (2, 5)], "k int, seq long")
    assert sorted(tuple(r) for r in latest_per_key(hist, ["k"]).collect()) == [(1, 3), (1, 3), (2, 5)]
    new = spark.createDataFrame([(1, "b"), (1, "a"), (3, "c")], "k int, tag string")
    got = sorted(tuple(r) for r in next_sequence(hist, new, ["k"], ["tag"]).select("k", "tag", "seq")
                 .collect())
    assert got == [(1, "a", 4), (1, "b", 5), (3, "c", 1)]


def test_numbers_are_the_same_when_a_large_key_is_cut_into_days(spark):
    """One made-up key has most rows; some have no time, and days have from none to many rows."""
    rows = spark.range(3000).select(
        F.when(F.col("id") % 10 == 0, F.col("id") % 7).otherwise(99).alias("k"), "id",
        F.when(F.col("id") % 50 != 0, F.expr("timestamp_ntz'2024-01-01 05:00' + make_dt_interval(0, int(id * id % 2000))")).alias("at"))
    plain = numbered(rows, ["k"], ["at", "id"], "n")
    cut = numbered(rows, ["k"], ["at", "id"], "n", stretch=F.to_date("at"))
    assert sorted((r.id, r.n) for r in cut.collect()) == sorted((r.id, r.n) for r in plain.collect())
