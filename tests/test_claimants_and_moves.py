import os
import random

from pyspark.sql import functions as F

from claimflow.operators import claimants, relational
from claimflow.operators.assignment import ASSIGNMENT_COLUMNS, reassign_cases
from claimflow.plans import status
from claimflow.sources.tables import Tables
from claimflow.sources.versions import VersionedTable


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_similar_claimants_equal_those_of_all_pairs(spark):
    """Made-up register: short names, names that share words, accents, several names and ids for one claimant."""
    rng = random.Random(4)
    names = ["".join(rng.choice("abñ ") for _ in range(rng.randrange(1, 7))) for _ in range(60)]
    names += [f"Hospital  San {''.join(rng.choice('aeio') for _ in range(4))} S.A." for _ in range(40)] + [None, "", "  ", "José", "JOSE "]
    rows = [(rng.randrange(70), name) for name in names for _ in range(2)]
    own = {}
    for claimant, name in rows:
        name = " ".join(part for part in (name or "").lower().split(" ") if part)
        if name:
            own.setdefault(claimant, set()).add(name)
    register = spark.createDataFrame(rows, "claimant_id long, claimant_name string")
    for most in (0, 1, 2):
        expected = {(a, b, d) for a in own for b in own if a < b
                    for d in [min(_distance(x, y) for x in own[a] for y in own[b])] if d <= most}
        found = [tuple(r) for r in claimants.similar_claimants(register, most).collect()]
        assert len(found) == len(expected) and set(found) == expected


def test_similar_claimants_are_made_by_all_tasks(spark):
    """Made-up register: few bytes of names, many pairs of ids."""
    register = spark.range(300).selectExpr("id AS claimant_id", "concat('Clinic ', id % 2) AS claimant_name")
    found = claimants.similar_claimants(register)
    assert found.where("distance = 0").count() == 2 * 150 * 149 // 2 and found.count() == 300 * 299 // 2
    sizes = found.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert max(sizes) < sum(sizes) / 4


def test_key_sets_keep_repeats(spark):
    schema = "claim_no long, claim_year int, account_no int"
    a = spark.createDataFrame([(1, 2024, 1), (1, 2024, 1), (2, 2024, 1), (None, 2024, 1)], schema)
    b = spark.createDataFrame([(1, 2024, 1), (1, 2024, 1), (None, 2024, 1)], schema)
    assert [tuple(r) for r in relational.key_intersection(a, b).collect()] == [(1, 2024, 1)] * 2
    assert sorted(map(repr, map(tuple, relational.key_difference(a, b).collect()))) == ["(2, 2024, 1)", "(None, 2024, 1)"]
    both = relational.union_entries(a, b.withColumn("extra", F.lit(1)))
    assert both.count() == 7 and both.where("extra IS NULL").count() == 4


def test_only_chosen_accounts_move_and_copies_move_one_for_one(spark):
    at = "2024-06-01 10:00"
    row = lambda account, user: ("MAOS", 5, 2024, account, user, at, 1)
    table = spark.createDataFrame([row(1, 1), row(1, 1), row(2, 1), row(3, 1), row(4, 9)], "program string, claim_no long, "
                                  "claim_year int, account_no int, user_id long, recorded_at string, state int").withColumn(
        "recorded_at", F.col("recorded_at").cast("timestamp_ntz"))
    cases = table.select("program", "claim_no", "claim_year", "account_no", F.lit(1).alias("state"), "recorded_at").distinct()
    moved = lambda **options: sorted((r.account_no, r.user_id) for r in reassign_cases(
        table, cases, "MAOS", 1, 2, **options).select(*ASSIGNMENT_COLUMNS).collect())
    assert moved(n=1) == [(1, 1), (1, 2), (2, 1), (3, 1), (4, 9)]
    assert moved(n=5, keys=[(5, 2024, 3), (5, 2024, 4)]) == [(1, 1), (1, 1), (2, 1), (3, 2), (4, 9)]


def test_a_status_refresh_is_written_and_then_has_nothing_to_add(spark, odd, scratch):
    appended = status.status_refresh_soat(spark, odd, out=os.path.join(scratch, "out")).count()
    written = VersionedTable(spark, os.path.join(scratch, "out"))
    assert appended and written.read().count() == Tables(spark, odd).status_history.count() + appended
    after = os.path.join(scratch, "after")
    os.makedirs(after)
    for name in os.listdir(odd):
        os.symlink(written.path_of(1) if name == "status_history.parquet" else os.path.join(odd, name), os.path.join(after, name))
    assert status.status_refresh_soat(spark, after).count() == 0
