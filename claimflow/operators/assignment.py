"""Handing audit cases to auditors and moving them between auditors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.dates import wall_clock
from claimflow.functions.keys import KEY_COLUMNS
from claimflow.operators.relational import key_intersection
from claimflow.operators.reports import PENDING, program_cases, unassigned_cases

ASSIGNMENT_COLUMNS = ["program", *KEY_COLUMNS, "user_id", "recorded_at", "state"]
ACTIVE = 1


def assign_cases(cases: DataFrame, assignments: DataFrame, program: str, user_id: int,
                 n: int, as_of: dt.datetime, by_claimant: bool) -> DataFrame:
    """New assignment rows giving ``user_id`` up to ``n`` pending unassigned cases.

    Cases are taken by claimant id (NULL last) then key when ``by_claimant``,
    else by key, so the choice is reproducible.  Applying the rows and rerunning
    never assigns a case twice, since assigned cases stop being eligible.
    """
    order = [F.col(c).asc() for c in KEY_COLUMNS]
    if by_claimant:
        order = [F.col("claimant_id").asc_nulls_last(), *order]
    chosen = unassigned_cases(cases, assignments, program).orderBy(*order).limit(n)
    return chosen.select(F.lit(program).alias("program"), *KEY_COLUMNS,
                         F.lit(user_id).cast("bigint").alias("user_id"),
                         wall_clock(as_of).alias("recorded_at"), F.lit(ACTIVE).alias("state"))


def reassign_cases(assignments: DataFrame, cases: DataFrame, program: str, from_user: int,
                   to_user: int, n: int, before: dt.datetime | None = None,
                   keys: list[tuple[int, int, int]] | None = None) -> DataFrame:
    """Next assignment table of ``program`` with up to ``n`` pending cases moved.

    Movable rows belong to ``from_user`` and cover a pending case (recorded on or
    before ``before``, and of one of the accounts ``keys``, when given).  The first ``n`` by key
    then record time move to ``to_user``.  Only the moved rows are joined, so the table is not
    shuffled.  Identical copies are moved one for one, so the row count is kept exactly.
    """
    table = assignments.filter(F.col("program") == program).select(*ASSIGNMENT_COLUMNS)
    pending = program_cases(cases, program).filter(F.col("state") == PENDING).select(*KEY_COLUMNS)
    movable = table.filter(F.col("user_id") == from_user)
    if before is not None:
        movable = movable.filter(F.col("recorded_at") <= wall_clock(before))
    if keys is not None:
        chosen = table.sparkSession.createDataFrame(keys, "claim_no long, claim_year int, account_no int")
        movable = key_intersection(movable, chosen)
    taken = key_intersection(movable, pending).orderBy(*KEY_COLUMNS, "recorded_at", "state").limit(n)
    # At most n rows.
    moves = F.broadcast(taken.groupBy(*ASSIGNMENT_COLUMNS).agg(F.count("*").alias("_moves")))
    copy = F.row_number().over(Window.partitionBy(*ASSIGNMENT_COLUMNS).orderBy(F.lit(0)))
    moved = table.join(moves, ASSIGNMENT_COLUMNS).withColumn("user_id", F.when(
        copy <= F.col("_moves"), F.lit(to_user).cast("bigint")).otherwise(F.col("user_id")))
    return table.join(moves, ASSIGNMENT_COLUMNS, "left_anti").unionByName(moved.select(*ASSIGNMENT_COLUMNS))
