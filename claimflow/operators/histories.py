"""Reports on the queue and status histories: dwell times, reserve moves and status changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.dates import EPOCH_TS, today_of, wall_clock
from claimflow.functions.keys import KEY_COLUMNS
from claimflow.operators.captures import valid_rows
from claimflow.operators.history import CLOSED, PK, RETIRED, latest_queue_rows
from claimflow.operators.relational import latest_per_key
from claimflow.operators.rules import ci

# Rule of the entries that move an account to judicial reserve.
RESERVE_RULE = "H5"
STATUS_FIELDS = ("status_id", "notice_at", "filed_at", "last_document_at", "objection",
                 "analysis_id", "paid_at", "payment_state")
# Width in days of the age groups of unpaid accounts.
AGE_STEP = 30


def _previous(value: Column) -> Column:
    """``value`` of the account's row with the next lower sequence number."""
    return F.lag(value).over(Window.partitionBy("product", *KEY_COLUMNS).orderBy("seq"))


def queue_dwell_times(queue_history: DataFrame) -> DataFrame:
    """How long closed entries stayed open, in hours, per product and queue.

    Percentiles come from mergeable sketches, so a queue that holds most rows is summed up in
    the tasks that read it.
    """
    closed = queue_history.filter(F.col("state") == 0).withColumn(
        "hours", F.timestamp_diff("MICROSECOND", "entered_at", "recorded_at") / 3.6e9)
    rows = closed.groupBy("product", "queue_id").agg(
        F.count(F.lit(1)).alias("closed_entries"),
        F.percentile_approx("hours", [0.5, 0.9, 0.99], 10_000).alias("p"),
        F.max("hours").alias("max_hours"))
    return rows.select("product", "queue_id", "closed_entries", F.col("p")[0].alias("p50_hours"),
                       F.col("p")[1].alias("p90_hours"), F.col("p")[2].alias("p99_hours"), "max_hours")


def reserve_moves_report(queue_history: DataFrame) -> DataFrame:
    """Accounts moved to judicial reserve per day and queue they came from (NULL: no earlier row)."""
    moves = queue_history.select(
        "product", *KEY_COLUMNS, "rule_id", F.to_date("entered_at").alias("day"),
        _previous(F.col("queue_id")).alias("source_queue_id")).filter(F.col("rule_id") == RESERVE_RULE)
    return moves.groupBy("product", "day", "source_queue_id").agg(
        F.countDistinct(*KEY_COLUMNS).alias("accounts"))


def status_change_log(status_history: DataFrame) -> DataFrame:
    """Per account and day, the status fields that differ from the account's row before."""
    before = _previous(F.struct(*STATUS_FIELDS))
    changed = F.filter(F.array(*(
        F.when(~F.col(name).eqNullSafe(F.col("before")[name]), F.lit(name)) for name in STATUS_FIELDS)),
        lambda name: name.isNotNull())
    rows = (status_history.withColumn("before", before).filter(F.col("before").isNotNull())
            .select("product", *KEY_COLUMNS, F.to_date("recorded_at").alias("day"), changed.alias("fields"))
            .filter(F.size("fields") > 0))
    seen = rows.groupBy("product", *KEY_COLUMNS, "day").agg(
        F.array_distinct(F.flatten(F.collect_list("fields"))).alias("seen"), F.count(F.lit(1)).alias("changes"))
    in_order = F.filter(F.array(*map(F.lit, STATUS_FIELDS)), lambda name: F.array_contains(F.col("seen"), name))
    return seen.select("product", *KEY_COLUMNS, "day", in_order.alias("changed_fields"), "changes")


def unpaid_ageing(registry: DataFrame, queue_history: DataFrame, status_history: DataFrame,
                  as_of: dt.datetime) -> DataFrame:
    """Unpaid accounts per product, current queue and age of their last document in steps of 30 days.

    Retired accounts don't count.  The queue is NULL for accounts in none, the age for accounts
    without a last document.
    """
    tracked = registry.filter(F.col("state") != RETIRED).select(*PK).distinct()
    unpaid = latest_per_key(status_history, PK).filter(
        F.col("paid_at").isNull() | (F.to_date("paid_at") == F.to_date(wall_clock(EPOCH_TS))))
    queues = latest_queue_rows(queue_history).filter(F.col("state") != CLOSED)
    age = F.datediff(F.to_date(wall_clock(today_of(as_of))), F.to_date("last_document_at"))
    return (tracked.join(unpaid.select(*PK, "last_document_at").distinct(), PK)
            .join(queues.select(*PK, "queue_id").distinct(), PK, "left")
            .groupBy("product", "queue_id", (F.floor(age / AGE_STEP) * AGE_STEP).cast("int").alias("age_from"))
            .agg(F.count(F.lit(1)).alias("accounts"), F.min("last_document_at").alias("oldest_document_at")))


def capture_stays(work_queue: DataFrame) -> DataFrame:
    """Each account's unbroken stays in a queue over successive captures.

    An account's rows are reduced to one per queue and capture before they are put in order, so
    no account brings more rows to a task than there are captures.
    """
    # One row per capture, so a single task can number them.
    captures = work_queue.select("snapshot_id").distinct().select(
        "snapshot_id", F.row_number().over(Window.orderBy("snapshot_id")).alias("place"),
        F.max("snapshot_id").over(Window.partitionBy()).alias("final"))
    stay = ["product", *KEY_COLUMNS, "queue_name"]
    seen = (valid_rows(work_queue.select("snapshot_id", "product", "key_text", ci("queue_name").alias("queue_name")))
            .select(*stay, "snapshot_id").distinct().join(captures, "snapshot_id"))
    run = F.col("place") - F.row_number().over(Window.partitionBy(*stay).orderBy("place"))
    return (seen.withColumn("run", run).groupBy(*stay, "run")
            .agg(F.min("snapshot_id").alias("first_snapshot"), F.max("snapshot_id").alias("last_snapshot"),
                 F.count(F.lit(1)).alias("captures"), F.max(F.col("snapshot_id") == F.col("final")).alias("ongoing"))
            .drop("run"))
