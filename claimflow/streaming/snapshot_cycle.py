"""Running the daily pass for each capture as it arrives.

A key that a capture lacks has its entries closed, so a capture must be complete before it is
applied.  Whoever writes captures therefore marks each one after its last file
(:func:`mark_finished`), and the stream reads these marks, not the captures' files.  Each batch
opens the capture table anew and applies all captures that are marked, in their order, in one
replay.

The tracked tables lie in a :class:`~claimflow.plans.cycle.StateStore`, whose record also tells
which captures they hold.  So a batch that is repeated after a failure applies nothing twice.  If a
capture is marked after a later one was applied, the replay starts again from the last version
without the later one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimflow.plans.cycle import RUN_DELAY, Sources, StateStore, TrackedState, replay_products

MARK_SCHEMA = "snapshot_id long, captured_at timestamp_ntz"


def mark_finished(captures: DataFrame, marks: str) -> None:
    """Mark all captures in the rows ``captures`` (``snapshot_id``, ``captured_at``) as complete."""
    captures.groupBy("snapshot_id").agg(F.max("captured_at").alias("captured_at")).coalesce(1).write.mode("append").parquet(marks)


def starting_record(records: list[Row], arrived: set[int]) -> Row | None:
    """The version from which to apply captures: the latest one that holds all applied captures before them, and no later one."""
    applied = sorted(run["snapshot_id"] for run in records[0]["captures"]) if records else []
    usable = [record for record in records if (held := sorted(run["snapshot_id"] for run in record["captures"]))
              == applied[:len(held)] and (not held or held[-1] < min(arrived))]
    return max(usable, key=lambda record: (len(record["captures"]), record["version"]), default=None)


def apply_captures(spark: SparkSession, work_queue: DataFrame, arrived: dict[int, dt.datetime], store: StateStore,
                   initial: TrackedState, sources: Callable[[dt.datetime], Sources]) -> None:
    """Apply the captures ``arrived`` (id and run time) that the store lacks, and publish the next version."""
    records = store.records()
    applied = {run["snapshot_id"]: dt.datetime.fromisoformat(run["as_of"]) for run in records[0]["captures"]} if records else {}
    new = {i: at for i, at in arrived.items() if i not in applied}
    if not new:
        return
    start = starting_record(records, set(new))
    held = {run["snapshot_id"] for run in start["captures"]} if start else set()
    every = sorted((applied | new).items())
    runs = [(i, at) for i, at in every if i not in held]
    state, view = replay_products(spark, work_queue, runs, store.load(start) if start else initial, sources(runs[-1][1]))
    store.save(state, view, every)


def start_snapshot_cycle_stream(spark: SparkSession, marks: str, work_queue: Callable[[], DataFrame],
                                base: str, checkpoint: str, initial: TrackedState,
                                sources: Callable[[dt.datetime], Sources], run_delay: dt.timedelta = RUN_DELAY,
                                available_now: bool = True) -> StreamingQuery:
    """Start the daily pass over captures as they are marked in the folder ``marks``.

    ``work_queue`` opens the capture table and ``sources`` the other tables as of a run time.
    ``initial`` is the state before the first capture.  Each capture runs at its capture time plus
    ``run_delay``.
    """
    store = StateStore(spark, base)

    def process(batch: DataFrame, batch_id: int) -> None:
        # One row for each capture that was marked.
        arrived = {row["snapshot_id"]: row["captured_at"] + run_delay for row in batch.collect()}
        apply_captures(spark, work_queue(), arrived, store, initial, sources)

    writer = (spark.readStream.schema(MARK_SCHEMA).parquet(marks).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(process))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="5 minutes")
    return writer.start()
