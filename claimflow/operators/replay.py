"""Several captures applied in one job, as if the daily pass had run over each in turn.

What a pass does to an account depends on that account's own rows and on which rules occur in the
capture at all.  So nothing has to wait for the whole previous pass: Spark reduces the
captures to one small record for each account and capture, and each account is then taken through
all of its captures in order.

However many rows an account has, its record of a capture is as small: the entries that a capture
opens are found, numbered and closed as ordinary rows of joins and aggregates.  Only how many there
are, and the last one, matter for what comes after them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimflow.functions.dates import in_entry_window, parse_day_first, run_midnight, today_of
from claimflow.functions.keys import KEY_COLUMNS, is_nf
from claimflow.operators import history as h
from claimflow.operators.relational import latest_per_key, numbered, union_entries, update_where
from claimflow.operators.rules import Product, classify
from claimflow.operators.status import STATUS_HISTORY_COLUMNS, STATUS_VALUE_COLUMNS

RUN = [*KEY_COLUMNS, "snapshot_id"]
_STATUS = ("status_id int, notice_at timestamp_ntz, filed_at timestamp_ntz, last_document_at timestamp_ntz, "
           "objection string, analysis_id long, paid_at timestamp_ntz, payment_state int")
_OUTCOME = f"""claim_no long, claim_year int, account_no int, registry_state int, registered_at timestamp_ntz,
    begins array<struct<snapshot_id long, begin long>>,
    closed array<struct<seq long, recorded_at timestamp_ntz>>,
    added array<struct<seq long, entered_at timestamp_ntz, queue_id int, recorded_at timestamp_ntz, state int, rule_id string>>,
    appended array<struct<seq long, {_STATUS}, recorded_at timestamp_ntz>>,
    moved array<struct<seq long, last_document_at timestamp_ntz, recorded_at timestamp_ntz>>"""


def _next_registry_state(state: int, queue_id: int) -> int:
    if queue_id in (1, 20):
        return h.MANAGED if queue_id == 1 else h.LEGAL
    return h.TRACKED if state in (h.MANAGED, h.LEGAL) else state


def _reserve_target(latest: dict, event: dict, by_person_type: bool) -> tuple[int, int] | None:
    """Queue and state of the judicial reserve that an open account moves to, if it moves."""
    if not by_person_type:
        return (h.RESERVE_QUEUE, h.RESERVE_STATE) if latest["queue_id"] in h.SOAT_RESERVE_SOURCES else None
    target = (h.PN_RESERVE_QUEUE, h.PN_RESERVE_STATE) if event["is_pn"] else (h.RESERVE_QUEUE, h.RESERVE_STATE)
    return target if target != (latest["queue_id"], latest["state"]) else None


def _changed(row: dict, old: dict | None) -> bool:
    """Whether a derived status row differs from the stored one; only a later last-document date does."""
    if old is None or any(row[c] != old[c] for c in STATUS_VALUE_COLUMNS if c != "last_document_at"):
        return True
    new_date, old_date = row["last_document_at"], old["last_document_at"]
    return new_date is not None and old_date is not None and new_date > old_date


def replay_account(account: dict, runs: list[tuple[int, dt.datetime]], closing: dict[int, set[str]],
                   by_person_type: bool) -> dict:
    """Take one account through the captures ``runs``; ``closing`` has the rules that can close in each.

    ``by_person_type`` tells the APE policies for reserve and orphans from the SOAT ones.
    """
    out = {c: account[c] for c in KEY_COLUMNS} | {k: [] for k in ("begins", "closed", "added", "appended", "moved")}
    registry, registered_at, latest = account["registry_state"], None, account["latest"]
    idle = account["idle"] or False  # an open "no queue" row is somewhere in the history
    statuses = {row["analysis_id"]: row for row in account["stored"] or []}
    events = {event["snapshot_id"]: event for event in account["events"] or []}
    nothing = {"seen": False, "scoped": False, "is_pn": False, "newest": None, "kept": None, "opened": None, "last": None}

    def add(queue_id: int, state: int, rule_id: str, as_of: dt.datetime) -> dict:
        row = {"seq": latest["seq"] + 1 if latest else 1, "entered_at": today_of(as_of), "queue_id": queue_id,
               "recorded_at": as_of, "state": state, "rule_id": rule_id}
        out["added"].append(row)
        return row

    for snapshot_id, as_of in runs:
        event = events.get(snapshot_id, nothing)
        if event["seen"] and registry is None:
            registry, registered_at = h.TRACKED, as_of
        if latest and latest["state"] != h.CLOSED and latest["rule_id"] in closing[snapshot_id] and (
                latest["rule_id"] not in (event["kept"] or [])):
            latest = latest | {"state": h.CLOSED}
            out["closed"].append({"seq": latest["seq"], "recorded_at": as_of})
        if event["opened"]:
            begin = latest["seq"] if latest else 0
            out["begins"].append({"snapshot_id": snapshot_id, "begin": begin})
            latest = event["last"] | {"seq": begin + event["opened"]}
        if latest and latest["state"] == h.CLOSED:
            latest, idle = add(h.NO_QUEUE, h.PARKED, "H4", as_of), True
        if registry is not None and latest and event["scoped"] and account["pays_by_reserve"]:
            target = _reserve_target(latest, event, by_person_type)
            if target:
                latest = add(*target, "H5", as_of)
        if registry is not None and not event["seen"] and not (idle if by_person_type else latest):
            latest, idle = add(h.NO_QUEUE, h.ORPHAN, "H6", as_of), True
        if registry is None:
            continue

        if latest:
            registry = _next_registry_state(registry, latest["queue_id"])
        managed = registry in (h.MANAGED, h.LEGAL)
        if not managed if account["nf"] else not statuses if managed else registry != h.RETIRED:
            last_seq = max((row["seq"] for row in statuses.values()), default=0)
            for row in sorted(account["feed"] or [], key=lambda row: row["analysis_id"]):
                if _changed(row, statuses.get(row["analysis_id"])):
                    last_seq += 1
                    statuses[row["analysis_id"]] = row | {"seq": last_seq, "recorded_at": as_of}
                    out["appended"].append(statuses[row["analysis_id"]])
        if statuses:
            status = max(statuses.values(), key=lambda row: row["seq"])
            date = status["last_document_at"]
            if date and event["newest"] and event["newest"] > date.date():
                # The same object is in ``appended`` if this replay appended the row.
                status |= {"last_document_at": dt.datetime.combine(event["newest"], dt.time()), "recorded_at": as_of, "advanced": True}
            if latest and latest["queue_id"] == h.NO_QUEUE and status["status_id"] in h.SETTLED_STATUS_IDS:
                registry = h.RETIRED
    out["moved"] = [row for row in (account["stored"] or []) if row.get("advanced")]
    return out | {"registry_state": registry, "registered_at": registered_at}


def _replay(schema: pa.Schema, replay: Callable[[dict], dict], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist([replay(account) for account in batch.to_pylist()], schema)


def _openings(rows: DataFrame, queue_history: DataFrame, letters: DataFrame | None, rules: Product,
              kept: DataFrame, closing: DataFrame) -> DataFrame:
    """The entries that each capture opens, numbered within account and capture, and closed if not ``kept``."""
    entries = classify(rows, rules, F.col("as_of"), "open", by=("snapshot_id",))
    if letters is not None:
        entries = entries.unionByName(letters)
    known = queue_history.select(*KEY_COLUMNS, "rule_id", "entered_at")
    first = entries.groupBy(*KEY_COLUMNS, "entered_at", "queue_id", "state", "rule_id").agg(
        F.min("snapshot_id").alias("snapshot_id")).join(known, [*KEY_COLUMNS, "rule_id", "entered_at"], "left_anti")
    closes = F.col("_closes").isNotNull() & F.col("_kept").isNull()
    opened = (first.join(F.broadcast(closing.withColumn("_closes", F.lit(True))), ["snapshot_id", "rule_id"], "left")
              .join(kept.withColumn("_kept", F.lit(True)), [*RUN, "rule_id"], "left")
              .withColumn("state", F.when(closes, F.lit(h.CLOSED)).otherwise(F.col("state"))).drop("_closes", "_kept"))
    return numbered(opened, RUN, ["entered_at", "rule_id"], "nth", stretch=F.to_date("entered_at"))


def _one_row_each(keys: list[str], *parts: DataFrame) -> DataFrame:
    """Join tables that have one row for each key at most, in one shuffle; what a key lacks is NULL."""
    every = union_entries(*parts)
    return every.groupBy(*keys).agg(*(F.first(c, ignorenulls=True).alias(c) for c in every.columns if c not in keys))


def replay_captures(rows: DataFrame, runs: list[tuple[int, dt.datetime]], registry: DataFrame,
                    queue_history: DataFrame, status_history: DataFrame, accounts: DataFrame, feed: DataFrame,
                    letters: DataFrame | None, rules: Product, actor_id: int, by_person_type: bool,
                    cut: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The tracked tables of one product after a pass over each capture, in the order of ``runs``.

    ``runs`` has the captures' ids with the time each pass runs.  ``rows`` are the captures' rows of
    the product, with parsed keys and ``as_of``, that time.  ``feed`` is the derived status of all
    accounts with resolved status ids.  ``letters`` are the entries of rule S22 (None leaves the
    rule out); a letter counts from the first pass on that runs after it.  ``cut`` materializes a
    table that several later steps read.  Returns registry, queue history and status history.
    """
    product = rules.name
    times = [F.struct(F.lit(i).cast("long").alias("snapshot_id"), run_midnight(at, 1).alias("until")) for i, at in runs]
    kept = classify(rows, rules, F.col("as_of"), "keep", tuple(r for r in rules.rules if r.closes), by=("snapshot_id",)).select(*RUN, "rule_id")
    if letters is not None:
        letters = letters.withColumn("run", F.explode(F.array(*times))).where("entered_at <= run.until").withColumn(
            "snapshot_id", F.col("run.snapshot_id")).drop("run")
        kept = kept.unionByName(letters.select(*RUN, "rule_id"))
    kept = cut(kept.distinct())
    # A row for each capture and rule at most.
    closing = {i: {r.rule_id for r in rules.rules if r.closes and r.on_empty == "close"} for i, _ in runs}
    for row in kept.select("snapshot_id", "rule_id").distinct().collect():
        closing[row["snapshot_id"]].add(row["rule_id"])
    closing_rows = rows.sparkSession.createDataFrame(
        [(i, rule) for i, ids in closing.items() for rule in ids], "snapshot_id long, rule_id string")
    opened = cut(_openings(rows, queue_history, letters, rules, kept, closing_rows))

    scoped = in_entry_window("entered_at", F.col("as_of"))
    seen = rows.where("valid").groupBy(*RUN).agg(
        F.lit(True).alias("seen"), F.max(scoped).alias("scoped"),
        F.max(scoped & F.coalesce(F.col("entity_type") == "PN", F.lit(False))).alias("is_pn"),
        F.max(parse_day_first("last_document_text")).alias("newest"))
    last = F.max_by(F.struct("queue_id", "state", "rule_id"), F.struct("entered_at", "rule_id"))
    events = _one_row_each(RUN, seen, kept.groupBy(*RUN).agg(F.collect_set("rule_id").alias("kept")),
                           opened.groupBy(*RUN).agg(F.count("*").alias("opened"), last.alias("last")))
    values = F.struct(*STATUS_VALUE_COLUMNS)
    latest = latest_per_key(queue_history, KEY_COLUMNS).groupBy(*KEY_COLUMNS).agg(
        F.first(F.struct("seq", "queue_id", "state", "rule_id")).alias("latest"))
    idle = queue_history.where((F.col("queue_id") == h.NO_QUEUE) & (F.col("state") != h.CLOSED)).select(*KEY_COLUMNS).distinct()
    stored = latest_per_key(status_history, [*KEY_COLUMNS, "analysis_id"]).groupBy(*KEY_COLUMNS).agg(
        F.collect_list(F.struct("seq", *STATUS_VALUE_COLUMNS)).alias("stored"))
    whole = _one_row_each(
        KEY_COLUMNS, registry.select(*KEY_COLUMNS, F.col("state").alias("registry_state")), latest,
        idle.withColumn("idle", F.lit(True)), stored,
        accounts.where("payment_method = 7").select(*KEY_COLUMNS).distinct().withColumn("pays_by_reserve", F.lit(True)),
        feed.groupBy(*KEY_COLUMNS).agg(F.collect_list(values).alias("feed")),
        events.groupBy(*KEY_COLUMNS).agg(F.collect_list(F.struct(*(c for c in events.columns if c not in KEY_COLUMNS))).alias("events"))
    ).where("registry_state IS NOT NULL OR latest IS NOT NULL OR events IS NOT NULL").withColumn("nf", is_nf("claim_no"))
    schema = to_arrow_schema(StructType.fromDDL(_OUTCOME))
    step = partial(replay_account, runs=runs, closing=closing, by_person_type=by_person_type)
    outcome = cut(whole.mapInArrow(partial(_replay, schema, step), _OUTCOME))
    return (_next_registry(registry, outcome, product, actor_id), _next_queue_history(queue_history, opened, outcome, product, dict(runs)),
            _next_status_history(status_history, outcome, product))


def _listed(outcome: DataFrame, name: str, product: str) -> DataFrame:
    """The rows that the accounts' lists ``name`` hold."""
    return outcome.select(F.lit(product).alias("product"), *KEY_COLUMNS, F.inline(name))


def _next_registry(registry: DataFrame, outcome: DataFrame, product: str, actor_id: int) -> DataFrame:
    states = outcome.select(*KEY_COLUMNS, F.col("registry_state").alias("state"))
    new = outcome.where("registered_at IS NOT NULL").select(
        F.lit(product).alias("product"), *KEY_COLUMNS, F.lit(actor_id).cast("long").alias("actor_id"),
        F.col("registered_at").alias("recorded_at"), F.col("registry_state").alias("state"))
    return update_where(registry.select(*h.REGISTRY_COLUMNS), states, KEY_COLUMNS, ["state"]).unionByName(new)


def _next_queue_history(queue_history: DataFrame, opened: DataFrame, outcome: DataFrame, product: str,
                        run_times: dict[int, dt.datetime]) -> DataFrame:
    times = opened.sparkSession.createDataFrame(
        [(i, at.isoformat(sep=" ")) for i, at in run_times.items()], "snapshot_id long, at string").select(
        "snapshot_id", F.col("at").cast("timestamp_ntz").alias("recorded_at"))
    new = (opened.join(_listed(outcome, "begins", product), RUN).join(F.broadcast(times), "snapshot_id")
           .withColumn("seq", F.col("begin") + F.col("nth")).select(*h.HISTORY_COLUMNS))
    closed = _listed(outcome, "closed", product).withColumn("state", F.lit(h.CLOSED))
    rows = h.apply_queue_updates(queue_history.select(*h.HISTORY_COLUMNS).unionByName(new), closed)
    return rows.unionByName(_listed(outcome, "added", product).select(*h.HISTORY_COLUMNS))


def _next_status_history(status_history: DataFrame, outcome: DataFrame, product: str) -> DataFrame:
    appended = _listed(outcome, "appended", product).withColumn("state", F.lit(1))
    moved = _listed(outcome, "moved", product)
    return h.apply_document_updates(status_history.select(*STATUS_HISTORY_COLUMNS), moved).unionByName(
        appended.select(*STATUS_HISTORY_COLUMNS))
