"""Registry and queue-history lifecycle.

The registry holds one row per tracked ``(product, K)``; the queue history
holds every queue entry of a key, numbered by ``seq``, the highest being the
key's current position.  Each operator returns either rows to append or the
next version of a table; none mutates anything in place.

Appended queue rows are numbered after the key's highest existing ``seq``.
Operators that look at "the latest row" use :func:`latest_per_key` over the
whole history of the product, before any other filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.dates import today_of, wall_clock
from claimflow.functions.keys import KEY_COLUMNS
from claimflow.operators.captures import (latest_document_per_key, parse_capture_keys,
                                          scope_snapshot, valid_rows)
from claimflow.operators.relational import (key_difference, latest_per_key, max_per_key, next_sequence,
                                            update_where)
from claimflow.operators.rules import ENTRY_COLUMNS, Product, Rule, classify

PK = ["product", *KEY_COLUMNS]
REGISTRY_COLUMNS = [*PK, "actor_id", "recorded_at", "state"]
HISTORY_COLUMNS = [*PK, "seq", "entered_at", "queue_id", "recorded_at", "state", "rule_id"]

# Registry states.
TRACKED, MANAGED, LEGAL, RETIRED = 1, 2, 3, 25
# Queue meaning "in no queue", and the states of entries the lifecycle writes.
NO_QUEUE = 23
CLOSED = 0
PARKED, ORPHAN, SEEDED = 1, 23, 99
RESERVE_QUEUE, RESERVE_STATE = 20, 22
PN_RESERVE_QUEUE, PN_RESERVE_STATE = 34, 34
# Queues from which SOAT accounts move to judicial reserve.
SOAT_RESERVE_SOURCES = (3, 7, 8)
# Status ids of a settled account.
SETTLED_STATUS_IDS = (12, 18)
SEED_DATE = dt.datetime(1970, 1, 1)


def of_product(df: DataFrame, product: str) -> DataFrame:
    return df.filter(F.col("product") == product)


def latest_queue_rows(history: DataFrame) -> DataFrame:
    """Each key's current history row (highest ``seq``; ties kept)."""
    return latest_per_key(history, PK)


def with_latest_queue(registry: DataFrame, history: DataFrame) -> DataFrame:
    """Registry rows with the latest queue row attached (NULLs without history)."""
    latest = latest_queue_rows(history).select(
        *PK, "seq", "queue_id", "entered_at", F.col("state").alias("queue_state"))
    return registry.select(*PK, F.col("state").alias("registry_state")).join(latest, PK, "left")


def _queue_row(df: DataFrame, product: str, seq: Column, entered_at, queue_id, state,
               rule_id: str, as_of: dt.datetime) -> DataFrame:
    def lit(v):
        if isinstance(v, Column):
            return v
        return wall_clock(v) if isinstance(v, dt.datetime) else F.lit(v)
    return df.select(
        F.lit(product).alias("product"), *KEY_COLUMNS, seq.cast("bigint").alias("seq"),
        lit(entered_at).cast("timestamp_ntz").alias("entered_at"),
        lit(queue_id).cast("int").alias("queue_id"),
        wall_clock(as_of).alias("recorded_at"), lit(state).cast("int").alias("state"),
        F.lit(rule_id).alias("rule_id"))


def register_accounts(registry: DataFrame, rows: DataFrame, product: str, actor_id: int,
                      as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Next registry of ``product`` with every unseen valid capture key added.

    Returns ``(next_registry, rejects)``; rejects are the capture rows whose
    key cannot be read.  Keys already registered are left untouched, so a
    rerun on the same capture adds nothing.
    """
    current = of_product(registry, product).select(*REGISTRY_COLUMNS)
    parsed = parse_capture_keys(of_product(rows, product))
    rejects = parsed.filter(~F.col("valid")).drop("valid", *KEY_COLUMNS)
    seen = parsed.filter(F.col("valid")).select(*KEY_COLUMNS).distinct()
    new = seen.join(current.select(*KEY_COLUMNS), KEY_COLUMNS, "left_anti").select(
        F.lit(product).alias("product"), *KEY_COLUMNS,
        F.lit(actor_id).cast("bigint").alias("actor_id"), wall_clock(as_of).alias("recorded_at"),
        F.lit(TRACKED).alias("state"))
    return current.unionByName(new), rejects


def new_entries(history: DataFrame, entries: DataFrame, product: str,
                as_of: dt.datetime) -> DataFrame:
    """Classified entries not yet in the history, numbered after each key's last ``seq``.

    An entry is known when the key already has a row of the same rule and
    entry time, so resending a lookback window appends nothing twice.
    """
    hist = of_product(history, product)
    cand = entries.select(*ENTRY_COLUMNS).distinct()
    known = hist.select(*KEY_COLUMNS, "rule_id", "entered_at")
    fresh = (cand.join(known, [*KEY_COLUMNS, "rule_id", "entered_at"], "left_anti")
             .withColumn("product", F.lit(product)))
    numbered = next_sequence(hist, fresh, PK, [F.col("entered_at"), F.col("rule_id")],
                             stretch=F.to_date("entered_at"))
    return numbered.select(
        "product", *KEY_COLUMNS, "seq", "entered_at", "queue_id",
        wall_clock(as_of).alias("recorded_at"), "state", "rule_id")


def open_entries(history: DataFrame, rows: DataFrame, product: Product,
                 as_of: dt.datetime, extra_entries: DataFrame | None = None) -> DataFrame:
    """Rows to append for every rule match of the capture (plus ``extra_entries``)."""
    entries = classify(rows, product, as_of, mode="open")
    if extra_entries is not None:
        entries = entries.unionByName(extra_entries.select(*ENTRY_COLUMNS))
    return new_entries(history, entries, product.name, as_of)


def close_departed(history: DataFrame, rows: DataFrame, product: Product, as_of: dt.datetime,
                   opened: DataFrame | None = None,
                   extra_keep: DataFrame | None = None,
                   extra_rules: tuple[Rule, ...] = ()) -> DataFrame:
    """Open entries whose key no longer meets its rule's keep condition, closed.

    Candidates are each key's latest row when open, plus ``opened`` (entries
    appended in the same run).  The capture is classified once with every
    rule's keep condition into ``(K, rule_id)``; a candidate without a match
    closes.  A rule with ``on_empty="skip"`` closes nothing when no capture row
    meets its keep condition at all.  Returns the closed rows (state 0,
    ``recorded_at`` = ``as_of``).
    """
    rules = tuple(r for r in product.rules if r.closes) + tuple(extra_rules)
    ids = [r.rule_id for r in rules]
    closing_ids = [r.rule_id for r in rules if r.on_empty == "close"]
    hist = of_product(history, product.name)
    cands = latest_queue_rows(hist).filter(F.col("state") != CLOSED)
    if opened is not None:
        cands = cands.unionByName(opened.select(*HISTORY_COLUMNS))
    cands = cands.filter(F.col("rule_id").isin(ids))

    keep = classify(rows, product, as_of, mode="keep",
                    rules=tuple(r for r in product.rules if r.closes))
    keep = keep.select(*KEY_COLUMNS, "rule_id")
    if extra_keep is not None:
        keep = keep.unionByName(extra_keep.select(*KEY_COLUMNS, "rule_id"))
    keep = keep.distinct()
    # At most one row per rule, so broadcasting it is bounded by the catalog size.
    present = keep.select("rule_id").distinct().withColumn("_present", F.lit(True))
    eligible = (cands.join(F.broadcast(present), "rule_id", "left")
                .filter(F.col("_present").isNotNull() | F.col("rule_id").isin(closing_ids))
                .drop("_present"))
    closed = eligible.join(keep, [*KEY_COLUMNS, "rule_id"], "left_anti")
    return closed.select(*PK, "seq", "entered_at", "queue_id", wall_clock(as_of).alias("recorded_at"),
                         F.lit(CLOSED).alias("state"), "rule_id").distinct()


def apply_queue_updates(history: DataFrame, changed: DataFrame) -> DataFrame:
    """History with ``state``/``recorded_at`` of ``changed`` rows (matched on key and seq)."""
    return update_where(history, changed.select(*PK, "seq", "recorded_at", "state"),
                        [*PK, "seq"], ["recorded_at", "state"])


def park_closed(history: DataFrame, product: str, as_of: dt.datetime) -> DataFrame:
    """A "no queue" row (23/1) for each key whose latest row is closed."""
    latest = latest_queue_rows(of_product(history, product)).filter(F.col("state") == CLOSED)
    return _queue_row(latest, product, F.col("seq") + 1, today_of(as_of), NO_QUEUE, PARKED,
                      "H4", as_of).distinct()


def reserve_candidates(accounts: DataFrame, rows: DataFrame, product: str,
                       as_of: dt.datetime) -> DataFrame:
    """Accounts paid by reserve (method 7) whose key is in the product's scoped capture.

    One row per account with its first entry time and whether any matching
    capture row is a natural person.
    """
    seen = (valid_rows(scope_snapshot(rows, product, as_of))
            .groupBy(*KEY_COLUMNS)
            .agg(F.min("entered_at").alias("entered_at"),
                 F.max(F.coalesce(F.col("entity_type") == "PN", F.lit(False))).alias("is_pn")))
    reserve = accounts.filter(F.col("payment_method") == 7).select(*KEY_COLUMNS).distinct()
    return seen.join(reserve, KEY_COLUMNS, "inner")


def move_to_reserve(registry: DataFrame, history: DataFrame, accounts: DataFrame,
                    rows: DataFrame, product: str, as_of: dt.datetime,
                    by_person_type: bool) -> DataFrame:
    """Rows moving registered reserve accounts with an open latest entry to reserve.

    Without ``by_person_type`` (SOAT) only accounts open in queues 3, 7 or 8 move,
    to 20/22.  With it (APE) accounts in any open queue move: natural persons to
    34/34, others to 20/22; a key already in its target is skipped.
    """
    cands = reserve_candidates(accounts, rows, product, as_of)
    tracked = of_product(registry, product).select(*KEY_COLUMNS)
    latest = latest_queue_rows(of_product(history, product)).select(
        *KEY_COLUMNS, "seq", F.col("queue_id").alias("cur_queue"), F.col("state").alias("cur_state"))
    base = (cands.join(tracked, KEY_COLUMNS, "left_semi").join(latest, KEY_COLUMNS, "inner")
            .filter(F.col("cur_state") != CLOSED))
    if by_person_type:
        base = (base.withColumn("tq", F.when(F.col("is_pn"), PN_RESERVE_QUEUE).otherwise(RESERVE_QUEUE))
                .withColumn("ts", F.when(F.col("is_pn"), PN_RESERVE_STATE).otherwise(RESERVE_STATE))
                .filter(~((F.col("cur_queue") == F.col("tq")) & (F.col("cur_state") == F.col("ts")))))
    else:
        base = (base.filter(F.col("cur_queue").isin(*SOAT_RESERVE_SOURCES))
                .withColumn("tq", F.lit(RESERVE_QUEUE)).withColumn("ts", F.lit(RESERVE_STATE)))
    return _queue_row(base, product, F.col("seq") + 1, today_of(as_of), F.col("tq"), F.col("ts"),
                      "H5", as_of).distinct()


def mark_orphans(registry: DataFrame, history: DataFrame, rows: DataFrame, product: str,
                 as_of: dt.datetime, any_history_blocks: bool) -> DataFrame:
    """A 23/23 row for registered keys absent from the capture.

    With ``any_history_blocks`` (SOAT) only keys with no history at all qualify;
    otherwise (APE) keys qualify unless some history row, at any position, is
    an open "no queue" entry.
    """
    hist = of_product(history, product)
    present = valid_rows(of_product(rows, product)).select(*KEY_COLUMNS).distinct()
    absent = key_difference(of_product(registry, product).select(*KEY_COLUMNS).distinct(), present)
    blockers = hist if any_history_blocks else hist.filter(
        (F.col("queue_id") == NO_QUEUE) & (F.col("state") != CLOSED))
    orphans = absent.join(blockers.select(*KEY_COLUMNS), KEY_COLUMNS, "left_anti")
    numbered = orphans.join(max_per_key(hist, KEY_COLUMNS), KEY_COLUMNS, "left")
    return _queue_row(numbered, product, F.coalesce(F.col("max_seq"), F.lit(0)) + 1,
                      today_of(as_of), NO_QUEUE, ORPHAN, "H6", as_of)


def seed_history(registry: DataFrame, history: DataFrame, product: str,
                 as_of: dt.datetime) -> DataFrame:
    """A placeholder 23/99 row dated 1970-01-01 for registered keys with no history."""
    keys = of_product(registry, product).select(*KEY_COLUMNS).distinct()
    bare = keys.join(of_product(history, product).select(*KEY_COLUMNS), KEY_COLUMNS, "left_anti")
    return _queue_row(bare, product, F.lit(1), SEED_DATE, NO_QUEUE, SEEDED, "H7", as_of)


def sync_registry_state(registry: DataFrame, history: DataFrame, product: str) -> DataFrame:
    """Next registry: latest queue 1 -> managed, 20 -> legal, elsewhere 2/3 -> tracked."""
    latest = latest_queue_rows(of_product(history, product)).select(
        *KEY_COLUMNS, F.col("queue_id").alias("_q"))
    reg = of_product(registry, product).select(*REGISTRY_COLUMNS).join(latest, KEY_COLUMNS, "left")
    state = (F.when(F.col("_q") == 1, F.lit(MANAGED))
             .when(F.col("_q") == 20, F.lit(LEGAL))
             .when(F.col("_q").isNotNull() & F.col("state").isin(MANAGED, LEGAL), F.lit(TRACKED))
             .otherwise(F.col("state")))
    return reg.withColumn("state", state).select(*REGISTRY_COLUMNS)


def retire_settled(registry: DataFrame, history: DataFrame, statuses: DataFrame,
                   product: str) -> DataFrame:
    """Next registry: keys in no queue whose latest status is settled become retired."""
    q = latest_queue_rows(of_product(history, product)).select(*KEY_COLUMNS, F.col("queue_id").alias("_q"))
    s = latest_per_key(of_product(statuses, product), PK).select(
        *KEY_COLUMNS, F.col("status_id").alias("_s"))
    reg = (of_product(registry, product).select(*REGISTRY_COLUMNS)
           .join(q, KEY_COLUMNS, "left").join(s, KEY_COLUMNS, "left"))
    retire = ((F.col("_q") == NO_QUEUE) & F.col("_s").isin(*SETTLED_STATUS_IDS)
              & (F.col("state") != RETIRED))
    return (reg.withColumn("state", F.when(retire, F.lit(RETIRED)).otherwise(F.col("state")))
            .select(*REGISTRY_COLUMNS))


def advance_last_document(statuses: DataFrame, rows: DataFrame, product: str,
                          as_of: dt.datetime) -> DataFrame:
    """Latest status rows whose last-document date the capture moves strictly forward.

    The capture's greatest readable date per key (aggregated before the join)
    replaces the stored date when later; a stored NULL never advances.
    Returns ``product, K, seq, last_document_at, recorded_at`` of changed rows.
    """
    latest = latest_per_key(of_product(statuses, product), PK)
    newest = latest_document_per_key(rows, product)
    moved = (latest.join(newest, KEY_COLUMNS, "inner")
             .filter(F.col("last_document_at").isNotNull()
                     & (F.col("new_date") > F.to_date("last_document_at"))))
    return moved.select(*PK, "seq",
                        F.col("new_date").cast("timestamp_ntz").alias("last_document_at"),
                        wall_clock(as_of).alias("recorded_at"))


def apply_document_updates(statuses: DataFrame, changed: DataFrame) -> DataFrame:
    """Status history with advanced last-document dates written in."""
    return update_where(statuses, changed.select(*PK, "seq", "last_document_at", "recorded_at"),
                        [*PK, "seq"], ["last_document_at", "recorded_at"])
