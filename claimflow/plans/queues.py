"""Capture, registry and queue-history jobs: each takes ``(spark, root)``.

Jobs that change a table write its next version under ``out`` (by default a new folder in the
shared location) and return the changed rows; the daily cycle (:mod:`claimflow.plans.cycle`)
chains these steps.  The ``*_SQL`` constants restate
fixed-output jobs as standalone SQL over tables registered under their names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.keys import KEY_COLUMNS, format_key, parse_key
from claimflow.operators import captures, history, paging
from claimflow.operators.audit import account_trace as trace_accounts
from claimflow.operators.rules import APE_PRODUCT, NF_LETTER_RULE, SOAT_PRODUCT, classify
from claimflow.plans.defaults import ACTOR_ID, APE, AS_OF, SOAT
from claimflow.plans.letters import waiting_letters
from claimflow.plans.sql_fragments import LATEST_CAPTURE, PARSED_CAPTURES, day_first_date, latest_rows
from claimflow.sources.tables import Tables
from claimflow.sources.versions import output_folder, publish_changes, publish_table

PK = history.PK


def _capture(t: Tables, snapshot_id: int | None) -> DataFrame:
    return captures.capture(t.work_queue, snapshot_id)


def _append(t: Tables, job: str, rows: DataFrame, out: str | None) -> DataFrame:
    """Publish the queue history with ``rows`` appended; returns the rows."""
    return publish_changes(t.spark, job, t.root, rows,
                           lambda new: t.queue_history.unionByName(new), out)


def _next_registry(t: Tables, job: str, registry: DataFrame, product: str, out: str | None) -> DataFrame:
    """Publish the registry with the product's rows replaced by ``registry``; returns those rows."""
    others = t.tracked_accounts.filter(F.col("product") != product).select(*history.REGISTRY_COLUMNS)
    return history.of_product(publish_table(t.spark, job, t.root, registry.unionByName(others), out), product)


def parse_snapshot_keys(spark: SparkSession, root: str, *, out: str | None = None) -> DataFrame:
    """Every capture row with its parsed key and a validity flag.

    Rows whose key cannot be read are also written whole to ``<out>/quarantine``.
    """
    parsed = captures.parse_capture_keys(Tables(spark, root).work_queue)
    out = output_folder(spark, "parse_snapshot_keys", root, out)
    parsed.filter(~F.col("valid")).drop("valid", *KEY_COLUMNS).write.parquet(f"{out}/quarantine")
    return parsed.select("snapshot_id", "product", "key_text", *KEY_COLUMNS, "valid")


def distinct_snapshot_keys(spark: SparkSession, root: str, *,
                           snapshot_id: int | None = None) -> DataFrame:
    """Distinct valid keys per product in one capture, with row count and first entry."""
    return captures.snapshot_keys(_capture(Tables(spark, root), snapshot_id))


def unregistered_snapshot_keys(spark: SparkSession, root: str, *,
                               snapshot_id: int | None = None) -> DataFrame:
    """Valid capture keys of a product that the registry does not track."""
    t = Tables(spark, root)
    keys = captures.snapshot_keys(_capture(t, snapshot_id)).select(*PK)
    return keys.join(t.tracked_accounts.select(*PK), PK, "left_anti")


def registered_missing_keys(spark: SparkSession, root: str, *,
                            snapshot_id: int | None = None) -> DataFrame:
    """Tracked keys that no valid row of the capture shows."""
    t = Tables(spark, root)
    keys = captures.snapshot_keys(_capture(t, snapshot_id)).select(*PK)
    return t.tracked_accounts.join(keys, PK, "left_anti").select(*PK, "state")


def latest_queue_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each key's current queue-history row."""
    return history.latest_queue_rows(Tables(spark, root).queue_history).select(
        *history.HISTORY_COLUMNS)


def registry_with_latest_queue(spark: SparkSession, root: str) -> DataFrame:
    """Every tracked account with its latest queue row (NULLs without history)."""
    t = Tables(spark, root)
    return history.with_latest_queue(t.tracked_accounts, t.queue_history).select(
        *PK, "registry_state", "seq", "queue_id", "entered_at", "queue_state")


def queue_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Open keys and oldest entry per product and queue, from latest rows."""
    latest = history.latest_queue_rows(Tables(spark, root).queue_history)
    return (latest.filter(F.col("state") != history.CLOSED)
            .groupBy("product", "queue_id")
            .agg(F.count(F.lit(1)).alias("open_keys"),
                 F.min("entered_at").alias("oldest_entered_at")))


def refresh_page(spark: SparkSession, root: str, *, product: str = SOAT, page: int = 0,
                 size: int = 1000) -> DataFrame:
    """One page of non-NF accounts to refresh, newest latest entry first."""
    t = Tables(spark, root)
    return paging.refresh_page(t.tracked_accounts, t.queue_history, product, page, size)


def nf_refresh_page(spark: SparkSession, root: str, *, page: int = 0, size: int = 2000) -> DataFrame:
    """One page of tracked NF accounts with the offset removed."""
    return paging.nf_refresh_page(Tables(spark, root).tracked_accounts, page, size)


def missing_status_batch(spark: SparkSession, root: str, *, product: str = SOAT,
                         managed: bool = False, n: int | None = None) -> DataFrame:
    """Tracked non-NF accounts with no status row yet."""
    t = Tables(spark, root)
    return paging.missing_status_batch(t.tracked_accounts, t.status_history, product, managed, n)


def queue_listing(spark: SparkSession, root: str, *, product: str = SOAT,
                  snapshot_id: int | None = None, keys: list[str] | None = None) -> DataFrame:
    """A capture's rows for a product by queue and role."""
    return captures.queue_listing(_capture(Tables(spark, root), snapshot_id), product, keys)


def scope_snapshot(spark: SparkSession, root: str, *, product: str = SOAT,
                   snapshot_id: int | None = None, as_of: dt.datetime = AS_OF,
                   days: int | None = None) -> DataFrame:
    """Capture rows of a product within the valid entry window (and lookback)."""
    rows = captures.scope_snapshot(_capture(Tables(spark, root), snapshot_id), product, as_of, days)
    return rows.select("snapshot_id", "key_text", "product", "queue_name", "role", "entered_at")


def snapshot_last_document_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each capture row's last-document text as a date (1970-01-01 when unreadable)."""
    return captures.last_document_dates(Tables(spark, root).work_queue)


def capture_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row counts, key counts and hottest-key share per capture and product."""
    return captures.capture_profile(Tables(spark, root).work_queue)


def capture_queue_moves(spark: SparkSession, root: str, *, product: str = SOAT,
                        before: int = 20240629, after: int = 20240630) -> DataFrame:
    """Keys entering, leaving or changing queue between two captures."""
    return captures.capture_queue_moves(Tables(spark, root).work_queue, product, before, after)


def register_new_accounts(spark: SparkSession, root: str, *, product: str = SOAT,
                          snapshot_id: int | None = None, as_of: dt.datetime = AS_OF,
                          actor_id: int = ACTOR_ID, out: str | None = None) -> DataFrame:
    """Next registry of a product with the capture's unseen keys added.

    Capture rows whose key cannot be read are written to ``<out>/rejects``.
    """
    t = Tables(spark, root)
    out = output_folder(spark, "register_new_accounts", root, out)
    registry, rejects = history.register_accounts(t.tracked_accounts, _capture(t, snapshot_id),
                                                  product, actor_id, as_of)
    rejects.write.parquet(f"{out}/rejects")
    return _next_registry(t, "register_new_accounts", registry, product, f"{out}/registry")


def park_closed_entries(spark: SparkSession, root: str, *, product: str = SOAT,
                        as_of: dt.datetime = AS_OF, out: str | None = None) -> DataFrame:
    """"No queue" rows for keys whose latest entry is closed."""
    t = Tables(spark, root)
    rows = history.park_closed(t.queue_history, product, as_of)
    return _append(t, "park_closed_entries", rows, out)


def seed_history(spark: SparkSession, root: str, *, product: str = SOAT,
                 as_of: dt.datetime = AS_OF, out: str | None = None) -> DataFrame:
    """Placeholder rows for tracked keys with no queue history."""
    t = Tables(spark, root)
    rows = history.seed_history(t.tracked_accounts, t.queue_history, product, as_of)
    return _append(t, "seed_history", rows, out)


def sync_registry_state(spark: SparkSession, root: str, *, product: str = SOAT, out: str | None = None) -> DataFrame:
    """Next registry with states following each key's latest queue."""
    t = Tables(spark, root)
    registry = history.sync_registry_state(t.tracked_accounts, t.queue_history, product)
    return _next_registry(t, "sync_registry_state", registry, product, out)


def retire_settled(spark: SparkSession, root: str, *, product: str = SOAT, out: str | None = None) -> DataFrame:
    """Next registry with settled accounts in no queue retired."""
    t = Tables(spark, root)
    registry = history.retire_settled(t.tracked_accounts, t.queue_history, t.status_history, product)
    return _next_registry(t, "retire_settled", registry, product, out)


def advance_last_document(spark: SparkSession, root: str, *, product: str = SOAT,
                          snapshot_id: int | None = None, as_of: dt.datetime = AS_OF,
                          out: str | None = None) -> DataFrame:
    """Latest status rows whose last-document date the capture moves forward."""
    t = Tables(spark, root)
    moved = history.advance_last_document(t.status_history, _capture(t, snapshot_id), product, as_of).distinct()
    return publish_changes(spark, "advance_last_document", root, moved,
                           lambda rows: history.apply_document_updates(t.status_history, rows), out)


def mark_orphans_soat(spark: SparkSession, root: str, *, snapshot_id: int | None = None,
                      as_of: dt.datetime = AS_OF, out: str | None = None) -> DataFrame:
    """Orphan rows for SOAT keys absent from the capture and without history."""
    t = Tables(spark, root)
    rows = history.mark_orphans(t.tracked_accounts, t.queue_history, _capture(t, snapshot_id),
                                SOAT, as_of, any_history_blocks=True)
    return _append(t, "mark_orphans_soat", rows, out)


def mark_orphans_ape(spark: SparkSession, root: str, *, snapshot_id: int | None = None,
                     as_of: dt.datetime = AS_OF, out: str | None = None) -> DataFrame:
    """Orphan rows for APE keys absent from the capture and never open in queue 23."""
    t = Tables(spark, root)
    rows = history.mark_orphans(t.tracked_accounts, t.queue_history, _capture(t, snapshot_id),
                                APE, as_of, any_history_blocks=False)
    return _append(t, "mark_orphans_ape", rows, out)


def reserve_candidates(spark: SparkSession, root: str, *, product: str = SOAT,
                       snapshot_id: int | None = None, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Reserve-paid accounts whose key is in the product's scoped capture."""
    t = Tables(spark, root)
    return history.reserve_candidates(t.claim_accounts, _capture(t, snapshot_id), product,
                                      as_of).select(*KEY_COLUMNS, "entered_at")


def move_to_reserve_soat(spark: SparkSession, root: str, *, snapshot_id: int | None = None,
                         as_of: dt.datetime = AS_OF, out: str | None = None) -> DataFrame:
    """Reserve moves of SOAT accounts open in queues 3, 7 or 8."""
    t = Tables(spark, root)
    rows = history.move_to_reserve(t.tracked_accounts, t.queue_history, t.claim_accounts,
                                   _capture(t, snapshot_id), SOAT, as_of, by_person_type=False)
    return _append(t, "move_to_reserve_soat", rows, out)


def move_to_reserve_ape(spark: SparkSession, root: str, *, snapshot_id: int | None = None,
                        as_of: dt.datetime = AS_OF, out: str | None = None) -> DataFrame:
    """Reserve moves of APE accounts open in any queue, by person type."""
    t = Tables(spark, root)
    rows = history.move_to_reserve(t.tracked_accounts, t.queue_history, t.claim_accounts,
                                   _capture(t, snapshot_id), APE, as_of, by_person_type=True)
    return _append(t, "move_to_reserve_ape", rows, out)


def classify_soat(spark: SparkSession, root: str, *, snapshot_id: int | None = None,
                  as_of: dt.datetime = AS_OF) -> DataFrame:
    """Rule matches (S01-S21) of the SOAT capture rows."""
    return classify(_capture(Tables(spark, root), snapshot_id), SOAT_PRODUCT, as_of, mode="open")


def classify_ape(spark: SparkSession, root: str, *, snapshot_id: int | None = None,
                 as_of: dt.datetime = AS_OF) -> DataFrame:
    """Rule matches (A01-A23) of the APE capture rows."""
    return classify(_capture(Tables(spark, root), snapshot_id), APE_PRODUCT, as_of, mode="open")


def open_queue_entries_soat(spark: SparkSession, root: str, *, snapshot_id: int | None = None,
                            as_of: dt.datetime = AS_OF, out: str | None = None) -> DataFrame:
    """New SOAT history rows opened by the capture."""
    t = Tables(spark, root)
    rows = history.open_entries(t.queue_history, _capture(t, snapshot_id), SOAT_PRODUCT, as_of,
                                extra_entries=waiting_letters(t, as_of))
    return _append(t, "open_queue_entries_soat", rows, out)


def open_queue_entries_ape(spark: SparkSession, root: str, *, snapshot_id: int | None = None,
                           as_of: dt.datetime = AS_OF, out: str | None = None) -> DataFrame:
    """New APE history rows opened by the capture."""
    t = Tables(spark, root)
    rows = history.open_entries(t.queue_history, _capture(t, snapshot_id), APE_PRODUCT, as_of)
    return _append(t, "open_queue_entries_ape", rows, out)


def close_departed_soat(spark: SparkSession, root: str, *, snapshot_id: int | None = None,
                        as_of: dt.datetime = AS_OF, out: str | None = None) -> DataFrame:
    """Latest open SOAT rows that the capture no longer supports, closed."""
    t = Tables(spark, root)
    closed = history.close_departed(t.queue_history, _capture(t, snapshot_id), SOAT_PRODUCT, as_of,
                                    extra_keep=waiting_letters(t, as_of),
                                    extra_rules=(NF_LETTER_RULE,))
    return publish_changes(spark, "close_departed_soat", root, closed,
                           lambda rows: history.apply_queue_updates(t.queue_history, rows), out)


def close_departed_ape(spark: SparkSession, root: str, *, snapshot_id: int | None = None,
                       as_of: dt.datetime = AS_OF, out: str | None = None) -> DataFrame:
    """Latest open APE rows that the capture no longer supports, closed."""
    t = Tables(spark, root)
    closed = history.close_departed(t.queue_history, _capture(t, snapshot_id), APE_PRODUCT, as_of)
    return publish_changes(spark, "close_departed_ape", root, closed,
                           lambda rows: history.apply_queue_updates(t.queue_history, rows), out)


def account_trace(spark: SparkSession, root: str, *, keys: list[str] | None = None,
                  product: str = SOAT) -> DataFrame:
    """Account, capture rows, registry state, queue moves and statuses per key.

    Without ``keys`` every tracked key of the product is traced.
    """
    t = Tables(spark, root)
    if keys is None:
        listed = t.tracked_accounts.filter(F.col("product") == product).select(
            format_key().alias("key_text"))
    else:
        listed = spark.createDataFrame([(k,) for k in keys], "key_text string")
    wanted = listed.select(parse_key("key_text").alias("k")).filter(F.col("k").isNotNull()).select(
        "k.*").distinct()
    return trace_accounts(wanted, t.claim_accounts, t.work_queue, t.tracked_accounts,
                          t.queue_history, t.status_history, t.status_codes, product)


# --- Standalone SQL statements of the fixed-output jobs. ---

PARSE_SNAPSHOT_KEYS_SQL = f"""
WITH {PARSED_CAPTURES}
SELECT snapshot_id, product, key_text, claim_no, claim_year, account_no, valid FROM wq
"""

DISTINCT_SNAPSHOT_KEYS_SQL = f"""
WITH {PARSED_CAPTURES}
SELECT product, claim_no, claim_year, account_no, count(*) AS rows,
       min(entered_at) AS first_entered_at
FROM wq WHERE valid AND snapshot_id = {LATEST_CAPTURE}
GROUP BY 1, 2, 3, 4
"""

UNREGISTERED_SNAPSHOT_KEYS_SQL = f"""
WITH {PARSED_CAPTURES}
SELECT DISTINCT product, claim_no, claim_year, account_no FROM wq
WHERE valid AND snapshot_id = {LATEST_CAPTURE}
EXCEPT
SELECT product, claim_no, claim_year, account_no FROM tracked_accounts
"""

REGISTERED_MISSING_KEYS_SQL = f"""
WITH {PARSED_CAPTURES}
SELECT t.product, t.claim_no, t.claim_year, t.account_no, t.state
FROM tracked_accounts t
WHERE NOT EXISTS (SELECT 1 FROM wq WHERE wq.valid AND wq.snapshot_id = {LATEST_CAPTURE}
  AND wq.product = t.product AND wq.claim_no = t.claim_no AND wq.claim_year = t.claim_year
  AND wq.account_no = t.account_no)
"""

LATEST_QUEUE_ROWS_SQL = f"""
SELECT product, claim_no, claim_year, account_no, seq, entered_at, queue_id, recorded_at, state,
       rule_id
FROM {latest_rows("queue_history")}
"""

REGISTRY_WITH_LATEST_QUEUE_SQL = f"""
SELECT t.product, t.claim_no, t.claim_year, t.account_no, t.state AS registry_state,
       q.seq, q.queue_id, q.entered_at, q.state AS queue_state
FROM tracked_accounts t LEFT JOIN {latest_rows("queue_history")} q
  ON q.product = t.product AND q.claim_no = t.claim_no AND q.claim_year = t.claim_year
 AND q.account_no = t.account_no
"""

QUEUE_OCCUPANCY_SQL = f"""
SELECT product, queue_id, count(*) AS open_keys, min(entered_at) AS oldest_entered_at
FROM {latest_rows("queue_history")} q WHERE state <> 0
GROUP BY 1, 2
"""

REFRESH_PAGE_SQL = f"""
SELECT t.product, t.claim_no, t.claim_year, t.account_no, q.entered_at,
       row_number() OVER (ORDER BY q.entered_at DESC NULLS FIRST, t.claim_year DESC,
                          t.claim_no DESC, t.account_no DESC) AS rank
FROM tracked_accounts t LEFT JOIN {latest_rows("queue_history")} q
  ON q.product = t.product AND q.claim_no = t.claim_no AND q.claim_year = t.claim_year
 AND q.account_no = t.account_no
WHERE t.product = 'SOAT-SE' AND t.claim_no < 10000000 AND t.state NOT IN (2, 3, 25)
ORDER BY rank LIMIT 1000
"""

NF_REFRESH_PAGE_SQL = """
SELECT claim_no - 10000000 AS nf_claim_no, claim_year, account_no,
       row_number() OVER (ORDER BY claim_year DESC, claim_no DESC, account_no DESC) AS rank
FROM tracked_accounts
WHERE product = 'SOAT-SE' AND claim_no >= 10000000 AND state NOT IN (2, 3)
ORDER BY rank LIMIT 2000
"""

MISSING_STATUS_BATCH_SQL = """
SELECT t.product, t.claim_no, t.claim_year, t.account_no, t.state,
       row_number() OVER (ORDER BY t.claim_no, t.claim_year, t.account_no) AS rank
FROM tracked_accounts t
WHERE t.product = 'SOAT-SE' AND t.claim_no < 10000000 AND t.state NOT IN (2, 3, 25)
  AND NOT EXISTS (SELECT 1 FROM status_history s WHERE s.product = t.product
      AND s.claim_no = t.claim_no AND s.claim_year = t.claim_year AND s.account_no = t.account_no)
ORDER BY rank LIMIT 1000
"""

QUEUE_LISTING_SQL = f"""
SELECT queue_name, role, package, package_state, key_text, status_code,
       coalesce(objection, '') AS objection, strftime(entered_at, '%d/%m/%Y') AS entered_day,
       last_document_text
FROM work_queue WHERE product = 'SOAT-SE' AND snapshot_id = {LATEST_CAPTURE}
"""

SCOPE_SNAPSHOT_SQL = f"""
SELECT snapshot_id, key_text, product, queue_name, role, entered_at FROM work_queue
WHERE snapshot_id = {LATEST_CAPTURE} AND product = 'SOAT-SE'
  AND entered_at BETWEEN TIMESTAMP '2000-01-01 00:00:00' AND TIMESTAMP '2024-07-01 00:00:00'
"""

SNAPSHOT_LAST_DOCUMENT_DATES_SQL = f"""
SELECT snapshot_id, key_text, last_document_text,
       coalesce({day_first_date("last_document_text")}, DATE '1970-01-01') AS last_document_date
FROM work_queue
"""

CAPTURE_PROFILE_SQL = f"""
WITH {PARSED_CAPTURES},
per_key AS (SELECT snapshot_id, product, claim_no, claim_year, account_no, count(*) AS n
            FROM wq WHERE valid GROUP BY ALL),
tops AS (SELECT snapshot_id, product, max(n) AS top_key_rows, count(*) AS distinct_keys
         FROM per_key GROUP BY ALL),
totals AS (SELECT snapshot_id, product, count(*) AS rows,
                  count(*) FILTER (WHERE NOT valid) AS invalid_rows
           FROM wq GROUP BY ALL)
SELECT t.snapshot_id, t.product, t.rows, t.invalid_rows, coalesce(p.distinct_keys, 0) AS distinct_keys,
       p.top_key_rows, p.top_key_rows / t.rows AS top_key_share
FROM totals t LEFT JOIN tops p ON p.snapshot_id = t.snapshot_id AND p.product = t.product
"""

CAPTURE_QUEUE_MOVES_SQL = f"""
WITH {PARSED_CAPTURES},
a AS (SELECT claim_no, claim_year, account_no, queue_name, role FROM wq
      WHERE valid AND product = 'SOAT-SE' AND snapshot_id = 20240629),
b AS (SELECT claim_no, claim_year, account_no, queue_name, role FROM wq
      WHERE valid AND product = 'SOAT-SE' AND snapshot_id = 20240630)
(SELECT *, 'entered' AS change FROM (SELECT * FROM b EXCEPT SELECT * FROM a))
UNION ALL
(SELECT *, 'left' AS change FROM (SELECT * FROM a EXCEPT SELECT * FROM b))
"""

REGISTER_NEW_ACCOUNTS_SQL = f"""
WITH {PARSED_CAPTURES}
SELECT product, claim_no, claim_year, account_no, actor_id, recorded_at, state
FROM tracked_accounts WHERE product = 'SOAT-SE'
UNION ALL
SELECT 'SOAT-SE', claim_no, claim_year, account_no, CAST(1001 AS BIGINT),
       TIMESTAMP '2024-06-30 06:00:00', 1
FROM (SELECT DISTINCT claim_no, claim_year, account_no FROM wq
      WHERE valid AND product = 'SOAT-SE' AND snapshot_id = {LATEST_CAPTURE}) k
WHERE NOT EXISTS (SELECT 1 FROM tracked_accounts t WHERE t.product = 'SOAT-SE'
  AND t.claim_no = k.claim_no AND t.claim_year = k.claim_year AND t.account_no = k.account_no)
"""

PARK_CLOSED_ENTRIES_SQL = f"""
SELECT product, claim_no, claim_year, account_no, seq + 1 AS seq,
       TIMESTAMP '2024-06-30 00:00:00' AS entered_at, 23 AS queue_id,
       TIMESTAMP '2024-06-30 06:00:00' AS recorded_at, 1 AS state, 'H4' AS rule_id
FROM {latest_rows("queue_history")} q WHERE product = 'SOAT-SE' AND state = 0
"""

SEED_HISTORY_SQL = """
SELECT product, claim_no, claim_year, account_no, CAST(1 AS BIGINT) AS seq,
       TIMESTAMP '1970-01-01 00:00:00' AS entered_at, 23 AS queue_id,
       TIMESTAMP '2024-06-30 06:00:00' AS recorded_at, 99 AS state, 'H7' AS rule_id
FROM tracked_accounts t
WHERE product = 'SOAT-SE' AND NOT EXISTS (SELECT 1 FROM queue_history q
  WHERE q.product = t.product AND q.claim_no = t.claim_no AND q.claim_year = t.claim_year
    AND q.account_no = t.account_no)
"""

SYNC_REGISTRY_STATE_SQL = f"""
SELECT t.product, t.claim_no, t.claim_year, t.account_no, t.actor_id, t.recorded_at,
       CASE WHEN q.queue_id = 1 THEN 2
            WHEN q.queue_id = 20 THEN 3
            WHEN q.queue_id IS NOT NULL AND t.state IN (2, 3) THEN 1
            ELSE t.state END AS state
FROM tracked_accounts t LEFT JOIN {latest_rows("queue_history")} q
  ON q.product = t.product AND q.claim_no = t.claim_no AND q.claim_year = t.claim_year
 AND q.account_no = t.account_no
WHERE t.product = 'SOAT-SE'
"""

RETIRE_SETTLED_SQL = f"""
SELECT t.product, t.claim_no, t.claim_year, t.account_no, t.actor_id, t.recorded_at,
       CASE WHEN q.queue_id = 23 AND s.status_id IN (12, 18) THEN 25 ELSE t.state END AS state
FROM tracked_accounts t
LEFT JOIN {latest_rows("queue_history")} q
  ON q.product = t.product AND q.claim_no = t.claim_no AND q.claim_year = t.claim_year
 AND q.account_no = t.account_no
LEFT JOIN {latest_rows("status_history")} s
  ON s.product = t.product AND s.claim_no = t.claim_no AND s.claim_year = t.claim_year
 AND s.account_no = t.account_no
WHERE t.product = 'SOAT-SE'
"""

ADVANCE_LAST_DOCUMENT_SQL = f"""
WITH {PARSED_CAPTURES},
newest AS (SELECT claim_no, claim_year, account_no,
                  max({day_first_date("last_document_text")}) AS new_date
           FROM wq WHERE valid AND product = 'SOAT-SE' AND snapshot_id = {LATEST_CAPTURE}
           GROUP BY ALL)
SELECT s.product, s.claim_no, s.claim_year, s.account_no, s.seq,
       CAST(n.new_date AS TIMESTAMP) AS last_document_at,
       TIMESTAMP '2024-06-30 06:00:00' AS recorded_at
FROM {latest_rows("status_history")} s
JOIN newest n ON n.claim_no = s.claim_no AND n.claim_year = s.claim_year
 AND n.account_no = s.account_no
WHERE s.product = 'SOAT-SE' AND s.last_document_at IS NOT NULL
  AND n.new_date > CAST(s.last_document_at AS DATE)
"""


def _orphans_sql(product: str, blocker: str) -> str:
    return f"""
WITH {PARSED_CAPTURES}
SELECT t.product, t.claim_no, t.claim_year, t.account_no,
       coalesce((SELECT max(q.seq) FROM queue_history q WHERE q.product = t.product
                 AND q.claim_no = t.claim_no AND q.claim_year = t.claim_year
                 AND q.account_no = t.account_no), 0) + 1 AS seq,
       TIMESTAMP '2024-06-30 00:00:00' AS entered_at, 23 AS queue_id,
       TIMESTAMP '2024-06-30 06:00:00' AS recorded_at, 23 AS state, 'H6' AS rule_id
FROM tracked_accounts t
WHERE t.product = '{product}'
  AND NOT EXISTS (SELECT 1 FROM wq WHERE wq.valid AND wq.product = t.product
      AND wq.snapshot_id = {LATEST_CAPTURE} AND wq.claim_no = t.claim_no
      AND wq.claim_year = t.claim_year AND wq.account_no = t.account_no)
  AND NOT EXISTS (SELECT 1 FROM queue_history q WHERE q.product = t.product
      AND q.claim_no = t.claim_no AND q.claim_year = t.claim_year AND q.account_no = t.account_no
      {blocker})
"""


MARK_ORPHANS_SOAT_SQL = _orphans_sql("SOAT-SE", "")
MARK_ORPHANS_APE_SQL = _orphans_sql("VIDA-APE", "AND q.queue_id = 23 AND q.state <> 0")

RESERVE_CANDIDATES_SQL = f"""
WITH {PARSED_CAPTURES}
SELECT w.claim_no, w.claim_year, w.account_no, min(w.entered_at) AS entered_at
FROM wq w
WHERE w.valid AND w.snapshot_id = {LATEST_CAPTURE} AND w.product = 'SOAT-SE'
  AND w.entered_at BETWEEN TIMESTAMP '2000-01-01 00:00:00' AND TIMESTAMP '2024-07-01 00:00:00'
  AND EXISTS (SELECT 1 FROM claim_accounts a WHERE a.payment_method = 7
      AND a.claim_no = w.claim_no AND a.claim_year = w.claim_year AND a.account_no = w.account_no)
GROUP BY 1, 2, 3
"""


def _reserve_sql(product: str, body: str) -> str:
    return f"""
WITH {PARSED_CAPTURES},
cand AS (
  SELECT w.claim_no, w.claim_year, w.account_no, bool_or(w.entity_type = 'PN') AS is_pn
  FROM wq w
  WHERE w.valid AND w.snapshot_id = {LATEST_CAPTURE} AND w.product = '{product}'
    AND w.entered_at BETWEEN TIMESTAMP '2000-01-01 00:00:00' AND TIMESTAMP '2024-07-01 00:00:00'
    AND EXISTS (SELECT 1 FROM claim_accounts a WHERE a.payment_method = 7
        AND a.claim_no = w.claim_no AND a.claim_year = w.claim_year AND a.account_no = w.account_no)
    AND EXISTS (SELECT 1 FROM tracked_accounts t WHERE t.product = '{product}'
        AND t.claim_no = w.claim_no AND t.claim_year = w.claim_year AND t.account_no = w.account_no)
  GROUP BY 1, 2, 3),
cur AS (SELECT c.*, q.seq, q.queue_id AS cur_queue, q.state AS cur_state
        FROM cand c JOIN {latest_rows("queue_history")} q
          ON q.product = '{product}' AND q.claim_no = c.claim_no AND q.claim_year = c.claim_year
         AND q.account_no = c.account_no
        WHERE q.state <> 0)
{body}
"""


MOVE_TO_RESERVE_SOAT_SQL = _reserve_sql("SOAT-SE", """
SELECT 'SOAT-SE' AS product, claim_no, claim_year, account_no, seq + 1 AS seq,
       TIMESTAMP '2024-06-30 00:00:00' AS entered_at, 20 AS queue_id,
       TIMESTAMP '2024-06-30 06:00:00' AS recorded_at, 22 AS state, 'H5' AS rule_id
FROM cur WHERE cur_queue IN (3, 7, 8)
""")

MOVE_TO_RESERVE_APE_SQL = _reserve_sql("VIDA-APE", """
SELECT 'VIDA-APE' AS product, claim_no, claim_year, account_no, seq + 1 AS seq,
       TIMESTAMP '2024-06-30 00:00:00' AS entered_at,
       CASE WHEN is_pn THEN 34 ELSE 20 END AS queue_id,
       TIMESTAMP '2024-06-30 06:00:00' AS recorded_at,
       CASE WHEN is_pn THEN 34 ELSE 22 END AS state, 'H5' AS rule_id
FROM cur
WHERE NOT (cur_queue = CASE WHEN is_pn THEN 34 ELSE 20 END
           AND cur_state = CASE WHEN is_pn THEN 34 ELSE 22 END)
""")

ACCOUNT_TRACE_SQL = f"""
WITH {PARSED_CAPTURES},
listed AS (SELECT claim_no, claim_year, account_no FROM tracked_accounts WHERE product = 'SOAT-SE'),
caps AS (SELECT claim_no, claim_year, account_no, count(*) AS n FROM wq WHERE valid GROUP BY ALL),
qs AS (SELECT claim_no, claim_year, account_no, list(queue_id ORDER BY seq) AS queues
       FROM queue_history WHERE product = 'SOAT-SE' GROUP BY ALL),
ss AS (SELECT s.claim_no, s.claim_year, s.account_no, list(c.status_code ORDER BY s.seq) AS statuses
       FROM status_history s LEFT JOIN status_codes c ON c.status_id = s.status_id
       WHERE s.product = 'SOAT-SE' GROUP BY ALL)
SELECT l.claim_no, l.claim_year, l.account_no, a.status_code, a.filed_at,
       coalesce(caps.n, 0) AS capture_rows, t.state AS registry_state,
       coalesce(qs.queues, []) AS queues, coalesce(ss.statuses, []) AS statuses
FROM listed l
LEFT JOIN (SELECT DISTINCT * FROM claim_accounts) a USING (claim_no, claim_year, account_no)
LEFT JOIN caps USING (claim_no, claim_year, account_no)
LEFT JOIN (SELECT * FROM tracked_accounts WHERE product = 'SOAT-SE') t
  USING (claim_no, claim_year, account_no)
LEFT JOIN qs USING (claim_no, claim_year, account_no)
LEFT JOIN ss USING (claim_no, claim_year, account_no)
"""
