"""Jobs that report on the queue and status histories; each takes ``(spark, root)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from claimflow.operators import histories
from claimflow.plans.defaults import AS_OF
from claimflow.plans.sql_fragments import PARSED_CAPTURES, latest_rows
from claimflow.sources.tables import Tables


def queue_dwell_times(spark: SparkSession, root: str) -> DataFrame:
    """Hours that closed queue entries stayed open, per product and queue."""
    return histories.queue_dwell_times(Tables(spark, root).queue_history)


def reserve_moves_report(spark: SparkSession, root: str) -> DataFrame:
    """Accounts moved to judicial reserve, per day and source queue."""
    return histories.reserve_moves_report(Tables(spark, root).queue_history)


def status_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Status fields that changed, per account and day."""
    return histories.status_change_log(Tables(spark, root).status_history)


def unpaid_ageing(spark: SparkSession, root: str, *, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Unpaid tracked accounts per product, queue and age of their last document."""
    t = Tables(spark, root)
    return histories.unpaid_ageing(t.tracked_accounts, t.queue_history, t.status_history, as_of)


def capture_stays(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken stays of accounts in queues, over all captures."""
    return histories.capture_stays(Tables(spark, root).work_queue)


RESERVE_MOVES_REPORT_SQL = """
WITH h AS (SELECT *, lag(queue_id) OVER (PARTITION BY product, claim_no, claim_year, account_no
                                         ORDER BY seq) AS source_queue_id FROM queue_history)
SELECT product, CAST(entered_at AS DATE) AS day, source_queue_id,
       count(DISTINCT (claim_no, claim_year, account_no)) AS accounts
FROM h WHERE rule_id = 'H5' GROUP BY ALL
"""

UNPAID_AGEING_SQL = f"""
WITH s AS (SELECT DISTINCT product, claim_no, claim_year, account_no, last_document_at, paid_at
           FROM {latest_rows("status_history")} x),
q AS (SELECT DISTINCT product, claim_no, claim_year, account_no, queue_id
      FROM {latest_rows("queue_history")} x WHERE state <> 0),
t AS (SELECT DISTINCT product, claim_no, claim_year, account_no FROM tracked_accounts WHERE state <> 25)
SELECT product, queue_id,
       CAST(floor(date_diff('day', CAST(last_document_at AS DATE), DATE '2024-06-30') / 30) * 30 AS INTEGER)
         AS age_from,
       count(*) AS accounts, min(last_document_at) AS oldest_document_at
FROM t JOIN s USING (product, claim_no, claim_year, account_no)
LEFT JOIN q USING (product, claim_no, claim_year, account_no)
WHERE paid_at IS NULL OR CAST(paid_at AS DATE) = DATE '1970-01-01'
GROUP BY ALL
"""

CAPTURE_STAYS_SQL = f"""
WITH {PARSED_CAPTURES},
places AS (SELECT snapshot_id, row_number() OVER (ORDER BY snapshot_id) AS place
           FROM (SELECT DISTINCT snapshot_id FROM work_queue)),
seen AS (SELECT DISTINCT product, claim_no, claim_year, account_no, lower(rtrim(queue_name)) AS queue_name,
                snapshot_id, place
         FROM wq JOIN places USING (snapshot_id) WHERE valid),
runs AS (SELECT *, place - row_number() OVER (PARTITION BY product, claim_no, claim_year, account_no, queue_name
                                              ORDER BY place) AS run FROM seen)
SELECT product, claim_no, claim_year, account_no, queue_name, min(snapshot_id) AS first_snapshot,
       max(snapshot_id) AS last_snapshot, count(*) AS captures,
       max(place) = (SELECT max(place) FROM places) AS ongoing
FROM runs GROUP BY product, claim_no, claim_year, account_no, queue_name, run
"""
