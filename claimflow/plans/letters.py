"""Jobs on letters of non-formalized accounts; each takes ``(spark, root)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators import letters
from claimflow.operators.history import CLOSED, apply_queue_updates
from claimflow.plans.defaults import AS_OF
from claimflow.sources.tables import Tables
from claimflow.sources.versions import publish_changes


def waiting_letters(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Queue entries of the letters that await legal approval."""
    return letters.nf_queue_entries(t.letter_tasks, t.nf_accounts, t.nf_claims, t.claimants, as_of)


def nf_queue_entries(spark: SparkSession, root: str, *, as_of: dt.datetime = AS_OF) -> DataFrame:
    """NF letters that await legal approval, as queue entries."""
    return waiting_letters(Tables(spark, root), as_of)


def nf_letter_cycle(spark: SparkSession, root: str, *, as_of: dt.datetime = AS_OF,
                    out: str | None = None) -> DataFrame:
    """Queue rows that open and close as letters start and stop waiting.

    The queue history with these rows is written as the next version under ``out``.
    """
    t = Tables(spark, root)
    opened, closed = letters.letter_cycle(t.queue_history, waiting_letters(t, as_of), as_of)

    def next_history(rows: DataFrame) -> DataFrame:
        gone = F.col("state") == CLOSED
        return apply_queue_updates(t.queue_history, rows.filter(gone)).unionByName(rows.filter(~gone))

    return publish_changes(spark, "nf_letter_cycle", root, opened.unionByName(closed), next_history, out)


NF_QUEUE_ENTRIES_SQL = """
SELECT DISTINCT n.claim_no + 10000000 AS claim_no, n.claim_year, n.account_no,
       t.executed_at AS entered_at, 21 AS queue_id, 6 AS state, 'S22' AS rule_id
FROM letter_tasks t JOIN nf_accounts n
  ON lower(rtrim(t.claim_text)) = 'nf' || n.claim_no || '/' || n.claim_year AND t.account_no = n.account_no
WHERE lower(rtrim(t.assignee)) = 'soatjuridicose' AND lower(rtrim(t.team)) = 'soat-se'
  AND lower(rtrim(t.activity)) = 'autorizacioncarta'
  AND t.executed_at BETWEEN TIMESTAMP '2000-01-01' AND TIMESTAMP '2024-07-01'
  AND EXISTS (SELECT 1 FROM nf_claims c WHERE c.claim_no = n.claim_no AND c.claim_year = n.claim_year
              AND c.victim_name IS NOT NULL)
  AND EXISTS (SELECT 1 FROM claimants c WHERE c.claimant_id = n.claimant_id AND c.city_id = n.city_id
              AND c.city_name IS NOT NULL)
"""

NF_LETTER_CYCLE_SQL = f"""
WITH waiting AS ({NF_QUEUE_ENTRIES_SQL}),
soat AS (SELECT DISTINCT * FROM queue_history WHERE product = 'SOAT-SE'),
fresh AS (SELECT * FROM waiting w WHERE NOT EXISTS (
  SELECT 1 FROM soat h WHERE h.rule_id = 'S22' AND h.entered_at = w.entered_at AND h.claim_no = w.claim_no
    AND h.claim_year = w.claim_year AND h.account_no = w.account_no)),
latest AS (SELECT * FROM soat QUALIFY row_number() OVER (
  PARTITION BY claim_no, claim_year, account_no ORDER BY seq DESC) = 1)
SELECT 'SOAT-SE' AS product, f.claim_no, f.claim_year, f.account_no,
       coalesce(l.seq, 0) + row_number() OVER (
         PARTITION BY f.claim_no, f.claim_year, f.account_no ORDER BY f.entered_at) AS seq,
       f.entered_at, f.queue_id, TIMESTAMP '2024-06-30 06:00:00' AS recorded_at, f.state, f.rule_id
FROM fresh f LEFT JOIN latest l USING (claim_no, claim_year, account_no)
UNION ALL
SELECT product, claim_no, claim_year, account_no, seq, entered_at, queue_id,
       TIMESTAMP '2024-06-30 06:00:00', 0, rule_id
FROM latest l WHERE queue_id = 21 AND state > 0 AND EXISTS (SELECT 1 FROM waiting)
  AND NOT EXISTS (SELECT 1 FROM waiting w WHERE w.claim_no = l.claim_no AND w.claim_year = l.claim_year
                  AND w.account_no = l.account_no)
"""
