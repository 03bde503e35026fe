"""Account status jobs: each takes ``(spark, root)`` and returns a DataFrame.

The ``*_SQL`` constants restate the fixed-output jobs as standalone SQL over
tables registered under their names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.keys import KEY_COLUMNS
from claimflow.operators import status
from claimflow.operators.publish import current_view
from claimflow.operators.relational import key_intersection
from claimflow.plans.defaults import APE, AS_OF, SOAT
from claimflow.sources.tables import Tables
from claimflow.sources.versions import publish_changes, publish_table

PK = ["product", *KEY_COLUMNS]


def account_payments(spark: SparkSession, root: str) -> DataFrame:
    """Active-claim accounts by analysis, with payment (void payments dropped)."""
    t = Tables(spark, root)
    return status.account_payments(t.claim_accounts, t.account_analyses, t.disbursements).select(
        *KEY_COLUMNS, "analysis_id", "document_at", "payment_id", "paid_at", "payment_state")


def first_analysis_document(spark: SparkSession, root: str) -> DataFrame:
    """Per account, its lowest analysis id and that analysis's document date."""
    t = Tables(spark, root)
    return status.first_analysis_document(t.claim_accounts, t.account_analyses)


def earliest_migrated_filing(spark: SparkSession, root: str) -> DataFrame:
    """Per account, the earliest filing among migrated accounts of the same invoice and claimant."""
    return status.earliest_migrated_filing(Tables(spark, root).claim_accounts)


def earliest_nf_filing(spark: SparkSession, root: str) -> DataFrame:
    """Per account, the earliest NF filing with the same invoice and notice time."""
    t = Tables(spark, root)
    return status.earliest_nf_filing(t.claim_accounts, t.nf_accounts)


def effective_dates(spark: SparkSession, root: str, *, product: str = SOAT) -> DataFrame:
    """Per account, effective filing and notice dates and the corrected notice."""
    t = Tables(spark, root)
    return status.effective_dates(t.claim_accounts, t.account_analyses, t.nf_accounts,
                                  soat=(product == SOAT))


def last_document_date(spark: SparkSession, root: str, *, product: str = SOAT) -> DataFrame:
    """Per active account and analysis, the last document date before payment."""
    t = Tables(spark, root)
    return status.last_document_date(t.claim_accounts, t.account_analyses, t.disbursements,
                                     t.nf_accounts, soat=(product == SOAT))


def status_refresh_nf(spark: SparkSession, root: str) -> DataFrame:
    """Status rows of every NF account under its tracked key."""
    return status.account_status_nf(Tables(spark, root).nf_accounts)


def load_nf_status(spark: SparkSession, root: str, *, as_of: dt.datetime = AS_OF,
                   out: str | None = None) -> DataFrame:
    """NF status rows to append for tracked NF keys whose status changed."""
    t = Tables(spark, root)
    tracked = t.tracked_accounts.filter(F.col("product") == SOAT).select(*KEY_COLUMNS)
    derived = key_intersection(status.account_status_nf(t.nf_accounts), tracked)
    appended = status.load_status(t.status_history, derived, t.status_codes, SOAT, as_of,
                                  per_analysis=False)
    rows = appended.select(*PK, *status.STATUS_VALUE_COLUMNS, "recorded_at", "state", "seq")
    return publish_changes(spark, "load_nf_status", root, rows,
                           lambda new: t.status_history.unionByName(new), out)


def derive_status(registry: DataFrame, statuses: DataFrame, accounts: DataFrame,
                  analyses: DataFrame, payments: DataFrame, nf_accounts: DataFrame | None,
                  product: str, feed: DataFrame | None = None) -> DataFrame:
    """Status feed rows for every key a refresh covers (NF keys too, for SOAT).

    ``feed`` is the feed of all accounts, if it was derived before.
    """
    soat = product == SOAT
    keys = status.refresh_keys(registry, statuses, product)
    rows = (status.account_status(accounts, analyses, payments, nf_accounts, soat, keys) if feed is None
            else key_intersection(feed, keys))
    if soat and nf_accounts is not None:
        nf_keys = status.nf_refresh_keys(registry, product)
        rows = rows.unionByName(
            status.account_status_nf(nf_accounts).join(nf_keys, KEY_COLUMNS, "left_semi"))
    return rows


def status_refresh(spark: SparkSession, root: str, product: str,
                   as_of: dt.datetime = AS_OF, out: str | None = None) -> DataFrame:
    """Status rows appended after deriving every eligible key of ``product``.

    The status history with these rows is written as the next version under ``out``.
    """
    t = Tables(spark, root)
    nf = t.nf_accounts if product == SOAT else None
    derived = derive_status(t.tracked_accounts, t.status_history, t.claim_accounts,
                            t.account_analyses, t.disbursements, nf, product)
    appended = status.load_status(t.status_history, derived, t.status_codes, product, as_of,
                                  per_analysis=True)
    return publish_changes(spark, "status_refresh", root, appended,
                           lambda new: t.status_history.unionByName(new), out)


def status_refresh_soat(spark: SparkSession, root: str, **kw) -> DataFrame:
    """SOAT status rows to append (formal and NF accounts)."""
    return status_refresh(spark, root, SOAT, **kw)


def status_refresh_ape(spark: SparkSession, root: str, **kw) -> DataFrame:
    """APE status rows to append."""
    return status_refresh(spark, root, APE, **kw)


def refresh_current_view(spark: SparkSession, root: str, *, product: str = SOAT,
                         out: str | None = None) -> DataFrame:
    """Each tracked account of the product with its latest queue and status."""
    t = Tables(spark, root)
    view = current_view(t.tracked_accounts, t.queue_history, t.status_history, t.status_codes, product)
    return publish_table(spark, "refresh_current_view", root, view, out)


# --- Standalone SQL statements of the fixed-output jobs. ---

_FIRST_ANALYSIS = """
first_an AS (
  SELECT a.claim_no, a.claim_year, a.account_no, a.analysis_id AS first_analysis_id,
         a.document_at AS first_document_at
  FROM account_analyses a
  WHERE a.analysis_id = (SELECT min(b.analysis_id) FROM account_analyses b
                         WHERE b.claim_no = a.claim_no AND b.claim_year = a.claim_year
                           AND b.account_no = a.account_no))"""

ACCOUNT_PAYMENTS_SQL = """
SELECT c.claim_no, c.claim_year, c.account_no, a.analysis_id, a.document_at, a.payment_id,
       d.paid_at, d.state AS payment_state
FROM claim_accounts c
LEFT JOIN account_analyses a USING (claim_no, claim_year, account_no)
LEFT JOIN disbursements d ON d.payment_id = a.payment_id
WHERE upper(trim(c.claim_state)) = 'A' AND (d.state IS NULL OR d.state <> 7)
"""

FIRST_ANALYSIS_DOCUMENT_SQL = f"""
WITH {_FIRST_ANALYSIS}
SELECT c.claim_no, c.claim_year, c.account_no, f.first_analysis_id, f.first_document_at
FROM claim_accounts c LEFT JOIN first_an f USING (claim_no, claim_year, account_no)
"""

EARLIEST_MIGRATED_FILING_SQL = """
SELECT c.claim_no, c.claim_year, c.account_no,
       (SELECT min(b.filed_at) FROM claim_accounts b
        WHERE b.objection = 'OB27' AND b.invoice_no = c.invoice_no
          AND b.claimant_id = c.claimant_id) AS migrated_filed_at
FROM claim_accounts c
"""

EARLIEST_NF_FILING_SQL = """
SELECT c.claim_no, c.claim_year, c.account_no,
       (SELECT min(n.filed_at) FROM nf_accounts n
        WHERE n.invoice_no = c.invoice_no AND n.notice_at = c.notice_at) AS nf_filed_at
FROM claim_accounts c
"""


def _effective_cte(soat: bool) -> str:
    filing = ("CASE WHEN f1 IS NULL THEN nff WHEN nff IS NULL THEN f1 "
              "WHEN nff < f1 THEN nff ELSE f1 END") if soat else "f1"
    late = "na" if soat else "filing"
    return f"""
{_FIRST_ANALYSIS},
eb AS (
  SELECT c.claim_no, c.claim_year, c.account_no, c.claim_state, c.status_code, c.objection,
         c.response_at, c.notice_at AS na, c.filed_at AS fa, c.client_notice_at AS cna,
         f.first_document_at AS fd,
         (SELECT min(b.filed_at) FROM claim_accounts b WHERE b.objection = 'OB27'
            AND b.invoice_no = c.invoice_no AND b.claimant_id = c.claimant_id) AS mig,
         (SELECT min(n.filed_at) FROM nf_accounts n WHERE n.invoice_no = c.invoice_no
            AND n.notice_at = c.notice_at) AS nff
  FROM claim_accounts c LEFT JOIN first_an f USING (claim_no, claim_year, account_no)),
e1 AS (SELECT *, coalesce(cna, fd, na) AS n0 FROM eb),
e2 AS (SELECT *, CASE WHEN n0 > fa THEN na ELSE n0 END AS n1, coalesce(mig, fa) AS f1 FROM e1),
e3 AS (SELECT *, {filing} AS filing FROM e2),
e4 AS (SELECT *, CASE WHEN CAST(n1 AS DATE) > CAST(filing AS DATE) THEN {late} ELSE n1 END AS n2
       FROM e3),
eff AS (
  SELECT *,
    CASE WHEN date_diff('day', CAST(n2 AS DATE), CAST(na AS DATE)) > 6 THEN na ELSE n2 END AS notice_eff,
    CASE WHEN date_diff('day', CAST(n1 AS DATE), CAST(na AS DATE)) > 6 THEN na ELSE n1 END AS n3
  FROM e4)"""


EFFECTIVE_DATES_SQL = f"""
WITH {_effective_cte(True)}
SELECT claim_no, claim_year, account_no, filing AS filing_at, notice_eff AS notice_at, n3 AS n3_at
FROM eff
"""

LAST_DOCUMENT_DATE_SQL = f"""
WITH {_effective_cte(True)},
r AS (
  SELECT e.claim_no, e.claim_year, e.account_no, a.analysis_id, e.notice_eff, d.paid_at,
         a.document_at AS c1, e.response_at AS c2, e.n3 AS c3
  FROM eff e
  LEFT JOIN account_analyses a USING (claim_no, claim_year, account_no)
  LEFT JOIN disbursements d ON d.payment_id = a.payment_id
  WHERE upper(trim(e.claim_state)) = 'A' AND (d.state IS NULL OR d.state <> 7)),
g AS (
  SELECT *,
    date_diff('day', CAST(c1 AS DATE), CAST(paid_at AS DATE)) AS g1,
    date_diff('day', CAST(c2 AS DATE), CAST(paid_at AS DATE)) AS g2,
    date_diff('day', CAST(c3 AS DATE), CAST(paid_at AS DATE)) AS g3
  FROM r)
SELECT claim_no, claim_year, account_no, analysis_id,
  coalesce(
    CASE WHEN g1 >= 0 AND (g2 IS NULL OR g2 < 0 OR g1 <= g2) AND (g3 IS NULL OR g3 < 0 OR g1 <= g3) THEN c1
         WHEN g2 >= 0 AND (g3 IS NULL OR g3 < 0 OR g2 <= g3) THEN c2
         WHEN g3 >= 0 THEN c3 END,
    notice_eff) AS last_document_at
FROM g
"""

STATUS_REFRESH_NF_SQL = """
SELECT claim_no + 10000000 AS claim_no, claim_year, account_no, status_code, notice_at, filed_at,
       notice_at AS last_document_at, coalesce(objection, '') AS objection,
       CAST(0 AS BIGINT) AS analysis_id, coalesce(paid_at, TIMESTAMP '1970-01-01 00:00:00') AS paid_at,
       0 AS payment_state
FROM nf_accounts
"""

LOAD_NF_STATUS_SQL = """
WITH codes AS (SELECT lower(rtrim(status_code)) AS code, min(status_id) AS status_id
               FROM status_codes GROUP BY 1),
d AS (
  SELECT n.claim_no + 10000000 AS claim_no, n.claim_year, n.account_no, c.status_id,
         n.notice_at, n.filed_at, n.notice_at AS last_document_at,
         coalesce(n.objection, '') AS objection, CAST(0 AS BIGINT) AS analysis_id,
         coalesce(n.paid_at, TIMESTAMP '1970-01-01 00:00:00') AS paid_at, 0 AS payment_state
  FROM nf_accounts n LEFT JOIN codes c ON c.code = lower(rtrim(n.status_code))
  WHERE EXISTS (SELECT 1 FROM tracked_accounts t WHERE t.product = 'SOAT-SE'
      AND t.claim_no = n.claim_no + 10000000 AND t.claim_year = n.claim_year
      AND t.account_no = n.account_no)),
hist AS (SELECT * FROM status_history WHERE product = 'SOAT-SE'),
top AS (SELECT claim_no, claim_year, account_no, max(seq) AS top FROM hist GROUP BY ALL),
latest AS (SELECT h.* FROM hist h JOIN top USING (claim_no, claim_year, account_no)
           WHERE h.seq = top.top)
SELECT 'SOAT-SE' AS product, d.claim_no, d.claim_year, d.account_no, d.status_id, d.notice_at,
       d.filed_at, d.last_document_at, d.objection, d.analysis_id, d.paid_at, d.payment_state,
       TIMESTAMP '2024-06-30 06:00:00' AS recorded_at, 1 AS state,
       coalesce(top.top, 0) + 1 AS seq
FROM d
LEFT JOIN latest l USING (claim_no, claim_year, account_no)
LEFT JOIN top USING (claim_no, claim_year, account_no)
WHERE l.seq IS NULL OR NOT (
  d.status_id IS NOT DISTINCT FROM l.status_id AND d.notice_at IS NOT DISTINCT FROM l.notice_at
  AND d.filed_at IS NOT DISTINCT FROM l.filed_at
  AND d.last_document_at IS NOT DISTINCT FROM l.last_document_at
  AND d.objection IS NOT DISTINCT FROM l.objection AND d.analysis_id IS NOT DISTINCT FROM l.analysis_id
  AND d.paid_at IS NOT DISTINCT FROM l.paid_at AND d.payment_state IS NOT DISTINCT FROM l.payment_state)
"""

REFRESH_CURRENT_VIEW_SQL = """
WITH q AS (SELECT * FROM queue_history o WHERE o.seq = (SELECT max(i.seq) FROM queue_history i
             WHERE i.product = o.product AND i.claim_no = o.claim_no
               AND i.claim_year = o.claim_year AND i.account_no = o.account_no)),
s AS (SELECT * FROM status_history o WHERE o.seq = (SELECT max(i.seq) FROM status_history i
             WHERE i.product = o.product AND i.claim_no = o.claim_no
               AND i.claim_year = o.claim_year AND i.account_no = o.account_no))
SELECT t.product, t.claim_no, t.claim_year, t.account_no, t.state AS registry_state,
       q.queue_id, q.entered_at, q.state AS queue_state, s.status_id, c.status_code,
       s.notice_at, s.filed_at, s.last_document_at, s.paid_at
FROM tracked_accounts t
LEFT JOIN q ON q.product = t.product AND q.claim_no = t.claim_no AND q.claim_year = t.claim_year
           AND q.account_no = t.account_no
LEFT JOIN s ON s.product = t.product AND s.claim_no = t.claim_no AND s.claim_year = t.claim_year
           AND s.account_no = t.account_no
LEFT JOIN status_codes c ON c.status_id = s.status_id
WHERE t.product = 'SOAT-SE'
"""


def _status_refresh_sql(product: str) -> str:
    soat = product == SOAT
    nf_rows = """
  UNION ALL
  SELECT n.claim_no + 10000000, n.claim_year, n.account_no, n.status_code, n.notice_at,
         n.filed_at, n.notice_at, coalesce(n.objection, ''), CAST(0 AS BIGINT),
         coalesce(n.paid_at, TIMESTAMP '1970-01-01 00:00:00'), 0
  FROM nf_accounts n
  WHERE EXISTS (SELECT 1 FROM tracked_accounts t WHERE t.product = 'SOAT-SE'
                  AND t.claim_no = n.claim_no + 10000000 AND t.claim_year = n.claim_year
                  AND t.account_no = n.account_no AND t.state NOT IN (2, 3))""" if soat else ""
    return f"""
WITH {_effective_cte(soat)},
r AS (
  SELECT e.claim_no, e.claim_year, e.account_no, e.status_code, e.objection, e.notice_eff,
         e.filing, a.analysis_id, d.paid_at, d.state AS payment_state,
         a.document_at AS c1, e.response_at AS c2, e.n3 AS c3
  FROM eff e
  LEFT JOIN account_analyses a USING (claim_no, claim_year, account_no)
  LEFT JOIN disbursements d ON d.payment_id = a.payment_id
  WHERE upper(trim(e.claim_state)) = 'A' AND (d.state IS NULL OR d.state <> 7)),
g AS (
  SELECT *,
    date_diff('day', CAST(c1 AS DATE), CAST(paid_at AS DATE)) AS g1,
    date_diff('day', CAST(c2 AS DATE), CAST(paid_at AS DATE)) AS g2,
    date_diff('day', CAST(c3 AS DATE), CAST(paid_at AS DATE)) AS g3
  FROM r),
due AS (
  SELECT * FROM tracked_accounts t
  WHERE t.product = '{product}' AND t.claim_no < 10000000
    AND (t.state NOT IN (2, 3, 25)
         OR (t.state IN (2, 3) AND NOT EXISTS (
               SELECT 1 FROM status_history s WHERE s.product = t.product
                 AND s.claim_no = t.claim_no AND s.claim_year = t.claim_year
                 AND s.account_no = t.account_no)))),
derived (claim_no, claim_year, account_no, status_code, notice_at, filed_at, last_document_at,
         objection, analysis_id, paid_at, payment_state) AS (
  SELECT DISTINCT claim_no, claim_year, account_no, status_code, notice_eff, filing,
    coalesce(
      CASE WHEN g1 >= 0 AND (g2 IS NULL OR g2 < 0 OR g1 <= g2) AND (g3 IS NULL OR g3 < 0 OR g1 <= g3) THEN c1
           WHEN g2 >= 0 AND (g3 IS NULL OR g3 < 0 OR g2 <= g3) THEN c2
           WHEN g3 >= 0 THEN c3 END,
      notice_eff),
    coalesce(objection, ''), coalesce(analysis_id, 0),
    coalesce(paid_at, TIMESTAMP '1970-01-01 00:00:00'), coalesce(payment_state, 0)
  FROM g
  WHERE EXISTS (SELECT 1 FROM due WHERE due.claim_no = g.claim_no
                  AND due.claim_year = g.claim_year AND due.account_no = g.account_no){nf_rows}),
codes AS (SELECT lower(rtrim(status_code)) AS code, min(status_id) AS status_id
          FROM status_codes GROUP BY 1),
d AS (SELECT x.*, c.status_id FROM derived x LEFT JOIN codes c ON c.code = lower(rtrim(x.status_code))),
hist AS (SELECT * FROM status_history WHERE product = '{product}'),
changed AS (
  SELECT d.* FROM d
  WHERE NOT EXISTS (
    SELECT 1 FROM hist l
    WHERE l.claim_no = d.claim_no AND l.claim_year = d.claim_year AND l.account_no = d.account_no
      AND l.analysis_id = d.analysis_id
      AND l.seq = (SELECT max(i.seq) FROM hist i WHERE i.claim_no = l.claim_no
                     AND i.claim_year = l.claim_year AND i.account_no = l.account_no
                     AND i.analysis_id = l.analysis_id)
      AND d.status_id IS NOT DISTINCT FROM l.status_id
      AND d.notice_at IS NOT DISTINCT FROM l.notice_at
      AND d.filed_at IS NOT DISTINCT FROM l.filed_at
      AND NOT coalesce(d.last_document_at > l.last_document_at, false)
      AND d.objection IS NOT DISTINCT FROM l.objection
      AND d.paid_at IS NOT DISTINCT FROM l.paid_at
      AND d.payment_state IS NOT DISTINCT FROM l.payment_state))
SELECT '{product}' AS product, claim_no, claim_year, account_no,
       coalesce((SELECT max(seq) FROM hist h WHERE h.claim_no = changed.claim_no
                   AND h.claim_year = changed.claim_year AND h.account_no = changed.account_no), 0)
         + row_number() OVER (PARTITION BY claim_no, claim_year, account_no ORDER BY analysis_id) AS seq,
       status_id, notice_at, filed_at, last_document_at, objection, analysis_id, paid_at,
       payment_state, TIMESTAMP '2024-06-30 06:00:00' AS recorded_at, 1 AS state
FROM changed
"""


STATUS_REFRESH_SOAT_SQL = _status_refresh_sql(SOAT)
STATUS_REFRESH_APE_SQL = _status_refresh_sql(APE)
