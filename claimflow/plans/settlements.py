"""Jobs on the tariff lines of settlement analyses; each takes ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow.operators import audit
from claimflow.sources.tables import Tables


def tariff_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payment of each settlement line with a traced tariff."""
    t = Tables(spark, root)
    return audit.tariff_payments(t.settlement_lines, t.account_analyses, t.disbursements)


def duplicate_tariffs(spark: SparkSession, root: str) -> DataFrame:
    """Traced tariffs billed more than once within one analysis."""
    t = Tables(spark, root)
    return audit.duplicate_tariffs(t.settlement_lines, t.account_analyses)


def disallowed_amount(spark: SparkSession, root: str) -> DataFrame:
    """Billed and disallowed amount of each line with a traced tariff."""
    t = Tables(spark, root)
    return audit.disallowed_amount(t.settlement_lines, t.account_analyses)


def claimant_billing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Billed, payable and disallowed amounts per claimant and tariff code."""
    t = Tables(spark, root)
    return audit.claimant_billing_audit(t.settlement_lines, t.account_analyses, t.claim_accounts)


TARIFF_PAYMENTS_SQL = """
SELECT a.claim_no, a.claim_year, a.account_no, l.line_id, l.analysis_id, l.tariff_code,
       a.payment_id, d.amount, d.paid_at, d.document_no
FROM settlement_lines l JOIN account_analyses a USING (analysis_id)
JOIN disbursements d ON d.payment_id = a.payment_id
WHERE rtrim(l.tariff_code) IN ('70001', '70008')
"""

DUPLICATE_TARIFFS_SQL = """
SELECT a.claim_no, a.claim_year, a.account_no, l.analysis_id, rtrim(l.tariff_code) AS tariff_code,
       count(*) AS times
FROM settlement_lines l JOIN account_analyses a USING (analysis_id)
WHERE rtrim(l.tariff_code) IN ('70001', '70008')
GROUP BY ALL HAVING count(*) > 1
"""

DISALLOWED_AMOUNT_SQL = """
SELECT a.claim_no, a.claim_year, a.account_no, l.line_id, l.analysis_id, l.tariff_code,
       CAST(l.unit_price * l.quantity AS DECIMAL(18,2)) AS billed, l.payable,
       CAST(l.unit_price * l.quantity - l.payable AS DECIMAL(18,2)) AS disallowed, a.settled_at
FROM settlement_lines l JOIN account_analyses a USING (analysis_id)
WHERE rtrim(l.tariff_code) IN ('70001', '70008')
"""

CLAIMANT_BILLING_AUDIT_SQL = """
WITH lines AS (
  SELECT c.claimant_id, l.analysis_id, upper(rtrim(l.tariff_code)) AS tariff_code, l.unit_price * l.quantity AS b,
         l.payable AS p, row_number() OVER (PARTITION BY l.analysis_id, upper(rtrim(l.tariff_code))) AS i
  FROM settlement_lines l JOIN account_analyses a USING (analysis_id)
  LEFT JOIN (SELECT DISTINCT claim_no, claim_year, account_no, claimant_id FROM claim_accounts) c
    USING (claim_no, claim_year, account_no))
SELECT claimant_id, tariff_code, count(*) AS lines,
       count(*) FILTER (WHERE i > 1 AND tariff_code IS NOT NULL) AS repeated_lines,
       CAST(coalesce(sum(b) FILTER (WHERE p IS NOT NULL), 0) AS DECIMAL(38,2)) AS billed,
       CAST(coalesce(sum(p) FILTER (WHERE b IS NOT NULL), 0) AS DECIMAL(38,2)) AS payable,
       CAST(coalesce(sum(b - p), 0) AS DECIMAL(38,2)) AS disallowed
FROM lines GROUP BY ALL
"""
