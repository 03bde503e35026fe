"""Account status derivation: reconciling notice, filing, document and payment dates.

For every account and settlement analysis the status feed needs an effective
notice date, an effective filing date and the last document date before
payment.  They combine five sources: the account itself, its first analysis,
migrated twin accounts (objection ``OB27``) sharing invoice and claimant, NF
accounts sharing invoice and notice time, and the payment of each analysis.

Every side input is aggregated to one row per join key before it is joined,
so a hot invoice or payment never multiplies rows.  All date logic is plain
Column arithmetic; a NULL comparison takes the "else" branch, as in SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.dates import EPOCH_TS, days_between, wall_clock
from claimflow.functions.keys import KEY_COLUMNS, is_nf, nf_tracked_claim
from claimflow.operators.history import LEGAL, MANAGED, PK, RETIRED, of_product
from claimflow.operators.relational import (fetch_by_keys, key_intersection, latest_per_key, left_join_present_keys,
                                            lookup_dimension, next_sequence)

# Payment state of a voided disbursement.
VOID_PAYMENT = 7
MIGRATED_OBJECTION = "OB27"
# Days a notice date may precede the recorded notice before it is replaced.
NOTICE_TOLERANCE_DAYS = 6

STATUS_VALUE_COLUMNS = ["status_id", "notice_at", "filed_at", "last_document_at", "objection",
                        "analysis_id", "paid_at", "payment_state"]
STATUS_HISTORY_COLUMNS = [*PK, "seq", *STATUS_VALUE_COLUMNS, "recorded_at", "state"]
DERIVED_COLUMNS = [*KEY_COLUMNS, "status_code", "notice_at", "filed_at", "last_document_at",
                   "objection", "analysis_id", "paid_at", "payment_state"]


def active_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts whose claim is active (state ``A``, any case, spaces ignored)."""
    return accounts.filter(F.upper(F.trim(F.col("claim_state"))) == "A")


def account_payments(accounts: DataFrame, analyses: DataFrame, payments: DataFrame,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per active account and analysis, with its payment.

    Accounts without analyses keep one row with NULL analysis columns; rows
    whose payment is void (state 7) drop.  ``keep`` carries extra account
    columns along.
    """
    acc = active_accounts(accounts).select(*KEY_COLUMNS, *keep)
    an = analyses.select(*KEY_COLUMNS, "analysis_id", "document_at", "payment_id")
    pay = payments.select("payment_id", "paid_at", F.col("state").alias("payment_state"))
    # Unpaid analyses (NULL payment id) skip the payment lookup's shuffle.
    return (left_join_present_keys(acc.join(an, KEY_COLUMNS, "left"), pay, ["payment_id"])
            .filter(F.col("payment_state").isNull() | (F.col("payment_state") != VOID_PAYMENT))
            .select(*KEY_COLUMNS, *keep, "analysis_id", "document_at", "payment_id", "paid_at",
                    "payment_state"))


def first_analysis(analyses: DataFrame) -> DataFrame:
    """Per key, the lowest analysis id and its document date (even a NULL one)."""
    first = analyses.groupBy(*KEY_COLUMNS).agg(
        F.min(F.struct("analysis_id", "document_at")).alias("_f"))
    return first.select(*KEY_COLUMNS, F.col("_f.analysis_id").alias("first_analysis_id"),
                        F.col("_f.document_at").alias("first_document_at"))


def first_analysis_document(accounts: DataFrame, analyses: DataFrame) -> DataFrame:
    """Every account with its first analysis id and document date (NULL without one)."""
    return accounts.select(*KEY_COLUMNS).join(first_analysis(analyses), KEY_COLUMNS, "left")


def migrated_filings(accounts: DataFrame) -> DataFrame:
    """Earliest filing of migrated accounts per ``(invoice_no, claimant_id)``."""
    return (accounts.filter((F.col("objection") == MIGRATED_OBJECTION)
                            & F.col("invoice_no").isNotNull() & F.col("claimant_id").isNotNull())
            .groupBy("invoice_no", "claimant_id")
            .agg(F.min("filed_at").alias("migrated_filed_at")))


def earliest_migrated_filing(accounts: DataFrame) -> DataFrame:
    """Per account, the earliest filing among migrated twins (same invoice, claimant)."""
    return left_join_present_keys(accounts.select(*KEY_COLUMNS, "invoice_no", "claimant_id"),
                                  migrated_filings(accounts), ["invoice_no", "claimant_id"]
                                  ).select(*KEY_COLUMNS, "migrated_filed_at")


def nf_filings(nf_accounts: DataFrame) -> DataFrame:
    """Earliest NF filing per ``(invoice_no, notice_at)``."""
    return (nf_accounts.filter(F.col("invoice_no").isNotNull() & F.col("notice_at").isNotNull())
            .groupBy("invoice_no", "notice_at").agg(F.min("filed_at").alias("nf_filed_at")))


def earliest_nf_filing(accounts: DataFrame, nf_accounts: DataFrame) -> DataFrame:
    """Per account, the earliest NF filing with the same invoice and notice time."""
    return left_join_present_keys(accounts.select(*KEY_COLUMNS, "invoice_no", "notice_at"),
                                  nf_filings(nf_accounts), ["invoice_no", "notice_at"]
                                  ).select(*KEY_COLUMNS, "nf_filed_at")


def with_effective_dates(accounts: DataFrame, analyses: DataFrame,
                         nf_accounts: DataFrame | None, soat: bool, keys: DataFrame | None = None) -> DataFrame:
    """Accounts (those of ``keys`` only, if given) with ``filing_at``, ``effective_notice_at`` and ``n3_at`` added.

    * ``n0``: client notice, else the first analysis's document, else notice.
    * ``n1``: the notice when ``n0`` is after the filing, else ``n0``.
    * filing: the migrated twins' earliest filing if any, else the own filing;
      SOAT also takes an earlier NF filing.
    * ``n2``: when ``n1`` falls on a later day than the filing, the notice
      (SOAT) or the filing (APE); else ``n1``.
    * effective notice: the notice when ``n2`` is more than six days earlier.
    * ``n3``: the same tolerance applied to ``n1``; it feeds the last document.
    """
    twins = accounts
    if keys is not None:
        accounts, analyses = key_intersection(accounts, keys), key_intersection(analyses, keys)
        twins = fetch_by_keys(twins, accounts, ["invoice_no", "claimant_id"])
        if nf_accounts is not None:
            nf_accounts = fetch_by_keys(nf_accounts, accounts, ["invoice_no", "notice_at"])
    # Invoice, claimant and notice may be NULL on many accounts; those rows skip the
    # twin lookups instead of all landing in one shuffle task.
    acc = left_join_present_keys(
        accounts.join(first_analysis(analyses).drop("first_analysis_id"), KEY_COLUMNS, "left"),
        migrated_filings(twins), ["invoice_no", "claimant_id"])
    if soat and nf_accounts is not None:
        acc = left_join_present_keys(acc, nf_filings(nf_accounts), ["invoice_no", "notice_at"])
    else:
        acc = acc.withColumn("nf_filed_at", F.lit(None).cast("timestamp_ntz"))
    notice = F.col("notice_at")
    n0 = F.coalesce(F.col("client_notice_at"), F.col("first_document_at"), notice)
    n1 = F.when(n0 > F.col("filed_at"), notice).otherwise(n0)
    f1 = F.coalesce(F.col("migrated_filed_at"), F.col("filed_at"))
    filing = F.least(f1, F.col("nf_filed_at")) if soat else f1
    acc = acc.withColumn("_n1", n1).withColumn("filing_at", filing)
    n2 = (F.when(F.to_date("_n1") > F.to_date("filing_at"), notice if soat else F.col("filing_at"))
          .otherwise(F.col("_n1")))
    tol = F.lit(NOTICE_TOLERANCE_DAYS)
    acc = acc.withColumn("_n2", n2)
    return (acc.withColumn("effective_notice_at",
                           F.when(days_between("_n2", notice) > tol, notice).otherwise(F.col("_n2")))
            .withColumn("n3_at", F.when(days_between("_n1", notice) > tol, notice)
                        .otherwise(F.col("_n1")))
            .drop("_n1", "_n2", "first_document_at", "migrated_filed_at", "nf_filed_at"))


def effective_dates(accounts: DataFrame, analyses: DataFrame, nf_accounts: DataFrame | None,
                    soat: bool) -> DataFrame:
    """Per account: effective filing, effective notice and the corrected notice ``n3``."""
    return with_effective_dates(accounts, analyses, nf_accounts, soat).select(
        *KEY_COLUMNS, "filing_at", F.col("effective_notice_at").alias("notice_at"), "n3_at")


def nearest_before_payment(candidates: list[Column], paid_at: Column) -> Column:
    """The candidate closest on or before the payment day; ties go in list order.

    Each candidate becomes ``(gap, priority, value)``; NULL gaps and negative
    gaps are filtered out and the smallest struct wins.  NULL when unpaid.
    """
    structs = [F.struct(F.datediff(F.to_date(paid_at), F.to_date(c)).alias("gap"),
                        F.lit(i).alias("prio"), c.alias("at")) for i, c in enumerate(candidates)]
    best = F.array_min(F.filter(F.array(*structs), lambda s: s["gap"] >= 0))
    return best["at"]


def status_rows(accounts: DataFrame, analyses: DataFrame, payments: DataFrame,
                nf_accounts: DataFrame | None, soat: bool, keys: DataFrame | None = None) -> DataFrame:
    """Per active account and analysis: dates plus ``last_document_at`` (before defaults)."""
    eff = with_effective_dates(accounts, analyses, nf_accounts, soat, keys)
    if keys is not None:
        analyses = key_intersection(analyses, keys)
    rows = account_payments(eff, analyses, payments,
                            keep=("status_code", "objection", "response_at", "filing_at",
                                  "effective_notice_at", "n3_at"))
    nearest = nearest_before_payment([F.col("document_at"), F.col("response_at"), F.col("n3_at")],
                                     F.col("paid_at"))
    return rows.withColumn("last_document_at", F.coalesce(nearest, F.col("effective_notice_at")))


def last_document_date(accounts: DataFrame, analyses: DataFrame, payments: DataFrame,
                       nf_accounts: DataFrame | None, soat: bool) -> DataFrame:
    """Per active account and analysis, the last document date before payment."""
    return status_rows(accounts, analyses, payments, nf_accounts, soat).select(
        *KEY_COLUMNS, "analysis_id", "last_document_at")


def account_status(accounts: DataFrame, analyses: DataFrame, payments: DataFrame,
                   nf_accounts: DataFrame | None, soat: bool, keys: DataFrame | None = None) -> DataFrame:
    """The status feed: one row per active account and analysis, defaults filled.

    With ``keys`` only those accounts are derived; of the others, only their migrated and NF twins are read.
    """
    rows = status_rows(accounts, analyses, payments, nf_accounts, soat, keys)
    return rows.select(
        *KEY_COLUMNS, "status_code", F.col("effective_notice_at").alias("notice_at"),
        F.col("filing_at").alias("filed_at"), "last_document_at",
        F.coalesce(F.col("objection"), F.lit("")).alias("objection"),
        F.coalesce(F.col("analysis_id"), F.lit(0).cast("bigint")).alias("analysis_id"),
        F.coalesce(F.col("paid_at"), wall_clock(EPOCH_TS)).alias("paid_at"),
        F.coalesce(F.col("payment_state"), F.lit(0)).alias("payment_state"),
    ).distinct()


def account_status_nf(nf_accounts: DataFrame) -> DataFrame:
    """Status rows of NF accounts under their tracked (offset) key.

    The notice date doubles as the last document; NF accounts have no analysis
    or payment state.
    """
    return nf_accounts.select(
        nf_tracked_claim("claim_no").alias("claim_no"), "claim_year", "account_no", "status_code",
        "notice_at", "filed_at", F.col("notice_at").alias("last_document_at"),
        F.coalesce(F.col("objection"), F.lit("")).alias("objection"),
        F.lit(0).cast("bigint").alias("analysis_id"),
        F.coalesce(F.col("paid_at"), wall_clock(EPOCH_TS)).alias("paid_at"),
        F.lit(0).alias("payment_state"))


def refresh_keys(registry: DataFrame, statuses: DataFrame, product: str) -> DataFrame:
    """Non-NF keys a status refresh covers: all tracked ones not managed, legal or
    retired, plus managed or legal ones that have no status yet."""
    reg = of_product(registry, product).filter(~is_nf("claim_no"))
    has_status = of_product(statuses, product).select(*KEY_COLUMNS).distinct().withColumn(
        "_has", F.lit(True))
    reg = reg.join(has_status, KEY_COLUMNS, "left")
    due = (~F.col("state").isin(MANAGED, LEGAL, RETIRED)
           | (F.col("state").isin(MANAGED, LEGAL) & F.col("_has").isNull()))
    return reg.filter(due).select(*KEY_COLUMNS)


def nf_refresh_keys(registry: DataFrame, product: str = "SOAT-SE") -> DataFrame:
    """Tracked NF keys (offset form) not managed or legal."""
    return (of_product(registry, product)
            .filter(is_nf("claim_no") & ~F.col("state").isin(MANAGED, LEGAL))
            .select(*KEY_COLUMNS))


def resolve_status_ids(derived: DataFrame, codes: DataFrame) -> DataFrame:
    """Replace ``status_code`` with ``status_id`` (case and trailing spaces ignored)."""
    norm = (codes.select(F.lower(F.rtrim("status_code")).alias("_code"), "status_id")
            .groupBy("_code").agg(F.min("status_id").alias("status_id")))
    d = derived.withColumn("_code", F.lower(F.rtrim("status_code")))
    return lookup_dimension(d, norm, "_code", "left").drop("_code", "status_code")


def load_status(statuses: DataFrame, derived: DataFrame, codes: DataFrame, product: str,
                as_of: dt.datetime, per_analysis: bool) -> DataFrame:
    """Status rows to append: derived rows that differ from the latest stored one.

    With ``per_analysis`` a derived row is compared with the latest stored row
    of the same key and analysis, and a last-document date that is not later
    than the stored one is not a change; otherwise it is compared, on every
    value, with the key's latest row.  NULL equals NULL.  New rows are numbered
    after the key's highest ``seq``, by analysis id.
    """
    hist = of_product(statuses, product)
    d = resolve_status_ids(derived, codes).withColumn("product", F.lit(product))
    match = [*PK, "analysis_id"] if per_analysis else PK
    latest = latest_per_key(hist, match).select(
        *match, *[F.col(c).alias(f"_old_{c}") for c in STATUS_VALUE_COLUMNS if c not in match],
        F.lit(True).alias("_had"))
    j = d.join(latest, match, "left")
    same = F.lit(True)
    for c in STATUS_VALUE_COLUMNS:
        if c in match:
            continue
        eq = F.col(c).eqNullSafe(F.col(f"_old_{c}"))
        if per_analysis and c == "last_document_at":
            # Only a strictly later date is a change; a stored NULL never advances.
            eq = ~F.coalesce(F.col(c) > F.col(f"_old_{c}"), F.lit(False))
        same = same & eq
    changed = j.filter(F.col("_had").isNull() | ~same).select("product", *KEY_COLUMNS,
                                                                *STATUS_VALUE_COLUMNS)
    numbered = next_sequence(hist, changed, PK, [F.col("analysis_id")])
    return numbered.select(*PK, "seq", *STATUS_VALUE_COLUMNS, wall_clock(as_of).alias("recorded_at"),
                           F.lit(1).alias("state"))
