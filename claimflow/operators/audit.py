"""Account tracing and settlement-line checks.

``account_trace`` gathers, for a set of keys, what every table says about
them; each table is reduced to one row per key before the joins, so the trace
costs a handful of shuffles whatever the number of keys.  The settlement-line
functions price tariff lines and find repeated tariffs within an analysis.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.keys import KEY_COLUMNS
from claimflow.operators.captures import valid_rows
from claimflow.operators.relational import lookup_dimension

# Tariff codes whose payments the settlement check follows.
TRACED_TARIFFS = ("70001", "70008")


def _ordered_values(df: DataFrame, value: str, alias: str) -> DataFrame:
    """Per key, ``value`` listed by ascending ``seq``."""
    agg = df.groupBy(*KEY_COLUMNS).agg(
        F.sort_array(F.collect_list(F.struct("seq", value))).alias("_l"))
    return agg.select(*KEY_COLUMNS, F.transform("_l", lambda s: s[value]).alias(alias))


def account_trace(keys: DataFrame, accounts: DataFrame, work_queue: DataFrame,
                  registry: DataFrame, queue_history: DataFrame, status_history: DataFrame,
                  status_codes: DataFrame, product: str) -> DataFrame:
    """One row per key: account status and filing, capture rows, registry state,
    queue ids in history order and status codes in history order."""
    keys = keys.select(*KEY_COLUMNS).distinct()
    acc = accounts.select(*KEY_COLUMNS, "status_code", "filed_at").dropDuplicates(KEY_COLUMNS)
    # Capture rows are counted per key before the join: the count is a partial aggregate, so a
    # key that holds a large share of every capture costs one row per map task.
    caps = (valid_rows(work_queue.select("key_text")).groupBy(*KEY_COLUMNS)
            .agg(F.count(F.lit(1)).alias("capture_rows")).join(keys, KEY_COLUMNS, "left_semi"))
    reg = registry.filter(F.col("product") == product).select(
        *KEY_COLUMNS, F.col("state").alias("registry_state"))
    qh = queue_history.filter(F.col("product") == product).join(keys, KEY_COLUMNS, "left_semi")
    sh = status_history.filter(F.col("product") == product).join(keys, KEY_COLUMNS, "left_semi")
    sh = lookup_dimension(sh, status_codes.select("status_id", "status_code"), "status_id", "left")
    queues = _ordered_values(qh, "queue_id", "queues")
    statuses = _ordered_values(sh, "status_code", "statuses")
    out = (keys.join(acc, KEY_COLUMNS, "left").join(caps, KEY_COLUMNS, "left")
           .join(reg, KEY_COLUMNS, "left").join(queues, KEY_COLUMNS, "left")
           .join(statuses, KEY_COLUMNS, "left"))
    return out.select(
        *KEY_COLUMNS, "status_code", "filed_at",
        F.coalesce("capture_rows", F.lit(0).cast("bigint")).alias("capture_rows"),
        "registry_state",
        F.coalesce("queues", F.array().cast("array<int>")).alias("queues"),
        F.coalesce("statuses", F.array().cast("array<string>")).alias("statuses"))


def _code() -> Column:
    """Tariff code as it is compared: without trailing spaces."""
    return F.rtrim(F.col("tariff_code"))


def _lines_of_analyses(lines: DataFrame, analyses: DataFrame, *extra: str) -> DataFrame:
    an = analyses.select(*KEY_COLUMNS, "analysis_id", "payment_id", *extra)
    return lines.join(an, "analysis_id", "inner")


def tariff_payments(lines: DataFrame, analyses: DataFrame, payments: DataFrame,
                    tariffs: Sequence[str] = TRACED_TARIFFS) -> DataFrame:
    """Payment amount, date and document of each settlement line with a traced tariff."""
    traced = _lines_of_analyses(lines.filter(_code().isin(*tariffs)), analyses)
    pay = payments.select("payment_id", "amount", "paid_at", "document_no")
    return traced.join(pay, "payment_id", "inner").select(
        *KEY_COLUMNS, "line_id", "analysis_id", "tariff_code", "payment_id", "amount", "paid_at",
        "document_no")


def duplicate_tariffs(lines: DataFrame, analyses: DataFrame,
                      tariffs: Sequence[str] | None = TRACED_TARIFFS) -> DataFrame:
    """Tariff codes billed more than once within one analysis (``None``: any code).

    Lines are counted per analysis and code with a partial aggregate, so an
    analysis with very many lines never gathers them in one task.
    """
    picked = lines if tariffs is None else lines.filter(_code().isin(*tariffs))
    return (_lines_of_analyses(picked, analyses)
            .groupBy(*KEY_COLUMNS, "analysis_id", _code().alias("tariff_code"))
            .agg(F.count(F.lit(1)).alias("times"))
            .filter(F.col("times") > 1))


def disallowed_amount(lines: DataFrame, analyses: DataFrame,
                      tariffs: Sequence[str] | None = TRACED_TARIFFS) -> DataFrame:
    """Billed (unit price times quantity) and disallowed (billed minus payable) per line.

    With the analysis's settlement time.  ``tariffs`` restricts the codes
    (``None``: every line).  A NULL price, quantity or payable gives NULL.
    """
    picked = lines if tariffs is None else lines.filter(_code().isin(*tariffs))
    priced = _lines_of_analyses(picked, analyses, "settled_at")
    billed = (F.col("unit_price") * F.col("quantity")).cast("decimal(18,2)")
    return priced.select(*KEY_COLUMNS, "line_id", "analysis_id", "tariff_code",
                         billed.alias("billed"), "payable",
                         (billed - F.col("payable")).cast("decimal(18,2)").alias("disallowed"),
                         "settled_at")


def claimant_billing_audit(lines: DataFrame, analyses: DataFrame, accounts: DataFrame) -> DataFrame:
    """Lines, repeated lines and amounts per claimant and tariff code.

    Lines are summed per analysis and code before any join, so a claimant that bills a large
    share of all lines brings one row per analysis and code.  A line with a NULL price, quantity
    or payable counts as a line but adds to no amount.
    """
    billed = F.col("unit_price") * F.col("quantity")
    complete = billed.isNotNull() & F.col("payable").isNotNull()
    code = F.upper(_code())

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,2)")

    per_analysis = lines.groupBy("analysis_id", code.alias("tariff_code")).agg(
        F.count(F.lit(1)).alias("n"), total(F.when(complete, billed)).alias("b"),
        total(F.when(complete, F.col("payable"))).alias("p"))
    owners = accounts.groupBy(*KEY_COLUMNS).agg(F.min("claimant_id").alias("claimant_id"))
    rows = (per_analysis.join(analyses.select("analysis_id", *KEY_COLUMNS), "analysis_id")
            .join(owners, KEY_COLUMNS, "left").groupBy("claimant_id", "tariff_code")
            .agg(F.sum("n").alias("lines"),
                 F.sum(F.when(F.col("tariff_code").isNotNull(), F.col("n") - 1).otherwise(0)).alias("repeated_lines"),
                 total(F.col("b")).alias("billed"), total(F.col("p")).alias("payable")))
    return rows.withColumn("disallowed", (F.col("billed") - F.col("payable")).cast("decimal(38,2)"))
