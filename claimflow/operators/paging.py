"""Work lists: which tracked accounts a status refresh should look at.

Each list is a total order cut into pages.  ``orderBy(...).offset().limit()``
plans as a top-k (``TakeOrderedAndProject``): every task keeps only its best
``offset + size`` rows, so no full sort of the registry is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.keys import KEY_COLUMNS, is_nf, nf_source_claim
from claimflow.operators.history import (LEGAL, MANAGED, PK, RETIRED, latest_queue_rows,
                                         of_product)


def take_page(df: DataFrame, order: Sequence[Column], page: int, size: int) -> DataFrame:
    """Rows ``page*size+1 .. (page+1)*size`` of ``order`` with ``rank`` counted from 1."""
    cut = df.orderBy(*order).offset(page * size).limit(size)
    # The cut holds at most ``size`` rows, so numbering it in one partition is bounded.
    w = Window.orderBy(*order)
    return cut.withColumn("rank", (F.row_number().over(w) + F.lit(page * size)).cast("bigint"))


def refresh_candidates(registry: DataFrame, history: DataFrame, product: str) -> DataFrame:
    """Non-NF tracked keys due a refresh, with their latest queue entry time."""
    latest = latest_queue_rows(of_product(history, product)).select(*KEY_COLUMNS, "entered_at")
    return (of_product(registry, product)
            .filter(~is_nf("claim_no") & ~F.col("state").isin(MANAGED, LEGAL, RETIRED))
            .select(*PK).join(latest, KEY_COLUMNS, "left"))


def refresh_page(registry: DataFrame, history: DataFrame, product: str, page: int = 0,
                 size: int = 1000) -> DataFrame:
    """One page of non-NF accounts, newest latest entry first (no history first)."""
    order = [F.col("entered_at").desc_nulls_first(), F.col("claim_year").desc(),
             F.col("claim_no").desc(), F.col("account_no").desc()]
    return take_page(refresh_candidates(registry, history, product), order, page, size).select(
        *PK, "entered_at", "rank")


def nf_candidates(registry: DataFrame, product: str = "SOAT-SE") -> DataFrame:
    """Tracked NF keys not managed or legal."""
    return of_product(registry, product).filter(
        is_nf("claim_no") & ~F.col("state").isin(MANAGED, LEGAL))


def nf_refresh_page(registry: DataFrame, page: int = 0, size: int = 2000,
                    product: str = "SOAT-SE") -> DataFrame:
    """One page of tracked NF accounts by year and claim descending, offset removed."""
    order = [F.col("claim_year").desc(), F.col("claim_no").desc(), F.col("account_no").desc()]
    return take_page(nf_candidates(registry, product), order, page, size).select(
        nf_source_claim("claim_no").alias("nf_claim_no"), "claim_year", "account_no", "rank")


def missing_status(registry: DataFrame, statuses: DataFrame, product: str,
                   managed: bool) -> DataFrame:
    """Non-NF tracked keys with no status row: tracked ones, or managed/legal ones."""
    reg = of_product(registry, product).filter(~is_nf("claim_no"))
    reg = reg.filter(F.col("state").isin(MANAGED, LEGAL) if managed
                     else ~F.col("state").isin(MANAGED, LEGAL, RETIRED))
    return reg.join(of_product(statuses, product).select(*KEY_COLUMNS), KEY_COLUMNS, "left_anti")


def missing_status_batch(registry: DataFrame, statuses: DataFrame, product: str,
                         managed: bool, n: int | None = None) -> DataFrame:
    """The first ``n`` keys of :func:`missing_status` (APE managed: newest year first)."""
    n = n if n is not None else (500 if managed else 1000)
    order = [F.col(c).asc() for c in KEY_COLUMNS]
    if managed and product == "VIDA-APE":
        order = [F.col("claim_year").desc(), *order]
    return take_page(missing_status(registry, statuses, product, managed), order, 0, n).select(
        *PK, "state", "rank")
