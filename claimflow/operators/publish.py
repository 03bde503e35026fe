"""The current-state table: each tracked account with its latest queue and status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.operators.history import PK, latest_queue_rows, of_product
from claimflow.operators.relational import latest_per_key, lookup_dimension

CURRENT_VIEW_COLUMNS = [*PK, "registry_state", "queue_id", "entered_at", "queue_state",
                        "status_id", "status_code", "notice_at", "filed_at", "last_document_at",
                        "paid_at"]


def current_view(registry: DataFrame, queue_history: DataFrame, status_history: DataFrame,
                 status_codes: DataFrame, product: str) -> DataFrame:
    """One row per tracked key of ``product`` with its latest queue and status rows.

    Missing history, or a status id with no code, gives NULLs.
    """
    q = latest_queue_rows(of_product(queue_history, product)).select(
        *PK, "queue_id", "entered_at", F.col("state").alias("queue_state"))
    s = latest_per_key(of_product(status_history, product), PK).select(
        *PK, "status_id", "notice_at", "filed_at", "last_document_at", "paid_at")
    s = lookup_dimension(s, status_codes.select("status_id", "status_code"), "status_id", "left")
    reg = of_product(registry, product).select(*PK, F.col("state").alias("registry_state"))
    return reg.join(q, PK, "left").join(s, PK, "left").select(*CURRENT_VIEW_COLUMNS)
