"""Work-queue captures: selecting, scoping, parsing and profiling them.

A capture is one full listing of which account sits in which queue, taken
daily.  Rows are dirty (bad keys, repeats, one account holding a large share of
every capture), so everything that groups by account aggregates first: Spark's
partial aggregation collapses a hot key inside each map task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.dates import (day_text, in_entry_window, parse_day_first,
                                       parse_day_first_or_epoch, within_lookback)
from claimflow.functions.keys import KEY_COLUMNS, with_parsed_key

PRODUCTS = ("SOAT-SE", "VIDA-APE")


def latest_capture_id(work_queue: DataFrame) -> int:
    """Greatest ``snapshot_id`` (a single scalar; only that column is read)."""
    return work_queue.agg(F.max("snapshot_id")).first()[0]


def capture(work_queue: DataFrame, snapshot_id: int | None = None) -> DataFrame:
    """Rows of one capture, the latest by default (filter pushed to the scan)."""
    sid = latest_capture_id(work_queue) if snapshot_id is None else snapshot_id
    return work_queue.filter(F.col("snapshot_id") == F.lit(sid))


def scope_snapshot(rows: DataFrame, product: str, as_of: dt.datetime,
                   days: int | None = None) -> DataFrame:
    """Rows of ``product`` entered within the valid window (and lookback, if given)."""
    return rows.filter((F.col("product") == product)
                       & in_entry_window("entered_at", as_of)
                       & within_lookback("entered_at", days, as_of))


def parse_capture_keys(rows: DataFrame) -> DataFrame:
    """Every row with its parsed key (NULL when unreadable) and a ``valid`` flag.

    Rows that already carry the parsed key and flag (from an earlier call) are
    returned as they are, so a capture parsed and persisted once is never
    parsed again by the steps that read it.
    """
    if is_parsed(rows):
        return rows
    return with_parsed_key(rows, "key_text", valid_col="valid")


def is_parsed(rows: DataFrame) -> bool:
    return all(c in rows.columns for c in (*KEY_COLUMNS, "valid"))


def valid_rows(rows: DataFrame) -> DataFrame:
    """Rows whose key parses, with ``claim_no, claim_year, account_no`` added."""
    return parse_capture_keys(rows).filter(F.col("valid")).drop("valid")


def snapshot_keys(rows: DataFrame) -> DataFrame:
    """Distinct ``(product, K)`` among valid rows, with row count and first entry."""
    return (valid_rows(rows).groupBy("product", *KEY_COLUMNS)
            .agg(F.count(F.lit(1)).alias("rows"), F.min("entered_at").alias("first_entered_at")))


def capture_profile(work_queue: DataFrame) -> DataFrame:
    """Per capture and product: rows, invalid rows, distinct keys, hottest key's share.

    Rows are first counted per key (a partial aggregate, so a key holding a
    third of a capture costs one row per map task), then per capture.
    """
    per_key = (parse_capture_keys(work_queue)
               .groupBy("snapshot_id", "product", "valid", *KEY_COLUMNS)
               .agg(F.count(F.lit(1)).alias("n")))
    prof = per_key.groupBy("snapshot_id", "product").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(~F.col("valid"), F.col("n"))), F.lit(0)).alias("invalid_rows"),
        F.count_if(F.col("valid")).alias("distinct_keys"),
        F.max(F.when(F.col("valid"), F.col("n"))).alias("top_key_rows"),
    )
    return prof.withColumn("top_key_share", F.col("top_key_rows") / F.col("rows"))


def capture_queue_moves(work_queue: DataFrame, product: str, before: int, after: int) -> DataFrame:
    """Keys that entered, left or changed queue/role between two captures.

    Each capture is reduced to the set of ``(K, queue_name, role)``; one
    aggregation marks membership in either set and keeps the elements found in
    exactly one.
    """
    rows = valid_rows(work_queue.filter((F.col("product") == product)
                                        & F.col("snapshot_id").isin(before, after)))
    marks = rows.groupBy(*KEY_COLUMNS, "queue_name", "role").agg(
        F.max(F.col("snapshot_id") == before).alias("in_a"),
        F.max(F.col("snapshot_id") == after).alias("in_b"))
    return (marks.filter(F.col("in_a") != F.col("in_b"))
            .select(*KEY_COLUMNS, "queue_name", "role",
                    F.when(F.col("in_b"), F.lit("entered")).otherwise(F.lit("left")).alias("change")))


def queue_listing(rows: DataFrame, product: str, keys: list[str] | None = None) -> DataFrame:
    """Capture rows of a product by queue and role, dates day-first, blank objection."""
    listed = rows.filter(F.col("product") == product)
    if keys is not None:
        listed = listed.filter(F.col("key_text").isin(keys))
    # Queue and role have few values, and one pair may hold a large share of a
    # capture; the key text and a per-row id break ties, so the range partitioning
    # of the sort can split such a pair over many tasks.  Order within a
    # (queue, role) pair is left open by the listing.
    return (listed.select(
        "queue_name", "role", "package", "package_state", "key_text", "status_code",
        F.coalesce(F.col("objection"), F.lit("")).alias("objection"),
        day_text("entered_at").alias("entered_day"), "last_document_text",
        F.monotonically_increasing_id().alias("_row"))
        .orderBy(F.col("queue_name").asc(), F.col("role").asc_nulls_first(),
                 F.col("key_text").asc(), F.col("_row").asc())
        .drop("_row"))


def last_document_dates(rows: DataFrame) -> DataFrame:
    """Each row's day-first last-document text read as a date (1970-01-01 if bad)."""
    return rows.select("snapshot_id", "key_text", "last_document_text",
                       parse_day_first_or_epoch("last_document_text").alias("last_document_date"))


def latest_document_per_key(rows: DataFrame, product: str) -> DataFrame:
    """Greatest readable last-document date per key of ``product``."""
    dated = valid_rows(rows.filter(F.col("product") == product)).withColumn(
        "doc_date", parse_day_first("last_document_text"))
    return (dated.filter(F.col("doc_date").isNotNull())
            .groupBy(*KEY_COLUMNS).agg(F.max("doc_date").alias("new_date")))
