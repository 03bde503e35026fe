"""Letters of non-formalized (NF) accounts that await legal approval (queue rule S22).

A letter waits when its task is with the legal reviewer of the product's team, stands at the
authorization activity and was executed in the valid entry window.  It must name an NF account
whose claim has a registered victim and whose claimant is registered in the account's city.
Existence checks are semi joins, so a repeated register row never repeats a letter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.dates import tomorrow_of, wall_clock
from claimflow.functions.keys import KEY_COLUMNS, nf_tracked_claim
from claimflow.operators.history import (CLOSED, HISTORY_COLUMNS, latest_queue_rows, new_entries,
                                         of_product)
from claimflow.operators.rules import ENTRY_COLUMNS, NF_LETTER_RULE, eq

# Who reviews NF letters, and the workflow activity of a letter awaiting approval.
LEGAL_REVIEWER = "SOATJuridicoSE"
AUTHORIZATION_ACTIVITY = "AutorizacionCarta"
WINDOW_START = dt.datetime(2000, 1, 1)


def _claim_text() -> Column:
    return F.concat(F.lit("nf"), F.col("claim_no").cast("string"), F.lit("/"), F.col("claim_year").cast("string"))


def nf_queue_entries(letter_tasks: DataFrame, nf_accounts: DataFrame, nf_claims: DataFrame,
                     claimants: DataFrame, as_of: dt.datetime, product: str = "SOAT-SE") -> DataFrame:
    """Entries ``(K, entered_at, queue_id, state, rule_id)`` of rule S22, one per waiting letter.

    ``K`` is the tracked NF key (claim number plus the NF offset) and ``entered_at`` the time the
    letter's task was executed.  Text is compared without case and trailing spaces.
    """
    waiting = letter_tasks.filter(
        eq("assignee", LEGAL_REVIEWER) & eq("team", product) & eq("activity", AUTHORIZATION_ACTIVITY)
        & F.col("executed_at").between(wall_clock(WINDOW_START), wall_clock(tomorrow_of(as_of)))
    ).select("account_no", "executed_at", F.lower(F.rtrim("claim_text")).alias("_claim_text"))
    with_victim = nf_claims.filter(F.col("victim_name").isNotNull())
    in_city = claimants.filter(F.col("city_name").isNotNull())
    accounts = (nf_accounts.join(with_victim, ["claim_no", "claim_year"], "left_semi")
                .join(in_city, ["claimant_id", "city_id"], "left_semi")
                .select(*KEY_COLUMNS, _claim_text().alias("_claim_text")))
    rule = NF_LETTER_RULE
    return (waiting.join(accounts, ["_claim_text", "account_no"])
            .select(nf_tracked_claim("claim_no").alias("claim_no"), "claim_year", "account_no",
                    F.col("executed_at").alias("entered_at"), F.lit(rule.queue_id).alias("queue_id"),
                    F.lit(rule.state).alias("state"), F.lit(rule.rule_id).alias("rule_id"))
            .select(*ENTRY_COLUMNS).distinct())


def letter_cycle(queue_history: DataFrame, entries: DataFrame, as_of: dt.datetime,
                 product: str = "SOAT-SE") -> tuple[DataFrame, DataFrame]:
    """``(opened, closed)`` queue rows of one pass over the waiting letters ``entries``.

    A waiting letter without an entry opens one.  An account whose latest row is open in the
    letter queue closes when none of its letters waits.  If no letter waits at all, the workflow
    is taken to be missing and nothing closes.
    """
    opened = new_entries(queue_history, entries, product, as_of).select(*HISTORY_COLUMNS)
    in_queue = latest_queue_rows(of_product(queue_history, product)).filter(
        (F.col("queue_id") == NF_LETTER_RULE.queue_id) & (F.col("state") > CLOSED))
    closed = (in_queue.join(entries.select("queue_id").distinct(), "queue_id", "left_semi")
              .join(entries.select(*KEY_COLUMNS), KEY_COLUMNS, "left_anti")
              .withColumn("state", F.lit(CLOSED)).withColumn("recorded_at", wall_clock(as_of)))
    return opened, closed.select(*HISTORY_COLUMNS).distinct()
