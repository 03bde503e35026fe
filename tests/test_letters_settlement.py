import datetime as dt
from decimal import Decimal

import pytest

from claimflow.operators.audit import (claimant_billing_audit, disallowed_amount, duplicate_tariffs,
                                       tariff_payments)
from claimflow.operators.letters import letter_cycle, nf_queue_entries
from claimflow.plans import letters, settlements
from claimflow.sources.schemas import SCHEMAS
from tests.compare import assert_same

AS_OF = dt.datetime(2024, 6, 30, 6)
D = dt.datetime


def _df(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def _letters(spark):
    """Made-up letters: one per way of waiting or of not waiting for legal approval."""
    def task(i, text, at, account=1, assignee="SOATJuridicoSE", team="SOAT-SE", activity="AutorizacionCarta"):
        return i, i, text, account, assignee, team, activity, at
    tasks = _df(spark, "letter_tasks", [
        task(1, "NF100/2023", D(2024, 6, 1)),
        task(2, "nf101/2023 ", D(2024, 6, 2), assignee="soatjuridicose "),
        task(3, "101/2023", D(2024, 6, 3)),                                 # no NF prefix
        task(4, "NF100/2023", D(2024, 6, 4), assignee="SOATMedicoSE"),
        task(5, "NF100/2023", D(2024, 6, 5), team="VIDA-APE"),
        task(6, "NF102/2023", D(2024, 6, 6)),                               # victim not registered
        task(7, "NF103/2023", D(2024, 6, 7)),                               # claimant of another city
        task(8, "NF100/2023", D(2024, 7, 1)),                               # tomorrow 00:00
        task(9, "NF100/2023", D(2024, 7, 1, 0, 0, 1)),                      # later
        task(10, "NF100/2023", D(2024, 6, 10), account=2),                  # no such account
        task(11, None, D(2024, 6, 11)),
        task(12, "NF100/2023", None, activity=None),
        task(13, "NF104/2023", D(2024, 6, 13)),                             # city not registered
        task(14, "NF100/2023", D(2024, 6, 1)),                              # a second task of the letter
    ])
    nf = _df(spark, "nf_accounts", [
        (claim, 2023, 1, "A", None, "F", claimant, city, None, None, None)
        for claim, claimant, city in [(100, 7, 5), (100, 7, 5), (101, 8, 5), (102, 9, 5), (103, 10, 6), (104, 11, 7)]])
    claims = _df(spark, "nf_claims", [(100, 2023, 1, "Ana"), (101, 2023, 2, "Luz"), (102, 2023, None, None),
                                      (103, 2023, 4, "Eva"), (104, 2023, 5, "Leo"), (100, 2023, 1, "Ana")])
    claimants = _df(spark, "claimants", [(7, 5, "A", "X"), (8, 5, None, "X"), (9, 5, "C", "X"), (10, 5, "D", "X"),
                                         (7, 5, "A", "X"), (11, 7, "E", None)])
    return nf_queue_entries(tasks, nf, claims, claimants, AS_OF)


def test_letters_wait_only_with_prefix_reviewer_activity_window_and_registers(spark):
    assert sorted(tuple(r) for r in _letters(spark).collect()) == [
        (10000100, 2023, 1, D(2024, 6, 1), 21, 6, "S22"),
        (10000100, 2023, 1, D(2024, 7, 1), 21, 6, "S22"),
        (10000101, 2023, 1, D(2024, 6, 2), 21, 6, "S22"),
    ]


def test_letter_cycle_opens_waiting_letters_and_closes_others(spark):
    def row(claim, seq, at, queue=21, state=6, rule="S22", product="SOAT-SE"):
        return product, claim, 2023, 1, seq, at, queue, D(2024, 6, 20), state, rule
    hist = _df(spark, "queue_history", [
        row(10000100, 4, D(2024, 6, 1)),                                    # known and still waiting
        row(10000105, 1, D(2024, 6, 9)),                                    # no longer waits: closes
        row(10000106, 1, D(2024, 6, 9)), row(10000106, 2, D(2024, 6, 9), queue=23, state=1, rule="H4"),
        row(10000107, 1, D(2024, 6, 9), state=0), row(10000108, 1, D(2024, 6, 9), product="VIDA-APE")])
    opened, closed = letter_cycle(hist, _letters(spark), AS_OF)
    assert sorted((r.claim_no, r.seq, r.entered_at, r.state) for r in opened.collect()) == [
        (10000100, 5, D(2024, 7, 1), 6), (10000101, 1, D(2024, 6, 2), 6)]
    assert [(r.claim_no, r.seq, r.state, r.recorded_at) for r in closed.collect()] == [(10000105, 1, 0, AS_OF)]
    # Without any waiting letter nothing closes.
    assert letter_cycle(hist, _letters(spark).limit(0), AS_OF)[1].count() == 0


@pytest.mark.parametrize("job, sql", [
    (letters.nf_queue_entries, letters.NF_QUEUE_ENTRIES_SQL),
    (letters.nf_letter_cycle, letters.NF_LETTER_CYCLE_SQL),
    (settlements.tariff_payments, settlements.TARIFF_PAYMENTS_SQL),
    (settlements.duplicate_tariffs, settlements.DUPLICATE_TARIFFS_SQL),
    (settlements.disallowed_amount, settlements.DISALLOWED_AMOUNT_SQL),
    (settlements.claimant_billing_audit, settlements.CLAIMANT_BILLING_AUDIT_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_jobs_match_sql_on_odd_rows(spark, odd, job, sql):
    assert assert_same(job(spark, odd), odd, sql) > 0


def _settlement(spark):
    lines = _df(spark, "settlement_lines", [
        (11, 500, "70001", Decimal("10.00"), 3, Decimal("25.00")),
        (12, 500, "70001", Decimal("5.50"), 2, Decimal("11.00")),
        (13, 500, "70008", None, 2, Decimal("1.00")),
        (14, 500, "39145", Decimal("1.00"), 1, Decimal("1.00")),
        (15, 501, "70008", Decimal("2.00"), 1, None),
        (16, 999, "70001", Decimal("2.00"), 1, Decimal("2.00")),  # unknown analysis
        (17, 500, None, Decimal("2.00"), 1, Decimal("2.00")),
    ])
    analyses = _df(spark, "account_analyses", [
        (500, 1, 2020, 1, D(2024, 1, 1), 90, D(2024, 1, 5)),
        (501, 1, 2020, 1, D(2024, 2, 1), None, None),
    ])
    payments = _df(spark, "disbursements", [(90, D(2024, 1, 6), 1, Decimal("99.00"), "E9")])
    return lines, analyses, payments


def test_tariff_payments_follow_traced_codes_to_paid_analyses(spark):
    lines, analyses, payments = _settlement(spark)
    got = sorted(tuple(r) for r in tariff_payments(lines, analyses, payments).collect())
    assert [(r[3], r[5], r[7]) for r in got] == [
        (11, "70001", Decimal("99.00")), (12, "70001", Decimal("99.00")),
        (13, "70008", Decimal("99.00"))]


def test_duplicate_tariffs_counts_repeats_within_an_analysis(spark):
    lines, analyses, _ = _settlement(spark)
    got = [tuple(r) for r in duplicate_tariffs(lines, analyses).collect()]
    assert got == [(1, 2020, 1, 500, "70001", 2)]
    every = duplicate_tariffs(lines, analyses, tariffs=None).collect()
    assert [tuple(r) for r in every] == [(1, 2020, 1, 500, "70001", 2)]


def test_disallowed_amount_is_billed_minus_payable_with_nulls_kept(spark):
    lines, analyses, _ = _settlement(spark)
    got = {r["line_id"]: (r["billed"], r["disallowed"])
           for r in disallowed_amount(lines, analyses).collect()}
    assert got == {11: (Decimal("30.00"), Decimal("5.00")), 12: (Decimal("11.00"), Decimal("0.00")),
                   13: (None, None), 15: (Decimal("2.00"), None)}


def test_billing_audit_counts_every_line_but_sums_only_complete_ones(spark):
    lines, analyses, _ = _settlement(spark)
    accounts = _df(spark, "claim_accounts", [(1, 2020, 1, "C", None, None, None, 8, None, None, None, None, None)])
    got = {r.tariff_code: tuple(r) for r in claimant_billing_audit(lines, analyses, accounts).collect()}
    d = Decimal
    assert got == {"70001": (8, "70001", 2, 1, d(41), d(36), d(5)), "70008": (8, "70008", 2, 0, d(0), d(0), d(0)),
                   "39145": (8, "39145", 1, 0, d(1), d(1), d(0)), None: (8, None, 1, 0, d(2), d(2), d(0))}
