import datetime as dt

from pyspark.sql import functions as F

from claimflow.operators.captures import capture
from claimflow.operators.history import HISTORY_COLUMNS, REGISTRY_COLUMNS
from claimflow.operators.status import STATUS_HISTORY_COLUMNS
from claimflow.plans.cycle import Sources, TrackedState, run_products
from claimflow.sources.tables import Tables

AS_OF = dt.datetime(2024, 6, 30, 6)
PK_SEQ = ["product", "claim_no", "claim_year", "account_no", "seq"]


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_a_repeated_pass_changes_nothing_and_sequences_stay_unique(spark, odd):
    t = Tables(spark, odd)
    rows = capture(t.work_queue, None)
    start = TrackedState(t.tracked_accounts, t.queue_history, t.status_history)
    first, _ = run_products(spark, rows, start, Sources.from_tables(t), AS_OF)
    first = TrackedState(first.registry.cache(),
                         first.queue_history.cache(), first.status_history.cache())
    second, view = run_products(spark, rows, first, Sources.from_tables(t), AS_OF)

    keys = ["product", "claim_no", "claim_year", "account_no"]
    for state in (first, second):
        qh = state.queue_history
        assert qh.groupBy(*PK_SEQ).count().filter(F.col("count") > 1).count() == 0
        assert state.registry.groupBy(*keys).count().filter(F.col("count") > 1).count() == 0
    assert view.groupBy(*keys).count().filter(F.col("count") > 1).count() == 0
    assert view.count() == second.registry.count()
    assert _rows(second.queue_history, HISTORY_COLUMNS) == _rows(first.queue_history,
                                                                 HISTORY_COLUMNS)
    assert _rows(second.status_history, STATUS_HISTORY_COLUMNS) == _rows(
        first.status_history, STATUS_HISTORY_COLUMNS)
    assert _rows(second.registry, REGISTRY_COLUMNS) == _rows(first.registry, REGISTRY_COLUMNS)
    # The first pass did real work on this capture.
    assert first.queue_history.count() > t.queue_history.count()
    assert view.select("product").distinct().count() == 2


def test_letter_entries_open_then_close_when_the_letter_leaves(spark, odd):
    from claimflow.operators.rules import ENTRY_COLUMNS
    from claimflow.plans.cycle import run_cycle

    t = Tables(spark, odd)
    rows = capture(t.work_queue, None)
    key = (t.tracked_accounts.filter(F.col("product") == "SOAT-SE")
           .select("claim_no", "claim_year", "account_no").orderBy("claim_no", "claim_year", "account_no")
           .first())
    other = (key["claim_no"] + 987_654_321, key["claim_year"], key["account_no"])
    schema = "claim_no long, claim_year int, account_no int, entered_at timestamp_ntz, " \
             "queue_id int, state int, rule_id string"
    entry = dt.datetime(2024, 6, 29, 10)

    def letters(*keys):
        return spark.createDataFrame([(*k, entry, 21, 6, "S22") for k in keys], schema).select(
            *ENTRY_COLUMNS)

    def s22_states(state):
        return [r["state"] for r in state.queue_history.filter(
            (F.col("rule_id") == "S22") & (F.col("claim_no") == key["claim_no"])
            & (F.col("claim_year") == key["claim_year"])
            & (F.col("account_no") == key["account_no"])).collect()]

    def sources(entries):
        s = Sources.from_tables(t)
        s.letter_entries = entries
        return s

    start = TrackedState(t.tracked_accounts, t.queue_history, t.status_history)
    opened, _ = run_cycle(spark, rows, start, sources(letters(tuple(key))), "SOAT-SE", AS_OF)
    assert s22_states(opened) == [6]
    # No letter at all in the workflow: closing is skipped, the entry stays open.
    kept, _ = run_cycle(spark, rows, opened, sources(letters()), "SOAT-SE", AS_OF)
    assert s22_states(kept) == [6]
    # Other letters are present but not this one: the entry closes.
    closed, _ = run_cycle(spark, rows, opened, sources(letters(other)), "SOAT-SE", AS_OF)
    assert s22_states(closed) == [0]
