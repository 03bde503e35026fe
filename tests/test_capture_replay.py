import datetime as dt
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from claimflow.operators import history
from claimflow.operators.replay import replay_account
from claimflow.operators.status import STATUS_HISTORY_COLUMNS
from claimflow.plans.cycle import Sources, StateStore, TrackedState, capture_runs, replay_products, run_products
from claimflow.plans.letters import waiting_letters
from claimflow.sources.tables import Tables
from claimflow.streaming.snapshot_cycle import mark_finished, start_snapshot_cycle_stream

COLUMNS = {"registry": history.REGISTRY_COLUMNS, "queue_history": history.HISTORY_COLUMNS,
           "status_history": STATUS_HISTORY_COLUMNS}


def _rows(state):
    return {name: sorted(map(tuple, getattr(state, name).select(*columns).collect()), key=repr) for name, columns in COLUMNS.items()}


@pytest.fixture(scope="module")
def odd_extract(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    initial = TrackedState(t.tracked_accounts, t.queue_history, t.status_history)
    return t, initial, lambda as_of: replace(Sources.from_tables(t), letter_entries=waiting_letters(t, as_of))


@pytest.fixture(scope="module")
def passes(spark, odd_extract):
    """The last three captures, and the state after one daily pass over each in turn."""
    t, state, sources = odd_extract
    runs = capture_runs(t.work_queue)[-3:]
    for snapshot_id, as_of in runs:
        after, _ = run_products(spark, t.work_queue.filter(F.col("snapshot_id") == snapshot_id), state, sources(as_of), as_of)
        state = TrackedState(after.registry.checkpoint(), after.queue_history.checkpoint(), after.status_history.checkpoint())
    return runs, _rows(state)


def test_replay_equals_one_pass_after_the_other(spark, odd_extract, passes):
    t, initial, sources = odd_extract
    runs, expected = passes
    state, view = replay_products(spark, t.work_queue, runs, initial, sources(runs[-1][1]))
    assert _rows(state) == expected
    assert view.count() == len(expected["registry"])
    # Repeating the last capture changes nothing.
    again, _ = replay_products(spark, t.work_queue, runs[-1:], state, sources(runs[-1][1]))
    assert _rows(again) == expected


def test_stream_waits_for_whole_captures_and_takes_late_ones_in_order(spark, odd_extract, passes, scratch):
    t, initial, sources = odd_extract
    runs, expected = passes
    arrivals, marks, base = (os.path.join(scratch, name) for name in ("arrivals", "marks", "state"))
    store = StateStore(spark, base)

    def arrive(snapshot_id, half):
        rows = t.work_queue.filter(F.col("snapshot_id") == snapshot_id)
        rows.filter(F.pmod(F.xxhash64("key_text", "queue_name"), F.lit(2)) == half).write.mode("append").parquet(arrivals)

    def finish(snapshot_id):
        mark_finished(t.work_queue.filter(F.col("snapshot_id") == snapshot_id), marks)

    def run():
        start_snapshot_cycle_stream(spark, marks, lambda: spark.read.parquet(arrivals), base, os.path.join(scratch, "checkpoint"),
                                    initial, sources).awaitTermination()
        return [[run["snapshot_id"] for run in record["captures"]] for record in store.records()]

    first, second, third = (snapshot_id for snapshot_id, _ in runs)
    arrive(first, 0)
    arrive(first, 1)
    arrive(third, 0)
    arrive(second, 0)
    finish(first)
    assert run() == [[first]]
    # The third capture is finished before the second, of which half is still to come.
    arrive(third, 1)
    finish(third)
    assert run() == [[first, third], [first]]
    # A job that died before publishing leaves tables that nobody reads.
    store.load().registry.limit(1).write.parquet(os.path.join(base, "v=000003-unpublished", "registry"))
    arrive(second, 1)
    finish(second)
    assert run() == [[first, second, third], [first, third], [first]]
    assert _rows(store.load()) == expected


AT = [dt.datetime(2024, 6, day, 6) for day in (1, 2, 3)]


def _account(**parts):
    empty = dict.fromkeys(("registry_state", "latest", "idle", "stored", "pays_by_reserve", "feed", "events"))
    return {"claim_no": 5, "claim_year": 2024, "account_no": 1, "nf": False} | empty | parts


def _seen(snapshot_id, **parts):
    return {"snapshot_id": snapshot_id, "seen": True, "scoped": True, "is_pn": False, "newest": None, "kept": None,
            "opened": None, "last": None} | parts


def test_an_account_opens_stays_and_leaves():
    """Made-up account: two entries open on the first day, rule S12 still holds on the second, the account is gone on the third."""
    events = [_seen(1, opened=2, kept=["S12"], last={"queue_id": 7, "state": 14, "rule_id": "S12"}), _seen(2, kept=["S12"])]
    out = replay_account(_account(events=events), list(zip((1, 2, 3), AT)), dict.fromkeys((1, 2, 3), {"S12"}), False)
    assert (out["registry_state"], out["registered_at"]) == (history.TRACKED, AT[0])
    assert out["begins"] == [{"snapshot_id": 1, "begin": 0}]
    assert out["closed"] == [{"seq": 2, "recorded_at": AT[2]}]
    assert [(row["seq"], row["queue_id"], row["state"], row["rule_id"]) for row in out["added"]] == [(3, 23, 1, "H4")]


def test_reserve_and_orphan_policies_differ_by_product():
    latest = {"seq": 4, "queue_id": 9, "state": 10, "rule_id": "S08"}
    runs, closing = [(1, AT[0])], {1: set()}
    paid = _account(registry_state=1, latest=latest, pays_by_reserve=True, events=[_seen(1, is_pn=True)])
    moves = [[(row["queue_id"], row["state"]) for row in replay_account(dict(paid), runs, closing, by_person)["added"]] for by_person in (False, True)]
    assert moves == [[], [(34, 34)]]
    absent = _account(registry_state=1, latest=latest)
    orphans = [[row["rule_id"] for row in replay_account(dict(absent), runs, closing, by_person)["added"]] for by_person in (False, True)]
    assert orphans == [[], ["H6"]]


def test_a_status_is_appended_once_and_its_document_date_only_advances():
    status = {"status_id": 12, "notice_at": AT[0], "filed_at": None, "last_document_at": dt.datetime(2024, 5, 1), "objection": "",
              "analysis_id": 0, "paid_at": dt.datetime(1970, 1, 1), "payment_state": 0}
    events = [_seen(1), _seen(2, newest=dt.date(2024, 5, 9)), _seen(3, newest=dt.date(2024, 5, 2))]
    parked = {"seq": 1, "queue_id": 23, "state": 1, "rule_id": "H4"}
    out = replay_account(_account(registry_state=1, latest=parked, feed=[status], events=events), list(zip((1, 2, 3), AT)), dict.fromkeys((1, 2, 3), set()), False)
    [row] = out["appended"]
    assert (row["seq"], row["last_document_at"], row["recorded_at"]) == (1, dt.datetime(2024, 5, 9), AT[1])
    assert out["registry_state"] == history.RETIRED and not out["moved"]
