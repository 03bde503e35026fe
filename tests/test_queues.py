import pytest

from claimflow.plans import queues as plans
from tests.compare import assert_same

CASES = [
    (plans.parse_snapshot_keys, plans.PARSE_SNAPSHOT_KEYS_SQL),
    (plans.distinct_snapshot_keys, plans.DISTINCT_SNAPSHOT_KEYS_SQL),
    (plans.unregistered_snapshot_keys, plans.UNREGISTERED_SNAPSHOT_KEYS_SQL),
    (plans.registered_missing_keys, plans.REGISTERED_MISSING_KEYS_SQL),
    (plans.latest_queue_rows, plans.LATEST_QUEUE_ROWS_SQL),
    (plans.registry_with_latest_queue, plans.REGISTRY_WITH_LATEST_QUEUE_SQL),
    (plans.queue_occupancy, plans.QUEUE_OCCUPANCY_SQL),
    (plans.refresh_page, plans.REFRESH_PAGE_SQL),
    (plans.nf_refresh_page, plans.NF_REFRESH_PAGE_SQL),
    (plans.missing_status_batch, plans.MISSING_STATUS_BATCH_SQL),
    (plans.queue_listing, plans.QUEUE_LISTING_SQL),
    (plans.scope_snapshot, plans.SCOPE_SNAPSHOT_SQL),
    (plans.snapshot_last_document_dates, plans.SNAPSHOT_LAST_DOCUMENT_DATES_SQL),
    (plans.capture_profile, plans.CAPTURE_PROFILE_SQL),
    (plans.capture_queue_moves, plans.CAPTURE_QUEUE_MOVES_SQL),
    (plans.register_new_accounts, plans.REGISTER_NEW_ACCOUNTS_SQL),
    (plans.park_closed_entries, plans.PARK_CLOSED_ENTRIES_SQL),
    (plans.seed_history, plans.SEED_HISTORY_SQL),
    (plans.sync_registry_state, plans.SYNC_REGISTRY_STATE_SQL),
    (plans.retire_settled, plans.RETIRE_SETTLED_SQL),
    (plans.advance_last_document, plans.ADVANCE_LAST_DOCUMENT_SQL),
    (plans.mark_orphans_soat, plans.MARK_ORPHANS_SOAT_SQL),
    (plans.mark_orphans_ape, plans.MARK_ORPHANS_APE_SQL),
    (plans.reserve_candidates, plans.RESERVE_CANDIDATES_SQL),
    (plans.move_to_reserve_soat, plans.MOVE_TO_RESERVE_SOAT_SQL),
    (plans.move_to_reserve_ape, plans.MOVE_TO_RESERVE_APE_SQL),
    (plans.account_trace, plans.ACCOUNT_TRACE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_queue_job_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_queue_listing_is_ordered_by_queue_then_role_nulls_first(spark, odd):
    rows = plans.queue_listing(spark, odd).collect()
    keys = [(r["queue_name"], r["role"] is not None, r["role"] or "") for r in rows]
    assert len(rows) > 0 and keys == sorted(keys)


def test_account_trace_of_listed_keys_equals_their_rows_in_the_full_trace(spark, odd):
    full = plans.account_trace(spark, odd).collect()
    picked = sorted(full, key=lambda r: (r["claim_no"], r["claim_year"], r["account_no"]))[:3]
    texts = [f"{r['claim_no']}/{r['claim_year']}*{r['account_no']}" for r in picked]
    # One made-up unreadable key and one repeat: both must be ignored.
    got = plans.account_trace(spark, odd, keys=[*texts, "not/a*key x", texts[0]]).collect()
    assert sorted(tuple(r) for r in got) == sorted(tuple(r) for r in picked)
