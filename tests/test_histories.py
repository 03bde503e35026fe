import datetime as dt

from claimflow.operators import histories
from claimflow.plans import histories as plans
from tests.compare import assert_same

DAY = dt.datetime(2024, 6, 3, 8)
QUEUE = "product string, claim_no long, claim_year int, account_no int, seq long, entered_at timestamp_ntz, " \
        "queue_id int, recorded_at timestamp_ntz, state int, rule_id string"


def test_reserve_moves_match_sql(spark, medium):
    assert_same(plans.reserve_moves_report(spark, medium), medium, plans.RESERVE_MOVES_REPORT_SQL)


def test_unpaid_ageing_and_stays_match_sql_on_odd_rows(spark, odd):
    assert assert_same(plans.unpaid_ageing(spark, odd), odd, plans.UNPAID_AGEING_SQL) > 0
    assert assert_same(plans.capture_stays(spark, odd), odd, plans.CAPTURE_STAYS_SQL) > 0


def test_a_stay_ends_when_a_capture_lacks_the_account(spark):
    rows = [(1, "1/2024*1", "A"), (1, "1/2024*1", "a "), (2, " 1/2024*1*R", "a"), (3, "bad", "a"), (4, "1/2024*1", "A")]
    captures = spark.createDataFrame([(i, "P", key, queue) for i, key, queue in rows],
                                     "snapshot_id long, product string, key_text string, queue_name string")
    found = sorted(tuple(r)[4:] for r in histories.capture_stays(captures).collect())
    assert found == [("a", 1, 2, 2, False), ("a", 4, 4, 1, True)]


def test_dwell_times_of_closed_entries_only(spark):
    rows = [("P", 1, 2024, i, 1, DAY, 5, DAY + dt.timedelta(hours=i), 0, "S01") for i in range(1, 102)]
    rows.append(("P", 9, 2024, 1, 2, DAY, 5, DAY + dt.timedelta(hours=900), 1, "S01"))
    found = histories.queue_dwell_times(spark.createDataFrame(rows, QUEUE)).collect()
    assert [tuple(r) for r in found] == [("P", 5, 101, 51.0, 91.0, 100.0, 101.0)]


def test_reserve_moves_count_accounts_once_per_source(spark):
    move = lambda account, seq, queue, rule: ("P", 1, 2024, account, seq, DAY, queue, DAY, 1, rule)
    rows = [move(1, 1, 7, "S03"), move(1, 2, 20, "H5"), move(1, 3, 7, "S03"), move(1, 4, 20, "H5"),
            move(2, 1, 20, "H5"), move(3, 1, 8, "S03")]
    found = histories.reserve_moves_report(spark.createDataFrame(rows, QUEUE)).collect()
    assert {tuple(r)[2:] for r in found} == {(7, 1), (None, 1)}


def test_status_changes_list_each_field_once_in_order(spark):
    schema = ("product string, claim_no long, claim_year int, account_no int, seq long, status_id int, "
              "notice_at timestamp_ntz, filed_at timestamp_ntz, last_document_at timestamp_ntz, objection string, "
              "analysis_id long, paid_at timestamp_ntz, payment_state int, recorded_at timestamp_ntz, state int")
    row = lambda seq, status, objection, filed: ("P", 1, 2024, 1, seq, status, None, filed, None, objection, 0, None, 1, DAY, 1)
    rows = [row(1, 1, None, None), row(2, 1, "", None), row(3, 2, "", DAY), row(4, 2, "", DAY), row(5, 1, "", DAY)]
    found = histories.status_change_log(spark.createDataFrame(rows, schema)).collect()
    assert [(r.changed_fields, r.changes) for r in found] == [(["status_id", "filed_at", "objection"], 3)]
