"""Wall-clock results must not depend on the session's or the process's time zone."""

import datetime as dt

import pytest

from claimflow.functions.dates import wall_clock
from claimflow.plans import queues
from tests.compare import assert_same


@pytest.fixture()
def bogota(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job, sql", [
    (queues.register_new_accounts, queues.REGISTER_NEW_ACCOUNTS_SQL),
    (queues.park_closed_entries, queues.PARK_CLOSED_ENTRIES_SQL),
])
def test_jobs_match_sql_in_another_session_zone(bogota, medium, job, sql):
    df = job(bogota, medium)
    assert "timestamp" not in [f.dataType.simpleString() for f in df.schema.fields]
    assert_same(df, medium, sql)


def test_wall_clock_literal_keeps_the_written_time(bogota):
    t = dt.datetime(2024, 6, 30, 6, 0, 0, 123456)
    got = bogota.range(1).select(wall_clock(t).alias("t"), wall_clock(t.date()).alias("d")).first()
    assert got["t"] == t and got["d"] == dt.datetime(2024, 6, 30)
    with pytest.raises(ValueError):
        wall_clock(t.replace(tzinfo=dt.timezone.utc))
