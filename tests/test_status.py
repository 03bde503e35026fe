import pytest

from claimflow.plans import status as plans
from tests.compare import assert_same

CASES = [
    (plans.account_payments, plans.ACCOUNT_PAYMENTS_SQL),
    (plans.first_analysis_document, plans.FIRST_ANALYSIS_DOCUMENT_SQL),
    (plans.earliest_migrated_filing, plans.EARLIEST_MIGRATED_FILING_SQL),
    (plans.earliest_nf_filing, plans.EARLIEST_NF_FILING_SQL),
    (plans.effective_dates, plans.EFFECTIVE_DATES_SQL),
    (plans.last_document_date, plans.LAST_DOCUMENT_DATE_SQL),
    (plans.status_refresh_nf, plans.STATUS_REFRESH_NF_SQL),
    (plans.load_nf_status, plans.LOAD_NF_STATUS_SQL),
    (plans.refresh_current_view, plans.REFRESH_CURRENT_VIEW_SQL),
    (plans.status_refresh_soat, plans.STATUS_REFRESH_SOAT_SQL),
    (plans.status_refresh_ape, plans.STATUS_REFRESH_APE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_status_job_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)
