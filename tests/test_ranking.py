"""Ranking queries checked against independent SQL over the sample tables."""

import pytest

from crashflow.plans import ranking_jobs as j
from tests.conftest import assert_matches_sql

CASES = [
    (j.top_crashers_job, j.TOP_CRASHERS_SQL),
    (j.top_crasher_trends_job, j.TOP_CRASHER_TRENDS_SQL),
    (j.signature_rankings_job, j.SIGNATURE_RANKINGS_SQL),
    (j.signature_history_job, j.SIGNATURE_HISTORY_SQL),
    (j.signature_share_history_job, j.SIGNATURE_SHARE_HISTORY_SQL),
    (j.find_duplicates_job, j.FIND_DUPLICATES_SQL),
    (j.top_urls_job, j.TOP_URLS_SQL),
    (j.site_crash_totals_job, j.SITE_CRASH_TOTALS_SQL),
    (j.top_domains_job, j.TOP_DOMAINS_SQL),
    (j.triage_report_job, j.TRIAGE_REPORT_SQL),
    (j.url_drilldown_job, j.URL_DRILLDOWN_SQL),
    (j.busiest_versions_job, j.BUSIEST_VERSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ranking_matches_sql(spark, sf_dir, duck, job, sql):
    assert_matches_sql(job(spark, sf_dir), duck, sql)


def test_top_changers_match_sql(spark, sf_dir, duck):
    assert_matches_sql(j.top_changers_job(spark, sf_dir), duck, j.TOP_CHANGERS_SQL)
