"""Fact queries checked against independent SQL over the sample tables."""

from datetime import datetime

import pytest

from crashflow.operators import facts
from crashflow.plans import fact_jobs as j
from tests.conftest import assert_matches_sql

CASES = [
    (j.resolve_versions_job, j.RESOLVE_VERSIONS_SQL),
    (j.visible_reports_job, j.VISIBLE_REPORTS_SQL_QUERY),
    (j.daily_signature_counts_job, j.DAILY_SIGNATURE_COUNTS_SQL),
    (j.windowed_signature_counts_job, j.WINDOWED_SIGNATURE_COUNTS_SQL),
    (j.daily_url_counts_job, j.DAILY_URL_COUNTS_SQL),
    (j.daily_crash_counts_job, j.DAILY_CRASH_COUNTS_SQL),
    (j.daily_active_users_job, j.DAILY_ACTIVE_USERS_SQL),
    (j.crashes_and_users_job, j.CRASHES_AND_USERS_SQL),
    (j.crashes_by_type_job, j.CRASHES_BY_TYPE_SQL),
    (j.crash_rates_job, j.CRASH_RATES_SQL),
    (j.crash_rates_by_type_job, j.CRASH_RATES_BY_TYPE_SQL),
    (j.update_first_seen_job, j.UPDATE_FIRST_SEEN_SQL),
    (j.campaign_report_job, j.CAMPAIGN_REPORT_SQL),
    (j.time_before_failure_job, j.TIME_BEFORE_FAILURE_SQL),
    (j.signature_first_seen_job, j.SIGNATURE_FIRST_SEEN_SQL),
    (j.queue_health_job, j.QUEUE_HEALTH_SQL),
    (j.campaign_stats_job, j.CAMPAIGN_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_fact_matches_sql(spark, sf_dir, duck, job, sql):
    assert_matches_sql(job(spark, sf_dir), duck, sql)


def test_merging_the_same_sightings_again_changes_nothing(spark):
    kind = "signature string, product string, version string, first_report timestamp_ntz, first_build bigint"
    at = [datetime(2026, 3, d) for d in (1, 2)]
    stored = spark.createDataFrame([("a", "P", "1", at[1], None), ("b", None, "1", at[0], 5)], kind)
    new = spark.createDataFrame([("a", "P", "1", at[0], 7), ("b", None, "1", at[1], 6), ("a", "P", "2", at[1], 1), ("c", "P", "1", at[1], 1)], kind)
    merged, changes = facts.merge_first_seen(stored, new)
    assert {(r.signature, r.version, r.action, r.new_signature) for r in changes.collect()} == {
        ("a", "1", "changed", False), ("a", "2", "added", False), ("c", "1", "added", True)}
    assert merged.count() == 4
    assert facts.merge_first_seen(merged, new)[1].isEmpty()


def test_throttle_matches_sql(spark, sf_dir, duck):
    from crashflow.plans import processing_jobs

    assert_matches_sql(processing_jobs.throttle_submissions_job(spark, sf_dir), duck, j.THROTTLE_SUBMISSIONS_SQL)


def test_submission_counters_match_sql(spark, sf_dir, duck):
    assert_matches_sql(j.submission_counters_job(spark, sf_dir), duck, j.SUBMISSION_COUNTERS_SQL)


def test_signature_rollups_match_sql(spark, sf_dir, duck):
    assert_matches_sql(j.signature_rollups_job(spark, sf_dir), duck, j.SIGNATURE_ROLLUPS_SQL)


def test_crash_rates_by_os_match_sql(spark, sf_dir, duck):
    assert_matches_sql(j.crash_rates_by_os_job(spark, sf_dir), duck, j.CRASH_RATES_BY_OS_SQL)
