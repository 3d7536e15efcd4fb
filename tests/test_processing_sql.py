"""Processing queries with a plain SQL statement of their result."""

import pytest

from crashflow.plans import processing_jobs as j
from tests.conftest import assert_matches_sql

CASES = [
    (j.stamp_crash_ids_job, j.STAMP_CRASH_IDS_SQL),
    (j.extract_plugins_job, j.EXTRACT_PLUGINS_SQL),
    (j.url_dimension_job, j.URL_DIMENSION_SQL),
    (j.select_for_reprocessing_job, j.SELECT_FOR_REPROCESSING_SQL),
    (j.hang_pairs_job, j.HANG_PAIRS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_processing_matches_sql(spark, sf_dir, duck, job, sql):
    assert_matches_sql(job(spark, sf_dir), duck, sql)


MORE = [
    (j.parse_dump_headers_job, j.PARSE_DUMP_HEADERS_SQL),
    (j.explode_modules_job, j.EXPLODE_MODULES_SQL),
    (j.explode_frames_job, j.EXPLODE_FRAMES_SQL),
    (j.truncate_stacks_job, j.TRUNCATE_STACKS_SQL),
    (j.flash_versions_job, j.FLASH_VERSIONS_SQL),
    (j.frame_signatures_job, j.FRAME_SIGNATURES_SQL),
    (j.explode_addons_job, j.EXPLODE_ADDONS_SQL),
    (j.os_dimension_job, j.OS_DIMENSION_SQL),
    (j.normalize_reports_job, j.NORMALIZE_REPORTS_SQL),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_stack_and_annotation_parsing_match_sql(spark, sf_dir, duck, job, sql):
    assert_matches_sql(job(spark, sf_dir), duck, sql)


def test_results_do_not_depend_on_the_session_time_zone(spark, sf_dir, duck):
    """Crash times are zone-less UTC; a session left in another zone is put back to UTC by the readers."""
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_matches_sql(j.normalize_reports_job(spark, sf_dir), duck, j.NORMALIZE_REPORTS_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
