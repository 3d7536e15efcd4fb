"""Archive analytics checked against independent SQL over the sample tables."""

import json
import os

import duckdb
import pytest

from crashflow.operators import correlation as corr
from crashflow.plans import correlation_jobs as j
from tests.conftest import assert_matches_sql, data_root

CASES = [
    (j.module_list_job, j.MODULE_LIST_SQL),
    (j.frame_frequency_job, j.FRAME_FREQUENCY_SQL),
    (j.module_adoption_job, j.MODULE_ADOPTION_SQL),
    (j.submission_stats_job, j.SUBMISSION_STATS_SQL),
    (j.dump_size_trends_job, j.DUMP_SIZE_TRENDS_SQL),
    (j.dump_size_distribution_job, j.DUMP_SIZE_DISTRIBUTION_SQL),
    (j.threads_vs_dump_size_job, j.THREADS_VS_DUMP_SIZE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_correlation_matches_sql(spark, sf_dir, duck, job, sql):
    assert_matches_sql(job(spark, sf_dir), duck, sql)


def test_correlations_by_os_version_match_sql(spark):
    """Few crashes share a key on one OS version, so this needs the largest sample."""
    folder = os.path.join(data_root(), "sf0.1")
    con = duckdb.connect()
    for name in ("processed_crashes", "feature_labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    found = j.correlations_by_os_version_job(spark, folder)
    assert found.where("label is not null").count() > 0
    assert_matches_sql(found, con, j.CORRELATIONS_BY_OS_VERSION_SQL)


MORE = [
    (j.module_correlation_job, j.MODULE_CORRELATION_SQL),
    (j.addon_correlation_job, j.ADDON_CORRELATION_SQL),
    (j.core_count_correlation_job, j.CORE_COUNT_CORRELATION_SQL),
    (j.version_correlation_job, j.VERSION_CORRELATION_SQL),
    (j.feature_counts_job, j.FEATURE_COUNTS_SQL),
    (j.feature_index_job, j.FEATURE_INDEX_SQL),
    (j.feature_matrix_job, j.FEATURE_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_archive_analytics_match_sql(spark, sf_dir, duck, job, sql):
    assert_matches_sql(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("by_os_version", [False, True])
def test_versions_are_unfolded_after_the_last_join(spark, by_os_version):
    """Hits times versions grows with the square of the archive, so no join may shuffle it. The crashes are made up for this test."""
    def crash(i: int, signature: str, version: str):
        dump = f"Module|own.dll|{version}|own.pdb|A{i}|0|1|1\n" if version else ""
        text = json.dumps({"os_name": "Windows NT", "os_version": "6.1", "signature": signature, "reason": "R", "dump": dump + "\n"})
        return f"u{i}", text, 1

    versions = {"first": ["1"] * 9 + ["2"] * 3, "second": ["1"] * 4 + ["3"] * 8, "third": ["4"] + [""] * 29}
    rows = [(s, v) for s, own in versions.items() for v in own]
    archive = spark.createDataFrame([crash(i, *r) for i, r in enumerate(rows)], "uuid string, processed_json string, raw_dump_size long")
    if by_os_version:
        labels = spark.createDataFrame([], "feature string, kind string, label string")
        found = corr.correlations_by_os_version(archive, labels).withColumnRenamed("item_version", "module_version")
    else:
        found = corr.version_correlation(archive)
    got = {(r.key, r.module_version): (r.sig_count, r.sig_share, r.os_share) for r in found.collect()}
    assert got == {
        (f"{s}|R", v): (versions[s].count(v), versions[s].count(v) / 12, sum(own.count(v) for own in versions.values()) / 54)
        for s in ("first", "second") for v in "1234"}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate inline" in plan.split("Join")[0]
