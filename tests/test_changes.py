"""Regression ranges, renamed signatures, the trimmed database copy and the import of crash files."""

import datetime as dt
import gzip

from pyspark.sql import functions as F

from crashflow.operators import regressions
from crashflow.plans import correlation_jobs, fact_jobs
from crashflow.session import scratch_path
from crashflow.sources import trimming
from tests.conftest import assert_matches_sql


def test_regression_ranges_match_sql(spark, sf_dir, duck):
    assert_matches_sql(fact_jobs.regression_ranges_job(spark, sf_dir), duck, fact_jobs.REGRESSION_RANGES_SQL)


def test_regression_range_ends_at_the_last_listed_build_before(spark):
    builds = spark.createDataFrame(
        [("Nimbus", "9.0a1", "nightly", b) for b in (20260301030000, 20260303030000, 20260306030000)] + [("Nimbus", "8.0", "Release", 20260304030000)],
        "product_name string, version string, build_type string, build_id bigint")
    reports = spark.createDataFrame(
        [("nimbus", "9.0a1", "A", "u1", "20260305030000"), ("Nimbus", "9.0a1", "A", "u1", "20260306030000"),
         ("Nimbus", "9.0a1", "A", "u2", "broken"), ("Nimbus", "9.0a1", None, "u3", "20260303990000"),
         ("Nimbus", "9.0a1", "B", "u4", "20260301030000"), ("Nimbus", "9.0a1", "C", "u5", "2026030103"),
         ("Nimbus", "8.0", "A", "u6", "20260304030000")],
        "product string, version string, signature string, uuid string, build string")
    day = dt.date
    assert sorted(map(tuple, regressions.regression_ranges(reports, builds).collect())) == [
        ("nimbus", "9.0a1", "A", day(2026, 3, 5), day(2026, 3, 3), 2, 1), ("nimbus", "9.0a1", "B", day(2026, 3, 1), None, 1, 0)]


def test_signature_changes_add_up(spark, sf_dir):
    archive = spark.read.parquet(f"{sf_dir}/processed_crashes.parquet")
    path = scratch_path(spark, "new-signatures")
    rows = regressions.signature_changes(archive, path).collect()
    assert rows and all(r.old_signature != r.new_signature and 0 < r.crashes <= r.old_crashes for r in rows)
    written = spark.read.parquet(path)
    assert written.count() == sum(r.crashes for r in rows)
    # Once the new signatures are applied, nothing is left to change.
    document = F.from_json("processed_json", "map<string,string>")
    applied = archive.join(written, "uuid").withColumn(
        "processed_json", F.to_json(F.map_concat(F.map_filter(document, lambda k, _: k != "signature"), F.create_map(F.lit("signature"), "new_signature"))))
    assert applied.count() and regressions.signature_changes(applied, scratch_path(spark, "new-signatures")).count() == 0
    assert correlation_jobs.signature_changes_job(spark, sf_dir).columns == ["old_signature", "new_signature", "crashes", "old_crashes"]


def test_trimmed_copy_matches_sql(spark, sf_dir, duck):
    assert_matches_sql(fact_jobs.trim_old_data_job(spark, sf_dir), duck, fact_jobs.TRIM_OLD_DATA_SQL)


def test_old_weeks_are_not_read(spark, sf_dir):
    path = scratch_path(spark, "copy")
    trimming.store_by_age({"crash_reports": spark.read.parquet(f"{sf_dir}/crash_reports.parquet")}, path)
    stored = spark.read.parquet(f"{path}/crash_reports")
    kept = stored.where(F.col("report_week") >= trimming.oldest_kept("crash_reports", "2026-05-12"))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(report_week" in plan
    assert 0 < kept.count() < stored.count()
