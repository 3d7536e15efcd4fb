"""Scans and sinks checked against independent SQL over the sample tables."""

import pytest

from crashflow.plans import correlation_jobs, processing_jobs, source_jobs as j
from crashflow.session import scratch_path
from crashflow.sources import builds
from tests.conftest import assert_matches_sql

CASES = [
    (j.read_processed_crashes_job, j.READ_PROCESSED_CRASHES_SQL),
    (j.write_public_crashes_job, j.WRITE_PUBLIC_CRASHES_SQL),
    (j.upsert_reports_job, j.UPSERT_REPORTS_SQL),
    (j.ingest_builds_job, j.INGEST_BUILDS_SQL),
    (j.sample_crashes_job, j.SAMPLE_CRASHES_SQL),
    (j.apply_retention_job, j.APPLY_RETENTION_SQL),
    (j.import_builds_job, j.IMPORT_BUILDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_source_matches_sql(spark, sf_dir, duck, job, sql):
    assert_matches_sql(job(spark, sf_dir), duck, sql)


def test_read_bug_feed_matches_sql(spark, sf_dir, duck):
    assert_matches_sql(j.read_bug_feed_job(spark, sf_dir), duck, j.READ_BUG_FEED_SQL)


def test_read_raw_crashes_matches_sql(spark, sf_dir, duck):
    assert_matches_sql(j.read_raw_crashes_job(spark, sf_dir), duck, j.READ_RAW_CRASHES_SQL)


def test_fetch_crashes_links_equal_full_duplicate_search(spark, sf_dir):
    from pyspark.sql import functions as F

    from crashflow.operators.ranking import find_duplicates
    from crashflow.sources.tables import Tables
    from tests.conftest import normalized_rows

    got = j.fetch_crashes_job(spark, sf_dir).select("uuid", "duplicate_of").distinct()
    full = find_duplicates(Tables(spark, sf_dir).crash_reports)
    want = got.select("uuid").join(full, "uuid", "left").select("uuid", "duplicate_of").distinct()
    assert got.filter(F.col("duplicate_of").isNotNull()).count() > 0
    assert normalized_rows(got.collect()) == normalized_rows(want.collect())


def test_importing_builds_twice_adds_them_once(spark):
    """Paths and build ids are made up for this test."""
    files = spark.createDataFrame([
        ("kite/nightly/latest-main/kite-9.0a1.en-US.win32.txt", "20260301010101\nhttp://x.test/rev/ab/\nhttp://x.test/rev/cd"),
        ("kite/nightly/latest-main/kite-9.0a1.en-US.amiga.txt", "20260301010101"),
        ("kite/nightly/latest-main/ember-9.0a1.en-US.win32.txt", "20260301010101"),
        ("kite/nightly/latest-main/kite-9.0a1.en-US.macosx.txt", "soon"),
        ("kite/nightly/8.0b2-candidates/build1/win32_info.txt", "buildID=20260201010101"),
        ("kite/nightly/8.0b2-candidates/build2/macosx_info.txt", "buildID=20260202010101"),
        ("kite/nightly/7.0-candidates/build9/win32_info.txt", "buildID=20260101010101"),
        ("kite/nightly/6.0-candidates/build1/win32_info.txt", "buildID=20250101010101"),
        ("kite/nightly/6.0-candidates/build2/win32.zip", None),
    ], "path string, content string")
    feed, skipped = scratch_path(spark, "feed"), scratch_path(spark, "skipped")
    spark.createDataFrame([("Kite", "7.0", "win32", 20260101010101, "release", None, "main")],
                          "product_name string, version string, platform string, build_id long, build_type string, beta_number int, repository string").write.parquet(feed)
    added = {r.path.split("/")[-1]: r for r in builds.import_builds(spark, files, feed, skipped).collect()}
    assert set(added) == {"kite-9.0a1.en-US.win32.txt", "macosx_info.txt"}
    assert added["kite-9.0a1.en-US.win32.txt"].changesets == ["ab", "cd"]
    assert tuple(added["macosx_info.txt"])[1:7] == ("kite", "8.0", "macosx", 20260202010101, "Beta", 2)
    assert builds.import_builds(spark, files, feed, skipped).count() == 0
    assert spark.read.parquet(feed).count() == 3
    reasons = {tuple(r) for r in spark.read.parquet(skipped).groupBy("reason").count().collect()}
    assert reasons == {("not a build description", 3), ("no build id", 1), ("built again later", 2)}


def test_what_is_left_out_is_stored_beside_the_result(spark, sf_dir, duck):
    out = scratch_path(spark, "left-out")

    def stored(path):
        return spark.read.parquet(f"{out}/{path}")

    def counts(path):
        return {tuple(r) for r in stored(path).collect()}

    object_like = "json_valid({0}) AND json_type({0}) = 'OBJECT'"
    j.read_raw_crashes_job(spark, sf_dir, out_path=f"{out}/raw")
    n, bad = duck.execute(f"""SELECT count(*), count(*) FILTER (WHERE NOT coalesce({object_like.format("meta_json")}, false)) FROM raw_crashes
        WHERE submitted >= '2026-03-27' AND submitted < '2026-03-30'""").fetchone()
    assert counts("raw/counts") == {("unreadable", bad), ("rows", n)}
    j.read_processed_crashes_job(spark, sf_dir, out_path=f"{out}/processed")
    n, bad = duck.execute(f"SELECT count(*), count(*) FILTER (WHERE NOT coalesce({object_like.format('processed_json')}, false)) FROM processed_crashes").fetchone()
    assert counts("processed/counts") == {("skipped", bad), ("documents", n)}

    good = processing_jobs.normalize_reports_job(spark, sf_dir, out_path=f"{out}/normal").count()
    rejected, notes = stored("normal/rejected"), stored("normal/notes")
    assert good + rejected.count() == spark.read.parquet(f"{sf_dir}/raw_crashes.parquet").count()
    reasons = {r.reason for r in rejected.select("reason").distinct().collect()}
    assert reasons and reasons <= {"unreadable annotations", "missing ProductName", "missing Version"}
    assert notes.where("note like '%truncated to%'").count() > 0 and notes.where("note is null").count() == 0

    sizes = correlation_jobs.dump_size_distribution_job(spark, sf_dir, f"{out}/oversized")
    oversized = stored("oversized")
    assert oversized.count() == sizes.agg({"over_20mib": "sum"}).first()[0] and oversized.where("size <= 20971520").count() == 0
