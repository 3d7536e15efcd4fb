"""Pipelines: reference SQL where the result is fixed, invariants where it is not."""

import datetime as dt
import json
from types import SimpleNamespace

from pyspark.sql import functions as F

from crashflow.operators import ranking
from crashflow.plans import pipeline_jobs as j, pipelines as pl
from crashflow.session import scratch_path
from crashflow.sources.tables import Tables
from tests.conftest import assert_matches_sql, normalized_rows


def test_weekly_report_matches_sql(spark, sf_dir, duck):
    assert_matches_sql(j.weekly_top_crashers_report_job(spark, sf_dir), duck, j.WEEKLY_TOP_CRASHERS_REPORT_SQL)


def test_public_archive_has_no_personal_keys(spark, sf_dir):
    rows = j.public_archive_export_job(spark, sf_dir).collect()
    assert rows
    for r in rows:
        doc = json.loads(r.json)
        assert not {"url", "email", "user_id"} & set(doc)
        assert doc["uuid"] == r.uuid


def test_refresh_rewrites_only_its_days(spark, sf_dir):
    t = Tables(spark, sf_dir)
    given = {n: getattr(t, n) for n in ("crash_reports", "product_versions", "release_builds", "adu_counts")}
    out = scratch_path(spark, "facts")

    def facts():
        return {name: normalized_rows(spark.read.parquet(f"{out}/{name}").collect()) for name in ("tcbs", "daily_crashes", "product_adu")}

    pl.refresh_facts(spark, SimpleNamespace(**given), out, "2026-03-20", "2026-03-23")
    first = facts()
    pl.refresh_facts(spark, SimpleNamespace(**given), out, "2026-03-21", "2026-03-22")
    assert facts() == first
    # All reports of a day are withdrawn: its facts go, those of other days stay.
    day = dt.date(2026, 3, 21)
    given["crash_reports"] = given["crash_reports"].where(F.to_date("date_processed") != F.lit(day))
    pl.refresh_facts(spark, SimpleNamespace(**given), out, "2026-03-21", "2026-03-22", "Nimbus")
    after = facts()
    nimbus = {r[0] for r in t.product_versions.where("product_name = 'Nimbus'").select("product_version_id").collect()}
    columns = spark.read.parquet(f"{out}/tcbs").columns
    at, version = columns.index("day"), columns.index("product_version_id")
    gone = [r for r in first["tcbs"] if r[at] == day and r[version] in nimbus]
    assert gone and after["tcbs"] == [r for r in first["tcbs"] if r not in gone]
    pl.refresh_facts(spark, SimpleNamespace(**given), out, "2026-03-21", "2026-03-21")
    assert facts()["tcbs"] == [r for r in first["tcbs"] if r[at] != day]


def test_reprocessing_looks_up_stored_reports_without_moving_them(spark, sf_dir):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "32k")  # small tables then join as large ones do by default
    try:
        found = j.reprocess_broken_job(spark, sf_dir)
        assert found.count() > 0
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)


def test_daily_crash_file_and_its_public_copy(spark, sf_dir, duck):
    assert_matches_sql(j.daily_crash_file_job(spark, sf_dir), duck, j.DAILY_CRASH_FILE_SQL)
    out = scratch_path(spark, "crash-file")
    rows = pl.write_daily_crash_file(Tables(spark, sf_dir), "2026-03-18", out).collect()
    read = spark.read.option("header", True).option("sep", "\t")
    assert read.csv(f"{out}/internal").columns == read.csv(f"{out}/public").columns == pl.CRASH_FILE_COLUMNS
    public = read.csv(f"{out}/public").collect()
    assert len(public) == len(rows) and {r.url for r in public} == {"URL (removed)"} and {r.email for r in public} == {None}
    times = [r.date_processed for r in rows]
    assert times == sorted(times)


def test_signatures_from_archived_dumps(spark, sf_dir):
    """Signatures computed from archived stack text mostly agree with the signatures stored beside them.

    The archive also holds documents whose stored signature was set by hand
    or by older rules, so agreement is measured, not required row by row.
    """
    from crashflow.operators import processing as proc
    from crashflow.sources.processed import processed_docs

    docs = processed_docs(Tables(spark, sf_dir).processed_crashes).select(
        "uuid", F.col("dump").alias("stackwalk"), F.col("signature").alias("stored"), F.col("doc.hangid").alias("hangid")
    )
    signed = proc.crash_signatures(docs, hang_col=F.col("hangid").isNotNull()).select("stored", "signature").collect()
    agree = sum(1 for r in signed if r.stored == r.signature)
    assert agree / len(signed) > 0.75, (agree, len(signed))


def test_process_submissions_quarantines_bad_rows(spark, sf_dir):
    out = j.process_submissions_job(spark, sf_dir)
    assert out.filter(F.col("product").isNull() | F.col("version").isNull()).count() == 0
    assert out.count() > 0


def test_search_for_duplicates_carries_keys_instead_of_reports(spark):
    """The reports are made up for this test."""
    same = ", ".join(f"'{c}' AS {c}" for c in ranking.DUPLICATE_KEY)
    reports = spark.sql(f"""
        SELECT uuid, {same}, TIMESTAMP_NTZ '2026-03-18 10:00:00' + make_dt_interval(0, 0, 0, n) AS date_processed,
               TIMESTAMP_NTZ '2026-03-18 09:00:00' + make_dt_interval(0, 0, 0, n) AS client_crash_date, 100 + n AS uptime, 200 + n AS install_age
        FROM VALUES ('a', 0), ('b', 9) AS t(uuid, n)""")
    found = pl.duplicates_of(reports.where("uuid = 'b'"), reports)
    assert sorted(map(tuple, found.collect())) == [("a", "a"), ("b", "a")]
    above_the_joins = found._jdf.queryExecution().analyzed().toString().split("LeftSemi")[0]
    assert "sha2" not in above_the_joins
