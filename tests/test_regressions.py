"""Hand-made rows for cases that once lost data or stopped a job. All values are made up for these tests."""

import json

from pyspark.sql import functions as F

from crashflow.functions.common import in_range
from crashflow.operators import facts
from crashflow.operators import processing as proc
from crashflow.plans import pipelines
from crashflow.sources import processed

RAW = "uuid string, submitted timestamp_ntz, meta_json string, stackwalk string"


def _raw(spark, rows):
    df = spark.createDataFrame([(u, s, json.dumps(m), "") for u, s, m in rows], "uuid string, submitted string, meta_json string, stackwalk string")
    return df.withColumn("submitted", F.col("submitted").cast("timestamp_ntz"))


def test_out_of_range_numbers_give_a_row_with_a_note(spark):
    base = {"ProductName": "Nimbus", "Version": "6.0"}
    odd = [{key: value} for key in ("CrashTime", "StartupTime", "InstallTime", "SecondsSinceLastCrash")
           for value in ("99999999999999999999", "99999999999999999", "abc")] + [{"timestamp": 1e300}, {"timestamp": -5}]
    raw = _raw(spark, [(f"u{i}", "2026-03-27 10:00:00", base | extra) for i, extra in enumerate(odd)])
    rows = proc.process_crashes(raw).select("uuid", "report.client_crash_date", "processor_notes").collect()
    assert len(rows) == len(odd)
    assert all(r.client_crash_date is not None for r in rows)
    assert all("not a usable number" in r.processor_notes for r in rows if int(r.uuid[1:]) < 12)


def test_documents_with_unexpected_field_types_are_kept(spark):
    docs = [{"uuid": "a", "uptime": "12", "date_processed": "2026-03-02 00:00:00.000000"}, {"uuid": "b", "uptime": 12.5, "addons": "none"},
            {"uuid": "c", "addons": [["x", "1"]]}]
    archive = spark.createDataFrame([(d["uuid"], json.dumps(d)) for d in docs] + [("d", '{"uuid": "d"')], "uuid string, processed_json string")
    assert {r.doc_uuid for r in processed.processed_docs(archive).select("doc_uuid").collect()} == {"a", "b", "c"}
    assert [tuple(r) for r in processed.archived_addons(archive).collect()] == [("c", 0, "x", "1")]


def test_versions_with_hangs_only_have_no_crashes_but_users(spark):
    daily = spark.sql("SELECT 1L AS product_version_id, DATE '2026-03-02' AS adu_day, 'win' AS os_short, 'c' AS report_type, 4L AS count")
    adu = spark.sql("SELECT 1L AS product_version_id, DATE '2026-03-02' AS adu_date, 'win' AS os_short, 50L AS adu")
    row = facts.crashes_and_users(daily, adu, "any", "2026-03-01", "2026-03-29").first()
    assert (row.crashes, row.users) == (0, 50)


def test_open_date_ranges(spark):
    days = spark.sql("SELECT explode(sequence(DATE '2026-03-01', DATE '2026-03-05')) AS d").select(F.col("d").cast("timestamp_ntz").alias("d"))
    assert [days.where(in_range("d", *r)).count() for r in (("2026-03-03", None), (None, "2026-03-03"), (None, None))] == [3, 2, 5]


def test_new_submissions_leave_out_repeats_and_stored_crashes(spark):
    raw = _raw(spark, [("a", "2026-03-27", {}), ("a", "2026-03-28", {}), ("b", "2026-03-27", {}), ("c", "2026-03-27", {})])
    stored = spark.createDataFrame([("b",)], "uuid string")
    rows = pipelines.new_submissions(raw, stored).select("uuid", F.day("submitted").alias("d")).collect()
    assert sorted(map(tuple, rows)) == [("a", 27), ("c", 27)]
