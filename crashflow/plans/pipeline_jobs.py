"""Pipelines run over a data folder, each writing under a new folder of the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashflow.operators import facts, ranking
from crashflow.plans import pipelines as pl
from crashflow.plans.processing_jobs import OS_VERSIONS_SQL
from crashflow.plans.ranking_jobs import FIND_DUPLICATES_SQL, version_ids
from crashflow.session import scratch_path
from crashflow.sources import sinks
from crashflow.sources.tables import Tables


def process_submissions_job(spark: SparkSession, data_dir: str, start: str = "2026-03-27", end: str = "2026-03-31") -> DataFrame:
    t = Tables(spark, data_dir)
    return pl.process_submissions(spark, t.raw_crashes, t.crash_reports, scratch_path(spark, "daily-processing"), start, end)


def reprocess_broken_job(spark: SparkSession, data_dir: str, since: str = "2026-03-27") -> DataFrame:
    t = Tables(spark, data_dir)
    table = scratch_path(spark, "reports")
    stored = t.crash_reports.withColumn("report_day", F.to_date("date_processed"))
    sinks.write_partitioned(stored, table)
    broken = (F.col("product") == "Nimbus") & (F.col("version") == "9.0a1") & (F.col("os_name") == "Linux")
    return pl.reprocess_broken(spark, t.raw_crashes, t.crash_reports, t.processor_jobs, since, broken, table, scratch_path(spark, "reports-stage"))


def refresh_facts_job(spark: SparkSession, data_dir: str, first_day: str = "2026-03-20", last_day: str = "2026-03-22",
                      product: str | None = "Nimbus") -> DataFrame:
    t = Tables(spark, data_dir)
    out = scratch_path(spark, "facts")
    pl.refresh_facts(spark, t, out, "2026-03-01", "2026-03-28")
    return pl.refresh_facts(spark, t, out, first_day, last_day, product)


def nightly_fact_refresh_job(spark: SparkSession, data_dir: str, first_day: str = "2026-03-28", last_day: str = "2026-03-28") -> DataFrame:
    return pl.nightly_fact_refresh(spark, Tables(spark, data_dir), scratch_path(spark, "nightly"), first_day, last_day)


def bug_feed_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.bug_feed_sync(spark, Tables(spark, data_dir), scratch_path(spark, "bugs"))


def public_archive_export_job(spark: SparkSession, data_dir: str, start: str = "2026-03-01", end: str = "2026-03-29") -> DataFrame:
    t = Tables(spark, data_dir)
    return pl.public_archive_export(spark, t.processed_crashes, scratch_path(spark, "public-archive"), start, end)


def weekly_top_crashers_report_job(spark: SparkSession, data_dir: str, product: str = "Nimbus", version: str = "6.0",
                                   start: str = "2026-03-22", n: int = 100) -> DataFrame:
    t = Tables(spark, data_dir)
    trend = pl.weekly_top_crashers(t.crash_reports, product, version, start, n)
    pl.export_top_crashers(trend, pl.signature_versions(t.crash_reports, product), scratch_path(spark, "weekly-top-crashers"))
    return trend


def export_top_crashers_job(spark: SparkSession, data_dir: str, product: str = "Nimbus", version: str = "6.0") -> DataFrame:
    t = Tables(spark, data_dir)
    tcbs = facts.daily_signature_counts(t.crash_reports, t.product_versions, t.release_builds)
    ids = version_ids(t.product_versions, product, version)
    f = tcbs.join(ids, "product_version_id", "left_semi")
    trend = ranking.top_crasher_trends(f, "2026-03-31", 7, 100, extra_counts=("win_count", "mac_count", "lin_count"))
    return pl.export_top_crashers(trend, pl.signature_versions(t.crash_reports, product), scratch_path(spark, "top-crashers-csv"))


def daily_crash_export_job(spark: SparkSession, data_dir: str, day: str = "2026-03-20") -> DataFrame:
    return pl.write_daily_export(Tables(spark, data_dir), day, scratch_path(spark, "daily-export"))


def daily_crash_file_job(spark: SparkSession, data_dir: str, day: str = "2026-03-18") -> DataFrame:
    """The published crash file of one day, written as an internal and a public copy."""
    return pl.write_daily_crash_file(Tables(spark, data_dir), day, scratch_path(spark, "daily-crash-file"))


def correlation_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.correlation_batch(Tables(spark, data_dir).processed_crashes)


DAILY_CRASH_FILE_SQL = f"""
WITH dup AS ({FIND_DUPLICATES_SQL.strip()}),
os AS ({OS_VERSIONS_SQL.strip()}),
r AS (
  SELECT c.*, (SELECT v.clean FROM os v WHERE v.os_name IS NOT DISTINCT FROM c.os_name AND v.os_version IS NOT DISTINCT FROM c.os_version) AS clean
  FROM crash_reports c WHERE CAST(date_processed AS DATE) = DATE '2026-03-18'
),
w AS (
  SELECT r.uuid, signature, url, strftime(client_crash_date, '%Y%m%d%H%M') AS client_crash_date, strftime(date_processed, '%Y%m%d%H%M') AS date_processed,
         last_crash, product, version, build,
         coalesce((SELECT string_agg(DISTINCT repository, ',' ORDER BY repository) FROM release_builds b
                   WHERE lower(b.product_name) = lower(r.product) AND b.version = r.version), '') AS branch,
         os_name, clean AS os_version, cpu_name || ' | ' || cpu_info AS cpu_info, address,
         coalesce((SELECT array_to_string(list_sort(list(DISTINCT bug_id)), ',') FROM bug_links l WHERE l.signature = r.signature), '') AS bug_list,
         replace(user_comments, chr(9), ' ') AS user_comments, uptime, CASE WHEN contains(email, '@') THEN 'yes' ELSE '' END AS email,
         CAST((SELECT sum(adu_count) FROM adu_counts a
               WHERE a.adu_date = DATE '2026-03-19' AND a.product_name = r.product AND a.product_version = r.version
                 AND CASE a.product_os_platform WHEN 'Darwin' THEN 'Mac' ELSE a.product_os_platform[1:3] END = r.os_name[1:3]
                 AND contains(r.os_version, a.product_os_version)) AS BIGINT) AS adu_count,
         topmost_filenames, CASE addons_checked WHEN true THEN 'checked' WHEN false THEN 'not' ELSE '[unknown]' END AS addons_checked,
         flash_version, hangid, reason, process_type, app_notes, install_age, dup.duplicate_of, release_channel
  FROM r LEFT JOIN dup ON dup.uuid = r.uuid
)
SELECT {", ".join(
    c if c in ("last_crash", "uptime", "adu_count", "install_age")
    else f"replace(replace(trim(coalesce({c}, chr(92) || 'N'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), chr(13), ''), chr(10), ' | ') AS {c}"
    for c in pl.CRASH_FILE_COLUMNS)}
FROM w
"""

WEEKLY_TOP_CRASHERS_REPORT_SQL = """
WITH r AS (
  SELECT *, CASE WHEN CAST(date_processed AS DATE) BETWEEN DATE '2026-03-22' AND DATE '2026-03-28' THEN 0
                 WHEN CAST(date_processed AS DATE) BETWEEN DATE '2026-03-15' AND DATE '2026-03-21' THEN 1 END AS period
  FROM crash_reports WHERE lower(product) = 'nimbus' AND lower(version) = '6.0' AND signature IS NOT NULL
),
g AS (
  SELECT period, signature, count(*) AS count,
         count(*) FILTER (WHERE os_name LIKE 'Windows%') AS win_count, count(*) FILTER (WHERE os_name LIKE 'Mac%') AS mac_count,
         count(*) FILTER (WHERE os_name LIKE 'Linux%') AS lin_count
  FROM r WHERE period IS NOT NULL GROUP BY 1, 2
),
k AS (SELECT *, row_number() OVER (PARTITION BY period ORDER BY count DESC, signature) - 1 AS rank FROM g)
SELECT CAST(c.rank AS INTEGER) AS rank, c.signature, CAST(c.count AS BIGINT) AS count,
       c.count / (SELECT count(*) FROM r WHERE period = 0) AS share, CAST(p.rank AS INTEGER) AS previous_rank,
       CAST(p.rank - c.rank AS INTEGER) AS change,
       CASE WHEN p.rank IS NULL THEN 'new' WHEN abs(p.rank - c.rank) < 5 THEN 'static' WHEN p.rank - c.rank > 0 THEN 'up' ELSE 'down' END AS trend,
       CAST(c.win_count AS BIGINT) AS win_count, CAST(c.mac_count AS BIGINT) AS mac_count, CAST(c.lin_count AS BIGINT) AS lin_count
FROM k c LEFT JOIN k p ON p.signature = c.signature AND p.period = 1 AND p.rank < 100
WHERE c.period = 0 AND c.rank < 100
"""

