"""Search and listing queries over the report table, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashflow.functions.common import in_range
from crashflow.operators import dump_index, search
from crashflow.operators import processing as proc
from crashflow.operators.dimensions import resolve_versions
from crashflow.operators.search import Criteria
from crashflow.plans.ranking_jobs import HOT_SIGNATURE
from crashflow.plans.sql_fragments import RESOLVED_REPORTS_SQL
from crashflow.session import scratch_path
from crashflow.sources.tables import Tables


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).crash_reports


def filter_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Criteria(
        start="2026-03-08", end="2026-03-15", products=("Nimbus", "Kite"), os_prefixes=("Windows", "Mac"),
        browser_only=True, signature="Lock", signature_mode="contains",
    )
    return search.filter_reports(_reports(spark, data_dir), c).select("id", "uuid", "signature")


FILTER_REPORTS_SQL = """
SELECT id, uuid, signature FROM crash_reports
WHERE date_processed >= TIMESTAMP '2026-03-08' AND date_processed < TIMESTAMP '2026-03-15'
  AND product IN ('Nimbus', 'Kite') AND (os_name LIKE 'Windows%' OR os_name LIKE 'Mac%')
  AND (process_type IS NULL OR process_type = '') AND strpos(signature, 'Lock') > 0
  AND (release_channel IS NULL OR lower(release_channel) NOT IN ('nightly', 'aurora'))
"""


def search_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.search_text(_reports(spark, data_dir), ["lock", "flush"], offset=50, limit=100)


SEARCH_TEXT_SQL = """
SELECT id, date_processed, signature FROM crash_reports
WHERE list_has_any(string_split_regex(lower(coalesce(signature, '')), '[^a-z0-9]+'), ['lock', 'flush'])
   OR list_has_any(string_split_regex(lower(coalesce(reason, '')), '[^a-z0-9]+'), ['lock', 'flush'])
ORDER BY date_processed DESC, id LIMIT 100 OFFSET 50
"""


def search_signatures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Criteria(start="2026-03-01", end="2026-03-29", products=("Nimbus",), exclude_channels=())
    return search.search_signatures(_reports(spark, data_dir), c, limit=1000)


SEARCH_SIGNATURES_SQL = """
SELECT signature, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE os_name LIKE 'Windows%') AS BIGINT) AS win_count,
       CAST(count(*) FILTER (WHERE os_name LIKE 'Mac%') AS BIGINT) AS mac_count,
       CAST(count(*) FILTER (WHERE os_name LIKE 'Linux%') AS BIGINT) AS lin_count,
       CAST(count(*) FILTER (WHERE hangid IS NOT NULL) AS BIGINT) AS hang_count,
       CAST(count(*) FILTER (WHERE process_type IS NOT NULL AND process_type <> '') AS BIGINT) AS plugin_count
FROM crash_reports
WHERE date_processed >= TIMESTAMP '2026-03-01' AND date_processed < TIMESTAMP '2026-03-29' AND product = 'Nimbus'
GROUP BY signature ORDER BY total DESC, signature ASC NULLS FIRST LIMIT 1000
"""


def search_by_version_job(spark: SparkSession, data_dir: str, start: str = "2026-03-08", end: str = "2026-03-15",
                          wanted: tuple[str, ...] = ("Nimbus:7.0b3", "Nimbus:6.0", "Kite:6.0"), branch: str = "beta-main") -> DataFrame:
    """Which signatures crash certain versions, betas told apart, and which crash a branch?"""
    t = Tables(spark, data_dir)
    reports = t.crash_reports.filter(in_range("date_processed", start, end))
    by_version = search.search_by_version(resolve_versions(reports, t.product_versions, t.release_builds), t.product_versions, list(wanted))
    by_branch = search.search_by_branch(reports, t.release_builds, branch)
    return by_version.select(F.lit("version").alias("search"), "*").unionByName(by_branch.select(F.lit("branch").alias("search"), "*"))


SEARCH_BY_VERSION_SQL = f"""
WITH {RESOLVED_REPORTS_SQL.strip()},
found AS (
  SELECT 'version' AS search, r.signature, r.os_name, r.hangid, r.process_type
  FROM resolved r JOIN product_versions pv USING (product_version_id)
  WHERE r.channel IN ('Release', 'Beta') AND pv.product_name || ':' || pv.version_string IN ('Nimbus:7.0b3', 'Nimbus:6.0', 'Kite:6.0')
    AND r.date_processed >= TIMESTAMP '2026-03-08' AND r.date_processed < TIMESTAMP '2026-03-15'
  UNION ALL
  SELECT 'branch', r.signature, r.os_name, r.hangid, r.process_type FROM crash_reports r
  WHERE r.date_processed >= TIMESTAMP '2026-03-08' AND r.date_processed < TIMESTAMP '2026-03-15'
    AND EXISTS (SELECT 1 FROM release_builds rb WHERE rb.repository = 'beta-main'
                  AND lower(rb.product_name) = lower(r.product) AND rb.version = r.version)
)
SELECT search, signature, count(*) AS total,
       count(*) FILTER (WHERE os_name LIKE 'Windows%') AS win_count,
       count(*) FILTER (WHERE os_name LIKE 'Mac%') AS mac_count,
       count(*) FILTER (WHERE os_name LIKE 'Linux%') AS lin_count,
       count(*) FILTER (WHERE hangid IS NOT NULL) AS hang_count,
       count(*) FILTER (WHERE process_type IS NOT NULL AND process_type <> '') AS plugin_count
FROM found GROUP BY 1, 2
"""


def search_plugins_job(spark: SparkSession, data_dir: str, term: str = "flash") -> DataFrame:
    """Plugin crashes from raw submissions, signed from their stack text, matched on plugin name or file."""
    raw = proc.with_meta(Tables(spark, data_dir).raw_crashes)
    signed = proc.crash_signatures(raw.filter(F.try_element_at("meta", F.lit("ProcessType")) == "plugin"))
    crashes = signed.select(
        "signature",
        F.try_element_at("meta", F.lit("PluginName")).alias("plugin_name"),
        F.try_element_at("meta", F.lit("PluginVersion")).alias("plugin_version"),
        F.try_element_at("meta", F.lit("PluginFilename")).alias("plugin_filename"),
    )
    return search.search_plugins(crashes, term)


def count_matches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Criteria(start="2026-03-15", end="2026-03-22", products=("Nimbus",), versions=("6.0",), exclude_channels=())
    return search.count_matches(_reports(spark, data_dir), c)


COUNT_MATCHES_SQL = """
SELECT CAST(count(DISTINCT signature) AS BIGINT) AS signatures, CAST(count(DISTINCT uuid) AS BIGINT) AS reports
FROM crash_reports
WHERE date_processed >= TIMESTAMP '2026-03-15' AND date_processed < TIMESTAMP '2026-03-22'
  AND product = 'Nimbus' AND version = '6.0'
"""


def list_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Criteria(start="2026-03-20", end="2026-03-27", products=("Kite",), exclude_channels=())
    return search.list_reports(_reports(spark, data_dir), c, limit=200)


LIST_REPORTS_SQL = """
SELECT id, date_processed, client_crash_date - to_seconds(install_age) AS install_time,
       CASE WHEN signature IS NULL THEN '(null signature)' WHEN signature = '' THEN '(empty signature)' ELSE signature END AS signature_label
FROM crash_reports
WHERE product = 'Kite' AND date_processed >= TIMESTAMP '2026-03-20' AND date_processed < TIMESTAMP '2026-03-27'
ORDER BY date_processed DESC, id DESC LIMIT 200
"""


def list_comments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Criteria(start="2026-03-01", end="2026-03-29", exclude_channels=())
    return search.list_comments(_reports(spark, data_dir), c)


LIST_COMMENTS_SQL = """
SELECT id, CASE WHEN trim(email) = '' THEN NULL ELSE email END AS email, client_crash_date, user_comments
FROM crash_reports
WHERE user_comments IS NOT NULL AND trim(user_comments) <> ''
  AND date_processed >= TIMESTAMP '2026-03-01' AND date_processed < TIMESTAMP '2026-03-29'
ORDER BY 2 ASC NULLS LAST, client_crash_date ASC NULLS LAST, id
"""


def build_frequency_job(spark: SparkSession, data_dir: str, signature: str = HOT_SIGNATURE) -> DataFrame:
    c = Criteria(start="2026-03-01", end="2026-03-29", products=("Nimbus",), exclude_channels=())
    return search.build_frequency(_reports(spark, data_dir), signature, c)


BUILD_FREQUENCY_SQL = f"""
WITH r AS (
  SELECT CASE WHEN regexp_full_match(substr(build, 1, 8), '[0-9]{{8}}') THEN try_strptime(substr(build, 1, 8), '%Y%m%d')::DATE END AS build_day, coalesce(signature = '{HOT_SIGNATURE}', false) AS hit,
         CASE WHEN os_name LIKE 'Windows%' THEN 'win' WHEN os_name LIKE 'Mac%' THEN 'mac' WHEN os_name LIKE 'Linux%' THEN 'lin' END AS os
  FROM crash_reports
  WHERE product = 'Nimbus' AND date_processed >= TIMESTAMP '2026-03-01' AND date_processed < TIMESTAMP '2026-03-29'
),
g AS (
  SELECT build_day, count(*) FILTER (WHERE hit) AS count, count(*) AS total,
         count(*) FILTER (WHERE hit AND os = 'win') AS win_count, count(*) FILTER (WHERE os = 'win') AS win_total,
         count(*) FILTER (WHERE hit AND os = 'mac') AS mac_count, count(*) FILTER (WHERE os = 'mac') AS mac_total,
         count(*) FILTER (WHERE hit AND os = 'lin') AS lin_count, count(*) FILTER (WHERE os = 'lin') AS lin_total
  FROM r WHERE build_day IS NOT NULL GROUP BY build_day
)
SELECT build_day, CAST(count AS BIGINT) AS count, CAST(total AS BIGINT) AS total, count / total AS ratio,
       CAST(win_count AS BIGINT) AS win_count, CAST(win_total AS BIGINT) AS win_total,
       CASE WHEN win_total = 0 THEN 0.0 ELSE win_count / win_total END AS win_ratio,
       CAST(mac_count AS BIGINT) AS mac_count, CAST(mac_total AS BIGINT) AS mac_total,
       CASE WHEN mac_total = 0 THEN 0.0 ELSE mac_count / mac_total END AS mac_ratio,
       CAST(lin_count AS BIGINT) AS lin_count, CAST(lin_total AS BIGINT) AS lin_total,
       CASE WHEN lin_total = 0 THEN 0.0 ELSE lin_count / lin_total END AS lin_ratio
FROM g
"""


def signature_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Criteria(start="2026-03-01", end="2026-03-29", exclude_channels=())
    return search.signature_profile(_reports(spark, data_dir), c)


SIGNATURE_PROFILE_SQL = """
WITH r AS (SELECT * FROM crash_reports WHERE signature IS NOT NULL
             AND date_processed >= TIMESTAMP '2026-03-01' AND date_processed < TIMESTAMP '2026-03-29'),
s AS (SELECT signature, count(*) FILTER (WHERE os_name LIKE 'Windows%') AS w, count(*) FILTER (WHERE os_name LIKE 'Mac%') AS m,
             count(*) FILTER (WHERE os_name LIKE 'Linux%') AS l FROM r GROUP BY signature),
v AS (SELECT signature, concat_ws(' ', product, version) AS pv, count(*) AS n FROM r GROUP BY 1, 2),
t AS (SELECT signature, pv FROM (SELECT *, row_number() OVER (PARTITION BY signature ORDER BY n DESC, pv) AS rk FROM v) WHERE rk = 1)
SELECT s.signature, CAST(w AS BIGINT) AS win_count, CAST(m AS BIGINT) AS mac_count, CAST(l AS BIGINT) AS lin_count,
       CASE WHEN w >= m AND w >= l THEN 'Windows' WHEN m >= l THEN 'Mac' ELSE 'Linux' END AS dominant_os, t.pv AS top_version
FROM s JOIN t USING (signature)
"""


# What a crash analyst looks for: an injecting module, the Flash player, garbage collection.
DUMP_SEARCHES = {"hook": ["EvilHook"], "flash": ["NPSWF32", "libflashplayer"], "marker": ["GCMarker", "DrainStack"]}


def search_dumps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which archived crashes name these modules or functions anywhere in their stack text?"""
    index = scratch_path(spark, "dump-index")
    dump_index.index_dumps(Tables(spark, data_dir).processed_crashes, index)
    return dump_index.search_dumps(spark, index, DUMP_SEARCHES)


SEARCH_DUMPS_SQL = """
WITH d AS (
  SELECT processed_json AS j FROM processed_crashes WHERE json_valid(processed_json) AND json_type(processed_json) = 'OBJECT'
),
w AS (
  SELECT j->>'uuid' AS uuid, TRY_CAST(j->>'date_processed' AS TIMESTAMP) AS date_processed, j->>'product' AS product, j->>'version' AS version,
         j->>'signature' AS signature,
         list_transform(regexp_extract_all(concat_ws(chr(10), j->>'signature', j->>'dump'), '[\\p{L}\\p{Nd}]+'), lambda x: lower(x)) AS words
  FROM d
),
s AS (SELECT * FROM (VALUES ('hook', ['evilhook']), ('flash', ['libflashplayer', 'npswf32']), ('marker', ['drainstack', 'gcmarker'])) t(search, terms))
SELECT search, uuid, date_processed, product, version, signature, list_filter(terms, lambda t: list_contains(words, t)) AS terms
FROM w, s WHERE list_has_any(words, terms)
"""
