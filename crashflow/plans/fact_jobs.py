"""Fact-table queries over a data folder, each with its reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashflow.functions.common import in_range, reuse
from crashflow.operators import dimensions as dim
from crashflow.operators import facts
from crashflow.operators import processing as proc
from crashflow.operators import regressions
from crashflow.plans.sql_fragments import (
    DAILY_SIGNATURE_COUNTS_CTE,
    version_key_sql,
    OS_SHORT_SQL,
    RESOLVED_REPORTS_SQL,
    VISIBLE_REPORTS_SQL,
)
from crashflow.session import scratch_path
from crashflow.sources import trimming
from crashflow.sources.tables import Tables

# Date range of the fact queries: [PERIOD_START, PERIOD_END).
PERIOD_START, PERIOD_END = "2026-03-01", "2026-03-29"
USERS_START, USERS_END = "2026-02-26", "2026-03-31"


def resolve_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    r = dim.resolve_versions(
        t.crash_reports.select("id", "product", "version", "build", "release_channel", "os_name"),
        t.product_versions,
        t.release_builds,
    )
    return r.select("id", "product_version_id", "channel", "os_short")


RESOLVE_VERSIONS_SQL = f"""
WITH {RESOLVED_REPORTS_SQL.strip()}
SELECT id, product_version_id, channel, os_short FROM resolved
"""


def visible_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    r = dim.visible_reports(t.crash_reports.select("id", "product", "version", "build", "date_processed"), t.product_versions)
    return r.select("id", "product_version_id")


VISIBLE_REPORTS_SQL_QUERY = f"""
WITH {VISIBLE_REPORTS_SQL.strip()}
SELECT id, product_version_id FROM visible
"""


def daily_signature_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return facts.daily_signature_counts(t.crash_reports, t.product_versions, t.release_builds)


DAILY_SIGNATURE_COUNTS_SQL = f"""
WITH {DAILY_SIGNATURE_COUNTS_CTE.strip()}
SELECT * FROM tcbs
"""


def windowed_signature_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return facts.windowed_signature_counts(t.crash_reports, t.product_versions)


WINDOWED_SIGNATURE_COUNTS_SQL = f"""
WITH {VISIBLE_REPORTS_SQL.strip()}
SELECT time_bucket(INTERVAL 12 MINUTE, date_processed) + INTERVAL 12 MINUTE AS window_end,
       signature, product_version_id, os_name, os_version,
       CAST(count(*) AS BIGINT) AS count,
       CAST(coalesce(sum(uptime), 0) AS BIGINT) AS uptime_sum,
       CAST(count(*) FILTER (WHERE hangid IS NOT NULL) AS BIGINT) AS hang_count,
       CAST(count(*) FILTER (WHERE process_type = 'plugin') AS BIGINT) AS plugin_count
FROM visible
GROUP BY ALL
"""


def daily_url_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return facts.daily_url_counts(t.crash_reports, t.product_versions)


CLEAN_URL_SQL = """CASE WHEN regexp_matches(url, '^[a-z]+://[^/?#]+')
  THEN substr(regexp_replace(
         regexp_extract(url, '^([a-z]+://[^/?#]+)', 1) || regexp_extract(regexp_extract(url, '^[a-z]+://[^/?#]+(.*)$', 1), '^([^?&=;]*)', 1),
         '/+$', ''), 1, 255) END"""
URL_DOMAIN_SQL = """CASE WHEN regexp_matches(url, '^[a-z]+://[^/?#]+')
  THEN regexp_replace(regexp_extract(url, '^[a-z]+://([^/?#]+)', 1), '^.*@', '') END"""

DAILY_URL_COUNTS_SQL = f"""
WITH {VISIBLE_REPORTS_SQL.strip()},
u AS (
  SELECT CAST(date_processed AS DATE) AS day, {CLEAN_URL_SQL} AS url, {URL_DOMAIN_SQL} AS domain,
         product_version_id, os_name, signature
  FROM visible
),
ranked AS (
  SELECT day, url, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, url) AS rk
  FROM u WHERE url IS NOT NULL GROUP BY day, url
)
SELECT u.day, u.url, u.domain, u.product_version_id, u.os_name, u.signature, CAST(count(*) AS BIGINT) AS count
FROM u JOIN ranked USING (day, url)
WHERE rk <= 500 AND u.signature IS NOT NULL AND u.signature <> ''
GROUP BY ALL
"""


def daily_crash_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return facts.daily_crash_counts(t.crash_reports, t.product_versions)


DAILY_CRASH_COUNTS_CTE = f"""
{VISIBLE_REPORTS_SQL.strip()},
coded AS (
  SELECT CAST(date_processed AS DATE) AS adu_day, product_version_id, {OS_SHORT_SQL} AS os_short, hangid,
         CASE WHEN lower(process_type) = 'content' THEN 'T'
              WHEN (process_type IS NULL OR process_type = '') AND hangid IS NULL THEN 'C'
              WHEN (process_type IS NULL OR process_type = '') THEN 'c'
              WHEN lower(process_type) = 'plugin' AND hangid IS NULL THEN 'P'
              WHEN lower(process_type) = 'plugin' THEN 'p'
              ELSE 'C' END AS code
  FROM visible
  WHERE release_channel IS NULL OR lower(release_channel) NOT IN ('nightly', 'aurora')
),
dcc AS (
  SELECT adu_day, product_version_id, os_short, code AS report_type, CAST(count(*) AS BIGINT) AS count
  FROM coded WHERE os_short IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT adu_day, product_version_id, os_short, 'H', CAST(count(DISTINCT hangid) AS BIGINT)
  FROM coded WHERE os_short IS NOT NULL GROUP BY ALL HAVING count(DISTINCT hangid) > 0
)"""

DAILY_CRASH_COUNTS_SQL = f"""
WITH {DAILY_CRASH_COUNTS_CTE.strip()}
SELECT * FROM dcc
"""


def daily_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return facts.daily_active_users(t.adu_counts, t.product_versions, t.release_builds, USERS_START, USERS_END)


DAILY_ACTIVE_USERS_CTE = f"""
spine AS (
  SELECT pv.product_version_id, d.adu_date, o.os_short, o.platform, pv.product_name, pv.build_type,
         pv.release_version, pv.version_string, pv.beta_number
  FROM product_versions pv,
       (SELECT CAST(range AS DATE) AS adu_date FROM range(DATE '{USERS_START}', DATE '{USERS_END}', INTERVAL 1 DAY)) d,
       (VALUES ('win', 'Windows'), ('mac', 'Darwin'), ('lin', 'Linux')) o(os_short, platform)
  WHERE d.adu_date BETWEEN pv.build_date AND pv.sunset_date + 1
),
dau AS (
  SELECT s.product_version_id, s.adu_date, s.os_short,
         CAST(coalesce((SELECT sum(a.adu_count) FROM adu_counts a
                        WHERE a.adu_date = s.adu_date
                          AND lower(a.product_name) = lower(s.product_name)
                          AND a.product_os_platform = s.platform
                          AND lower(a.build_channel) = lower(s.build_type)
                          AND CASE WHEN s.build_type = 'Beta'
                                   THEN a.product_version = s.version_string
                                        OR (CASE WHEN regexp_full_match(a.build, '[0-9]{{1,18}}') THEN CAST(a.build AS BIGINT) END) IN
                                           (SELECT rb.build_id FROM release_builds rb
                                            WHERE lower(rb.product_name) = lower(s.product_name)
                                              AND rb.version = s.release_version
                                              AND lower(rb.build_type) = 'beta'
                                              AND rb.beta_number IS NOT DISTINCT FROM s.beta_number)
                                   ELSE a.product_version = s.release_version END), 0) AS BIGINT) AS adu
  FROM spine s
)"""

DAILY_ACTIVE_USERS_SQL = f"""
WITH {DAILY_ACTIVE_USERS_CTE.strip()}
SELECT * FROM dau
"""


def _daily_and_users(t: Tables):
    daily = facts.daily_crash_counts(t.crash_reports, t.product_versions)
    users = facts.daily_active_users(t.adu_counts, t.product_versions, t.release_builds, PERIOD_START, PERIOD_END)
    return daily, users


def crashes_and_users_job(spark: SparkSession, data_dir: str, report_type: str = "any") -> DataFrame:
    t = Tables(spark, data_dir)
    daily, users = _daily_and_users(t)
    return facts.crashes_and_users(daily, users, report_type, PERIOD_START, PERIOD_END)


CRASHES_AND_USERS_CTE = f"""
{DAILY_CRASH_COUNTS_CTE.strip()},
{DAILY_ACTIVE_USERS_CTE.strip()},
cu AS (
  SELECT c.product_version_id, c.adu_day, c.os_short, CAST(coalesce(sum(c.count) FILTER (WHERE c.report_type IN ('C', 'p', 'T', 'P')), 0) AS BIGINT) AS crashes,
         CAST(coalesce(max(u.adu), 0) AS BIGINT) AS users
  FROM dcc c LEFT JOIN dau u
    ON u.product_version_id = c.product_version_id AND u.adu_date = c.adu_day AND u.os_short = c.os_short
  WHERE c.adu_day >= DATE '{PERIOD_START}' AND c.adu_day < DATE '{PERIOD_END}'
  GROUP BY 1, 2, 3
)"""

CRASHES_AND_USERS_SQL = f"""
WITH {CRASHES_AND_USERS_CTE.strip()}
SELECT * FROM cu
"""


def crashes_by_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    daily, users = _daily_and_users(t)
    return facts.crashes_by_type(daily, users, PERIOD_START, PERIOD_END)


CRASHES_BY_TYPE_SQL = f"""
WITH {DAILY_CRASH_COUNTS_CTE.strip()},
{DAILY_ACTIVE_USERS_CTE.strip()},
w AS (
  SELECT product_version_id, adu_day,
         CAST(coalesce(sum(count) FILTER (WHERE report_type = 'C'), 0) AS BIGINT) AS crash,
         CAST(coalesce(sum(count) FILTER (WHERE report_type = 'P'), 0) AS BIGINT) AS oopp,
         CAST(coalesce(sum(count) FILTER (WHERE report_type = 'H'), 0) AS BIGINT) AS hang_unique,
         CAST(coalesce(sum(count) FILTER (WHERE report_type = 'c'), 0) AS BIGINT) AS hang_browser,
         CAST(coalesce(sum(count) FILTER (WHERE report_type = 'p'), 0) AS BIGINT) AS hang_plugin
  FROM dcc WHERE adu_day >= DATE '{PERIOD_START}' AND adu_day < DATE '{PERIOD_END}'
  GROUP BY 1, 2
)
SELECT w.*, CAST(coalesce((SELECT sum(adu) FROM dau u WHERE u.product_version_id = w.product_version_id
                                                     AND u.adu_date = w.adu_day), 0) AS BIGINT) AS users
FROM w
"""


def crash_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    daily, users = _daily_and_users(t)
    counts = facts.crashes_and_users(daily, users, "any", PERIOD_START, PERIOD_END)
    return facts.crash_rates(counts, t.product_versions, PERIOD_START, PERIOD_END)


CRASH_RATES_SQL = f"""
WITH {CRASHES_AND_USERS_CTE.strip()},
per_day AS (
  SELECT product_version_id, adu_day AS day, sum(crashes) AS crashes, sum(users) AS users FROM cu GROUP BY 1, 2
),
full_ AS (
  SELECT pv.product_version_id, d.day, p.crashes, coalesce(p.users, 0) AS users,
         p.crashes / (CASE WHEN pv.throttle = 0 THEN 1.0 ELSE CAST(pv.throttle AS DOUBLE) / 100.0 END) AS adjusted
  FROM product_versions pv
  CROSS JOIN (SELECT CAST(range AS DATE) AS day FROM range(DATE '{PERIOD_START}', DATE '{PERIOD_END}', INTERVAL 1 DAY)) d
  LEFT JOIN per_day p ON p.product_version_id = pv.product_version_id AND p.day = d.day
)
SELECT product_version_id, day, CAST(crashes AS BIGINT) AS crashes, CAST(users AS BIGINT) AS users,
       CASE WHEN users = 0 THEN CASE WHEN adjusted IS NOT NULL THEN 0.0 END ELSE 100.0 * adjusted / users END AS rate
FROM full_
UNION ALL
SELECT product_version_id, NULL, CAST(coalesce(sum(crashes), 0) AS BIGINT), CAST(sum(users) AS BIGINT),
       CASE WHEN sum(users) = 0 THEN 0.0 ELSE 100.0 * coalesce(sum(adjusted), 0) / sum(users) END
FROM full_ GROUP BY product_version_id
"""


def crash_rates_by_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often does each version crash or hang per 100 users, by report type?"""
    t = Tables(spark, data_dir)
    daily, users = _daily_and_users(t)
    return facts.crash_rates_by_type(facts.crashes_by_type(daily, users, PERIOD_START, PERIOD_END), t.product_versions)


CRASH_RATES_BY_TYPE_SQL = f"""
WITH by_type AS ({CRASHES_BY_TYPE_SQL.strip()}),
r AS (
  SELECT product_version_id, report_type, adu_day AS day, crashes, users,
         crashes / (CASE WHEN throttle = 0 THEN 1.0 ELSE CAST(throttle AS DOUBLE) / 100.0 END) AS adjusted
  FROM (UNPIVOT by_type ON crash, oopp, hang_browser, hang_plugin INTO NAME report_type VALUE crashes)
  JOIN product_versions USING (product_version_id)
),
s AS (
  SELECT product_version_id, report_type, day, crashes, adjusted, users FROM r
  UNION ALL
  SELECT product_version_id, report_type, NULL, sum(crashes), sum(adjusted), sum(users) FROM r GROUP BY 1, 2
)
SELECT product_version_id, report_type, day, CAST(crashes AS BIGINT) AS crashes, adjusted, CAST(users AS BIGINT) AS users,
       CASE WHEN users = 0 THEN 0.0 ELSE 100.0 * adjusted / users END AS rate
FROM s
"""


def time_before_failure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return facts.time_before_failure(t.crash_reports, t.product_versions)


TIME_BEFORE_FAILURE_SQL = f"""
WITH {VISIBLE_REPORTS_SQL.strip()}
SELECT CAST(v.date_processed AS DATE) AS day, v.product_version_id, v.os_name,
       CAST(sum(v.uptime) AS BIGINT) AS uptime_sum, CAST(count(*) AS BIGINT) AS report_count,
       sum(v.uptime) / count(*) AS mean_uptime
FROM visible v JOIN product_versions pv USING (product_version_id)
WHERE CAST(v.date_processed AS DATE) >= pv.build_date AND CAST(v.date_processed AS DATE) < pv.build_date + 60
  AND v.uptime IS NOT NULL
GROUP BY 1, 2, 3
"""


def signature_first_seen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.signature_first_seen(Tables(spark, data_dir).crash_reports)


_FIRST_SEEN_BASE = """(SELECT *, CASE WHEN regexp_full_match(build, '[0-9]{1,18}') THEN CAST(build AS BIGINT) END AS b
   FROM crash_reports WHERE signature IS NOT NULL AND signature <> '')"""
SIGNATURE_FIRST_SEEN_SQL = f"""
SELECT 'signature' AS level, signature, NULL AS product, NULL AS version, NULL AS os_name, NULL AS build,
       min(date_processed) AS first_report, min(b) AS first_build, CAST(count(*) AS BIGINT) AS reports
FROM {_FIRST_SEEN_BASE} GROUP BY signature
UNION ALL
SELECT 'version', signature, product, version, NULL, NULL, min(date_processed), min(b), CAST(count(*) AS BIGINT)
FROM {_FIRST_SEEN_BASE} GROUP BY signature, product, version
UNION ALL
SELECT 'version_os', signature, product, version, os_name, NULL, min(date_processed), min(b), CAST(count(*) AS BIGINT)
FROM {_FIRST_SEEN_BASE} GROUP BY signature, product, version, os_name
UNION ALL
SELECT 'build', signature, product, version, NULL, build, min(date_processed), min(b), CAST(count(*) AS BIGINT)
FROM {_FIRST_SEEN_BASE} GROUP BY signature, product, version, build
"""


def update_first_seen_job(spark: SparkSession, data_dir: str, since: str = "2026-03-22") -> DataFrame:
    """Which signatures appeared or moved when the reports since a day were merged into the stored first sightings?"""
    reports = Tables(spark, data_dir).crash_reports

    def version_level(part: DataFrame) -> DataFrame:
        return facts.signature_first_seen(part).filter(F.col("level") == "version")

    stored = reuse(version_level(reports.filter(in_range("date_processed", None, since))))
    merged, changes = facts.merge_first_seen(stored, reuse(version_level(reports.filter(in_range("date_processed", since, None)))))
    merged.write.parquet(scratch_path(spark, "first-seen"))
    return changes


UPDATE_FIRST_SEEN_SQL = f"""
WITH r AS (SELECT *, date_processed < TIMESTAMP '2026-03-22' AS old FROM {_FIRST_SEEN_BASE}),
g AS (
  SELECT signature, product, version, bool_or(old) AS stored, min(date_processed) AS first_report, min(b) AS first_build,
         min(b) FILTER (WHERE old) AS old_build
  FROM r GROUP BY 1, 2, 3
)
SELECT signature, product, version, CASE WHEN stored THEN 'changed' ELSE 'added' END AS action,
       signature NOT IN (SELECT signature FROM r WHERE old) AS new_signature, first_report, first_build
FROM g WHERE NOT stored OR first_build IS DISTINCT FROM old_build
"""


def signature_rollups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return facts.signature_rollups(t.crash_reports, t.bug_links)


def queue_health_job(spark: SparkSession, data_dir: str, as_of: str = "2026-03-29 12:00:00") -> DataFrame:
    return facts.queue_health(Tables(spark, data_dir).processor_jobs, as_of)


QUEUE_HEALTH_SQL = """
WITH j AS (
  SELECT *, completed IS NOT NULL AND completed <= TIMESTAMP '2026-03-29 12:00:00' AS done,
         completed IS NOT NULL AND completed <= TIMESTAMP '2026-03-29 12:00:00'
           AND completed > TIMESTAMP '2026-03-29 11:55:00' AS recent
  FROM processor_jobs WHERE queued <= TIMESTAMP '2026-03-29 12:00:00'
)
SELECT max(completed) FILTER (WHERE done) AS last_completed,
       min(queued) FILTER (WHERE NOT done) AS oldest_waiting,
       coalesce(avg(epoch(completed) - epoch(started)) FILTER (WHERE recent), 0.0) AS mean_processing_s,
       coalesce(avg(epoch(started) - epoch(queued)) FILTER (WHERE recent), 0.0) AS mean_wait_s,
       CAST(count(*) FILTER (WHERE NOT done) AS BIGINT) AS backlog,
       CAST(count(DISTINCT owner) FILTER (WHERE started > TIMESTAMP '2026-03-29 11:55:00'
                                            AND started <= TIMESTAMP '2026-03-29 12:00:00') AS BIGINT) AS workers,
       CASE WHEN coalesce(avg(epoch(started) - epoch(queued)) FILTER (WHERE recent), 0.0) < 300 THEN 'ok'
            WHEN coalesce(avg(epoch(started) - epoch(queued)) FILTER (WHERE recent), 0.0) < 600 THEN 'warning'
            ELSE 'critical' END AS health
FROM j
"""


def campaign_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.campaign_stats(Tables(spark, data_dir).crash_reports, PERIOD_START, PERIOD_END)


CAMPAIGN_STATS_SQL = f"""
SELECT product, signature,
       CAST(count(DISTINCT CASE WHEN regexp_matches(lower(trim(email)), '^[^@ ]+@[^@ ]+\\.[^@ ]+$')
                                THEN lower(trim(email)) END) AS BIGINT) AS addresses
FROM crash_reports
WHERE date_processed >= TIMESTAMP '{PERIOD_START}' AND date_processed < TIMESTAMP '{PERIOD_END}'
  AND signature IS NOT NULL AND signature <> ''
GROUP BY 1, 2 HAVING addresses > 0
"""


def campaign_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far has each mailing to crash reporters got?"""
    t = Tables(spark, data_dir)
    return facts.campaign_report(t.email_campaigns, t.campaign_contacts, t.email_contacts)


CAMPAIGN_REPORT_SQL = """
WITH r AS (
  SELECT *, contact_id IN (SELECT contact_id FROM email_contacts WHERE NOT subscribe_status) AS gone FROM campaign_contacts
)
SELECT c.campaign_id, c.product, c.signature, c.status, count(r.campaign_id) AS recipients,
       count(r.campaign_id) FILTER (WHERE r.status = 'ready') AS ready,
       count(r.campaign_id) FILTER (WHERE r.status LIKE 'allocated%') AS allocated,
       count(r.campaign_id) FILTER (WHERE r.status = 'sent') AS sent,
       count(r.campaign_id) FILTER (WHERE r.status LIKE 'failed%') AS failed,
       count(r.campaign_id) FILTER (WHERE r.gone) AS opted_out
FROM email_campaigns c LEFT JOIN r USING (campaign_id)
GROUP BY 1, 2, 3, 4
"""


def submission_counters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.submission_counters(proc.throttle_submissions(Tables(spark, data_dir).raw_crashes))


# Throttle decision of each raw submission under the default sampling rules.
THROTTLE_DECISIONS_CTE = f"""
m0 AS (SELECT uuid, submitted, CASE WHEN json_valid(meta_json) THEN meta_json END AS meta_json FROM raw_crashes),
m AS (
  SELECT uuid, submitted, meta_json,
         coalesce(json_type(meta_json) = 'OBJECT', false) AS ok,
         CAST(('0x' || substr(md5(uuid), 1, 8)) AS BIGINT) % 100 AS draw
  FROM m0
),
v AS (
  SELECT *, CASE WHEN ok THEN meta_json->>'Comments' END AS comments, CASE WHEN ok THEN meta_json->>'ReleaseChannel' END AS channel,
         CASE WHEN ok THEN meta_json->>'ProductName' END AS product, CASE WHEN ok THEN meta_json->>'Version' END AS version
  FROM m
),
p AS (
  SELECT *, CASE WHEN comments IS NOT NULL AND comments <> '' THEN 100
                 WHEN channel IN ('nightly', 'aurora', 'beta') THEN 100
                 WHEN product = 'Nimbus' THEN 10
                 WHEN regexp_matches(version, '\\..*?[a-zA-Z]+') THEN 100
                 WHEN regexp_matches(product, '^[EKH]') THEN 100
                 ELSE 0 END AS percent
  FROM v
),
decided AS (
  SELECT uuid, submitted, meta_json, ok,
         CASE WHEN NOT ok THEN 'DEFER'
              WHEN draw < percent THEN 'ACCEPT'
              WHEN product = 'Nimbus' AND coalesce({version_key_sql('version')} < {version_key_sql("'6.0'")}, false) THEN 'DEFER'
              ELSE 'DISCARD' END AS decision
  FROM p
)"""

THROTTLE_SUBMISSIONS_SQL = f"""
WITH {THROTTLE_DECISIONS_CTE.strip()}
SELECT uuid, submitted, decision FROM decided
"""

SUBMISSION_COUNTERS_SQL = f"""
WITH {THROTTLE_DECISIONS_CTE.strip()},
g AS (SELECT unnest(['minute', 'hour', 'day', 'month', 'year']) AS grain)
SELECT grain, date_trunc(grain, submitted) AS period, CAST(count(*) AS BIGINT) AS submissions,
       CAST(count(*) FILTER (WHERE decision = 'ACCEPT') AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE decision = 'DEFER') AS BIGINT) AS deferred,
       CAST(count(*) FILTER (WHERE decision = 'DISCARD') AS BIGINT) AS discarded,
       CAST(count(*) FILTER (WHERE ok AND meta_json->>'HangID' IS NOT NULL) AS BIGINT) AS hang_pairs,
       CAST(count(*) FILTER (WHERE ok AND meta_json->>'ProcessType' = 'plugin') AS BIGINT) AS plugin,
       CAST(count(*) FILTER (WHERE ok AND meta_json->>'ProcessType' = 'content') AS BIGINT) AS content
FROM decided, g GROUP BY 1, 2
"""


def _signature_rollups_sql() -> str:
    return f"""
WITH r AS (SELECT * FROM crash_reports WHERE signature IS NOT NULL AND signature <> ''),
v AS (SELECT DISTINCT signature, product, version FROM r),
vl AS (SELECT signature, product, list(version ORDER BY {version_key_sql('version')}, version) AS versions FROM v GROUP BY 1, 2),
fr AS (SELECT signature, product, min(date_processed) AS first_report FROM r GROUP BY 1, 2),
b AS (SELECT signature, list_sort(list(DISTINCT bug_id)) AS bug_ids FROM bug_links GROUP BY 1)
SELECT vl.signature, vl.product, CAST(len(vl.versions) AS INTEGER) AS version_count, vl.versions, fr.first_report,
       CAST(coalesce(len(b.bug_ids), 0) AS INTEGER) AS bug_count, coalesce(b.bug_ids, []) AS bug_ids
FROM vl JOIN fr USING (signature, product) LEFT JOIN b USING (signature)
"""


SIGNATURE_ROLLUPS_SQL = _signature_rollups_sql()


def crash_rates_by_os_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    daily, users = _daily_and_users(t)
    counts = facts.crashes_and_users(daily, users, "any", PERIOD_START, PERIOD_END)
    return facts.crash_rates_by_os(counts, t.product_versions)


CRASH_RATES_BY_OS_SQL = f"""
WITH {CRASHES_AND_USERS_CTE.strip()}
SELECT cu.product_version_id, cu.adu_day AS day, cu.os_short, cu.crashes, cu.users,
       cu.crashes / (CASE WHEN pv.throttle = 0 THEN 1.0 ELSE CAST(pv.throttle AS DOUBLE) / 100.0 END) AS adjusted_crashes,
       CASE WHEN cu.users = 0 THEN 0.0
            ELSE 100.0 * cu.crashes / (CASE WHEN pv.throttle = 0 THEN 1.0 ELSE CAST(pv.throttle AS DOUBLE) / 100.0 END) / cu.users END AS rate
FROM cu JOIN product_versions pv USING (product_version_id)
"""


def regression_ranges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Between which two nightly builds did each crash appear?"""
    t = Tables(spark, data_dir)
    return regressions.regression_ranges(t.crash_reports, t.release_builds)


REGRESSION_RANGES_SQL = """
WITH n AS (
  SELECT DISTINCT lower(product_name) AS product, version, CAST(try_strptime(substr(CAST(build_id AS VARCHAR), 1, 8), '%Y%m%d') AS DATE) AS day
  FROM release_builds WHERE lower(build_type) = 'nightly' AND regexp_full_match(CAST(build_id AS VARCHAR), '[0-9]{14}')
),
r AS (
  SELECT lower(product) AS product, version, signature, uuid,
         CASE WHEN regexp_full_match(build, '[0-9]{14}') THEN CAST(try_strptime(substr(build, 1, 8), '%Y%m%d') AS DATE) END AS day
  FROM crash_reports c WHERE EXISTS (SELECT 1 FROM n WHERE n.product = lower(c.product) AND n.version = c.version AND n.day IS NOT NULL)
),
s AS (
  SELECT product, version, signature, min(day) AS bad_day, count(DISTINCT uuid) AS crashes FROM r WHERE signature <> '' GROUP BY 1, 2, 3
),
g AS (
  SELECT s.*, (SELECT max(day) FROM n WHERE n.product = s.product AND n.version = s.version AND n.day < s.bad_day) AS good_day
  FROM s WHERE bad_day IS NOT NULL
)
SELECT product, version, signature, bad_day, good_day, crashes,
       (SELECT count(DISTINCT uuid) FROM r WHERE r.product = g.product AND r.version = g.version AND r.day = g.good_day) AS good_crashes
FROM g
"""


def trim_old_data_job(spark: SparkSession, data_dir: str, as_of: str = "2026-05-12") -> DataFrame:
    """What is left of a copy of the database after all older than two months is cut off?"""
    t = Tables(spark, data_dir)
    copy = scratch_path(spark, "database-copy")
    trimming.store_by_age({
        "crash_reports": t.crash_reports,
        "windowed_signature_counts": facts.windowed_signature_counts(t.crash_reports, t.product_versions),
        "daily_url_counts": facts.daily_url_counts(t.crash_reports, t.product_versions),
        "adu_counts": t.adu_counts,
    }, copy)
    return trimming.trim_old_data(spark, copy, scratch_path(spark, "recent-data"), as_of)


TRIM_OLD_DATA_SQL = f"""
WITH k AS (
  SELECT 'crash_reports' AS table_name, CAST(date_processed AS DATE) AS day FROM crash_reports
  WHERE date_trunc('week', date_processed) >= DATE '2026-05-12' - 62
  UNION ALL
  SELECT 'windowed_signature_counts', CAST(window_end AS DATE) FROM ({WINDOWED_SIGNATURE_COUNTS_SQL.strip()})
  WHERE window_end >= DATE '2026-05-12' - 60
  UNION ALL
  SELECT 'daily_url_counts', day FROM ({DAILY_URL_COUNTS_SQL.strip()}) WHERE day + 1 >= DATE '2026-05-12' - 60
  UNION ALL
  SELECT 'adu_counts', adu_date FROM adu_counts WHERE adu_date >= DATE '2026-05-12' - 60
)
SELECT table_name, day, count(*) AS row_count FROM k GROUP BY 1, 2
"""
