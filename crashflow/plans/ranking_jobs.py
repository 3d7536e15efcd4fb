"""Top-crasher, trend, ranking, history, duplicate and URL queries, each with its reference SQL."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashflow.functions.common import in_range, reuse
from crashflow.operators import dimensions as dim
from crashflow.operators import facts
from crashflow.operators import ranking
from crashflow.plans.sql_fragments import DAILY_SIGNATURE_COUNTS_CTE, version_key_sql
from crashflow.plans.fact_jobs import DAILY_URL_COUNTS_SQL, WINDOWED_SIGNATURE_COUNTS_SQL
from crashflow.sources.tables import Tables

# The signature that dominates the crash volume in the sample data; history queries follow it.
HOT_SIGNATURE = "core::GCMarker::DrainStack(SliceBudget&)"


def version_ids(versions: DataFrame, product: str, version_string: str) -> DataFrame:
    return versions.filter((F.col("product_name") == product) & (F.col("version_string") == version_string)).select(
        "product_version_id"
    )


def top_crashers_job(spark: SparkSession, data_dir: str, product: str = "Nimbus", version: str = "6.0",
                     crash_type: str = "all", start: str = "2026-03-15", end: str = "2026-03-29", n: int = 100) -> DataFrame:
    t = Tables(spark, data_dir)
    tcbs = facts.daily_signature_counts(t.crash_reports, t.product_versions, t.release_builds)
    return ranking.top_crashers(tcbs, version_ids(t.product_versions, product, version), crash_type, start, end, n)


_NIMBUS_60 = "(SELECT product_version_id FROM product_versions WHERE product_name = 'Nimbus' AND version_string = '6.0')"

TOP_CRASHERS_SQL = f"""
WITH {DAILY_SIGNATURE_COUNTS_CTE.strip()},
f AS (SELECT * FROM tcbs WHERE product_version_id IN {_NIMBUS_60}
        AND report_date >= DATE '2026-03-15' AND report_date < DATE '2026-03-29'),
g AS (
  SELECT signature, CAST(sum(report_count) AS BIGINT) AS count, CAST(sum(win_count) AS BIGINT) AS win_count,
         CAST(sum(mac_count) AS BIGINT) AS mac_count, CAST(sum(lin_count) AS BIGINT) AS lin_count,
         CAST(sum(hang_count) AS BIGINT) AS hang_count,
         CAST(coalesce(sum(report_count) FILTER (WHERE lower(process_type) = 'plugin'), 0) AS BIGINT) AS plugin_count
  FROM f GROUP BY signature
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, signature) AS INTEGER) AS rank, signature, count,
       count / (SELECT sum(report_count) FROM f) AS share, win_count, mac_count, lin_count, hang_count, plugin_count
FROM g ORDER BY count DESC, signature LIMIT 100
"""


def top_crasher_trends_job(spark: SparkSession, data_dir: str, product: str = "Nimbus", version: str = "6.0",
                           end: str = "2026-03-31", duration_days: int = 7, n: int = 50) -> DataFrame:
    t = Tables(spark, data_dir)
    tcbs = facts.daily_signature_counts(t.crash_reports, t.product_versions, t.release_builds)
    f = tcbs.join(version_ids(t.product_versions, product, version), "product_version_id", "left_semi")
    return ranking.top_crasher_trends(f, end, duration_days, n).drop("product_version_id")


def _trends_sql(version_filter: str, n: int) -> str:
    return f"""
{DAILY_SIGNATURE_COUNTS_CTE.strip()},
f AS (SELECT * FROM tcbs WHERE product_version_id IN {version_filter} AND report_date <= DATE '2026-03-31'),
last AS (SELECT product_version_id, max(report_date) AS last_day FROM f GROUP BY 1),
p AS (
  SELECT f.product_version_id, f.signature,
         CASE WHEN f.report_date > l.last_day - 7 THEN 0 WHEN f.report_date > l.last_day - 14 THEN 1 END AS period,
         f.report_count
  FROM f JOIN last l USING (product_version_id)
),
g AS (SELECT product_version_id, period, signature, sum(report_count) AS count FROM p WHERE period IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY product_version_id, period ORDER BY count DESC, signature) - 1 AS rank,
             sum(count) OVER (PARTITION BY product_version_id, period) AS total FROM g),
trends AS (
  SELECT c.product_version_id, CAST(c.rank AS INTEGER) AS rank, c.signature, CAST(c.count AS BIGINT) AS count,
         c.count / c.total AS share, CAST(pr.rank AS INTEGER) AS previous_rank,
         CAST(pr.rank - c.rank AS INTEGER) AS change,
         CASE WHEN pr.rank IS NULL THEN 'new' WHEN abs(pr.rank - c.rank) < 5 THEN 'static'
              WHEN pr.rank - c.rank > 0 THEN 'up' ELSE 'down' END AS trend
  FROM r c LEFT JOIN r pr ON pr.product_version_id = c.product_version_id AND pr.signature = c.signature
                          AND pr.period = 1 AND pr.rank < {n}
  WHERE c.period = 0 AND c.rank < {n}
)"""


TOP_CRASHER_TRENDS_SQL = f"""
WITH {_trends_sql(_NIMBUS_60, 50).strip()}
SELECT rank, signature, count, share, previous_rank, change, trend FROM trends
"""


def featured_nimbus_ids(versions: DataFrame, product: str, as_of: str) -> DataFrame:
    fv = dim.featured_versions(versions, as_of).filter(F.col("product_name") == product)
    return versions.join(fv, ["product_name", "version_string", "build_type"], "left_semi").select("product_version_id")


def top_changers_job(spark: SparkSession, data_dir: str, product: str = "Nimbus", as_of: str = "2026-03-28",
                     end: str = "2026-03-31", n_trend: int = 50, n: int = 15) -> DataFrame:
    t = Tables(spark, data_dir)
    tcbs = facts.daily_signature_counts(t.crash_reports, t.product_versions, t.release_builds)
    ids = featured_nimbus_ids(t.product_versions, product, as_of)
    trends = ranking.top_crasher_trends(tcbs.join(ids, "product_version_id", "left_semi"), end, 7, n_trend)
    return ranking.top_changers(trends, n)


def triage_report_job(spark: SparkSession, data_dir: str, as_of: str = "2026-03-20", end: str = "2026-03-31",
                      duration_days: int = 7, n: int = 50) -> DataFrame:
    """What should each featured version's team look at first, and what is known about it?"""
    t = Tables(spark, data_dir)
    featured = t.product_versions.join(
        dim.featured_versions(t.product_versions, as_of), ["product_name", "version_string", "build_type"], "left_semi"
    ).select("product_version_id", "product_name", "version_string")
    tcbs = facts.daily_signature_counts(t.crash_reports, t.product_versions, t.release_builds)
    trends = reuse(ranking.top_crasher_trends(tcbs.join(featured, "product_version_id", "left_semi"), end, duration_days, n))
    top = trends.select("signature").distinct()
    return ranking.triage_report(
        trends.join(featured, "product_version_id"),
        dim.bugs_for_signatures(t.bug_links, t.known_bugs),
        # Only the listed signatures need their history.
        facts.signature_rollups(t.crash_reports.join(top, "signature", "left_semi"), t.bug_links),
    )


TRIAGE_REPORT_SQL = f"""
WITH {_trends_sql("""(SELECT product_version_id FROM (
        SELECT *, bool_or(featured_version) OVER (PARTITION BY product_name) AS has,
               row_number() OVER (PARTITION BY product_name, build_type ORDER BY """ + version_key_sql("version_string") + """ DESC) AS rk
        FROM product_versions WHERE build_date <= DATE '2026-03-20' AND DATE '2026-03-20' <= sunset_date)
      WHERE (has AND featured_version) OR (NOT has AND rk = 1))""", 50).strip()},
bugs AS (
  SELECT l.signature, list(DISTINCT bug_id ORDER BY bug_id) FILTER (WHERE resolution = '') AS open_bugs,
         list(DISTINCT bug_id ORDER BY bug_id) FILTER (WHERE resolution IS DISTINCT FROM '') AS other_bugs
  FROM bug_links l JOIN known_bugs USING (bug_id) GROUP BY 1
),
seen AS (
  SELECT signature, product, list(version ORDER BY {version_key_sql("version")}) AS versions, min(first) AS first_report
  FROM (SELECT signature, product, version, min(date_processed) AS first FROM crash_reports WHERE signature <> '' GROUP BY 1, 2, 3)
  GROUP BY 1, 2
)
SELECT pv.product_name, pv.version_string, t.rank, t.signature, t.count, t.share, t.previous_rank, t.change, t.trend,
       coalesce(open_bugs, []) AS open_bugs, coalesce(other_bugs, []) AS other_bugs, coalesce(versions, []) AS versions, first_report
FROM trends t JOIN product_versions pv USING (product_version_id)
LEFT JOIN bugs ON bugs.signature = t.signature LEFT JOIN seen ON seen.signature = t.signature AND seen.product = pv.product_name
"""


def signature_rankings_job(spark: SparkSession, data_dir: str, day: str = "2026-03-20") -> DataFrame:
    t = Tables(spark, data_dir)
    tcbs = facts.daily_signature_counts(t.crash_reports, t.product_versions, t.release_builds)
    return ranking.signature_rankings(tcbs, day)


SIGNATURE_RANKINGS_SQL = f"""
WITH {DAILY_SIGNATURE_COUNTS_CTE.strip()},
d AS (SELECT * FROM tcbs WHERE report_date = DATE '2026-03-20'),
g AS (
  SELECT product_version_id, 'all' AS level, NULL AS process_type, NULL AS release_channel, signature, sum(report_count) AS total FROM d GROUP BY 1, 5
  UNION ALL
  SELECT product_version_id, 'process', process_type, NULL, signature, sum(report_count) FROM d GROUP BY 1, 3, 5
  UNION ALL
  SELECT product_version_id, 'channel', NULL, release_channel, signature, sum(report_count) FROM d GROUP BY 1, 4, 5
  UNION ALL
  SELECT product_version_id, 'process_channel', process_type, release_channel, signature, sum(report_count) FROM d GROUP BY 1, 3, 4, 5
)
SELECT product_version_id, level, process_type, release_channel, signature, CAST(total AS BIGINT) AS total,
       CAST(dense_rank() OVER (PARTITION BY product_version_id, level, process_type, release_channel ORDER BY total DESC) AS INTEGER) AS rank
FROM g
"""


def signature_history_job(spark: SparkSession, data_dir: str, product: str = "Nimbus", version: str = "6.0",
                          signature: str = HOT_SIGNATURE, start: str = "2026-03-01", end: str = "2026-03-29") -> DataFrame:
    t = Tables(spark, data_dir)
    tcbs = facts.daily_signature_counts(t.crash_reports, t.product_versions, t.release_builds)
    return ranking.signature_history(tcbs, version_ids(t.product_versions, product, version), signature, start, end)


SIGNATURE_HISTORY_SQL = f"""
WITH {DAILY_SIGNATURE_COUNTS_CTE.strip()},
f AS (SELECT * FROM tcbs WHERE product_version_id IN {_NIMBUS_60} AND signature = '{HOT_SIGNATURE}'
        AND report_date >= DATE '2026-03-01' AND report_date < DATE '2026-03-29')
SELECT report_date, CAST(sum(report_count) AS BIGINT) AS count, sum(report_count) / (SELECT sum(report_count) FROM f) AS share
FROM f GROUP BY 1
"""


def signature_share_history_job(spark: SparkSession, data_dir: str, signature: str = HOT_SIGNATURE,
                                end: str = "2026-03-29", duration_days: int = 14, step_days: int = 1) -> DataFrame:
    t = Tables(spark, data_dir)
    # A day on either side covers windows that reach over the ends of the range.
    first, last = (str(date.fromisoformat(end) + timedelta(days=d)) for d in (-duration_days - 1, 1))
    windowed = facts.windowed_signature_counts(t.crash_reports.filter(in_range("date_processed", first, last)), t.product_versions)
    return ranking.signature_share_history(windowed, signature, end, duration_days, step_days)


SIGNATURE_SHARE_HISTORY_SQL = f"""
WITH w AS ({WINDOWED_SIGNATURE_COUNTS_SQL.strip()}),
b AS (
  SELECT CAST(ceil((epoch(window_end) - epoch(TIMESTAMP '2026-03-15')) / 86400.0) AS INTEGER) AS bucket, signature, count
  FROM w WHERE window_end > TIMESTAMP '2026-03-15' AND window_end <= TIMESTAMP '2026-03-29'
),
a AS (SELECT bucket, coalesce(sum(count) FILTER (WHERE signature = '{HOT_SIGNATURE}'), 0) AS count, sum(count) AS total
      FROM b GROUP BY 1)
SELECT s.bucket, CAST(coalesce(a.count, 0) AS BIGINT) AS count, CAST(coalesce(a.total, 0) AS BIGINT) AS total,
       CASE WHEN coalesce(a.total, 0) = 0 THEN 0.0 ELSE a.count / a.total END AS share
FROM (SELECT CAST(range AS INTEGER) AS bucket FROM range(1, 15)) s LEFT JOIN a USING (bucket)
"""


def find_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.find_duplicates(Tables(spark, data_dir).crash_reports)


_DUP_KEY = "product, version, build, signature, cpu_name, cpu_info, os_name, os_version, address, topmost_filenames, reason, app_notes, url"
FIND_DUPLICATES_SQL = f"""
WITH w AS (
  SELECT r.*, ws.window_start
  FROM crash_reports r,
       (SELECT unnest([time_bucket(INTERVAL 30 MINUTE, r.date_processed),
                       time_bucket(INTERVAL 30 MINUTE, r.date_processed) - INTERVAL 30 MINUTE]) AS window_start) ws
),
l AS (
  SELECT *, first_value(uuid) OVER win AS l_uuid, first_value(client_crash_date) OVER win AS l_ccd,
         first_value(uptime) OVER win AS l_uptime, first_value(install_age) OVER win AS l_install
  FROM w
  WINDOW win AS (PARTITION BY window_start, {_DUP_KEY} ORDER BY client_crash_date ASC NULLS LAST, uuid
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
f AS (
  SELECT uuid, l_uuid AS duplicate_of, window_start FROM l
  WHERE uuid <> l_uuid
    AND (uptime IS NULL OR l_uptime IS NULL
         OR coalesce(abs((epoch(client_crash_date) - epoch(l_ccd)) - (uptime - l_uptime)) <= 60, false)
         OR coalesce(uptime < 60, false))
    AND (install_age IS NULL OR l_install IS NULL
         OR coalesce(abs((epoch(client_crash_date) - epoch(l_ccd)) - (install_age - l_install)) <= 60, false))
),
links AS (SELECT * FROM f UNION SELECT duplicate_of, duplicate_of, window_start FROM f)
SELECT uuid, arg_min(duplicate_of, (window_start, duplicate_of)) AS duplicate_of FROM links GROUP BY uuid
"""


def _url_facts(t: Tables, product: str, version: str, start: str, end: str) -> DataFrame:
    # URLs are ranked within each day, so only the wanted days need to be read.
    duc = facts.daily_url_counts(t.crash_reports.filter(in_range("date_processed", start, end)), t.product_versions)
    return duc.join(version_ids(t.product_versions, product, version), "product_version_id", "left_semi").filter(
        (F.col("day") >= F.lit(start).cast("date")) & (F.col("day") < F.lit(end).cast("date"))
    )


def top_urls_job(spark: SparkSession, data_dir: str, product: str = "Nimbus", version: str = "6.0",
                 start: str = "2026-03-15", end: str = "2026-03-29", n: int = 100) -> DataFrame:
    t = Tables(spark, data_dir)
    return ranking.top_urls(_url_facts(t, product, version, start, end), t.top_sites, n)


def site_crash_totals_job(spark: SparkSession, data_dir: str, product: str = "Nimbus", version: str = "6.0",
                          start: str = "2026-03-15", end: str = "2026-03-29") -> DataFrame:
    t = Tables(spark, data_dir)
    return ranking.site_crash_totals(_url_facts(t, product, version, start, end), t.top_sites)


def top_domains_job(spark: SparkSession, data_dir: str, product: str = "Nimbus", version: str = "6.0",
                    start: str = "2026-03-15", end: str = "2026-03-29") -> DataFrame:
    """On which domains does a version crash most?"""
    t = Tables(spark, data_dir)
    return ranking.top_domains(_url_facts(t, product, version, start, end), t.top_sites)


def url_drilldown_job(spark: SparkSession, data_dir: str, product: str = "Nimbus", version: str = "6.0",
                      start: str = "2026-03-01", end: str = "2026-03-29", n: int = 50) -> DataFrame:
    t = Tables(spark, data_dir)
    return ranking.url_drilldown(_url_facts(t, product, version, start, end), n)


_URL_FACTS_SQL = f"""
duc AS ({DAILY_URL_COUNTS_SQL.strip()}),
uf AS (SELECT * FROM duc WHERE product_version_id IN {_NIMBUS_60}
         AND day >= DATE '2026-03-01' AND day < DATE '2026-03-29')"""

URL_DRILLDOWN_SQL = f"""
WITH {_URL_FACTS_SQL.strip()},
td AS (SELECT domain FROM uf GROUP BY domain ORDER BY sum(count) DESC, domain LIMIT 1),
tu AS (SELECT url FROM uf GROUP BY url ORDER BY sum(count) DESC, url LIMIT 1),
a AS (SELECT 'url' AS part, url AS item, CAST(sum(count) AS BIGINT) AS count FROM uf WHERE domain IN (SELECT domain FROM td)
      GROUP BY url ORDER BY count DESC, url LIMIT 50),
b AS (SELECT 'signature' AS part, signature AS item, CAST(sum(count) AS BIGINT) AS count FROM uf WHERE url IN (SELECT url FROM tu)
      GROUP BY signature ORDER BY count DESC, signature LIMIT 50)
SELECT * FROM a UNION ALL SELECT * FROM b
"""

SITE_CRASH_TOTALS_SQL = f"""
WITH {_URL_FACTS_SQL.replace("DATE '2026-03-01'", "DATE '2026-03-15'").strip()},
pd AS (SELECT domain, sum(count) AS n FROM uf WHERE domain IS NOT NULL GROUP BY domain),
m AS (
  SELECT pd.domain, pd.n, arg_max(ts.domain, length(ts.domain)) AS site
  FROM pd JOIN top_sites ts ON pd.domain = ts.domain OR pd.domain LIKE '%.' || ts.domain
  GROUP BY pd.domain, pd.n
)
SELECT m.site AS domain, ts.site_rank, CAST(sum(m.n) AS BIGINT) AS crashes
FROM m JOIN top_sites ts ON ts.domain = m.site GROUP BY 1, 2 HAVING sum(m.n) > 0
"""

TOP_DOMAINS_SQL = f"""
WITH {_URL_FACTS_SQL.replace("DATE '2026-03-01'", "DATE '2026-03-15'").strip()},
d AS (SELECT domain, CAST(sum(count) AS BIGINT) AS count FROM uf GROUP BY domain),
site AS (
  SELECT d.domain, arg_max(ts.site_rank, length(ts.domain)) AS site_rank
  FROM d JOIN top_sites ts ON d.domain = ts.domain OR d.domain LIKE '%.' || ts.domain
  GROUP BY d.domain
),
p AS (SELECT *, row_number() OVER (ORDER BY count DESC, domain) AS position FROM d)
SELECT CAST(position AS INTEGER) AS position, CAST((position - 1) // 100 + 1 AS INTEGER) AS page, domain,
       CASE WHEN domain LIKE '%.%' THEN domain ELSE '(masked)' END AS display, count, site_rank
FROM p LEFT JOIN site USING (domain)
"""

TOP_URLS_SQL = f"""
WITH {_URL_FACTS_SQL.replace("DATE '2026-03-01'", "DATE '2026-03-15'").strip()},
top AS (SELECT url, any_value(domain) AS domain, CAST(sum(count) AS BIGINT) AS count FROM uf GROUP BY url
        ORDER BY count DESC, url LIMIT 100),
site AS (
  SELECT top.url, arg_max(ts.site_rank, length(ts.domain)) AS site_rank
  FROM top JOIN top_sites ts ON top.domain = ts.domain OR top.domain LIKE '%.' || ts.domain
  GROUP BY top.url
)
SELECT top.url,
       CASE WHEN top.url LIKE 'file:%' OR NOT regexp_matches(top.url, '^https?://')
                 OR regexp_extract(top.url, '^[a-z]+://([^/?#]+)', 1) LIKE '%@%'
                 OR coalesce(top.domain, '') NOT LIKE '%.%' THEN '(masked)' ELSE top.url END AS display,
       top.count, site.site_rank
FROM top LEFT JOIN site USING (url)
"""


def busiest_versions_job(spark: SparkSession, data_dir: str, as_of: str = "2026-03-28 00:00:00", n: int = 3) -> DataFrame:
    return ranking.busiest_versions(Tables(spark, data_dir).crash_reports, as_of, n)


BUSIEST_VERSIONS_SQL = """
WITH g AS (SELECT product, version, CAST(count(*) AS BIGINT) AS reports FROM crash_reports
           WHERE date_processed >= TIMESTAMP '2026-03-27 00:00:00' AND date_processed < TIMESTAMP '2026-03-28 00:00:00'
           GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY product ORDER BY reports DESC, version) AS INTEGER) AS rank FROM g)
SELECT * FROM r WHERE rank <= 3
"""


def _top_changers_sql() -> str:
    featured = f"""(SELECT product_version_id FROM (
        SELECT *, bool_or(featured_version) OVER (PARTITION BY product_name) AS has,
               row_number() OVER (PARTITION BY product_name, build_type ORDER BY {version_key_sql('version_string')} DESC) AS rk
        FROM product_versions WHERE build_date <= DATE '2026-03-28' AND DATE '2026-03-28' <= sunset_date)
      WHERE product_name = 'Nimbus' AND ((has AND featured_version) OR (NOT has AND rk = 1)))"""
    return f"""
WITH {_trends_sql(featured, 50).strip()},
s AS (SELECT signature, CAST(sum(change) AS INTEGER) AS change FROM trends WHERE trend IN ('up', 'down') GROUP BY 1 HAVING sum(change) <> 0),
d AS (SELECT CASE WHEN change > 0 THEN 'up' ELSE 'down' END AS direction, signature, change FROM s),
ranked AS (SELECT *, row_number() OVER (PARTITION BY direction ORDER BY abs(change) DESC, signature) AS rk FROM d)
SELECT direction, signature, change FROM ranked WHERE rk <= 15
"""


TOP_CHANGERS_SQL = _top_changers_sql()
