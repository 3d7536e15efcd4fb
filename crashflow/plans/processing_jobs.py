"""Per-crash processing queries over raw submissions and reports, with reference SQL where it is plain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashflow.operators import dimensions as dim
from crashflow.operators import processing as proc
from crashflow.plans import pipelines as pl
from crashflow.session import scratch_path
from crashflow.sources.tables import Tables


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).raw_crashes


def throttle_submissions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return proc.throttle_submissions(_raw(spark, data_dir)).select("uuid", "submitted", "decision")


def stamp_crash_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return proc.stamp_crash_ids(Tables(spark, data_dir).crash_reports)


STAMP_CRASH_IDS_SQL = """
WITH d AS (
  SELECT id, uuid, date_processed,
         CASE WHEN regexp_full_match(right(uuid, 6), '[0-9]{6}')
              THEN try_strptime('20' || right(uuid, 6), '%Y%m%d')::DATE END AS id_date
  FROM crash_reports
)
SELECT id, uuid, id_date,
       CASE WHEN id_date IS NOT NULL AND regexp_full_match(substr(uuid, length(uuid) - 6, 1), '[0-9]')
            THEN CASE WHEN substr(uuid, length(uuid) - 6, 1) = '0' THEN 4 ELSE CAST(substr(uuid, length(uuid) - 6, 1) AS INTEGER) END
       END AS depth,
       id_date = CAST(date_processed AS DATE) AS matches
FROM d
"""


def normalize_reports_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Typed reports of all submissions; rejected ones and notes on changed values are stored beside them."""
    good = pl.store_normalized(_raw(spark, data_dir), out_path or scratch_path(spark, "normalized"))
    return good.select(
        "uuid", "product", "version", "build", "client_crash_date", "uptime", "install_age", "build_date",
        "release_channel", "addons_checked", "url", "email",
    )


def explode_addons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return proc.explode_addons(_raw(spark, data_dir))


def extract_plugins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return proc.extract_plugins(_raw(spark, data_dir))


EXTRACT_PLUGINS_SQL = """
WITH m AS (SELECT uuid, meta_json FROM raw_crashes WHERE json_valid(meta_json) AND json_type(meta_json) = 'OBJECT')
SELECT DISTINCT uuid,
       coalesce(json_extract_string(meta_json, '$.PluginFilename'), '') AS filename,
       coalesce(json_extract_string(meta_json, '$.PluginName'), '') AS name,
       coalesce(json_extract_string(meta_json, '$.PluginVersion'), '') AS version
FROM m WHERE json_extract_string(meta_json, '$.ProcessType') = 'plugin'
"""


def parse_dump_headers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return proc.parse_dump_headers(_raw(spark, data_dir))


def explode_modules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return proc.explode_modules(_raw(spark, data_dir))


def explode_frames_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return proc.explode_frames(_raw(spark, data_dir))


def frame_signatures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return proc.frame_signatures(_raw(spark, data_dir))


def crash_signatures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = proc.crash_signatures(proc.with_meta(_raw(spark, data_dir)))
    return s.select("uuid", "submitted", "signature", F.size("frame_names").alias("frames_read"))


def truncate_stacks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return proc.truncate_stacks(_raw(spark, data_dir))


def flash_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return proc.flash_versions(_raw(spark, data_dir))


def url_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return proc.url_dimension(Tables(spark, data_dir).crash_reports)


URL_DIMENSION_SQL = """
SELECT DISTINCT regexp_replace(regexp_extract(url, '^[a-z]+://([^/?#]+)', 1), '^.*@', '') AS domain,
       substr(regexp_replace(regexp_extract(url, '^([a-z]+://[^/?#]+)', 1)
                             || regexp_extract(regexp_extract(url, '^[a-z]+://[^/?#]+(.*)$', 1), '^([^?&=;]*)', 1),
                             '/+$', ''), 1, 255) AS url
FROM crash_reports WHERE url IS NOT NULL AND regexp_matches(url, '^[a-z]+://[^/?#]+')
"""


def os_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return proc.os_dimension(Tables(spark, data_dir).crash_reports)


def process_crashes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return proc.process_crashes(_raw(spark, data_dir))


def select_for_reprocessing_job(spark: SparkSession, data_dir: str, since: str = "2026-03-27") -> DataFrame:
    t = Tables(spark, data_dir)
    broken = (F.col("product") == "Nimbus") & (F.col("version") == "9.0a1") & (F.col("os_name") == "Linux")
    return proc.select_for_reprocessing(t.raw_crashes, t.crash_reports, since, broken)


SELECT_FOR_REPROCESSING_SQL = """
WITH u AS (
  SELECT DISTINCT uuid FROM raw_crashes
  WHERE json_valid(meta_json) AND json_type(meta_json) = 'OBJECT'
    AND uuid NOT IN (SELECT uuid FROM crash_reports WHERE uuid IS NOT NULL)
)
SELECT uuid, 'unprocessed' AS reason FROM u
UNION ALL
SELECT DISTINCT uuid, 'broken' FROM crash_reports
WHERE date_processed >= TIMESTAMP '2026-03-27' AND product = 'Nimbus' AND version = '9.0a1' AND os_name = 'Linux'
  AND uuid NOT IN (SELECT uuid FROM u)
"""


def hang_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim.hang_pairs(Tables(spark, data_dir).crash_reports)


HANG_PAIRS_SQL = """
WITH a AS (
  SELECT id, hangid, CAST(try_strptime('20' || right(uuid, 6), '%Y%m%d') AS TIMESTAMP) AS d
  FROM crash_reports WHERE hangid IS NOT NULL
)
SELECT a.id, b.id AS other_id, a.hangid, b.process_type AS other_process_type
FROM a JOIN crash_reports b ON b.hangid = a.hangid AND b.id <> a.id
WHERE b.date_processed >= a.d - INTERVAL 1 DAY AND b.date_processed < a.d + INTERVAL 2 DAY
"""


# Raw submissions with their stack text split into header lines (before the first empty line) and body lines.
_RAW_STACK_SQL = """
rl AS (SELECT uuid, submitted, meta_json, stackwalk, string_split(coalesce(stackwalk, ''), chr(10)) AS lines FROM raw_crashes),
rs AS (
  SELECT *, CASE WHEN list_position(lines, '') IS NULL THEN lines ELSE lines[1:list_position(lines, '') - 1] END AS header,
         CASE WHEN list_position(lines, '') IS NULL THEN [] ELSE lines[list_position(lines, '') + 1:] END AS body
  FROM rl
),
rh AS (
  SELECT *, list_transform(header, lambda x: string_split(x, '|')) AS hf,
         list_filter(list_transform(body, lambda x: string_split(x, '|')),
                     lambda f: len(f) = 7 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[2], '[0-9]+')) AS frames
  FROM rs
),
hdrs AS (
  SELECT *, list_filter(hf, lambda f: f[1] = 'OS' AND len(f) >= 3)[-1] AS os_f,
         list_filter(hf, lambda f: f[1] = 'CPU' AND len(f) >= 3)[-1] AS cpu_f,
         list_filter(hf, lambda f: f[1] = 'Crash' AND len(f) >= 3)[-1] AS crash_f
  FROM rh
),
thr AS (
  SELECT *, coalesce(CASE WHEN regexp_full_match(crash_f[4], '[0-9]+') THEN TRY_CAST(crash_f[4] AS INTEGER) END, 0) AS thread_no,
         nullif(os_f[2], '') AS hdr_os
  FROM hdrs
),
cf AS (SELECT *, list_filter(frames, lambda f: CAST(f[1] AS INTEGER) = thread_no) AS cframes FROM thr)"""

PARSE_DUMP_HEADERS_SQL = f"""
WITH {_RAW_STACK_SQL.strip()}
SELECT uuid, submitted, nullif(os_f[2], '') AS os_name, nullif(os_f[3], '') AS os_version, nullif(cpu_f[2], '') AS cpu_name,
       nullif(CASE WHEN len(cpu_f) >= 4 THEN coalesce(cpu_f[3], '') || ' | ' || cpu_f[4] ELSE cpu_f[3] END, '') AS cpu_info,
       nullif(crash_f[2], '') AS reason, nullif(crash_f[3], '') AS address,
       CASE WHEN regexp_full_match(crash_f[4], '[0-9]+') THEN TRY_CAST(crash_f[4] AS INTEGER) END AS crashing_thread,
       CAST(len(list_filter(hf, lambda f: len(f) < 3)) AS INTEGER) AS short_lines
FROM hdrs
"""

EXPLODE_MODULES_SQL = f"""
WITH {_RAW_STACK_SQL.strip()},
m AS (SELECT uuid, submitted, list_filter(hf, lambda f: f[1] = 'Module' AND len(f) >= 7) AS mods FROM rh),
u AS (SELECT uuid, submitted, unnest(mods) AS f, unnest(range(len(mods))) AS pos FROM m)
SELECT uuid, submitted, CAST(pos AS INTEGER) AS pos, nullif(f[2], '') AS filename, nullif(f[3], '') AS version,
       nullif(f[4], '') AS debug_file, nullif(f[5], '') AS debug_id, nullif(f[6], '') AS base_address, nullif(f[7], '') AS end_address
FROM u
"""

EXPLODE_FRAMES_SQL = f"""
WITH {_RAW_STACK_SQL.strip()},
u AS (SELECT uuid, submitted, unnest(frames) AS f FROM rh)
SELECT uuid, submitted, CAST(f[1] AS INTEGER) AS thread, CAST(f[2] AS INTEGER) AS frame, nullif(f[3], '') AS module,
       nullif(f[4], '') AS function, nullif(regexp_extract(f[4], '^([^(]*)', 1), '') AS short_function,
       nullif(f[5], '') AS source, TRY_CAST(nullif(f[6], '') AS INTEGER) AS line, nullif(f[7], '') AS "offset",
       CASE WHEN regexp_full_match(f[5], 'hg:([^:]+):(.+):([^:]+)')
            THEN regexp_replace(f[5], '^hg:([^:]+):(.+):([^:]+)$', 'https://\\1/annotate/\\3/\\2#l') || coalesce(nullif(f[6], ''), '') END AS source_link
FROM u
"""

TRUNCATE_STACKS_SQL = f"""
WITH {_RAW_STACK_SQL.strip()}
SELECT uuid, submitted, CAST(len(cframes) AS INTEGER) AS frame_count,
       CAST(CASE WHEN len(cframes) > 100 THEN 101 + least(10, len(cframes) - 101) ELSE len(cframes) END AS INTEGER) AS kept_frames,
       len(cframes) > 100 AS truncated,
       list_sort(list_transform(list_filter(cframes, lambda f: f[5] <> ''), lambda f: {{'n': CAST(f[2] AS INTEGER), 's': f[5]}}))[1]['s'] AS topmost_file
FROM cf
"""

FLASH_VERSIONS_SQL = f"""
WITH {_RAW_STACK_SQL.strip()},
fl AS (
  SELECT uuid, submitted,
         list_filter(list_transform(
           list_filter(hf, lambda f: f[1] = 'Module' AND len(f) >= 3
                                     AND (f[2] IN ('NPSWF32.dll', 'libflashplayer.so') OR starts_with(f[2], 'FlashPlayer-'))),
           lambda f: coalesce(nullif(f[3], ''), nullif(regexp_extract(f[2], '^FlashPlayer-(.+)$', 1), ''))),
           lambda v: v IS NOT NULL) AS versions
  FROM rh
)
SELECT uuid, submitted, coalesce(versions[1], '[blank]') AS flash_version FROM fl
"""

FRAME_SIGNATURES_SQL = f"""
WITH {_RAW_STACK_SQL.strip()},
u AS (SELECT uuid, submitted, hdr_os, unnest(list_filter(cframes, lambda f: CAST(f[2] AS INTEGER) < 10)) AS f FROM cf),
n AS (
  SELECT uuid, submitted, CAST(f[2] AS INTEGER) AS frame_num,
         CASE WHEN starts_with(f[4], 'js_Interpret') THEN f[4] || ':' || f[6] ELSE f[4] END AS fn,
         f[3] AS module, f[5] AS source, f[6] AS line, f[7] AS "offset", hdr_os
  FROM u
)
SELECT uuid, submitted, frame_num,
       CASE WHEN fn <> '' THEN regexp_replace(regexp_replace(regexp_replace(fn, ' ([*&,])', '\\1', 'g'), ',([^ ]|$)', ', \\1', 'g'),
                                              '(<|, )(\\d+)([uUlL]?)([^\\w])', '\\1int\\4', 'g')
            WHEN source <> '' THEN regexp_extract(source, '([^/\\\\\\\\]*)$', 1) || '#' || coalesce(line, '')
            WHEN module <> '' THEN CASE WHEN hdr_os = 'Windows NT' THEN lower(module) ELSE module END || '@' || coalesce("offset", '')
            ELSE '@' || coalesce("offset", '') END AS signature
FROM n
"""

EXPLODE_ADDONS_SQL = """
WITH m AS (
  SELECT uuid, submitted, nullif(meta_json->>'$."Add-ons"', '') AS addons FROM raw_crashes
  WHERE json_valid(meta_json) AND json_type(meta_json) = 'OBJECT'
),
u AS (SELECT uuid, submitted, unnest(string_split(addons, ',')) AS entry, unnest(range(len(string_split(addons, ',')))) AS pos
      FROM m WHERE addons IS NOT NULL)
SELECT uuid, submitted, CAST(pos AS INTEGER) AS pos, substr(regexp_extract(entry, '^([^:]*):(.*)$', 1), 1, 100) AS extension_id,
       regexp_extract(entry, '^([^:]*):(.*)$', 2) AS extension_version
FROM u WHERE regexp_matches(entry, '^([^:]*):(.*)$')
"""

# Every reported operating system version and its cleaned form.
OS_VERSIONS_SQL = """
SELECT DISTINCT os_name, os_version,
       CASE WHEN os_name IS DISTINCT FROM 'Linux' OR os_version IS NULL THEN os_version
            WHEN version = '' THEN ''
            WHEN arch = '' THEN version || ' ?arch?'
            ELSE version || ' ' || arch END AS clean
FROM (
  SELECT os_name, os_version, regexp_extract(os_version, '^0\\.0\\.0 [lL]inux ([0-9.]+[0-9])', 1) AS version,
         regexp_extract(os_version, '^0\\.0\\.0 [lL]inux [0-9.]+[0-9].*(i586|i686|sun4u|i86pc|x86_64)', 1, 's') AS arch
  FROM crash_reports
)
"""

OS_DIMENSION_SQL = f"SELECT DISTINCT os_name, clean AS os_version FROM ({OS_VERSIONS_SQL.strip()})"

NORMALIZE_REPORTS_SQL = """
WITH m AS (
  SELECT uuid, submitted, meta_json AS j FROM raw_crashes WHERE json_valid(meta_json) AND json_type(meta_json) = 'OBJECT'
),
v AS (
  SELECT uuid, submitted, j,
         nullif(j->>'ProductName', '') AS product_raw, nullif(j->>'Version', '') AS version_raw,
         CASE WHEN regexp_full_match(j->>'CrashTime', '\\s*-?[0-9]+\\s*') THEN CAST(trim(j->>'CrashTime') AS BIGINT) END AS ct,
         CASE WHEN regexp_full_match(j->>'StartupTime', '\\s*-?[0-9]+\\s*') THEN CAST(trim(j->>'StartupTime') AS BIGINT) END AS st,
         CASE WHEN regexp_full_match(j->>'InstallTime', '\\s*-?[0-9]+\\s*') THEN CAST(trim(j->>'InstallTime') AS BIGINT) END AS it,
         CAST(floor(TRY_CAST(j->>'timestamp' AS DOUBLE)) AS BIGINT) AS tsn
  FROM m
),
t AS (
  SELECT *, coalesce(ct, tsn, CAST(epoch(submitted) AS BIGINT)) AS crash FROM v
  WHERE product_raw IS NOT NULL AND version_raw IS NOT NULL
)
SELECT uuid, substr(product_raw, 1, 30) AS product, substr(version_raw, 1, 16) AS version,
       substr(nullif(j->>'BuildID', ''), 1, 16) AS build,
       CAST(to_timestamp(crash) AS TIMESTAMP) AS client_crash_date,
       CAST(greatest(crash - coalesce(st, crash), 0) AS BIGINT) AS uptime,
       CAST(crash - coalesce(it, st, crash) AS BIGINT) AS install_age,
       CASE WHEN regexp_full_match(substr(j->>'BuildID', 1, 10), '[0-9]{10}')
            THEN try_strptime(substr(j->>'BuildID', 1, 10), '%Y%m%d%H') END AS build_date,
       coalesce(nullif(j->>'ReleaseChannel', ''), 'unknown') AS release_channel,
       CASE WHEN j->>'EMCheckCompatibility' IS NULL THEN NULL ELSE lower(j->>'EMCheckCompatibility') = 'true' END AS addons_checked,
       substr(nullif(j->>'URL', ''), 1, 255) AS url, substr(nullif(j->>'Email', ''), 1, 100) AS email
FROM t
"""
