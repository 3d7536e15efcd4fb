"""Scans, sinks and lookups over a data folder, with reference SQL where it is plain.

Jobs that write take their output folder under the session's shared
checkpoint folder (`spark.checkpoint.dir`), one new folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from crashflow.operators import processing as proc
from crashflow.operators import ranking
from crashflow.session import scratch_path
from crashflow.sources import builds as bld
from crashflow.sources import bugs, lookup, processed, raw, sinks
from crashflow.sources.tables import Tables


def read_raw_crashes_job(spark: SparkSession, data_dir: str, start: str = "2026-03-27", end: str = "2026-03-30",
                         out_path: str | None = None) -> DataFrame:
    """Submissions of some days as typed rows; how many have unreadable annotations is stored beside them."""
    counted = Observation("raw_crashes")
    rows = raw.read_raw_crashes(raw.load_raw(spark, f"{data_dir}/raw_crashes.parquet"), start, end, counted)
    return sinks.write_with_counts(rows, counted, out_path or scratch_path(spark, "raw-crashes"))


def read_processed_crashes_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Archived crashes of one product and OS; how many documents were skipped as unreadable is stored beside them."""
    counted = Observation("processed_crashes")
    rows = processed.read_processed_crashes(
        Tables(spark, data_dir).processed_crashes, "2026-03-01", "2026-03-15", product="Nimbus", os_name="Windows NT",
        os_version_prefix="6.1", observation=counted,
    ).select("uuid", "date_processed", "product", "version", "os_version", "signature", "addon_count", "dump_chars")
    return sinks.write_with_counts(rows, counted, out_path or scratch_path(spark, "processed-crashes"))


READ_PROCESSED_CRASHES_SQL = """
WITH d AS (
  SELECT processed_json AS j FROM processed_crashes
  WHERE json_valid(processed_json) AND json_type(processed_json) = 'OBJECT'
)
SELECT j->>'uuid' AS uuid, CAST(j->>'date_processed' AS TIMESTAMP) AS date_processed, j->>'product' AS product,
       j->>'version' AS version, j->>'os_version' AS os_version, j->>'signature' AS signature,
       CAST(coalesce(json_array_length(j, '$.addons'), 0) AS INTEGER) AS addon_count,
       CAST(length(j->>'dump') AS INTEGER) AS dump_chars
FROM d
WHERE CAST(j->>'date_processed' AS TIMESTAMP) >= TIMESTAMP '2026-03-01'
  AND CAST(j->>'date_processed' AS TIMESTAMP) < TIMESTAMP '2026-03-15'
  AND j->>'product' = 'Nimbus' AND j->>'os_name' = 'Windows NT' AND starts_with(j->>'os_version', '6.1')
"""


PUBLIC_READ_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("uuid", StringType()),
        StructField("date_processed", StringType()),
        StructField("client_crash_date", StringType()),
        StructField("product", StringType()),
        StructField("version", StringType()),
        StructField("signature", StringType()),
        StructField("report_day", DateType()),
    ]
)


def write_public_crashes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "public-crashes")
    sinks.write_public_crashes(Tables(spark, data_dir).crash_reports, out)
    return spark.read.schema(PUBLIC_READ_SCHEMA).json(out)


WRITE_PUBLIC_CRASHES_SQL = """
SELECT id, uuid, strftime(date_processed, '%Y-%m-%d %H:%M:%S.%f') AS date_processed,
       strftime(client_crash_date, '%Y-%m-%d %H:%M:%S.%f') AS client_crash_date, product, version, signature,
       CAST(date_processed AS DATE) AS report_day
FROM crash_reports
"""


def upsert_reports_job(spark: SparkSession, data_dir: str, split: str = "2026-03-20", since: str = "2026-03-15") -> DataFrame:
    reports = Tables(spark, data_dir).crash_reports
    table = scratch_path(spark, "reports")
    existing = reports.filter(F.col("date_processed") < F.lit(split).cast("timestamp_ntz"))
    sinks.write_partitioned(existing.withColumn("report_day", F.to_date("date_processed")), table)
    incoming = reports.filter(F.col("date_processed") >= F.lit(since).cast("timestamp_ntz")).withColumn(
        "signature", F.when(F.col("signature").isNotNull(), F.concat(F.lit("upd:"), F.col("signature")))
    )
    sinks.upsert_reports(spark, table, incoming, scratch_path(spark, "reports-stage"))
    return spark.read.parquet(table).select("id", "uuid", "date_processed", "signature", "processor_notes")


UPSERT_REPORTS_SQL = """
WITH inc AS (SELECT * FROM crash_reports WHERE date_processed >= TIMESTAMP '2026-03-15'),
ex AS (SELECT * FROM crash_reports WHERE date_processed < TIMESTAMP '2026-03-20')
SELECT id, uuid, date_processed, 'upd:' || signature AS signature,
       CASE WHEN EXISTS (SELECT 1 FROM ex WHERE ex.uuid = inc.uuid AND ex.date_processed = inc.date_processed)
            THEN CASE WHEN processor_notes IS NULL THEN 'replaced' ELSE processor_notes || '; replaced' END
            ELSE processor_notes END AS processor_notes
FROM inc
UNION ALL
SELECT id, uuid, date_processed, signature, processor_notes FROM ex
WHERE NOT EXISTS (SELECT 1 FROM inc WHERE inc.uuid = ex.uuid AND inc.date_processed = ex.date_processed)
"""


def read_bug_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bugs.read_bug_feed(Tables(spark, data_dir).bug_feed)


def ingest_builds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return bld.ingest_builds(t.release_builds, bld.stored_builds(t.release_builds, t.product_versions))


INGEST_BUILDS_SQL = """
WITH stored AS (
  SELECT DISTINCT lower(product_name) AS product, version, platform, build_id FROM release_builds rb
  WHERE EXISTS (SELECT 1 FROM product_versions pv WHERE lower(pv.product_name) = lower(rb.product_name)
                                                   AND lower(pv.release_version) = lower(rb.version))
)
SELECT lower(product_name) AS product, version, platform, build_id, min(lower(build_type)) AS build_type
FROM release_builds rb
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.product = lower(rb.product_name) AND s.version = rb.version
                                          AND s.platform = rb.platform AND s.build_id = rb.build_id)
GROUP BY 1, 2, 3, 4
"""


def sample_crashes_job(spark: SparkSession, data_dir: str, n: int = 500, seed: str = "s1") -> DataFrame:
    s = lookup.sample_crashes(Tables(spark, data_dir).crash_reports, ["2026-03-10", "2026-03-11"], n, seed)
    return s.select("id", "uuid", "date_processed")


SAMPLE_CRASHES_SQL = """
SELECT id, uuid, date_processed FROM crash_reports
WHERE CAST(date_processed AS DATE) IN (DATE '2026-03-10', DATE '2026-03-11')
ORDER BY CAST(('0x' || substr(md5('s1' || uuid || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT), id
LIMIT 500
"""


def fetch_crashes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Looks up the crashes named by the archive's ids, with add-ons and duplicate links."""
    t = Tables(spark, data_dir)
    ids = lookup.strip_id_prefix(t.processed_crashes.select("uuid"))
    addons = processed.archived_addons(t.processed_crashes)
    # Duplicates are only looked for among reports sharing a duplicate key with a requested crash.
    wanted = t.crash_reports.join(ids, "uuid", "left_semi").select(ranking.duplicate_key().alias("_key")).distinct()
    candidates = ranking.keyed_reports(t.crash_reports).join(wanted, "_key", "left_semi")
    dups = ranking.find_duplicates(candidates)
    return lookup.fetch_crashes(t.crash_reports, ids, addons, dups).select(
        "id", "uuid", "date_processed", "product", "version", "signature", "addons", "duplicate_of"
    )


def apply_retention_job(spark: SparkSession, data_dir: str, as_of: str = "2026-05-01", days: int = 56) -> DataFrame:
    t = Tables(spark, data_dir)
    table = scratch_path(spark, "facts")
    sinks.write_partitioned(t.crash_reports.withColumn("report_day", F.to_date("date_processed")), table)
    sinks.rewrite_retained(spark, table, t.product_versions, as_of, scratch_path(spark, "facts-stage"), days)
    return spark.read.parquet(table).select("id", "date_processed")


APPLY_RETENTION_SQL = """
SELECT r.id, r.date_processed FROM crash_reports r
LEFT JOIN product_versions pv ON lower(pv.product_name) = lower(r.product) AND lower(pv.version_string) = lower(r.version)
WHERE CAST(r.date_processed AS DATE) >= least(DATE '2026-05-01', coalesce(pv.sunset_date, DATE '2026-05-01')) - 56
"""


# Bracketed signatures of a bug-feed field: the text after the last `[@` before each `]`, trimmed, distinct, sorted.
def bracketed_signatures_sql(field: str) -> str:
    return (
        f"list_sort(list_distinct(list_filter(list_transform("
        f"regexp_extract_all(coalesce({field}, ''), '\\[@([^\\]]*)\\]', 1), "
        f"lambda x: regexp_replace(regexp_replace(x, '(?s)^.*\\[@', ''), '^\\s+|\\s+$', '', 'g')), lambda x: x <> '')))"
    )


READ_BUG_FEED_SQL = f"""
SELECT bug_id, bug_status, resolution, short_desc, {bracketed_signatures_sql('cf_crash_signature')} AS signatures FROM bug_feed
"""

READ_RAW_CRASHES_SQL = """
WITH r0 AS (
  SELECT uuid, submitted, CASE WHEN json_valid(meta_json) THEN meta_json END AS meta_json, dump, stackwalk
  FROM raw_crashes WHERE submitted >= TIMESTAMP '2026-03-27' AND submitted < TIMESTAMP '2026-03-30'
),
r AS (
  SELECT uuid, submitted, CASE WHEN json_type(meta_json) = 'OBJECT' THEN meta_json END AS meta_json,
         octet_length(dump) AS dump_bytes, stackwalk, coalesce(json_type(meta_json) = 'OBJECT', false) AS ok
  FROM r0
)
SELECT uuid, submitted,
       CASE WHEN ok THEN map_from_entries(list_transform(json_keys(meta_json), lambda k: {
         'k': k,
         'v': CASE json_type(meta_json, '$."' || k || '"') WHEN 'VARCHAR' THEN meta_json->>('$."' || k || '"')
                                                         WHEN 'NULL' THEN NULL
                                                         WHEN 'OBJECT' THEN CAST(json_extract(meta_json, '$."' || k || '"') AS VARCHAR)
                                                         WHEN 'ARRAY' THEN CAST(json_extract(meta_json, '$."' || k || '"') AS VARCHAR)
                                                         WHEN 'BOOLEAN' THEN CAST(json_extract(meta_json, '$."' || k || '"') AS VARCHAR)
                                                         ELSE regexp_extract(meta_json, '"' || regexp_escape(k) || '"\\s*:\\s*(-?[0-9][0-9.eE+-]*)', 1) END}))
       END AS meta,
       CAST(dump_bytes AS BIGINT) AS dump_bytes, stackwalk, NOT ok AS bad
FROM r
"""


def import_builds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which builds on the build server does the release feed lack? They are added to a copy of the feed."""
    t = Tables(spark, data_dir)
    feed = scratch_path(spark, "release-builds")
    t.release_builds.write.parquet(feed)
    return bld.import_builds(spark, t.build_files, feed, scratch_path(spark, "skipped-build-files"))


IMPORT_BUILDS_SQL = r"""
WITH f AS (
  SELECT path, coalesce(content, '') AS content,
         regexp_extract(path, '^([^/]+/nightly/[^/]+)-candidates/build[^/]*/', 1) AS candidate,
         regexp_extract(path, '-candidates/(build[^/]*)/', 1) AS folder
  FROM build_files
),
g AS (SELECT *, max(folder) OVER (PARTITION BY candidate) AS last_folder FROM f),
nightly AS (
  SELECT path, string_split(path, '/')[1] AS product,
         regexp_extract(string_split(path, '/')[4], '^[^-]+-(.+)\.en-US\.(win32|macosx|linux-i686|linux-x86_64)\.txt$', ['version', 'platform']) AS n,
         list_filter(regexp_split_to_array(content, '\s+'), lambda w: w <> '') AS words
  FROM g WHERE regexp_full_match(path, '[^/]+/nightly/latest-[^/]+/[^/]+\.en-US\.(win32|macosx|linux-i686|linux-x86_64)\.txt')
    AND starts_with(string_split(path, '/')[4], string_split(path, '/')[1] || '-')
),
info AS (
  SELECT path, string_split(path, '/')[1] AS product, regexp_extract(path, '/([^/]+)-candidates/', 1) AS v,
         regexp_extract(path, '/([^/]+)_info\.txt$', 1) AS platform, regexp_extract(content, 'buildID=([0-9]+)', 1) AS id
  FROM g WHERE folder = last_folder
    AND regexp_full_match(path, '[^/]+/nightly/[^/]+-candidates/build[^/]*/(win32|macosx|linux-i686|linux-x86_64)_info\.txt')
),
b AS (
  SELECT path, product, n.version AS version, n.platform AS platform, TRY_CAST(words[1] AS BIGINT) AS build_id, 'Nightly' AS build_type,
         CAST(NULL AS INTEGER) AS beta_number, list_transform(words[2:], lambda u: string_split(rtrim(u, '/'), '/')[-1]) AS changesets
  FROM nightly
  UNION ALL
  SELECT path, product, regexp_replace(v, 'b[0-9]+$', ''), platform, TRY_CAST(id AS BIGINT),
         CASE WHEN regexp_matches(v, 'b[0-9]+$') THEN 'Beta' ELSE 'Release' END, TRY_CAST(regexp_extract(v, 'b([0-9]+)$', 1) AS INTEGER), []
  FROM info
)
SELECT * FROM b WHERE build_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM release_builds r
  WHERE lower(r.product_name) = lower(b.product) AND r.version = b.version AND r.platform = b.platform AND r.build_id = b.build_id
    AND (b.build_type = 'Nightly' OR (lower(r.build_type) = lower(b.build_type) AND r.beta_number IS NOT DISTINCT FROM b.beta_number)))
"""
