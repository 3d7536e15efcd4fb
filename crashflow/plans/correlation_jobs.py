"""Archive analytics queries over processed documents, with reference SQL where it is plain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashflow.functions.common import reuse
from crashflow.operators import clusters
from crashflow.operators import correlation as corr
from crashflow.operators import processing as proc
from crashflow.operators import regressions
from crashflow.session import scratch_path
from crashflow.sources.tables import Tables


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).processed_crashes


def feature_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return corr.feature_counts(_archive(spark, data_dir))


def core_count_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return corr.core_count_correlation(_archive(spark, data_dir))


def module_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return corr.module_correlation(_archive(spark, data_dir))


def addon_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return corr.addon_correlation(_archive(spark, data_dir))


def version_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return corr.version_correlation(_archive(spark, data_dir))


def correlations_by_os_version_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which modules and add-ons stand out in a crash on one version of an operating system?"""
    t = Tables(spark, data_dir)
    return corr.correlations_by_os_version(t.processed_crashes, t.feature_labels)


def correlation_report_job(spark: SparkSession, data_dir: str, day: str = "2026-03-10", product: str = "Nimbus",
                           version: str = "6.0", os_name: str = "Windows NT") -> DataFrame:
    return corr.correlation_report(_archive(spark, data_dir), day, product, version, os_name, min_crashes=1)


def module_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return corr.module_list(_archive(spark, data_dir), "Nimbus", "Windows NT")


# Readable documents and the header lines of their dump text.
_DOCS_SQL = """
docs AS (
  SELECT uuid, processed_json AS j, raw_dump_size, j->>'product' AS product, j->>'version' AS version,
         j->>'os_name' AS os_name, CAST(TRY_CAST(j->>'date_processed' AS TIMESTAMP) AS DATE) AS day,
         j->>'signature' AS signature, j->>'reason' AS reason, j->>'cpu_info' AS cpu_info,
         CAST(j->'addons' AS VARCHAR[][]) AS addons,
         string_split(coalesce(j->>'dump', ''), chr(10)) AS lines
  FROM processed_crashes WHERE json_valid(processed_json) AND json_type(processed_json) = 'OBJECT'
),
hdr AS (
  SELECT *, CASE WHEN list_position(lines, '') IS NULL THEN lines ELSE lines[1:list_position(lines, '') - 1] END AS header,
         CASE WHEN list_position(lines, '') IS NULL THEN [] ELSE lines[list_position(lines, '') + 1:] END AS body
  FROM docs
)"""

MODULE_LIST_SQL = f"""
WITH {_DOCS_SQL.strip()},
m AS (SELECT string_split(unnest(list_filter(header, lambda x: starts_with(x, 'Module|'))), '|') AS f
      FROM hdr WHERE product = 'Nimbus' AND os_name = 'Windows NT')
SELECT DISTINCT f[2] AS filename, f[4] AS debug_file, f[5] AS debug_id FROM m
WHERE f[4] IS NOT NULL AND f[4] <> '' AND f[5] IS NOT NULL AND f[5] <> ''
ORDER BY 1, 2, 3
"""


CORRELATIONS_BY_OS_VERSION_SQL = f"""
WITH {_DOCS_SQL.strip()},
d AS (
  SELECT uuid, header, addons, os_name = 'Windows NT' AS windows,
         CASE WHEN os_name = 'Linux' THEN os_name ELSE os_name || ' ' || coalesce(j->>'os_version', 'Unknown OS Version') END AS os,
         CASE WHEN signature IS NULL OR signature = '' THEN '(no signature)'
              WHEN regexp_matches(signature, '[^\\s]@0x[0-9a-fA-F]+$') THEN regexp_extract(signature, '([^\\s]+)@0x[0-9a-fA-F]+$', 1) || '|' || coalesce(reason, '')
              ELSE signature || '|' || coalesce(reason, '') END AS key
  FROM hdr
),
m AS (SELECT uuid, os, key, windows, string_split(unnest(list_filter(header, lambda x: starts_with(x, 'Module|'))), '|') AS f FROM d),
a AS (SELECT uuid, os, key, unnest(addons) AS f FROM d),
items AS (
  SELECT DISTINCT uuid, os, key, 'module' AS kind, f[2] AS item, nullif(CASE WHEN windows THEN f[3] ELSE f[5] END, '') AS item_version FROM m WHERE f[2] <> ''
  UNION ALL
  SELECT DISTINCT uuid, os, key, 'addon', f[1], coalesce(f[2], '') FROM a WHERE f[1] IS NOT NULL
),
keys AS (SELECT os, key, count(*) AS n FROM d GROUP BY ALL),
systems AS (SELECT os, count(*) AS n FROM d GROUP BY ALL),
in_key AS (SELECT os, key, kind, item, count(DISTINCT uuid) AS n FROM items GROUP BY ALL),
on_os AS (SELECT os, kind, item, count(DISTINCT uuid) AS n FROM items GROUP BY ALL),
hits AS (
  SELECT k.os, k.key, i.kind, i.item, k.n AS key_n, s.n AS os_n
  FROM in_key i JOIN keys k USING (os, key) JOIN on_os o USING (os, kind, item) JOIN systems s USING (os)
  WHERE k.n >= 10 AND 100 * (i.n * s.n - o.n * k.n) >= 5 * k.n * s.n
),
v_os AS (SELECT os, kind, item, item_version, count(*) AS n FROM items GROUP BY ALL),
v_key AS (SELECT os, key, kind, item, item_version, count(*) AS n FROM items GROUP BY ALL)
SELECT h.os, h.key, h.kind, h.item, v.item_version, l.label, CAST(coalesce(k.n, 0) AS BIGINT) AS sig_count,
       coalesce(k.n, 0) / h.key_n AS sig_share, CAST(v.n AS BIGINT) AS os_count, v.n / h.os_n AS os_share
FROM hits h JOIN v_os v USING (os, kind, item)
LEFT JOIN v_key k ON k.os = h.os AND k.key = h.key AND k.kind = h.kind AND k.item = h.item AND k.item_version IS NOT DISTINCT FROM v.item_version
LEFT JOIN feature_labels l
  ON (h.kind = 'addon' AND l.kind = 'addon' AND l.feature = h.item)
  OR (h.kind = 'module' AND l.kind = 'debug_id' AND h.os LIKE 'Mac OS X %' AND l.feature = v.item_version)
"""


def frame_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return corr.frame_frequency(_archive(spark, data_dir), "Nimbus")


FRAME_FREQUENCY_SQL = f"""
WITH {_DOCS_SQL.strip()},
f AS (SELECT string_split(unnest(body), '|') AS f FROM hdr WHERE product = 'Nimbus')
SELECT f[4] AS function, CAST(count(*) AS BIGINT) AS occurrences FROM f
WHERE len(f) = 7 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[2], '[0-9]+') AND f[4] <> ''
GROUP BY 1
"""


def module_adoption_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return corr.module_adoption(_archive(spark, data_dir), "d2d")


MODULE_ADOPTION_SQL = f"""
WITH {_DOCS_SQL.strip()},
m AS (
  SELECT day, product, version,
         list_filter(list_transform(list_filter(header, lambda x: starts_with(x, 'Module|')), lambda x: string_split(x, '|')[2]),
                     lambda x: starts_with(lower(x), 'd2d')) AS d2d
  FROM hdr
)
SELECT day, product, version, coalesce(d2d[1], 'no_module') AS module, CAST(count(*) AS BIGINT) AS crashes
FROM m GROUP BY ALL
"""


def feature_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return corr.feature_index(corr.crash_features(_archive(spark, data_dir)))


def feature_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    # The per-crash features feed both the vocabulary and the matrix; they are parsed once.
    features = reuse(corr.crash_features(_archive(spark, data_dir)))
    return corr.feature_matrix(features, corr.feature_index(features))


def submission_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return submission_stats(t.raw_crashes, t.crash_reports)


def submission_stats(raw: DataFrame, reports: DataFrame) -> DataFrame:
    """Per submission day, product and version (and per product as version `ALL`): submitted,
    processed, plugin and hang counts of distinct readable submissions."""
    m = proc.with_meta(raw).filter(F.col("meta").isNotNull())
    r = m.select(
        "uuid",
        F.to_date("submitted").alias("day"),
        F.try_element_at("meta", F.lit("ProductName")).alias("product"),
        F.try_element_at("meta", F.lit("Version")).alias("version"),
        F.coalesce(F.try_element_at("meta", F.lit("ProcessType")) == "plugin", F.lit(False)).alias("_plugin"),
        F.try_element_at("meta", F.lit("HangID")).isNotNull().alias("_hang"),
    )
    done = reports.select("uuid").distinct().withColumn("_done", F.lit(True))
    r = r.join(done, "uuid", "left").withColumn("_done", F.coalesce("_done", F.lit(False)))
    # Distinct submissions are counted in two steps (one row per submission and group, then sums),
    # which avoids distinct aggregates over the raw rows.
    flags = [F.max(F.col(c).cast("int")).alias(c) for c in ("_done", "_plugin", "_hang")]

    def totals(per: DataFrame, version: F.Column) -> DataFrame:
        return per.groupBy("day", "product", version.alias("version")).agg(
            F.count(F.lit(1)).alias("submitted"),
            F.sum("_done").cast("bigint").alias("processed"),
            F.sum("_plugin").cast("bigint").alias("plugin"),
            F.sum("_hang").cast("bigint").alias("hang"),
        )

    # One row per submission and version, written once; the per-product rows re-aggregate it.
    per_version = reuse(r.groupBy("day", "product", "version", "uuid").agg(*flags))
    again = [F.max(c).alias(c) for c in ("_done", "_plugin", "_hang")]
    by_version = totals(per_version, F.col("version"))
    by_product = totals(per_version.groupBy("day", "product", "uuid").agg(*again), F.lit("ALL"))
    return by_version.unionByName(by_product)


SUBMISSION_STATS_SQL = """
WITH m AS (
  SELECT uuid, CAST(submitted AS DATE) AS day, meta_json->>'ProductName' AS product, meta_json->>'Version' AS version,
         coalesce(meta_json->>'ProcessType' = 'plugin', false) AS plugin, meta_json->>'HangID' IS NOT NULL AS hang,
         uuid IN (SELECT uuid FROM crash_reports WHERE uuid IS NOT NULL) AS done
  FROM raw_crashes WHERE json_valid(meta_json) AND json_type(meta_json) = 'OBJECT'
),
a AS (SELECT day, product, version, uuid, plugin, hang, done FROM m
      UNION ALL SELECT day, product, 'ALL', uuid, plugin, hang, done FROM m)
SELECT day, product, version, CAST(count(DISTINCT uuid) AS BIGINT) AS submitted,
       CAST(count(DISTINCT uuid) FILTER (WHERE done) AS BIGINT) AS processed,
       CAST(count(DISTINCT uuid) FILTER (WHERE plugin) AS BIGINT) AS plugin,
       CAST(count(DISTINCT uuid) FILTER (WHERE hang) AS BIGINT) AS hang
FROM a GROUP BY 1, 2, 3
"""


def dump_size_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return corr.dump_size_trends(_archive(spark, data_dir))


DUMP_SIZE_TRENDS_SQL = f"""
WITH {_DOCS_SQL.strip()},
s AS (SELECT day, product, version, 'raw' AS kind, raw_dump_size AS size FROM docs
      UNION ALL SELECT day, product, version, 'processed', strlen(j) FROM docs)
SELECT day, product, version, kind, CAST(count(*) AS BIGINT) AS crashes, CAST(median(size) AS DOUBLE) AS median_bytes,
       CAST(sum(size) AS BIGINT) AS total_bytes
FROM s GROUP BY ALL
"""


def dump_size_distribution_job(spark: SparkSession, data_dir: str, oversized_path: str | None = None) -> DataFrame:
    """Sizes of raw and processed crashes per day; the ones over 20 MiB are listed in a table of their own."""
    out, oversized = corr.dump_size_distribution(_archive(spark, data_dir))
    oversized.write.mode("overwrite").parquet(oversized_path or scratch_path(spark, "oversized-dumps"))
    return out


DUMP_SIZE_DISTRIBUTION_SQL = """
WITH b AS (
  SELECT uuid, CASE WHEN regexp_full_match(right(uuid, 6), '[0-9]{6}') THEN try_strptime('20' || right(uuid, 6), '%Y%m%d')::DATE END AS day,
         raw_dump_size, strlen(processed_json) AS psize
  FROM processed_crashes
),
s AS (SELECT day, 'raw' AS kind, raw_dump_size AS size FROM b WHERE day IS NOT NULL
      UNION ALL SELECT day, 'processed', psize FROM b WHERE day IS NOT NULL)
SELECT day, kind, CAST(count(*) AS BIGINT) AS n, CAST(min(size) AS BIGINT) AS min_bytes, CAST(max(size) AS BIGINT) AS max_bytes,
       avg(size) AS mean_bytes, quantile_cont(size, 0.25) AS q1_bytes, quantile_cont(size, 0.5) AS median_bytes,
       quantile_cont(size, 0.75) AS q3_bytes, CAST(count(*) FILTER (WHERE size > 20971520) AS BIGINT) AS over_20mib
FROM s GROUP BY 1, 2
"""


def dump_size_quantiles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return corr.dump_size_quantiles_approx(_archive(spark, data_dir))


def threads_vs_dump_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return corr.threads_vs_dump_size(_archive(spark, data_dir))


THREADS_VS_DUMP_SIZE_SQL = f"""
WITH {_DOCS_SQL.strip()},
t AS (
  SELECT raw_dump_size / 1024.0 AS kib,
         len(list_distinct(list_transform(
           list_filter(list_transform(body, lambda x: string_split(x, '|')),
                       lambda f: len(f) = 7 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[2], '[0-9]+')),
           lambda f: f[1]))) AS threads
  FROM hdr
)
SELECT CAST(threads AS INTEGER) AS threads, CAST(count(*) AS BIGINT) AS crashes, min(kib) AS min_kib, max(kib) AS max_kib,
       avg(kib) AS mean_kib
FROM t GROUP BY 1
"""


# Documents with their signature key (signature plus reason, or `(no signature)`).
_KEYED_SQL = f"""
{_DOCS_SQL.strip()},
kd AS (
  SELECT *, CASE WHEN signature IS NULL OR signature = '' THEN '(no signature)'
                 ELSE signature || '|' || coalesce(reason, '') END AS key
  FROM hdr
),
mline AS (SELECT uuid, os_name, key, string_split(x, '|') AS f FROM (SELECT uuid, os_name, key, unnest(header) AS x FROM kd)
          WHERE starts_with(x, 'Module|')),
keytot AS (SELECT os_name, key, count(*) AS key_crashes FROM kd GROUP BY 1, 2),
ostot AS (SELECT os_name, count(*) AS os_crashes FROM kd GROUP BY 1)"""


def _item_correlation_sql(items_cte: str, item: str) -> str:
    return f"""
WITH {_KEYED_SQL.strip()},
items AS ({items_cte}),
sig AS (SELECT os_name, key, {item}, count(DISTINCT uuid) AS sig_count FROM items GROUP BY 1, 2, 3),
osi AS (SELECT os_name, {item}, count(DISTINCT uuid) AS os_count FROM items GROUP BY 1, 2)
SELECT s.os_name, s.key, s.{item}, CAST(s.sig_count AS BIGINT) AS sig_count, s.sig_count / k.key_crashes AS sig_share,
       o.os_count / t.os_crashes AS os_share
FROM sig s JOIN keytot k USING (os_name, key) JOIN osi o USING (os_name, {item}) JOIN ostot t USING (os_name)
WHERE k.key_crashes >= 10
  AND (s.sig_count * t.os_crashes - o.os_count * k.key_crashes) * 100 >= 5 * k.key_crashes * t.os_crashes
"""


MODULE_CORRELATION_SQL = _item_correlation_sql(
    "SELECT DISTINCT uuid, os_name, key, f[2] AS module FROM mline WHERE len(f) >= 2 AND f[2] <> ''", "module"
)

ADDON_CORRELATION_SQL = _item_correlation_sql(
    "SELECT DISTINCT uuid, os_name, key, a[1] AS addon_id FROM (SELECT uuid, os_name, key, unnest(addons) AS a FROM kd) "
    "WHERE a[1] IS NOT NULL",
    "addon_id",
).replace("SELECT s.os_name, s.key, s.addon_id,", "SELECT s.os_name, s.key, s.addon_id, s.addon_id AS label,")

CORE_COUNT_CORRELATION_SQL = f"""
WITH {_KEYED_SQL.strip()},
c AS (
  SELECT os_name, key,
         CASE WHEN regexp_extract(regexp_extract(cpu_info, '^(.*?)(?: \\| |$)', 1), '^(.*?family \\d+)', 1) <> ''
              THEN regexp_extract(regexp_extract(cpu_info, '^(.*?)(?: \\| |$)', 1), '^(.*?family \\d+)', 1)
              ELSE regexp_extract(cpu_info, '^(.*?)(?: \\| |$)', 1) END AS family,
         TRY_CAST(nullif(regexp_extract(cpu_info, ' \\| (\\d+)', 1), '') AS INTEGER) AS cores
  FROM kd
),
per AS (SELECT os_name, key, family, cores, count(*) AS n FROM c GROUP BY ALL),
osi AS (SELECT os_name, family, cores, sum(n) AS os_count FROM per GROUP BY ALL),
big AS (SELECT * FROM keytot WHERE key_crashes >= 10)
SELECT b.os_name, b.key, o.family, o.cores, CAST(coalesce(p.n, 0) AS BIGINT) AS sig_count,
       coalesce(p.n, 0) / b.key_crashes AS sig_share, o.os_count / t.os_crashes AS os_share
FROM big b JOIN osi o USING (os_name) JOIN ostot t USING (os_name)
LEFT JOIN per p ON p.os_name = b.os_name AND p.key = b.key AND p.family IS NOT DISTINCT FROM o.family
                AND p.cores IS NOT DISTINCT FROM o.cores
"""

VERSION_CORRELATION_SQL = f"""
WITH hits AS ({MODULE_CORRELATION_SQL.strip()}),
{_KEYED_SQL.strip()},
mv AS (SELECT DISTINCT uuid, os_name, key, f[2] AS module,
              CASE WHEN os_name = 'Windows NT' THEN nullif(f[3], '') ELSE nullif(f[5], '') END AS module_version
       FROM mline WHERE len(f) >= 2 AND f[2] <> ''),
sv AS (SELECT os_name, key, module, module_version, count(*) AS sig_count FROM mv GROUP BY ALL),
ov AS (SELECT os_name, module, module_version, count(*) AS os_count FROM mv GROUP BY ALL)
SELECT h.os_name, h.key, h.module, ov.module_version, CAST(coalesce(sv.sig_count, 0) AS BIGINT) AS sig_count,
       coalesce(sv.sig_count, 0) / k.key_crashes AS sig_share, ov.os_count / t.os_crashes AS os_share
FROM hits h JOIN ov USING (os_name, module) JOIN keytot k USING (os_name, key) JOIN ostot t USING (os_name)
LEFT JOIN sv ON sv.os_name = h.os_name AND sv.key = h.key AND sv.module = h.module
             AND sv.module_version IS NOT DISTINCT FROM ov.module_version
"""

FEATURE_COUNTS_SQL = f"""
WITH {_DOCS_SQL.strip()},
d AS (SELECT *, CASE WHEN signature IS NULL OR signature = '' THEN '(no signature)' ELSE signature END AS sig FROM hdr),
items AS (
  SELECT DISTINCT * FROM (
    SELECT uuid, day, product, version, os_name, sig, 'total' AS kind, NULL AS name, NULL AS item_version FROM d
    UNION ALL
    SELECT uuid, day, product, version, os_name, sig, 'cpu', regexp_extract(cpu_info, '^(.*?)(?: \\| |$)', 1), NULL FROM d
    UNION ALL
    SELECT uuid, day, product, version, os_name, sig, 'module', nullif(f[2], ''),
           CASE WHEN os_name = 'Windows NT' THEN nullif(f[3], '') ELSE nullif(f[5], '') END
    FROM (SELECT *, string_split(x, '|') AS f FROM (SELECT *, unnest(header) AS x FROM d) WHERE starts_with(x, 'Module|'))
    UNION ALL
    SELECT uuid, day, product, version, os_name, sig, 'addon', a[1], a[2] FROM (SELECT *, unnest(addons) AS a FROM d)
  )
)
SELECT day, product, version, os_name, sig, kind, name, item_version, CAST(count(*) AS BIGINT) AS crashes FROM items GROUP BY ALL
UNION ALL
SELECT day, product, version, os_name, NULL, kind, name, item_version, CAST(count(*) AS BIGINT) FROM items
GROUP BY day, product, version, os_name, kind, name, item_version
"""

# Lower-cased features of each readable document, one per occurrence.
_FEATURES_SQL = f"""
{_DOCS_SQL.strip()},
feat AS (
  SELECT uuid, lower(coalesce(a[1], '') || chr(2) || coalesce(a[2], '')) AS feature FROM (SELECT uuid, unnest(addons) AS a FROM hdr)
  UNION ALL
  SELECT uuid, lower(coalesce(f[2], '') || ' with ' || coalesce(f[4], '') || ' cores')
  FROM (SELECT uuid, string_split(x, '|') AS f FROM (SELECT uuid, unnest(header) AS x FROM hdr)) WHERE f[1] = 'CPU'
  UNION ALL
  SELECT uuid, lower(coalesce(f[2], '') || chr(2) || coalesce(CASE WHEN starts_with(lower(os_name), 'win') THEN f[3] ELSE f[5] END, ''))
  FROM (SELECT uuid, os_name, string_split(x, '|') AS f FROM (SELECT uuid, os_name, unnest(header) AS x FROM hdr)) WHERE f[1] = 'Module'
),
vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(feature AS BLOB)) AS INTEGER) AS idx, feature,
         CAST(count(*) AS BIGINT) AS occurrences
  FROM feat GROUP BY feature
)"""

FEATURE_INDEX_SQL = f"""
WITH {_FEATURES_SQL.strip()}
SELECT idx, feature, occurrences FROM vocab
"""

FEATURE_MATRIX_SQL = f"""
WITH {_FEATURES_SQL.strip()},
m AS (SELECT f.uuid, list_sort(list(v.idx)) AS features FROM feat f JOIN vocab v USING (feature) GROUP BY f.uuid)
SELECT h.uuid, CASE WHEN h.signature IS NULL OR trim(regexp_replace(h.signature, '\\s', ' ', 'g')) = '' THEN 'NO_SIGNATURE'
                    ELSE h.signature END AS label,
       coalesce(m.features, []) AS features
FROM hdr h LEFT JOIN m USING (uuid)
"""


def signature_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stored signatures would today's signature rules change, and for how many crashes?"""
    return regressions.signature_changes(_archive(spark, data_dir), scratch_path(spark, "new-signatures"))


def cluster_crashes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which archived crashes share modules and add-ons, across signatures?"""
    return clusters.cluster_crashes(_archive(spark, data_dir))
