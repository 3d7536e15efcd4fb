"""Reusable SQL text for the reference queries kept beside each job.

These fragments are written for DuckDB over the crash tables registered as
views under their table names.  They restate the report-to-version rules
independently of the Spark code.
"""

CHANNEL_SQL = """CASE WHEN lower(release_channel) = 'beta' THEN 'Beta'
     WHEN lower(release_channel) = 'aurora' THEN 'Aurora'
     WHEN lower(release_channel) LIKE 'nightly%' THEN 'Nightly'
     ELSE 'Release' END"""

OS_SHORT_SQL = """CASE WHEN os_name LIKE 'Windows%' THEN 'win'
     WHEN os_name LIKE 'Mac%' THEN 'mac'
     WHEN os_name LIKE 'Linux%' THEN 'lin' END"""

BUILD_NUMBER_SQL = "CASE WHEN regexp_full_match(build, '[0-9]{1,18}') THEN CAST(build AS BIGINT) END"

# Reports attached to catalogue versions by channel, product, version and (for betas) build id.
RESOLVED_REPORTS_SQL = f"""
resolved AS (
  SELECT r.*, pv.product_version_id, r.channel_ AS channel, r.os_short_ AS os_short
  FROM (SELECT *, {CHANNEL_SQL} AS channel_, {OS_SHORT_SQL} AS os_short_, {BUILD_NUMBER_SQL} AS build_num_
        FROM crash_reports) r
  JOIN product_versions pv ON lower(pv.product_name) = lower(r.product)
  WHERE (r.channel_ = 'Beta' AND pv.build_type = 'Beta'
         AND pv.release_version = regexp_replace(r.version, 'b[0-9]+$', '')
         AND EXISTS (SELECT 1 FROM release_builds rb
                     WHERE lower(rb.product_name) = lower(pv.product_name)
                       AND rb.version = pv.release_version
                       AND lower(rb.build_type) = 'beta'
                       AND rb.beta_number IS NOT DISTINCT FROM pv.beta_number
                       AND rb.build_id = r.build_num_))
     OR (r.channel_ <> 'Beta' AND pv.build_type <> 'Beta' AND pv.release_version = r.version)
)"""

# Reports inside their version's visibility interval.
VISIBLE_REPORTS_SQL = """
visible AS (
  SELECT r.*, pv.product_version_id
  FROM crash_reports r
  JOIN product_versions pv
    ON lower(pv.product_name) = lower(r.product) AND lower(pv.version_string) = lower(r.version)
  WHERE CAST(r.date_processed AS DATE) BETWEEN pv.build_date AND pv.sunset_date
    AND (pv.version_string NOT LIKE '%pre'
         OR CASE WHEN regexp_full_match(substr(r.build, 1, 8), '[0-9]{8}') THEN try_strptime(substr(r.build, 1, 8), '%Y%m%d')::DATE END
            IN (CAST(r.date_processed AS DATE), CAST(r.date_processed AS DATE) - 1))
)"""

# The daily signature fact.
DAILY_SIGNATURE_COUNTS_CTE = f"""
{RESOLVED_REPORTS_SQL.strip()},
tcbs AS (
  SELECT coalesce(signature, '') AS signature,
         CAST(date_processed AS DATE) AS report_date,
         product_version_id,
         CASE WHEN process_type IS NULL OR process_type = '' THEN 'Browser' ELSE process_type END AS process_type,
         channel AS release_channel,
         CAST(count(*) AS BIGINT) AS report_count,
         CAST(count(*) FILTER (WHERE os_short = 'win') AS BIGINT) AS win_count,
         CAST(count(*) FILTER (WHERE os_short = 'mac') AS BIGINT) AS mac_count,
         CAST(count(*) FILTER (WHERE os_short = 'lin') AS BIGINT) AS lin_count,
         CAST(count(*) FILTER (WHERE hangid IS NOT NULL) AS BIGINT) AS hang_count
  FROM resolved
  GROUP BY ALL
)"""


_PART = "^([0-9]*)([^0-9]*)([0-9]*)(.*)$"


def version_key_sql(version: str) -> str:
    """The dotted-version sort key as a DuckDB list of structs: four parts of (number, text, number, text),
    missing text sorting after any text."""
    parts = []
    for i in range(1, 5):
        p = f"coalesce(string_split(coalesce({version}, ''), '.')[{i}], '0')"
        fields = []
        for k, kind in ((1, "n"), (2, "t"), (3, "n"), (4, "t")):
            g = f"regexp_extract({p}, '{_PART}', {k})"
            if kind == "n":
                fields.append(f"coalesce(TRY_CAST(nullif({g}, '') AS DECIMAL(38,0)), 0)")
            else:
                fields.append(f"CASE WHEN {g} = '' THEN 1 ELSE 0 END")
                fields.append(g)
        parts.append("row(" + ", ".join(fields) + ")")
    return "[" + ", ".join(parts) + "]"
