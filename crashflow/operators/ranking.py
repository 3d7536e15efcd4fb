"""Top-k reports, rank trends, rankings, histories, duplicates and URL/site rankings.

Top-k is exact: either `orderBy().limit()` (a distributed take-ordered) or a
`row_number() <= n` filter that Spark turns into a per-partition group limit
before the shuffle.  Totals used for shares are computed before any limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashflow.functions.common import global_row_index, reuse
from crashflow.functions.urls import domain_suffixes, url_is_private

STATIC_THRESHOLD = 5


def top_crashers(tcbs: DataFrame, version_ids: DataFrame, crash_type: str, start: str, end: str, n: int = 100) -> DataFrame:
    """Top signatures of the versions in `version_ids` over `[start, end)`.

    Counts per signature with OS, hang and plugin splits; `share` is the
    signature's part of all matching crashes, taken before the limit.
    `crash_type` is `all` or a process type compared case-insensitively.
    """
    f = tcbs.join(version_ids.select("product_version_id"), "product_version_id", "left_semi").filter(
        (F.col("report_date") >= F.lit(start).cast("date")) & (F.col("report_date") < F.lit(end).cast("date"))
    )
    if crash_type.lower() != "all":
        f = f.filter(F.lower("process_type") == crash_type.lower())
    g = f.groupBy("signature").agg(
        F.sum("report_count").cast("bigint").alias("count"),
        F.sum("win_count").cast("bigint").alias("win_count"),
        F.sum("mac_count").cast("bigint").alias("mac_count"),
        F.sum("lin_count").cast("bigint").alias("lin_count"),
        F.sum("hang_count").cast("bigint").alias("hang_count"),
        F.sum(F.when(F.lower("process_type") == "plugin", F.col("report_count")).otherwise(0)).cast("bigint").alias("plugin_count"),
    )
    # The per-signature counts are written once; the total is a scalar over that copy and the
    # limit is a distributed take-ordered, so no task gathers every signature.
    g = reuse(g)
    total = g.agg(F.sum("count")).scalar()
    top = g.withColumn("_total", total).orderBy(F.col("count").desc(), "signature").limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("count").desc(), "signature")).cast("int").alias("rank"),
        "signature",
        "count",
        (F.col("count") / F.col("_total")).alias("share"),
        "win_count",
        "mac_count",
        "lin_count",
        "hang_count",
        "plugin_count",
    )


def trend_label(change) -> F.Column:
    c = F.col(change) if isinstance(change, str) else change
    return (
        F.when(c.isNull(), F.lit("new"))
        .when(F.abs(c) < STATIC_THRESHOLD, F.lit("static"))
        .when(c > 0, F.lit("up"))
        .otherwise(F.lit("down"))
    )


def top_crasher_trends(tcbs: DataFrame, end: str, duration_days: int = 7, n: int = 50,
                       extra_counts: tuple[str, ...] = ()) -> DataFrame:
    """Rank trends per version: the current top `n` against the previous, disjoint period.

    Per `product_version_id`, the current period is the `duration_days` days
    ending at the latest `report_date` on or before `end`; the previous one is
    the same length just before it.  Ranks are 0-based; `change` is previous
    minus current rank; `trend` is new, static (|change| < 5), up or down.
    `extra_counts` are further fact columns summed over the current period.

    The fact rows are materialised once and read by both the latest-day
    aggregate and the ranking; ranking uses a per-partition group limit.
    """
    # The fact rows are written once; the latest day per version is a grouped max over them
    # (combined map-side, so a busy version is not gathered into one task).
    f = reuse(tcbs.filter(F.col("report_date") <= F.lit(end).cast("date")))
    d = duration_days
    last = f.groupBy("product_version_id").agg(F.max("report_date").alias("_last"))
    dated = f.join(F.broadcast(last), "product_version_id").withColumn(
        "_period",
        F.when(F.col("report_date") > F.date_sub("_last", d), F.lit(0)).when(
            F.col("report_date") > F.date_sub("_last", 2 * d), F.lit(1)
        ),
    ).filter(F.col("_period").isNotNull())
    g = dated.groupBy("product_version_id", "_period", "signature").agg(
        F.sum("report_count").cast("bigint").alias("count"),
        *[F.sum(c).cast("bigint").alias(c) for c in extra_counts],
    )
    w = Window.partitionBy("product_version_id", "_period").orderBy(F.col("count").desc(), "signature")
    totals = g.groupBy("product_version_id", "_period").agg(F.sum("count").alias("_total"))
    ranked = g.withColumn("rank", (F.row_number().over(w) - 1).cast("int")).filter(F.col("rank") < n)
    ranked = ranked.join(F.broadcast(totals), ["product_version_id", "_period"])
    cur = ranked.filter(F.col("_period") == 0)
    prev = ranked.filter(F.col("_period") == 1).select(
        "product_version_id", "signature", F.col("rank").alias("previous_rank")
    )
    out = cur.join(prev, ["product_version_id", "signature"], "left")
    return out.select(
        "product_version_id",
        "rank",
        "signature",
        "count",
        (F.col("count") / F.col("_total")).alias("share"),
        "previous_rank",
        (F.col("previous_rank") - F.col("rank")).cast("int").alias("change"),
        trend_label(F.col("previous_rank") - F.col("rank")).alias("trend"),
        *extra_counts,
    )


def triage_report(trends: DataFrame, bugs: DataFrame, rollups: DataFrame) -> DataFrame:
    """Rank trends of several versions beside each signature's bugs, affected versions and first report.

    `trends` also carries `product_name` and `version_string`; `bugs` is
    `bugs_for_signatures`, `rollups` is `signature_rollups`.
    """

    def ids(wanted: F.Column) -> F.Column:
        return F.array_sort(F.collect_set(F.when(wanted, F.col("bug_id"))))

    is_open = F.coalesce("is_open", F.lit(False))
    per_signature = bugs.groupBy("signature").agg(ids(is_open).alias("open_bugs"), ids(~is_open).alias("other_bugs"))
    known = rollups.select("signature", F.col("product").alias("product_name"), "versions", "first_report")
    none = F.array().cast("array<bigint>")
    return trends.join(per_signature, "signature", "left").join(known, ["signature", "product_name"], "left").select(
        "product_name", "version_string", "rank", "signature", "count", "share", "previous_rank", "change", "trend",
        F.coalesce("open_bugs", none).alias("open_bugs"), F.coalesce("other_bugs", none).alias("other_bugs"),
        F.coalesce("versions", F.array().cast("array<string>")).alias("versions"), "first_report",
    )


def top_changers(trends: DataFrame, n: int = 15) -> DataFrame:
    """Largest rank rises and falls, summed per signature over the given versions' trends."""
    moved = trends.filter(F.col("trend").isin("up", "down"))
    summed = moved.groupBy("signature").agg(F.sum("change").cast("int").alias("change")).filter(F.col("change") != 0)
    d = summed.withColumn("direction", F.when(F.col("change") > 0, F.lit("up")).otherwise(F.lit("down")))
    w = Window.partitionBy("direction").orderBy(F.abs("change").desc(), "signature")
    return d.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).select("direction", "signature", "change")


RANKING_LEVELS = {
    "all": [],
    "process": ["process_type"],
    "channel": ["release_channel"],
    "process_channel": ["process_type", "release_channel"],
}


def signature_rankings(tcbs: DataFrame, day: str) -> DataFrame:
    """Dense rank and total of each signature per version at four levels, in one grouping-sets pass."""
    f = tcbs.filter(F.col("report_date") == F.lit(day).cast("date"))
    cols = ["product_version_id", "signature", "process_type", "release_channel"]
    sets = [[F.col("product_version_id"), F.col("signature")] + [F.col(c) for c in extra] for extra in RANKING_LEVELS.values()]
    g = f.groupingSets(sets, *[F.col(c) for c in cols]).agg(
        F.grouping_id().alias("_gid"),
        F.sum("report_count").cast("bigint").alias("total"),
    )
    gid = {"all": 3, "process": 1, "channel": 2, "process_channel": 0}
    level = F.create_map(*[x for name, g_ in gid.items() for x in (F.lit(g_), F.lit(name))])
    g = reuse(g.withColumn("level", level[F.col("_gid")]).drop("_gid"))
    # Dense rank depends only on the distinct totals of a group, which are few; they are ranked
    # and joined back, so a group with very many signatures is not sorted in one task.
    keys = ["product_version_id", "level", "process_type", "release_channel"]
    totals = g.select(*keys, "total").distinct()
    w = Window.partitionBy(*keys).orderBy(F.col("total").desc())
    ranks = totals.withColumn("rank", F.dense_rank().over(w).cast("int"))
    r = ranks.select(*[F.col(c).alias(f"_r_{c}") for c in keys + ["total"]], "rank")
    cond = None
    for c in keys + ["total"]:
        e = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = e if cond is None else cond & e
    return g.join(r, cond).select(
        "product_version_id", "level", "process_type", "release_channel", "signature", "total", "rank"
    )


def signature_history(tcbs: DataFrame, version_ids: DataFrame, signature: str, start: str, end: str) -> DataFrame:
    """Daily counts of one signature and each day's share of that signature's period total."""
    f = tcbs.join(version_ids.select("product_version_id"), "product_version_id", "left_semi").filter(
        (F.col("signature") == signature)
        & (F.col("report_date") >= F.lit(start).cast("date"))
        & (F.col("report_date") < F.lit(end).cast("date"))
    )
    daily = f.groupBy("report_date").agg(F.sum("report_count").cast("bigint").alias("count"))
    # One row per day: the period total is a window over those few rows.
    return daily.select("report_date", "count", (F.col("count") / F.sum("count").over(Window.partitionBy())).alias("share"))


def signature_share_history(windowed: DataFrame, signature: str, end: str, duration_days: int = 14, step_days: int = 1) -> DataFrame:
    """A signature's count and share of all crashes per time bucket; every bucket appears, 0 when empty.

    A window counts when `start < window_end <= end`, `start = end - duration`;
    its bucket is `ceil((window_end - start) / step)`.
    """
    end_ts = F.lit(end).cast("timestamp_ntz")
    start_ts = end_ts - F.make_dt_interval(F.lit(duration_days))
    step = step_days * 86400
    secs = F.unix_seconds(F.col("window_end").cast("timestamp")) - F.unix_seconds(start_ts.cast("timestamp"))
    w = windowed.filter((F.col("window_end") > start_ts) & (F.col("window_end") <= end_ts)).select(
        F.ceil(secs / F.lit(step)).cast("int").alias("bucket"), "signature", "count"
    )
    agg = w.groupBy("bucket").agg(
        F.sum(F.when(F.col("signature") == signature, F.col("count")).otherwise(0)).cast("bigint").alias("count"),
        F.sum("count").cast("bigint").alias("total"),
    )
    n_buckets = -(-duration_days // step_days)
    spine = windowed.sparkSession.range(1, n_buckets + 1).select(F.col("id").cast("int").alias("bucket"))
    return spine.join(agg, "bucket", "left").select(
        "bucket",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        F.when(F.coalesce("total", F.lit(0)) == 0, F.lit(0.0)).otherwise(F.col("count") / F.col("total")).alias("share"),
    )


# Columns that must agree for two reports to be the same crash sent twice.
DUPLICATE_KEY = [
    "product", "version", "build", "signature", "cpu_name", "cpu_info", "os_name", "os_version",
    "address", "topmost_filenames", "reason", "app_notes", "url",
]
FUZZ_SECONDS = 60


def _epoch(c) -> F.Column:
    return F.unix_micros(F.col(c).cast("timestamp")) / 1_000_000


def duplicate_key() -> F.Column:
    """The duplicate-key columns folded into one SHA-256 of their JSON form (NULL and '' stay different).

    Groups and joins then hash and compare one short value instead of
    thirteen columns, long URLs and notes among them.
    """
    return F.sha2(F.to_json(F.struct(*DUPLICATE_KEY)), 256)


def keyed_reports(reports: DataFrame) -> DataFrame:
    """What the search for duplicates reads of each report: its `_key` instead of the key columns, ids and times.

    Already keyed input is returned as it is, so callers can narrow the
    reports down by key without carrying whole reports along.
    """
    if "_key" in reports.columns:
        return reports
    return reports.select(duplicate_key().alias("_key"), "uuid", "client_crash_date", "uptime", "install_age", "date_processed")


def duplicate_links(reports: DataFrame, size: str = "1 hour", slide: str = "30 minutes") -> DataFrame:
    """Per sliding window: (uuid, duplicate_of, window_start) for every duplicate found inside it.

    The leader of a key group is first by (client_crash_date, uuid), missing
    crash times last; a follower is a duplicate when its uptime and install
    age moved with the crash time to within 60 s (or are unknown), or its
    uptime is under 60 s.  A leader with followers is recorded as its own
    duplicate.

    Leaders come from a grouped `min` (combined map-side), joined back to the
    rows on the window and the null-safe key, so a very large key group is
    never sorted in one task; adaptive execution splits a skewed join side.
    """
    r = keyed_reports(reports).select(
        "_key", "uuid", "client_crash_date", "uptime", "install_age",
        F.window("date_processed", size, slide).start.alias("window_start"),
    )
    order = F.struct(F.col("client_crash_date").isNull().alias("n"), F.col("client_crash_date").alias("t"), F.col("uuid").alias("u"))
    leaders = r.groupBy("window_start", "_key").agg(
        F.min_by(F.struct("uuid", "client_crash_date", "uptime", "install_age"), order).alias("_lead")
    )
    r = r.join(leaders, ["window_start", "_key"])
    crash_gap = _epoch("client_crash_date") - F.unix_micros(F.col("_lead.client_crash_date").cast("timestamp")) / 1_000_000

    def fuzzy(x: str) -> F.Column:
        lx = F.col(f"_lead.{x}")
        return F.col(x).isNull() | lx.isNull() | F.coalesce(
            F.abs(crash_gap - (F.col(x) - lx)) <= FUZZ_SECONDS, F.lit(False)
        )

    dup = (F.col("uuid") != F.col("_lead.uuid")) & (fuzzy("uptime") | F.coalesce(F.col("uptime") < 60, F.lit(False))) & fuzzy("install_age")
    followers = r.filter(dup).select("uuid", F.col("_lead.uuid").alias("duplicate_of"), "window_start")
    leaders_out = followers.select(F.col("duplicate_of").alias("uuid"), "duplicate_of", "window_start").distinct()
    return followers.unionByName(leaders_out)


def find_duplicates(reports: DataFrame, size: str = "1 hour", slide: str = "30 minutes") -> DataFrame:
    """One row per uuid found to be a repeat submission: the earliest window that records it wins."""
    links = duplicate_links(reports, size, slide)
    first = links.groupBy("uuid").agg(F.min(F.struct("window_start", "duplicate_of")).alias("_m"))
    return first.select("uuid", F.col("_m.duplicate_of").alias("duplicate_of"))


def _site_of_domain(domains: DataFrame, sites: DataFrame) -> DataFrame:
    """Map each `domain` to the top site equal to it or its longest whole-label suffix."""
    ex = domains.select("domain", F.posexplode(domain_suffixes("domain")).alias("_pos", "_suffix"))
    s = sites.select(F.col("domain").alias("_suffix"), "site_rank")
    m = ex.join(s, "_suffix")
    return m.groupBy("domain").agg(F.min_by(F.struct(F.col("_suffix").alias("site"), "site_rank"), F.col("_pos")).alias("_m")).select(
        "domain", F.col("_m.site").alias("site"), F.col("_m.site_rank").alias("site_rank")
    )


def top_urls(url_facts: DataFrame, sites: DataFrame, n: int = 100) -> DataFrame:
    """Top `n` cleaned URLs by crashes with the rank of their popular site; private URLs are masked."""
    per = url_facts.groupBy("url").agg(F.sum("count").cast("bigint").alias("count"), F.first("domain").alias("domain"))
    # The top rows feed both the site lookup and the output; they are written once (n rows).
    top = reuse(per.orderBy(F.col("count").desc(), "url").limit(n))
    site = _site_of_domain(top.select("domain").distinct().filter(F.col("domain").isNotNull()), sites)
    out = top.join(site, "domain", "left")
    return out.select(
        "url",
        F.when(url_is_private("url", "domain"), F.lit("(masked)")).otherwise(F.col("url")).alias("display"),
        "count",
        "site_rank",
    )


def top_domains(url_facts: DataFrame, sites: DataFrame, page_size: int = 100) -> DataFrame:
    """All domains by crashes, in pages, with the rank of their popular site; hosts without a dot are masked."""
    per = reuse(url_facts.groupBy("domain").agg(F.sum("count").cast("bigint").alias("count")))
    placed = global_row_index(per, [], [F.col("count").desc(), F.col("domain")])
    site = _site_of_domain(per.select("domain"), sites).select("domain", "site_rank")
    return placed.join(site, "domain", "left").select(
        (F.col("_rn") + 1).cast("int").alias("position"),
        (F.floor(F.col("_rn") / page_size) + 1).cast("int").alias("page"),
        "domain",
        F.when(F.col("domain").contains("."), F.col("domain")).otherwise("(masked)").alias("display"),
        "count",
        "site_rank",
    )


def site_crash_totals(url_facts: DataFrame, sites: DataFrame) -> DataFrame:
    """Crashes summed per popular site, subdomains included (longest whole-label suffix wins)."""
    per_domain = reuse(url_facts.filter(F.col("domain").isNotNull()).groupBy("domain").agg(F.sum("count").alias("_n")))
    site = _site_of_domain(per_domain.select("domain"), sites)
    return (
        per_domain.join(site, "domain")
        .groupBy(F.col("site").alias("domain"), "site_rank")
        .agg(F.sum("_n").cast("bigint").alias("crashes"))
        .filter(F.col("crashes") > 0)
    )


def url_drilldown(url_facts: DataFrame, n: int = 50) -> DataFrame:
    """Top `n` URLs of the busiest domain, and top `n` signatures of the busiest URL.

    The URL facts feed four branches, so they are written once first.
    """
    url_facts = reuse(url_facts)
    by_domain = url_facts.groupBy("domain").agg(F.sum("count").alias("_n"))
    top_domain = by_domain.orderBy(F.col("_n").desc(), "domain").limit(1).select("domain")
    urls = (
        url_facts.join(top_domain, "domain", "left_semi")
        .groupBy("url").agg(F.sum("count").cast("bigint").alias("count"))
        .orderBy(F.col("count").desc(), "url").limit(n)
        .select(F.lit("url").alias("part"), F.col("url").alias("item"), "count")
    )
    by_url = url_facts.groupBy("url").agg(F.sum("count").alias("_n"))
    top_url = by_url.orderBy(F.col("_n").desc(), "url").limit(1).select("url")
    sigs = (
        url_facts.join(top_url, "url", "left_semi")
        .groupBy("signature").agg(F.sum("count").cast("bigint").alias("count"))
        .orderBy(F.col("count").desc(), "signature").limit(n)
        .select(F.lit("signature").alias("part"), F.col("signature").alias("item"), "count")
    )
    return urls.unionByName(sigs)


def busiest_versions(reports: DataFrame, as_of: str, n: int = 3, hours: int = 24) -> DataFrame:
    """Each product's `n` versions with most crashes in the `hours` before `as_of`."""
    t = F.lit(as_of).cast("timestamp_ntz")
    f = reports.filter((F.col("date_processed") >= t - F.make_dt_interval(F.lit(0), F.lit(hours))) & (F.col("date_processed") < t))
    g = f.groupBy("product", "version").agg(F.count(F.lit(1)).alias("reports"))
    w = Window.partitionBy("product").orderBy(F.col("reports").desc(), "version")
    return g.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
