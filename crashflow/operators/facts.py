"""Daily and windowed fact tables: signature counts, crash counts, users, rates.

Every fact is one aggregation over the crash table after a broadcast join to
the (small, fixed-size) version catalogue.  Partial aggregation runs before
the shuffle, so a hot signature or version only adds rows to one reducer's
input after they were combined on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashflow.functions.common import (
    build_number,
    day_of,
    in_range,
    is_browser,
    os_short,
    reuse,
)
from crashflow.functions.urls import clean_url, url_domain
from crashflow.functions.versions import version_sort_key
from crashflow.operators.dimensions import resolve_versions, visible_reports

# Report-type codes of the daily crash fact.
CRASH_BROWSER, CRASH_PLUGIN, HANG_BROWSER, HANG_PLUGIN, CONTENT, HANG_UNIQUE = "C", "P", "c", "p", "T", "H"


def count_if(cond) -> F.Column:
    return F.count_if(cond).cast("bigint")


def daily_signature_counts(reports: DataFrame, versions: DataFrame, builds: DataFrame) -> DataFrame:
    """Per signature, day, version, process type and channel: total, per-OS and hang counts.

    NULL and empty signatures merge into ''; a NULL or empty process type is
    `Browser`.  Nightly and aurora reports are kept under their channel.
    """
    r = resolve_versions(
        reports.select("id", "product", "version", "build", "release_channel", "os_name",
                       "signature", "date_processed", "process_type", "hangid"),
        versions,
        builds,
    )
    return (
        r.select(
            F.coalesce("signature", F.lit("")).alias("signature"),
            day_of("date_processed").alias("report_date"),
            "product_version_id",
            F.when(is_browser("process_type"), F.lit("Browser")).otherwise(F.col("process_type")).alias("process_type"),
            F.col("channel").alias("release_channel"),
            "os_short",
            "hangid",
        )
        .groupBy("signature", "report_date", "product_version_id", "process_type", "release_channel")
        .agg(
            F.count(F.lit(1)).alias("report_count"),
            count_if(F.col("os_short") == "win").alias("win_count"),
            count_if(F.col("os_short") == "mac").alias("mac_count"),
            count_if(F.col("os_short") == "lin").alias("lin_count"),
            count_if(F.col("hangid").isNotNull()).alias("hang_count"),
        )
    )


def windowed_signature_counts(reports: DataFrame, versions: DataFrame, size: str = "12 minutes",
                              time_col: str = "date_processed") -> DataFrame:
    """Per tumbling window, signature, version and OS: count, summed uptime, hangs and plugin crashes."""
    r = visible_reports(
        reports.select("id", "product", "version", "build", "signature", "os_name", "os_version",
                       "uptime", "hangid", "process_type", time_col),
        versions,
    )
    return windowed_counts(r, size, time_col)


def windowed_counts(visible: DataFrame, size: str = "12 minutes", time_col: str = "date_processed") -> DataFrame:
    """The aggregation of `windowed_signature_counts` over reports that already carry a version id."""
    keys = ["signature", "product_version_id", "os_name", "os_version"]
    g = visible.groupBy(F.window(time_col, size).alias("_w"), *keys).agg(
        F.count(F.lit(1)).alias("count"),
        F.coalesce(F.sum("uptime"), F.lit(0)).cast("bigint").alias("uptime_sum"),
        count_if(F.col("hangid").isNotNull()).alias("hang_count"),
        count_if(F.col("process_type") == "plugin").alias("plugin_count"),
    )
    return g.select(F.col("_w.end").alias("window_end"), *keys, "count", "uptime_sum", "hang_count", "plugin_count")


def daily_url_counts(reports: DataFrame, versions: DataFrame, max_urls: int = 500, min_hits: int = 1) -> DataFrame:
    """Each day's busiest cleaned URLs, counted per version, OS and non-empty signature.

    URLs are ranked per day by crash count (URL ascending on ties) with an
    exact per-day top-k: the day-level counts are aggregated first, so the
    window only sees one row per (day, url).
    """
    r = visible_reports(
        reports.select("id", "product", "version", "build", "date_processed", "url", "os_name", "signature"),
        versions,
    ).select(
        day_of("date_processed").alias("day"),
        clean_url("url").alias("url"),
        url_domain("url").alias("domain"),
        "product_version_id",
        "os_name",
        "signature",
    ).filter(F.col("url").isNotNull())
    # One aggregate at the output grain (all signatures kept) is written once; the per-day URL
    # ranking and the output both read it, so the reports are scanned once.
    fine = reuse(
        r.groupBy("day", "url", "domain", "product_version_id", "os_name", "signature").agg(F.count(F.lit(1)).alias("count"))
    )
    per_url = fine.groupBy("day", "url").agg(F.sum("count").alias("_n")).filter(F.col("_n") >= min_hits)
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("_n").desc(), "url"))
    top = per_url.withColumn("_rank", rank).filter(F.col("_rank") <= max_urls).select("day", "url")
    return (
        fine.filter(F.col("signature").isNotNull() & (F.col("signature") != ""))
        .join(top, ["day", "url"], "left_semi")
        .select("day", "url", "domain", "product_version_id", "os_name", "signature", "count")
    )


def crash_code(process_type="process_type", hangid="hangid") -> F.Column:
    """Report-type code: C browser crash, P plugin crash, c browser hang, p plugin hang, T content."""
    pt = F.lower(F.col(process_type))
    hang = F.col(hangid).isNotNull()
    browser = is_browser(process_type)
    return (
        F.when(pt == "content", F.lit(CONTENT))
        .when(browser & ~hang, F.lit(CRASH_BROWSER))
        .when(browser & hang, F.lit(HANG_BROWSER))
        .when((pt == "plugin") & ~hang, F.lit(CRASH_PLUGIN))
        .when((pt == "plugin") & hang, F.lit(HANG_PLUGIN))
        .otherwise(F.lit(CRASH_BROWSER))
    )


def excluded_channel(release_channel="release_channel") -> F.Column:
    return F.lower(F.col(release_channel)).isin("nightly", "aurora")


def daily_crash_counts(reports: DataFrame, versions: DataFrame) -> DataFrame:
    """Per day, visible version and OS (win, mac, lin): counts per report-type code plus distinct hang ids (H)."""
    r = visible_reports(
        reports.select("id", "product", "version", "build", "date_processed", "release_channel",
                       "os_name", "process_type", "hangid"),
        versions,
    ).filter(~excluded_channel() | F.col("release_channel").isNull())
    r = r.select(
        day_of("date_processed").alias("adu_day"),
        "product_version_id",
        os_short("os_name").alias("os_short"),
        crash_code().alias("code"),
        "hangid",
    ).filter(F.col("os_short").isNotNull())
    keys = ["adu_day", "product_version_id", "os_short"]
    codes = [CRASH_BROWSER, CRASH_PLUGIN, HANG_BROWSER, HANG_PLUGIN, CONTENT]
    wide = r.groupBy(*keys).agg(
        *[count_if(F.col("code") == c).alias(f"n_{i}") for i, c in enumerate(codes)],
        F.count_distinct("hangid").cast("bigint").alias("n_h"),
    )
    stacked = wide.select(
        *keys,
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("report_type"), F.col(f"n_{i}").alias("count")) for i, c in enumerate(codes)],
                F.struct(F.lit(HANG_UNIQUE).alias("report_type"), F.col("n_h").alias("count")),
            )
        ).alias("x"),
    ).select(*keys, "x.report_type", "x.count")
    return stacked.filter(F.col("count") > 0)


OS_PLATFORMS = [("win", "Windows"), ("mac", "Darwin"), ("lin", "Linux")]


def daily_active_users(adu: DataFrame, versions: DataFrame, builds: DataFrame, start: str, end: str) -> DataFrame:
    """Active users per catalogue version, OS and day, from build date through sunset + 1 day.

    Rows of the user feed match a version on product, channel (its build
    type) and version: releases by release version, betas by version string
    or by one of their beta build ids.  Every (version, day, OS) in range gets
    a row; days without data have 0 users.
    """
    beta_builds = (
        builds.filter(F.lower("build_type") == "beta")
        .groupBy(F.lower("product_name").alias("b_product"), F.col("version").alias("b_version"), "beta_number")
        .agg(F.collect_set("build_id").alias("beta_build_ids"))
    )
    pv = versions.select(
        "product_version_id", "product_name", "release_version", "version_string", "beta_number",
        "build_type", "build_date", "sunset_date",
    )
    pv_b = pv.join(
        F.broadcast(beta_builds),
        (F.lower(pv.product_name) == beta_builds.b_product)
        & (pv.release_version == beta_builds.b_version)
        & pv.beta_number.eqNullSafe(beta_builds.beta_number),
        "left",
    ).select(pv["*"], F.coalesce("beta_build_ids", F.array().cast("array<bigint>")).alias("beta_build_ids"))
    targets = (
        pv_b.select(
            "product_version_id",
            F.lower("product_name").alias("t_product"),
            F.lower("build_type").alias("t_channel"),
            (F.col("build_type") == "Beta").alias("t_beta"),
            "release_version",
            "version_string",
            "beta_build_ids",
        )
    )
    platform = F.create_map(*[x for short, name in OS_PLATFORMS for x in (F.lit(name), F.lit(short))])
    a = adu.filter((F.col("adu_date") >= F.lit(start).cast("date")) & (F.col("adu_date") < F.lit(end).cast("date"))).select(
        "adu_date",
        F.lower("product_name").alias("a_product"),
        F.lower("build_channel").alias("a_channel"),
        platform[F.col("product_os_platform")].alias("os_short"),
        "product_version",
        build_number("build").alias("a_build"),
        "adu_count",
    ).filter(F.col("os_short").isNotNull())
    matched = a.join(
        targets,
        (a.a_product == targets.t_product)
        & (a.a_channel == targets.t_channel)
        & F.when(
            targets.t_beta,
            (a.product_version == targets.version_string) | F.array_contains(targets.beta_build_ids, a.a_build),
        ).otherwise(a.product_version == targets.release_version),
    )
    summed = matched.groupBy("product_version_id", "adu_date", "os_short").agg(
        F.sum("adu_count").cast("bigint").alias("adu")
    )
    first = F.greatest("build_date", F.lit(start).cast("date"))
    last = F.least(F.date_add("sunset_date", 1), F.date_sub(F.lit(end).cast("date"), 1))
    spine = (
        pv.filter(first <= last)  # a sequence with its ends swapped would run backwards
        .select("product_version_id", F.explode(F.sequence(first, last)).alias("adu_date"))
        .withColumn("os_short", F.explode(F.array(*[F.lit(s) for s, _ in OS_PLATFORMS])))
    )
    return spine.join(summed, ["product_version_id", "adu_date", "os_short"], "left").select(
        "product_version_id", "adu_date", "os_short", F.coalesce("adu", F.lit(0)).cast("bigint").alias("adu")
    )


REPORT_TYPE_CODES = {
    "crash": [CRASH_BROWSER],
    "hang": [HANG_BROWSER, HANG_PLUGIN],
    "any": [CRASH_BROWSER, HANG_PLUGIN, CONTENT, CRASH_PLUGIN],
}


def crashes_and_users(daily: DataFrame, adu: DataFrame, report_type: str, start: str, end: str) -> DataFrame:
    """Crashes of a report type beside active users per version, day and OS; missing users are 0.

    A version, day and OS with reports of other types only has 0 crashes.
    """
    codes = REPORT_TYPE_CODES.get(report_type, REPORT_TYPE_CODES["any"])
    d0, d1 = F.lit(start).cast("date"), F.lit(end).cast("date")
    crashes = (
        daily.filter((F.col("adu_day") >= d0) & (F.col("adu_day") < d1))
        .groupBy("product_version_id", "adu_day", "os_short")
        .agg(F.sum(F.when(F.col("report_type").isin(*codes), F.col("count")).otherwise(0)).cast("bigint").alias("crashes"))
    )
    users = adu.select("product_version_id", F.col("adu_date").alias("adu_day"), "os_short", F.col("adu").alias("users"))
    return crashes.join(users, ["product_version_id", "adu_day", "os_short"], "left").select(
        "product_version_id", "adu_day", "os_short", "crashes", F.coalesce("users", F.lit(0)).cast("bigint").alias("users")
    )


CRASH_TYPE_COLUMNS = [
    ("crash", CRASH_BROWSER),
    ("oopp", CRASH_PLUGIN),
    ("hang_unique", HANG_UNIQUE),
    ("hang_browser", HANG_BROWSER),
    ("hang_plugin", HANG_PLUGIN),
]


def crashes_by_type(daily: DataFrame, adu: DataFrame, start: str, end: str) -> DataFrame:
    """One column per report type per version and day, beside users summed over OS."""
    d0, d1 = F.lit(start).cast("date"), F.lit(end).cast("date")
    # Report-type codes differ only in case, so the pivot is written as conditional sums.
    wide = (
        daily.filter((F.col("adu_day") >= d0) & (F.col("adu_day") < d1))
        .groupBy("product_version_id", "adu_day")
        .agg(*[
            F.coalesce(F.sum(F.when(F.col("report_type") == code, F.col("count"))), F.lit(0)).cast("bigint").alias(name)
            for name, code in CRASH_TYPE_COLUMNS
        ])
    )
    users = adu.groupBy("product_version_id", F.col("adu_date").alias("adu_day")).agg(
        F.sum("adu").cast("bigint").alias("users")
    )
    return wide.join(users, ["product_version_id", "adu_day"], "left").select(
        "product_version_id",
        "adu_day",
        *[name for name, _ in CRASH_TYPE_COLUMNS],
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
    )


def crash_rates(counts: DataFrame, versions: DataFrame, start: str, end: str) -> DataFrame:
    """Crashes per 100 users, scaled up by the throttle share, per version and day plus a total per version.

    `counts` is `crashes_and_users`.  Each version gets every day of the
    range; days without crash rows have NULL crashes and rate.  The total
    row (day NULL) is the ratio of sums.
    """
    share = F.when(F.col("throttle") == 0, F.lit(1.0)).otherwise(F.col("throttle").cast("double") / 100.0)
    pv = versions.select("product_version_id", share.alias("share"))
    per_day = counts.groupBy("product_version_id", F.col("adu_day").alias("day")).agg(
        F.sum("crashes").cast("bigint").alias("crashes"), F.sum("users").cast("bigint").alias("users")
    )
    days = F.sequence(F.lit(start).cast("date"), F.date_sub(F.lit(end).cast("date"), 1))
    spine = pv.select("product_version_id", "share", F.explode(days).alias("day"))
    full = spine.join(per_day, ["product_version_id", "day"], "left").select(
        "product_version_id",
        "day",
        "crashes",
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
        (F.col("crashes") / F.col("share")).alias("adjusted"),
    )
    # Day rows and the per-version total come from one rollup pass: a day group holds one row,
    # so its sums are the row's own values, and the version group is the ratio of sums.
    rolled = full.rollup("product_version_id", "day").agg(
        F.grouping_id().alias("_gid"),
        F.sum("crashes").cast("bigint").alias("crashes"),
        F.sum("users").cast("bigint").alias("users"),
        F.sum("adjusted").alias("adjusted"),
    ).filter(F.col("_gid") < 3)
    total = F.col("_gid") == 1  # a version without any crash row has the sum 0, a day without one has no count
    filled = [F.when(total, F.coalesce(c, F.lit(0))).otherwise(F.col(c)).alias(c) for c in ("crashes", "adjusted")]
    return rolled.select("product_version_id", "day", "users", *filled).select(
        "product_version_id", "day", "crashes", "users", _rate(F.col("adjusted"), F.col("users")).alias("rate")
    )


RATED_TYPES = ("crash", "oopp", "hang_browser", "hang_plugin")


def crash_rates_by_type(by_type: DataFrame, versions: DataFrame) -> DataFrame:
    """Crashes per 100 users of each report type, per version and day plus a total (day NULL) of those days.

    `by_type` is `crashes_by_type`.  Every type is scaled up by the version's
    throttle share and set against all users of the day; totals are ratios of sums.
    """
    share = F.when(F.col("throttle") == 0, F.lit(1.0)).otherwise(F.col("throttle").cast("double") / 100.0)
    pv = versions.select("product_version_id", share.alias("_share"))
    types = F.array(*[F.struct(F.lit(t).alias("report_type"), F.col(t).alias("crashes")) for t in RATED_TYPES])
    rows = by_type.join(pv, "product_version_id").select(
        "product_version_id", F.col("adu_day").alias("day"), "users", "_share", F.explode(types).alias("t"))
    rolled = rows.select("*", "t.*").rollup("product_version_id", "report_type", "day").agg(
        F.grouping_id().alias("_gid"),
        F.sum("crashes").cast("bigint").alias("crashes"),
        F.sum(F.col("crashes") / F.col("_share")).alias("adjusted"),
        F.sum("users").cast("bigint").alias("users"),
    ).filter(F.col("_gid") < 2)
    return rolled.select(
        "product_version_id", "report_type", "day", "crashes", "adjusted", "users", _rate(F.col("adjusted"), F.col("users")).alias("rate"))


def _rate(adjusted, users) -> F.Column:
    """100 * adjusted / users; 0 when there are no users, NULL when there are no crashes."""
    return F.when(users == 0, F.when(adjusted.isNotNull(), F.lit(0.0))).otherwise(100.0 * adjusted / users)


def time_before_failure(reports: DataFrame, versions: DataFrame, days: int = 60) -> DataFrame:
    """Uptime sum, count and mean per day, version and OS during each version's first `days` days."""
    r = visible_reports(
        reports.select("id", "product", "version", "build", "date_processed", "os_name", "uptime"), versions
    )
    bd = versions.select("product_version_id", F.col("build_date").alias("_bd"))
    r = r.join(F.broadcast(bd), "product_version_id").withColumn("day", day_of("date_processed"))
    r = r.filter((F.col("day") >= F.col("_bd")) & (F.col("day") < F.date_add("_bd", days)) & F.col("uptime").isNotNull())
    return r.groupBy("day", "product_version_id", "os_name").agg(
        F.sum("uptime").cast("bigint").alias("uptime_sum"),
        F.count(F.lit(1)).alias("report_count"),
    ).withColumn("mean_uptime", F.col("uptime_sum") / F.col("report_count"))


FIRST_SEEN_LEVELS = {
    "signature": ["signature"],
    "version": ["signature", "product", "version"],
    "version_os": ["signature", "product", "version", "os_name"],
    "build": ["signature", "product", "version", "build"],
}


def signature_first_seen(reports: DataFrame) -> DataFrame:
    """Earliest report time, lowest numeric build and count per signature at four levels.

    Reports are first reduced to one row per (signature, product, version,
    OS, build); the four levels are then one grouping-sets pass over that
    much smaller table, so the report rows are shuffled once, not four times.
    """
    cols = ["signature", "product", "version", "os_name", "build"]
    finest = (
        reports.filter(F.col("signature").isNotNull() & (F.col("signature") != ""))
        .groupBy(*cols)
        .agg(
            F.min("date_processed").alias("_first"),
            F.min(build_number("build")).alias("_build"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    sets = [[F.col(c) for c in v] for v in FIRST_SEEN_LEVELS.values()]
    g = finest.groupingSets(sets, *[F.col(c) for c in cols]).agg(
        F.grouping_id().alias("_gid"),
        F.min("_first").alias("first_report"),
        F.min("_build").alias("first_build"),
        F.sum("_n").cast("bigint").alias("reports"),
    )
    gid_to_level = {}
    for name, level_cols in FIRST_SEEN_LEVELS.items():
        gid = sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in level_cols)
        gid_to_level[gid] = name
    level = F.create_map(*[x for gid, name in gid_to_level.items() for x in (F.lit(gid), F.lit(name))])
    return g.select(level[F.col("_gid")].alias("level"), *cols, "first_report", "first_build", "reports")


def merge_first_seen(stored: DataFrame, incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merges the `version` level of new reports into stored rows; returns (merged rows, changes).

    Both tables hold `signature, product, version, first_report, first_build`.
    A change is a key that was `added`, or one whose first report or first
    build moved (`changed`); `new_signature` tells signatures that no stored
    row has.  Merging the same rows again changes nothing.
    """
    key, values = ["signature", "product", "version"], ["first_report", "first_build"]
    tagged = stored.select(*key, *values, F.lit(True).alias("_old")).unionByName(incoming.select(*key, *values, F.lit(False).alias("_old")))
    both = tagged.groupBy(*key).agg(
        F.max("_old").alias("_stored"),
        *[F.min(v).alias(v) for v in values],
        *[F.min(F.when(F.col("_old"), F.col(v))).alias(f"_{v}") for v in values],
    )
    same = F.col("first_report").eqNullSafe(F.col("_first_report")) & F.col("first_build").eqNullSafe(F.col("_first_build"))
    known = stored.select("signature", F.lit(True).alias("_known")).distinct()
    changes = both.filter(~F.col("_stored") | ~same).join(known, "signature", "left").select(
        *key, F.when(F.col("_stored"), "changed").otherwise("added").alias("action"),
        F.col("_known").isNull().alias("new_signature"), *values)
    return both.select(*key, *values), changes


def signature_rollups(reports: DataFrame, links: DataFrame) -> DataFrame:
    """Per signature and product: ordered version list, its size and first report; bugs per signature."""
    r = reports.filter(F.col("signature").isNotNull() & (F.col("signature") != ""))
    per = r.groupBy("signature", "product").agg(
        F.array_sort(F.collect_set(F.struct(version_sort_key("version").alias("k"), F.col("version").alias("v")))).alias("_vs"),
        F.min("date_processed").alias("first_report"),
    )
    bugs = links.groupBy("signature").agg(F.array_sort(F.collect_set("bug_id")).alias("bug_ids"))
    return per.join(bugs, "signature", "left").select(
        "signature",
        "product",
        F.size("_vs").alias("version_count"),
        F.transform("_vs", lambda x: x["v"]).alias("versions"),
        "first_report",
        F.coalesce(F.size("bug_ids"), F.lit(0)).alias("bug_count"),
        F.coalesce("bug_ids", F.array().cast("array<bigint>")).alias("bug_ids"),
    )


def queue_health(jobs: DataFrame, as_of: str, lookback_minutes: int = 5) -> DataFrame:
    """Queue status at `as_of` in one pass of conditional aggregates."""
    t = F.lit(as_of).cast("timestamp_ntz")
    lb = t - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(lookback_minutes))
    j = jobs.filter(F.col("queued") <= t)
    done_by = F.col("completed").isNotNull() & (F.col("completed") <= t)
    recent = done_by & (F.col("completed") > lb)
    secs = lambda a, b: F.unix_micros(F.col(a).cast("timestamp")) / 1e6 - F.unix_micros(F.col(b).cast("timestamp")) / 1e6
    started_recent = F.col("started").isNotNull() & (F.col("started") > lb) & (F.col("started") <= t)
    agg = j.agg(
        F.max(F.when(done_by, F.col("completed"))).alias("last_completed"),
        F.min(F.when(~done_by, F.col("queued"))).alias("oldest_waiting"),
        F.coalesce(F.avg(F.when(recent, secs("completed", "started"))), F.lit(0.0)).alias("mean_processing_s"),
        F.coalesce(F.avg(F.when(recent, secs("started", "queued"))), F.lit(0.0)).alias("mean_wait_s"),
        count_if(~done_by).alias("backlog"),
        F.count_distinct(F.when(started_recent, F.col("owner"))).cast("bigint").alias("workers"),
    )
    return agg.withColumn(
        "health",
        F.when(F.col("mean_wait_s") < 300, F.lit("ok")).when(F.col("mean_wait_s") < 600, F.lit("warning")).otherwise(F.lit("critical")),
    )


EMAIL_PATTERN = r"^[^@ ]+@[^@ ]+\.[^@ ]+$"


def campaign_stats(reports: DataFrame, start: str, end: str) -> DataFrame:
    """Distinct plausible addresses per (product, signature) a mailing would reach."""
    e = F.lower(F.trim("email"))
    return (
        reports.filter(in_range("date_processed", start, end) & F.col("signature").isNotNull() & (F.col("signature") != ""))
        .select("product", "signature", F.when(e.rlike(EMAIL_PATTERN), e).alias("_e"))
        .groupBy("product", "signature")
        .agg(F.count_distinct("_e").cast("bigint").alias("addresses"))
        .filter(F.col("addresses") > 0)
    )


def campaign_report(campaigns: DataFrame, recipients: DataFrame, contacts: DataFrame) -> DataFrame:
    """One row per mailing with its recipients by delivery status, and how many of them have opted out since.

    Recipients whose contact was deleted still count; a mailing without any has zeros.
    """
    gone = contacts.filter(~F.col("subscribe_status")).select("contact_id", F.lit(True).alias("_out")).distinct()
    status = F.col("status")
    counts = {
        "recipients": F.lit(True), "ready": status == "ready", "allocated": status.startswith("allocated"),
        "sent": status == "sent", "failed": status.startswith("failed"), "opted_out": F.col("_out").isNotNull(),
    }
    per = recipients.join(gone, "contact_id", "left").groupBy("campaign_id").agg(*[count_if(c).alias(n) for n, c in counts.items()])
    return campaigns.select("campaign_id", "product", "signature", "status").join(per, "campaign_id", "left").select(
        "campaign_id", "product", "signature", "status", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in counts])


def rolling_throughput(jobs: DataFrame, minutes: int = 5) -> DataFrame:
    """Per worker and whole minute M: jobs finished in `[M - minutes, M)` and their mean duration,
    with the mean and population deviation of finished jobs over the workers of M; `slow` flags
    workers below mean minus one deviation.

    Each finished job is counted in exactly `minutes` windows, so the fan-out
    is fixed; the per-minute statistics are a window over the workers of
    one minute.
    """
    j = jobs.filter(F.col("owner").isNotNull() & F.col("started").isNotNull() & F.col("completed").isNotNull())
    dur = F.unix_micros(F.col("completed").cast("timestamp")) / 1e6 - F.unix_micros(F.col("started").cast("timestamp")) / 1e6
    base = F.date_trunc("minute", F.col("completed").cast("timestamp"))
    ends = F.transform(F.sequence(F.lit(1), F.lit(minutes)), lambda k: base + F.make_dt_interval(F.lit(0), F.lit(0), k))
    per = j.select("owner", dur.alias("_d"), F.explode(ends).alias("window_end")).groupBy("window_end", "owner").agg(
        F.count(F.lit(1)).alias("completed"), F.avg("_d").alias("mean_duration_s")
    )
    w = Window.partitionBy("window_end")
    out = per.withColumn("mean_completed", F.avg("completed").over(w)).withColumn(
        "std_completed", F.stddev_pop("completed").over(w)
    )
    return out.select(
        F.col("window_end").cast("timestamp_ntz").alias("window_end"), "owner", "completed", "mean_duration_s",
        "mean_completed", "std_completed", (F.col("completed") < F.col("mean_completed") - F.col("std_completed")).alias("slow"),
    )


COUNTER_GRAINS = ("minute", "hour", "day", "month", "year")


COUNTERS = ("submissions", "accepted", "deferred", "discarded", "hang_pairs", "plugin", "content")


def minute_counters(decided: DataFrame) -> DataFrame:
    """Submissions per minute. `decided` is the output of `throttle_submissions` (with its `meta` map)."""
    meta = F.col("meta")
    pt = F.try_element_at(meta, F.lit("ProcessType"))
    return decided.groupBy(F.date_trunc("minute", F.col("submitted")).alias("period")).agg(
        F.count(F.lit(1)).alias("submissions"),
        count_if(F.col("decision") == "ACCEPT").alias("accepted"),
        count_if(F.col("decision") == "DEFER").alias("deferred"),
        count_if(F.col("decision") == "DISCARD").alias("discarded"),
        count_if(F.try_element_at(meta, F.lit("HangID")).isNotNull()).alias("hang_pairs"),
        count_if(pt == "plugin").alias("plugin"),
        count_if(pt == "content").alias("content"),
    )


def roll_up_counters(minutes: DataFrame) -> DataFrame:
    """Minute counts, possibly in several parts, summed up per minute, hour, day, month and year."""
    grains = minutes.select(
        F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), F.date_trunc(g, "period").alias("p")) for g in COUNTER_GRAINS])).alias("_g"),
        *COUNTERS,
    )
    return grains.groupBy(F.col("_g.grain").alias("grain"), F.col("_g.p").cast("timestamp_ntz").alias("period")).agg(
        *[F.sum(m).cast("bigint").alias(m) for m in COUNTERS]
    )


def submission_counters(decided: DataFrame) -> DataFrame:
    """Submission counts at minute, hour, day, month and year grain.

    Rows are counted once at minute grain; coarser grains are sums of the
    minute counts, so only the small minute table is re-aggregated.
    """
    return roll_up_counters(minute_counters(decided))


def crash_rates_by_os(counts: DataFrame, versions: DataFrame) -> DataFrame:
    """Crashes per 100 users per version, day and OS, scaled up by the throttle share.

    `counts` is `crashes_and_users`; a row without users has rate 0.
    """
    share = F.when(F.col("throttle") == 0, F.lit(1.0)).otherwise(F.col("throttle").cast("double") / 100.0)
    pv = versions.select("product_version_id", share.alias("_share"))
    c = counts.join(pv, "product_version_id")
    adjusted = F.col("crashes") / F.col("_share")
    return c.select(
        "product_version_id", F.col("adu_day").alias("day"), "os_short", "crashes", "users",
        adjusted.alias("adjusted_crashes"), _rate(adjusted, F.col("users")).alias("rate"),
    )
