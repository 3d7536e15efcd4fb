"""Report search: criteria as Column predicates, signature facets, paging and listings.

Criteria compile to one boolean `Column`, so the date range and equality
filters reach the Parquet scan as pushed filters; facets are one grouped
aggregate; pages are exact `orderBy().offset().limit()`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashflow.functions.common import build_day, in_range, is_browser, os_short

SIGNATURE_MODES = ("exact", "prefix", "contains", "null", "empty")


@dataclass(frozen=True)
class Criteria:
    """Search criteria: AND across fields, OR within one field; `None` means any."""

    start: str | None = None
    end: str | None = None
    products: tuple[str, ...] = ()
    versions: tuple[str, ...] = ()
    os_prefixes: tuple[str, ...] = ()
    browser_only: bool | None = None
    hang: bool | None = None
    signature: str | None = None
    signature_mode: str = "exact"
    reasons: tuple[str, ...] = ()
    builds: tuple[str, ...] = ()
    exclude_channels: tuple[str, ...] = ("nightly", "aurora")


def criteria_filter(c: Criteria) -> Column:
    """The criteria as one predicate over report columns."""
    cond = F.lit(True)
    if c.start or c.end:
        cond = cond & in_range("date_processed", c.start, c.end)
    if c.products:
        cond = cond & F.col("product").isin(*c.products)
    if c.versions:
        cond = cond & F.col("version").isin(*c.versions)
    if c.os_prefixes:
        any_os = F.lit(False)
        for p in c.os_prefixes:
            any_os = any_os | F.col("os_name").startswith(p)
        cond = cond & any_os
    if c.browser_only is True:
        cond = cond & is_browser("process_type")
    elif c.browser_only is False:
        cond = cond & ~is_browser("process_type")
    if c.hang is True:
        cond = cond & F.col("hangid").isNotNull()
    elif c.hang is False:
        cond = cond & F.col("hangid").isNull()
    if c.reasons:
        cond = cond & F.col("reason").isin(*c.reasons)
    if c.builds:
        cond = cond & F.col("build").isin(*c.builds)
    if c.signature is not None or c.signature_mode in ("null", "empty"):
        sig = F.col("signature")
        mode = c.signature_mode
        if mode == "exact":
            cond = cond & (sig == c.signature)
        elif mode == "prefix":
            cond = cond & sig.startswith(c.signature)
        elif mode == "contains":
            # Literal substring: `%` and `_` have no special meaning.
            cond = cond & (F.instr(sig, c.signature) > 0)
        elif mode == "null":
            cond = cond & sig.isNull()
        elif mode == "empty":
            cond = cond & (sig == "")
    if c.exclude_channels:
        # A NULL channel counts as release, so it is never excluded.
        cond = cond & (F.col("release_channel").isNull() | ~F.lower("release_channel").isin(*c.exclude_channels))
    return cond


def filter_reports(reports: DataFrame, criteria: Criteria) -> DataFrame:
    return reports.filter(criteria_filter(criteria))


def tokens(text) -> Column:
    """Lower-cased tokens split on any non-alphanumeric character."""
    return F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), "[^a-z0-9]+", -1), lambda t: t != "")


def wildcard_regex(phrase: str) -> str:
    """A `*`/`?` wildcard phrase as an anchored, case-insensitive Java regex; other characters are literal."""
    import re

    parts = []
    for ch in phrase:
        parts.append(".*" if ch == "*" else "." if ch == "?" else re.escape(ch))
    return "(?is)^" + "".join(parts) + "$"


def search_text(reports: DataFrame, terms: list[str], fields=("signature", "reason"), offset: int = 0, limit: int = 100,
                mode: str = "term") -> DataFrame:
    """Reports matching the terms, newest first, one page.

    `mode="term"`: a lower-cased token of any field equals a term.
    `mode="phrase"`: any field matches one of the wildcard phrases (`*`, `?`).
    """
    hit = F.lit(False)
    if mode == "phrase":
        for t in terms:
            for f in fields:
                hit = hit | F.coalesce(F.col(f).rlike(wildcard_regex(t)), F.lit(False))
    else:
        wanted = F.array(*[F.lit(t.lower()) for t in terms])
        for f in fields:
            hit = hit | F.exists(tokens(f), lambda t: F.array_contains(wanted, t))
    return (
        reports.filter(hit)
        .select("id", "date_processed", "signature")
        .orderBy(F.col("date_processed").desc(), "id")
        .offset(offset)
        .limit(limit)
    )


def signature_facets(reports: DataFrame) -> DataFrame:
    """Per signature: total, per-platform, hang and non-browser counts."""
    osn = os_short("os_name")
    return reports.groupBy("signature").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(osn == "win").cast("bigint").alias("win_count"),
        F.count_if(osn == "mac").cast("bigint").alias("mac_count"),
        F.count_if(osn == "lin").cast("bigint").alias("lin_count"),
        F.count_if(F.col("hangid").isNotNull()).cast("bigint").alias("hang_count"),
        F.count_if(~is_browser("process_type")).cast("bigint").alias("plugin_count"),
    )


def search_signatures(reports: DataFrame, criteria: Criteria, limit: int = 1000, offset: int = 0) -> DataFrame:
    return (
        signature_facets(filter_reports(reports, criteria))
        .orderBy(F.col("total").desc(), F.col("signature").asc_nulls_first())
        .offset(offset)
        .limit(limit)
    )


def search_by_version(resolved: DataFrame, versions: DataFrame, wanted: list[str]) -> DataFrame:
    """Signature counts of the reports that belong to one of the wanted `product:version` pairs.

    `resolved` is the output of `resolve_versions`, which tells betas apart by
    build; only release and beta channels are searched.
    """
    name = F.concat_ws(":", "product_name", "version_string")
    ids = versions.filter(name.isin(*wanted)).select("product_version_id")
    return signature_facets(resolved.filter(F.col("channel").isin("Release", "Beta")).join(ids, "product_version_id", "left_semi"))


def search_by_branch(reports: DataFrame, builds: DataFrame, branch: str) -> DataFrame:
    """Signature counts of the reports whose product and version the release feed lists for a repository."""
    listed = builds.filter(F.col("repository") == branch).select(F.lower("product_name").alias("_product"), F.col("version").alias("_version"))
    return signature_facets(
        reports.join(listed, (F.lower("product") == F.col("_product")) & (F.col("version") == F.col("_version")), "left_semi"))


def search_plugins(crashes: DataFrame, term: str, fields=("plugin_name", "plugin_filename")) -> DataFrame:
    """Signature counts of plugin crashes whose plugin name or file contains `term` (case-insensitive),
    grouped also by plugin name, version and file."""
    t = term.lower()
    hit = F.lit(False)
    for f in fields:
        hit = hit | (F.instr(F.lower(F.coalesce(F.col(f), F.lit(""))), t) > 0)
    return (
        crashes.filter(hit)
        .groupBy("signature", "plugin_name", "plugin_version", "plugin_filename")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), "signature", "plugin_name", "plugin_version", "plugin_filename")
    )


def count_matches(reports: DataFrame, criteria: Criteria) -> DataFrame:
    return filter_reports(reports, criteria).agg(
        F.count_distinct("signature").cast("bigint").alias("signatures"),
        F.count_distinct("uuid").cast("bigint").alias("reports"),
    )


def signature_label(sig="signature") -> Column:
    s = F.col(sig)
    return F.when(s.isNull(), F.lit("(null signature)")).when(s == "", F.lit("(empty signature)")).otherwise(s)


def list_reports(reports: DataFrame, criteria: Criteria, limit: int = 200, offset: int = 0,
                 duplicates: DataFrame | None = None) -> DataFrame:
    """Newest matching reports with install time and signature label; `duplicate_of` when `duplicates` is given."""
    r = filter_reports(reports, criteria)
    install_time = F.col("client_crash_date") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.col("install_age"))
    cols = ["id", "date_processed", install_time.alias("install_time"), signature_label().alias("signature_label")]
    if duplicates is not None:
        r = r.join(duplicates.select("uuid", "duplicate_of"), "uuid", "left")
        cols.append("duplicate_of")
    return r.orderBy(F.col("date_processed").desc(), F.col("id").desc()).offset(offset).limit(limit).select(*cols)


def list_comments(reports: DataFrame, criteria: Criteria) -> DataFrame:
    """Reports with a comment, by email (blank is NULL, last) then crash time."""
    email = F.when(F.trim("email") == "", F.lit(None)).otherwise(F.col("email"))
    return (
        filter_reports(reports, criteria)
        .filter(F.col("user_comments").isNotNull() & (F.trim("user_comments") != ""))
        .select("id", email.alias("email"), "client_crash_date", "user_comments")
        .orderBy(F.col("email").asc_nulls_last(), F.col("client_crash_date").asc_nulls_last(), "id")
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def build_frequency(reports: DataFrame, signature: str, criteria: Criteria) -> DataFrame:
    """Per build day: the signature's crashes against all crashes, overall and per platform."""
    r = filter_reports(reports, criteria).select(
        build_day("build").alias("build_day"), (F.col("signature") == signature).alias("_hit"), os_short("os_name").alias("_os")
    ).filter(F.col("build_day").isNotNull())
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    aggs = [F.count_if(hit).cast("bigint").alias("count"), F.count(F.lit(1)).alias("total")]
    for p in ("win", "mac", "lin"):
        aggs += [
            F.count_if(hit & (F.col("_os") == p)).cast("bigint").alias(f"{p}_count"),
            F.count_if(F.col("_os") == p).cast("bigint").alias(f"{p}_total"),
        ]
    g = r.groupBy("build_day").agg(*aggs)
    out = ["build_day", "count", "total", _ratio(F.col("count"), F.col("total")).alias("ratio")]
    for p in ("win", "mac", "lin"):
        out += [f"{p}_count", f"{p}_total", _ratio(F.col(f"{p}_count"), F.col(f"{p}_total")).alias(f"{p}_ratio")]
    return g.select(*out)


def signature_profile(reports: DataFrame, criteria: Criteria) -> DataFrame:
    """Per signature: counts by OS, the dominant OS (ties: Windows, Mac, Linux) and most affected version."""
    r = filter_reports(reports, criteria).filter(F.col("signature").isNotNull())
    osn = os_short("os_name")
    per_sig = r.groupBy("signature").agg(
        F.count_if(osn == "win").cast("bigint").alias("win_count"),
        F.count_if(osn == "mac").cast("bigint").alias("mac_count"),
        F.count_if(osn == "lin").cast("bigint").alias("lin_count"),
    )
    pv = F.concat_ws(" ", "product", "version")
    per_version = r.groupBy("signature", pv.alias("pv")).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("signature").orderBy(F.col("_n").desc(), "pv")
    top = per_version.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select("signature", F.col("pv").alias("top_version"))
    dominant = (
        F.when((F.col("win_count") >= F.col("mac_count")) & (F.col("win_count") >= F.col("lin_count")), F.lit("Windows"))
        .when(F.col("mac_count") >= F.col("lin_count"), F.lit("Mac"))
        .otherwise(F.lit("Linux"))
    )
    return per_sig.join(top, "signature").select(
        "signature", "win_count", "mac_count", "lin_count", dominant.alias("dominant_os"), "top_version"
    )
