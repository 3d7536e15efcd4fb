"""Version catalogue, report-to-version resolution and other dimension upkeep.

The catalogue tables (`product_versions`, `release_builds`, `top_sites`) are
bounded by the number of releases, not by crash volume, so they are
broadcast after a bounded size check; crash tables are never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashflow.functions.common import (
    reuse,
    build_day,
    build_id_day,
    build_number,
    channel_of,
    day_of,
    in_range,
    os_short,
    uuid_date,
)
from crashflow.functions.versions import major_version, release_type, strip_beta_suffix, version_sort_key

# Order of bug resolutions, most actionable first; any other value sorts after them.
RESOLUTION_ORDER = ["", "WORKSFORME", "WONTFIX", "DUPLICATE", "INVALID", "FIXED", "INCOMPLETE"]


def version_targets(versions: DataFrame, builds: DataFrame) -> DataFrame:
    """Join targets for `resolve_versions`: one row per catalogue version and match key.

    Beta versions are keyed by (product, release version, build id) for every
    beta build of that release and beta number in the release feed; other
    versions by (product, release version) with build key -1.
    """
    beta_builds = (
        builds.filter(F.lower("build_type") == "beta")
        .select(
            F.lower("product_name").alias("product_key"),
            F.col("version").alias("release_version"),
            "beta_number",
            "build_id",
        )
        .distinct()
    )
    pv = versions.select(
        "product_version_id",
        F.lower("product_name").alias("product_key"),
        "release_version",
        "beta_number",
        "build_type",
    )
    beta = (
        pv.filter(F.col("build_type") == "Beta")
        .withColumnRenamed("beta_number", "own_beta")
        .join(beta_builds, ["product_key", "release_version"])
        .filter(F.col("own_beta").eqNullSafe(F.col("beta_number")))
        .select("product_version_id", "product_key", F.col("release_version").alias("version_key"),
                F.col("build_id").alias("build_key"), F.lit(True).alias("beta"))
    )
    other = pv.filter(F.col("build_type") != "Beta").select(
        "product_version_id", "product_key", F.col("release_version").alias("version_key"),
        F.lit(-1).cast("bigint").alias("build_key"), F.lit(False).alias("beta"),
    )
    # If several catalogue rows share a key, the lowest id stands for them.
    return beta.unionByName(other).groupBy("product_key", "version_key", "build_key", "beta").agg(
        F.min("product_version_id").alias("product_version_id"))


def resolve_versions(reports: DataFrame, versions: DataFrame, builds: DataFrame) -> DataFrame:
    """Attach each report to its catalogue version; unmatched reports are dropped.

    Adds `product_version_id`, `channel` (Release, Beta, Aurora, Nightly) and
    `os_short`.  A beta-channel report matches a Beta version on product,
    release version (its `bN` suffix removed) and build id; any other report
    matches the non-beta version of the same product and version.  One
    broadcast equi-join does both.
    """
    channel = channel_of("release_channel")
    keyed = (
        reports.withColumn("channel", channel)
        .withColumn("os_short", os_short("os_name"))
        .withColumn("product_key", F.lower("product"))
        .withColumn("is_beta", F.col("channel") == "Beta")
        .withColumn("version_key", F.when(F.col("is_beta"), strip_beta_suffix("version")).otherwise(F.col("version")))
        .withColumn("build_key", F.when(F.col("is_beta"), build_number("build")).otherwise(F.lit(-1).cast("bigint")))
    )
    targets = version_targets(versions, builds)
    joined = keyed.join(
        targets,
        (keyed.product_key == targets.product_key)
        & (keyed.version_key == targets.version_key)
        & (keyed.build_key == targets.build_key)
        & (keyed.is_beta == targets.beta),
    )
    return joined.drop(targets.product_key, targets.version_key, targets.build_key, targets.beta).drop(
        "product_key", "version_key", "build_key", "is_beta"
    )


def _version_lookup(versions: DataFrame) -> DataFrame:
    return versions.select(
        "product_version_id",
        F.lower("product_name").alias("pv_product"),
        F.lower("version_string").alias("pv_version"),
        "build_date",
        "sunset_date",
        "version_string",
    )


def visible_reports(reports: DataFrame, versions: DataFrame) -> DataFrame:
    """Reports inside their catalogue version's visibility interval (inclusive), with `product_version_id`.

    The version is the catalogue row with the same product and version string
    (case-insensitive).  A `...pre` version only counts reports whose build day
    is the processing day or the day before.
    """
    pv = _version_lookup(versions)
    r = reports.withColumn("_day", day_of("date_processed"))
    joined = r.join(
        pv,
        (F.lower(r.product) == pv.pv_product)
        & (F.lower(r.version) == pv.pv_version)
        & (r._day >= pv.build_date)
        & (r._day <= pv.sunset_date),
    )
    bday = build_day("build")
    pre_ok = ~F.col("version_string").endswith("pre") | (
        (bday == F.col("_day")) | (bday == F.date_sub(F.col("_day"), 1))
    )
    return joined.filter(pre_ok).drop("pv_product", "pv_version", "build_date", "sunset_date", "version_string", "_day")


def rank_versions(versions: DataFrame) -> DataFrame:
    """Dense rank of each product's versions (1 is the lowest), release type and major version."""
    key = version_sort_key("version_string")
    w = Window.partitionBy("product_name").orderBy("_key")
    return (
        versions.select("product_version_id", "product_name", "version_string")
        .withColumn("_key", key)
        .withColumn("version_rank", F.dense_rank().over(w))
        .withColumn("release_type", release_type("version_string"))
        .withColumn("major_version", major_version("version_string"))
        .drop("_key")
    )


def visible_at(versions: DataFrame, as_of: str) -> DataFrame:
    d = F.lit(as_of).cast("date")
    return versions.filter((F.col("build_date") <= d) & (d <= F.col("sunset_date")))


def product_catalog(versions: DataFrame, as_of: str) -> DataFrame:
    """Versions visible at `as_of` with their throttle as a share."""
    return visible_at(versions, as_of).select(
        "product_version_id",
        "product_name",
        "version_string",
        (F.col("throttle").cast("double") / 100.0).alias("throttle_share"),
        "featured_version",
    )


def featured_versions(versions: DataFrame, as_of: str) -> DataFrame:
    """Visible featured versions; a product with none gets its newest visible version of each build type."""
    vis = visible_at(versions, as_of).withColumn("_key", version_sort_key("version_string"))
    has_featured = F.max(F.col("featured_version").cast("int")).over(Window.partitionBy("product_name"))
    newest = F.row_number().over(Window.partitionBy("product_name", "build_type").orderBy(F.col("_key").desc()))
    return (
        vis.withColumn("_has", has_featured)
        .withColumn("_newest", newest)
        .filter(F.when(F.col("_has") == 1, F.col("featured_version")).otherwise(F.col("_newest") == 1))
        .select("product_name", "version_string", "build_type")
    )


def version_builds(versions: DataFrame, builds: DataFrame) -> DataFrame:
    """Major version, build type and the sorted distinct build ids of each catalogue version."""
    b = builds.select(
        F.lower("product_name").alias("b_product"),
        F.col("version").alias("b_version"),
        F.lower("build_type").alias("b_type"),
        "build_id",
    ).distinct()
    pv = versions.select(
        "product_version_id", "major_version", "build_type", "product_name", "release_version"
    )
    joined = pv.join(
        b,
        (F.lower(pv.product_name) == b.b_product)
        & (pv.release_version == b.b_version)
        & (F.lower(pv.build_type) == b.b_type),
        "left",
    )
    return joined.groupBy("product_version_id", "major_version", "build_type").agg(
        F.array_sort(F.collect_set("build_id")).alias("build_ids")
    )


def unknown_versions(reports: DataFrame, versions: DataFrame, start: str, end: str) -> DataFrame:
    """Report counts of (product, version) pairs missing from the catalogue."""
    known = (
        versions.select(F.lower("product_name").alias("k_product"), F.lower("version_string").alias("k_version")).distinct()
    )
    r = reports.filter(in_range("date_processed", start, end)).select("product", "version")
    missing = r.join(
        known, (F.lower(r.product) == known.k_product) & (F.lower(r.version) == known.k_version), "left_anti"
    )
    return missing.groupBy("product", "version").agg(F.count(F.lit(1)).alias("reports"))


def _small_int(text) -> F.Column:
    return F.when(text.rlike("^[0-9]{1,3}$"), text.cast("int")).otherwise(F.lit(0))


def os_version_triples(reports: DataFrame) -> DataFrame:
    """Distinct (OS family, major, minor) seen in reports; odd parts become 0."""
    name = (
        F.when(F.col("os_name").like("Windows%"), F.lit("Windows"))
        .when(F.col("os_name").like("Mac%"), F.lit("Mac OS X"))
        .when(F.col("os_name").like("Linux%"), F.lit("Linux"))
    )
    text = F.when(
        F.col("os_name").like("Linux%"), F.regexp_replace(F.col("os_version"), r"^0\.0\.0 Linux ", "")
    ).otherwise(F.col("os_version"))
    major = F.regexp_extract(F.coalesce(text, F.lit("")), r"^([0-9]+)", 1)
    minor = F.regexp_extract(F.coalesce(text, F.lit("")), r"^[0-9]+\.([0-9]+)", 1)
    return (
        reports.select(name.alias("os_name"), major.alias("_maj"), minor.alias("_min"))
        .filter(F.col("os_name").isNotNull())
        .select("os_name", _small_int(F.col("_maj")).alias("major_version"), _small_int(F.col("_min")).alias("minor_version"))
        .distinct()
    )


def update_os_versions(reports: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """OS triples seen in reports and not yet stored in `existing`."""
    seen = os_version_triples(reports)
    if existing is None:
        return seen
    return seen.join(existing.select("os_name", "major_version", "minor_version"),
                     ["os_name", "major_version", "minor_version"], "left_anti")


def update_product_versions(builds: DataFrame, versions: DataFrame) -> DataFrame:
    """New Release and Beta catalogue rows from the release feed, plus a final beta per new release.

    Build date is the day of the lowest build id; releases are supported for
    18 weeks, betas for 9.  The final beta of release `V` is `V(beta)`,
    beta number 999.  Products are spelled as in the catalogue, new ones in
    lower case.
    """
    feed = builds.select(
        F.lower("product_name").alias("product_name"),
        F.col("version").alias("release_version"),
        F.initcap(F.lower("build_type")).alias("build_type"),
        "beta_number",
        "build_id",
    ).filter(F.col("build_type").isin("Release", "Beta"))
    grouped = feed.groupBy("product_name", "release_version", "build_type", "beta_number").agg(
        F.min("build_id").alias("min_build")
    )
    stored = (
        versions.select(
            F.lower("product_name").alias("s_product"),
            F.col("release_version").alias("s_release"),
            F.col("beta_number").alias("s_beta"),
        ).distinct()
    )
    new = grouped.join(
        stored,
        (grouped.product_name == stored.s_product)
        & (grouped.release_version == stored.s_release)
        & grouped.beta_number.eqNullSafe(stored.s_beta),
        "left_anti",
    ).withColumn("build_date", build_id_day("min_build"))
    releases_and_betas = new.select(
        "product_name",
        "release_version",
        F.when(F.col("build_type") == "Release", F.col("release_version"))
        .otherwise(F.concat("release_version", F.lit("b"), F.col("beta_number").cast("string")))
        .alias("version_string"),
        "beta_number",
        "build_type",
        "build_date",
        F.when(F.col("build_type") == "Release", F.date_add("build_date", 126))
        .otherwise(F.date_add("build_date", 63))
        .alias("sunset_date"),
    )
    final_betas = (
        new.filter(F.col("build_type") == "Release")
        .join(
            stored.filter(F.col("s_beta") == 999),
            (F.col("product_name") == F.col("s_product")) & (F.col("release_version") == F.col("s_release")),
            "left_anti",
        )
        .select(
            "product_name",
            "release_version",
            F.concat("release_version", F.lit("(beta)")).alias("version_string"),
            F.lit(999).alias("beta_number"),
            F.lit("Beta").alias("build_type"),
            "build_date",
            F.date_add("build_date", 63).alias("sunset_date"),
        )
    )
    spelled = versions.groupBy(F.lower("product_name").alias("_key")).agg(F.min("product_name").alias("_name"))
    added = releases_and_betas.unionByName(final_betas)
    return added.join(spelled, F.col("product_name") == F.col("_key"), "left").select(
        F.coalesce("_name", "product_name").alias("product_name"), *added.columns[1:])


def new_version_builds(builds: DataFrame, new_versions: DataFrame) -> DataFrame:
    """Builds of catalogue rows from `update_product_versions`: a release's builds, a beta's builds
    of its beta number, and for a final beta (999) the release builds."""
    feed = builds.select(
        F.lower("product_name").alias("product_name"),
        F.col("version").alias("release_version"),
        F.initcap(F.lower("build_type")).alias("_type"),
        F.col("beta_number").alias("_beta"),
        "build_id",
        "platform",
    )
    nv = new_versions.select(
        "product_name", "release_version", "version_string", "build_type", "beta_number",
        F.when(F.col("beta_number") == 999, F.lit("Release")).otherwise(F.col("build_type")).alias("_want"),
    )
    cond = (
        (feed.product_name == F.lower(nv.product_name)) & (feed.release_version == nv.release_version) & (feed._type == nv._want)
        & (F.when(nv.beta_number == 999, F.lit(True)).otherwise(feed._beta.eqNullSafe(nv.beta_number)))
    )
    return (
        feed.join(nv, cond)
        .select(nv.product_name, nv.version_string, feed.build_id, feed.platform)
        .distinct()
    )


def recent_builds(builds: DataFrame, product: str, as_of: str, days: int = 7) -> DataFrame:
    """Nightly builds of a product from the last `days` days up to `as_of`, newest first."""
    d = F.lit(as_of).cast("date")
    bday = build_id_day("build_id")
    return (
        builds.filter((F.lower("product_name") == product.lower()) & (F.lower("build_type") == "nightly"))
        .select("version", "platform", "build_id", bday.alias("build_date"))
        .filter((F.col("build_date") >= F.date_sub(d, days)) & (F.col("build_date") <= d))
        .distinct()
        .orderBy(F.col("build_id").desc(), "version", "platform")
    )


def hang_pairs(reports: DataFrame) -> DataFrame:
    """For each hang report, the other reports sharing its hang id within a day of its id date.

    An equi-join on `hangid` (pairs are tiny groups) with a range condition on
    the other report's processing time: `[d - 1 day, d + 2 days)`, `d` being
    the date inside the crash id.
    """
    hangs = reuse(reports.filter(F.col("hangid").isNotNull()).select("id", "uuid", "hangid", "date_processed", "process_type"))
    a = hangs.select("id", "hangid", uuid_date("uuid").cast("timestamp_ntz").alias("_d"))
    b = hangs.select(
        F.col("id").alias("other_id"),
        F.col("hangid").alias("_h"),
        F.col("date_processed").alias("_t"),
        F.col("process_type").alias("other_process_type"),
    )
    j = a.join(
        b,
        (a.hangid == b._h)
        & (a.id != b.other_id)
        & (b._t >= a._d - F.expr("INTERVAL 1 DAY"))
        & (b._t < a._d + F.expr("INTERVAL 2 DAYS")),
    )
    return j.select("id", "other_id", "hangid", "other_process_type")


def plausible_email(email) -> F.Column:
    e = F.trim(F.col(email) if isinstance(email, str) else email)
    return (F.length(e) > 4) & e.contains("@")


def campaign_audience(
    reports: DataFrame,
    contacts: DataFrame,
    product: str,
    signature: str,
    start: str,
    end: str,
) -> DataFrame:
    """Addresses to mail about one signature: latest crash per plausible address.

    Addresses that opted out, or were already contacted about a crash of this
    product and signature, are removed with anti joins.
    """
    # The crashes of this product and signature are read once; both the audience and the
    # already-contacted check use that copy.
    of_sig = reuse(
        reports.filter((F.col("product") == product) & (F.col("signature") == signature))
        .select("uuid", "email", "date_processed", "id")
    )
    matching = of_sig.filter(in_range("date_processed", start, end) & plausible_email("email")).select(
        F.lower(F.trim("email")).alias("email"), "uuid", "date_processed", "id"
    )
    crashes_of_sig = of_sig.select(F.col("uuid").alias("ooid"))
    contacted = contacts.select(F.lower(F.trim("email")).alias("email"), "ooid", "subscribe_status")
    opted_out = contacted.filter(~F.col("subscribe_status")).select("email")
    already = contacted.join(crashes_of_sig, "ooid", "left_semi").select("email")
    excluded = opted_out.unionByName(already).distinct()
    latest = matching.join(excluded, "email", "left_anti").groupBy("email").agg(
        F.max_by(F.struct("uuid", "date_processed"), F.struct("date_processed", "id")).alias("m")
    )
    return latest.select("email", "m.uuid", "m.date_processed")


def bugs_for_signatures(links: DataFrame, bugs: DataFrame) -> DataFrame:
    """Bugs linked to each signature, with open flag, resolution order and related signatures."""
    order = F.array(*[F.lit(x) for x in RESOLUTION_ORDER])
    linked = links.select("signature", "bug_id").distinct()
    by_bug = linked.groupBy("bug_id").agg(F.collect_set("signature").alias("_all"))
    pos = F.array_position(order, F.col("resolution"))
    return (
        linked.join(bugs.select("bug_id", "resolution"), "bug_id")
        .join(by_bug, "bug_id")
        .select(
            "signature",
            "bug_id",
            (F.col("resolution") == "").alias("is_open"),
            F.when(pos > 0, pos - 1).otherwise(F.lit(len(RESOLUTION_ORDER))).cast("int").alias("resolution_order"),
            F.array_sort(F.array_remove(F.col("_all"), F.col("signature"))).alias("related"),
        )
    )


def sync_bugs(feed: DataFrame, known: DataFrame, links: DataFrame, reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge a parsed bug feed (`bug_id`, fields, `signatures`) into stored bugs and links.

    Returns `(bugs, links)`.  A feed bug with no signatures is deleted with its
    links; a feed bug keeps a stored link only if the feed still names it and
    gains a link only for a signature seen in reports; a new bug without any
    link is not kept; bugs absent from the feed keep their rows.
    """
    feed_sigs = feed.select("bug_id", F.explode("signatures").alias("signature"))
    seen = reports.filter(F.col("signature").isNotNull()).select("signature").distinct()
    feed_ids = feed.select("bug_id")
    kept_stored = links.join(feed_ids, "bug_id", "left_anti").select("bug_id", "signature")
    still_named = links.join(feed_sigs, ["bug_id", "signature"], "left_semi").select("bug_id", "signature")
    new_links = feed_sigs.join(seen, "signature", "left_semi").select("bug_id", "signature")
    all_links = kept_stored.unionByName(still_named).unionByName(new_links).distinct()
    feed_fields = feed.filter(F.size("signatures") > 0).select("bug_id", "bug_status", "resolution", "short_desc")
    linked_ids = all_links.select("bug_id").distinct()
    feed_known = feed_fields.join(known.select("bug_id"), "bug_id", "left_semi")
    feed_new = feed_fields.join(known.select("bug_id"), "bug_id", "left_anti").join(linked_ids, "bug_id", "left_semi")
    untouched = known.join(feed_ids, "bug_id", "left_anti").select("bug_id", "bug_status", "resolution", "short_desc")
    bugs = feed_known.unionByName(feed_new).unionByName(untouched)
    final_links = all_links.join(bugs.select("bug_id"), "bug_id", "left_semi")
    return bugs, final_links


def campaign_messages(audience: DataFrame, contacts: DataFrame, campaign_id: str, template: str) -> DataFrame:
    """Per audience row: the contact's subscription token (a new one, derived from the address and
    campaign, for an address never mailed) and the message with `{email}`, `{uuid}` and `{token}` filled in."""
    known = contacts.select(F.lower(F.trim("email")).alias("email"), "subscribe_token").groupBy("email").agg(
        F.min("subscribe_token").alias("subscribe_token")
    )
    a = audience.join(known, "email", "left")
    token = F.coalesce("subscribe_token", F.substring(F.sha2(F.concat_ws("|", F.col("email"), F.lit(campaign_id)), 256), 1, 32))
    a = a.withColumn("token", token).withColumn("new_contact", F.col("subscribe_token").isNull())
    msg = F.lit(template)
    for key in ("email", "uuid", "token"):
        msg = F.replace(msg, F.lit("{" + key + "}"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    return a.withColumn("message", msg).drop("subscribe_token")
