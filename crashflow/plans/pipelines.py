"""Multi-step jobs: daily processing, nightly fact refresh, bug sync, exports and archive analysis.

Each pipeline reads its inputs from a data folder, writes its tables under
an output folder it is given, and returns a DataFrame over what it wrote.
Writes are partition-scoped (dynamic overwrite), so rerunning a day
rewrites that day only and gives the same result.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashflow.functions.common import day_of, global_row_index, in_range, os_short, reuse
from crashflow.functions.urls import clean_os_version
from crashflow.functions.versions import version_sort_key
from crashflow.operators import correlation as corr
from crashflow.operators import dimensions as dim
from crashflow.operators import facts
from crashflow.operators import processing as proc
from crashflow.operators import ranking
from crashflow.session import scratch_path
from crashflow.sources import bugs, sinks
from crashflow.sources.processed import doc_time, readable
from crashflow.sources.tables import Tables

# ---------------------------------------------------------------- daily processing


def store_normalized(raw: DataFrame, out_path: str) -> DataFrame:
    """Stores typed reports, rejected submissions with their reason, and one row per note; returns the reports."""
    spark = raw.sparkSession
    good, rejected = proc.normalize_reports(reuse(proc.with_meta(raw)))
    good.drop("meta", "dump", "stackwalk", "meta_json").write.mode("overwrite").parquet(f"{out_path}/reports")
    rejected.write.mode("overwrite").parquet(f"{out_path}/rejected")
    reports = spark.read.parquet(f"{out_path}/reports")
    reports.select("uuid", "submitted", F.explode("notes").alias("note")).write.mode("overwrite").parquet(f"{out_path}/notes")
    return reports


def reports_from_processed(processed: DataFrame) -> DataFrame:
    """Flattens `process_crashes` output to report-table columns."""
    return processed.select(
        "uuid",
        F.col("submitted").alias("date_processed"),
        "report.*",
        "header.os_name", "header.os_version", "header.cpu_name", "header.cpu_info", "header.reason", "header.address",
        "signature", "truncated", "topmost_filenames", "flash_version", "success", "processor_notes",
    ).withColumn("report_day", day_of("date_processed"))


def new_submissions(raw: DataFrame, reports: DataFrame) -> DataFrame:
    """The first delivery of each crash that has no stored report yet."""
    order = F.row_number().over(Window.partitionBy("uuid").orderBy("submitted", "meta_json", "stackwalk"))
    once = raw.withColumn("_delivery", order).filter(F.col("_delivery") == 1).drop("_delivery")
    return once.join(reports.select("uuid"), "uuid", "left_anti")


def process_submissions(spark: SparkSession, raw: DataFrame, reports: DataFrame, out_dir: str, start: str, end: str) -> DataFrame:
    """Daily batch: throttle, normalise, parse stacks, sign and store reports with child rows.

    Accepted submissions become `reports`; their top frames become `frames`
    and their add-ons `extensions`.  Deferred and discarded submissions and
    rows without product or version go to `quarantine` with a reason.  A crash
    delivered again, or already among the stored `reports`, is left out.  All
    tables are partitioned by day and overwritten day by day.
    """
    delivered = raw.filter(in_range("submitted", start, end)).select("uuid", "submitted", "meta_json", "stackwalk")
    day_raw = proc.with_meta(new_submissions(delivered, reports))
    # Throttled submissions feed four tables; they are parsed and decided once.
    decided = reuse(proc.throttle_submissions(day_raw))
    accepted = decided.filter(F.col("decision") == proc.ACCEPT).drop("decision")
    good, rejected = proc.normalize_reports(accepted)
    processed = proc.process_crashes(accepted)
    reports = reports_from_processed(processed)
    frames = processed.select(
        "uuid", F.col("submitted").alias("date_processed"), F.posexplode("top_frames").alias("frame_num", "signature")
    ).withColumn("report_day", day_of("date_processed"))
    extensions = proc.explode_addons(accepted).withColumn("report_day", day_of("submitted"))
    quarantine = (
        decided.filter(F.col("decision") != proc.ACCEPT)
        .select("uuid", "submitted", F.col("decision").alias("reason"))
        .unionByName(rejected.select("uuid", "submitted", "reason"))
        .withColumn("report_day", day_of("submitted"))
    )
    for name, df in (("reports", reports), ("frames", frames), ("extensions", extensions), ("quarantine", quarantine)):
        sinks.write_partitioned(df, f"{out_dir}/{name}")
    return spark.read.parquet(f"{out_dir}/reports")


def reprocess_broken(spark: SparkSession, raw: DataFrame, reports: DataFrame, jobs: DataFrame, since: str, broken,
                     table_path: str, stage_path: str) -> DataFrame:
    """Processes again the crashes never processed or processed badly, and replaces their stored reports.

    Badly processed are stored reports that fit `broken` and crashes whose
    latest finished job in `jobs` failed. `table_path` holds the stored reports
    partitioned by `report_day`. A replaced report keeps its processing time, its
    `id` and every other stored value that processing does not derive; a crash
    stored for the first time gets the next free `id`.
    """
    todo = proc.select_for_reprocessing(raw, reports, since, broken)
    finished = jobs.where("success is not null").groupBy("uuid").agg(F.max_by("success", F.struct("completed", "id")).alias("_fine"))
    failed = finished.where("not _fine").select("uuid").join(todo, "uuid", "left_anti").withColumn("reason", F.lit("failed job"))
    todo = sinks.staged(todo.unionByName(failed), f"{stage_path}-todo")
    delivered = raw.select("uuid", "submitted", "meta_json", "stackwalk").join(todo.select("uuid"), "uuid", "left_semi")
    processed = reports_from_processed(proc.process_crashes(new_submissions(delivered, reports.limit(0)))).drop("report_day")
    table = spark.read.parquet(table_path)
    # Of the stored reports, only the values to keep move through the joins.
    own = [c for c in table.drop("report_day").columns if c not in processed.columns or c == "date_processed"]
    latest = sinks.staged(
        table.select("uuid", *own).join(todo.select("uuid"), "uuid", "left_semi").groupBy("uuid").agg(
            F.max_by(F.struct(*own), F.struct("date_processed", "id")).alias("_stored")),
        f"{stage_path}-latest")
    fresh = reuse(processed.join(latest, "uuid", "left"))
    derived = [c for c in fresh.columns if c not in ("_stored", "date_processed")]
    aligned = fresh.withColumn("date_processed", F.coalesce("_stored.date_processed", "date_processed")).select(*[
        (F.col(c) if c in (*derived, "date_processed") else F.col(f"_stored.{c}")).cast(kind).alias(c)
        for c, kind in table.drop("report_day").dtypes])
    last_id = table.agg(F.max("id")).first()[0] or 0
    numbered = global_row_index(aligned.where("id is null"), [], ["uuid"]).withColumn("id", F.col("_rn") + last_id + 1)
    sinks.upsert_reports(spark, table_path, aligned.where("id is not null").unionByName(numbered.select(*aligned.columns)), stage_path)
    # Crashes stored for the first time are known by their ids, so only the few stored before are looked up.
    new = F.coalesce(F.col("id") > last_id, F.lit(False))
    after = spark.read.parquet(table_path)
    return after.where(new).unionByName(after.where(~new).join(latest.select("uuid"), "uuid", "left_semi"))


# ---------------------------------------------------------------- facts


def refresh_facts(spark: SparkSession, t: Tables, out_dir: str, first_day: str, last_day: str,
                  product: str | None = None, versions: DataFrame | None = None) -> DataFrame:
    """Recomputes the daily signature, crash and user facts for `[first_day, last_day]`, optionally one product.

    Facts of other days are left alone (only those day partitions are
    overwritten, and a day without facts is emptied); with a product given, the fact tables must already exist
    under `out_dir` and the other products' rows of those days are carried
    over from them, so a rerun is idempotent.  `versions` is the catalogue to
    count by, by default the stored one.
    Returns the row count per fact table and day.
    """
    import datetime as _dt

    rng_start = first_day
    rng_end = str(_dt.date.fromisoformat(last_day) + _dt.timedelta(days=1))
    end = F.lit(rng_end).cast("date")
    reports = t.crash_reports.filter(in_range("date_processed", rng_start, rng_end))
    pv = t.product_versions if versions is None else versions
    if product is not None:
        reports = reports.filter(F.lower("product") == product.lower())
    new = {
        "tcbs": facts.daily_signature_counts(reports, pv, t.release_builds).withColumnRenamed("report_date", "day"),
        "daily_crashes": facts.daily_crash_counts(reports, pv).withColumnRenamed("adu_day", "day"),
        "product_adu": facts.daily_active_users(t.adu_counts, pv, t.release_builds, rng_start, rng_end).withColumnRenamed("adu_date", "day"),
    }
    if product is not None:
        ids = pv.filter(F.lower("product_name") == product.lower()).select("product_version_id")
        new["product_adu"] = new["product_adu"].join(ids, "product_version_id", "left_semi")
    counts = []
    for name, df in new.items():
        path = f"{out_dir}/{name}"
        if product is not None:
            # The other products' rows of the refreshed days are carried over from the stored table.
            stored = spark.read.parquet(path).filter((F.col("day") >= F.lit(first_day).cast("date")) & (F.col("day") < end))
            others = stored.join(ids, "product_version_id", "left_anti")
            stage = scratch_path(spark, f"{name}-carry")
            others.write.mode("overwrite").parquet(stage)
            df = df.unionByName(spark.read.parquet(stage).select(*df.columns))
        sinks.replace_days(reuse(df), path, "day", first_day, last_day)
        counts.append(spark.read.parquet(path).groupBy("day").count().withColumn("fact", F.lit(name)))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("fact", "day", F.col("count").alias("rows"))


def nightly_fact_refresh(spark: SparkSession, t: Tables, out_dir: str, first_day: str, last_day: str) -> DataFrame:
    """Nightly run: new catalogue versions, first-seen signatures and OS versions, then the daily facts."""
    new_versions = dim.update_product_versions(t.release_builds, t.product_versions)
    new_versions.write.mode("overwrite").parquet(f"{out_dir}/new_product_versions")
    dim.new_version_builds(t.release_builds, spark.read.parquet(f"{out_dir}/new_product_versions")).write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/new_product_version_builds")
    facts.signature_first_seen(t.crash_reports).write.mode("overwrite").parquet(f"{out_dir}/signature_first_seen")
    dim.update_os_versions(t.crash_reports).write.mode("overwrite").parquet(f"{out_dir}/os_versions")
    added = spark.read.parquet(f"{out_dir}/new_product_versions")
    last_id = t.product_versions.agg(F.max("product_version_id")).first()[0] or 0
    number = F.row_number().over(Window.orderBy("product_name", "version_string"))  # a few new versions a night
    versions = t.product_versions.unionByName(
        added.withColumn("product_version_id", (number + last_id).cast("bigint")).select(
            *[c for c in ["product_version_id", *added.columns] if c in t.product_versions.columns]), allowMissingColumns=True)
    summary = refresh_facts(spark, t, out_dir, first_day, last_day, versions=versions)
    extra = [
        ("new_product_versions", spark.read.parquet(f"{out_dir}/new_product_versions")),
        ("new_product_version_builds", spark.read.parquet(f"{out_dir}/new_product_version_builds")),
        ("signature_first_seen", spark.read.parquet(f"{out_dir}/signature_first_seen")),
        ("os_versions", spark.read.parquet(f"{out_dir}/os_versions")),
    ]
    for name, df in extra:
        summary = summary.unionByName(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("fact"), F.lit(None).cast("date").alias("day"), "rows"))
    return summary


# ---------------------------------------------------------------- bugs


def bug_feed_sync(spark: SparkSession, t: Tables, out_dir: str) -> DataFrame:
    """Parses the bug export, merges it into stored bugs and links, writes both tables and returns the links."""
    feed = bugs.read_bug_feed(t.bug_feed)
    merged_bugs, merged_links = dim.sync_bugs(feed, t.known_bugs, t.bug_links, t.crash_reports)
    merged_bugs.write.mode("overwrite").parquet(f"{out_dir}/bugs")
    merged_links.write.mode("overwrite").parquet(f"{out_dir}/bug_links")
    b = spark.read.parquet(f"{out_dir}/bugs")
    return spark.read.parquet(f"{out_dir}/bug_links").join(b, "bug_id").select(
        "bug_id", "signature", "bug_status", "resolution", "short_desc"
    )


# ---------------------------------------------------------------- exports

PRIVATE_KEYS = ("url", "email", "user_id")


def public_archive(archive: DataFrame, start: str, end: str, observation=None) -> DataFrame:
    """Readable documents of `[start, end)` with url, email and user_id removed from the JSON.

    With an `Observation`, the number of unreadable documents is its `skipped` metric.
    """
    p = archive.withColumn("_ok", readable())
    if observation is not None:
        p = p.observe(observation, F.count_if(~F.col("_ok")).alias("skipped"))
    p = p.filter("_ok")
    m = F.from_json("processed_json", "map<string,variant>")
    doc = F.from_json("processed_json", "struct<uuid:string,date_processed:string,product:string,version:string,os_name:string,signature:string>")
    d = p.select("uuid", doc.alias("d"), F.to_json(F.map_filter(m, lambda k, v: ~k.isin(*PRIVATE_KEYS))).alias("json"))
    ts = doc_time(F.col("d.date_processed"))
    return d.filter(in_range(ts, start, end)).select(
        "uuid", F.to_date(ts).alias("report_day"), "d.product", "d.version", "d.os_name", "d.signature", "json"
    )


def public_archive_export(spark: SparkSession, archive: DataFrame, out_path: str, start: str, end: str) -> DataFrame:
    """Writes the public copy as gzipped JSON partitioned by day; returns what was written.

    The number of unreadable documents skipped is written beside it (`_skipped`).
    """
    from pyspark.sql import Observation

    seen = Observation("public_archive")
    sinks.overwrite_partitions(public_archive(archive, start, end, seen).write).partitionBy("report_day").option("compression", "gzip").json(out_path)
    spark.createDataFrame([(int(seen.get["skipped"]),)], "skipped bigint").write.mode("overwrite").json(out_path + "_skipped")
    schema = "uuid string, product string, version string, os_name string, signature string, json string, report_day date"
    return spark.read.schema(schema).json(out_path).select("uuid", "report_day", "product", "version", "os_name", "signature", "json")


def weekly_top_crashers(reports: DataFrame, product: str, version: str, start: str, n: int = 100,
                        period_days: int = 7) -> DataFrame:
    """Top signatures of one version for the week starting `start`, ranked against the week before.

    Reports match product and version case-insensitively; an empty signature
    is its own signature, a NULL one is left out.  Share is of all matching
    reports of the current week.
    """
    s = F.lit(start).cast("date")
    first, last = (str(date.fromisoformat(start) + timedelta(days=d)) for d in (-period_days, period_days))
    r = reports.filter(in_range("date_processed", first, last)).filter(
        (F.lower("product") == product.lower()) & (F.lower("version") == version.lower()) & F.col("signature").isNotNull()
    ).withColumn("_day", day_of("date_processed"))
    r = r.withColumn(
        "_period",
        F.when((F.col("_day") >= s) & (F.col("_day") < F.date_add(s, period_days)), F.lit(0)).when(
            (F.col("_day") >= F.date_sub(s, period_days)) & (F.col("_day") < s), F.lit(1)
        ),
    ).filter(F.col("_period").isNotNull())
    osn = os_short("os_name")
    g = r.groupBy("_period", "signature").agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(osn == "win").cast("bigint").alias("win_count"),
        F.count_if(osn == "mac").cast("bigint").alias("mac_count"),
        F.count_if(osn == "lin").cast("bigint").alias("lin_count"),
    )
    w = Window.partitionBy("_period").orderBy(F.col("count").desc(), "signature")
    # The per-signature counts are written once; period totals are a grouped sum over that copy.
    g = reuse(g)
    totals = g.groupBy("_period").agg(F.sum("count").alias("_total"))
    ranked = g.withColumn("rank", (F.row_number().over(w) - 1).cast("int")).filter(F.col("rank") < n)
    ranked = ranked.join(F.broadcast(totals), "_period")
    cur = ranked.filter(F.col("_period") == 0)
    prev = ranked.filter(F.col("_period") == 1).select("signature", F.col("rank").alias("previous_rank"))
    change = F.col("previous_rank") - F.col("rank")
    return cur.join(prev, "signature", "left").select(
        "rank", "signature", "count", (F.col("count") / F.col("_total")).alias("share"), "previous_rank",
        change.cast("int").alias("change"), ranking.trend_label(change).alias("trend"), "win_count", "mac_count", "lin_count",
    )


def signature_versions(reports: DataFrame, product: str) -> DataFrame:
    """Per signature of a product: its versions in version order, comma-joined."""
    r = reports.filter(F.col("product") == product).filter(F.col("signature").isNotNull())
    return r.groupBy("signature").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_set(F.struct(version_sort_key("version").alias("k"), F.col("version").alias("v")))), lambda x: x["v"]),
            ", ",
        ).alias("versions")
    )


EXPORT_COLUMNS = ["rank", "previous_rank", "change", "trend", "share", "signature", "count", "win_count", "mac_count",
                  "lin_count", "versions"]


def export_top_crashers(trend: DataFrame, versions: DataFrame, path: str) -> DataFrame:
    """Writes the 11-column top-crasher CSV (with header); returns the exported rows.

    The list is a top-n report (at most n rows), so it is written as one file.
    """
    out = trend.join(versions, "signature", "left").select(*EXPORT_COLUMNS).orderBy("rank")
    sinks.write_csv(out, path)
    return out


def daily_export(t: Tables, day: str, public: bool = False) -> DataFrame:
    """One wide row per crash of `day`: branch, bug list, duplicate link and active users.

    NULL is written `\\N`, email becomes `yes` or empty, newlines and tabs
    become spaces; the public copy masks URL and email.  Rows are in
    processing-time order.
    """
    import datetime as _dt

    start = day
    end = str(_dt.date.fromisoformat(day) + _dt.timedelta(days=1))
    before = str(_dt.date.fromisoformat(day) - _dt.timedelta(days=1))
    after = str(_dt.date.fromisoformat(day) + _dt.timedelta(days=2))
    reports = t.crash_reports.filter(in_range("date_processed", start, end))
    pv = t.product_versions.select(
        F.lower("product_name").alias("_p"), F.lower("version_string").alias("_v"), F.col("major_version").alias("branch")
    )
    bug_lists = t.bug_links.groupBy("signature").agg(F.array_join(F.array_sort(F.collect_set(F.col("bug_id").cast("string"))), ",").alias("bug_list"))
    # Duplicates of the day's crashes are searched among the surrounding reports that share a
    # duplicate key with one of them.
    keys = reports.select(ranking.duplicate_key().alias("_key")).distinct()
    window_reports = t.crash_reports.filter(in_range("date_processed", before, after))
    candidates = ranking.keyed_reports(window_reports).join(keys, "_key", "left_semi")
    dups = ranking.find_duplicates(candidates)
    adu = t.adu_counts.filter(F.col("adu_date") == F.lit(day).cast("date")).groupBy(
        F.lower("product_name").alias("_ap"), F.col("product_version").alias("_av"),
        F.lower(F.substring("product_os_platform", 1, 3)).alias("_ao"), F.col("product_os_version").alias("_aov"),
    ).agg(F.sum("adu_count").alias("_n"))
    r = reports.join(pv, (F.lower(reports.product) == pv._p) & (F.lower(reports.version) == pv._v), "left").drop("_p", "_v")
    r = r.join(bug_lists, "signature", "left").join(dups, "uuid", "left")
    # Active users of the same product, version and OS family whose OS version is part of the report's.
    keys = r.select("id", F.lower("product").alias("_rp"), "version", F.lower(F.substring("os_name", 1, 3)).alias("_ro"),
                    F.coalesce("os_version", F.lit("")).alias("_rv"))
    users = keys.join(
        adu,
        (keys._rp == adu._ap) & (keys.version == adu._av) & (keys._ro == adu._ao)
        & (F.instr(keys._rv, F.coalesce(adu._aov, F.lit(""))) > 0),
    ).groupBy("id").agg(F.sum("_n").cast("bigint").alias("adu_count"))
    with_adu = r.join(users, "id", "left")

    def flat(c: str) -> F.Column:
        return F.regexp_replace(F.col(c), r"[\t\r\n]+", " ")

    out = with_adu.select(
        "uuid", "client_crash_date", "date_processed", "product", "version", "build", "branch", "signature",
        (F.lit("") if public else flat("url")).alias("url"),
        "os_name", "os_version", "cpu_name", "address", "bug_list", flat("user_comments").alias("user_comments"),
        "uptime", (F.when(F.length(F.trim("email")) > 0, F.lit("yes")).otherwise(F.lit(""))).alias("email")
        if not public else F.lit("").alias("email"),
        "adu_count", "topmost_filenames", flat("app_notes").alias("app_notes"), "process_type", "release_channel",
        "duplicate_of",
    )
    return out.orderBy("date_processed", "uuid")


def write_daily_export(t: Tables, day: str, out_path: str) -> DataFrame:
    """Writes the private and public exports as gzipped TSV; returns the private rows."""
    private = daily_export(t, day, public=False)
    sinks.write_tsv_gz(private, f"{out_path}/private")
    sinks.write_tsv_gz(daily_export(t, day, public=True), f"{out_path}/public")
    return private


def duplicates_of(reports: DataFrame, every: DataFrame) -> DataFrame:
    """`find_duplicates` over all of `every`, for the uuids of `reports` only.

    Repeat submissions share a key, so only reports with a key of one of the
    wanted crashes are compared.
    """
    keyed = ranking.keyed_reports(every)
    keys = keyed.join(reports.select("uuid").distinct(), "uuid", "left_semi").select("_key").distinct()
    return ranking.find_duplicates(keyed.join(keys, "_key", "left_semi"))


def daily_crash_file(t: Tables, day: str) -> DataFrame:
    """Every crash processed on `day` with all columns that the project publishes, in time order.

    Text columns have no line breaks and show a missing value as `\\N`.
    """
    next_day = str(date.fromisoformat(day) + timedelta(days=1))
    reports = reuse(t.crash_reports.filter(in_range("date_processed", day, next_day)))

    def listed(values: F.Column) -> F.Column:
        return F.array_join(F.array_sort(F.collect_set(values)).cast("array<string>"), ",")

    branches = t.release_builds.groupBy(F.lower("product_name").alias("_product"), F.col("version").alias("_version")).agg(
        listed(F.col("repository")).alias("branch"))
    bug_lists = t.bug_links.groupBy(F.col("signature").alias("_signature")).agg(listed(F.col("bug_id")).alias("bug_list"))
    family = F.substring("product_os_platform", 1, 3)
    adu = t.adu_counts.filter(F.col("adu_date") == F.lit(next_day).cast("date")).groupBy(
        F.col("product_name").alias("_product"), F.col("product_version").alias("_version"),
        F.when(F.col("product_os_platform") == "Darwin", "Mac").otherwise(family).alias("_family"), F.col("product_os_version").alias("_os_version"),
    ).agg(F.sum("adu_count").alias("_users"))
    systems = reports.select("product", "version", "os_name", "os_version").distinct()
    users = systems.join(
        adu, (F.col("product") == F.col("_product")) & (F.col("version") == F.col("_version"))
        & (F.substring("os_name", 1, 3) == F.col("_family")) & F.col("os_version").contains(F.col("_os_version")),
    ).groupBy(F.struct("product", "version", "os_name", "os_version").alias("_system")).agg(F.sum("_users").cast("bigint").alias("adu_count"))
    wide = (
        reports.join(branches, (F.lower("product") == F.col("_product")) & (F.col("version") == F.col("_version")), "left")
        .join(bug_lists, F.col("signature") == F.col("_signature"), "left")
        .join(users, F.struct("product", "version", "os_name", "os_version") == F.col("_system"), "left")
        .join(duplicates_of(reports, t.crash_reports), "uuid", "left")
    )

    def text(column: F.Column) -> F.Column:
        """No white space at the ends, no carriage returns, ` | ` for a line feed."""
        trimmed = F.regexp_replace(F.coalesce(column, F.lit("\\N")), r"^[ \t-\r]+|[ \t-\r]+$", "")
        return F.replace(F.replace(trimmed, F.lit("\r"), F.lit("")), F.lit("\n"), F.lit(" | "))

    made = {
        "client_crash_date": F.date_format("client_crash_date", "yyyyMMddHHmm"),
        "date_processed": F.date_format("date_processed", "yyyyMMddHHmm"),
        "branch": F.coalesce("branch", F.lit("")),
        "bug_list": F.coalesce("bug_list", F.lit("")),
        "cpu_info": F.concat("cpu_name", F.lit(" | "), "cpu_info"),
        "os_version": clean_os_version("os_name", "os_version"),
        "user_comments": F.translate("user_comments", "\t", " "),
        "email": F.when(F.col("email").contains("@"), "yes").otherwise(""),
        "addons_checked": F.when(F.col("addons_checked"), "checked").when(~F.col("addons_checked"), "not").otherwise("[unknown]"),
    }
    numbers = ("last_crash", "uptime", "adu_count", "install_age")
    ordered = wide.orderBy(wide["date_processed"], "uuid", "id")
    return ordered.select(*[F.col(c) if c in numbers else text(made.get(c, F.col(c))).alias(c) for c in CRASH_FILE_COLUMNS])


CRASH_FILE_COLUMNS = [
    "uuid", "signature", "url", "client_crash_date", "date_processed", "last_crash", "product", "version", "build", "branch", "os_name",
    "os_version", "cpu_info", "address", "bug_list", "user_comments", "uptime", "email", "adu_count", "topmost_filenames", "addons_checked",
    "flash_version", "hangid", "reason", "process_type", "app_notes", "install_age", "duplicate_of", "release_channel",
]


def write_daily_crash_file(t: Tables, day: str, out_path: str) -> DataFrame:
    """Writes the day's crash file as gzipped tab-separated text, and a public copy without URLs and addresses; returns its rows."""
    rows = reuse(daily_crash_file(t, day))
    sinks.write_tsv_gz(rows, f"{out_path}/internal")
    sinks.write_tsv_gz(rows.withColumn("url", F.lit("URL (removed)")).withColumn("email", F.lit("")), f"{out_path}/public")
    return rows


# ---------------------------------------------------------------- archive analysis


def correlation_batch(archive: DataFrame, min_crashes: int = 10, min_diff_percent: int = 5) -> DataFrame:
    """Core, module and add-on correlations of every signature key and OS, one nested report row each.

    The archive is parsed once into compact per-crash rows, written to the
    checkpoint folder, and all three correlations read that copy.
    """
    archive = reuse(corr.keyed_crashes(archive))
    cores = corr.core_count_correlation(archive, min_crashes)
    mods = corr.module_correlation(archive, min_crashes, min_diff_percent)
    adds = corr.addon_correlation(archive, None, min_crashes, min_diff_percent)

    def nested(df: DataFrame, name: str, fields: list[str]) -> DataFrame:
        gap = (F.col("sig_share") - F.col("os_share")).alias("gap")
        return df.groupBy("os_name", "key").agg(
            F.sort_array(F.collect_list(F.struct(gap, *fields, "sig_count", "sig_share", "os_share")), asc=False).alias(name)
        )

    keys = cores.select("os_name", "key").distinct()
    return (
        keys.join(nested(cores, "cores", ["family", "cores"]), ["os_name", "key"], "left")
        .join(nested(mods, "modules", ["module"]), ["os_name", "key"], "left")
        .join(nested(adds, "addons", ["addon_id"]), ["os_name", "key"], "left")
    )
