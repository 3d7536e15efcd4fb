"""From raw submissions to typed reports: throttling, ids, annotations, stacks, signatures.

All per-crash logic is a narrow transformation (no shuffle): JSON goes
through Spark's JSON and variant readers, stack text through `split`,
`filter` and `transform`, signatures through regex and array functions.
Each crash's text is parsed once into array columns that later steps reuse.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashflow.functions.common import cap, empty_to_null, md5_bucket, uuid_date
from crashflow.functions.signatures import (
    DEFAULT_RULES,
    FRAMES_TABLE_DEPTH,
    SignatureRules,
    frame_signature,
    signature_from_names,
)
from crashflow.functions.stack import (
    frame_structs,
    header_fields,
    header_struct,
    hg_source_link,
    meta_value,
    module_structs,
    parse_meta,
    thread_frames,
)
from crashflow.functions.urls import clean_os_version, clean_url, url_domain
from crashflow.functions.versions import version_sort_key

ACCEPT, DEFER, DISCARD = "ACCEPT", "DEFER", "DISCARD"


def with_meta(raw: DataFrame) -> DataFrame:
    """Adds `meta` (annotations map, NULL when unreadable) and `bad`."""
    return raw.withColumn("meta", parse_meta("meta_json")).withColumn("bad", F.col("meta").isNull())


# ---------------------------------------------------------------- throttling


@dataclass(frozen=True)
class ThrottleRule:
    """Accept `percent` of submissions whose `field` passes `condition`; a missing field skips the rule."""

    field: str | None
    condition: Callable[[Column], Column] | None
    percent: int


def default_throttle_rules() -> list[ThrottleRule]:
    """Sampling rules in order: commented and pre-release crashes are always kept, Nimbus release crashes at 10%."""
    return [
        ThrottleRule("Comments", lambda v: v != "", 100),
        ThrottleRule("ReleaseChannel", lambda v: v.isin("nightly", "aurora", "beta"), 100),
        ThrottleRule("ProductName", lambda v: v == "Nimbus", 10),
        ThrottleRule("Version", lambda v: v.rlike(r"\..*?[a-zA-Z]+"), 100),
        ThrottleRule("ProductName", lambda v: v.rlike(r"^[EKH]"), 100),
        ThrottleRule(None, None, 0),
    ]


DEFAULT_MIN_VERSIONS = {"Nimbus": "6.0"}


def throttle_submissions(
    raw: DataFrame,
    rules: list[ThrottleRule] | None = None,
    min_versions: dict[str, str] | None = None,
    never_discard: bool = False,
) -> DataFrame:
    """Adds `decision`: ACCEPT, DEFER or DISCARD by the first matching rule.

    The draw is the md5 of the crash id mod 100, so a retried submission gets
    the same decision.  A rejected crash is deferred when its version is below
    its product's minimum (or `never_discard`), else discarded; unreadable
    annotations are deferred.
    """
    rules = rules if rules is not None else default_throttle_rules()
    min_versions = min_versions if min_versions is not None else DEFAULT_MIN_VERSIONS
    df = raw if "meta" in raw.columns else with_meta(raw)
    draw = md5_bucket("uuid") % 100
    percent = None
    for rule in reversed(rules):
        if rule.field is None:
            this = F.lit(rule.percent)
            percent = this
            continue
        v = meta_value("meta", rule.field)
        matched = v.isNotNull() & F.coalesce(rule.condition(v), F.lit(False))
        percent = F.when(matched, F.lit(rule.percent)).otherwise(percent if percent is not None else F.lit(None))
    version = meta_value("meta", "Version")
    product = meta_value("meta", "ProductName")
    below = F.lit(False)
    for prod, minimum in min_versions.items():
        below = below | ((product == prod) & F.coalesce(version_sort_key(version) < version_sort_key(F.lit(minimum)), F.lit(False)))
    rejected = F.when(below | F.lit(never_discard), F.lit(DEFER)).otherwise(F.lit(DISCARD))
    decision = (
        F.when(F.col("meta").isNull(), F.lit(DEFER))
        .when(percent.isNotNull() & (draw < percent), F.lit(ACCEPT))
        .otherwise(rejected)
    )
    return df.withColumn("decision", decision)


# ---------------------------------------------------------------- crash ids


def stamp_crash_ids(reports: DataFrame) -> DataFrame:
    """Recovers `id_date` and `depth` from crash ids, and whether the date matches processing.

    The last six characters are the submission date (yyMMdd); the seventh from
    the end is the storage depth, 0 meaning 4.
    """
    d = uuid_date("uuid")
    ch = F.substring("uuid", -7, 1)
    depth = F.when(d.isNotNull() & ch.rlike("^[0-9]$"), F.when(ch == "0", F.lit(4)).otherwise(ch.cast("int")))
    return reports.select(
        "id", "uuid", d.alias("id_date"), depth.alias("depth"),
        (d == F.to_date("date_processed")).alias("matches"),
    )


def mint_crash_ids(raw: DataFrame, depth: int = 4, time_col: str = "submitted") -> DataFrame:
    """Gives submissions without an id one: 25 hex digits of md5 over the row, the depth digit and yyMMdd."""
    h = F.md5(F.concat_ws("|", F.col(time_col).cast("string"), F.coalesce(F.col("meta_json"), F.lit(""))))
    formatted = F.concat(
        F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-"), F.substring(h, 13, 4), F.lit("-"),
        F.substring(h, 17, 4), F.lit("-"), F.substring(h, 21, 5), F.lit(str(depth % 10)),
        F.date_format(time_col, "yyMMdd"),
    )
    return raw.withColumn("uuid", F.coalesce(F.col("uuid"), formatted))


# ---------------------------------------------------------------- annotations

# Column length caps of the report table.
FIELD_CAPS = {
    "product": 30,
    "version": 16,
    "build": 16,
    "url": 255,
    "email": 100,
    "user_comments": 500,
    "app_notes": 1000,
    "distributor": 20,
    "distributor_version": 20,
    "process_type": 10,
}

# Annotation key feeding each report column.
FIELD_SOURCES = {
    "product": "ProductName",
    "version": "Version",
    "build": "BuildID",
    "url": "URL",
    "email": "Email",
    "user_comments": "Comments",
    "app_notes": "Notes",
    "distributor": "Distributor",
    "distributor_version": "Distributor_version",
    "process_type": "ProcessType",
    "hangid": "HangID",
}


LAST_EPOCH = 253_402_300_799  # the end of year 9999, the last second a timestamp can hold


def _epoch(v: Column) -> Column:
    """Seconds since 1970 as a whole number; NULL for text, negative times and times beyond year 9999."""
    seconds = F.floor(v.try_cast("double"))
    return F.when(seconds.between(0, LAST_EPOCH), seconds).try_cast("bigint")


def _epoch_text(v: Column) -> Column:
    return F.when(v.rlike(r"^\s*[0-9]+\s*$"), _epoch(F.trim(v)))


def normalize_reports(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Annotations to typed, capped report columns with a `notes` array; returns `(reports, rejected)`.

    A row is rejected (with `reason`) when its annotations are unreadable or
    lack a product or version.  Crash time falls back to `timestamp`, then the
    submission time; startup to crash time; install to startup.
    """
    df = raw if "meta" in raw.columns else with_meta(raw)
    m = F.col("meta")
    raw_vals = {name: empty_to_null(meta_value(m, key)) for name, key in FIELD_SOURCES.items()}
    notes = []
    cols = {}
    for name, value in raw_vals.items():
        if name in FIELD_CAPS:
            n = FIELD_CAPS[name]
            cols[name] = cap(value, n)
            notes.append(F.when(F.length(value) > n, F.lit(f"{name} truncated to {n} characters")))
        else:
            cols[name] = value
    submitted_epoch = F.unix_seconds(F.col("submitted").cast("timestamp"))
    crash_time = F.coalesce(_epoch_text(meta_value(m, "CrashTime")), _epoch(meta_value(m, "timestamp")), submitted_epoch)
    startup = F.coalesce(_epoch_text(meta_value(m, "StartupTime")), crash_time)
    install = F.coalesce(_epoch_text(meta_value(m, "InstallTime")), startup)
    notes += [
        F.when(_epoch_text(meta_value(m, "CrashTime")).isNull(), F.lit("CrashTime missing; substituted")),
        F.when(_epoch_text(meta_value(m, "StartupTime")).isNull(), F.lit("StartupTime missing; substituted")),
        F.when(_epoch_text(meta_value(m, "InstallTime")).isNull(), F.lit("InstallTime missing; substituted")),
    ]
    since_last = meta_value(m, "SecondsSinceLastCrash")
    last_crash = F.when(since_last.rlike(r"^\s*-?[0-9]+\s*$"), F.trim(since_last).try_cast("int"))
    for key, used in (("CrashTime", _epoch_text(meta_value(m, "CrashTime"))), ("StartupTime", _epoch_text(meta_value(m, "StartupTime"))),
                      ("InstallTime", _epoch_text(meta_value(m, "InstallTime"))), ("SecondsSinceLastCrash", last_crash)):
        notes.append(F.when(meta_value(m, key).isNotNull() & used.isNull(), F.lit(f"{key} is not a usable number")))
    build_id = meta_value(m, "BuildID")
    build_date = F.when(
        F.substring(build_id, 1, 10).rlike("^[0-9]{10}$"),
        F.try_to_timestamp(F.substring(build_id, 1, 10), F.lit("yyyyMMddHH")),
    ).cast("timestamp_ntz")
    em = meta_value(m, "EMCheckCompatibility")
    channel = empty_to_null(meta_value(m, "ReleaseChannel"))
    out = df.select(
        "*",
        cols["product"].alias("product"),
        cols["version"].alias("version"),
        cols["build"].alias("build"),
        F.timestamp_seconds(crash_time).cast("timestamp_ntz").alias("client_crash_date"),
        F.greatest(crash_time - startup, F.lit(0)).cast("bigint").alias("uptime"),
        (crash_time - install).cast("bigint").alias("install_age"),
        build_date.alias("build_date"),
        F.coalesce(channel, F.lit("unknown")).alias("release_channel"),
        F.when(em.isNull(), F.lit(None).cast("boolean")).otherwise(F.lower(em) == "true").alias("addons_checked"),
        cols["url"].alias("url"),
        cols["email"].alias("email"),
        cols["user_comments"].alias("user_comments"),
        cols["app_notes"].alias("app_notes"),
        cols["distributor"].alias("distributor"),
        cols["distributor_version"].alias("distributor_version"),
        cols["process_type"].alias("process_type"),
        cols["hangid"].alias("hangid"),
        last_crash.alias("last_crash"),
        F.array_compact(F.array(*notes)).alias("notes"),
    )
    reason = (
        F.when(F.col("meta").isNull(), F.lit("unreadable annotations"))
        .when(F.col("product").isNull(), F.lit("missing ProductName"))
        .when(F.col("version").isNull(), F.lit("missing Version"))
    )
    out = out.withColumn("reject_reason", reason)
    good = out.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = out.filter(F.col("reject_reason").isNotNull()).select("uuid", "submitted", F.col("reject_reason").alias("reason"))
    return good, rejected


def explode_addons(raw: DataFrame, id_cap: int = 100) -> DataFrame:
    """One row per `id:version` entry of the `Add-ons` annotation, with its list position.

    An entry without a colon gives no row; its position stays unused.
    """
    df = raw if "meta" in raw.columns else with_meta(raw)
    entries = F.split(empty_to_null(meta_value("meta", "Add-ons")), ",", -1)
    ex = df.select("uuid", "submitted", F.posexplode(entries).alias("pos", "entry"))
    pattern = r"^([^:]*):(.*)$"
    return ex.filter(F.col("entry").rlike(pattern)).select(
        "uuid",
        "submitted",
        F.col("pos").cast("int").alias("pos"),
        cap(F.regexp_extract("entry", pattern, 1), id_cap).alias("extension_id"),
        F.regexp_extract("entry", pattern, 2).alias("extension_version"),
    )


def extract_plugins(raw: DataFrame) -> DataFrame:
    """Distinct (uuid, plugin file, name, version) of plugin-process crashes; missing fields are ''."""
    df = raw if "meta" in raw.columns else with_meta(raw)
    m = F.col("meta")
    return (
        df.filter(meta_value(m, "ProcessType") == "plugin")
        .select(
            "uuid",
            F.coalesce(meta_value(m, "PluginFilename"), F.lit("")).alias("filename"),
            F.coalesce(meta_value(m, "PluginName"), F.lit("")).alias("name"),
            F.coalesce(meta_value(m, "PluginVersion"), F.lit("")).alias("version"),
        )
        .distinct()
    )


# ---------------------------------------------------------------- stack text


def with_stack(crashes: DataFrame, text_col: str = "stackwalk") -> DataFrame:
    """Binds parsed header fields, header values, modules and frames to columns, parsing the text once."""
    return (
        crashes.withColumn("_headers", header_fields(text_col))
        .withColumn("_header", header_struct(F.col("_headers")))
        .withColumn("_modules", module_structs(F.col("_headers")))
        .withColumn("_frames", frame_structs(text_col))
        .withColumn("_thread", F.coalesce(F.col("_header.crashing_thread"), F.lit(0)))
    )


def parse_dump_headers(crashes: DataFrame) -> DataFrame:
    s = crashes.withColumn("_headers", header_fields("stackwalk")).withColumn("_h", header_struct(F.col("_headers")))
    return s.select(
        "uuid", "submitted", "_h.os_name", "_h.os_version", "_h.cpu_name", "_h.cpu_info",
        "_h.reason", "_h.address", "_h.crashing_thread", "_h.short_lines",
    )


def explode_modules(crashes: DataFrame) -> DataFrame:
    s = crashes.select("uuid", "submitted", F.inline(module_structs(header_fields("stackwalk"))))
    return s.select("uuid", "submitted", F.col("pos").cast("int").alias("pos"), "filename", "version",
                    "debug_file", "debug_id", "base_address", "end_address")


def explode_frames(crashes: DataFrame, link_templates: dict[str, str] | None = None) -> DataFrame:
    """One row per frame line of every thread, with the function cut before `(` and a source link.

    Sources read `vcs:root:file:revision`.  `hg` sources link to their
    annotate page; `link_templates` maps other version-control names to a
    template with `{root}`, `{file}`, `{revision}` and `{line}`.
    """
    s = crashes.select("uuid", "submitted", F.inline(frame_structs("stackwalk")))
    short = F.regexp_extract("function", r"^([^(]*)", 1)
    link = hg_source_link("source", "line_text")
    pattern = r"^([a-z]+):([^:]+):(.+):([^:]+)$"
    for vcs, template in (link_templates or {}).items():
        filled = F.lit(template)
        for key, group in (("root", 2), ("file", 3), ("revision", 4)):
            filled = F.replace(filled, F.lit("{" + key + "}"), F.regexp_extract("source", pattern, group))
        filled = F.replace(filled, F.lit("{line}"), F.coalesce(F.col("line_text"), F.lit("")))
        link = F.when(F.regexp_extract("source", pattern, 1) == vcs, filled).otherwise(link)
    return s.select(
        "uuid", "submitted", "thread", "frame", "module", "function",
        empty_to_null(short).alias("short_function"),
        "source", "line", "offset",
        link.alias("source_link"),
    )


def _frame_names(frames: Column, windows: Column, rules: SignatureRules) -> Column:
    return F.transform(frames, lambda fr: frame_signature(fr, windows, rules))


def frame_signatures(crashes: DataFrame, rules: SignatureRules = DEFAULT_RULES) -> DataFrame:
    """Frame names of the crashing thread's frames numbered below 10: the frames table."""
    s = with_stack(crashes)
    windows = F.col("_header.os_name") == "Windows NT"
    top = F.filter(thread_frames(F.col("_frames"), F.col("_thread")), lambda fr: fr["frame"] < FRAMES_TABLE_DEPTH)
    named = F.transform(top, lambda fr: F.struct(fr["frame"].alias("frame_num"), frame_signature(fr, windows, rules).alias("signature")))
    return s.select("uuid", "submitted", F.inline(named))


def crash_signatures(crashes: DataFrame, rules: SignatureRules = DEFAULT_RULES, hang_col: Column | None = None) -> DataFrame:
    """Adds `signature` computed from the crashing thread's first 30 frame names.

    `hang_col` marks hang reports (default: a `HangID` annotation is present).
    """
    s = with_stack(crashes)
    if hang_col is None:
        meta = s["meta"] if "meta" in s.columns else parse_meta("meta_json")
        hang_col = empty_to_null(meta_value(meta, "HangID")).isNotNull()
    windows = F.col("_header.os_name") == "Windows NT"
    names = _frame_names(F.slice(thread_frames(F.col("_frames"), F.col("_thread")), 1, rules.max_frames), windows, rules)
    return s.withColumn("frame_names", names).withColumn("signature", signature_from_names(F.col("frame_names"), hang_col, rules))


def truncate_stacks(crashes: DataFrame, head: int = 100, tail: int = 10) -> DataFrame:
    """Frame count of the crashing thread, frames kept after cutting to head and tail, and the topmost source file."""
    s = with_stack(crashes)
    frames = thread_frames(F.col("_frames"), F.col("_thread"))
    n = F.size(frames)
    with_source = F.filter(frames, lambda fr: fr["source"].isNotNull())
    first_source = F.array_min(F.transform(with_source, lambda fr: F.struct(fr["frame"].alias("f"), fr["source"].alias("s"))))
    return s.select(
        "uuid",
        "submitted",
        n.alias("frame_count"),
        F.when(n > head, head + 1 + F.least(F.lit(tail), n - head - 1)).otherwise(n).cast("int").alias("kept_frames"),
        (n > head).alias("truncated"),
        first_source["s"].alias("topmost_file"),
    )


def kept_frames(frames: Column, head: int = 100, tail: int = 10) -> Column:
    """Frames 0..head and the last `tail` frames of an over-long stack, no frame twice."""
    n = F.size(frames)
    return F.when(n > head, F.concat(F.slice(frames, 1, head + 1), F.slice(frames, F.greatest(n - tail + 1, F.lit(head + 2)), tail))).otherwise(frames)


FLASH_FILES = ("NPSWF32.dll", "libflashplayer.so")
FLASH_PREFIX = "FlashPlayer-"


def flash_version_of(headers: Column) -> Column:
    """Version of the first Flash module that states one, from its version field or its file name."""
    mods = F.filter(headers, lambda f: (F.get(f, 0) == "Module") & (F.size(f) >= 3))
    flash = F.filter(mods, lambda f: F.get(f, 1).isin(*FLASH_FILES) | F.get(f, 1).startswith(FLASH_PREFIX))
    versions = F.transform(
        flash,
        lambda f: F.coalesce(
            empty_to_null(F.get(f, 2)),
            empty_to_null(F.regexp_extract(F.get(f, 1), "^" + FLASH_PREFIX + "(.+)$", 1)),
        ),
    )
    return F.coalesce(F.get(F.filter(versions, lambda v: v.isNotNull()), 0), F.lit("[blank]"))


def flash_versions(crashes: DataFrame, debug_ids: DataFrame | None = None) -> DataFrame:
    """Flash player version per crash; with a (debug_id, version) table, a Flash module without a
    stated version is looked up by its debug id before giving up."""
    out = crashes.select("uuid", "submitted", header_fields("stackwalk").alias("_h"))
    if debug_ids is None:
        return out.select("uuid", "submitted", flash_version_of(F.col("_h")).alias("flash_version"))
    mods = F.filter(F.col("_h"), lambda f: (F.get(f, 0) == "Module") & (F.size(f) >= 5)
                    & (F.get(f, 1).isin(*FLASH_FILES) | F.get(f, 1).startswith(FLASH_PREFIX)))
    out = out.withColumn("_dbg", F.get(F.transform(mods, lambda f: F.get(f, 4)), 0))
    lookup = F.broadcast(debug_ids.select(F.col("debug_id").alias("_dbg"), F.col("version").alias("_v")))
    found = flash_version_of(F.col("_h"))
    return out.join(lookup, "_dbg", "left").select(
        "uuid", "submitted", F.when((found == "[blank]") & F.col("_v").isNotNull(), F.col("_v")).otherwise(found).alias("flash_version")
    )


def url_dimension(reports: DataFrame) -> DataFrame:
    return (
        reports.filter(F.col("url").isNotNull())
        .select(url_domain("url").alias("domain"), clean_url("url").alias("url"))
        .filter(F.col("url").isNotNull())
        .distinct()
    )


def os_dimension(reports: DataFrame) -> DataFrame:
    return reports.select("os_name", clean_os_version("os_name", "os_version").alias("os_version")).distinct()


# ---------------------------------------------------------------- whole pipeline


def process_crashes(raw: DataFrame, rules: SignatureRules = DEFAULT_RULES) -> DataFrame:
    """The whole per-crash transform: one processed row per readable submission, never failing the job.

    Normalised annotations, header values, signature, truncation, Flash
    version, add-ons and the first ten frame names are nested in one row;
    `success` is false when the stack text gave no frames for the crashing
    thread, and `processor_notes` joins every note with `; `.
    """
    good, rejected = normalize_reports(with_meta(raw))
    s = with_stack(good)
    windows = F.col("_header.os_name") == "Windows NT"
    frames = thread_frames(F.col("_frames"), F.col("_thread"))
    names = _frame_names(F.slice(frames, 1, rules.max_frames), windows, rules)
    s = s.withColumn("_names", names)
    is_hang = F.col("hangid").isNotNull()
    n = F.size(frames)
    with_source = F.filter(frames, lambda fr: fr["source"].isNotNull())
    first_source = F.array_min(F.transform(with_source, lambda fr: F.struct(fr["frame"].alias("f"), fr["source"].alias("s"))))
    entries = F.split(empty_to_null(meta_value("meta", "Add-ons")), ",", -1)
    addons = F.transform(
        F.filter(entries, lambda e: e.contains(":")),
        lambda e: F.struct(cap(F.regexp_extract(e, r"^([^:]*):", 1), 100).alias("id"),
                           F.regexp_extract(e, r"^[^:]*:(.*)$", 1).alias("version")),
    )
    addon_notes = F.when(
        F.size(F.filter(F.coalesce(entries, F.array().cast("array<string>")), lambda e: ~e.contains(":"))) > 0,
        F.lit("add-on entry without a version"),
    )
    stack_notes = F.array_compact(F.array(
        F.when(F.col("_header.crashing_thread").isNull(), F.lit("crashing thread unknown")),
        F.when(n == 0, F.lit("No frames for the crashing thread")),
        F.when(n > 100, F.lit("Only the first 100 frames of the crashing thread were kept")),
        F.when(F.col("_header.short_lines") > 0, F.lit("Cannot parse some header lines")),
        addon_notes,
    ))
    return s.select(
        "uuid",
        "submitted",
        F.struct(
            "product", "version", "build", "client_crash_date", "uptime", "install_age", "last_crash",
            "build_date", "release_channel", "addons_checked", "url", "email", "user_comments", "app_notes",
            "distributor", "distributor_version", "process_type", "hangid",
        ).alias("report"),
        F.col("_header").alias("header"),
        signature_from_names(F.col("_names"), is_hang, rules).alias("signature"),
        F.slice(F.col("_names"), 1, FRAMES_TABLE_DEPTH).alias("top_frames"),
        (n > 100).alias("truncated"),
        first_source["s"].alias("topmost_filenames"),
        flash_version_of(F.col("_headers")).alias("flash_version"),
        addons.alias("addons"),
        F.size(F.col("_modules")).alias("module_count"),
        (n > 0).alias("success"),
        F.array_join(F.concat(F.col("notes"), stack_notes), "; ").alias("processor_notes"),
    )


def select_for_reprocessing(
    raw: DataFrame,
    reports: DataFrame,
    since: str,
    broken: Callable[[], Column] | Column,
) -> DataFrame:
    """Crashes to process again: submitted but never processed (`unprocessed`), or processed
    since `since` for a known-broken product/version/OS (`broken`); `unprocessed` wins."""
    df = raw if "meta" in raw.columns else with_meta(raw)
    readable = df.filter(F.col("meta").isNotNull()).select("uuid").distinct()
    unprocessed = readable.join(reports.select("uuid"), "uuid", "left_anti").select("uuid", F.lit("unprocessed").alias("reason"))
    pred = broken() if callable(broken) else broken
    bad = (
        reports.filter((F.col("date_processed") >= F.lit(since).cast("timestamp_ntz")) & pred)
        .select("uuid").distinct()
        .join(unprocessed.select("uuid"), "uuid", "left_anti")
        .select("uuid", F.lit("broken").alias("reason"))
    )
    return unprocessed.unionByName(bad)
