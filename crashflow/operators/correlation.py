"""Archive analytics over processed crash documents: feature counts, correlations, sizes.

Each crash is reduced once to the distinct items it carries (CPU family and
cores, module names, add-on ids, versions).  Every correlation then derives
both its signature-level counts and its OS baselines from one aggregate of
those items, so the exploded rows are shuffled once, already combined on
the map side.  Signature keys are hot (one OS and a few signatures hold most
crashes) but the aggregates are keyed by (OS, key, item), which spreads them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashflow.functions.common import global_row_index, reuse
from crashflow.functions.stack import frame_structs, header_fields
from crashflow.sources.processed import processed_docs

NO_SIGNATURE = "(no signature)"
SEP = "\u0002"
VERSION_PARTS = 16


def crash_key(signature="signature", reason="reason") -> Column:
    """Signature plus reason, or `(no signature)`."""
    return crash_key_of(F.col(signature), reason)


def crash_key_of(s: Column, reason="reason") -> Column:
    return F.when(s.isNull() | (s == ""), F.lit(NO_SIGNATURE)).otherwise(
        F.concat(s, F.lit("|"), F.coalesce(F.col(reason), F.lit("")))
    )


def module_lines(dump_col: str = "dump") -> Column:
    """Header `Module|` lines of the dump, split into fields."""
    return F.filter(header_fields(dump_col), lambda f: F.get(f, 0) == "Module")


def module_version(fields: Column, os_name: Column, windows: Column | None = None) -> Column:
    """A module's version: its version field on Windows NT, its debug id elsewhere."""
    win = windows if windows is not None else (os_name == "Windows NT")
    return F.when(win, F.nullif(F.get(fields, 2), F.lit(""))).otherwise(F.nullif(F.get(fields, 4), F.lit("")))


def docs_with_key(archive: DataFrame) -> DataFrame:
    """Readable documents with their signature key and split `Module|` lines.

    Already keyed input (it has a `key` column) is returned as it is, so
    several correlations can share one parse of the archive.
    """
    if "key" in archive.columns:
        return archive
    d = processed_docs(archive)
    return d.withColumn("key", crash_key()).withColumn("_mods", module_lines())


def keyed_crashes(archive: DataFrame) -> DataFrame:
    """The compact per-crash columns the correlations read, parsed once from the archive."""
    return docs_with_key(archive).select("uuid", "os_name", "key", "cpu_info", "addons", "_mods")


def cpu_family(cpu_info="cpu_info") -> Column:
    """`GenuineIntel family 6 model 23 …` gives `GenuineIntel family 6`."""
    info = F.regexp_extract(F.col(cpu_info), r"^(.*?)(?: \| |$)", 1)
    fam = F.regexp_extract(info, r"^(.*?family \d+)", 1)
    return F.when(fam != "", fam).otherwise(info)


def cpu_cores(cpu_info="cpu_info") -> Column:
    return F.regexp_extract(F.col(cpu_info), r" \| (\d+)", 1).try_cast("int")


# ---------------------------------------------------------------- counts


def feature_counts(archive: DataFrame) -> DataFrame:
    """Crashes per day, product, version, OS and signature (and all signatures, sig NULL):
    in total, per CPU, per module version and per add-on version; each item once per crash."""
    d = processed_docs(archive).withColumn("_mods", module_lines())
    sig = F.when(F.col("signature").isNull() | (F.col("signature") == ""), F.lit(NO_SIGNATURE)).otherwise(F.col("signature"))
    windows = F.col("os_name") == "Windows NT"
    def item(kind, name, version) -> Column:
        return F.named_struct(F.lit("kind"), F.lit(kind), F.lit("name"), name, F.lit("item_version"), version)

    none = F.lit(None).cast("string")
    items = F.array_distinct(
        F.concat(
            F.array(item("total", none, none)),
            F.array(item("cpu", F.regexp_extract(F.col("cpu_info"), r"^(.*?)(?: \| |$)", 1), none)),
            F.transform(
                F.filter(F.col("_mods"), lambda f: F.size(f) >= 2),
                lambda f: item("module", F.nullif(F.get(f, 1), F.lit("")), module_version(f, F.col("os_name"), windows)),
            ),
            F.transform(
                F.coalesce(F.col("addons"), F.array().cast("array<array<string>>")),
                lambda a: item("addon", F.get(a, 0), F.get(a, 1)),
            ),
        )
    )
    # Each item is counted under its signature and under NULL (all signatures) in one aggregate.
    sigs = F.array(sig, F.lit(None).cast("string"))
    per_sig = d.select("day", "product", "version", "os_name", F.explode(sigs).alias("sig"), items.alias("_items"))
    exploded = per_sig.select("day", "product", "version", "os_name", "sig", F.inline("_items"))
    keys = ["day", "product", "version", "os_name", "sig", "kind", "name", "item_version"]
    return exploded.groupBy(*keys).agg(F.count(F.lit(1)).alias("crashes"))


def _exact_gap_ok(sig_count, key_crashes, os_count, os_crashes, min_diff_percent: int) -> Column:
    """sig_count/key_crashes - os_count/os_crashes >= min_diff, exact for counts of up to 17 digits."""
    own, key, other, total = (F.col(c).cast("decimal(17,0)") for c in (sig_count, key_crashes, os_count, os_crashes))
    return (own * total - other * key) * F.lit(100).cast("decimal(3,0)") >= key * total * F.lit(min_diff_percent).cast("decimal(3,0)")


def _item_correlation(items: DataFrame, item_col: str, min_crashes: int, min_diff_percent: int) -> DataFrame:
    """Items over-represented in a key's crashes relative to its OS.

    `items` holds one row per (uuid, os_name, key, item) with each item once
    per crash, and one row per crash with item NULL carrying the totals.
    """
    per = items.groupBy("os_name", "key", item_col).agg(F.count(F.lit(1)).alias("sig_count"))
    return _correlation_from_counts(reuse(per), item_col, min_crashes, min_diff_percent)


def _correlation_from_counts(per: DataFrame, item_col: str, min_crashes: int, min_diff_percent: int) -> DataFrame:
    """The share test over counts per (os_name, key, item); item NULL rows hold the key totals.

    Key totals, OS baselines and OS totals are re-aggregations of these
    counts, so the crash rows are aggregated once.
    """
    key_totals = per.filter(F.col(item_col).isNull()).select("os_name", "key", F.col("sig_count").alias("key_crashes"))
    os_items = per.groupBy("os_name", item_col).agg(F.sum("sig_count").alias("os_count"))
    os_totals = os_items.filter(F.col(item_col).isNull()).select("os_name", F.col("os_count").alias("os_crashes"))
    big = key_totals.filter(F.col("key_crashes") >= min_crashes)
    hits = (
        per.filter(F.col(item_col).isNotNull())
        .join(big, ["os_name", "key"])
        .join(os_items.filter(F.col(item_col).isNotNull()), ["os_name", item_col])
        .join(os_totals, "os_name")
        .filter(_exact_gap_ok("sig_count", "key_crashes", "os_count", "os_crashes", min_diff_percent))
    )
    return hits.select(
        "os_name", "key", item_col, "sig_count",
        (F.col("sig_count") / F.col("key_crashes")).alias("sig_share"),
        (F.col("os_count") / F.col("os_crashes")).alias("os_share"),
        "key_crashes", "os_count", "os_crashes",
    )


def _numbered_hits(hits: DataFrame) -> DataFrame:
    """Hits (os_name, key, item, key_crashes, os_crashes) with their `place` among the hits of the same item on the OS."""
    return reuse(hits.withColumn("place", F.row_number().over(Window.partitionBy("os_name", "item").orderBy("key"))))


def _versions_seen(counts: DataFrame, hits: DataFrame) -> DataFrame:
    """(os_name, item, item_version, os_count, in_hits): each version once, with its crashes in the keys that have a hit.

    `counts` holds sig_count per (os_name, key, item, item_version).
    """
    placed = counts.join(hits.select("os_name", "key", "item", "place"), ["os_name", "key", "item"], "left")
    return placed.groupBy("os_name", "item", "item_version").agg(
        F.sum("sig_count").alias("os_count"),
        F.collect_list(F.when(F.col("place").isNotNull(), F.struct("place", "sig_count"))).alias("in_hits"))


def _hits_by_version(versions: DataFrame, hits: DataFrame) -> DataFrame:
    """Every hit with every version of its item seen on the OS: adds key, key_crashes, os_crashes and sig_count (0 if unseen in the key).

    There are as many rows as hits times versions. They are unfolded last, from
    one row per version, so nothing of that size is shuffled or sorted.
    """
    keys = hits.groupBy("os_name", "item", "os_crashes").agg(F.array_sort(F.collect_list(F.struct("place", "key", "key_crashes"))).alias("_keys"))
    # An item can have most of the versions, so its versions are dealt into parts.
    keys = keys.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(VERSION_PARTS - 1))))
    dealt = versions.withColumn("_part", F.pmod(F.xxhash64("item_version"), F.lit(VERSION_PARTS)).cast("int"))

    def pair(place: Column, sig_count: Column) -> Column:
        hit = F.get("_keys", place - 1)
        return F.struct(hit["key"].alias("key"), hit["key_crashes"].alias("key_crashes"), sig_count.cast("bigint").alias("sig_count"))

    unseen = F.array_except(F.sequence(F.lit(1), F.size("_keys")), F.col("in_hits.place"))
    pairs = F.concat(F.transform("in_hits", lambda h: pair(h["place"], h["sig_count"])), F.transform(unseen, lambda p: pair(p, F.lit(0))))
    return dealt.join(keys, ["os_name", "item", "_part"]).select(*versions.drop("in_hits").columns, "os_crashes", F.inline(pairs))


def _per_crash_items(d: DataFrame, items: Column, item_col: str) -> DataFrame:
    """One row per (crash, distinct item) plus one totals row per crash (item NULL)."""
    return d.select(
        "os_name", "key",
        F.explode(F.concat(F.array(F.lit(None).cast("string")), F.array_distinct(F.filter(items, lambda x: x.isNotNull())))).alias(item_col),
    )


def module_items(d: DataFrame) -> Column:
    return F.transform(F.filter(F.col("_mods"), lambda f: F.size(f) >= 2), lambda f: F.nullif(F.get(f, 1), F.lit("")))


def module_correlation(archive: DataFrame, min_crashes: int = 10, min_diff_percent: int = 5) -> DataFrame:
    """Modules whose share within a signature beats their share on the OS by at least `min_diff_percent` points."""
    d = docs_with_key(archive)
    out = _item_correlation(_per_crash_items(d, module_items(d), "module"), "module", min_crashes, min_diff_percent)
    return out.select("os_name", "key", "module", "sig_count", "sig_share", "os_share").orderBy(
        "os_name", "key", (F.col("sig_share") - F.col("os_share")).desc(), "module"
    )


def addon_correlation(archive: DataFrame, names: DataFrame | None = None, min_crashes: int = 10,
                      min_diff_percent: int = 5) -> DataFrame:
    """Add-ons over-represented in a signature's crashes, labelled from `names` (id, label) when given."""
    d = docs_with_key(archive)
    ids = F.transform(F.coalesce(F.col("addons"), F.array().cast("array<array<string>>")), lambda a: F.get(a, 0))
    out = _item_correlation(_per_crash_items(d, ids, "addon_id"), "addon_id", min_crashes, min_diff_percent)
    if names is not None:
        out = out.join(F.broadcast(names.select(F.col("id").alias("addon_id"), "label")), "addon_id", "left")
        label = F.coalesce(F.col("label"), F.col("addon_id"))
    else:
        label = F.col("addon_id")
    return out.select("os_name", "key", "addon_id", label.alias("label"), "sig_count", "sig_share", "os_share")


def core_count_correlation(archive: DataFrame, min_crashes: int = 10) -> DataFrame:
    """Share of each CPU family and core count within a signature against the OS, zero rows included.

    Every qualifying key is paired with its OS's (family, cores) baseline,
    which is bounded by hardware variety, not by crash volume.
    """
    d = docs_with_key(archive).select("os_name", "key", cpu_family().alias("family"), cpu_cores().alias("cores"))
    per = reuse(d.groupBy("os_name", "key", "family", "cores").agg(F.count(F.lit(1)).alias("n")))
    key_totals = per.groupBy("os_name", "key").agg(F.sum("n").alias("key_crashes")).filter(F.col("key_crashes") >= min_crashes)
    os_items = per.groupBy("os_name", "family", "cores").agg(F.sum("n").alias("os_count"))
    os_totals = os_items.groupBy("os_name").agg(F.sum("os_count").alias("os_crashes"))
    grid = key_totals.join(os_items, "os_name")
    out = (
        grid.join(per, ["os_name", "key", "family", "cores"], "left")
        .join(os_totals, "os_name")
        .select(
            "os_name", "key", "family", "cores",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("sig_count"),
            (F.coalesce("n", F.lit(0)) / F.col("key_crashes")).alias("sig_share"),
            (F.col("os_count") / F.col("os_crashes")).alias("os_share"),
        )
    )
    return out


def version_correlation(archive: DataFrame, min_crashes: int = 10, min_diff_percent: int = 5) -> DataFrame:
    """For each over-represented module, both shares of every version of it seen on that OS.

    One pass counts, per crash, its total, each distinct module and each
    distinct (module, version); the module test and the version shares are
    both derived from those counts.
    """
    d = docs_with_key(archive)
    windows = F.col("os_name") == "Windows NT"
    mods = F.filter(F.col("_mods"), lambda f: (F.size(f) >= 2) & (F.get(f, 1) != ""))

    def item(kind: str, module, version) -> Column:
        return F.named_struct(F.lit("kind"), F.lit(kind), F.lit("module"), module, F.lit("module_version"), version)

    none = F.lit(None).cast("string")
    items = F.concat(
        F.array(item("total", none, none)),
        F.array_distinct(F.transform(mods, lambda f: item("module", F.get(f, 1), none))),
        F.array_distinct(F.transform(mods, lambda f: item("version", F.get(f, 1), module_version(f, F.col("os_name"), windows)))),
    )
    per = reuse(
        d.select("os_name", "key", F.explode(items).alias("i")).select("os_name", "key", "i.*")
        .groupBy("os_name", "key", "kind", "module", "module_version").agg(F.count(F.lit(1)).alias("sig_count"))
    )
    module_counts = per.filter(F.col("kind") != "version").select("os_name", "key", "module", "sig_count")
    hits = _numbered_hits(_correlation_from_counts(module_counts, "module", min_crashes, min_diff_percent).select(
        "os_name", "key", F.col("module").alias("item"), "key_crashes", "os_crashes"))
    counts = per.filter(F.col("kind") == "version").select(
        "os_name", "key", F.col("module").alias("item"), F.col("module_version").alias("item_version"), "sig_count")
    return _hits_by_version(_versions_seen(counts, hits), hits).select(
        "os_name", "key", F.col("item").alias("module"), F.col("item_version").alias("module_version"), "sig_count",
        (F.col("sig_count") / F.col("key_crashes")).alias("sig_share"),
        (F.col("os_count") / F.col("os_crashes")).alias("os_share"),
    )


def condensed_key() -> Column:
    """The crash key with signatures like `hang | module.dll@0x1f` condensed to `module.dll`."""
    module = F.regexp_extract("signature", r"(\S+)@0x[0-9a-fA-F]+$", 1)
    return crash_key_of(F.when(module != "", module).otherwise(F.col("signature")))


def correlations_by_os_version(archive: DataFrame, labels: DataFrame, min_crashes: int = 10, min_diff_percent: int = 5) -> DataFrame:
    """Modules and add-ons over-represented in a condensed signature on one OS version, with every version of the item seen there.

    `labels` (feature, kind, label) names add-ons by id and Mac modules by debug
    id. The archive is parsed once and reduced to counts per OS version, key and
    item; both the test and the version shares come from those counts.
    """
    os = F.when(F.col("os_name") == "Linux", "Linux").otherwise(
        F.concat("os_name", F.lit(" "), F.coalesce("os_version", F.lit("Unknown OS Version"))))
    d = processed_docs(archive).select(
        os.alias("os"), condensed_key().alias("key"), (F.col("os_name") == "Windows NT").alias("_windows"), "addons", module_lines().alias("_mods"))

    def item(kind: str, name: Column, version: Column) -> Column:
        return F.named_struct(F.lit("kind"), F.lit(kind), F.lit("item"), name, F.lit("item_version"), version)

    versions = F.array_distinct(F.concat(
        F.transform(F.filter("_mods", lambda f: F.get(f, 1) != ""), lambda f: item("module", F.get(f, 1), module_version(f, None, F.col("_windows")))),
        F.transform(F.filter(F.coalesce("addons", F.array().cast("array<array<string>>")), lambda a: F.get(a, 0).isNotNull()),
                    lambda a: item("addon", F.get(a, 0), F.coalesce(F.get(a, 1), F.lit("")))),
    ))
    names = F.array_distinct(F.transform("_versions", lambda v: F.concat_ws(SEP, v["kind"], v["item"])))
    d = d.withColumn("_versions", versions).select("os", "key", "_versions", F.concat(F.array(F.lit(None).cast("string")), names).alias("_names"))
    # One row per crash and name (NULL for the crash itself), and one per crash, name and version.
    counted = F.concat(
        F.transform("_names", lambda n: F.struct(n.alias("name"), F.lit(False).alias("versioned"), F.lit(None).cast("string").alias("item_version"))),
        F.transform("_versions", lambda v: F.struct(
            F.concat_ws(SEP, v["kind"], v["item"]).alias("name"), F.lit(True).alias("versioned"), v["item_version"].alias("item_version"))))
    per = reuse(d.select("os", "key", F.explode(counted).alias("_c")).groupBy("os", "key", "_c.name", "_c.versioned", "_c.item_version")
                .agg(F.count(F.lit(1)).alias("sig_count")))
    per = per.withColumnsRenamed({"os": "os_name", "name": "item"})
    hits = _numbered_hits(_correlation_from_counts(
        per.where("not versioned").select("os_name", "key", "item", "sig_count"), "item", min_crashes, min_diff_percent,
    ).select("os_name", "key", "item", "key_crashes", "os_crashes"))
    parts = F.split("item", SEP, 2)
    seen = _versions_seen(per.where("versioned").drop("versioned"), hits).withColumns({"_type": parts[0], "_name": parts[1]})
    feature = F.when(F.col("_type") == "addon", F.col("_name")).when(F.col("os_name").startswith("Mac OS X "), F.col("item_version"))
    label_kind = F.when(F.col("_type") == "addon", "addon").otherwise("debug_id")
    names = labels.select(F.col("feature").alias("_feature"), F.col("kind").alias("_kind"), "label")
    labelled = seen.join(names, (feature == F.col("_feature")) & (label_kind == F.col("_kind")), "left").drop("_feature", "_kind")
    return _hits_by_version(labelled, hits).select(
        F.col("os_name").alias("os"), "key", F.col("_type").alias("kind"), F.col("_name").alias("item"), "item_version", "label", "sig_count",
        (F.col("sig_count") / F.col("key_crashes")).alias("sig_share"),
        "os_count", (F.col("os_count") / F.col("os_crashes")).alias("os_share"))


def correlation_report(archive: DataFrame, day: str, product: str, version: str, os_name: str,
                       signature: str | None = None, top: int = 300, min_crashes: int = 10) -> DataFrame:
    """One nested row per signature key (one given key, or the `top` busiest) for a day, product, version and OS:
    cores, modules and add-ons with both shares, each list sorted by share gap."""
    d = docs_with_key(archive).filter(
        (F.col("day") == F.lit(day).cast("date")) & (F.col("product") == product) & (F.col("version") == version)
        & (F.col("os_name") == os_name)
    )
    keys = d.groupBy("key").agg(F.count(F.lit(1)).alias("crashes"))
    if signature is not None:
        keys = keys.filter(F.col("key").startswith(signature))
    keys = keys.orderBy(F.col("crashes").desc(), "key").limit(top)
    scope = d.select("uuid", "processed_json", "raw_dump_size")
    scoped = docs_with_key(scope)
    mods = _item_correlation(_per_crash_items(scoped, module_items(scoped), "module"), "module", min_crashes, 0)
    cores = core_count_correlation(scope, min_crashes)
    addons = addon_correlation(scope, None, min_crashes, 0)

    def nested(df: DataFrame, name: str, fields: list[str]) -> DataFrame:
        gap = (F.col("sig_share") - F.col("os_share")).alias("gap")
        return df.join(keys.select("key"), "key", "left_semi").groupBy("key").agg(
            F.sort_array(F.collect_list(F.struct(gap, *fields, "sig_share", "os_share")), asc=False).alias(name)
        )

    return (
        keys.join(nested(cores, "cores", ["family", "cores"]), "key", "left")
        .join(nested(mods, "modules", ["module"]), "key", "left")
        .join(nested(addons, "addons", ["addon_id"]), "key", "left")
        .select(F.lit(day).cast("date").alias("day"), F.lit(product).alias("product"), F.lit(version).alias("version"),
                F.lit(os_name).alias("os_name"), "key", "crashes", "cores", "modules", "addons")
    )


# ---------------------------------------------------------------- module and frame lists


def module_list(archive: DataFrame, product: str, os_name: str) -> DataFrame:
    d = processed_docs(archive).filter((F.col("product") == product) & (F.col("os_name") == os_name))
    m = d.select(F.explode(module_lines()).alias("f")).select(
        F.get("f", 1).alias("filename"), F.get("f", 3).alias("debug_file"), F.get("f", 4).alias("debug_id")
    )
    return (
        m.filter(F.col("debug_file").isNotNull() & (F.col("debug_file") != "") & F.col("debug_id").isNotNull() & (F.col("debug_id") != ""))
        .distinct()
        .orderBy("filename", "debug_file", "debug_id")
    )


def frame_frequency(archive: DataFrame, product: str) -> DataFrame:
    d = processed_docs(archive).filter(F.col("product") == product)
    f = d.select(F.inline(frame_structs("dump"))).filter(F.col("function").isNotNull())
    return f.groupBy("function").agg(F.count(F.lit(1)).alias("occurrences"))


def module_adoption(archive: DataFrame, prefix: str = "d2d") -> DataFrame:
    """Crashes by the first loaded module whose file starts with `prefix` (any case), else `no_module`."""
    d = processed_docs(archive).withColumn("_mods", module_lines())
    first = F.get(F.filter(F.col("_mods"), lambda f: F.lower(F.get(f, 1)).startswith(prefix.lower())), 0)
    return d.select("day", "product", "version", F.coalesce(F.get(first, 1), F.lit("no_module")).alias("module")).groupBy(
        "day", "product", "version", "module"
    ).agg(F.count(F.lit(1)).alias("crashes"))


# ---------------------------------------------------------------- clustering features


def crash_features(archive: DataFrame) -> DataFrame:
    """Per readable document: uuid, signature label and its lower-cased features, one per occurrence."""
    d = processed_docs(archive).withColumn("_headers", header_fields("dump"))
    windows = F.lower(F.col("os_name")).startswith("win")
    addons = F.transform(
        F.coalesce(F.col("addons"), F.array().cast("array<array<string>>")),
        lambda a: F.concat(F.coalesce(F.get(a, 0), F.lit("")), F.lit(SEP), F.coalesce(F.get(a, 1), F.lit(""))),
    )
    cpus = F.transform(
        F.filter(F.col("_headers"), lambda f: F.get(f, 0) == "CPU"),
        lambda f: F.concat(F.coalesce(F.get(f, 1), F.lit("")), F.lit(" with "), F.coalesce(F.get(f, 3), F.lit("")), F.lit(" cores")),
    )
    mods = F.transform(
        F.filter(F.col("_headers"), lambda f: F.get(f, 0) == "Module"),
        lambda f: F.concat(
            F.coalesce(F.get(f, 1), F.lit("")), F.lit(SEP),
            F.coalesce(F.when(windows, F.get(f, 2)).otherwise(F.get(f, 4)), F.lit("")),
        ),
    )
    sig = F.col("signature")
    label = F.when(sig.isNull() | (F.trim(F.regexp_replace(sig, r"\s", " ")) == ""), F.lit("NO_SIGNATURE")).otherwise(sig)
    return d.select(
        F.col("uuid"), label.alias("label"), F.transform(F.concat(addons, cpus, mods), lambda x: F.lower(x)).alias("features")
    )


def feature_index(features: DataFrame) -> DataFrame:
    """Vocabulary with occurrence counts and a 1-based index (most frequent first, then by code point).

    The index is a global position from a range-partitioned sort of the
    vocabulary, so no single task numbers every feature.
    """
    vocab = features.select(F.explode("features").alias("feature")).groupBy("feature").agg(F.count(F.lit(1)).alias("occurrences"))
    ranked = global_row_index(vocab, [], [F.col("occurrences").desc(), F.col("feature").cast("binary")])
    return ranked.select((F.col("_rn") + 1).cast("int").alias("idx"), "feature", "occurrences")


def feature_matrix(features: DataFrame, index: DataFrame) -> DataFrame:
    """Per crash: label and the sorted vocabulary indices of its features; unknown features are dropped."""
    ex = features.select("uuid", F.explode("features").alias("feature"))
    idx = ex.join(index.select("feature", "idx"), "feature").groupBy("uuid").agg(F.array_sort(F.collect_list("idx")).alias("features"))
    return features.select("uuid", "label").join(idx, "uuid", "left").select(
        "uuid", "label", F.coalesce("features", F.array().cast("array<int>")).alias("features")
    )


# ---------------------------------------------------------------- sizes


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float], names: list[str],
                    group_aggs: dict | None = None) -> DataFrame:
    """Exact quantiles by linear interpolation at position p*(n-1) of the sorted values.

    Positions come from `global_row_index`, a range-partitioned sort, so a
    group holding a large share of all rows is spread over many tasks; only
    the few rows at the needed positions are kept.  `group_aggs` (name ->
    aggregate column) are grouped aggregates over the same sorted copy.
    """
    ranked = global_row_index(df.select(*keys, value), keys, [F.col(value)])
    needed = F.lit(False)
    for p in probs:
        pos = F.lit(p) * (F.col("_n") - 1)
        needed = needed | (F.col("_rn") == F.floor(pos)) | (F.col("_rn") == F.ceil(pos))
    picked = ranked.filter(needed)
    aggs = []
    for p, name in zip(probs, names):
        pos = F.lit(p) * (F.col("_n") - 1)
        lo = F.max(F.when(F.col("_rn") == F.floor(pos), F.col(value)))
        hi = F.max(F.when(F.col("_rn") == F.ceil(pos), F.col(value)))
        frac = F.max(pos - F.floor(pos))
        aggs.append((lo + (hi - lo) * frac).cast("double").alias(name))
    q = picked.groupBy(*keys).agg(F.first("_n").alias("_n"), *aggs)
    if not group_aggs:
        return q
    # Read from the sorted copy, so the input is parsed once.
    extra = ranked.groupBy(*keys).agg(*[agg.alias(name) for name, agg in group_aggs.items()])
    cond = None
    e = extra.select(*[F.col(k).alias(f"_e_{k}") for k in keys], *group_aggs)
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_e_{k}"))
        cond = c if cond is None else cond & c
    return q.join(e, cond).drop(*[f"_e_{k}" for k in keys])


def _sizes(archive: DataFrame, readable_only: bool) -> DataFrame:
    if readable_only:
        d = processed_docs(archive)
        base = d.select("uuid", "day", "product", "version", "raw_dump_size", "processed_size")
    else:
        from crashflow.functions.common import uuid_date

        base = archive.select(
            "uuid", uuid_date("uuid").alias("day"), F.lit(None).cast("string").alias("product"),
            F.lit(None).cast("string").alias("version"), "raw_dump_size",
            F.octet_length("processed_json").cast("bigint").alias("processed_size"),
        ).filter(F.col("day").isNotNull())
    return base.select(
        "uuid", "day", "product", "version",
        F.explode(F.array(
            F.struct(F.lit("raw").alias("kind"), F.col("raw_dump_size").alias("size")),
            F.struct(F.lit("processed").alias("kind"), F.col("processed_size").alias("size")),
        )).alias("k"),
    ).select("uuid", "day", "product", "version", "k.kind", "k.size")


def dump_size_trends(archive: DataFrame) -> DataFrame:
    """Per day, product, version and kind: crashes, exact median and total bytes, in one pass."""
    s = _sizes(archive, True)
    keys = ["day", "product", "version", "kind"]
    q = exact_quantiles(s, keys, "size", [0.5], ["median_bytes"], {"total_bytes": F.sum("size")})
    return q.select(*keys, F.col("_n").alias("crashes"), "median_bytes", F.col("total_bytes").cast("bigint").alias("total_bytes"))


OVER_20_MIB = 20 * 1024 * 1024


def dump_size_distribution(archive: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per crash day and kind: n, min, max, mean and exact quartiles; plus the rows over 20 MiB."""
    s = _sizes(archive, False)
    keys = ["day", "kind"]
    q = exact_quantiles(
        s, keys, "size", [0.25, 0.5, 0.75], ["q1_bytes", "median_bytes", "q3_bytes"],
        {
            "min_bytes": F.min("size"),
            "max_bytes": F.max("size"),
            "mean_bytes": F.avg("size"),
            "over_20mib": F.sum(F.when(F.col("size") > OVER_20_MIB, 1).otherwise(0)),
        },
    )
    out = q.select(
        "day", "kind", F.col("_n").alias("n"), F.col("min_bytes").cast("bigint").alias("min_bytes"),
        F.col("max_bytes").cast("bigint").alias("max_bytes"), "mean_bytes", "q1_bytes", "median_bytes", "q3_bytes",
        F.col("over_20mib").cast("bigint").alias("over_20mib"),
    )
    big = s.filter(F.col("size") > OVER_20_MIB).select("uuid", "day", "kind", "size")
    return out, big


def dump_size_quantiles_approx(archive: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate raw-size quartiles per day and product with bounded memory (rank error about 1/accuracy)."""
    d = processed_docs(archive)
    return d.groupBy("day", "product").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("raw_dump_size", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    ).select("day", "product", "n", F.get("_q", 0).alias("q1_bytes"), F.get("_q", 1).alias("median_bytes"), F.get("_q", 2).alias("q3_bytes"))


def threads_vs_dump_size(archive: DataFrame) -> DataFrame:
    """Per thread count: crashes and the spread of raw dump size in KiB."""
    d = processed_docs(archive)
    threads = F.size(F.array_distinct(F.transform(frame_structs("dump"), lambda fr: fr["thread"])))
    s = d.select(threads.cast("int").alias("threads"), (F.col("raw_dump_size") / 1024.0).alias("kib"))
    return s.groupBy("threads").agg(
        F.count(F.lit(1)).alias("crashes"), F.min("kib").alias("min_kib"), F.max("kib").alias("max_kib"), F.avg("kib").alias("mean_kib")
    )
