"""Release feed to the stored build list, and builds read from the files of a build server."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashflow.functions.common import reuse


def stored_builds(feed: DataFrame, versions: DataFrame) -> DataFrame:
    """Builds already stored: feed rows of catalogue versions (product and release version, any case)."""
    pv = (
        versions.select(F.lower("product_name").alias("_p"), F.lower("release_version").alias("_v")).distinct()
    )
    return (
        feed.join(pv, (F.lower(feed.product_name) == pv._p) & (F.lower(feed.version) == pv._v), "left_semi")
        .select(F.lower("product_name").alias("product"), "version", "platform", "build_id")
        .distinct()
    )


def ingest_builds(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Feed builds missing from `stored`, one row per (product, version, platform, build id)."""
    rows = feed.select(
        F.lower("product_name").alias("product"), "version", "platform", "build_id", F.lower("build_type").alias("build_type")
    )
    key = ["product", "version", "platform", "build_id"]
    new = rows.join(stored.select(*key), key, "left_anti")
    return new.groupBy(*key).agg(F.min("build_type").alias("build_type"))


# ---------------------------------------------------------------- files of the build server

PLATFORMS = ("win32", "macosx", "linux-i686", "linux-x86_64")
_CANDIDATE = r"^([^/]+)/nightly/([^/]+)-candidates/(build[^/]*)/"


def read_build_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(builds, skipped) of the files fetched from a build server, told apart by their path.

    A nightly's text file names its build id and the addresses of its
    changesets. A candidate's info file names its build id; of a candidate built
    several times, only the last build folder counts, whichever files it holds.
    `skipped` has path and reason for all other files.
    """
    platforms = "|".join(PLATFORMS)
    nightly = rf"^([^/]+)/nightly/latest-[^/]+/\1-(.+)\.en-US\.({platforms})\.txt$"
    info = rf"{_CANDIDATE}({platforms})_info\.txt$"

    def part(pattern: str, group: int) -> F.Column:
        return F.regexp_extract("path", pattern, group)

    candidate = F.when(part(_CANDIDATE, 1) != "", F.concat_ws("/", part(_CANDIDATE, 1), part(_CANDIDATE, 2)))
    named = files.select("path", "content", candidate.alias("_candidate"), part(_CANDIDATE, 3).alias("_folder"))
    last = named.where("_candidate is not null").groupBy("_candidate").agg(F.max("_folder").alias("_last"))
    version = part(info, 2)
    beta = F.regexp_extract(version, r"^.+b(\d+)$", 1)
    words = F.filter(F.split(F.coalesce("content", F.lit("")), r"\s+"), lambda w: w != "")
    is_nightly, is_info = F.col("path").rlike(nightly), F.col("path").rlike(info)
    build_id = F.when(is_nightly, F.get(words, 0)).otherwise(F.regexp_extract(F.coalesce("content", F.lit("")), r"(?m)^\s*buildID=(\d+)\s*$", 1))
    urls = F.filter(F.slice(words, 2, 1_000_000), lambda w: w.contains("://"))
    parsed = named.join(last, "_candidate", "left").select(
        "path",
        F.when(is_nightly, part(nightly, 1)).otherwise(part(info, 1)).alias("product"),
        F.when(is_nightly, part(nightly, 2)).when(beta != "", F.regexp_replace(version, r"b\d+$", "")).otherwise(version).alias("version"),
        F.when(is_nightly, part(nightly, 3)).otherwise(part(info, 4)).alias("platform"),
        F.when(build_id.rlike(r"^[0-9]+$"), build_id.try_cast("bigint")).alias("build_id"),
        F.when(is_nightly, "Nightly").when(beta != "", "Beta").otherwise("Release").alias("build_type"),
        F.when(~is_nightly & (beta != ""), beta.try_cast("int")).alias("beta_number"),
        F.when(is_nightly, F.transform(urls, lambda u: F.element_at(F.split(F.rtrim(u, F.lit("/")), "/"), -1)))
        .otherwise(F.array().cast("array<string>")).alias("changesets"),
        F.when(~is_nightly & ~is_info, "not a build description")
        .when(is_info & (F.col("_folder") < F.col("_last")), "built again later").alias("_other"),
    ).withColumn("reason", F.coalesce("_other", F.when(F.col("build_id").isNull(), "no build id"))).drop("_other")
    return parsed.where("reason is null").drop("reason"), parsed.where("reason is not null").select("path", "reason")


def missing_builds(builds: DataFrame, stored: DataFrame) -> DataFrame:
    """Builds that the stored release feed lacks.

    Product and type compare ignoring case. Nightlies are told apart by product,
    version, platform and build id, other builds by type and beta number too.
    """
    known = stored.select(
        F.lower("product_name").alias("_p"), F.col("version").alias("_v"), F.col("platform").alias("_f"), F.col("build_id").alias("_id"),
        F.lower("build_type").alias("_t"), F.col("beta_number").alias("_b")).distinct()
    same = (F.lower("product") == F.col("_p")) & (F.col("version") == F.col("_v")) & (F.col("platform") == F.col("_f")) & (F.col("build_id") == F.col("_id"))
    typed = (F.lower("build_type") == F.col("_t")) & F.col("beta_number").eqNullSafe(F.col("_b"))
    return builds.join(known, same & ((F.col("build_type") == "Nightly") | typed), "left_anti")


def import_builds(spark: SparkSession, files: DataFrame, feed_path: str, skipped_path: str) -> DataFrame:
    """Adds the builds described by `files` to the release feed stored at `feed_path`; returns the added ones.

    A second run over the same files adds nothing. Skipped files and their
    reasons replace what is stored at `skipped_path`.
    """
    builds, skipped = read_build_files(files)
    skipped.write.mode("overwrite").parquet(skipped_path)
    stored = spark.read.parquet(feed_path)
    new = reuse(missing_builds(builds, stored))
    branch = F.regexp_extract("path", r"/nightly/latest-([^/]+)/", 1)
    row = new.withColumn("product_name", F.col("product")).withColumn(
        "repository", F.when(branch != "", branch).otherwise(F.concat(F.lower("build_type"), F.lit("-candidates"))))
    row.select(*[F.col(c).cast(t) for c, t in stored.dtypes]).write.mode("append").parquet(feed_path)
    return new
