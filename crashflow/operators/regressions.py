"""What changed: the nightly build a crash first appeared in, and the signatures that new rules would rename."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashflow.functions.common import col_, empty_to_null, reuse
from crashflow.functions.signatures import DEFAULT_RULES, SignatureRules
from crashflow.operators.processing import crash_signatures
from crashflow.sources.processed import processed_docs


def full_build_day(build="build") -> Column:
    """The day of a build id of 14 digits, NULL for any other text."""
    c = col_(build).cast("string")
    return F.when(c.rlike(r"^[0-9]{14}\z"), F.try_to_date(F.substring(c, 1, 8), "yyyyMMdd"))


def regression_ranges(reports: DataFrame, builds: DataFrame) -> DataFrame:
    """Per product, version and signature: the first nightly build day that crashed and the last build day before it.

    The change at fault lies between the two. `good_crashes` tells how many
    crashes of any kind the good day had: with few of them, the signature may
    only have been missed there. The build days of a version are few, so they
    travel as one array beside each signature instead of a range join.
    """
    nightly = builds.where(F.lower("build_type") == "nightly").select(
        F.lower("product_name").alias("product"), "version", full_build_day("build_id").alias("day")
    ).where("day is not null").groupBy("product", "version").agg(F.collect_set("day").alias("days"))
    r = reports.select(F.lower("product").alias("product"), "version", "signature", "uuid", full_build_day().alias("day"))
    r = r.join(nightly.select("product", "version"), ["product", "version"], "left_semi")
    seen = r.where("signature <> ''").groupBy("product", "version", "signature").agg(
        F.min("day").alias("bad_day"), F.count_distinct("uuid").alias("crashes")).where("bad_day is not null")
    per_day = r.where("day is not null").groupBy("product", "version", F.col("day").alias("good_day")).agg(
        F.count_distinct("uuid").alias("good_crashes"))
    good_day = F.array_max(F.filter("days", lambda d: d < F.col("bad_day")))
    ranges = seen.join(nightly, ["product", "version"]).withColumn("good_day", good_day)
    return ranges.join(per_day, ["product", "version", "good_day"], "left").select(
        "product", "version", "signature", "bad_day", "good_day", "crashes", F.coalesce("good_crashes", F.lit(0)).alias("good_crashes"))


def resigned_crashes(archive: DataFrame, rules: SignatureRules = DEFAULT_RULES) -> DataFrame:
    """Every readable archived crash with its stored signature and the one that `rules` give its dump."""
    docs = processed_docs(archive).select(
        "uuid", F.col("signature").alias("old_signature"), F.col("dump").alias("stackwalk"), F.col("doc.hangid").alias("hangid"))
    signed = crash_signatures(docs, rules, empty_to_null("hangid").isNotNull())
    return signed.select("uuid", "old_signature", F.col("signature").alias("new_signature"))


def signature_changes(archive: DataFrame, changes_path: str, rules: SignatureRules = DEFAULT_RULES) -> DataFrame:
    """Which stored signatures would change into which under `rules`, and for how many crashes.

    The new signature of every changed crash is written to `changes_path`, ready
    to be applied. `old_crashes` counts all crashes of the old signature, so it
    exceeds `crashes` where only a part of them moves.
    """
    signed = reuse(resigned_crashes(archive, rules))
    changed = ~F.col("old_signature").eqNullSafe(F.col("new_signature"))
    signed.where(changed).select("uuid", "new_signature").write.mode("overwrite").parquet(changes_path)
    pairs = signed.groupBy("old_signature", "new_signature").agg(F.count(F.lit(1)).alias("crashes"))
    return pairs.withColumn("old_crashes", F.sum("crashes").over(Window.partitionBy("old_signature"))).where(changed)
