"""Sampling and lookup of individual crashes."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashflow.functions.common import in_range, md5_bucket


def sample_crashes(reports: DataFrame, days: list[str], n: int, seed: str) -> DataFrame:
    """Exactly `n` crashes of the given days (all if fewer), chosen by a seeded hash so reruns agree.

    The order is md5(seed || uuid || id) then id; `orderBy().limit()` is a
    distributed top-n, so no partition holds more than `n` rows.
    """
    # The plain range reaches the scan; the exact days are picked from what it returns.
    after = str(date.fromisoformat(max(days)) + timedelta(days=1)) if days else None
    cand = reports.filter(in_range("date_processed", min(days, default=None), after)).filter(F.to_date("date_processed").isin(*[F.lit(d).cast("date") for d in days]))
    return cand.withColumn("_h", md5_bucket(F.lit(seed), "uuid", "id")).orderBy("_h", "id").limit(n).drop("_h")


def strip_id_prefix(ids: DataFrame, prefix: str = "bp-") -> DataFrame:
    return ids.select(F.regexp_replace("uuid", "^" + prefix, "").alias("uuid"))


def fetch_crashes(reports: DataFrame, ids: DataFrame, addons: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Reports for a table of crash ids, with their add-ons and the crash each duplicates.

    The id list is a semi join on uuid; a short list is broadcast by the
    adaptive planner, so the report table is scanned once without a shuffle.
    """
    wanted = ids.select("uuid").distinct()
    found = reports.join(wanted, ["uuid"], "left_semi")
    per_crash = addons.groupBy("uuid").agg(
        F.array_sort(F.collect_list(F.struct("pos", "extension_id", "extension_version"))).alias("addons")
    )
    return (
        found
        .join(per_crash, "uuid", "left")
        .join(duplicates.select("uuid", "duplicate_of"), "uuid", "left")
    )
