"""Load the crash tables of a data folder.

Every table is one Parquet dataset named `<folder>/<table>.parquet`.  Reads
are lazy, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CRASH_TABLES = (
    "crash_reports",
    "processed_crashes",
    "raw_crashes",
    "processor_jobs",
    "release_builds",
    "product_versions",
    "adu_counts",
    "bug_feed",
    "known_bugs",
    "bug_links",
    "email_contacts",
    "top_sites",
    "email_campaigns",
    "campaign_contacts",
    "build_files",
    "feature_labels",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Attribute access to the tables of one folder: `Tables(spark, d).crash_reports`.

    The tables hold zone-less UTC times; the session time zone is set to UTC
    so conversions between zone-less and zoned timestamps keep the clock time.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
            spark.conf.set("spark.sql.session.timeZone", "UTC")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
