"""Bug-tracker feed: bracketed crash signatures per bug."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# `[@ signature ]` groups; a `[@` that is not closed before the next `[@` or the end is ignored.
SIGNATURE_GROUP = r"\[@((?:(?!\[@)[^\]])*)\]"

BUG_CSV_SCHEMA = StructType(
    [
        StructField("bug_id", LongType()),
        StructField("bug_status", StringType()),
        StructField("resolution", StringType()),
        StructField("short_desc", StringType()),
        StructField("cf_crash_signature", StringType()),
    ]
)


def bracketed_signatures(text) -> Column:
    """Sorted distinct trimmed signatures inside `[@ … ]` groups; NULL text gives an empty array."""
    c = F.col(text) if isinstance(text, str) else text
    found = F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(SIGNATURE_GROUP), 1)
    trimmed = F.transform(found, lambda s: F.regexp_replace(s, r"^\s+|\s+$", ""))
    return F.array_sort(F.array_distinct(F.filter(trimmed, lambda s: s != "")))


def read_bug_feed(feed: DataFrame) -> DataFrame:
    """One row per bug with its distinct bracketed signatures."""
    return feed.select("bug_id", "bug_status", "resolution", "short_desc",
                       bracketed_signatures("cf_crash_signature").alias("signatures"))


def load_bug_csv(spark: SparkSession, path: str) -> DataFrame:
    """A bug-tracker CSV export; quoted fields may span lines."""
    return spark.read.schema(BUG_CSV_SCHEMA).option("header", True).option("multiLine", True).option("escape", '"').csv(path)
