"""Raw submissions: annotations JSON, stand-in dump bytes and stack-walk text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType, TimestampNTZType

from crashflow.functions.common import in_range
from crashflow.functions.stack import parse_meta

RAW_SCHEMA = StructType(
    [
        StructField("uuid", StringType()),
        StructField("submitted", TimestampNTZType()),
        StructField("meta_json", StringType()),
        StructField("dump", BinaryType()),
        StructField("stackwalk", StringType()),
    ]
)


def load_raw(spark: SparkSession, path: str) -> DataFrame:
    """Raw submissions with the declared schema; nothing is inferred."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_raw_crashes(raw: DataFrame, start: str, end: str, observation: Observation | None = None) -> DataFrame:
    """Submissions of `[start, end)` as typed rows: annotations map, dump length, stack text, `bad` flag.

    Unreadable annotations give a NULL map and `bad = true`; their number is
    the `unreadable` metric of `observation` when one is given.
    """
    r = raw.filter(in_range("submitted", start, end)).select(
        "uuid",
        "submitted",
        parse_meta("meta_json").alias("meta"),
        F.octet_length("dump").cast("bigint").alias("dump_bytes"),
        "stackwalk",
    ).withColumn("bad", F.col("meta").isNull())
    if observation is not None:
        r = r.observe(observation, F.count_if(F.col("bad")).alias("unreadable"), F.count(F.lit(1)).alias("rows"))
    return r
