"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashflow.session import scratch_path

# A word is a run of bytes other than the space and the controls \t \n \v \f \r.
WORD = r"[^\x20\x09-\x0D]+"

# A name that no table is expected to use for a column of its own.
ROW = "_source_row"


def read_documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes `df` once to the shared folder and returns a DataFrame that reads the files.

    Later steps then start from files that every executor can read, so a lost
    executor costs no more than the tasks it was running, and Spark knows the
    table's size when it chooses a join.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)  # mostly text, which takes a third less room than by default
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once per row, also where `body` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def with_results(df: DataFrame, **results: Column) -> DataFrame:
    """The caller's columns plus the results; a result replaces a caller's column of the same name."""
    taken = {name.lower() for name in results}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]
    return df.select(*kept, *[value.alias(name) for name, value in results.items()])
