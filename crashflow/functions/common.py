"""Small column expressions used across operators."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c) -> Column:
    c = col_(c)
    return F.when(c == "", F.lit(None)).otherwise(c)


def blank_to_null(c) -> Column:
    c = col_(c)
    return F.when(F.trim(c) == "", F.lit(None)).otherwise(c)


def cap(c, n: int) -> Column:
    return F.substring(col_(c), 1, n)


def os_short(os_name="os_name") -> Column:
    """`win`, `mac` or `lin` by the OS name's prefix, else NULL."""
    c = col_(os_name)
    return (
        F.when(c.startswith("Windows"), F.lit("win"))
        .when(c.startswith("Mac"), F.lit("mac"))
        .when(c.startswith("Linux"), F.lit("lin"))
    )


def channel_of(release_channel="release_channel") -> Column:
    """Catalogue channel of a report: Beta, Aurora, Nightly, or Release for anything else."""
    c = F.lower(col_(release_channel))
    return (
        F.when(c == "beta", F.lit("Beta"))
        .when(c == "aurora", F.lit("Aurora"))
        .when(c.like("nightly%"), F.lit("Nightly"))
        .otherwise(F.lit("Release"))
    )


def is_browser(process_type="process_type") -> Column:
    c = col_(process_type)
    return c.isNull() | (c == "")


def build_number(build="build") -> Column:
    """A build id as a number, NULL when it is not all digits."""
    c = col_(build)
    return F.when(c.rlike("^[0-9]{1,18}$"), c.try_cast("bigint"))


def build_day(build="build") -> Column:
    """The yyyyMMdd date at the start of a build id, NULL if invalid."""
    head = F.substring(col_(build), 1, 8)
    return F.when(head.rlike("^[0-9]{8}$"), F.try_to_date(head, "yyyyMMdd"))


def build_id_day(build_id="build_id") -> Column:
    return F.try_to_date(F.substring(col_(build_id).cast("string"), 1, 8), "yyyyMMdd")


def uuid_date(uuid="uuid") -> Column:
    """The submission date stored in the last six characters (yyMMdd) of a crash id."""
    tail = F.substring(col_(uuid), -6, 6)
    return F.when(tail.rlike("^[0-9]{6}$"), F.try_to_date(F.concat(F.lit("20"), tail), "yyyyMMdd"))


def day_of(ts="date_processed") -> Column:
    return F.to_date(col_(ts))


def ts_lit(text: str) -> Column:
    """A zone-less timestamp literal such as '2026-03-01' or '2026-03-01 12:00:00'."""
    return F.lit(text).cast("timestamp_ntz")


def date_lit(text: str) -> Column:
    return F.lit(text).cast("date")


def in_range(ts, start: str | None, end: str | None) -> Column:
    """Half-open `[start, end)` on a timestamp column; a missing end leaves that side open."""
    c = col_(ts)
    bounds = ([c >= ts_lit(start)] if start else []) + ([c < ts_lit(end)] if end else [])
    return reduce(and_, bounds, F.lit(True)) if len(bounds) != 1 else bounds[0]


def md5_bucket(*parts) -> Column:
    """The first 8 hex digits of md5 over the concatenated parts, as an unsigned integer."""
    return F.conv(F.substring(F.md5(F.concat(*[col_(p).cast("string") for p in parts])), 1, 8), 16, 10).cast("bigint")


def reuse(df: DataFrame) -> DataFrame:
    """Materialises `df` once in the session's checkpoint folder and returns a DataFrame reading it.

    Used where one intermediate feeds several branches of a plan: each
    branch reads the written copy instead of recomputing (and rescanning)
    the input.  The copy lives in the shared checkpoint folder, so it
    survives the loss of an executor.
    """
    from crashflow.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def global_row_index(df: DataFrame, group_cols: list[str], order_cols: list) -> DataFrame:
    """Adds `_rn` (0-based position within its group in the given order) and `_n` (group size).

    A range-partitioned sort spreads even a very large group over many
    tasks; each task numbers its own rows, and a small table of per-task
    counts gives every task its starting offset within the group.  The
    sorted, task-tagged rows are written once so both steps see the same
    partitioning.
    """
    tagged = reuse(df.orderBy(*group_cols, *order_cols).withColumn("_pid", F.spark_partition_id()))
    counts = tagged.groupBy(*group_cols, "_pid").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group_cols, "_pid",
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"),
        F.sum("_c").over(Window.partitionBy(*group_cols)).alias("_n"),
    )
    local = tagged.withColumn("_lrn", F.row_number().over(Window.partitionBy("_pid", *group_cols).orderBy(*order_cols)))
    cond = F.col("_pid") == F.col("_o_pid")
    o = offsets.select(*[F.col(c).alias(f"_o_{c}") for c in group_cols], F.col("_pid").alias("_o_pid"), "_off", "_n")
    for c in group_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    joined = local.join(o, cond)
    return joined.withColumn("_rn", F.col("_off") + F.col("_lrn") - 1).drop(
        "_pid", "_lrn", "_off", "_o_pid", *[f"_o_{c}" for c in group_cols]
    )
