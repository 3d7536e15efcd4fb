"""A smaller copy of the database: reports, facts and user counts of recent weeks only.

Tables are stored in folders by age (reports by week, all else by day), and the
age limits are filters on those folders, so expired rows are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashflow.functions.common import date_lit

# The folder column of each table and the column that gives a row's day.
AGED_TABLES = {
    "crash_reports": ("report_week", "date_processed"),
    "windowed_signature_counts": ("window_day", "window_end"),
    "daily_url_counts": ("url_day", "day"),
    "adu_counts": ("user_day", "adu_date"),
}
REPORT_DAYS = 62
FACT_DAYS = 60


def store_by_age(tables: dict[str, DataFrame], path: str) -> None:
    """Writes each table to `path/<name>` in folders by week (reports, from Monday) or day."""
    for name, df in tables.items():
        folder, time = AGED_TABLES[name]
        start = F.date_trunc("week", time) if name == "crash_reports" else F.col(time)
        df.withColumn(folder, F.to_date(start)).write.partitionBy(folder).parquet(f"{path}/{name}")


def oldest_kept(name: str, as_of: str):
    """The first folder of a table that stays at `as_of`.

    A week of reports goes by its Monday. A day of URL counts ends with the next
    midnight, so it stays one day longer than the others.
    """
    days = {"crash_reports": REPORT_DAYS, "daily_url_counts": FACT_DAYS + 1}.get(name, FACT_DAYS)
    return F.date_sub(date_lit(as_of), days)


def trim_old_data(spark: SparkSession, path: str, trimmed_path: str, as_of: str) -> DataFrame:
    """Copies what is recent at `as_of` from `path` to `trimmed_path`; returns the rows kept per table and day."""
    kept = None
    for name, (folder, time) in AGED_TABLES.items():
        recent = spark.read.parquet(f"{path}/{name}").where(F.col(folder) >= oldest_kept(name, as_of))
        recent.write.partitionBy(folder).parquet(f"{trimmed_path}/{name}")
        stored = spark.read.schema(recent.schema).parquet(f"{trimmed_path}/{name}")
        counts = stored.groupBy(F.lit(name).alias("table_name"), F.to_date(time).alias("day")).agg(F.count(F.lit(1)).alias("row_count"))
        kept = counts if kept is None else kept.unionAll(counts)
    return kept
