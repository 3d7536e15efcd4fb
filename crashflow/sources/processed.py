"""Archived processed crash documents: declared schema, readability and scans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from crashflow.functions.common import in_range

# Fields read from a processed crash document; anything else in the text is ignored. All are read as
# text, so a field of an unexpected type never makes a complete document unreadable.
PROCESSED_SCHEMA = (
    "struct<uuid:string,date_processed:string,product:string,version:string,os_name:string,os_version:string,"
    "cpu_info:string,reason:string,signature:string,hangid:string,addons:string,dump:string,_corrupt:string>"
)
# Text that is not a complete JSON object lands in this field of the parsed struct.
JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt"}
DOC_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def doc_time(text) -> Column:
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.try_to_timestamp(c, F.lit(DOC_TIME_FORMAT)), F.try_to_timestamp(c)).cast("timestamp_ntz")


def readable(json_col: str = "processed_json") -> Column:
    """True for a non-empty, complete JSON object."""
    return F.json_object_keys(F.col(json_col)).isNotNull()


def parse_processed(archive: DataFrame, json_col: str = "processed_json") -> DataFrame:
    """Adds `doc` (the parsed document) and `readable`; cut-off, empty and non-object documents are not readable.

    One JSON parse gives both: malformed or non-object text leaves the parsed
    struct NULL or fills its corrupt-record field.
    """
    doc = F.from_json(F.col(json_col), PROCESSED_SCHEMA, JSON_OPTIONS)
    addons = F.from_json("doc.addons", "array<array<string>>")
    return archive.withColumn("doc", doc).withColumn(
        "readable", F.col("doc").isNotNull() & F.col("doc._corrupt").isNull()
    ).withColumn("doc", F.col("doc").withField("addons", addons))


def processed_docs(archive: DataFrame, json_col: str = "processed_json") -> DataFrame:
    """Readable documents flattened to columns, with day, sizes and the raw JSON kept."""
    p = parse_processed(archive, json_col).filter("readable")
    return p.select(
        "*",
        F.col("doc.uuid").alias("doc_uuid"),
        doc_time(F.col("doc.date_processed")).alias("date_processed"),
        F.to_date(doc_time(F.col("doc.date_processed"))).alias("day"),
        *[F.col(f"doc.{c}").alias(c) for c in (
            "product", "version", "os_name", "os_version", "cpu_info", "reason", "signature", "addons", "dump",
        )],
        F.octet_length(F.col(json_col)).cast("bigint").alias("processed_size"),
    )


def read_processed_crashes(
    archive: DataFrame,
    start: str,
    end: str,
    product: str | None = None,
    version: str | None = None,
    os_name: str | None = None,
    os_version_prefix: str | None = None,
    observation: Observation | None = None,
) -> DataFrame:
    """Scan of processed documents: date range, equality filters and an OS-version prefix.

    Unreadable documents are skipped and counted in `observation` (metric
    `skipped`) when one is given.
    """
    p = parse_processed(archive)
    if observation is not None:
        p = p.observe(observation, F.count_if(~F.col("readable")).alias("skipped"), F.count(F.lit(1)).alias("documents"))
    d = p.filter("readable").select(
        F.col("doc.uuid").alias("uuid"),
        doc_time(F.col("doc.date_processed")).alias("date_processed"),
        F.col("doc.product").alias("product"),
        F.col("doc.version").alias("version"),
        F.col("doc.os_name").alias("os_name"),
        F.col("doc.os_version").alias("os_version"),
        F.col("doc.signature").alias("signature"),
        F.coalesce(F.size(F.col("doc.addons")), F.lit(0)).cast("int").alias("addon_count"),
        F.length(F.col("doc.dump")).cast("int").alias("dump_chars"),
    ).filter(in_range("date_processed", start, end))
    if product is not None:
        d = d.filter(F.col("product") == product)
    if version is not None:
        d = d.filter(F.col("version") == version)
    if os_name is not None:
        d = d.filter(F.col("os_name") == os_name)
    if os_version_prefix is not None:
        d = d.filter(F.col("os_version").startswith(os_version_prefix))
    return d


def archived_addons(archive: DataFrame) -> DataFrame:
    """One row per add-on of each archived crash: uuid, position, id and version."""
    docs = processed_docs(archive).select(F.col("doc_uuid").alias("uuid"), F.posexplode("addons").alias("pos", "_addon"))
    return docs.select(
        "uuid", "pos", F.get("_addon", 0).alias("extension_id"), F.get("_addon", 1).alias("extension_version")).distinct()
