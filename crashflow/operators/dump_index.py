"""A word index over archived crash documents, so that a search reads only the entries of its own words.

The index is a folder with two tables: `words` (word, uuid), laid out by a hash
of the word and sorted by word, and `crashes`, the indexed documents' own fields.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashflow.functions.common import reuse
from crashflow.sources.processed import processed_docs

BUCKETS = 64
SPREAD = 8  # tasks that share one bucket's entries, as some words stand in every document
CRASH_FIELDS = "uuid string, date_processed timestamp_ntz, product string, version string, signature string"


def words_of(*texts: str) -> Column:
    """The distinct longest runs of letters and digits of any script, in lower case."""
    runs = F.regexp_extract_all(F.concat_ws("\n", *texts), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.array_distinct(F.transform(runs, F.lower))


def word_bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def _table(spark: SparkSession, index_path: str, name: str, schema: str) -> DataFrame | None:
    """A table of the index, or None before anything was indexed."""
    try:
        return spark.read.schema(schema).parquet(f"{index_path}/{name}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def index_dumps(archive: DataFrame, index_path: str) -> int:
    """Adds the readable documents that the index lacks; returns how many those were.

    Signature and stack text are indexed. Only ids are read of documents that
    are indexed already. A run that broke off leaves no document half indexed:
    documents count as indexed once all their words are stored, and words stored
    twice do no harm.
    """
    spark = archive.sparkSession
    known = _table(spark, index_path, "crashes", CRASH_FIELDS)
    if known is not None:
        archive = archive.join(known.select("uuid"), "uuid", "left_anti")
    new = reuse(processed_docs(archive).select(
        F.col("uuid"), "date_processed", "product", "version", "signature", words_of("signature", "dump").alias("words")))
    entries = new.select("uuid", F.explode("words").alias("word")).withColumn("bucket", word_bucket(F.col("word")))
    spread = F.pmod(F.xxhash64("uuid"), F.lit(SPREAD))
    entries.repartition("bucket", spread).sortWithinPartitions("bucket", "word").write.mode("append").partitionBy("bucket").parquet(
        f"{index_path}/words")
    new.drop("words").write.mode("append").parquet(f"{index_path}/crashes")
    return new.count()


def search_dumps(spark: SparkSession, index_path: str, searches: dict[str, list[str]]) -> DataFrame:
    """One row per search and indexed crash that holds any of the search's words, with the words found.

    `searches` maps a name to its words; case does not matter. Only the buckets
    and row groups of these words are read.
    """
    wanted = [(name, word.lower()) for name, words in searches.items() for word in words]
    entries = _table(spark, index_path, "words", "uuid string, word string, bucket int")
    crashes = _table(spark, index_path, "crashes", CRASH_FIELDS)
    words = sorted({word for _, word in wanted})
    buckets = [r[0] for r in spark.createDataFrame([(w,) for w in words], "word string").select(word_bucket(F.col("word"))).distinct().collect()]
    asked = spark.createDataFrame(wanted, "search string, word string").distinct()
    found = (
        entries.where(F.col("bucket").isin(buckets) & F.col("word").isin(words)).join(F.broadcast(asked), "word")
        .groupBy("search", "uuid").agg(F.array_sort(F.collect_set("word")).alias("terms"))
    )
    return found.join(crashes.dropDuplicates(["uuid"]), "uuid").select(
        "search", "uuid", "date_processed", "product", "version", "signature", "terms")
