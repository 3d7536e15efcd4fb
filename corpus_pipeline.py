"""Turns raw documents into packed training sequences.

Documents of poor quality and abusive ones are dropped, one of each group of
near-duplicates stays, passages that repeat across documents are cut out, and
what is left is packed into sequences. Each stage reads what the one before it
has written, so a failed run can go on from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashflow.llm import packing, quality, simhash, suffix_dedup, toxicity
from crashflow.llm.common import ROW, read_documents, stored
from crashflow.llm.jobs import PLAIN_TEXT, TOXIC_FROM, held_out, tokenizer_file


def drop_poor_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.keep_good(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    labels = read_documents(spark, data_dir, "labels").where(~held_out("doc_id", 4))
    model = toxicity.learn_toxicity(docs, labels)
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs, shingle=3, distance=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the passages of over 50 words, or of 400 bytes, that repeat; `n_chars`, where there is one, follows the new text."""
    cut = suffix_dedup.cut_repeats(docs, depth=400, words=50, whole_characters=True).select(f"{ROW}.*", F.col("kept").cast("string").alias("_left"))
    new = {"text": F.col("_left")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("_left").cast(docs.schema["n_chars"].dataType)
    return cut.select(*[new.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), limits=PLAIN_TEXT)


STAGES = [
    ("quality rules", drop_poor_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; returns the packed pieces."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
