"""Queries of the corpus operators over a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashflow.llm import bpe, language_model, neighbours, packing, quality, quality_votes, simhash, suffix_dedup, toxicity, url_filter
from crashflow.llm.common import ROW, read_documents

# Texts with at least this score count as abusive.
TOXIC_FROM = 0.3


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are worth keeping, by limits learned for their language and source?"""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang", "source")
    judged = quality.judge_quality(docs)
    return judged.select(
        F.col(f"{ROW}.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept",
    )


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in `folder`, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


# Plain documents may be as short as one token, so a sequence may hold as many of them as it has tokens.
PLAIN_TEXT = packing.Limits(tokens=2048, segments=2048, loss_tokens=2048)


def pack_sequences_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Which training sequence, and which place in it, does each piece of a document get?"""
    docs = read_documents(spark, data_dir)
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), limits=PLAIN_TEXT)


def encode_corpus_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many tokens has each document, and do its ids decode to the same bytes?"""
    docs = read_documents(spark, data_dir)
    encoded = bpe.encode_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near-duplicates of each other, by fingerprints of three-word shingles?"""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    rows = simhash.group_near_duplicates(docs, shingle=3, distance=2)
    return rows.select(
        F.col(f"{ROW}.doc_id").alias("doc_id"),
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def cut_repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, in strings of 400 bytes or more?"""
    rows = suffix_dedup.cut_repeats(read_documents(spark, data_dir).select("doc_id", "text"), depth=400)
    return rows.select(
        F.col(f"{ROW}.doc_id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def held_out(key: str, parts: int, part: int = 2) -> Column:
    """Whether a row's id puts it into the part that models must not learn from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == part, F.lit(False))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely is each document abusive, by what a part of the labelled documents teaches?"""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    labels = read_documents(spark, data_dir, "labels").where(~held_out("doc_id", 4))
    model = toxicity.learn_toxicity(docs, labels)
    scored = docs.select("doc_id", held_out("doc_id", 4).alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


# Texts with at least this score count as worth keeping.
GOOD_FROM = 0.3


def quality_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely is each document of good quality, by the labelled documents most like it?"""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    labels = read_documents(spark, data_dir, "labels").where(~held_out("doc_id", 5, 0))
    model = quality_votes.learn_votes(docs, labels)
    scored = docs.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), quality_votes.vote_score(docs, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


# Sites that are always kept or left out, whatever a model says.
URL_RULES = [
    url_filter.UrlRule("org", "/", "allow"),
    url_filter.UrlRule("example.org", "/es/", "block"),
    url_filter.UrlRule("example.org", "/en/1", "block"),
    url_filter.UrlRule("com", "/fr/", "allow"),
    url_filter.UrlRule("com", "/de/", "block"),
]


def url_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used, by rules for their URL and by what the ruled URLs teach about the rest?"""
    pages = read_documents(spark, data_dir, "pages").select("page_id", "url")
    url = F.col("url")
    ruled = pages.select("url", url_filter.fitting_rule(url_filter.url_host(url), url_filter.url_path(url), URL_RULES)["verdict"].alias("verdict"))
    return url_filter.judge_urls(pages, URL_RULES, url_filter.learn_urls(ruled)).drop("url")


def nearest_neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which 20 vectors are nearest to each twentieth vector?"""
    vectors = read_documents(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def language_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable is each document to a model that has read six sevenths of them?"""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    scored = language_model.score_texts(docs, ~held_out("doc_id", 7))
    return scored.select(
        F.col(f"{ROW}.doc_id").alias("doc_id"), held_out(f"{ROW}.doc_id", 7).alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score")
