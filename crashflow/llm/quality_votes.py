"""Scores texts by the labels of the labelled texts most like them.

Texts become latent-semantic vectors: weighted counts of their words and word
shapes, projected on the directions in which labelled texts vary most. Every
text is compared with every labelled vector, and the nearest ones vote with
their similarity as weight.
"""

from __future__ import annotations

import itertools
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashflow.llm.units import in_chunks

WORD_TERMS, SHAPE_TERMS, ECHO_TERMS = 3072, 1016, 8
TERMS = WORD_TERMS + SHAPE_TERMS + ECHO_TERMS
BLOCK_TEXTS = 512
BLOCK_CHARS = 1_000_000
_SHAPES = [(re.compile(r"[^\W\d_]*[^\W\d_A-Z][^\W\d_]*"), "a"), (re.compile(r"[A-Z]+"), "A"), (re.compile(r"\d+"), "0"), (re.compile(r"(.)\1+"), r"\1")]


def word_shape(word: str) -> str:
    """What is left of a word without its letters: "Mixed###" gives "a#", "LOUD!!" gives "A!"."""
    for pattern, sign in _SHAPES:
        word = pattern.sub(sign, word)
    return word


class TermCounter:
    """Counts the terms of texts: words and shapes, each hashed to a column, and words said twice in a row.

    The last fill one column for each eighth of the text that they make up, so
    that a text full of them stands apart from one with a few.
    """

    def __init__(self, max_words: int = 500_000):
        self.max_words = max_words
        self._forget()

    def _forget(self) -> None:
        self.number: defaultdict[str, int] = defaultdict(itertools.count().__next__)
        self.terms = np.zeros((0, 2), np.int64)

    def weights(self, texts: list[str]) -> np.ndarray:
        """log(1 + count) of each term; one row per text."""
        if len(self.number) > self.max_words:
            self._forget()
        split = [text.split() for text in texts]
        words = np.fromiter(map(self.number.__getitem__, itertools.chain.from_iterable(split)), np.int64)
        new = itertools.islice(self.number, len(self.terms), None)
        hashed = [(zlib.crc32(w.lower().encode()) % WORD_TERMS, WORD_TERMS + zlib.crc32(word_shape(w).encode()) % SHAPE_TERMS) for w in new]
        self.terms = np.concatenate([self.terms, np.array(hashed, np.int64).reshape(-1, 2)])
        sizes = np.array([len(own) for own in split], np.int64)
        row = np.repeat(np.arange(len(split)), sizes)
        counts = np.bincount((self.terms[words] + row[:, None] * TERMS).ravel(), minlength=len(split) * TERMS).reshape(-1, TERMS)
        echoes = np.bincount(row[1:][(words[1:] == words[:-1]) & (row[1:] == row[:-1])], minlength=len(split))
        counts[:, -ECHO_TERMS:] = np.where(echoes[:, None] * ECHO_TERMS > sizes[:, None] * np.arange(ECHO_TERMS), echoes[:, None], 0)
        return np.log1p(counts.astype(np.float32))


def unit(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


@dataclass
class VoteModel:
    """What every worker needs to score texts. Its size is bounded by the number of labelled texts learned from."""

    projection: np.ndarray  # terms to latent directions
    voters: np.ndarray  # unit vectors of the labelled texts
    labels: np.ndarray
    k: int
    share: float  # of label 1, for texts that resemble none

    def vectors(self, weights: np.ndarray) -> np.ndarray:
        return unit(weights @ self.projection)

    def score(self, weights: np.ndarray) -> np.ndarray:
        """The part of the votes that go to label 1. Voters as near as the k-th vote too, so that their order is of no matter."""
        if not len(self.voters):
            return np.full(len(weights), self.share)
        near = np.round(self.vectors(weights) @ self.voters.T, 4)
        last = max(0, near.shape[1] - self.k)
        votes = np.where(near >= np.partition(near, last, axis=1)[:, last, None], np.maximum(near, 0), 0).astype(np.float64)
        total = votes.sum(axis=1)
        return np.where(total > 0, votes @ self.labels / np.where(total > 0, total, 1), self.share)


def leading_directions(rows: np.ndarray, n: int, passes: int = 4) -> np.ndarray:
    """The right singular vectors of the `n` largest singular values, by subspace iteration."""
    found = np.random.default_rng(3).standard_normal((rows.shape[1], min(n, *rows.shape))).astype(np.float32)
    for _ in range(passes):
        found = np.linalg.qr(rows.T @ (rows @ found))[0]
    return found


def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows in frames of bounded length and text volume."""
    for chunk in in_chunks(batches, "text", BLOCK_CHARS):
        for start in range(0, len(chunk), BLOCK_TEXTS):
            yield chunk.iloc[start:start + BLOCK_TEXTS]


def learn_votes(
    texts: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    max_labelled: int = 6000, directions: int = 64, k: int = 15,
) -> VoteModel:
    """Learns from at most `max_labelled` labelled texts, chosen by a hash of their key.

    Rows without a key, text or label teach nothing; equal texts of one label
    count once. Without any labelled text, every score is 0.5.
    """
    sample = (
        labels.select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").cast("int").alias("label"))
        .where("key is not null and label in (0, 1)").orderBy(F.xxhash64("key"), "key", "label").limit(max_labelled)
    )
    labelled = texts.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")).where("text is not null").join(
        F.broadcast(sample), "key").select("text", "label").distinct()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TermCounter()
        for block in blocks(batches):
            own = [(np.flatnonzero(w).astype(np.int16), w[w > 0]) for w in counter.weights(block["text"].tolist())]
            yield pd.DataFrame({"terms": [t.tobytes() for t, _ in own], "weights": [w.tobytes() for _, w in own], "label": block["label"].to_numpy()})

    rows = labelled.mapInPandas(count, "terms binary, weights binary, label int").orderBy("terms", "weights", "label").toPandas()
    counts = np.zeros((len(rows), TERMS), np.float32)
    for own, terms, weights in zip(counts, rows["terms"], rows["weights"]):
        own[np.frombuffer(terms, np.int16)] = np.frombuffer(weights, np.float32)
    known = rows["label"].to_numpy(np.float64)
    if not len(rows):
        return VoteModel(np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), known, k, 0.5)
    rarity = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32)
    projection = rarity[:, None] * leading_directions(unit(counts * rarity), directions)
    return VoteModel(projection, unit(counts @ projection), known, k, float(known.mean()))


def vote_score(texts: DataFrame, text: Column, model: VoteModel) -> Column:
    """How likely a text of `texts` has label 1, from 0 to 1. Null texts count as empty, and get the share of label 1 among the voters."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TermCounter()
        for batch in batches:
            parts = [shared.value.score(counter.weights(block["text"].tolist())) for block in blocks([pd.DataFrame({"text": batch})])]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return scored(F.coalesce(text, F.lit("")))
