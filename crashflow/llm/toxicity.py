"""Scores texts for abuse by a learned lexicon, tolerant of misspellings and aware of quotation.

The lexicon comes from labelled texts: words, and beginnings of words, that
abusive texts share and clean texts lack. Its trie is walked together with the
Levenshtein automaton of each word, so that "idjot" still finds "idiot". A hit
inside quotation marks counts for less than one in the writer's own voice.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashflow.llm.units import in_chunks

STEM_LENGTHS = (4, 5, 6)
FUZZY_LENGTH = 5  # shorter words have too many innocent neighbours
MAX_NEIGHBOURS = 2  # innocent words that a term may resemble and still be looked for misspelt
OPENING, CLOSING = "\"'“‘«„‚‹", "\"'”’»“‘›"
CONTEXT_WORDS = 8
# Digits and signs often written for letters.
LOOKALIKES = str.maketrans("013457@$", "oieastas")
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def plain_word(token: str) -> str:
    """A lower-case token without marks around it, look-alike signs read as letters if it has letters too."""
    word = _EDGES.sub("", token)
    return word if word.isalpha() or not any(map(str.isalpha, word)) else word.translate(LOOKALIKES)


@dataclass(frozen=True)
class Term:
    text: str
    stem: bool  # matches every word that begins with it
    edits: int  # misspellings allowed


class TermAutomaton:
    """All terms in one trie, intersected with the Levenshtein automaton of the word being read.

    A state is the set of (trie node, edits so far) that the letters read can
    lead to. States and steps are built when first needed and then remembered.
    """

    def __init__(self, terms: list[Term]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[list[Term]] = [[]]
        self.allowed = [0]  # most edits that any term below a node allows
        for term in terms:
            node = 0
            self.allowed[0] = max(self.allowed[0], term.edits)
            for letter in term.text:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append([])
                    self.allowed.append(0)
                node = self.children[node][letter]
                self.allowed[node] = max(self.allowed[node], term.edits)
            self.ends[node].append(term)
        self.steps: dict[tuple[frozenset, str], frozenset] = {}
        self.start = self._closed({(0, 0)})

    def _closed(self, state: set[tuple[int, int]]) -> frozenset:
        """Adds what is reached when the word leaves out letters of a term."""
        todo = list(state)
        while todo:
            node, edits = todo.pop()
            for child in self.children[node].values():
                if edits < self.allowed[child] and (child, edits + 1) not in state:
                    state.add((child, edits + 1))
                    todo.append((child, edits + 1))
        return frozenset(state)

    def _step(self, state: frozenset, letter: str) -> frozenset:
        after = set()
        for node, edits in state:
            if edits < self.allowed[node]:
                after.add((node, edits + 1))  # the word has one letter more
            for own, child in self.children[node].items():
                if own == letter:
                    after.add((child, edits))
                elif edits < self.allowed[child]:
                    after.add((child, edits + 1))
        return self._closed(after)

    def _best(self, state: frozenset, stems_only: bool) -> tuple[int, str] | None:
        found = [(edits, t.text) for node, edits in state for t in self.ends[node] if edits <= t.edits and (t.stem or not stems_only)]
        return min(found, default=None)

    def match(self, word: str) -> tuple[int, str] | None:
        """(edits, term) of the closest term, or None."""
        state, stem = self.start, None
        for letter in word:
            after = self.steps.get((state, letter))
            if after is None:
                if len(self.steps) > 200_000:
                    self.steps.clear()
                after = self.steps[state, letter] = self._step(state, letter)
            state = after
            if not state:
                return stem
            stem = stem or self._best(state, stems_only=True)
        return min((x for x in (stem, self._best(state, stems_only=False)) if x), default=None)


@dataclass
class ToxicityModel:
    """A lexicon and the weights that turn its hits into a probability."""

    terms: list[Term] = field(default_factory=list)
    weights: tuple[float, float, float] = (-5.0, 0.0, 0.0)  # constant, hits, hits per 100 words
    innocent: frozenset[str] = frozenset()  # words of clean texts that merely look like a misspelt term
    quoted_weight: float = 0.25
    fuzzy_weight: float = 0.8

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def hits(self, texts: list[str]) -> list[tuple[float, int, list[str], float]]:
        """(strength, words, "term word" for each word taken for a misspelt term, their part of the strength) of each text."""
        if not hasattr(self, "_automaton"):
            self._automaton, self._seen, self._found = TermAutomaton(self.terms), set(), {}
        split = [t.lower().split() for t in texts]
        if len(self._seen) > 1_000_000:
            self._seen = set()
        new = set().union(*split) - self._seen
        for token in new:
            word = plain_word(token)
            match = self._automaton.match(word)
            if match and word not in self.innocent:
                self._found[token] = match
        self._seen |= new
        found = self._found.keys()
        return [(0.0, len(words), [], 0.0) if found.isdisjoint(words) else self._in_context(words) for words in split]

    def _in_context(self, words: list[str]) -> tuple[float, int, list[str], float]:
        strength, misspelt, doubtful = 0.0, [], 0.0
        for i, word in enumerate(words):
            match = self._found.get(word)
            if match:
                before, after = words[max(0, i - CONTEXT_WORDS):i + 1], words[i:i + CONTEXT_WORDS + 1]
                opened = any(w[0] in OPENING for w in before) and not any(w.rstrip(".,;:!?")[-1:] in CLOSING for w in before[:-1] if w)
                quoted = opened and any(w.rstrip(".,;:!?")[-1:] in CLOSING for w in after if w.rstrip(".,;:!?"))
                hit = (self.fuzzy_weight if match[0] else 1.0) * (self.quoted_weight if quoted else 1.0)
                strength += hit
                if match[0]:
                    doubtful += hit
                    misspelt.append(f"{match[1]} {plain_word(word)}")
        return strength, len(words), misspelt, doubtful

    def score(self, texts: list[str]) -> np.ndarray:
        found = np.array([(strength, n) for strength, n, *_ in self.hits(texts)], np.float64).reshape(-1, 2)
        return 1 / (1 + np.exp(-np.clip(features(found) @ np.array(self.weights), -30, 30)))


def features(found: np.ndarray) -> np.ndarray:
    strength, words = found[:, 0], found[:, 1]
    return np.column_stack([np.ones(len(found)), np.log1p(strength), np.log1p(100 * strength / np.maximum(words, 1))])


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 50) -> np.ndarray:
    """Logistic regression by Newton's method with a small penalty on every weight but the constant."""
    w = np.zeros(x.shape[1])
    penalty = ridge * np.diag([1e-3] + [1.0] * (x.shape[1] - 1))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def learn_terms(labelled: DataFrame, max_terms: int, min_texts: int, purity: float) -> list[Term]:
    """Words and stems found in at least `min_texts` abusive texts, of all whose texts a share of `purity` is abusive."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = {0: Counter(), 1: Counter()}
        for chunk in in_chunks(batches, "text"):
            for text, label in zip(chunk["text"], chunk["label"]):
                words = {plain_word(w) for w in text.lower().split()}
                found = {w for w in words if 2 < len(w) <= 30}
                counts[int(label)].update(found | {w[:n] + "*" for w in found for n in STEM_LENGTHS if len(w) > n})
        for label, seen in counts.items():
            items = list(seen.items())
            for i in range(0, len(items), 50_000):
                yield pd.DataFrame(items[i:i + 50_000], columns=["term", "n"]).assign(label=label)

    per_term = labelled.mapInPandas(count, "term string, n long, label int").groupBy("term").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"), F.sum("n").alias("total"))
    rows = (
        per_term.where((F.col("toxic") >= min_texts) & (F.col("toxic") >= purity * F.col("total")))
        .orderBy(F.desc("toxic"), "term").limit(10 * max_terms).collect()
    )
    seen = {r["term"]: r["toxic"] for r in rows}
    chosen: dict[str, Term] = {}
    for name, n in seen.items():
        word = name.rstrip("*")
        if name.endswith("*"):
            # Keep the longest beginning that loses hardly any text, and only if its words vary.
            longer = max((m for other, m in seen.items() if other != name and other.startswith(word)), default=0)
            shorter = any(seen.get(word[:k] + "*", 0) * 0.95 > n for k in STEM_LENGTHS if k < len(word))
            if longer < 0.9 * n and not shorter:
                chosen[name] = Term(word, True, 0)
        elif len(word) >= FUZZY_LENGTH:
            chosen[name] = Term(word, False, 1)  # also beside its own beginning, which allows no misspelling
        elif not any(seen.get(word[:k] + "*", 0) * 0.9 > n for k in STEM_LENGTHS if k < len(word)):
            chosen[name] = Term(word, False, 0)
    return list(chosen.values())[:max_terms]


def learn_toxicity(
    texts: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
    max_labelled: int = 20_000, max_terms: int = 500, min_texts: int = 4, purity: float = 0.9,
) -> ToxicityModel:
    """Learns from at most `max_labelled` labelled texts, chosen by a hash of their key.

    Rows without a key, text or label teach nothing. Without any labelled text,
    or with one class only, the model finds nothing abusive or keeps to its
    lexicon's default weights.
    """
    sample = (
        labels.select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").cast("int").alias("label"))
        .where("key is not null and label in (0, 1)").orderBy(F.xxhash64("key"), "key", "label").limit(max_labelled)
    )
    labelled = texts.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")).where("text is not null").join(
        F.broadcast(sample), "key").select("text", "label")
    # A much-copied text must not make its own words look typical.
    model = ToxicityModel(learn_terms(labelled.distinct(), max_terms, min_texts, purity))

    def examine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in in_chunks(batches, "text"):
            found = pd.DataFrame(model.hits(chunk["text"].tolist()), columns=["strength", "words", "misspelt", "doubtful"])
            yield found.assign(label=chunk["label"].to_numpy())

    rows = labelled.mapInPandas(examine, "strength double, words long, misspelt array<string>, doubtful double, label int").toPandas()
    # Words that clean texts use are no misspellings; other variants of their terms are still found. A term
    # with many such neighbours is part of ordinary vocabulary, where new ones turn up: it is matched exactly.
    pairs = {tuple(pair.split(" ")) for own in rows.loc[rows["label"] == 0, "misspelt"] for pair in own}
    neighbours = Counter(term for term, _ in pairs)
    model.innocent = frozenset(word for _, word in pairs)
    model.terms = [Term(t.text, t.stem, 0) if neighbours[t.text] > MAX_NEIGHBOURS else t for t in model.terms]
    rows["strength"] -= rows["doubtful"].where(rows["label"] == 0, 0.0)
    if rows["label"].nunique() == 2:
        model.weights = tuple(fit_logistic(features(rows[["strength", "words"]].to_numpy(np.float64)), rows["label"].to_numpy(np.float64)))
    return model


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is abusive; null texts count as empty."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [model.score(chunk["text"].tolist()) for chunk in in_chunks([pd.DataFrame({"text": texts})], "text")]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return scored(F.coalesce(text, F.lit("")))
