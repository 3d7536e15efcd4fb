"""Finds stretches of words that repeat with a period, such as looping boilerplate.

A run of period q has each word equal to the word q places later. It shows as a
pair of places q apart whose following words agree at least q words long, and
which neither the word before nor the word after extends: a maximal pair. The
pairs come out of the tree of LCP intervals over a text's suffixes, built from
its deepest nodes upwards.
"""

from __future__ import annotations

import itertools
import re
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashflow.llm.common import WORD
from crashflow.llm.units import in_chunks

RUNS = "array<struct<start: long, length: long, period: long>>"
_WORDS = re.compile(WORD)
_OTHER_SPACE = re.compile(r"[^\S\x20\x09-\x0D]")


def sorted_suffixes(words: np.ndarray, text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, lcp): suffixes that share `least` words with another of their text, equal beginnings side by side.

    `lcp[k]` is how many words the suffixes `k - 1` and `k` share, or 0 below
    `least`. Every text in `words` must end with a word that occurs nowhere else.
    """
    places = recurring(words, text, least)
    if not len(places):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # What follows them is ranked too, so that suffixes end up side by side by every further word they share.
    places = np.union1d(places, np.minimum(places + least, len(words) - 1))
    padded = np.append(words, np.zeros(least, words.dtype))
    keys = [text[places], *(padded[places + i] for i in range(least))]
    order = np.lexsort(keys[::-1])
    places = places[order]
    new = np.append(True, np.any([key[order[1:]] != key[order[:-1]] for key in keys], axis=0))

    # Prefix doubling: a rank is the first place of a block of equal beginnings.
    rank = np.arange(len(words)) + len(places)
    levels, reach = [], least
    while True:
        first = np.maximum.accumulate(np.where(new, np.arange(len(places)), 0))
        rank[places] = first
        levels.append((reach, rank.astype(np.int32 if 2 * len(words) < 1 << 31 else np.int64)))
        shared = np.flatnonzero(~new | np.append(~new[1:], False))
        if not len(shared):
            break
        following = rank[places[shared] + reach]
        order = np.lexsort((following, first[shared]))
        places[shared] = places[shared][order]
        split = following[order][1:] != following[order][:-1]
        new[shared[1:]] |= split
        reach *= 2

    a, b = places[:-1], places[1:]
    alike = levels[0][1][a] == levels[0][1][b]
    a, b = a[alike], b[alike]
    common = np.zeros(len(a), np.int64)
    for step, ranks in reversed(levels):
        common += step * (ranks[a + common] == ranks[b + common])
    going = np.ones(len(a), bool)
    for _ in range(least - 1):
        going &= words[a + common] == words[b + common]
        common += going
    lcp = np.zeros(len(places), np.int64)
    lcp[1:][alike] = common
    return places, lcp


def maximal_runs(words: np.ndarray, text: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least two periods and `shortest` words.

    A node of the tree holds the places where its common beginning stands, in
    text order. The two places of a run have no other place of their node between
    them, because a period that is the smallest cannot recur inside itself. So
    only neighbours that a node brings together are compared: those from
    different children, with different words on their left and no further apart
    than their common beginning is long, are exactly the runs.
    """
    places, lcp = sorted_suffixes(words, text, (shortest + 1) // 2)
    left = np.append(-1, words)[places].tolist()  # the word before; a text's first word follows the end mark of another
    left_of = dict(zip(places.tolist(), left))
    found = []

    def compare(a: int, b: int, depth: int) -> None:
        if b - a <= depth and b - a + depth >= shortest and left_of[a] != left_of[b]:
            found.append((a, b - a + depth, b - a))

    def join(children: list[list[int]], depth: int) -> list[int]:
        """All places of a node, with the runs among them noted."""
        largest = max(children, key=len)
        source = {place: number for number, child in enumerate(children) if child is not largest for place in child}
        for place in source:
            insort(largest, place)
        for place, number in source.items():
            at = bisect_left(largest, place)
            if at and source.get(largest[at - 1]) != number:
                compare(largest[at - 1], place, depth)
            if at + 1 < len(largest) and largest[at + 1] not in source:
                compare(place, largest[at + 1], depth)
        return largest

    open_nodes: list[tuple[int, list[list[int]]]] = []
    for place, following in zip(places.tolist(), [*lcp[1:].tolist(), 0]):
        done = [place]
        while open_nodes and open_nodes[-1][0] > following:
            depth, children = open_nodes.pop()
            few, many = sorted((done, children[-1]), key=len)
            if len(children) == len(few) == 1:  # the usual case of `join`: one more place
                at = bisect_left(many, few[0])
                if at:
                    compare(many[at - 1], few[0], depth)
                if at < len(many):
                    compare(few[0], many[at], depth)
                many.insert(at, few[0])
                done = many
            else:
                done = join([*children, done], depth)
        if following:
            if open_nodes and open_nodes[-1][0] == following:
                open_nodes[-1][1].append(done)
            else:
                open_nodes.append((following, [done]))
    return found


def split_words(text: str) -> list[str]:
    """The words of a text; `str.split` is faster but would also split at other white space."""
    return _WORDS.findall(text) if _OTHER_SPACE.search(text) else text.split()


def recurring(words: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """Places where `size` words start that their text holds elsewhere too, by a hash: a few more may be among them."""
    last = len(words) - size + 1
    if last < 2:
        return np.zeros(0, np.int64)
    mixed = text[:last].astype(np.uint64) << np.uint64(32)
    for i in range(size):
        mixed = (mixed ^ words[i:last + i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed, kind="stable")
    equal = mixed[order[1:]] == mixed[order[:-1]]
    return order[np.append(equal, False) | np.append(False, equal)]


def runs_of_texts(texts: list[str], shortest: int) -> pd.DataFrame:
    """`n_words`, `runs` and `collapsed` of each text."""
    split = [split_words(t) for t in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    # Most texts say nothing twice. Hashes of their words show that without numbering the words.
    hashes = np.fromiter(map(hash, itertools.chain.from_iterable(split)), np.int64, int(sizes.sum()))
    text = np.repeat(np.arange(len(split)), sizes)
    chosen = np.unique(text[recurring(hashes, text, (shortest + 1) // 2)]).tolist()
    runs: list[list[tuple[int, int, int]]] = [[] for _ in split]
    number = defaultdict(itertools.count(len(texts)).__next__)  # smaller numbers mark the ends of texts
    words = np.array([n for own in chosen for n in (*map(number.__getitem__, split[own]), own)], np.int64)
    text = np.repeat(np.array(chosen, np.int64), sizes[chosen] + 1)
    starts = dict(zip(chosen, (np.cumsum(sizes[chosen] + 1) - sizes[chosen] - 1).tolist()))
    for start, length, period in maximal_runs(words, text, shortest):
        own = int(text[start])
        runs[own].append((start - starts[own], length, period))
    collapsed = []
    for own, found in zip(split, runs):
        found.sort(key=lambda run: (run[0], run[2]))
        kept, done = [], 0
        for first, past in sorted((start + period, start + length) for start, length, period in found):
            kept += own[done:first]
            done = max(done, past)
        collapsed.append(" ".join(kept + own[done:] if found else own))
    return pd.DataFrame({"n_words": sizes, "runs": runs, "collapsed": collapsed})


def periodic_runs(text: Column, shortest: int = 12) -> Column:
    """(n_words, runs, collapsed): the runs of a text, and its words without the repetitions.

    A run is a stretch of at least `shortest` words and two periods that no
    neighbouring word extends; its period is the smallest it has. `runs` holds
    them by start, then period. `collapsed` keeps the first period of each run,
    joined by single spaces. Null and empty texts have no words and no runs. A
    text is always looked at as a whole.
    """

    @F.pandas_udf(f"n_words long, runs {RUNS}, collapsed string")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [runs_of_texts(chunk["text"].tolist(), shortest) for chunk in in_chunks([pd.DataFrame({"text": texts})], "text")]
            yield pd.concat(parts, ignore_index=True) if parts else runs_of_texts([], shortest)

    return found(F.coalesce(text, F.lit("")))


def summarise_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: how many runs it has, its longest one, and digests of all runs and of what remains."""
    found = docs.select(F.col(f"`{key}`").alias(key), periodic_runs(F.col(f"`{text}`")).alias("found")).select(key, "found.*")
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.less")).alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(-1000 * F.col("longest.less") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
