"""Periodic runs against a search of every start and period. All texts are made up for these tests."""

import hashlib
import random

from pyspark.sql import functions as F

from crashflow.llm.periodic import periodic_runs, runs_of_texts, summarise_runs


def every_run(words, shortest):
    """(start, length, period) of all runs, found by following each period from each word."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            own = words[start:start + length]
            if length >= max(shortest, 2 * period) and not any(own[q:] == own[:-q] for q in range(1, period)):
                found.append((start, length, period))
            i += i == start
    return sorted(found, key=lambda run: (run[0], run[2]))


def looping_texts(rnd, n):
    for _ in range(n):
        words = [rnd.choice("abcde"[:rnd.choice([1, 2, 3, 5])]) for _ in range(rnd.randint(0, 80))]
        if words and rnd.random() < 0.5:
            start, period = rnd.randrange(len(words)), rnd.randint(1, 1 + len(words) // 3)
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        yield words


def test_runs_equal_those_of_a_full_search():
    rnd = random.Random(4)
    for shortest in (12, 5, 2):
        texts = list(looping_texts(rnd, 600))
        found = runs_of_texts([" \t".join(t) for t in texts], shortest)
        for words, runs, collapsed in zip(texts, found["runs"], found["collapsed"]):
            expected = every_run(words, shortest)
            assert runs == expected
            repeated = {i for start, length, period in expected for i in range(start + period, start + length)}
            assert collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_very_long_and_odd_texts(spark):
    rows = [(1, "la " * 200_000), (2, None), (3, ""), (4, "la " * 12), (4, "la " * 12), (5, "la " * 11), (6, "la\u00a0la " * 12)]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in summarise_runs(docs).collect()}
    assert summarise_runs(docs).count() == len(rows)
    assert (found[1].start, found[1].length, found[1].period, found[1].exponent_milli) == (0, 200_000, 1, 200_000_000)
    assert found[4].runs_sha256 == hashlib.sha256(b"0,12,1\n").hexdigest()
    assert found[1].collapsed_sha256 == found[4].collapsed_sha256 == hashlib.sha256(b"la").hexdigest()
    assert (found[5].n_runs, found[5].start) == (0, None)
    assert found[6].length == 12  # a no-break space does not part words
    assert found[2].collapsed_sha256 == found[3].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert docs.limit(0).select(periodic_runs(F.col("text"))).count() == 0
