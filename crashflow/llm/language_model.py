"""Scores texts with a language model whose n-gram counts live in a log-frequency Bloom filter.

Counts of all words and word pairs are quantised to levels of growing width. An
n-gram of level q is put into the filter q times, as (n-gram, 1) to
(n-gram, q), so its count is read back by asking for one level after another
until the filter says no. The filter is cut into slices by n-gram, each as large
as its n-grams need, and no worker ever holds more than one slice: chunks of
text send their distinct n-grams to the slices and get the counts back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashflow.llm.common import ROW, stored
from crashflow.llm.units import in_chunks

END = np.uint64(xxhash.xxh64_intdigest(b"\n"))  # ends every text; no word contains a line break
BITS_PER_ENTRY = 10
PROBES = 4
PAIR_SHIFT = 24  # bits of a pair's hash that are not sent
LEVELS = np.unique(np.concatenate([np.arange(1, 9), 8 * 1.15 ** np.arange(1, 180)]).astype(np.int64))  # lowest count of each level
MIDDLES = np.append(0, (LEVELS[:-1] + np.maximum(LEVELS[1:] - 1, LEVELS[:-1])) / 2)


def mix(keys: np.ndarray, salt: int) -> np.ndarray:
    """Spreads keys over all 64 bits, differently for each salt."""
    x = keys + np.uint64((salt * 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """Word -> 64-bit hash, remembered for as long as it stays small."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 250_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def tokenise(texts: list[str], known: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, each text closed by END, and the number of tokens of each text."""
    tokens, sizes = [], []
    for text in texts:
        words = text.encode("utf-8").lower().split()  # cuts at ASCII white space, lowers A-Z only
        tokens.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
        tokens.append(np.array([END]))
        sizes.append(len(words) + 1)
    return np.concatenate(tokens), np.array(sizes)


def pairs(tokens: np.ndarray) -> np.ndarray:
    """A key for every token with the one before it; a text's first token follows an END."""
    return mix(np.append(END, tokens[:-1]), 1) ^ tokens


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and their total counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def slice_of(keys: np.ndarray, slices: int) -> np.ndarray:
    return (mix(keys, 2) % np.uint64(slices)).astype(np.int64)


def dealt(keys: np.ndarray, slices: int) -> tuple[np.ndarray, list[int]]:
    """The order that puts keys slice by slice, and where each slice begins and ends in it."""
    own = slice_of(keys, slices)
    order = np.argsort(own, kind="stable")
    return order, np.searchsorted(own[order], np.arange(slices + 1)).tolist()


@dataclass
class CountFilter:
    """A Bloom filter with room for all n-grams it is built from."""

    bits: np.ndarray  # packed
    size: int  # bits, fewer than 2**32

    @staticmethod
    def spots(start: np.ndarray, step: np.ndarray, level: int, probe: int, size: int) -> np.ndarray:
        """Bit of one probe: every key walks through the filter with a step of its own."""
        at = (start + np.uint64(level * PROBES + probe) * step) >> np.uint64(32)
        return ((at * np.uint64(size)) >> np.uint64(32)).view(np.int64)

    @staticmethod
    def walk(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return mix(keys, 3), mix(keys, 4) | np.uint64(1)

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> CountFilter:
        level = np.searchsorted(LEVELS, counts, side="right")
        size = max(64, int(level.sum()) * BITS_PER_ENTRY)
        start, step = cls.walk(keys)
        bits = np.zeros(size, bool)
        for q in range(1, int(level.max(initial=0)) + 1):
            more = level >= q
            start, step, level = start[more], step[more], level[more]
            for probe in range(PROBES):
                bits[cls.spots(start, step, q, probe, size)] = True
        return cls(np.packbits(bits, bitorder="little"), size)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Each key's level; 0 for keys that are not in the filter."""
        level = np.zeros(len(keys), np.uint8)
        start, step = self.walk(keys)
        alive = np.arange(len(keys))
        for q in range(1, len(LEVELS)):
            for probe in range(PROBES):
                at = self.spots(start, step, q, probe, self.size)
                found = (self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
                if not found.all():
                    start, step, alive = start[found], step[found], alive[found]
            if not len(alive):
                break
            level[alive] = q
        return level


def in_planes(numbers: np.ndarray, width: int) -> bytes:
    """The `width` low bytes of each number: first all lowest bytes, then all second ones and so on, which compresses well."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def from_planes(data: bytes, width: int) -> np.ndarray:
    numbers = np.zeros((len(data) // width, 8), np.uint8)
    numbers[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return numbers.view("<i8").ravel()


MESSAGE = "slice int, chunk long, a binary, b binary, c binary, d binary, tokens long, types long"


def read_chunks(texts: DataFrame, slices: int, places: bool) -> DataFrame:
    """Messages about each chunk of texts. `texts`: row, learn, text, from stored files, so that chunks are the same each time.

    Without `places`, every slice gets the chunk's distinct n-grams and their
    counts in the texts to learn from. Pairs keep 40 bits of their hash, far
    more than the filter tells apart. With `places`, there is one message that
    names the pair at each place and the word in each pair; reading the texts
    again costs less than carrying it past the slices.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for chunk in in_chunks(batches, "text"):
            tokens, sizes = tokenise(chunk["text"].tolist(), known)
            learn = np.repeat(chunk["learn"].to_numpy(bool), sizes)
            row = chunk["row"].to_numpy(np.int64).tobytes()
            parts, found = [], []
            for keys, shift, width in ((tokens, 0, 8), (pairs(tokens), PAIR_SHIFT, 5)):
                distinct, first, at = np.unique(keys, return_index=True, return_inverse=True)
                order, bounds = dealt(distinct, slices)
                if places:
                    place = np.empty(len(order), np.int64)
                    place[order] = np.arange(len(order))
                    found.append(place[at])
                else:
                    counts = np.bincount(at[learn], minlength=len(distinct))[order]
                    distinct, cuts = distinct[order] >> np.uint64(shift), list(zip(bounds, bounds[1:]))
                    parts += [[in_planes(distinct[a:b], width) for a, b in cuts], [in_planes(counts[a:b], 4) for a, b in cuts]]
            if places:
                word_at, pair_at = found
                rows = [(-1, row, in_planes(sizes, 8), in_planes(pair_at, 4), in_planes(word_at[first[order]], 4))]
            else:
                rows = [(i, *own) for i, own in enumerate(zip(*parts))]
            number = xxhash.xxh64_intdigest(row) - (1 << 63)
            yield pd.DataFrame(rows, columns=["slice", *"abcd"]).assign(chunk=number, tokens=0, types=0)

    return texts.mapInPandas(read, MESSAGE)


def answer_chunks(messages: DataFrame, slices: int) -> DataFrame:
    """Builds each slice from all its messages, then answers them.

    An answer holds the exact counts of the words, the filter's levels of words
    and pairs, and the slice's number of tokens and of distinct words.
    """

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [batch for batch in batches if len(batch)]
        if not held:
            return
        asked = pd.concat(held, ignore_index=True)

        def learnt(keys: str, width: int, counts: str) -> tuple[np.ndarray, np.ndarray]:
            own = [(from_planes(k, width).view(np.uint64), from_planes(n, 4)) for k, n in zip(asked[keys], asked[counts])]
            return summed(*(np.concatenate(part) for part in zip(*((k[n > 0], n[n > 0]) for k, n in own))))

        words, counts = learnt("a", 8, "b")
        pair, pair_counts = learnt("c", 5, "d")
        levels = CountFilter.build(np.append(words, pair), np.append(counts, pair_counts))
        tokens, types = int(counts.sum()), len(words)
        words, counts = np.append(words, np.uint64(2**64 - 1)), np.append(counts, 0)  # one past the last word
        for row in asked.itertuples():
            own = from_planes(row.a, 8).view(np.uint64)
            at = np.searchsorted(words, own)
            exact = np.where(words[at] == own, counts[at], 0)
            found = levels.levels(np.append(own, from_planes(row.c, 5).view(np.uint64)))
            yield pd.DataFrame({
                "slice": [row.slice], "chunk": [row.chunk], "a": [in_planes(exact, 8)], "b": [found.tobytes()], "c": [b""], "d": [b""],
                "tokens": [tokens], "types": [types]})

    # One partition per slice, which is what a worker's memory has room for.
    return messages.repartitionById(slices, "slice").mapInPandas(answer, MESSAGE)


def score_chunk(rows: pd.DataFrame, pair_weight: float) -> pd.DataFrame:
    """The scores of a chunk's texts from the chunk and the answers of all slices."""
    rows = rows.sort_values("slice")
    chunk, answers = rows.iloc[0], rows.iloc[1:]
    sizes, pair_at = from_planes(chunk["b"], 8), from_planes(chunk["c"], 4)
    word_at = from_planes(chunk["d"], 4)[pair_at]
    tokens, types = int(answers["tokens"].sum()), int(answers["types"].sum())

    exact = [from_planes(a, 8) for a in answers["a"]]
    levels = [np.frombuffer(b, np.uint8) for b in answers["b"]]
    seen = MIDDLES[np.concatenate([own[:len(words)] for own, words in zip(levels, exact)])]
    seen_pair = MIDDLES[np.concatenate([own[len(words):] for own, words in zip(levels, exact)])]
    exact = np.concatenate(exact)

    before = seen[np.append(word_at[-1], word_at[:-1])]  # every text ends with END, so one comes before each text
    alone = (seen[word_at] + 1) / (tokens + types + 1)
    together = np.minimum(1, seen_pair[pair_at] / np.maximum(before, 1))
    starts = np.cumsum(sizes) - sizes
    return pd.DataFrame({
        "row": np.frombuffer(chunk["a"], np.int64),
        "n_tokens": sizes,
        "n_known": np.add.reduceat((exact > 0).astype(np.int64)[word_at], starts),
        "train_tokens": tokens,
        "base_score": np.add.reduceat(np.log10(exact + 1.0)[word_at], starts) - sizes * np.log10(tokens + types + 1),
        "score": np.add.reduceat(np.log10((1 - pair_weight) * alone + pair_weight * together), starts),
    })


def score_texts(docs: DataFrame, learn_from: Column, text: str = "text", pair_weight: float = 0.1, slice_bytes: int = 16_000_000) -> DataFrame:
    """The caller's rows as a struct column, with `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score`.

    The model learns from the rows for which `learn_from` is true. `base_score`
    is the add-one unigram log10 probability from exact counts; `score` is the
    log10 probability by words and word pairs from the filter, which holds every
    n-gram of those rows. There is one slice for about `slice_bytes` of text.
    Null texts count as empty and consist of their end token. Words are told
    apart by 64-bit hash.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(ROW)
    rows = stored(
        docs.select(row, F.monotonically_increasing_id().alias("row"), F.coalesce(learn_from, F.lit(False)).alias("learn")), "numbered-texts")
    texts = rows.select("row", "learn", F.coalesce(F.col(f"{ROW}.`{text}`"), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = int(min(1 << 15, max(16, size // slice_bytes)))
    answers = answer_chunks(read_chunks(texts, slices, places=False), slices)
    scores = answers.unionAll(read_chunks(texts, slices, places=True)).groupBy("chunk").applyInPandas(
        lambda own: score_chunk(own, pair_weight),
        "row long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return rows.join(stored(scores, "text-scores"), "row").select(ROW, "n_tokens", "n_known", "train_tokens", "base_score", "score")
