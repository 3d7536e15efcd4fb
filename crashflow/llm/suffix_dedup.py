"""Removes byte strings that occur more than once anywhere in a corpus.

A string of `depth` bytes is removed wherever it occurs if it occurs at two or
more places. Where words count too, a string ends earlier if it then holds more
than the given number of words; its end depends on nothing but its own bytes, so
equal strings still end alike. Every such string has a marker, the smallest hash of its short
substrings, so equal strings always carry equal markers. Neighbouring strings
with one marker form a run; runs are what moves through the cluster:

1. Runs whose marker occurs once in the corpus cannot repeat.
2. Runs that are equal as a whole repeat as a whole.
3. The few runs that share a marker but differ are sent to one place by marker.
   There the suffixes of all shards of text are interleaved: blocks of suffixes
   with an equal beginning are refined pass by pass, each pass ordering them by
   the rank of what follows, until blocks share `depth` bytes. Suffixes alone in
   their block drop out, so no pass sorts all suffixes again, and the blocks
   that are left are the repeated intervals.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashflow.llm.common import ROW, stored
from crashflow.llm.units import in_chunks

GRAM = 32  # bytes of the short substrings; a power of two
LONGEST_RUN = 4096  # runs of very repetitive text are cut here
ONE_SPACE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5)
COMPARED_BYTES = 2_000_000  # of text whose suffixes are refined together; longer shares of one marker are counted


def gram_hashes(data: np.ndarray, size: int = GRAM) -> np.ndarray:
    """64-bit hash of each `size` bytes, a power of two, built from the hashes of halves."""
    value = data.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    value ^= value >> np.uint64(29)
    step = 1
    while step < size:
        value = value[:-step] * np.uint64(0xBF58476D1CE4E5B9) + value[step:]
        value ^= value >> np.uint64(31)
        step *= 2
    return value


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest value of each `size` neighbours."""
    n = len(values)
    blocks = np.append(values, np.full(-n % size, np.iinfo(np.uint64).max, np.uint64)).reshape(-1, size)
    head = np.minimum.accumulate(blocks, axis=1).ravel()
    tail = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(tail[:n - size + 1], head[size - 1:n])


def least_within(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Smallest of the `sizes[i]` values from each place i on."""
    out = np.empty(len(sizes), np.uint64)
    powers = np.frexp(sizes)[1] - 1
    for power in range(powers.min(), powers.max() + 1):
        at = np.flatnonzero(powers == power)
        if len(at):
            least = sliding_min(values, 1 << power)
            out[at] = np.minimum(least[at], least[at + sizes[at] - (1 << power)])
    return out


def string_ends(text: bytes, depth: int, words: int | None) -> np.ndarray:
    """Where the string that starts at each byte ends, for all starts whose string lies within the text.

    That is after `depth` bytes or, if that comes first, where more than `words`
    words have ended.
    """
    n = len(text)
    ends = np.arange(depth, n + depth)
    if words is not None:
        space = np.frombuffer(text.translate(ONE_SPACE), np.uint8) == 32
        stop = np.append(False, ~space & np.append(space[1:], True)[:n])  # does a word end before this byte?
        stops = np.append(np.flatnonzero(stop), np.full(words + 1, n + depth))
        ends = np.minimum(ends, stops[np.cumsum(stop[:n]) + words])
    return ends[:np.searchsorted(ends, n, side="right")]


def comparable(text: bytes, depth: int, words: int | None) -> tuple[bytes, np.ndarray]:
    """The text as it is compared, and the size of the string that starts at each byte.

    If words count, all white space is alike, and a string includes the one that ends its last word.
    """
    ends = string_ends(text, depth, words)
    return text if words is None else text.translate(ONE_SPACE) + b" ", np.minimum(ends - np.arange(len(ends)) + 1, depth)


def text_runs(text: bytes, depth: int, words: int | None = None) -> list[tuple[int, int, int, int, bool]]:
    """(marker, start, strings, digest, repeats inside) for every run of a text."""
    text, sizes = comparable(text, depth, words)
    if not len(sizes):
        return []
    hashes = gram_hashes(np.frombuffer(text, np.uint8))
    markers = sliding_min(hashes, depth - GRAM + 1) if words is None else least_within(hashes, sizes - GRAM + 1)
    first = np.append(0, np.flatnonzero(markers[1:] != markers[:-1]) + 1)
    bounds = np.append(first, len(markers)).tolist()
    # A run can only hold one string twice if its marker occurs twice within it.
    at = np.flatnonzero(np.isin(hashes, markers[first]))
    own = {}
    for value, place in zip(hashes[at].tolist(), at.tolist()):
        own.setdefault(value, []).append(place)
    out = []
    for start, end in zip(bounds, bounds[1:]):
        marker = int(markers[start])
        inside = sum(start <= p < end + int(sizes[end - 1]) - GRAM for p in own[marker]) > 1
        for cut in range(start, end, LONGEST_RUN):
            stop = min(end, cut + LONGEST_RUN)
            digest = hashlib.blake2b(text[cut:stop + int(sizes[stop - 1]) - 1], digest_size=8).digest()
            out.append((marker - (1 << 63), cut, stop - cut, int.from_bytes(digest, "little", signed=True), inside))
    return out


def repeated_starts(shards: list[bytes], sizes: list[np.ndarray]) -> np.ndarray:
    """For all shards in a row: does the string that starts here occur at another place too?

    `sizes` are those of the strings that start at the first bytes of each
    shard; no others count. They are more than 8 and never reach into the next shard.
    """
    text = np.frombuffer(b"".join(shards), np.uint8)
    n = len(text)
    lengths = np.fromiter(map(len, shards), np.int64, len(shards))
    ends = np.cumsum(lengths)
    room = np.repeat(ends, lengths) - np.arange(n)  # bytes left in the own shard
    size = np.zeros(n, np.int64)  # 0: no string starts here
    for start, own in zip((ends - lengths).tolist(), sizes):
        size[start:start + len(own)] = own
    found = np.zeros(n, bool)
    longest = size.max(initial=0)
    if not longest:
        return found
    reach = 8
    head = np.lib.stride_tricks.sliding_window_view(text, reach)
    alive = np.flatnonzero(room[:n - reach + 1] >= reach)
    keys = np.ascontiguousarray(head[alive]).view(">u8").ravel().astype(np.uint64)
    rank = np.zeros(n, np.int64)  # 0: alone in its block

    def blocks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of all keys that are not alone, and the numbers of their blocks."""
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        block = np.cumsum(np.append(True, ordered[1:] != ordered[:-1])[:len(keys)])
        shared = np.bincount(block)[block] > 1
        return order[shared], block[shared]

    while len(alive):
        shared, block = blocks(keys)
        rank[:] = 0
        rank[alive[shared]] = block
        alive = np.flatnonzero(rank)
        # Strings of up to twice the reach are equal if their first and their last part are.
        ending = alive[(size[alive] > reach) & (size[alive] <= 2 * reach)]
        last = ending + size[ending] - reach
        ending, last = ending[rank[last] > 0], last[rank[last] > 0]
        begun = pd.factorize(rank[ending] * (2 * reach + 1) + size[ending])[0]
        found[ending[blocks((begun.astype(np.uint64) << np.uint64(32)) | rank[last].astype(np.uint64))[0]]] = True
        if 2 * reach >= longest:
            break
        alive = alive[room[alive] >= 2 * reach]
        alive = alive[rank[alive + reach] > 0]
        keys = (rank[alive].astype(np.uint64) << np.uint64(32)) | rank[alive + reach].astype(np.uint64)
        reach *= 2
    return found


def string_hashes(region: bytes, sizes: np.ndarray) -> np.ndarray:
    """64-bit hash of the string of `sizes[i]` bytes at each place i, from those of its first and its last part, which overlap."""
    data, out = np.frombuffer(region, np.uint8), sizes.astype(np.uint64)
    powers = np.frexp(sizes)[1] - 1
    for power in range(powers.min(initial=64), powers.max(initial=0) + 1):
        at = np.flatnonzero(powers == power)
        if len(at):
            parts = gram_hashes(data, 1 << power)
            out[at] += parts[at] * np.uint64(0x94D049BB133111EB) + parts[at + sizes[at] - (1 << power)]
    return (out ^ (out >> np.uint64(32))).view(np.int64)


def whole_markers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows that come ordered by marker, in frames of about COMPARED_BYTES that never part a marker."""
    rest = None
    for batch in itertools.chain(batches, [None]):
        if batch is None:
            ready = rest
        else:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            unfinished = rows["marker"] == (rows["marker"].iloc[-1] if len(rows) else 0)
            ready, rest = rows[~unfinished], rows[unfinished]
        if ready is not None and len(ready):
            before = ready["region"].str.len().cumsum().groupby(ready["marker"], sort=False).transform("first")
            yield from (frame for _, frame in ready.groupby(before // COMPARED_BYTES, sort=False))


def spans_of(flags: np.ndarray) -> list[tuple[int, int]]:
    """(first, one past last) of every stretch of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def repeated_spans(docs: DataFrame, depth: int, words: int | None = None) -> DataFrame:
    """(text_key, spans): where strings that repeat start, for each text that has any. `docs`: text_key, text."""

    def find_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in in_chunks(batches, "text"):
            rows = [(key, *run) for key, text in zip(chunk["text_key"], chunk["text"]) for run in text_runs(text.encode("utf-8"), depth, words)]
            yield pd.DataFrame(rows, columns=["text_key", "marker", "start", "n", "digest", "inside"])

    found = docs.mapInPandas(find_runs, "text_key string, marker long, start long, n long, digest long, inside boolean")
    # Equal texts give equal rows, which are counted before they are sent.
    runs = stored(found.groupBy("text_key", "marker", "start", "n", "digest", "inside").agg(F.count(F.lit(1)).alias("copies")), "text-runs")
    same = ["marker", "digest", "n"]
    kinds = stored(
        runs.groupBy(*same).agg(
            F.sum("copies").alias("places"), F.max("inside").alias("inside"), F.min(F.struct("text_key", "start")).alias("at")),
        "text-run-kinds",
    )
    markers = kinds.groupBy("marker").agg(F.count(F.lit(1)).alias("variants"), F.sum(F.col("n") + depth).alias("bytes"))
    unsettled = kinds.join(markers, "marker").where("variants > 1 or inside")
    texts = docs.select("text_key", F.col("text").cast("binary").alias("text"))
    regions = (
        unsettled.select(*same, "bytes", F.col("at.text_key").alias("text_key"), F.col("at.start").alias("start"))
        .join(texts, "text_key")
        .select(*same, "bytes", F.expr(f"substring(text, cast(start + 1 as int), cast(n + {depth - 1} as int))").alias("region"))
        .dropDuplicates(same)
    )

    regions = stored(regions, "unsettled-runs")

    def strings_of(region: bytes, n: int) -> tuple[bytes, np.ndarray]:
        text, sizes = comparable(region, depth, words)
        return text, sizes[:n]  # what starts later belongs to another run

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_markers(batches):
            shards, sizes = zip(*map(strings_of, rows["region"], rows["n"]))
            flags = repeated_starts(shards, sizes)
            ends = np.cumsum([len(s) for s in shards]).tolist()
            rows = rows.assign(spans=[spans_of(flags[a:b]) for a, b in zip([0, *ends], ends)])
            yield rows.loc[rows["spans"].str.len() > 0, [*same, "spans"]]

    def hash_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                hashes = string_hashes(*strings_of(row.region, row.n))
                yield pd.DataFrame({"marker": row.marker, "digest": row.digest, "n": row.n, "first": np.arange(len(hashes)), "string": hashes})

    span = "array<struct<first: long, past: long>>"
    few, many = regions.where(F.col("bytes") <= COMPARED_BYTES), regions.where(F.col("bytes") > COMPARED_BYTES)
    partly = few.drop("bytes").repartition("marker").sortWithinPartitions("marker").mapInPandas(
        compare, f"marker long, digest long, n long, spans {span}")
    strings = many.mapInPandas(hash_strings, "marker long, digest long, n long, first long, string long")
    repeating = strings.groupBy("marker", "string").agg(F.count(F.lit(1)).alias("places")).where("places > 1")
    counted = strings.join(repeating, ["marker", "string"], "left_semi").groupBy(*same).agg(
        F.collect_list(F.struct("first", (F.col("first") + 1).alias("past"))).alias("spans"))
    whole = kinds.where("places > 1").select(*same, F.expr(f"cast(array(named_struct('first', 0L, 'past', n)) as {span})").alias("spans"))
    repeated = stored(
        whole.unionAll(partly).unionAll(counted).groupBy(*same).agg(F.flatten(F.collect_list("spans")).alias("spans")), "repeated-runs")
    placed = runs.join(repeated, same).select(
        "text_key", F.transform("spans", lambda s: F.struct((F.col("start") + s["first"]).alias("first"), (F.col("start") + s["past"]).alias("past"))).alias("spans"))
    return placed.groupBy("text_key").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def cut_repeats(docs: DataFrame, text: str = "text", depth: int = 400, whole_characters: bool = False, words: int | None = None) -> DataFrame:
    """The caller's rows as a struct column, with `kept` (bytes), `n_bytes`, `n_removed` and `n_spans`.

    Every byte is removed that lies in a string of `depth` bytes which starts
    at another place too, in the same text or another; matches never cross
    texts. Null texts count as empty; all copies of a repeated row lose the
    same bytes; columns of any name pass through inside the struct. What is
    left need not be valid UTF-8 if a cut falls into a character; with
    `whole_characters`, the rest of such a character goes too.

    With `words` (15 or more), shorter strings are removed too if they hold more
    than so many words, the first of which may be the end of a longer word. All
    white space then counts as equal.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(ROW),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
    ).withColumn("text_key", F.concat_ws("-", F.hex(F.xxhash64("text")), F.hex(F.hash("text")), F.octet_length("text")))
    spans = repeated_spans(rows.select("text_key", "text"), depth, words)

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for whole, own in zip(texts, spans):
            data = whole.encode("utf-8")
            if own is None or not len(own):
                out.append((data, len(data), 0, 0))
                continue
            kept, done, removed = [], 0, []
            ends = string_ends(data, depth, words)
            for first, last in sorted((s["first"], s["past"] - 1) for s in own):
                if removed and first <= removed[-1][1]:
                    removed[-1][1] = max(removed[-1][1], int(ends[last]))
                else:
                    removed.append([first, int(ends[last])])
            for first, past in removed:
                kept.append(data[done:first])
                done = past
            left = b"".join([*kept, data[done:]])
            if whole_characters:
                left = left.decode("utf-8", "ignore").encode("utf-8")
            out.append((left, len(data), sum(b - a for a, b in removed), len(removed)))
        return pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    # Only one copy of each text is sent: the one inside the caller's row.
    joined = rows.select(ROW, "text_key").join(spans, "text_key", "left")
    whole = F.coalesce(F.col(f"{ROW}.`{text}`"), F.lit(""))
    return joined.select(ROW, cut(whole, "spans").alias("cut")).select(ROW, "cut.*")
