"""Byte-level BPE encoding and decoding by replaying the merges over a vocabulary of pieces.

Instead of searching each piece for its next merge, all new distinct pieces of
a chunk of text are merged together: an inverted index leads from a merge's
rank to the places where its pair stands, ranks are applied in order, and each
merge updates only the pairs it touches.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashflow.llm.units import UnitEncoder, in_chunks

# The published split pattern of the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes -> rank, from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines.splitlines() if line)}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece by its lowest-ranked pair at each step, leftmost first."""
    parts = [piece[i:i + 1] for i in range(len(piece))] if piece not in ranks else [piece]
    while len(parts) > 1:
        rank, at = min((ranks.get(a + b, len(ranks) + 256), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if parts[at] + parts[at + 1] not in ranks:
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[part] for part in parts]


class MergeTable:
    """The ranks as arrays: which id two neighbouring ids merge into. An id is its token's rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.none = max(ranks.values()) + 1  # stands for "these two never merge"
        pairs = {
            (ranks[token[:i]] << 32) | ranks[token[i:]]: rank
            for token, rank in ranks.items() for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()] + [self.none], np.int64)
        self.keys = np.append(self.keys, np.int64(2**63 - 1))
        self.tokens = [b""] * self.none
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left << 32) | right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.merged[at], self.none)


def replay_merges(pieces: list[bytes], table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all pieces in a row, and for each byte how many ids end before it (one more entry at the end).

    A piece that is a token itself gets that token's id.

    All pieces lie in one array of ids, linked to their neighbours. `places`
    is the inverted index: merge rank -> positions whose pair has that rank.
    """
    if not pieces:
        return np.zeros(0, np.int64), np.zeros(1, np.int64)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    ends = np.cumsum(sizes)
    n = int(ends[-1])
    ids = table.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
    word = np.repeat(np.arange(len(pieces)), sizes)
    after = np.arange(1, n + 2)
    before = np.arange(-1, n)
    gone = np.zeros(n + 1, bool)
    after[n] = n
    after[ends - 1] = n  # position n is a wall after every piece
    before[(ends - sizes)] = n
    ids = np.append(ids, table.none)
    pair = np.append(table.lookup(ids[:-1], ids[after[:-1]]), table.none)
    own = np.fromiter((table.ranks.get(p, -1) for p in pieces), np.int64, len(pieces))
    whole = own >= 0
    pair[:-1][whole[word]] = table.none

    order = np.argsort(pair, kind="stable")
    order = order[: np.searchsorted(pair[order], table.none)]
    values, first = np.unique(pair[order], return_index=True)
    places = {rank: [spots] for rank, spots in zip(values.tolist(), np.split(order, first[1:]))} if len(order) else {}
    due = list(places)
    heapq.heapify(due)
    unusual: set[int] = set()
    while due:
        rank = heapq.heappop(due)
        noted = places.pop(rank)
        spots = noted[0] if len(noted) == 1 else np.unique(np.concatenate(noted))
        spots = spots[pair[spots] == rank]  # a neighbour may have changed since the place was noted
        if not len(spots):
            continue
        chained = after[spots[:-1]] == spots[1:]
        if chained.any():  # in a run such as "aaaa" every second pair merges, from the left
            index = np.arange(len(spots))
            begin = np.maximum.accumulate(np.where(np.append(False, chained), 0, index))
            spots = spots[(index - begin) % 2 == 0]
        right = after[spots]
        beyond = after[right]
        ids[spots] = rank
        pair[right] = table.none
        gone[right] = True
        after[spots] = beyond
        before[beyond] = spots
        before[n] = n
        touched = np.concatenate([spots, before[spots]])
        new = table.lookup(ids[touched], ids[after[touched]])
        pair[touched] = new
        pair[n] = table.none
        live = new < table.none
        if not live.any():
            continue
        touched, new = touched[live], new[live]
        if (new < rank).any():  # a pair that should have come first: such pieces are merged one by one
            unusual.update(word[touched[new < rank]].tolist())
        order = np.argsort(new, kind="stable")
        new, touched = new[order], touched[order]
        cuts = np.flatnonzero(new[1:] != new[:-1]) + 1
        bounds = [0, *cuts.tolist(), len(new)]
        for start, end in zip(bounds, bounds[1:]):
            found = int(new[start])
            if found in places:
                places[found].append(touched[start:end])
            else:
                places[found] = [np.unique(touched[start:end])]
                heapq.heappush(due, found)

    begins = ends - sizes
    gone[:n][whole[word]] = True
    gone[begins[whole]] = False
    ids[begins[whole]] = own[whole]
    for i in unusual:
        parts = merge_piece(pieces[i], table.ranks)
        lengths = [len(table.tokens[part]) for part in parts]
        at = begins[i] + np.cumsum([0, *lengths[:-1]])
        gone[begins[i]:ends[i]] = True
        gone[at] = False
        ids[at] = parts
    alive = ~gone[:n]
    return ids[:n][alive], np.append(0, np.cumsum(alive))


class BytePairCodec:
    """Encodes and decodes whole texts by one rank file."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.table = MergeTable(ranks)
        self.split = regex.compile(pattern).findall
        self.units = UnitEncoder(self._encode_whole, self._encode_spaced)

    def _encode_pieces(self, pieces: list[str], texts: list[str], extra: int) -> list[bytes]:
        """Ids of `texts`, which the pieces make up; each text has `extra` more bytes there."""
        ids, before = replay_merges([p.encode("utf-8") for p in pieces], self.table)
        sizes = np.fromiter((len(t.encode("utf-8")) + extra for t in texts), np.int64, len(texts))
        bounds = (4 * before[np.append(0, np.cumsum(sizes))]).tolist()
        packed = ids.astype("<u4").tobytes()
        return [packed[start:end] for start, end in zip(bounds, bounds[1:])]

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        return self._encode_pieces([piece for t in texts for piece in self.split(t)], texts, extra=0)

    def _encode_spaced(self, units: list[str]) -> list[bytes]:
        return self._encode_pieces(self.split(" " + " ".join(units)), units, extra=1)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        return self.units.encode(texts)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.table.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=2)
def shipped_codec(name: str) -> BytePairCodec:
    """The codec of a rank file that Spark has sent to this worker; kept between tasks."""
    with open(SparkFiles.get(name), "rb") as file:
        return BytePairCodec(parse_ranks(file.read()))


def encode_texts(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `docs`: its key, `ids` (little-endian unsigned 32-bit), and `decoded`, the bytes of the ids.

    Null texts count as empty and have no ids. Repeated rows are encoded each.
    `ranks_path` is read on the driver, and Spark ships the file to the workers.
    """
    docs.sparkSession.sparkContext.addFile(ranks_path)
    name = ranks_path.rstrip("/").rsplit("/", 1)[-1]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = shipped_codec(name)
        for chunk in in_chunks(batches, "text"):
            ids = codec.encode(chunk["text"].fillna("").tolist())
            yield pd.DataFrame({"key": chunk["key"], "ids": ids, "decoded": [codec.decode(x) for x in ids]})

    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    encoded = rows.mapInPandas(run, f"key {kind}, ids binary, decoded binary")
    return encoded.withColumnRenamed("key", key)
