"""Packs tokenised texts into fixed-length training sequences.

A sequence is a bin with several limits at once: tokens, segments (pieces that
must not attend to each other) and loss-bearing tokens. The next piece for a
bin is the one whose needs point most in the direction of what is left of the
bin: the largest dot product of the two vectors. Every task packs the rows it
reads, so nothing is shuffled.
"""

from __future__ import annotations

import functools
import itertools
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crashflow.llm.units import UnitEncoder, in_chunks

END_OF_TEXT = 1  # the id put after every document


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.segments, self.loss_tokens], np.float64)


def best_fit(needs: np.ndarray, left: np.ndarray, limits: np.ndarray) -> int:
    """Row of `needs` that fits into `left` with the largest dot product, each axis scaled by its limit; -1 if none fits."""
    score = needs @ (left / limits**2)
    score[(needs > left).any(axis=1)] = -1
    at = int(score.argmax())
    return at if score[at] >= 0 else -1


def pack_vectors(needs: np.ndarray, limits: np.ndarray) -> list[list[int]]:
    """Bins of row numbers; every row lies in exactly one bin and no bin exceeds a limit.

    A row that exceeds a limit by itself gets a bin of its own.
    """
    open_rows = np.arange(len(needs))
    bins = []
    while len(open_rows):
        left, chosen = limits.copy(), []
        while len(open_rows) and (at := best_fit(needs[open_rows], left, limits)) >= 0:
            left = left - needs[open_rows[at]]
            chosen.append(int(open_rows[at]))
            open_rows = np.delete(open_rows, at)
        if not chosen:
            chosen = [int(open_rows[0])]
            open_rows = open_rows[1:]
        bins.append(chosen)
    return bins


def pack_examples(
    examples: DataFrame, tokens: str = "n_tokens", loss_tokens: str = "n_loss_tokens", limits: Limits = Limits(), pool: int = 4096
) -> DataFrame:
    """Instruction examples, never cut, with `sequence_id` and `offset` added (columns of these names are replaced).

    Up to `pool` examples are packed at a time. A null count is 0; an example
    over a limit stands alone in its sequence.
    """
    rest = examples.drop("sequence_id", "offset")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, len(batch), pool):
                part = batch.iloc[start:start + pool].reset_index(drop=True)
                size = part[tokens].fillna(0).to_numpy(np.float64)
                needs = np.column_stack([size, np.ones(len(part)), part[loss_tokens].fillna(0).to_numpy(np.float64)])
                sequence, offset = np.zeros(len(part), np.int64), np.zeros(len(part), np.int64)
                for rows in pack_vectors(needs, limits.vector()):
                    sequence[rows] = number
                    offset[rows] = np.cumsum(size[rows]) - size[rows]
                    number += 1
                yield part.assign(sequence_id=sequence, offset=offset)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema.fields)
    return rest.mapInPandas(run, f"{fields}, sequence_id long, offset long")


@functools.lru_cache(maxsize=2)
def shipped_encoder(name: str) -> UnitEncoder:
    """The encoder of a tokenizer file that Spark has sent to this worker; kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
    tokenizer = Tokenizer.from_file(SparkFiles.get(name))
    tokenizer.encode_special_tokens = True

    def whole(texts: list[str]) -> list[bytes]:
        # The fast form leaves out character offsets, which nothing here needs.
        found = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        packed = np.fromiter(itertools.chain.from_iterable(found), "<u4").tobytes()
        ends = list(itertools.accumulate(4 * len(ids) for ids in found))
        return [packed[start:end] for start, end in zip([0, *ends], ends)]

    # Each character of a byte-level token stands for one byte.
    vocabulary = tokenizer.get_vocab()
    width = np.zeros(max(vocabulary.values()) + 1, np.int64)
    width[list(vocabulary.values())] = list(map(len, vocabulary))

    def spaced(units: list[str]) -> list[bytes]:
        # One long text costs far less than as many short ones; the widths tell where each unit ends in it.
        packed = whole([" " + " ".join(units)])[0]
        reached = np.cumsum(width[np.frombuffer(packed, "<u4")])
        wanted = np.cumsum([len(u.encode("utf-8")) + 1 for u in units])
        last = np.searchsorted(reached[:-1], wanted)
        if not np.array_equal(reached[last], wanted):  # a tokenizer that changes the text before it is split
            return whole([" " + u for u in units])
        ends = (4 * (last + 1)).tolist()
        return [packed[start:end] for start, end in zip([0, *ends], ends)]

    return UnitEncoder(whole, spaced)


@dataclass
class Piece:
    """Part of a document that still needs a place."""

    key: object
    start: int
    ids: memoryview
    total: int

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return (Piece(self.key, self.start, self.ids[:4 * n], self.total),
                Piece(self.key, self.start + n, self.ids[4 * n:], self.total))

    def __len__(self) -> int:
        return len(self.ids) // 4


class SequenceWriter:
    """Places pieces of one task's documents and collects the rows that describe them."""

    def __init__(self, limits: Limits, first_sequence: int, max_gap: int):
        self.limits, self.next_sequence, self.max_gap = limits, first_sequence, max_gap
        self.rows: list[tuple] = []
        self.waiting: list[Piece] = []

    def place(self, pieces: list[Piece]) -> None:
        offset = 0
        for p in pieces:
            self.rows.append((p.key, p.start, len(p), zlib.crc32(p.ids), p.total, self.next_sequence, offset))
            offset += len(p)
        self.next_sequence += 1

    def add(self, key: object, ids: bytes) -> None:
        piece = Piece(key, 0, memoryview(ids), len(ids) // 4)
        most = min(self.limits.tokens, self.limits.loss_tokens)
        while len(piece) >= most:
            head, piece = piece.cut(most)
            self.place([head])
        if len(piece):
            self.waiting.append(piece)

    def fill(self, keep: int) -> None:
        """Packs until at most `keep` pieces wait. A gap of over `max_gap` tokens that no piece fits is closed by a cut."""
        limits = self.limits.vector()
        # Column by column in memory: best_fit then reads each axis in one go.
        needs = np.asfortranarray(np.array([[len(p), 1, len(p)] for p in self.waiting], np.float64).reshape(-1, 3))
        free = np.ones(len(needs), bool)
        cut_off: list[Piece] = []
        while free.sum() > keep:
            left, chosen = limits.copy(), []
            while free.any():
                at = best_fit(needs, left, limits)
                if at < 0:
                    break
                left -= needs[at]
                needs[at] = limits + 1  # placed: fits nowhere any more
                free[at] = False
                chosen.append(self.waiting[at])
            gap = int(min(left[0], left[2]))
            if gap > self.max_gap and left[1] >= 1 and free.any():
                at = int(np.flatnonzero(free)[0])
                head, rest = self.waiting[at].cut(gap)
                chosen.append(head)
                self.waiting[at] = rest
                needs[at] = [len(rest), 1, len(rest)]
                gap = 0
            if gap > self.max_gap and not free.any():
                cut_off = chosen  # the last sequence of all: see finish()
                break
            self.place(chosen)
        self.waiting = [self.waiting[i] for i in np.flatnonzero(free)] + cut_off

    def finish(self) -> None:
        """Packs what waits. The last tokens go to sequences of 1024, 512, ... tokens, which need no padding."""
        self.fill(0)
        rest, self.waiting = self.waiting, []
        total = sum(map(len, rest))
        while total:
            room = 1 << (total.bit_length() - 1)
            total -= room
            chosen = []
            while room:
                piece = rest.pop(0)
                if len(piece) > room:
                    piece, left = piece.cut(room)
                    rest.insert(0, left)
                chosen.append(piece)
                room -= len(piece)
            self.place(chosen)

    def take(self) -> list[tuple]:
        rows, self.rows = self.rows, []
        return rows


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    key: str = "doc_id",
    text: str = "text",
    limits: Limits = Limits(),
    pool: int = 2048,
    max_gap: int = 8,
) -> DataFrame:
    """One row per piece of a document: where it starts and lies, and a checksum of its ids.

    Every document is its ids and one end id; null texts count as empty and
    keep the end id. Documents over the limit are cut into full sequences; the
    remainders are packed `pool` at a time, and up to `max_gap` tokens of a
    sequence may stay empty. Repeated rows are packed each. `tokenizer_path`
    is read on the driver, and Spark ships the file to the workers.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name = tokenizer_path.rstrip("/").rsplit("/", 1)[-1]
    columns = [key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shipped_encoder(name)
        writer = SequenceWriter(limits, TaskContext.get().partitionId() << 32, max_gap)
        for chunk in in_chunks(batches, "text"):
            for doc, ids in zip(chunk["key"], encoder.encode(chunk["text"].fillna("").tolist())):
                writer.add(doc, ids + end)
                if len(writer.waiting) >= pool:
                    writer.fill(pool // 4)
            yield pd.DataFrame(writer.take(), columns=columns)
        writer.finish()
        yield pd.DataFrame(writer.take(), columns=columns)

    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInPandas(
        run, f"`{key}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
