"""Approximate nearest neighbours by largest inner product.

Vectors are grouped into lists around learned centres, and a query looks into
the lists nearest to it. There, vectors are rotated at random and read in blocks
of columns: after each block, a hypothesis test on the distance so far drops the
vectors that are very unlikely to be among the best. Survivors are scored
exactly on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashflow.llm.common import stored

COLUMNS = 16  # read between two tests
DOUBT = 2.1  # how many deviations a partial distance must exceed the bound by
BLOCK_ROWS = 2048
SLACK = 1e-9  # keeps ties that rounding would part


def unpack(data: bytes, dims: int) -> np.ndarray:
    return np.frombuffer(data, np.float64).reshape(-1, dims)


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """One more coordinate gives all vectors the same length, which turns the largest inner product into the least distance."""
    return np.column_stack([vectors, np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))])


def learn_centres(sample: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """k-means on a sample; a centre that loses all its vectors moves to a random one."""
    random = np.random.default_rng(7)
    centres = sample[random.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(rounds):
        own = nearest_lists(sample, centres, 1)[:, 0]
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], sample[random.integers(len(sample), size=len(centres))])
    return centres


def nearest_lists(vectors: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """The `n` nearest centres of each vector, nearest first."""
    out = []
    for part in np.array_split(vectors, max(1, len(vectors) // 4096)):
        out.append(np.argsort((centres**2).sum(axis=1) - 2 * part @ centres.T, axis=1, kind="stable")[:, :n])
    return np.concatenate(out)


@dataclass
class ScanIndex:
    """What every worker needs: centres of the lists and the rotation."""

    centres: np.ndarray
    rotation: np.ndarray
    longest: float

    def search(self, vectors: np.ndarray, queries: np.ndarray, k: int) -> list[np.ndarray]:
        """For each query, the rows of `vectors` that may be among its `k` nearest."""
        turned = lifted(vectors, self.longest) @ self.rotation
        aimed = np.column_stack([queries, np.zeros(len(queries))]) @ self.rotation
        dims, first = turned.shape[1], min(len(turned), max(64, 2 * k))

        def apart(rows: slice | np.ndarray, start: int, end: int) -> np.ndarray:
            """Squared distances of all queries to `rows` in the columns from `start` to `end`."""
            own, other = aimed[:, start:end], turned[rows, start:end]
            return (own**2).sum(axis=1)[:, None] + (other**2).sum(axis=1) - 2 * own @ other.T

        known = apart(slice(0, first), 0, dims)
        bound = np.partition(known, k - 1, axis=1)[:, k - 1:k] if first >= k else np.full((len(aimed), 1), np.inf)
        rows = np.arange(first, len(turned))
        distance = np.zeros((len(aimed), len(rows)))
        wanted = np.ones(distance.shape, bool)
        for start in range(0, dims, COLUMNS):
            end = min(dims, start + COLUMNS)
            distance += apart(rows, start, end)
            scale = 1.0 if end == dims else dims / end / (1 + DOUBT / np.sqrt(end)) ** 2
            wanted &= distance * scale <= bound + SLACK
            stay = wanted.any(axis=0)
            if not stay.all():  # vectors that no query wants any more are not read further
                rows, distance, wanted = rows[stay], distance[:, stay], wanted[:, stay]
        every = np.column_stack([known, np.where(wanted, distance, np.inf)])
        rows = np.append(np.arange(first), rows)
        if every.shape[1] > k:
            bound = np.partition(every, k - 1, axis=1)[:, k - 1:k]
        return [rows[own] for own in (every <= bound + SLACK) & np.isfinite(every)]


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector) of the distinct rows whose vectors can be compared, in double precision.

    Left out are null ids and vectors, vectors with null, infinite or NaN
    parts, zero vectors, and vectors of another length than most.
    """
    own = vectors.select(F.col(f"`{key}`").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    usual = own.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    return own.where(F.size("vector") == (usual["dims"] if usual else 0)).distinct()


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding",
    k: int = 20, probe_share: float = 0.7, max_lists: int = 1024, max_sample: int = 20_000,
) -> DataFrame:
    """(query_id, rank, `key`, score): the `k` nearest vectors found for each query, nearest first, ties to the smaller key.

    A query never finds its own key. If there are no more than `k` others, all
    are returned. Rows that cannot be compared take no part (see `usable`);
    repeated rows count once. Centres are learned from at most `max_sample`
    vectors chosen by a hash of their key, but every vector is indexed.
    `probe_share` is the share of lists that a query looks into: vectors without
    any clusters need 0.7 for a recall over 0.9, clustered ones far less. Of many
    equal vectors, only the k + 1 smallest keys can ever be returned, so only
    those are kept.
    """
    kind = vectors.schema[key].dataType.simpleString()
    result = f"query_id {kind}, id {kind}, score double"
    every = usable(vectors, key, vector)
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    base = stored(every.withColumn("place", place).where(F.col("place") <= k + 1).drop("place"), "vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    n, longest = base.agg(F.count(F.lit(1)), F.max(length)).first()
    columns = [F.col("query_id"), F.col("rank"), F.col("id").alias(key), F.col("score")]
    if not n:
        return base.sparkSession.createDataFrame([], result).withColumn("rank", F.lit(1)).select(*columns)
    sample = np.array([r[0] for r in base.orderBy(F.xxhash64("id"), "id").limit(max_sample).select("vector").toLocalIterator()])
    dims = sample.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(11).standard_normal((dims + 1, dims + 1)))[0]
    index = ScanIndex(learn_centres(lifted(sample, longest), int(min(max_lists, max(1, n**0.5 / 4)))), rotation, longest)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                own = nearest_lists(lifted(np.stack(batch["vector"]), index.longest), index.centres, 1)[:, 0]
                yield pd.DataFrame({"list": own, "id": batch["id"], "vector": [v.tobytes() for v in batch["vector"]]})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Joins the rows of a list, which come one after another, into blocks of bounded size."""
        for batch in batches:
            for own, rows in batch.groupby("list", sort=False):
                for start in range(0, len(rows), BLOCK_ROWS):
                    part = rows.iloc[start:start + BLOCK_ROWS]
                    yield pd.DataFrame({"list": [own], "ids": [part["id"].tolist()], "vectors": [b"".join(part["vector"])]})

    packed = f"list int, ids array<{kind}>, vectors binary"
    placed = stored(base.mapInPandas(assign, f"list int, id {kind}, vector binary"), "vector-lists")
    blocks = placed.repartition("list").sortWithinPartitions("list").mapInPandas(pack, packed)
    sizes = np.zeros(len(index.centres), np.int64)  # at most max_lists
    for row in placed.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]

    def aim(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sends each query to its nearest lists, and to more of them until they hold enough vectors."""
        for batch in batches:
            if len(batch):
                aimed = np.column_stack([np.stack(batch["vector"]), np.zeros(len(batch))])
                order = nearest_lists(aimed, index.centres, len(sizes))
                wanted = (np.cumsum(sizes[order], axis=1) - sizes[order] < 2 * k + 2) | (np.arange(len(sizes)) < max(16, probe_share * len(sizes)))
                row, at = np.nonzero(wanted)
                yield pd.DataFrame({
                    "list": order[row, at], "id": batch["id"].to_numpy()[row],
                    "vector": [v.tobytes() for v in batch["vector"].to_numpy()[row]]})

    asked = usable(queries, key, vector).where(F.size("vector") == dims).mapInPandas(aim, f"list int, id {kind}, vector binary")
    groups = asked.repartition("list").sortWithinPartitions("list").mapInPandas(pack, packed)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, held, own = np.asarray(row.ids), unpack(row.vectors, dims), unpack(row.asked, dims)
                names, near, scores = [], [], []
                for name, query, rows in zip(row.query_ids, own, index.search(held, own, k + 1)):
                    rows = rows[ids[rows] != name]
                    score = (held[rows] * query).sum(axis=1)
                    best = np.lexsort((ids[rows], -score))[:k]
                    names += [name] * len(best)
                    near.append(ids[rows][best])
                    scores.append(score[best])
                yield pd.DataFrame({"query_id": names, "id": np.concatenate(near), "score": np.concatenate(scores)})

    met = blocks.join(groups.select("list", F.col("ids").alias("query_ids"), F.col("vectors").alias("asked")), "list")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return met.mapInPandas(scan, result).withColumn("rank", rank).where(F.col("rank") <= k).select(*columns)
