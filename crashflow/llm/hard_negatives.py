"""Mines hard negatives: vectors of another label that score close to an anchor's positives.

Scores are integer inner products, so that ties are ties everywhere. Vectors lie
in blocks with one sorted list per dimension. For an anchor, the lists are read
from the end that its sign prefers; every vector met is scored in full. What the
last values read would add up to is the most that an unseen vector can score.
Once that falls strictly below what a search still needs, the rest of the block
stays unread.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashflow.llm.common import stored

BLOCK_ROWS = 8192  # vectors in a block, about
GROUP_ROWS = 2048  # anchors sent to a block together, about
FIRST_DEPTH = 8  # places of each list read before the first test; four times as many before the next
MET_ENOUGH = 0.05  # of a block's vectors; with more than that met, the others are read without the lists


@dataclass
class Wanted:
    """The best `most` vectors that score from `low` to `high`."""

    low: int
    high: int
    most: int


@dataclass
class SortedBlock:
    """Some vectors with their sorted lists: `order[d]` holds the rows by ascending value in dimension d."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    order: np.ndarray

    def search(self, anchor: np.ndarray, allowed: np.ndarray, wanted: list[Wanted]) -> list[tuple[np.ndarray, np.ndarray]]:
        """(ids, scores) for each search among the allowed rows: best first, ties to the smaller id."""
        n, dims = len(self.vectors), np.flatnonzero(anchor)
        weights = anchor[dims]

        def read(start: int, end: int) -> np.ndarray:
            """These places of each list, counted from the end that the anchor's sign prefers."""
            return np.where((weights > 0)[:, None], self.order[dims, n - end:n - start][:, ::-1], self.order[dims, start:end])

        seen, scores = np.zeros(n, bool), np.zeros(n, self.vectors.dtype)
        depth = 0 if len(dims) else n  # all vectors score 0 for an anchor without direction
        seen[:] = depth == n
        reach = FIRST_DEPTH
        while depth < n:
            if seen.mean() > MET_ENOUGH:
                scores, depth = self.vectors @ anchor, n
                seen[:] = True
                break
            met, lists = np.zeros(n, bool), read(depth, min(reach, n))
            met[lists] = True
            new = np.flatnonzero(met & ~seen)
            scores[new] = self.vectors[new] @ anchor
            seen[new] = True
            depth, reach = min(reach, n), 4 * reach
            unseen = (weights * self.vectors[lists[:, -1], dims]).sum()
            own = scores[seen & allowed]
            if all(unseen < self._needed(own, search) for search in wanted):
                break
        rows = np.flatnonzero(seen & allowed)
        met_scores, found = scores[rows], []
        for search in wanted:
            own = rows[(met_scores >= search.low) & (met_scores <= search.high)]
            if len(own) > search.most:  # only the best and their ties are worth sorting
                own = own[scores[own] >= np.partition(scores[own], -search.most)[-search.most]]
            best = own[np.lexsort((self.ids[own], -scores[own]))][:search.most]
            found.append((self.ids[best], scores[best]))
        return found

    @staticmethod
    def _needed(scores: np.ndarray, search: Wanted) -> float:
        """The score that an unseen vector must reach to matter."""
        fitting = scores[(scores >= search.low) & (scores <= search.high)]
        return np.partition(fitting, -search.most)[-search.most] if len(fitting) >= search.most else search.low


def whole_vectors(rows: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """(id, label, vector) of the distinct rows that can be compared, components x as floor(scale * x).

    Left out are rows without id, label or vector, with a null, infinite or NaN
    component, of another length than most, or with components so large that a
    score might need more than 55 bits.
    """
    plain = rows.select(
        F.col(f"`{key}`").alias("id"), F.col(f"`{label}`").alias("label"), F.col(f"`{vector}`").cast("array<double>").alias("vector"),
    ).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * scale <= F.sqrt(F.lit(2.0**55) / F.size("vector")))))
    usual = plain.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    return plain.where(F.size("vector") == (usual["dims"] if usual else 0)).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale))).distinct()


def sorted_blocks(vectors: DataFrame, blocks: int, exact: type) -> DataFrame:
    """The vectors in blocks of about equal size, each with its sorted lists."""
    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}

    def sort_lists(rows: pd.DataFrame) -> pd.DataFrame:
        held = np.stack(rows["vector"]).astype(exact)
        return pd.DataFrame({
            "block": rows["block"].iloc[:1], "ids": [rows["id"].tolist()], "labels": [rows["label"].tolist()],
            "vectors": [held.tobytes()], "lists": [np.argsort(held, axis=0, kind="stable").T.astype(np.int32).tobytes()]})

    numbered = vectors.withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)))
    return numbered.groupBy("block").applyInPandas(
        sort_lists, f"block long, ids array<{kinds['id']}>, labels array<{kinds['label']}>, vectors binary, lists binary")


def search_blocks(blocks: DataFrame, n_blocks: int, anchors: DataFrame, n_groups: int, exact: type, same_label: bool, id_type: str) -> DataFrame:
    """(anchor, place, id, score): what each anchor's searches find in each block.

    `anchors`: anchor (a key), id, label, vector, wanted (place, low, high, most).
    Groups of anchors are held against the blocks where these lie, so no table
    of blocks times anchors is shuffled or broadcast.
    """
    asked = F.collect_list(F.struct("anchor", "id", "label", "vector", "wanted"))
    groups = anchors.groupBy(F.pmod("anchor", F.lit(n_groups)).alias("group")).agg(asked.alias("asked")).select(
        F.col("asked.anchor").alias("anchors"), F.col("asked.id").alias("own_ids"), F.col("asked.label").alias("own_labels"),
        F.flatten("asked.vector").alias("own_vectors"), F.transform("asked.wanted", F.size).alias("searches"),
        F.flatten("asked.wanted").alias("wanted"),
    ).select("*", *[F.col(f"wanted.{c}").alias(c) for c in ("place", "low", "high", "most")]).drop("wanted")
    groups = stored(groups, "anchor-groups")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, labels = np.asarray(row.ids), np.asarray(row.labels)
                held = np.frombuffer(row.vectors, exact).reshape(len(ids), -1)
                block = SortedBlock(ids, labels, held, np.frombuffer(row.lists, np.int32).reshape(-1, len(ids)))
                vectors = np.asarray(row.own_vectors).astype(exact).reshape(len(row.anchors), -1)
                ends = np.cumsum(row.searches)
                anchors, places, ids_found, scores_found = [], [], [], []
                for anchor, own_id, label, own_vector, start, end in zip(row.anchors, row.own_ids, row.own_labels, vectors, ends - row.searches, ends):
                    allowed = (labels == label) & (ids != own_id) if same_label else labels != label
                    searches = [Wanted(*w) for w in zip(row.low[start:end], row.high[start:end], row.most[start:end])]
                    for place, (own, scores) in zip(row.place[start:end], block.search(own_vector, allowed, searches)):
                        anchors += [anchor] * len(own)
                        places += [place] * len(own)
                        ids_found.append(own)
                        scores_found.append(scores)
                yield pd.DataFrame({
                    "anchor": anchors, "place": places, "id": np.concatenate(ids_found), "score": np.concatenate(scores_found).astype(np.int64)})

    met = blocks.repartition(n_blocks).crossJoin(groups).drop("block")
    return met.mapInPandas(scan, f"anchor long, place int, id {id_type}, score long")


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 10, from_percent: int = 30, to_percent: int = 90, scale: int = 256,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), ranked from 1 for each positive.

    An anchor's positives are the `positives` other rows of its label that score
    highest. For each, the `negatives` best rows of other labels are returned
    whose score lies between the two percentages of the positive's score, both
    included. Ties go to the smaller key. Fewer are returned where there are
    fewer, none for a positive with a negative score. Rows that cannot be
    compared take no part (see `whole_vectors`); repeated rows count once; an
    empty table gives an empty result. `is_anchor` is a condition on the caller's
    columns. Every anchor is held against all rows: nothing is approximate.
    """
    spark = vectors.sparkSession
    id_type = vectors.schema[key].dataType.simpleString()
    chosen = vectors.withColumn("_anchor", F.coalesce(is_anchor, F.lit(False)))
    every = stored(whole_vectors(vectors, key, vector, label, scale), "whole-vectors")
    asked = whole_vectors(chosen.where("_anchor").drop("_anchor"), key, vector, label, scale)
    asked = stored(asked.join(every, ["id", "label", "vector"], "left_semi").withColumn("anchor", F.xxhash64("id", "label", "vector")), "anchors")
    n, dims, largest = every.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    n_blocks, n_groups = max(1, -(-n // BLOCK_ROWS)), max(1, -(-asked.count() // GROUP_ROWS))
    # Doubles multiply faster and hold whole numbers exactly up to 53 bits.
    exact = np.float64 if not n or dims * largest**2 < 2**53 else np.int64
    blocks = stored(sorted_blocks(every, n_blocks, exact), "sorted-blocks")

    def best(found: DataFrame, by: list[str], most: int) -> DataFrame:
        order = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", order).where(F.col("rank") <= most)

    def search(low: Column, high: Column, most: int, place: Column) -> Column:
        return F.struct(place.cast("int").alias("place"), low.cast("long").alias("low"), high.cast("long").alias("high"), F.lit(most).alias("most"))

    anywhere = F.array(search(F.lit(-(1 << 62)), F.lit(1 << 62), positives, F.lit(0)))
    near = best(search_blocks(blocks, n_blocks, asked.withColumn("wanted", anywhere), n_groups, exact, True, id_type), ["anchor"], positives)
    near = stored(near.select("anchor", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    low, high = F.expr(f"(positive_score * {from_percent} + 99) div 100"), F.expr(f"positive_score * {to_percent} div 100")
    windows = near.where("positive_score >= 0").groupBy("anchor").agg(F.collect_list(search(low, high, negatives, F.col("place"))).alias("wanted"))
    far = search_blocks(blocks, n_blocks, asked.join(windows, "anchor"), n_groups, exact, False, id_type)
    return best(far, ["anchor", "place"], negatives).join(near, ["anchor", "place"]).join(
        asked.select("anchor", F.col("id").alias("anchor_id")), "anchor",
    ).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
