"""Connected components of a link table, computed without collecting links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashflow.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link to another; the root is the smallest node reachable.

    `links` has two columns of one orderable type, in either direction,
    repeats allowed. Two steps alternate until nothing changes: every node
    hands its larger neighbours to its smallest one, then its smaller ones.
    Chains shrink by a constant factor in each pass, and a node with very many
    links only adds rows to joins, which Spark can split.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high != low").distinct()
    edges = stored(edges, "links")
    state = None
    while True:
        new = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if new[0] == 0 or new == state:
            break
        state = new
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        large = both.where("other > node").join(least, "node").select(
            F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()
        roots = large.groupBy("high").agg(F.min("low").alias("root"))
        small = large.join(roots, "high").select(F.col("low").alias("high"), F.col("root").alias("low")).unionAll(
            roots.select("high", F.col("root").alias("low")))
        edges = stored(small.where("high != low").distinct(), "links")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).unionAll(
        edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
