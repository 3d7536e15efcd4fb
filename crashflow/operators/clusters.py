"""Groups of crashes that share modules and add-ons, whatever their signatures."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashflow.functions.common import reuse
from crashflow.operators.correlation import module_lines
from crashflow.sources.processed import processed_docs

# Items beyond this many, the rarest, don't guide the clustering; they still count in the distances.
VOCABULARY = 1 << 20


def crash_items(archive: DataFrame) -> DataFrame:
    """Per readable document its module files and add-on ids in lower case, each once and in order."""
    addons = F.coalesce(F.col("addons"), F.array().cast("array<array<string>>"))
    names = F.concat(F.transform(module_lines(), lambda f: F.get(f, 1)), F.transform(addons, lambda a: F.get(a, 0)))
    items = F.array_sort(F.array_distinct(F.transform(F.filter(names, lambda n: n != ""), lambda n: F.lower(n))))
    return processed_docs(archive).select("uuid", items.alias("items"))


def assign_clusters(sets: DataFrame, k: int) -> DataFrame:
    """Adds `cluster` to distinct item sets with their `crashes`: k-means, with no cluster left empty.

    k-means can lose a cluster on the way; it then starts again from other
    item sets. With no more than `k` sets, each is a cluster of its own.
    """
    if sets.limit(k + 1).count() <= k:
        return sets.withColumn("cluster", F.row_number().over(Window.orderBy("items")))  # at most k rows
    vectors = reuse(
        CountVectorizer(inputCol="items", outputCol="features", binary=True, minDF=1, vocabSize=VOCABULARY).fit(sets).transform(sets))
    for attempt in range(20):
        kmeans = KMeans(k=k, weightCol="crashes", maxIter=200, tol=1e-6, seed=attempt, initMode="random" if attempt else "k-means||")
        assigned = kmeans.fit(vectors).transform(vectors).select("items", "crashes", F.col("prediction").alias("cluster"))
        if assigned.select("cluster").distinct().count() == k:
            return assigned
    raise ValueError(f"no {k} clusters found among these crashes; ask for fewer")


def cluster_crashes(archive: DataFrame, k: int = 8) -> DataFrame:
    """Every readable archived crash with its cluster and its Euclidean distance from the cluster's mean.

    Crashes with the same items are clustered as one weighted row. An item is a
    coordinate of 0 or 1, so the squared distance of a set from a mean is its
    size, less twice the mean's values at its items, plus the mean's own square.
    """
    crashes = reuse(crash_items(archive))
    sets = reuse(crashes.groupBy("items").agg(F.count(F.lit(1)).alias("crashes")))
    assigned = reuse(assign_clusters(sets, k))
    sizes = assigned.groupBy("cluster").agg(F.sum("crashes").alias("total"))
    exploded = assigned.select("cluster", "crashes", "items", F.explode("items").alias("item"))
    means = reuse(exploded.groupBy("cluster", "item").agg(F.sum("crashes").alias("n")).join(sizes, "cluster").select(
        "cluster", "item", (F.col("n") / F.col("total")).alias("mean")))
    squares = means.groupBy("cluster").agg(F.sum(F.col("mean") * F.col("mean")).alias("square"))
    shared = exploded.join(means, ["cluster", "item"]).groupBy("items").agg(F.sum("mean").alias("shared"))
    squared = F.size("items") - 2 * F.coalesce("shared", F.lit(0.0)) + F.coalesce("square", F.lit(0.0))
    distances = assigned.join(squares, "cluster", "left").join(shared, "items", "left").select(
        "items", F.col("cluster").cast("int").alias("cluster"), F.sqrt(F.greatest(squared, F.lit(0.0))).alias("distance"))
    return crashes.join(distances, "items").select("uuid", "cluster", "distance")
