"""Near-duplicate documents by SimHash, with pigeonring filtering of candidates.

Two fingerprints within `distance` bits, cut into a ring of segments, have a
starting segment from which every run of consecutive segments stays within its
proportional share of the distance. The first segments of that run must even be
equal, so they serve as the key under which candidates meet; the longer runs
then discard most candidates before the full bit count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashflow.llm.common import ROW, stored
from crashflow.llm.components import connected_components

BITS = 64
SEED = 42


def simhash(text: str, shingle: int) -> int:
    """Fingerprint of a text's word shingles, as a signed 64-bit integer; 0 for a text without words."""
    # Splitting bytes cuts at the space and \\t \\n \\v \\f \\r only, and lowers A-Z only.
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, last, 50_000):
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), SEED) for i in range(start, min(last, start + 50_000))),
            np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle: int) -> Column:
    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return hashed(F.coalesce(text, F.lit("")))


def ring_masks(segments: int, distance: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """For each starting segment: the bits that must be equal, and (bits, budget) of every longer run."""
    cuts = [BITS * i // segments for i in range(segments + 1)]
    parts = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(cuts, cuts[1:])]

    def signed(mask: int) -> int:
        return mask - (1 << BITS) if mask >> (BITS - 1) else mask

    out = []
    for start in range(segments):
        equal, runs, mask = 0, [], 0
        for length in range(1, segments + 1):
            mask |= parts[(start + length - 1) % segments]
            budget = length * distance // segments
            if budget == 0:
                equal = mask
            else:
                runs.append((signed(mask), budget))
        out.append((signed(equal), runs))
    return out


def near_links(prints: DataFrame, distance: int, segments: int, bucket: int) -> DataFrame:
    """(a, b) of distinct fingerprints: every pair within `distance` bits is linked, directly or through others.

    `prints` has one column `print` of distinct fingerprints. Groups of up to
    `bucket` candidates are compared with each other. In larger ones, such as
    the variants of one much-copied text, comparing all would be quadratic;
    there, two fingerprints are linked when both lie within half the distance
    of a common point, which is the same condition.
    """
    rings = ring_masks(segments, distance)
    keyed = prints.select("print", F.explode(F.array(*[
        F.struct(F.lit(start).alias("start"), F.col("print").bitwiseAND(F.lit(equal)).alias("part"))
        for start, (equal, _) in enumerate(rings)
    ])).alias("key")).select("print", "key.*")
    sizes = keyed.groupBy("start", "part").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    met = stored(keyed.join(sizes, ["start", "part"]), "simhash-candidates")

    def near(start: Column, a: Column, b: Column) -> Column:
        differ = a.bitwiseXOR(b)
        passed = F.lit(False)
        for i, (_, runs) in enumerate(rings):
            within = F.lit(True)
            for mask, budget in runs:
                within = within & (F.bit_count(differ.bitwiseAND(F.lit(mask))) <= budget)
            passed = F.when(start == i, within).otherwise(passed)
        return passed

    groups = met.where(F.col("size") <= bucket).groupBy("start", "part").agg(F.collect_list("print").alias("prints"))
    pairs = groups.select("start", "prints", F.explode("prints").alias("a")).select(
        "a", F.explode(F.filter("prints", lambda b: (b > F.col("a")) & near(F.col("start"), F.col("a"), b))).alias("b"))

    points = met.where(F.col("size") > bucket).select("print").distinct().withColumn("point", F.col("print"))
    for _ in range(distance // 2):
        flips = F.expr(f"transform(sequence(0, {BITS - 1}), i -> point ^ shiftleft(1L, i))")
        points = points.select("print", F.explode(F.concat(F.array("point"), flips)).alias("point")).distinct()
    # At most as many fingerprints share a point as lie within half the distance of it.
    shared = points.groupBy("point").agg(F.sort_array(F.collect_set("print")).alias("prints")).where(F.size("prints") > 1)
    chained = shared.select(F.col("prints")[0].alias("a"), F.explode(F.expr("slice(prints, 2, size(prints) - 1)")).alias("b"))
    return pairs.unionAll(chained).distinct()


def group_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2, segments: int = 7, bucket: int = 64
) -> DataFrame:
    """The caller's rows as a struct column, with `row`, `print`, `group` and `component_id`.

    `row` numbers the rows; `print` is the fingerprint; `group` is the same
    for all documents that links of at most `distance` bits connect, and
    `component_id` is the smallest key among them (null keys are passed over).
    Null, empty and blank texts share the fingerprint 0. Columns of any name
    pass through inside the struct. `distance` must be even.
    """
    if distance < 2 or distance % 2:
        raise ValueError("distance must be an even number of bits, 2 or more")
    rows = stored(
        docs.select(
            F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(ROW),
            F.monotonically_increasing_id().alias("row"),
            fingerprints(F.col(f"`{text}`"), shingle).alias("print"),
        ),
        "simhash-documents",
    )
    prints = stored(rows.groupBy("print").agg(F.min(f"{ROW}.`{key}`").alias("first")), "simhash-prints")
    roots = connected_components(near_links(prints.select("print"), distance, segments, bucket))
    grouped = prints.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first", F.coalesce("root", "print").alias("group"))
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    return rows.join(stored(grouped.join(smallest, "group").select("print", "group", "component_id"), "simhash-groups"), "print")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **options: int) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest key, then the first row."""
    rows = group_near_duplicates(docs, key, text, **options)
    chosen = rows.groupBy("group").agg(F.min(F.struct(F.col(f"{ROW}.`{key}`").isNull().alias("keyless"), F.col(f"{ROW}.`{key}`").alias("key"), "row")).alias("best"))
    kept = rows.join(chosen.select(F.col("best.row").alias("row")), "row", "left_semi")
    return kept.select(f"{ROW}.*")
