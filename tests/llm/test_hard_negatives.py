"""Hard negatives against a full comparison. All vectors are made up for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashflow.llm import hard_negatives


def every_negative(ids, labels, vectors, anchors, scale=256):
    held, out = np.floor(scale * vectors).astype(np.int64), []
    for i in anchors:
        score = held @ held[i]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            near = [j for j in order if labels[j] != labels[i] and 30 * score[p] <= 100 * score[j] <= 90 * score[p]][:10]
            out += [tuple(map(int, (ids[i], ids[p], rank, ids[j], score[p], score[j]))) for rank, j in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [256, 2 * 10**7])  # the second needs more bits than doubles hold exactly
def test_negatives_equal_those_of_a_full_comparison(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 200)
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((900, 6)).round(1)  # coarse values give many ties
    vectors[100:300] = vectors[0]
    ids, labels = np.arange(900), rng.choice([0, 0, 0, 1, 2], 900)
    rows = [(int(i), v.tolist(), int(c), "own") for i, v, c in zip(ids, vectors, labels)]
    odd = [(1000, None, 1, ""), (1100, [1.0] * 6, None, ""), (1200, [float("inf")] * 6, 1, ""), (1300, [None] * 6, 1, ""), (None, [1.0] * 6, 1, ""), (1400, [1.0], 1, "")]
    table = spark.createDataFrame(rows + odd + rows[:50], "vec_id long, embedding array<double>, label int, anchor string")
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 50 == 0, scale=scale)
    assert sorted(map(tuple, found.collect())) == every_negative(ids, labels, vectors, ids[::50], scale)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_lists_are_left_unread_once_no_vector_can_matter():
    rng = np.random.default_rng(6)
    vectors = np.column_stack([rng.standard_normal(4000), rng.standard_normal((4000, 3)) / 100])
    reads = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            reads.append(len(self))
            return np.asarray(self) @ other

    block = hard_negatives.SortedBlock(np.arange(4000), np.zeros(4000), vectors.view(Counted), np.argsort(vectors, axis=0).T)
    (ids, _), = block.search(np.array([1.0, 0, 0.1, 0]), np.ones(4000, bool), [hard_negatives.Wanted(-100, 100, 5)])
    assert ids.tolist() == np.argsort(-(vectors @ [1, 0, 0.1, 0]))[:5].tolist()
    assert sum(reads) < 400


def test_anchors_are_not_copied_for_every_block(spark):
    """Such a table grows with the square of the vectors, too large to send around."""
    rows = [(i, i % 2, [i % 7, i % 5, 1]) for i in range(60)]
    vectors = spark.createDataFrame(rows, "id long, label int, vector array<long>")
    wanted = F.expr("array(struct(0 AS place, -1000L AS low, 1000L AS high, 3 AS most))")
    anchors = vectors.where("id < 4").withColumns({"anchor": F.col("id"), "wanted": wanted})
    blocks = hard_negatives.sorted_blocks(vectors, 3, np.float64)
    found = hard_negatives.search_blocks(blocks, 3, anchors, 2, np.float64, False, "bigint")
    assert found.groupBy("anchor").count().where("count = 9").count() == 4  # three from each block
    assert "explode" not in found._jdf.queryExecution().optimizedPlan().toString()
