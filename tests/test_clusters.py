"""Clusters of crashes by shared items, checked with plain arrays."""

import json

import numpy as np
import pytest

from crashflow.operators.clusters import cluster_crashes, crash_items


def check(archive, k):
    """Distances are exact, no cluster is empty, and nearly every crash is in the cluster with the nearest mean."""
    items = {r.uuid: r["items"] for r in crash_items(archive).collect()}
    rows = cluster_crashes(archive, k).collect()
    assert sorted(r.uuid for r in rows) == sorted(items)
    names = sorted({i for s in items.values() for i in s})
    at = {n: i for i, n in enumerate(names)}
    points = np.zeros((len(rows), len(names)))
    for i, r in enumerate(rows):
        points[i, [at[n] for n in items[r.uuid]]] = 1
    of = np.array([r.cluster for r in rows])
    labels = np.unique(of)
    assert len(labels) == min(k, len({tuple(s) for s in items.values()}))
    means = np.array([points[of == c].mean(axis=0) for c in labels])
    distance = np.sqrt(((points[:, None] - means[None]) ** 2).sum(axis=2))
    own = distance[np.arange(len(rows)), np.searchsorted(labels, of)]
    assert np.allclose(own, [r.distance for r in rows], atol=1e-6)
    assert (distance.min(axis=1) < own - 1e-9).mean() <= 0.01
    assert len({(tuple(items[r.uuid]), r.cluster) for r in rows}) == len({tuple(s) for s in items.values()})


def test_clusters_of_the_archive(spark, sf_dir):
    check(spark.read.parquet(f"{sf_dir}/processed_crashes.parquet"), 8)


@pytest.mark.parametrize("kinds", [1, 5, 8, 9, 12])
def test_few_item_sets(spark, kinds):
    # Made-up documents: the first kind has no items, the others one to four modules and an add-on.
    def document(i):
        kind = i % kinds
        lines = [f"Module|{'Lib' if i % 2 else 'lib'}{kind * j}.dll|{i}|||||" for j in range(1, kind % 5 + 1)] if kind else []
        return json.dumps({"uuid": str(i), "dump": "\n".join(lines), "addons": [[f"a{kind}", str(i)]] if kind else []})

    check(spark.createDataFrame([(str(i), document(i), 1) for i in range(40)] + [("bad", "{", 1)],
                                "uuid string, processed_json string, raw_dump_size bigint"), 8)
