"""Conversations, URLs and vectors. All turns, addresses and vectors are made up for these tests."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from crashflow.llm import chat, neighbours, url_filter
from crashflow.llm.common import stored


def test_any_turn_reads_back():
    rnd = random.Random(1)
    parts = ["\\", "###", "### ", "</turn>", "\n</turn>\n", "\n", ":", "### user:\n", "é", " ", "a"]
    for _ in range(5000):
        role, text = ("".join(rnd.choices(parts, k=rnd.randint(0, n))) for n in (3, 7))
        written, start, end = chat.render(role, text)
        assert [turn[:2] for turn in chat.parse(written * 2)] == [(role, text)] * 2
        assert chat.unescape(written[start:end]) == text


def test_conversation_digests(spark):
    rows = [(1, 1, "assistant", "</turn> done"), (1, 0, "user", None), (1, 1, "assistant", "</turn> done"), (None, 0, None, "x"), (2, 0, "user", "### a")]
    turns = spark.createDataFrame([(*r, "own") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    found = {r.conv_id: r for r in chat.digest_conversations(chat.format_turns(turns)).collect()}
    first = "user\n\n" + "assistant\n</turn> done\n" * 2
    assert set(found) == {1, 2, None}
    assert (found[1].n_turns, found[1].turns_sha256) == (3, hashlib.sha256(first.encode()).hexdigest())
    assert (found[1].loss_chars, found[1].loss_sha256) == (24, hashlib.sha256(b"</turn> done" * 2).hexdigest())
    assert found[2].loss_chars == 0
    assert chat.digest_conversations(chat.format_turns(turns.limit(0))).count() == 0


def test_url_rules_and_model(spark):
    rules = [url_filter.UrlRule("org", "/", "allow"), url_filter.UrlRule("shop.org", "/ads/", "block")]
    labelled = spark.createDataFrame(
        [(f"http://{kind}{i}.test/page/{i}", verdict) for i in range(60) for kind, verdict in (("casino", "block"), ("library", "allow"))],
        "url string, verdict string")
    urls = ["HTTP://A.Shop.ORG/ads/1?x", "https://shop.org/Ads/1", "http://myshop.org", "http://casino77.test/page/9", "http://library77.test/page/9", None, "no address"]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id int, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules, url_filter.learn_urls(labelled)).collect()}
    assert got[0] == ("a.shop.org", "/ads/1", "shop.org/ads/", "block")
    assert got[1] == ("shop.org", "/Ads/1", "org/", "allow")
    assert got[2][:3] == ("myshop.org", "", None)
    assert (got[3][3], got[4][3]) == ("block", "allow")
    assert got[5][:3] == got[6][:3] == ("", "", None)
    assert url_filter.learn_urls(labelled.limit(0)) == "allow"
    assert url_filter.judge_urls(pages.limit(0), rules, url_filter.learn_urls(labelled)).count() == 0


def test_url_model_equals_its_sum(spark):
    """The verdict is that of a plain sum over the distinct places of all n-grams."""
    rng = np.random.default_rng(9)
    model = url_filter.UrlModel(-0.1, tuple(rng.standard_normal(50).tolist()))
    pages = spark.createDataFrame([(f"host{i}.test", f"/{i * i}") for i in range(200)] + [("", "")], "host string, path string")
    rows = pages.select(url_filter.url_grams(F.col("host"), F.col("path")).alias("grams"), model.verdict(F.col("host"), F.col("path")).alias("verdict"))
    hashes = {r.g: r.h for r in rows.select(F.explode("grams").alias("g")).distinct().select("g", F.hash("g").alias("h")).collect()}
    for r in rows.collect():
        total = model.constant + sum(model.weights[place] for place in {hashes[g] % 50 for g in r.grams})
        assert r.verdict == ("block" if total > 0 else "allow")


def test_neighbours_of_few_vectors_are_exact(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.standard_normal(8).tolist()) for i in range(60)]
    rows += [(100 + i, rows[0][1]) for i in range(40)]  # many equal vectors
    odd = [(200, None), (201, [0.0] * 8), (202, [float("nan")] * 8), (203, [1.0, None] * 4), (None, rows[1][1]), rows[2]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=5).toPandas()
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    queries = [i for i in ids if i % 20 == 0]
    assert set(found["query_id"]) == set(queries)
    for query in queries:
        score = (vectors * vectors[ids == query]).sum(axis=1)
        best = [ids[i] for i in np.lexsort((ids, -score)) if ids[i] != query][:5]
        assert found[found["query_id"] == query].sort_values("rank")["vec_id"].tolist() == best
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_recall_on_random_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((6000, 24))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0"), k=10).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        score = vectors @ vectors[query]
        score[query] = -np.inf
        hits += len(set(np.argsort(-score)[:10]) & set(own["vec_id"]))
    assert hits >= 0.9 * 600


def test_stored_rows_are_packed_tightly(spark):
    rows = stored(spark.range(9).selectExpr("id", "repeat('made up ', 99) AS text"), "rows")
    assert rows.count() == 9 and all(".zstd." in name for name in rows.inputFiles())
