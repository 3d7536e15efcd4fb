"""Hand-made cases for versions, frame names, signatures, OS versions, bug feeds and throttling."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crashflow.functions.signatures import SignatureRules, clean_function, signature_from_names
from crashflow.functions.urls import clean_os_version, clean_url, url_domain
from crashflow.functions.versions import major_version, release_type, version_sort_key
from crashflow.operators import dimensions as dim
from crashflow.operators import processing as proc
from crashflow.sources.bugs import bracketed_signatures


def one(spark, col, **cols):
    df = spark.createDataFrame([tuple(cols.values())], list(cols.keys()))
    return df.select(col.alias("x")).first()["x"]


@pytest.mark.parametrize(
    "a,b,op",
    [("3", "3.0", "=="), ("3", "3.1", "<"), ("3.0pre", "3", "<"), ("3.5b1", "3.5b2", "<"), ("3.5b1", "3.5", "<"),
     ("3.5.1b3", "3.5.1", "<"), ("3.5b2", "3.5.0", "<"), ("10.0a1", "9.0a1", ">")],
)
def test_version_order(spark, a, b, op):
    ka = one(spark, version_sort_key(F.col("a")), a=a)
    kb = one(spark, version_sort_key(F.col("b")), b=b)
    assert {"==": ka == kb, "<": ka < kb, ">": ka > kb}[op]


def test_version_labels(spark):
    assert one(spark, release_type(F.col("v")), v="3.5b2") == "beta"
    assert one(spark, release_type(F.col("v")), v="8.0a2") == "aurora"
    assert one(spark, release_type(F.col("v")), v="9.0a1") == "nightly"
    assert one(spark, release_type(F.col("v")), v="3.0pre") == "development"
    assert one(spark, major_version(F.col("v")), v="3.6.24") == "3.6"


@pytest.mark.parametrize(
    "raw,clean",
    [("Deck::Draw(Card * top , int & left)", "Deck::Draw(Card* top, int& left)"), ("Grid<3, 4>::At", "Grid<int, int>::At"),
     ("Ring<16u,Slot>::Put(a,b)", "Ring<int, Slot>::Put(a, b)"), ("clamp(1, 2)", "clamp(1, 2)"), ("js_Interpret", "js_Interpret:23")],
)
def test_clean_function(spark, raw, clean):
    assert one(spark, clean_function(F.col("f"), F.col("l")), f=raw, l="23") == clean


def _sig(spark, names, hang=False, rules=SignatureRules()):
    df = spark.createDataFrame([(names, hang)], "names array<string>, hang boolean")
    return df.select(signature_from_names(F.col("names"), F.col("hang"), rules).alias("s")).first()["s"]


def test_signature_prefix_and_irrelevant(spark):
    rules = SignatureRules(irrelevant=("raise", "abort"), prefix=("malloc", "copy"))
    assert _sig(spark, ["raise", "abort", "malloc", "Heap::Grow", "main"], rules=rules) == "malloc | Heap::Grow"
    assert _sig(spark, ["copy", "raise", "malloc", "Page::Load", "main"], rules=rules) == "copy | malloc | Page::Load"
    assert _sig(spark, ["abort", "Timer::Wait", "main"], hang=True, rules=rules) == "hang | Timer::Wait"


def test_signature_sentinels_and_cap(spark):
    rules = SignatureRules(sentinels=("s", ("t", "needed")), irrelevant=("zz",), prefix=("pp",))
    assert _sig(spark, ["a", "b", "s", "c"], rules=rules) == "s"
    assert _sig(spark, ["a", "t", "c"], rules=rules) == "a"
    assert _sig(spark, ["a", "t", "needed"], rules=rules) == "t"
    long = ["pp" + "x" * 100] * 0 + ["x" * 300]
    s = _sig(spark, long, rules=rules)
    assert len(s) == 255 and s.endswith("...")
    assert _sig(spark, ["zz"], rules=rules) == "zz"


def test_default_rules_skip_wait_frames(spark):
    assert _sig(spark, ["NtWaitForSingleObject", "@0x1234", "memcpy", "foo::Bar()", "baz"]) == "memcpy | foo::Bar()"


@pytest.mark.parametrize(
    "name,version,expected",
    [("Linux", "0.0.0 Linux 3.1.4 i686 Linux", "3.1.4 i686"),
     ("Linux", "0.0.0 Linux 3.2.1.custom", "3.2.1 ?arch?"),
     ("Linux", "3.1.4 i686", ""),
     ("Linux", "0.0.0 Linux 3.0.9-7-server #4 SMP Fri Mar 2 08:00:00 UTC 2026 x86_64", "3.0.9 x86_64"),
     ("Windows NT", "6.1.7601 SP1", "6.1.7601 SP1"),
     ("Linux", "0.0.0 Linux unknown i686 Linux", "")],
)
def test_os_version_cleaning(spark, name, version, expected):
    assert one(spark, clean_os_version(F.col("n"), F.col("v")), n=name, v=version) == expected


def test_url_cleaning(spark):
    u = "https://user:pw@www.example.com/a/b/?q=1&x=2"
    assert one(spark, clean_url(F.col("u")), u=u) == "https://user:pw@www.example.com/a/b"
    assert one(spark, url_domain(F.col("u")), u=u) == "www.example.com"
    assert one(spark, clean_url(F.col("u")), u="not a url") is None


def test_bug_feed_signatures(spark):
    text = "junk ] [@ a ] [@ b][@ a]\n[@  c  ] [@ unclosed"
    assert one(spark, bracketed_signatures(F.col("t")), t=text) == ["a", "b", "c"]
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(bracketed_signatures(F.col("t"))).first()[0] == []


def test_throttle_min_version(spark):
    # Made-up submissions for the test: product, version and channel only.
    rows = [
        ("u1", dt.datetime(2026, 3, 27), '{"ProductName": "Nimbus", "Version": "5.0"}', b"", ""),
        ("u2", dt.datetime(2026, 3, 27), '{"ProductName": "Nimbus", "Version": "6.5"}', b"", ""),
        ("u3", dt.datetime(2026, 3, 27), '{"ProductName": "Nimbus", "Version": "6.5", "Comments": "hi"}', b"", ""),
        ("u4", dt.datetime(2026, 3, 27), "{broken", b"", ""),
    ]
    raw = spark.createDataFrame(rows, "uuid string, submitted timestamp_ntz, meta_json string, dump binary, stackwalk string")
    rules = [proc.ThrottleRule("Comments", lambda v: v != "", 100), proc.ThrottleRule(None, None, 0)]
    got = {r.uuid: r.decision for r in proc.throttle_submissions(raw, rules).collect()}
    assert got == {"u1": "DEFER", "u2": "DISCARD", "u3": "ACCEPT", "u4": "DEFER"}


def test_duplicate_rule_edges(spark):
    from crashflow.operators.ranking import find_duplicates

    base = dt.datetime(2026, 3, 1, 10, 5)
    cols = "uuid string, date_processed timestamp_ntz, client_crash_date timestamp_ntz, uptime int, install_age int"

    def row(u, secs, up, inst):
        t = base + dt.timedelta(seconds=secs)
        return (u, t, t, up, inst)

    # Leader a; b moves in step (dup); c's uptime gap is 61 s off (not dup, uptime >= 60);
    # d has NULL uptime (dup); e has uptime under 60 s (dup).
    rows = [row("a", 0, 1000, 5000), row("b", 20, 1020, 5020), row("c", 30, 1091, 5030),
            row("d", 40, None, 5040), row("e", 50, 10, 5050)]
    df = spark.createDataFrame(rows, cols)
    for c in ["product", "version", "build", "signature", "cpu_name", "cpu_info", "os_name", "os_version",
              "address", "topmost_filenames", "reason", "app_notes", "url"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    got = {r.uuid: r.duplicate_of for r in find_duplicates(df).collect()}
    assert got == {"a": "a", "b": "a", "d": "a", "e": "a"}


def test_wildcard_phrase_search(spark):
    from crashflow.operators.search import search_text

    rows = [(1, dt.datetime(2026, 3, 1), "js::GC::Mark(int)", "SIGSEGV"), (2, dt.datetime(2026, 3, 2), "dom::Lock()", "x"),
            (3, dt.datetime(2026, 3, 3), "a%b_c", "y")]
    df = spark.createDataFrame(rows, "id long, date_processed timestamp_ntz, signature string, reason string")
    assert [r.id for r in search_text(df, ["js::*Mark*"], mode="phrase").collect()] == [1]
    assert [r.id for r in search_text(df, ["a%b?c"], mode="phrase").collect()] == [3]
    assert [r.id for r in search_text(df, ["lock"]).collect()] == [2]


def test_campaign_messages(spark):
    # Made-up addresses and tokens for the test.
    audience = spark.createDataFrame([("a@x.org", "u1"), ("b@x.org", "u2")], "email string, uuid string")
    contacts = spark.createDataFrame([("A@x.org", "tok-a")], "email string, subscribe_token string")
    got = {r.email: r for r in dim.campaign_messages(audience, contacts, "c1", "Hi {email}, crash {uuid} ({token})").collect()}
    assert got["a@x.org"].token == "tok-a" and not got["a@x.org"].new_contact
    assert got["b@x.org"].new_contact and len(got["b@x.org"].token) == 32
    assert got["b@x.org"].message == f"Hi b@x.org, crash u2 ({got['b@x.org'].token})"


def test_flash_version_lookup_and_links(spark):
    # A made-up stack text: one Flash module without a version, one frame with a git source.
    stack = "Module|NPSWF32.dll||NPSWF32.pdb|ABC|0x1|0x2|0\n\n0|0|m|f()|git:repo:src/a.c:abc123|7|0x1\n"
    df = spark.createDataFrame([("u", dt.datetime(2026, 3, 1), stack)], "uuid string, submitted timestamp_ntz, stackwalk string")
    ids = spark.createDataFrame([("ABC", "11.2")], "debug_id string, version string")
    assert proc.flash_versions(df, ids).first().flash_version == "11.2"
    assert proc.flash_versions(df).first().flash_version == "[blank]"
    link = proc.explode_frames(df, {"git": "https://{root}/blob/{revision}/{file}#L{line}"}).first().source_link
    assert link == "https://repo/blob/abc123/src/a.c#L7"


def test_global_row_index_spreads_a_hot_group(spark):
    from crashflow.functions.common import global_row_index

    # One group holds almost every row; positions must still be exact across tasks.
    rows = [("hot", (i * 7919) % 5000) for i in range(5000)] + [("cold", v) for v in (5, 1, 3)] + [(None, 2), (None, 1)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(8)
    got = global_row_index(df, ["g"], [F.col("v")]).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append((r._rn, r.v, r._n))
    for g, items in by_group.items():
        items.sort()
        values = sorted(v for gg, v in rows if gg == g)
        assert [v for _, v, _ in items] == values
        assert [rn for rn, _, _ in items] == list(range(len(values)))
        assert {n for _, _, n in items} == {len(values)}


def test_dense_rank_over_distinct_totals(spark):
    from crashflow.operators.ranking import signature_rankings

    rows = [("s1", "Browser", "Release", 5), ("s2", "Browser", "Release", 5), ("s3", "Browser", "Beta", 2), ("s1", "plugin", "Beta", 1)]
    tcbs = spark.createDataFrame(
        [(s, dt.date(2026, 3, 20), 1, pt, ch, n, 0, 0, 0, 0) for s, pt, ch, n in rows],
        "signature string, report_date date, product_version_id long, process_type string, release_channel string, "
        "report_count long, win_count long, mac_count long, lin_count long, hang_count long",
    )
    got = {(r.level, r.process_type, r.release_channel, r.signature): (r.total, r.rank)
           for r in signature_rankings(tcbs, "2026-03-20").collect()}
    assert got[("all", None, None, "s1")] == (6, 1)
    assert got[("all", None, None, "s2")] == (5, 2)
    assert got[("all", None, None, "s3")] == (2, 3)
    assert got[("process", "Browser", None, "s1")] == (5, 1) and got[("process", "Browser", None, "s2")] == (5, 1)
    assert got[("process", "Browser", None, "s3")] == (2, 2)


def test_top_urls_masking_and_site_suffixes(spark):
    from crashflow.operators.ranking import site_crash_totals, top_urls

    # Made-up URLs for the test: credentials, a file URL, a dotless host, and whole-label suffixes.
    facts = spark.createDataFrame(
        [
            ("https://www.a.com/x", "www.a.com", 5),
            ("https://user:pw@b.org/p", "b.org", 4),
            ("file:///etc/hosts", "", 3),
            ("http://intranet/home", "intranet", 2),
            ("https://xa.com/y", "xa.com", 1),
            ("https://deep.m.a.com/z", "deep.m.a.com", 1),
        ],
        "url string, domain string, count long",
    )
    sites = spark.createDataFrame([("a.com", 1), ("m.a.com", 2), ("b.org", 3)], "domain string, site_rank int")
    got = {r.url: (r.display, r["count"], r.site_rank) for r in top_urls(facts, sites).collect()}
    assert got["https://www.a.com/x"] == ("https://www.a.com/x", 5, 1)
    assert got["https://user:pw@b.org/p"][0] == "(masked)"
    assert got["file:///etc/hosts"][0] == "(masked)"
    assert got["http://intranet/home"][0] == "(masked)"
    assert got["https://xa.com/y"][2] is None
    assert got["https://deep.m.a.com/z"][2] == 2
    totals = {r.domain: r.crashes for r in site_crash_totals(facts, sites).collect()}
    assert totals == {"a.com": 5, "m.a.com": 1, "b.org": 4}
