"""Corpus operators against brute force on small texts. All texts are made up for these tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

import corpus_pipeline
from crashflow.llm import bpe, jobs, language_model, packing, quality, simhash, suffix_dedup, toxicity
from crashflow.llm.common import ROW

SCHEMA = "doc_id long, text string, lang string, source string, kept string, `row` string"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(5)
    vocabulary = ["".join(rnd.choices("abcdefgé", k=rnd.randint(1, 8))) for _ in range(300)]
    plain = [" ".join(rnd.choices(vocabulary, k=rnd.randint(1, 200))) for _ in range(60)]
    shared = " ".join(rnd.choices(vocabulary, k=150))
    odd = [None, "", "  \n\t ", "word", "Two Words", plain[0], plain[0], "a" * 3000, "x y " * 900, "line\nline\n\nline", "🙂" * 300,
           plain[1] + "\n" + shared, shared + " " + plain[2], plain[3] + " one more", "　full width　 space  runs   here "]
    return plain + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", "hot" if i % 3 else None, "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[5], (None, "no key", None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures(docs, texts):
    for r in quality.judge_quality(docs).where(f"{ROW}.doc_id is not null").collect():
        text = texts[r[ROW].doc_id] or ""
        words = words_of(text)
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if words_of(line)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_quality_limits_follow_the_group(spark):
    rnd = random.Random(2)
    rows = [(i, " ".join("".join(rnd.choices("abc", k=size)) for _ in range(60)), "en", source, None, None)
            for i, (source, size) in enumerate([("short", 4), ("long", 12)] * 300)]
    odd = [(1000, " ".join("".join(rnd.choices("abc", k=12)) for _ in range(60)), "en", "short", None, None)]
    kept = {r.doc_id for r in quality.keep_good(spark.createDataFrame(rows + odd, SCHEMA)).collect()}
    assert 1000 not in kept and len(kept) == 600


def test_a_source_full_of_poor_texts_sets_no_limits(spark):
    rnd = random.Random(6)
    rows = []
    for i in range(2000):
        source = ("hot", "hot", "a", "b", "c")[i % 5]
        poor = source == "hot" and i % 2 == 0
        words = ["".join(rnd.choices("abcdef", k=5)) + ("#$|" if poor else "") for _ in range(60)]
        rows.append((i, " ".join(words), "en", source, "poor" if poor else "good", None))
    kept = Counter(r.kept for r in quality.keep_good(spark.createDataFrame(rows, SCHEMA)).collect())
    assert kept == {"good": sum(r[4] == "good" for r in rows)}


def test_simhash_links(docs, texts):
    prints, rows = {}, simhash.group_near_duplicates(docs, bucket=4).where(f"{ROW}.doc_id is not null").collect()
    for i, text in enumerate(texts):
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[j:j + 3]).encode(), 42) for j in range(max(1, len(words) - 2))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    assert {(r[ROW].doc_id, r.print % 2**64, r.component_id) for r in rows} == {(i, prints[i], group[i]) for i in prints}


@pytest.mark.parametrize("bucket", [2, 1000])
def test_near_links_find_every_pair(spark, bucket):
    rnd = random.Random(3)
    values = set()
    for _ in range(30):
        value = rnd.getrandbits(64)
        for _ in range(12):
            values.add(value)
            value ^= 1 << rnd.randrange(64)
    signed = [v - 2**64 if v >> 63 else v for v in values]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "print long"), 2, 7, bucket)
    roots = {r.node: r.root for r in simhash.connected_components(links).collect()}
    for a in signed:
        for b in signed:
            if ((a ^ b) % 2**64).bit_count() <= 2:
                assert roots.get(a, a) == roots.get(b, b)


def test_one_document_of_a_group_stays(docs, texts):
    left = [r.doc_id for r in simhash.drop_near_duplicates(docs).collect()]
    assert len(left) == len(set(left)) and 0 in left and texts.index(texts[0]) == 0 and 65 not in left and 66 not in left


@pytest.mark.parametrize("compared_bytes", [2_000_000, 400, 0])  # with the last, all strings are counted
def test_repeats_are_cut(docs, texts, monkeypatch, compared_bytes):
    monkeypatch.setattr(suffix_dedup, "COMPARED_BYTES", compared_bytes)
    depth, data = 60, [(t or "").encode() for t in texts]
    data_all = data + [data[5], b"no key"]
    found = Counter(t[i:i + depth] for t in data_all for i in range(len(t) - depth + 1))
    for r in suffix_dedup.cut_repeats(docs, depth=depth).where(f"{ROW}.doc_id is not null").collect():
        text = data[r[ROW].doc_id]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - depth + 1):
            if found[text[i:i + depth]] > 1:
                gone[i:i + depth] = True
        assert r.kept == bytes(b for b, g in zip(text, gone) if not g)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(text), gone.sum(), len(suffix_dedup.spans_of(gone)))


@pytest.mark.parametrize("compared_bytes", [2_000_000, 0])
def test_repeats_of_many_words_are_cut(docs, texts, monkeypatch, compared_bytes):
    monkeypatch.setattr(suffix_dedup, "COMPARED_BYTES", compared_bytes)
    depth, words = 100, 15
    many_words = re.compile(rb"(?: *[^ ]+ ){%d}" % (words + 1))
    data = [re.sub(rb"[\t-\r]", b" ", (t or "").encode()) for t in texts]

    def strings(text):
        for i in range(len(text)):
            held = many_words.match(text + b" ", i)
            if held and len(held[0]) <= depth:
                yield i, held[0], len(held[0]) - 1
            elif i + depth <= len(text):
                yield i, text[i:i + depth], depth

    found = Counter(s for t in [*data, data[5], b"no key"] for _, s, _ in strings(t))
    for r in suffix_dedup.cut_repeats(docs, depth=depth, words=words).where(f"{ROW}.doc_id is not null").collect():
        text = (texts[r[ROW].doc_id] or "").encode()
        gone = np.zeros(len(text), bool)
        for i, string, size in strings(data[r[ROW].doc_id]):
            if found[string] > 1:
                gone[i:i + size] = True
        assert r.kept == bytes(b for b, g in zip(text, gone) if not g)
        assert (r.n_removed, r.n_spans) == (gone.sum(), len(suffix_dedup.spans_of(gone)))


def test_pipeline_cuts_passages_of_over_50_words(spark):
    """All texts are made up for this test."""
    def text(seed, n):
        return " ".join(hashlib.sha256(f"{seed} {i}".encode()).hexdigest()[:5] for i in range(n))

    long, short = text("long", 51), text("short", 40)
    assert len(long) < 400
    around = [text(i, 30) for i in range(5)]
    rows = [(1, f"{around[0]} {long} {around[1]}"), (2, f"{around[2]}\n{long}"), (3, f"{around[3]} {short}"), (4, f"{short} {around[4]}")]
    left = dict(corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect())
    assert left[1].split() == (around[0] + " " + around[1]).split() and left[2].split() == around[2].split()
    assert (left[3], left[4]) == (rows[2][1], rows[3][1])


def test_passage_in_many_surroundings(spark, monkeypatch):
    """More runs share one marker than are compared in one place. All texts are made up for this test."""
    monkeypatch.setattr(suffix_dedup, "COMPARED_BYTES", 20_000)
    passage = "".join(chr(97 + i * i * 7 % 23) for i in range(97)) + "the end of it"
    around = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(600)]
    rows = [(i, around[i] + passage + around[-1 - i]) for i in range(300)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # then some partitions are empty
    try:
        found = suffix_dedup.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string"), depth=100).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert all(passage.encode() not in r.kept and r.n_spans == 1 and 111 <= r.n_removed <= 120 for r in found)


def test_whole_markers_are_never_parted():
    rows = pd.DataFrame({"marker": np.repeat(np.arange(9), [1, 3, 1, 9, 2, 1, 1, 5, 1]), "region": [b"x" * 700_000] * 24})
    frames = list(suffix_dedup.whole_markers(iter([rows.iloc[:0], rows.iloc[:7], rows.iloc[7:8], rows.iloc[8:]])))
    assert pd.concat(frames)["marker"].tolist() == rows["marker"].tolist() and len(frames) > 4
    assert not any(set(a["marker"]) & set(b["marker"]) for a, b in zip(frames, frames[1:]))
    assert not list(suffix_dedup.whole_markers(iter([])))


def test_base_score_counts_exactly(docs, texts):
    rows = language_model.score_texts(docs, F.expr("doc_id % 7 != 2")).where(f"{ROW}.doc_id is not null").collect()
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in enumerate(texts)}
    counts = Counter(w for i in [*tokens, 5] if i % 7 != 2 for w in tokens[i])
    total, types = sum(counts.values()), len(counts)
    for r in rows:
        own = tokens[r[ROW].doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in own), rel_tol=1e-9)
        assert r.score <= 0


def test_count_filter_reads_counts_back():
    keys = np.random.default_rng(1).integers(2**63, size=5000).astype(np.uint64)
    counts = np.random.default_rng(2).zipf(1.6, 5000).clip(max=100_000)
    built = language_model.CountFilter.build(keys, counts)
    read = language_model.MIDDLES[built.levels(keys)]
    assert np.mean(np.abs(np.log(read / counts)) < 0.1) > 0.98
    assert np.mean(built.levels(keys + np.uint64(1)) > 0) < 0.03


def test_filter_grows_with_the_ngrams():
    keys = np.random.default_rng(3).integers(2**63, size=300_000).astype(np.uint64)
    for n in (3_000, 300_000):
        built = language_model.CountFilter.build(keys[:n], np.ones(n, np.int64))
        assert (built.levels(keys[:n]) > 0).all() and built.size < 20 * n


def test_score_uses_every_ngram(docs, texts):
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in enumerate(texts)}
    learnt = [tokens[i] for i in [*tokens, 5] if i % 7 != 2]
    words = Counter(w for own in learnt for w in own)
    both = Counter(p for own in learnt for p in zip([None, *own], own))
    total, errors = sum(words.values()) + len(words) + 1, []
    for r in language_model.score_texts(docs, F.expr("doc_id % 7 != 2")).where(f"{ROW}.doc_id is not null").collect():
        own = tokens[r[ROW].doc_id]
        exact = sum(math.log10(0.9 * (words[b] + 1) / total + 0.1 * min(1, both[a, b] / max(words[a], 1))) for a, b in zip([None, *own], own))
        errors.append(abs(r.score - exact) / len(own))
    assert np.median(errors) < 0.02 and max(errors) < 0.5  # the filter takes one unseen pair in a hundred for a seen one


def test_misspelt_terms_are_found():
    terms = toxicity.TermAutomaton([toxicity.Term("rascal", False, 1), toxicity.Term("knav", True, 0)])
    found = {w: terms.match(w) for w in ("rascal", "rascol", "rascall", "rscal", "rosccal", "knavery", "kanv", "")}
    assert found == {"rascal": (0, "rascal"), "rascol": (1, "rascal"), "rascall": (1, "rascal"), "rscal": (1, "rascal"),
                     "rosccal": None, "knavery": (0, "knav"), "kanv": None, "": None}


def test_toxicity_learns_and_spares_quotation(spark):
    rnd = random.Random(4)
    filler = ["sun", "road", "green", "walk", "table", "seven", "window", "paper"]
    rows = [(i, " ".join(rnd.choices(filler, k=40) + (["rascal"] if i % 5 == 0 else [])), i % 5 == 0) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, bad boolean")
    model = toxicity.learn_toxicity(table, table.select("doc_id", table.bad.cast("int").alias("toxic")))
    own, misspelt, quoted, clean, nothing = model.score(["you rascal " * 2, "you rascol", 'they wrote "rascal" on it', "green road", ""])
    assert own > 0.5 and misspelt > 0.5 and quoted < own and clean < 0.3 and nothing < 0.3


def test_misspellings_of_inflected_terms_are_found(spark):
    rnd = random.Random(5)
    filler = ["sun", "road", "green", "walk", "table", "seven", "window", "paper"]
    insults = ["rascal", "rascals", "rascally"]  # made up for the test, with an innocent look-alike: "pascal"
    rows = [(i, " ".join(rnd.choices(filler, k=40) + [insults[i // 4 % 3] if i % 4 == 0 else "pascal"]), int(i % 4 == 0)) for i in range(240)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    *abusive, clean = model.score(["you rascal", "you rascol", "you roscals", "rascaly people", "you pascal"])
    assert min(abusive) > 0.5 and clean < 0.3


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_encoding_equals_the_published_tokenizer(docs, texts):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        known = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.parse_ranks(file.read()), special_tokens={})
    for r in bpe.encode_texts(docs, path).where("doc_id is not null").collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == known.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_packed_pieces_cover_every_document(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known, limits = Tokenizer.from_file(path), packing.Limits(tokens=256, segments=6, loss_tokens=256)
    rows = packing.pack_documents(docs.where("doc_id != 5"), path, limits=limits, pool=16).toPandas()
    for doc, pieces in rows.groupby("doc_id"):
        ids = np.array([*known.encode(texts[int(doc)] or "", add_special_tokens=False).ids, packing.END_OF_TEXT], "<u4")
        pieces = pieces.sort_values("start")
        assert (pieces["start"] == pieces["length"].cumsum() - pieces["length"]).all() and pieces["length"].sum() == len(ids)
        assert all(zlib.crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32 for p in pieces.itertuples())
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all() and own["length"].sum() <= 256 and len(own) <= 6


@pytest.mark.parametrize("normalizer", [None, normalizers.NFC()])
def test_words_are_tokenised_together(tmp_path, monkeypatch, normalizer):
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    vocabulary = {token: i for i, token in enumerate([*alphabet, "Ġa", "bc", "Ġabc"])}
    known = Tokenizer(models.BPE(vocabulary, [("Ġ", "a"), ("b", "c"), ("Ġa", "bc")]))
    known.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    if normalizer:
        known.normalizer = normalizer
    known.save(str(tmp_path / "small.json"))
    calls = []

    class Counting:
        """The tokenizer, with a note of how many texts each call gets."""

        def __init__(self, path):
            self.real = Tokenizer.from_file(path)
            self.get_vocab = self.real.get_vocab

        def encode_batch_fast(self, texts, **options):
            calls.append(len(texts))
            return self.real.encode_batch_fast(texts, **options)

    monkeypatch.setattr(packing.SparkFiles, "get", lambda name: str(tmp_path / name))
    monkeypatch.setattr(packing, "Tokenizer", type("FromFile", (), {"from_file": Counting}))
    text = " ".join(f"abc{i} e\u0301{i}, bc\n{i}" for i in range(500))  # e and an accent: NFC makes them one character
    ids = packing.shipped_encoder.__wrapped__("small.json").encode([text, "", "abc", "two  spaces abc "])
    assert [np.frombuffer(own, "<u4").tolist() for own in ids] == [known.encode(t).ids for t in (text, "", "abc", "two  spaces abc ")]
    assert normalizer or sum(calls) < 10


def test_short_documents_fill_their_sequences(spark):
    short = spark.createDataFrame([(i, f"word{i % 97} end") for i in range(3000)], "doc_id long, text string").coalesce(1)
    pieces = packing.pack_documents(short, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), limits=jobs.PLAIN_TEXT).toPandas()
    filled = pieces.groupby("sequence_id")["length"].sum()
    padded = filled.where(filled & (filled - 1) == 0, 2048)  # sequences that end at a power of two need no padding
    assert filled.sum() == 3000 * 4 and filled.sum() > 0.9 * padded.sum()


def test_vector_packing_keeps_every_limit():
    rng = np.random.default_rng(3)
    needs = np.column_stack([rng.integers(1, 900, 400), np.ones(400), rng.integers(0, 300, 400)]).astype(float)
    limits = np.array([2048.0, 8, 600])
    bins = packing.pack_vectors(needs, limits)
    assert sorted(i for own in bins for i in own) == list(range(400))
    assert all((needs[own].sum(axis=0) <= limits).all() for own in bins)


def test_empty_tables(empty):
    assert quality.judge_quality(empty).count() == 0
    assert simhash.group_near_duplicates(empty).count() == 0
    assert suffix_dedup.cut_repeats(empty).count() == 0
    assert language_model.score_texts(empty, F.lit(True)).count() == 0
    model = toxicity.learn_toxicity(empty, empty.selectExpr("doc_id", "1 as toxic"))
    assert model.terms == [] and model.score(["any"])[0] < 0.3
