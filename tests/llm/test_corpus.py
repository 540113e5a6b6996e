"""Operators over a whole corpus, against plain Python on small made-up rows."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetline.llm import language_model, packing, quality_classifier, sharding, simhash, url_rules
from fleetline.llm.components import connected_components

rng = np.random.default_rng(7)
WORDS = [f"word{i}" for i in range(60)]
TEXTS = [None, "", "  spaced   out \n\n text ", "Same text", "same  TEXT"] + [
    " ".join(rng.choice(WORDS, size=int(n))) for n in rng.integers(1, 900, 60)
]
TEXTS += [TEXTS[9] + " more", TEXTS[9], TEXTS[20] * 6]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(5, 5), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == dict.fromkeys(range(21), 0) | dict.fromkeys(range(100, 140), 100)


def test_near_duplicates_match_all_pairs(spark, docs):
    prints = [simhash.fingerprint(t) for t in TEXTS]
    component = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, a in enumerate(prints):
            component[i] = min(component[j] for j, b in enumerate(prints) if ((a ^ b) & (2**64 - 1)).bit_count() <= 2)
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert found == dict(enumerate(component))
    assert simhash.drop_near_duplicates(docs).count() == len(set(component))


def test_split_groups_lose_no_link(spark):
    near = spark.createDataFrame([(1 << a | 1 << b,) for a in range(40) for b in range(a, 40)], "print long")
    for tile in (8192, 50):
        groups = connected_components(simhash.links(near, per_group=10**6, tile=tile))
        assert groups.count() == near.count() and groups.select("component").distinct().count() == 1


def test_one_row_of_repeated_and_unnamed_documents_stays(spark):
    rows = [(7, TEXTS[8]), (7, TEXTS[8]), (3, TEXTS[8]), (3, TEXTS[8]), (None, TEXTS[8]), (None, TEXTS[9]), (None, TEXTS[9]), (3, TEXTS[10])]
    left = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert Counter(map(tuple, left)) == Counter([(3, TEXTS[8]), (None, TEXTS[9]), (3, TEXTS[10])])


def test_added_tokens_have_their_own_ids(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    coder = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["one <|endoftext|> two", "<|endoftext|><|endoftext|>", "a  <|endoftext|>\n b<|endoftext", "<|endoftext|>"]
    cut = packing.pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), os.path.join(folder, "byte_bpe_50k.tiktoken"))
    want = {i: zlib.crc32(np.array(coder.encode(t, add_special_tokens=False).ids + [2], "<u4").tobytes()) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["ids_crc32"] for r in cut.collect()} == want


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    coder = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    cut = packing.pieces(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"))
    rows = sorted(packing.pack(cut).collect(), key=lambda r: (r["doc_id"], r["piece"]))
    assert {r["doc_id"] for r in rows} == set(range(len(TEXTS)))
    for r in rows:
        ids = coder.encode(TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids + [2]
        part = np.array(ids[r["start"] : r["start"] + r["length"]], "<u4")
        assert len(part) == r["length"] and zlib.crc32(part.tobytes()) == r["ids_crc32"]
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 1024
    assert len(filled) <= math.ceil(sum(filled.values()) / 1024) * 1.05 + 1


def test_scores_match_the_formula(docs, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_CHARS", 20_000)
    monkeypatch.setattr(language_model, "BUCKET_TOKENS", 5_000)
    tokens = {i: (t or "").lower().split() + [""] for i, t in enumerate(TEXTS)}
    one, two, three = Counter(), Counter(), Counter()
    for i, w in tokens.items():
        if i % 4:
            one.update(w)
            two.update(zip(["", *w], w))
            three.update(zip(["", *w], w, w[1:]))
    total, different, k = sum(one.values()), len(one), 20.0
    for order in (2, 3):
        got = {r["doc_id"]: r for r in language_model.score_texts(docs, F.col("doc_id") % 4 != 0, order=order, strength=k).collect()}
        assert len(got) == len(TEXTS)
        for i, w in tokens.items():
            score, before = 0.0, ["", *w]
            for t, x in enumerate(w):
                p = (one[x] + 0.1) / (total + 0.1 * (different + 1))
                p = (two[before[t], x] + k * p) / (one[before[t]] + k)
                if order == 3 and t:
                    run = before[t - 1], before[t]
                    p = (three[*run, x] + k * p) / (two[run] + k)
                score += math.log10(p)
            assert got[i]["score"] == pytest.approx(score)
            assert (got[i]["train_tokens"], got[i]["n_known"]) == (total, sum(one[x] > 0 for x in w))


def test_equal_blocks_are_scored_each(spark):
    for text, n in (("a b c a", 5), ("", 1)):
        rows = spark.range(6, numPartitions=3).select(F.lit(1).alias("doc_id"), F.lit(text).alias("text"))
        scored = language_model.score_texts(rows, F.lit(True)).collect()
        assert len(scored) == 6 and len(set(scored)) == 1
        assert (scored[0]["n_tokens"], scored[0]["train_tokens"]) == (n, 6 * n)


def test_shards_are_even_and_empty_tables_stay_empty(spark):
    rows = spark.range(4000).select("id", (1 + F.pmod(F.xxhash64("id"), F.lit(500))).alias("size"), F.when(F.col("id") % 3 > 0, "hot").alias("source"))
    how = {"source": sharding.by_hash(F.col("source")), "size": sharding.by_size(F.col("size"))}
    sums = [r[1] for r in sharding.shard(rows, how, "size", "id", shards=7).groupBy("shard").agg(F.sum("size")).collect()]
    assert len(sums) == 7 and max(sums) - min(sums) <= 1000
    assert sharding.shard(rows.limit(0), how, "size", "id", target_bytes=100).count() == 0


def test_aliases_share_verdicts(spark):
    rules = [("allow", "good.org/"), ("block", "bad.org/"), ("block", "good.org/no/")]
    urls = ["https://a.bad.org/x", "http://www.alias.net/p/", "https://alias.net/p?utm_source=y", "http://good.org/no/1", "http://both.net/", None, "x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    links = spark.createDataFrame(
        [("http://alias.net/p", "https://a.bad.org/x"), ("http://both.net/", "http://bad.org/y"), ("http://good.org/z", "http://both.net/")],
        "source string, target string",
    )
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, rules, links).collect()}
    assert found == {
        0: ("bad.org/", "block"), 1: (None, "block"), 2: (None, "block"), 3: ("good.org/no/", "block"),
        4: (None, "allow"), 5: (None, "allow"), 6: (None, "allow"),
    }


def test_many_shards_and_repeated_rows(spark):
    ids = spark.range(3000).select((F.col("id") % 2500).alias("id"))
    rows = ids.select("id", (F.col("id") % 7).cast("string").alias("source"), F.lit(10).alias("size"))
    got = sharding.shard(rows, {"source": sharding.by_hash(F.col("source"))}, "size", "id", shards=300)
    sizes = [r[1] for r in got.groupBy("shard").agg(F.sum("size")).collect()]
    assert len(sizes) == 300 and sum(sizes) == 30_000 and max(sizes) <= 160
    assert got.distinct().count() == 2500


def test_relative_links_lead_to_whole_addresses(spark):
    base = "http://a.org/docs/old/page?q=1"
    wanted = {
        "page.html": "http://a.org/docs/old/page.html", "../x": "http://a.org/docs/x", "?id=3": "http://a.org/docs/old/page?id=3",
        "/y?a=1&amp;b=2": "http://a.org/y?a=1&b=2", "//b.org/": "http://b.org/", "https://c.org/./z": "https://c.org/./z",
        "./": "http://a.org/docs/old/", "../../../../up": "http://a.org/up", "..": "http://a.org/docs/",
    }
    pages = [(base, f'<link rel="canonical" href="{target}">') for target in [*wanted, "#top", "mailto:a"]]
    links = url_rules.declared_links(spark.createDataFrame([*pages, ("http://d.org", '<link rel=canonical href="e">')], "url string, html string"))
    assert sorted(r["target"] for r in links.collect()) == sorted([*wanted.values(), "http://d.org/e"])


@pytest.mark.parametrize("labelled", [2, 6, 13])
def test_classifier_learns_from_few_labels(spark, labelled):
    # Texts made up for the test.
    texts = ["clear words about rivers and towns " * 5, "buy cheap pills now !!! " * 5]
    docs = spark.createDataFrame([(i, texts[i % 2], "s", "en") for i in range(40)], "doc_id long, text string, source string, lang string")
    labels = docs.where(F.col("doc_id") < labelled).select("doc_id", (F.col("doc_id") % 2 == 0).cast("int").alias("label"))
    scores = {r["doc_id"]: r["score"] for r in quality_classifier.classify(docs, labels).select("row.doc_id", "score").collect()}
    assert all(0.5 < scores[i] <= 1 if i % 2 == 0 else 0 <= scores[i] < 0.5 for i in range(40)), scores


def test_classifier_learns_and_does_without_labels(spark):
    rows = [(i, ("fine " if i % 3 else "awful ") + TEXTS[5 + i % 60], "en", f"s{i % 4}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = docs.where("doc_id < 250").select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("label"))
    scored = quality_classifier.classify(docs, labels).select("row.doc_id", "score").collect()
    right = sum((r["score"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in scored if r["doc_id"] >= 250)
    assert len(scored) == 400 and right >= 140
    assert quality_classifier.classify(docs, labels.limit(0)).where("score = 1").count() == 400


def test_classifiers_exchange_labels_twice_and_converge(spark, monkeypatch):
    fitted, fit = [], quality_classifier._fit
    monkeypatch.setattr(quality_classifier, "_fit", lambda rows, view: fitted.append(fit(rows, view)) or fitted[-1])
    rows = [(i, ("fine " if i % 3 else "awful ") + TEXTS[5 + i % 60], "en", f"s{i % 3}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    quality_classifier.classify(docs, docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("label")))
    assert len(fitted) >= 2 * 3
    assert all(model.summary.totalIterations < model.getMaxIter() for model in fitted)
