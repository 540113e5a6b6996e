"""Operators that look into single texts, against plain Python on small made-up rows."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetline.llm import decontamination, host_rules, licenses, pseudonyms

LONG = " ".join(f"w{i % 37}x{i % 11}" for i in range(700))
TEXTS = [
    None, "", " \n\t", "one", "a b c a b c\na b c\n\na b c", "Ab# $x ab# $x", LONG, LONG + " " + LONG,
    "x y z " * 40, "é ü\nligne é\nligne é", "a b c d",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 4 == 0 else f"s{i % 3}", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept long")


def test_measures_match_plain_counts(docs):
    got = {r["doc_id"]: r for r in host_rules.apply_rules(docs).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = list(zip(words, words[1:], words[2:]))
        often = {run for run, n in Counter(runs).items() if n > 1}
        covered = {k + d for k, run in enumerate(runs) if run in often for d in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[i]
        assert (r["n_words"], r["word_chars"]) == (len(words), sum(map(len, words)))
        assert (r["n_dup_lines"], r["n_repeat_words"]) == (len(lines) - len(set(lines)), len(covered))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))


def test_bad_host_takes_its_good_documents_along(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, good if i < 3 or i >= 100 else "x", "bad" if i < 100 else f"good{i % 5}") for i in range(200)]
    judged = host_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    kept = {r["doc_id"] for r in judged.where("kept").collect()}
    assert kept == set(range(100, 200))


def test_empty_tables(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([], "item_id long, text string")
    assert host_rules.apply_rules(none).count() == 0
    assert licenses.find_licenses(none).count() == 0
    assert pseudonyms.pseudonymise(none, "k").count() == 0
    assert decontamination.find_hits(none, items).count() == 0
    assert decontamination.find_hits(docs, items).where("size(spans) > 0").count() == 0


@pytest.mark.parametrize("per_set", [1_000_000, 3])
def test_passages_are_found_and_cut(spark, per_set):
    passage = " ".join(f"t{i}" for i in range(14))
    items = spark.createDataFrame([(1, passage), (2, "only Three words"), (3, None), (4, passage)], "item_id long, text string")
    rows = [(1, f"before, {passage.upper()}! after it and more words than that so that it stays here all right"), (2, passage),
            (3, "clean " * 9), (4, None), (5, "has only three; words in it"), (6, "t0 t1 t2 t3 t4 t5 t6 t7 t8")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    hits = {r["doc_id"]: r for r in decontamination.find_hits(docs, items, windows_per_set=per_set).collect()}
    assert {i: [tuple(s) for s in r["spans"]] for i, r in hits.items()} == {
        1: [(1, 15)], 2: [(0, 14)], 3: [], 4: [], 5: [(1, 4)], 6: []
    }
    assert hits[1]["items"] == ["1", "4"] and hits[5]["items"] == ["2"]
    left = {r["doc_id"]: r["text"] for r in decontamination.remove_passages(docs, items).collect()}
    assert left[1] == "before! after it and more words than that so that it stays here all right"
    assert 2 not in left and left[3] == "clean " * 9 and left[4] is None


def test_passages_go_from_repeated_and_unnamed_documents(spark):
    passage, rest = " ".join(f"t{i}" for i in range(12)), " ".join(f"r{i}" for i in range(20))
    rows = [(None, f"{rest} {passage}"), (1, f"{rest} {passage}"), (1, rest), (1, f"{passage} {rest}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = decontamination.remove_passages(docs, spark.createDataFrame([(1, passage)], "item_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"].strip()) for r in left) == [(0, rest), (1, rest), (1, rest), (1, rest)]


def luhn(number: str) -> bool:
    digits = [int(c) for c in number[::-1]]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_pseudonyms_keep_format_and_links(spark):
    # Invented personal data.
    text = 'Mail ann.7@shop2.example.com, 4111111111111111, 4111111111111112, 10.20.30.40, +1 (017) 555-7713, 2024-02-29, 2023-02-30, v 2.0.'
    rows = [(1, text), (2, "again ann.7@shop2.example.com and 4111111111111111"), (3, None), (4, "nothing here")]
    out = {r["doc_id"]: r for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    new = out[1]["text"]
    assert out[1]["n_replaced"] == 5 and "4111111111111112" in new and "2023-02-30" in new and "v 2.0." in new
    for gone in ("ann.7", "4111111111111111", "10.20.30.40", "555-7713", "2024-02-29"):
        assert gone not in new
    mail, card = re.search(r"[a-z]{3}\.\d@[a-z]{4}\d\.[a-z]{7}\.com", new)[0], re.search(r"\d{16}", new)[0]
    assert luhn(card) and out[2]["text"] == f"again {mail} and {card}"
    assert out[3]["text"] is None and out[4]["text"] == "nothing here"


def test_pseudonyms_of_other_spellings(spark):
    # Invented personal data, but for the well-known sample numbers of cards and accounts.
    values = ["555.123.4567", "555 123 4567", "(555) 123 4567", "5551234567", "3782 822463 10005", "DE89370400440532013000",
              "DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19", "3/14/1985", "14/3/1985", "14.3.1985", "1985-3-14"]
    kept = ["DE88370400440532013000", "30.2.1985", "3782 822463 10006"]
    rows = [(i, f"It is {v}, they say") for i, v in enumerate(values + kept)]
    out = {r["doc_id"]: r for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    new = [out[i]["text"].removeprefix("It is ").removesuffix(", they say") for i in range(len(rows))]
    assert new[len(values) :] == kept
    shape = lambda v: re.sub("[A-Z]", "A", re.sub("[0-9]", "0", v))
    for i, old in enumerate(values):
        assert new[i] != old and out[i]["n_replaced"] == 1
        assert i > 7 or shape(new[i]) == shape(old)
    assert luhn(new[4].replace(" ", "")) and int(new[9].split("/")[0]) > 12
    for account in (v.replace(" ", "") for v in new[5:8]):
        assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def test_pairs_are_permuted_one_to_one(spark):
    pair = pseudonyms.permute_pair(F.floor(F.col("id") / 13), F.col("id") % 13, (7, 13), "k")
    found = {(r[0], r[1]) for r in spark.range(91).select(pair.alias("p")).select("p.a", "p.b").collect()}
    assert found == {(a, b) for a in range(7) for b in range(13)}


def test_license_notices(spark):
    rows = [(1, "some words of a text\nReleased under the MIT license"), (2, "Licensed under\nthe Apache License,\nVersion 2.0"), (3, None), (4, "under the sea")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["line"], r["license"]) for r in found} == {(1, 1, "MIT"), (2, None, "Apache-2.0")}


def test_wrapped_embedded_and_full_licenses(spark):
    mit, gpl = ((licenses.TEXTS / f"{name}.txt").read_text() for name in ("MIT", "GPL-3.0"))
    texts = [
        "MIT License\n\nCopyright (c) 2020 Ann Other\n\n" + mit,
        "code before\n// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file.\ncode after",
        "// Copyright 2009 The Go Authors. All rights reserved.",
        "some words\n" + gpl + "\nmore words",
        "Released under the MIT License.\nReleased under the MIT License.",
        "a text about the mit license and others of the kind",
    ]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["line"], r["license"]) for r in found) == [
        (0, 0, "MIT"), (0, 4, "MIT"), (1, 1, "BSD-3-Clause"), (2, 0, "all-rights-reserved"), (3, 1, "GPL-3.0"), (4, 0, "MIT"), (4, 1, "MIT")
    ]


def test_all_spellings_of_a_value_share_a_pseudonym(spark):
    # Numbers and names made up for the test.
    same = [
        ["4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111"],
        ["+1 212 555 0147", "(212) 555-0147", "212-555-0147", "212.555.0147", "2125550147"],
        ["+44 20 7946 0958", "+442079460958"],
        ["GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432"],
        ["Ann.Lee@Example.com", "ann.lee@example.com"],
        ["2031-05-17", "17.05.2031", "17/05/2031", "05/17/2031"],
        ["2031-05-07", "07.05.2031", "05/07/2031"],
        ['"00112233445566778899AABBCCDDEEFF"', '"00112233445566778899aabbccddeeff"'],
    ]
    rows = [(i, j, f"see {value} there") for i, values in enumerate(same) for j, value in enumerate(values)]
    out = pseudonyms.pseudonymise(spark.createDataFrame(rows, "i int, j int, text string"), "k").orderBy("i", "j").collect()
    for i, values in enumerate(same):
        new = [r["text"][4:-6] for r in out if r["i"] == i]
        assert all(r["n_replaced"] == 1 for r in out if r["i"] == i), (values, new)
        for old, value in zip(values, new):  # separators and capitals stay where they were
            assert [c for c in old if not c.isalnum()] == [c for c in value if not c.isalnum()] or "@" in old
            assert len(old) == len(value)
        if i in (5, 6):
            parts = [tuple(value.replace("/", ".").replace("-", ".").split(".")) for value in new]
            days = {parts[0], parts[1][::-1], (parts[-1][2], parts[-1][0], parts[-1][1])}
        else:
            days = {"".join(c for c in value.lower() if c.isalnum() or c == "@").removeprefix("1" if i == 1 and value[0] == "+" else "") for value in new}
        assert len(days) == 1, new


def test_large_hosts_are_rated_like_small_ones(spark, monkeypatch):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, good if i % 3 else "x", ["big", "", None, "small", "other"][min(i % 50, 4)]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    ways = []
    for share in (0.0, 0.1, 2.0):  # all hosts are large, some are, none is
        monkeypatch.setattr(host_rules, "LARGE_HOST", share)
        ways.append(sorted(host_rules.apply_rules(docs).select("doc_id", "host_rate", "kept").collect()))
    assert len(ways[0]) == 300 and ways[0] == ways[1] == ways[2]


def test_columns_may_have_any_name(spark):
    names = ["_m", "_new", "_host", "N_Replaced", "Kept"]
    docs = spark.createDataFrame([(1, "call 212-555-0147", "s", *range(5))], ["doc_id", "text", "source", *names])
    new = pseudonyms.pseudonymise(docs, "k")
    assert set(new.columns) == {*docs.columns, "n_replaced"} - {"N_Replaced"}
    assert (new.first()["_new"], new.first()["n_replaced"]) == (1, 1)
    assert (lambda r: (r["_m"], r["_host"], r["kept"]))(host_rules.apply_rules(docs).first()) == (0, 2, False)
