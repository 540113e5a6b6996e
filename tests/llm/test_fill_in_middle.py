"""Cuts and reordered texts against plain Python, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from fleetline.llm.fill_in_middle import Markers, Units, fill_in_middle, restored

rng = random.Random(5)


@pytest.mark.parametrize("unit", [".", r"\w+", r"\s*\S+", "ab?"])
def test_every_rank_is_found(unit):
    for size in (0, 1, 31, 32, 33, 1024, 1025, 3000):
        text = "".join(rng.choice("ab c\nd😀é") for _ in range(size))
        ends = [0] + [m.end() for m in re.finditer(f"(?s:{unit}|.)", text)]
        units = Units(text, unit)
        assert [units.position(rank) for rank in range(units.count + 1)] == ends


def test_units_are_not_empty():
    with pytest.raises(ValueError):
        Units("text", "x*")


def test_texts_are_reordered_and_restored(spark):
    texts = [None, "", "a", "holds <S> already", "<", "<S", "P><M"] + ["".join(rng.choice("<SPM> é😀\n") for _ in range(n)) for n in range(200)]
    texts.append("long text " * 50_000)
    rows = [(k, t, "clash") for k, t in enumerate(texts)] + [(None, "no id", "clash"), (7, texts[7], "clash")]
    cut = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(3))
    found = cut.withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for row in found:
        text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
        assert row.back == text and row.units == len(text)
        draws = hashlib.sha256(f"1:{'' if row.doc_id is None else row.doc_id}".encode()).hexdigest()
        a, b = sorted(int(draws[k : k + 8], 16) % (len(text) + 1) for k in (0, 8))
        if row.form == "plain":
            assert row.output == text and row.middle_chars is None
        else:
            assert (row.prefix_chars, row.middle_chars) == (a, b - a)
            parts = ["<P>" + text[:a], "<S>" + text[b:], "<M>" + text[a:b]]
            assert row.output == "".join(parts if row.form == "psm" else [parts[1], parts[0], parts[2]])


def test_markers_and_units_may_be_chosen(spark):
    docs = spark.createDataFrame([(k, "one two  three\nfour <S> five") for k in range(30)], "doc_id long, text string")
    marks = Markers("[pre]", "[suf]", "[mid]")
    cut = fill_in_middle(docs, unit=r"\S+\s*", markers=marks).withColumn("back", restored(F.col("output"), F.col("form"), marks))
    for row in cut.collect():
        assert row.back == "one two  three\nfour <S> five" and row.units == 6
        assert row.form == "plain" or row.prefix_chars in (0, 4, 9, 15, 20, 24, 28)
    assert fill_in_middle(docs.limit(0)).count() == 0
