"""Languages of small texts made up for the test, and accuracy on held-out documents."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fleetline.llm import language_id

TAUGHT = {
    "en": "the cat sat on the mat and then it went with that other cat to the house",
    "de": "die katze und der hund sind nicht in dem haus aber auch nicht auf der straße",
    "el": "η γάτα κάθισε στο χαλί και μετά πήγε στο σπίτι με την άλλη γάτα",
}


def taught(spark):
    rows = [(k, text, lang, "x") for k in range(20) for lang, text in TAUGHT.items()] + [(1, "mystery", None, "x"), (2, None, "en", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string").repartition(3)


def test_languages_of_odd_texts(spark):
    filters = language_id.fit(taught(spark), F.lit(True))
    assert filters.languages == ["de", "el", "en"]
    texts = {
        None: "und", "": "und", " 12 % \n": "und", "THE CAT": "en", "Straße": "de", "γάτα!": "el", "漢": "de",
        "the mat " * 300_000 + "katze": "en",
    }
    rows = spark.createDataFrame([(t, "x") for t in texts] * 2, "text string, lang_pred string")
    found = language_id.identify(rows, filters, keep=["text"]).collect()
    assert len(found) == 2 * len(texts)
    for row in found:
        assert row.lang_pred == texts[row.text]
        assert 0 <= row.score <= 1 and (row.score == 0) == (texts[row.text] == "und" or row.text == "漢")


def test_nothing_taught_or_asked(spark):
    nothing = language_id.fit(taught(spark), F.lit(False))
    assert {r.lang_pred for r in language_id.identify(taught(spark), nothing).collect()} == {"und"}
    filters = language_id.fit(taught(spark), F.lit(True))
    assert language_id.identify(taught(spark).limit(0), filters).count() == 0


def test_filters_miss_nothing_and_know_their_mistakes():
    rng = np.random.default_rng(1)
    gram, language = rng.integers(0, 2**63, 5000).astype(np.uint64), rng.integers(0, 11, 5000)
    filters = language_id.Filters.of([str(l) for l in range(11)], gram, language)
    bits = np.unpackbits(filters.masks(gram), axis=1, bitorder="little")
    assert bits[np.arange(5000), language].all()
    other = np.unpackbits(filters.masks(rng.integers(0, 2**63, 200_000).astype(np.uint64)), axis=1, bitorder="little")[:, :11]
    assert np.allclose(other.mean(axis=0), filters.mistakes, atol=1e-3)


def test_long_texts_count_as_in_one_piece(monkeypatch):
    fold, texts = language_id.folding(), pa.array(["Ab cde, f", None, "xyz " * 40])
    whole = [(int(o), int(g)) for owner, gram in language_id.grams(texts, fold) for o, g in zip(owner, gram)]
    assert len(whole) == 6 + 120
    monkeypatch.setattr(language_id, "STEP", 7)
    assert [(int(o), int(g)) for owner, gram in language_id.grams(texts, fold) for o, g in zip(owner, gram)] == whole


def test_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    filters = language_id.fit(docs, ~held_out)
    found = language_id.identify(docs.where(held_out), filters, keep=["lang"]).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.99 * len(found) > 200
