"""All stages from raw documents to packed sequences, on small documents made up for the test."""

from __future__ import annotations

import os
import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

WORDS = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in "lmnrst"]


def _text(seed: int, n: int = 120) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture()
def corpus(spark, workdir):
    """60 good and 30 bad documents, with copies, a test passage and a mail address among the good ones."""
    passage = _text(1000, 30)
    texts = {i: _text(i) for i in range(60)} | {i: "cheap !!! pills $$$ now " * 20 + str(i) for i in range(60, 90)}
    texts[1] = texts[0]
    texts[2] = f"{texts[2]} {passage} {_text(2000)}"
    texts[3] = f"{texts[3]} write to ann@example.com"
    # Columns named as an operator might name its own.
    others = ["_m", "_new", "_row", "_url", "_id", "_hit", "_gone", "_part"]
    rows = [(i, text, "web", "en", len(text), *[f"{i} {c}" for c in others]) for i, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, " + ", ".join(f"{c} string" for c in others))
    docs.write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(7, passage)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    labels = docs.select("doc_id", (F.col("doc_id") < 60).cast("int").alias("quality"), F.lit(0).alias("toxic"))
    labels.write.parquet(f"{workdir}/labels.parquet")
    return workdir, docs, passage


def test_each_stage_takes_effect_and_keeps_the_other_columns(spark, corpus):
    folder, docs, passage = corpus
    stages, texts = dict(corpus_pipeline.STAGES), {r["doc_id"]: r["text"] for r in docs.collect()}

    good = stages["quality classifier"](spark, docs, folder)
    assert {r["doc_id"] for r in good.collect()} == set(range(60))
    single = stages["near-duplicates"](spark, good, folder)
    assert {r["doc_id"] for r in single.collect()} == set(range(60)) - {1}
    clean = {r["doc_id"]: r for r in stages["benchmark decontamination"](spark, single, folder).collect()}
    assert len(clean) == 59 and passage not in clean[2]["text"] and clean[2]["n_chars"] == len(clean[2]["text"])
    assert all(clean[i]["text"] == texts[i] for i in clean if i != 2)
    hidden = stages["personal data"](spark, single, folder)
    found = {r["doc_id"]: r for r in hidden.collect()}
    assert "ann@example.com" not in found[3]["text"] and found[3]["text"].startswith(texts[3][:-20])
    assert all(found[i]["text"] == texts[i] for i in found if i != 3)
    for kept in (good, single, hidden):
        assert kept.columns == docs.columns
        assert kept.where("_row = concat(doc_id, ' _row') AND _new = concat(doc_id, ' _new')").count() == kept.count()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizers")
def test_the_whole_run_packs_what_was_kept(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus[0])
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == set(range(60)) - {1}
    ends = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert ends.where("n <> end OR n > 1024").count() == 0


def test_an_empty_corpus_gives_nothing(spark, corpus):
    folder, docs, _ = corpus
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), folder).count() == 0, name
