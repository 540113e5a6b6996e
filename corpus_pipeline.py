"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and writes its own as
Parquet. The order saves work: documents that go early cost nothing later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.llm import decontamination, packing, pseudonyms, quality_classifier, queries, simhash
from fleetline.llm.storage import written
from fleetline.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of low quality and toxic ones."""
    scored = quality_classifier.classify(docs, queries.training_labels(spark, sf_dir))
    return scored.where(F.col("score") >= quality_classifier.KEEP).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_test_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of the benchmark items."""
    clean = decontamination.remove_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return _counted(clean, docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    return _counted(pseudonyms.pseudonymise(docs, queries.pseudonym_key(spark)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each piece of each document its place in a training sequence."""
    return packing.pack(packing.pieces(docs, queries.tokenizer_file()))


def _counted(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs``, the number of characters being that of the new text."""
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", cut_test_passages),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the result is the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
