"""Named jobs of the corpus operators over tables stored as ``<root>/<name>.parquet``."""

from __future__ import annotations

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.llm import (
    decontamination,
    fill_in_middle,
    host_rules,
    language_id,
    language_model,
    licenses,
    packing,
    pseudonyms,
    quality_classifier,
    sharding,
    simhash,
    url_rules,
)
from fleetline.llm.numbering import number_within
from fleetline.llm.storage import written
from fleetline.sources.tables import read_table

URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
SHARDS = 16
#: The session setting with the secret that pseudonyms depend on. Whoever has it can tell the values behind them.
PSEUDONYM_KEY = "spark.fleetline.pseudonymKey"


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages may be used, by the host and path rules and the links between pages?"""
    pages = read_table(spark, root, "pages")
    judged = url_rules.judge_urls(pages, URL_RULES, url_rules.declared_links(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def pseudonym_key(spark: SparkSession) -> str:
    """The caller's secret; trial runs without one use a key that everybody knows."""
    key = spark.conf.get(PSEUDONYM_KEY, None)
    if not key:
        warnings.warn(f"{PSEUDONYM_KEY} is not set: these pseudonyms can be undone by anyone", stacklevel=2)
    return key or "trial"


def personal_data_pseudonyms(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms of the same format."""
    return pseudonyms.pseudonymise(read_table(spark, root, "documents"), pseudonym_key(spark))


def host_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules, their own and their host's?"""
    judged = host_rules.apply_rules(read_table(spark, root, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate"
    )


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents to sixteen shards of about equal bytes, with a place in each."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        "source",
        "lang",
    )
    docs = written(docs, "document-sizes")
    dimensions = {
        "source": sharding.by_hash(F.col("source")),
        "lang": sharding.by_hash(F.col("lang")),
        "size": sharding.by_size(F.col("size")),
    }
    placed = sharding.shard(docs, dimensions, "size", "doc_id", shards=SHARDS)
    return number_within(placed.drop("source", "lang"), "shard", "doc_id", "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Which licence notices do the documents hold, and where?"""
    found = licenses.find_licenses(read_table(spark, root, "documents"))
    return found.select("doc_id", "line", "license", "dice")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of the benchmark items, and how much of each document is that?"""
    hits = decontamination.find_hits(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    hit = decontamination.covered_words(F.col("spans"))
    return hits.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near-duplicates that it belongs to."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where does each piece of each document go, if as few training sequences as possible are used?"""
    return packing.pack(packing.pieces(read_table(spark, root, "documents"), tokenizer_file()))


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely is each document by a model of nine tenths of them? The other tenth is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scored = language_model.score_texts(read_table(spark, root, "documents"), ~held_out)
    return scored.select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def training_labels(spark: SparkSession, root: str) -> DataFrame:
    """Documents worth keeping are of good quality and not toxic."""
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    return read_table(spark, root, "labels").select("doc_id", good.cast("int").alias("label"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are worth keeping, by what the labelled ones are like?"""
    scored = quality_classifier.classify(read_table(spark, root, "documents"), training_labels(spark, root))
    return scored.select(
        "row.doc_id", "words_score", "page_score", "score", (F.col("score") >= quality_classifier.KEEP).alias("kept")
    )


def middles_to_fill(spark: SparkSession, root: str) -> DataFrame:
    """Reorder all documents for filling in the middle; digests show the output and that the text can be had back."""
    cut = fill_in_middle.fill_in_middle(read_table(spark, root, "documents"))
    text = fill_in_middle.restored(F.col("output"), F.col("form"))
    return cut.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(text, 256).alias("restored_sha256"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """In which language is each document? Two thirds of them teach it, one third is held out."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    filters = language_id.fit(docs, ~held_out)
    return language_id.identify(docs.withColumn("held_out", held_out), filters, keep=["doc_id", "held_out"])
