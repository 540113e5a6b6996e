"""Classify documents as worth keeping by co-training two views of them.

One classifier sees the words of a text, the other what is known about the page:
source, language, length and layout. Both learn from the labelled documents;
then, round by round, each labels documents without a label that it is sure
about, for the other to learn from. Their calibrated odds are combined for the
final score of every document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetline.llm.storage import written
from fleetline.llm.text import let, space_words, unused

#: Labelled documents to learn from and unlabelled ones to exchange labels on, at most.
LABELLED = 20_000
UNLABELLED = 20_000
ROUNDS = 2
#: A classifier passes on labels that it gives at least this probability.
SURE = 0.95
#: Documents below this combined probability are rejected.
KEEP = 0.5
#: Words in a smaller share of the learnt documents tell nothing that can be relied on.
COMMON = 0.002
PAGE_MARKS = 256
#: Odds are calibrated where each class has at least so many labelled documents.
CALIBRATED = 50
#: The bounded sample is small, and each step of the training is a job over it.
TRAINING_TASKS = 2
VIEWS = ("words", "page")


def word_set(text: Column) -> Column:
    """The different words of a text, in lower case, and the different runs of signs between them."""
    whole = F.coalesce(text, F.lit(""))
    signs = F.regexp_extract_all(whole, F.lit(r"[^\p{L}\p{N}\s]+"), F.lit(0))
    return F.array_distinct(F.concat(F.split(F.lower(whole), r"[^\p{L}]+"), signs))


def page_numbers(text: Column) -> Column:
    """Length and layout of a text as a list of numbers of about the same size."""
    whole = F.coalesce(text, F.lit(""))
    share = lambda pattern, size: F.regexp_count(whole, F.lit(pattern)) / size

    def numbers(size: Column) -> Column:
        return let(
            space_words(whole),
            lambda words: F.array(
                F.log10(size),
                F.log10(1 + F.size(F.split(whole, "\n"))),
                10 * share(r"[^\p{L}\p{N}\s.,;:]", size),
                5 * share(r"\p{Lu}", size),
                10 * share(r"\p{N}", size),
                F.log10((1 + F.size(words)) / (1.0 + F.size(F.array_distinct(words)))),
            ),
        )

    return let(F.length(whole) + 1.0, numbers)


def with_views(docs: DataFrame, text: str, categories: list[str]) -> DataFrame:
    """Each row of ``docs`` as ``row``, with its different words and its page features."""
    marks = [F.concat_ws("=", F.lit(c), F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in categories]
    seen = docs.select(
        F.struct("*").alias("row"),
        word_set(F.col(text)).alias("word_set"),
        F.array(*marks).cast("array<string>").alias("marks"),
        page_numbers(F.col(text)).alias("numbers"),
    )
    seen = HashingTF(inputCol="marks", outputCol="known", numFeatures=PAGE_MARKS).transform(seen)
    seen = seen.select("row", "word_set", "known", array_to_vector("numbers").alias("numbers"))
    return VectorAssembler(inputCols=["known", "numbers"], outputCol="page").transform(seen).select("row", "word_set", "page")


@dataclass
class CoTrained:
    """A classifier for each view, how to calibrate its odds, and the share of documents to keep."""

    vocabulary: CountVectorizerModel
    models: dict[str, LogisticRegressionModel]
    scales: dict[str, tuple[float, float]]
    prior: float

    def probability(self, view: str) -> Column:
        """The calibrated probability that a scored document is worth keeping."""
        slope, shift = self.scales[view]
        return 1 / (1 + F.exp(-(slope * _odds(view) + shift)))

    def score(self, viewed: DataFrame) -> DataFrame:
        """The rows behind ``viewed`` with a probability for each view and the combined ``score``."""
        scored = self.vocabulary.transform(viewed).drop("word_set")
        for view in VIEWS:
            scored = self.models[view].transform(scored)
        bounded = lambda p: F.least(F.greatest(p, F.lit(1e-9)), F.lit(1 - 1e-9))
        logit = lambda p: F.log(p / (1 - p))
        parts = [bounded(self.probability(view)) for view in VIEWS]
        scored = scored.select("row", *[p.alias(f"{view}_score") for view, p in zip(VIEWS, parts)])
        both = logit(F.col("words_score")) + logit(F.col("page_score")) - logit(F.lit(self.prior))
        return scored.withColumn("score", 1 / (1 + F.exp(-both)))


def _odds(view: str) -> Column:
    return F.get(vector_to_array(f"{view}_raw"), F.lit(1))


def _fit(rows: DataFrame, view: str) -> LogisticRegressionModel:
    """Few words tell, so most weights of the word classifier are driven to zero."""
    if view == "words":
        how = {"regParam": 0.003, "elasticNetParam": 0.5}
    else:
        how = {"regParam": 0.0001}
    return LogisticRegression(
        featuresCol=view,
        labelCol="label",
        weightCol="weight",
        rawPredictionCol=f"{view}_raw",
        probabilityCol=f"{view}_p",
        predictionCol=f"{view}_label",
        **how,
    ).fit(rows)


def co_train(sample: DataFrame, rounds: int = ROUNDS, sure: float = SURE) -> CoTrained:
    """Train on the rows of ``sample`` with a ``label`` (0 or 1), exchanging labels on those without.

    ``sample`` has an ``id`` and the features of both views. A fifth of the
    labelled rows of each class calibrates the classifiers and is not learnt from;
    if a class has too few for that, all are learnt from and the odds count as they are. Labels that
    a classifier passes on are weighted to the share that each class has among
    the labelled ones, so that the class which is easier to tell doesn't grow.
    """
    words = CountVectorizer(inputCol="word_set", outputCol="words", binary=True, minDF=COMMON)
    vocabulary = words.fit(sample.where("label IS NOT NULL"))
    sample = written(vocabulary.transform(sample).select("id", "label", *VIEWS).coalesce(TRAINING_TASKS), "learnt-documents")
    labelled, unlabelled = sample.where("label IS NOT NULL"), sample.where("label IS NULL").drop("label")
    sizes = [r["count"] for r in labelled.groupBy("label").count().collect()]
    place = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("id"), "id"))  # of a bounded sample
    held = (place % 5 == 0) & F.lit(min(sizes) >= CALIBRATED)
    labelled = written(labelled.withColumn("held", held).coalesce(TRAINING_TASKS), "labelled-documents")
    known, held = labelled.where("NOT held").drop("held").withColumn("weight", F.lit(1.0)), labelled.where("held")
    prior = labelled.agg(F.avg("label")).first()[0]
    sets = dict.fromkeys(VIEWS, known)
    for turn in range(rounds + 1):
        models = {view: _fit(sets[view], view) for view in VIEWS}
        scales = dict.fromkeys(VIEWS, (1.0, 0.0))
        if min(sizes) >= CALIBRATED:
            scales = {view: _calibrate(models[view].transform(held), view) for view in VIEWS}
        trained = CoTrained(vocabulary, models, scales, prior)
        if turn == rounds:
            break
        for view, other in (VIEWS, VIEWS[::-1]):
            guessed = models[view].transform(unlabelled).withColumn("p", trained.probability(view))
            label = F.when(F.col("p") >= sure, 1.0).when(F.col("p") <= 1 - sure, 0.0).alias("label")
            certain = written(guessed.select("id", label, *VIEWS).where("label IS NOT NULL"), "pseudo-labels")
            found = {r["label"]: r["count"] for r in certain.groupBy("label").count().collect()}
            if len(found) == 2:
                every = sum(found.values())
                good, bad = prior * every / found[1.0], (1 - prior) * every / found[0.0]
                weight = F.when(F.col("label") == 1, good).otherwise(bad)
                sets[other] = known.unionByName(certain.withColumn("weight", weight))
    return trained


def _calibrate(scored: DataFrame, view: str) -> tuple[float, float]:
    """Slope and shift that turn the classifier's odds into those of the documents it hasn't seen."""
    rows = VectorAssembler(inputCols=["odds"], outputCol="x").transform(scored.select("label", _odds(view).alias("odds")))
    fitted = LogisticRegression(featuresCol="x", labelCol="label", regParam=0.001).fit(rows)
    return float(fitted.coefficients[0]), float(fitted.intercept)


def _sample(docs: DataFrame, labels: DataFrame, doc_id: str, labelled: int, unlabelled: int) -> DataFrame:
    """(id, label) of the documents to learn from, chosen by a hash of their ids."""
    spread = F.xxhash64("id", F.lit("sample"))
    ids = docs.select(F.col(doc_id).alias("id")).where("id IS NOT NULL").distinct()
    known = labels.select(F.col(doc_id).alias("id"), F.col("label").cast("double").alias("label")).where("label IS NOT NULL")
    known = known.groupBy("id").agg(F.min("label").alias("label"))
    marked = written(ids.join(known, "id", "left"), "labelled-ids")
    return (
        marked.where("label IS NOT NULL").orderBy(spread).limit(labelled)
        .unionByName(marked.where("label IS NULL").orderBy(spread).limit(unlabelled))
    )


def classify(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    categories: tuple[str, ...] = ("source", "lang"),
    labelled: int = LABELLED,
    unlabelled: int = UNLABELLED,
    rounds: int = ROUNDS,
) -> DataFrame:
    """(row, words_score, page_score, score) for every document, ``row`` being all of its columns.

    ``labels`` has the documents' id and a ``label``: 1 for those worth keeping,
    0 for others; null labels are ignored and 0 wins where an id has both. At
    most ``labelled`` and ``unlabelled`` documents are learnt from. If none or
    only one class is labelled, nothing can be learnt and all scores are 1. Null
    and empty texts are scored by what is known about the page.
    """
    sample = written(_sample(docs, labels, doc_id, labelled, unlabelled), "sampled-ids")
    if sample.select("label").where("label IS NOT NULL").distinct().count() < 2:
        return docs.select(F.struct("*").alias("row"), *[F.lit(1.0).alias(c) for c in ("words_score", "page_score", "score")])
    name = unused("_id", docs.columns)
    chosen = docs.join(F.broadcast(sample.select(F.col("id").alias(name))), F.col(doc_id) == F.col(name), "left_semi")
    learnt = with_views(chosen.select(doc_id, text, *categories), text, list(categories))
    learnt = learnt.select(F.col("row")[doc_id].alias("id"), "word_set", "page").dropDuplicates(["id"])
    trained = co_train(written(learnt.join(F.broadcast(sample), "id"), "sampled-documents"), rounds)
    return trained.score(with_views(docs, text, list(categories)))
