"""Classifier of fast trip steps: features, fitting on a batch snapshot, scoring."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.functions import trip as TR
from fleetline.operators.ordered import blocked_previous
from fleetline.operators.trip import RUN, SEQ_BLOCK, distinct_steps, seq_block

FEATURES = ["step_distance", "time_elapsed"]
# The pinned scoring model: intercept and weights of step_distance and time_elapsed.
PINNED_COEFFICIENTS = (0.0, 1.0, -80.0 / 3600.0)


def training_rows(steps: DataFrame, threshold: float = TR.FAST_SPEED, distinct: bool = True) -> DataFrame:
    """Complete steps with the two feature columns and ``label`` (1.0 when fast).

    Repeated (vehicle_id, seq) rows count once unless ``distinct`` is false
    (for callers that drop repeats later, such as a change log).
    """
    s = distinct_steps(steps) if distinct else steps
    s = s.where(F.col("engine_speed").isNotNull() & F.col("time_elapsed").isNotNull())
    return s.select(
        "vehicle_id",
        "seq",
        TR.step_distance().alias("step_distance"),
        "time_elapsed",
        F.when(F.col("engine_speed") > F.lit(float(threshold)), F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"),
    )


def assemble_features(df: DataFrame, features=FEATURES, label: str = "label") -> DataFrame:
    """``label`` and a ``features`` vector; rows with a missing feature are skipped."""
    va = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="skip")
    return va.transform(df).select(*[c for c in df.columns if c not in features], "features")


def fit_classifier(batch: DataFrame, kind: str = "logistic", max_iter: int = 10, trees: int = 20,
                   depth: int = 5, features=FEATURES, seed: int = 7) -> PipelineModel:
    """Fit features-plus-classifier on a batch snapshot; a stream raises ``ValueError``."""
    if batch.isStreaming:
        raise ValueError("fit on a batch snapshot of the data, not on a stream")
    va = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="skip")
    if kind == "logistic":
        est = LogisticRegression(maxIter=max_iter, featuresCol="features", labelCol="label")
    elif kind == "forest":
        est = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featuresCol="features", labelCol="label")
    else:
        raise ValueError(f"unknown classifier kind {kind!r}")
    return Pipeline(stages=[va, est]).fit(batch)


def score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``probability`` of class 1 and ``prediction`` (works on tables and streams)."""
    out = model.transform(df)
    return out.withColumn("probability", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction"
    )


def score_pinned(df: DataFrame, coefficients=PINNED_COEFFICIENTS) -> DataFrame:
    """Score with a fixed logistic model ``(intercept, w_step_distance, w_time_elapsed)``."""
    b0, b1, b2 = coefficients
    z = F.lit(b0) + F.lit(b1) * F.col("step_distance") + F.lit(b2) * F.col("time_elapsed")
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    return df.withColumn("probability", p).withColumn(
        "prediction", F.when(F.col("probability") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
    )


def accuracy(scored: DataFrame) -> DataFrame:
    """Share of rows whose prediction equals the label (one row)."""
    return scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("train_accuracy"))


FORECAST_FEATURES = ["fast_now", "speed", "speed_before"]


def forecast_rows(steps: DataFrame, threshold: float = TR.FAST_SPEED) -> DataFrame:
    """Distinct timed steps with what is known at each (``FORECAST_FEATURES``) and what came next.

    ``label`` says whether the run's next step is fast; it is null where that step or its
    speed is missing, and ``next_step_time`` where there is none. A missing speed is taken
    to be that of the step before.
    """
    known = blocked_previous(steps, RUN, ["seq"], seq_block(), ["engine_speed"], dedup_on=["seq"])
    backwards = known.withColumn("_back", -F.col("seq"))
    both = blocked_previous(backwards, RUN, ["_back"], F.floor(F.col("_back") / SEQ_BLOCK), ["engine_speed", "step_time"], "next_")
    speed = F.coalesce("engine_speed", "prev_engine_speed", F.lit(0.0))
    return both.select(
        "vehicle_id",
        "seq",
        "step_time",
        "next_step_time",
        (speed > threshold).cast("double").alias("fast_now"),
        speed.alias("speed"),
        F.coalesce("prev_engine_speed", speed).alias("speed_before"),
        (F.col("next_engine_speed") > threshold).cast("double").alias("label"),
    )


def fit_forecast(rows: DataFrame, threshold: float = TR.FAST_SPEED) -> PipelineModel:
    """Learn from labelled ``forecast_rows`` whether the next step is fast.

    One slow and one fast step that are followed by their like are always added, so
    that a fleet without a past is forecast to go on as it does now.
    """
    known = [(float(fast), threshold + side, threshold + side, float(fast)) for fast, side in ((0, -40.0), (1, 40.0))]
    names = [*FORECAST_FEATURES, "label"]
    prior = rows.sparkSession.createDataFrame(known, ", ".join(f"{n} double" for n in names))
    return fit_classifier(rows.select(*names).unionByName(prior), max_iter=50, features=FORECAST_FEATURES)
