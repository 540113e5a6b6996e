"""Jobs training and applying the fast-step classifier."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.operators import ml as ML
from fleetline.session import run_folder
from fleetline.sources.tables import read_table


def training_features(spark: SparkSession, root: str) -> DataFrame:
    """Labelled two-feature rows from complete distinct steps."""
    t = ML.training_rows(read_table(spark, root, "trip_steps"))
    return t.select("vehicle_id", "seq", F.array("step_distance", "time_elapsed").alias("features"), "label")


def _fit_and_save(spark: SparkSession, root: str, kind: str, target: str | None) -> tuple[PipelineModel, DataFrame]:
    rows = ML.training_rows(read_table(spark, root, "trip_steps"))
    model = ML.fit_classifier(rows, kind=kind)
    path = target or f"{run_folder(spark, f'fit_{kind}_classifier')}/model"
    model.write().save(path)
    return model, rows


def fit_logistic_classifier(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Ten-iteration logistic regression; one row: intercept, coefficients, training accuracy."""
    model, rows = _fit_and_save(spark, root, "logistic", target)
    lr = model.stages[-1]
    acc = ML.accuracy(ML.score(rows, model))
    coef = lr.coefficients.toArray().tolist()
    return acc.select(
        F.lit(float(lr.intercept)).alias("intercept"),
        F.lit(float(coef[0])).alias("coef_step_distance"),
        F.lit(float(coef[1])).alias("coef_time_elapsed"),
        "train_accuracy",
    )


def fit_forest_classifier(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Random forest on the same features; one row: tree count and training accuracy."""
    model, rows = _fit_and_save(spark, root, "forest", target)
    acc = ML.accuracy(ML.score(rows, model))
    return acc.select(F.lit(int(model.stages[-1].getNumTrees)).alias("trees"), "train_accuracy")


def classifier_selection(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Compare both classifiers on vehicles that neither has seen and save the better one for scoring.

    Every fifth vehicle id is held out. One row per classifier; the logistic one
    is selected on a tie and when there is nothing to compare on.
    """
    out = run_folder(spark, "classifier_selection")
    ML.training_rows(read_table(spark, root, "trip_steps")).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    seen = F.col("vehicle_id") % 5 != 0
    train, held = rows.where(seen), rows.where(~seen)
    models = {kind: ML.fit_classifier(train, kind=kind) for kind in ("logistic", "forest")}
    right = {kind: ML.accuracy(ML.score(held, model)).first()[0] for kind, model in models.items()}
    best = "forest" if (right["forest"] or 0) > (right["logistic"] or 0) else "logistic"
    models[best].write().save(target or f"{out}/model")
    counts = rows.agg(
        F.count_if(seen).alias("train_rows"),
        F.count_if(~seen).alias("test_rows"),
        F.avg(F.when(~seen, F.col("label"))).alias("_fast"),
    )
    compared = [F.struct(F.lit(k).alias("model"), F.lit(right[k]).cast("double").alias("accuracy")) for k in models]
    return counts.select("*", F.inline(F.array(*compared))).select(
        "model",
        "train_rows",
        "test_rows",
        F.when(F.col("_fast") >= 0.5, F.col("_fast")).otherwise(1 - F.col("_fast")).alias("majority_share"),
        "accuracy",
        (F.col("model") == best).alias("selected"),
    )


def speeding_forecast(spark: SparkSession, root: str, cutoff: str = "2026-03-12 00:00:00", target: str | None = None) -> DataFrame:
    """For each step from ``cutoff`` on: will the vehicle's next step be fast? Learnt from the steps before, and saved."""
    out = run_folder(spark, "speeding_forecast")
    ML.forecast_rows(read_table(spark, root, "timed_steps")).write.parquet(f"{out}/rows")
    rows, start = spark.read.parquet(f"{out}/rows"), F.lit(cutoff).cast("timestamp_ntz")
    past = rows.where((F.col("step_time") < start) & (F.col("next_step_time") < start) & F.col("label").isNotNull())
    path = target or f"{out}/model"
    ML.fit_forecast(past).write().save(path)
    forecast = ML.score(rows.where(F.col("step_time") >= start), PipelineModel.load(path))
    return forecast.select("vehicle_id", "seq", "label", "probability", "prediction")


def score_readings(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Probability of a fast step and predicted class, by the model saved at ``model`` or else the pinned logistic one."""
    rows = ML.training_rows(read_table(spark, root, "trip_steps"))
    scored = ML.score(rows, PipelineModel.load(model)) if model else ML.score_pinned(rows)
    return scored.select("vehicle_id", "seq", "probability", "prediction")


# Reference SQL (DuckDB) over the same tables, used by the tests to check the jobs above.
_TRAINING_ROWS_SQL = """
WITH steps AS (SELECT DISTINCT vehicle_id, seq, engine_speed, time_elapsed FROM trip_steps
               WHERE engine_speed IS NOT NULL AND time_elapsed IS NOT NULL),
rows AS (SELECT vehicle_id, seq, time_elapsed / 3600 * engine_speed AS step_distance, time_elapsed,
                CASE WHEN engine_speed > 80 THEN 1e0 ELSE 0e0 END AS label FROM steps)
"""

TRAINING_FEATURES_SQL = _TRAINING_ROWS_SQL + "SELECT vehicle_id, seq, [step_distance, time_elapsed] AS features, label FROM rows"

SCORE_READINGS_SQL = _TRAINING_ROWS_SQL + """,
p AS (SELECT vehicle_id, seq, 1 / (1 + exp(-(0e0 + 1e0 * step_distance + (-80e0 / 3600) * time_elapsed))) AS probability
      FROM rows)
SELECT vehicle_id, seq, probability, CASE WHEN probability > 0.5 THEN 1e0 ELSE 0e0 END AS prediction FROM p
"""
