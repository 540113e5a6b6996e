"""Classifier accuracy, stream scoring, and the error bounds of approximate aggregates."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from fleetline.operators import messages as MO
from fleetline.operators import ml as ML
from fleetline.operators import stats as S
from fleetline.plans import ml as plans
from fleetline.plans import monitoring
from fleetline.sources.tables import read_table, stream_table
from fleetline.streaming import jobs as J
from tests.conftest import data_dir


def _majority(rows):
    share = rows.agg(F.avg("label")).first()[0]
    return max(share, 1 - share)


def test_logistic_beats_majority(spark):
    root = data_dir("sf0.01")
    rows = ML.training_rows(read_table(spark, root, "trip_steps"))
    fit = plans.fit_logistic_classifier(spark, root).first()
    assert fit.train_accuracy >= _majority(rows)
    forest = plans.fit_forest_classifier(spark, root).first()
    assert forest.trees > 0 and forest.train_accuracy >= _majority(rows)


def test_stream_scores_equal_batch(spark, workdir):
    root = data_dir("sf0.01")
    rows = ML.training_rows(read_table(spark, root, "trip_steps"))
    ML.fit_classifier(rows).write().overwrite().save(f"{workdir}/model")
    model = PipelineModel.load(f"{workdir}/model")
    q = J.score_stream(stream_table(spark, root, "trip_steps"), model, f"{workdir}/out", f"{workdir}/ck",
                       {"availableNow": True})
    q.awaitTermination()
    streamed = {(r.vehicle_id, r.seq): (r.prediction, r.probability) for r in J.read_scores(spark, f"{workdir}/out").collect()}
    batch = {(r.vehicle_id, r.seq): (r.prediction, r.probability) for r in ML.score(rows, model).collect()}
    assert streamed.keys() == batch.keys()
    assert all(streamed[k][0] == batch[k][0] and math.isclose(streamed[k][1], batch[k][1]) for k in batch)
    assert all((p > 0.5) == (pred == 1.0) for pred, p in batch.values())


def test_pinned_scores(spark):
    rows = spark.createDataFrame([(1, 1, 100.0, 3600.0), (1, 2, 60.0, 3600.0)], "vehicle_id bigint, seq bigint, "
                                 "step_distance double, time_elapsed double")
    got = {r.seq: (r.probability, r.prediction) for r in ML.score_pinned(rows).collect()}
    assert math.isclose(got[1][0], 1 / (1 + math.exp(-20.0))) and got[1][1] == 1.0
    assert got[2][1] == 0.0


def _rank_ok(values, q, got):
    n = len(values)
    target, slack = math.ceil(q * n), math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == got]
    return any(abs(r - target) <= slack for r in ranks)


def test_speed_percentiles_within_rank_error(spark):
    msgs = read_table(spark, data_dir("sf0.01"), "truck_messages")
    d = MO.with_reading(msgs).where("vehicle_id is not null and engine_speed is not null").dropDuplicates(MO.POSITION)
    values = {}
    for r in d.select("vehicle_id", "engine_speed").collect():
        values.setdefault(r.vehicle_id, []).append(r.engine_speed)
    got = monitoring.speed_percentiles_approx(spark, data_dir("sf0.01")).collect()
    assert {r.vehicle_id for r in got} == values.keys()
    for r in got:
        assert r.readings == len(values[r.vehicle_id])
        assert _rank_ok(values[r.vehicle_id], 0.5, r.p50) and _rank_ok(values[r.vehicle_id], 0.95, r.p95)


def test_active_vehicles_within_five_percent(spark):
    msgs = read_table(spark, data_dir("sf0.01"), "truck_messages")
    approx = {r.hour: r.active_vehicles for r in S.active_vehicles_per_hour(msgs).collect()}
    from fleetline.functions.time import utc_hour

    exact = {
        r.hour: r.n
        for r in msgs.where("key is not null").groupBy(utc_hour("timestamp").alias("hour"))
        .agg(F.count_distinct("key").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_better_classifier_is_saved(spark, workdir):
    root = data_dir("sf0.01")
    got = {r.model: r for r in plans.classifier_selection(spark, root, f"{workdir}/model").collect()}
    rows = ML.training_rows(spark.read.parquet(f"{root}/trip_steps.parquet"))
    held = rows.where("vehicle_id % 5 = 0")
    (best,) = [r for r in got.values() if r.selected]
    assert set(got) == {"logistic", "forest"} and best.accuracy == max(r.accuracy for r in got.values())
    assert best.accuracy >= best.majority_share >= 0.5
    assert best.test_rows == held.count() and best.train_rows == rows.count() - best.test_rows
    saved = ML.accuracy(ML.score(held, PipelineModel.load(f"{workdir}/model"))).first()[0]
    assert saved == best.accuracy
