"""Jobs over timed steps, which come in runs: readings produced run by run, and the forecast of fast steps."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_EVEN, Decimal
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from fleetline import schemas
from fleetline.operators import ml as ML
from fleetline.plans import ml, streams
from fleetline.sources.tables import read_table
from tests.conftest import data_dir

CENT = Decimal("0.01")


def _litres_per_km(speed: float) -> float:
    return 0.01 if speed <= 80 else 0.1 if speed >= 200 else 0.01 + (speed - 80) * 0.09 / 120


def _one_by_one(steps, history) -> dict:
    """Readings produced as a single machine would: run after run, step after step."""
    last = {}
    for r in sorted(history, key=lambda r: r.id):
        last[r.vehicle_id] = [Decimal(repr(x or 0.0)) for x in (r.distance_covered, r.fuel_consumed)]
    readings = {}
    distinct = {(s.vehicle_id, s.run_id, s.seq): s for s in steps}
    for run, keys in groupby(sorted(distinct), key=lambda k: k[:2]):
        start, km, litres = last.get(run[0], [Decimal(0), Decimal(0)]), Decimal(0), Decimal(0)
        for key in keys:
            s = distinct[key]
            if s.engine_speed is not None and s.time_elapsed is not None:
                step = s.time_elapsed / 3600 * s.engine_speed
                km, litres = km + Decimal(repr(step)), litres + Decimal(repr(step * _litres_per_km(s.engine_speed)))
            if 600 - litres <= 0:
                break
            last[run[0]] = [(a + b).quantize(CENT, ROUND_HALF_EVEN) for a, b in zip(start, (km, litres))]
            readings[key] = (str(s.step_time), *map(float, last[run[0]]))
    return readings


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_runs_continue_each_other(spark, workdir, folder):
    root = data_dir(folder)
    history = read_table(spark, root, "truck_history")
    made = streams.truck_run_production(spark, root, f"{workdir}/out")
    assert made.columns == ["vehicle_id", "run_id", "seq", "timestamp", *schemas.MEASURES]
    got = {(r.vehicle_id, r.run_id, r.seq): (r.timestamp, r.distance_covered, r.fuel_consumed) for r in made.collect()}
    want = _one_by_one(read_table(spark, root, "timed_steps").collect(), history.collect())
    assert got.keys() == want.keys()
    for key, (time, km, litres) in want.items():
        assert got[key][0] == time and got[key][1:] == pytest.approx((km, litres), abs=1e-6)
    stored = spark.read.parquet(f"{workdir}/out/truck_history")
    assert stored.count() == spark.read.parquet(f"{workdir}/out/truck_topic").count() == len(want)
    assert stored.agg(F.min("id")).first()[0] == history.agg(F.max("id")).first()[0] + 1


def test_forecast_is_no_worse_than_guessing_as_now(spark):
    root, cutoff = data_dir("sf0.1"), dt.datetime(2026, 3, 12)
    steps = read_table(spark, root, "timed_steps").distinct()
    rows = ml.speeding_forecast(spark, root).join(steps.select("vehicle_id", "seq", "engine_speed"), ["vehicle_id", "seq"])
    assert rows.count() == steps.where(F.col("step_time") >= F.lit(cutoff)).count()
    now = (F.coalesce("engine_speed", F.lit(0)) > 80).cast("double")
    right, guessed = rows.where("label is not null").agg(F.avg((F.col("label") == F.col("prediction")).cast("double")), F.avg((F.col("label") == now).cast("double"))).first()
    print("forecast right", right, "as now", guessed)
    assert right >= guessed - 0.01


def test_forecast_rows_end_with_their_run(spark):
    def at(minute):
        return dt.datetime(2026, 3, 2, 0, minute)

    steps = [(7, 1, 1, 90.0, at(1)), (7, 1, 2, None, at(2)), (7, 1, 2, None, at(2)), (7, 1, 5, 70.0, at(3)), (7, 2, 9, 99.0, at(4))]
    rows = ML.forecast_rows(spark.createDataFrame(steps, "vehicle_id long, run_id long, seq long, engine_speed double, step_time timestamp_ntz"))
    got = [(r.seq, r.fast_now, r.speed, r.speed_before, r.label, r.next_step_time) for r in rows.orderBy("seq").collect()]
    assert got == [(1, 1.0, 90.0, 90.0, None, at(2)), (2, 1.0, 90.0, 90.0, 0.0, at(3)), (5, 0.0, 70.0, 70.0, None, None), (9, 1.0, 99.0, 99.0, None, None)]
    assert ML.score(rows, ML.fit_forecast(rows.limit(0))).where("prediction = fast_now").count() == 4
