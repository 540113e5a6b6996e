"""Trip totals: hand-computed steps and a brute-force check of the blocked windows."""

from __future__ import annotations

import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetline.functions import exact
from fleetline.operators import trip as T
from fleetline.operators.ordered import assign_ids

STEPS = [(1, 1, 80.0, 3600.0), (1, 2, 140.0, 1800.0), (1, 3, 60.0, 1800.0), (1, 4, 260.0, 900.0), (1, 5, 80.0, 360.0)]
SCHEMA = "vehicle_id bigint, seq bigint, engine_speed double, time_elapsed double"


def test_hand_computed_trip(spark):
    steps = spark.createDataFrame(STEPS + [STEPS[1]], SCHEMA)  # a repeated step counts once
    totals = T.running_totals(steps, span=2).orderBy("seq").collect()
    assert [float(r.total_distance_x.fine) for r in totals] == [80, 150, 180, 245, 253]
    assert [round(float(r.total_fuel_x.fine), 9) for r in totals] == [0.8, 4.65, 4.95, 11.45, 11.53]
    kept = T.until_tank_empty(T.running_totals(steps, span=2), capacity=10.0)
    assert sorted(r.seq for r in kept.collect()) == [1, 2, 3]
    exact_zero = T.until_tank_empty(T.running_totals(steps), capacity=4.95)
    assert sorted(r.seq for r in exact_zero.collect()) == [1, 2]
    dry = T.vehicles_out_of_fuel(T.running_totals(steps), capacity=10.0).first()
    assert (dry.dry_seq, dry.steps_kept, dry.distance_before) == (4, 3, 180.0)


def test_resume_from_history(spark):
    steps = spark.createDataFrame(STEPS[1:4], SCHEMA)
    hist = spark.createDataFrame(
        [(9, 1, None, 1.0, 5.0, 1.0), (10, 1, None, 100.0, 5.0, 2.0)],
        "id bigint, vehicle_id bigint, timestamp timestamp_ntz, distance_covered float, engine_speed float, "
        "fuel_consumed float",
    )
    res = T.resume_totals(T.running_totals(steps), hist).orderBy("seq").collect()
    assert [(float(r.distance_x.fine), round(float(r.fuel_x.fine), 9)) for r in res] == [(170.0, 5.85), (200.0, 6.15), (265.0, 12.65)]


def test_null_and_negative_steps(spark):
    steps = spark.createDataFrame(
        [(1, 1, None, 100.0), (1, 2, 100.0, None), (1, 3, 100.0, -36.0), (1, 4, 100.0, 36.0)], SCHEMA
    )
    got = [float(r.total_distance_x.fine) for r in T.running_totals(steps).orderBy("seq").collect()]
    assert got == [0.0, 0.0, -1.0, 0.0]


def test_values_of_any_size(spark):
    # Speeds made up for the test, far beyond any vehicle's.
    speeds = [36.0, 1e25, 36.0, -1e25, 72.0, 1e300, 36.0]
    rows = [(1, i, speed, 100.0) for i, speed in enumerate(speeds)] + [(2, 0, 36.0, 100.0), (3, 0, float("nan"), 100.0)]
    for order in (rows, rows[::-1]):
        totals = T.running_totals(spark.createDataFrame(order, SCHEMA).repartition(3), span=2)
        got = totals.select("vehicle_id", "seq", exact.value(F.col("total_distance_x")).alias("km")).collect()
        got = {(r.vehicle_id, r.seq): r.km for r in got}
        huge = 1e25 / 36
        assert [got[1, i] for i in range(7)] == [1.0, pytest.approx(huge), pytest.approx(huge), 2.0, 4.0, math.inf, math.inf]
        assert got[2, 0] == 1.0
        kept = {(r.vehicle_id, r.seq) for r in T.until_tank_empty(totals, 10.0).collect()}
        assert (2, 0) in kept and {s for v, s in kept if v == 1} == {0}
        assert {r.vehicle_id: r.total_distance for r in T.vehicle_summary(spark.createDataFrame(order, SCHEMA)).collect()}[2] == 1.0


@pytest.mark.parametrize("span", [1, 7, 1 << 16])
def test_blocked_running_matches_sequential_sum(spark, span):
    rnd = random.Random(span)
    rows, seq = [], 0
    for _ in range(600):
        seq += rnd.randint(1, 5)
        vid = 1 if rnd.random() < 0.6 else rnd.randint(2, 6)  # vehicle 1 is hot
        speed = None if rnd.random() < 0.05 else rnd.choice([0.0, 80.0, 200.0, rnd.uniform(0, 260)])
        rows.append((vid, seq, speed, rnd.uniform(-10, 4000)))
    steps = spark.createDataFrame(rows + rows[:40], SCHEMA).repartition(5)
    got = {(r.vehicle_id, r.seq): r.total_distance_x.fine for r in T.running_totals(steps, span=span).collect()}
    want, acc = {}, {}
    for vid, s, speed, el in sorted(rows):
        km = el / 3600.0 * speed if speed is not None else None
        acc[vid] = acc.get(vid, Decimal(0)) + (Decimal(repr(km)).quantize(Decimal("1e-18")) if km is not None else 0)
        want[(vid, s)] = acc[vid]
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= Decimal("1e-15") for k in want)


def test_assign_ids_consecutive(spark):
    df = spark.range(0, 1000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("g")).repartition(6)
    out = assign_ids(df, ["g", "k"], start=41).collect()
    ids = sorted(r.id for r in out)
    assert ids == list(range(42, 1042))
    by_order = [r.id for r in sorted(out, key=lambda r: (r.g, r.k))]
    assert by_order == ids
