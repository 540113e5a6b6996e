"""Scaled speed, ratio, speed filter, self-join and union on hand-computed rows."""

from __future__ import annotations

from fleetline.operators import transforms as TF

# Readings made up for the test (T0..T3 stand for any four distinct timestamps).
ROWS = [
    ("T0", 10.0, 100.0, 1.0), ("T0", 20.0, 50.0, 1.0), ("T1", 30.0, 80.0, 1.0),
    ("T2", 45.0, 90.0, 1.0), ("T3", 45.0, 0.0, 1.0), (None, 60.0, 120.0, 1.0),
]
SCHEMA = "timestamp string, distance_covered double, engine_speed double, fuel_consumed double"


def test_scale_ratio_filter(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    scaled = [r.speed_doubled for r in TF.scale_speed(df).collect()]
    assert scaled == [120.0, 60.0, 96.0, 108.0, 0.0, 144.0]
    ratio = [r.distance_engine_ratio for r in TF.distance_speed_ratio(df).collect()]
    assert ratio == [0.1, 0.4, 0.375, 0.5, None, 0.5]
    fast = sorted(r.engine_speed for r in TF.speed_filter(df).collect())
    assert fast == [90.0, 100.0, 120.0]


def test_self_join_pairs(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = sorted(tuple(r) for r in TF.fast_self_join(df).collect())
    assert got == [("T0", 10.0, 50.0), ("T0", 10.0, 100.0), ("T2", 45.0, 90.0)]


def test_union_positional_and_by_name(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    pos = [tuple(r) for r in TF.derived_union(df).collect()]
    named = [tuple(r) for r in TF.derived_union(df, by_name=True).collect()]
    assert len(pos) == len(named) == 12
    assert (120.0, 0.1) in pos and (0.1, 0.1) in pos
    assert (None, 0.1) in named and (0.1, 0.1) not in named


def test_round_measures_like_numpy(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (0.545,), (1.005,), (1.015,)], "x double")
    assert [r.x for r in TF.round_measures(df, ["x"]).collect()] == [0.12, 0.38, 0.55, 1.0, 1.01]


def test_encode_message_omits_nulls(spark):
    df = spark.createDataFrame([(7, 1.5, None)], "vehicle_id bigint, a double, b double")
    row = TF.encode_message(df, ["a", "b"], key="vehicle_id").first()
    assert (bytes(row.key), bytes(row.value)) == (b"7", b'{"a":1.5}')
