"""Properties over generated rows: round trips, row counts, and split-independent order operators."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetline.functions import messages as M
from fleetline.operators import messages as MO
from fleetline.operators import transforms as TF
from fleetline.operators.ordered import blocked_previous

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

measure = st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, width=32))
stamp = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(2020, 1, 1), max_value=dt.datetime(2030, 1, 1)).map(lambda d: d.replace(microsecond=d.microsecond // 10 * 10)),
)


@SETTINGS
@given(st.lists(st.tuples(stamp, measure, measure, measure), min_size=1, max_size=30))
def test_encode_then_decode_gives_back_values(spark, rows):
    data = [(i, 1, t, a, b, c) for i, (t, a, b, c) in enumerate(rows)]
    hist = spark.createDataFrame(
        data, "id bigint, vehicle_id bigint, timestamp timestamp_ntz, distance_covered float, engine_speed float, fuel_consumed float"
    )
    enc = MO.encode_history(hist)
    dec = enc.select("id", M.decode_reading("value").alias("r")).select(
        "id", "r.timestamp", *[F.col(f"r.{c}").cast("float").alias(c) for c in ("distance_covered", "engine_speed", "fuel_consumed")]
    )
    got = {r.id: tuple(r)[1:] for r in dec.collect()}
    for i, t, a, b, c in [(d[0], d[2], d[3], d[4], d[5]) for d in data]:
        text = None if t is None else (t.strftime("%Y-%m-%d %H:%M:%S") + (t.strftime(".%f") if t.microsecond else ""))
        f32 = [None if v is None else float(np.float32(v)) for v in (a, b, c)]
        assert got[i] == (text, *f32)


reading = st.tuples(
    st.sampled_from(["T0", "T1", "T2", None]),
    st.one_of(st.none(), st.floats(min_value=0, max_value=1e5, allow_nan=False)),
    st.one_of(st.none(), st.sampled_from([0.0, 40.0, 80.0, 80.5, 120.0])),
    st.one_of(st.none(), st.floats(min_value=0, max_value=1e4, allow_nan=False)),
)
SCHEMA = "timestamp string, distance_covered double, engine_speed double, fuel_consumed double"


@SETTINGS
@given(st.lists(reading, min_size=0, max_size=40))
def test_union_and_self_join_row_counts(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    assert TF.derived_union(df).count() == 2 * len(rows)
    n = Counter(r[0] for r in rows if r[0] is not None)
    f = Counter(r[0] for r in rows if r[0] is not None and r[2] is not None and r[2] > 80)
    assert TF.fast_self_join(df).count() == sum(f[t] * n[t] for t in f)


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 200), st.one_of(st.none(), st.integers(-5, 5))),
                min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1])),
       st.integers(1, 50))
def test_previous_row_matches_sorted_scan(spark, rows, span):
    df = spark.createDataFrame(rows, "k int, o int, v int").repartition(3)
    got = {(r.k, r.o): r.prev_v for r in blocked_previous(df, ["k"], ["o"], F.floor(F.col("o") / span), ["v"]).collect()}
    want, last = {}, {}
    for k, o, v in sorted(rows):
        want[(k, o)] = last.get(k)
        last[k] = v
    assert got == want
