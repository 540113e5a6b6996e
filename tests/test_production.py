"""Produced readings, encoded history and lateness quantiles over the test tables."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
from pyspark.sql import functions as F

from fleetline.functions import messages as M
from fleetline.operators import stats as S
from fleetline.operators import trip as T
from fleetline.plans import history, streams
from fleetline.sources.tables import read_table
from tests.conftest import data_dir


def _half_even(x: Decimal) -> float:
    return float(x.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))


def test_production_rounds_exact_totals(spark):
    root = data_dir("sf0.01")
    got = {(r.vehicle_id, r.seq): r for r in streams.truck_reading_production(spark, root).collect()}
    steps = read_table(spark, root, "trip_steps")
    hist = read_table(spark, root, "truck_history")
    kept = T.until_tank_empty(T.resume_totals(T.running_totals(steps), hist))
    want = {(r.vehicle_id, r.seq): r for r in kept.select("vehicle_id", "seq", "distance_x", "fuel_x", "engine_speed").collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert g.distance_covered == _half_even(w.distance_x.fine)
        assert g.fuel_consumed == _half_even(w.fuel_x.fine)
        if w.engine_speed is None:
            assert g.engine_speed is None
        else:
            assert g.engine_speed == float(np.round(w.engine_speed, 2))  # NumPy's rounding of a speed
        assert g.timestamp is None or len(g.timestamp) in (19, 26)


def test_encoded_history_decodes_back(spark):
    root = data_dir("sf0.01")
    enc = history.truck_message_encode(spark, root)
    dec = enc.select("id", "key", M.decode_reading("value").alias("r")).select(
        "id", "key", "r.timestamp", *[F.col(f"r.{c}").cast("float").alias(c) for c in ("distance_covered", "engine_speed", "fuel_consumed")]
    )
    hist = read_table(spark, root, "truck_history")
    joined = dec.join(hist.withColumnRenamed("timestamp", "ts"), "id")
    bad = joined.where(
        (F.col("key") != F.col("vehicle_id").cast("string"))
        | ~F.col("timestamp").eqNullSafe(F.date_format("ts", "yyyy-MM-dd HH:mm:ss"))
        | ~dec["distance_covered"].eqNullSafe(hist["distance_covered"])
        | ~dec["engine_speed"].eqNullSafe(hist["engine_speed"])
        | ~dec["fuel_consumed"].eqNullSafe(hist["fuel_consumed"])
    )
    assert joined.count() == hist.count()
    assert bad.count() == 0


def test_lateness_quantiles_within_rank_error(spark):
    msgs = read_table(spark, data_dir("sf0.01"), "truck_messages")
    from fleetline.functions.time import utc_hour

    exact = {}
    for r in S.lateness(msgs).select("partition", utc_hour("broker_ts").alias("h"), "lateness_seconds").collect():
        exact.setdefault((r.partition, r.h), []).append(r.lateness_seconds)
    got = S.lateness_quantiles(msgs).collect()
    assert {(r.partition, r.hour) for r in got} == exact.keys()
    for r in got:
        values = sorted(exact[(r.partition, r.hour)])
        n = len(values)
        assert r.messages == n
        for q, v in ((0.5, r.p50), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(rk - math.ceil(q * n)) <= math.ceil(0.01 * n) for rk in ranks)
