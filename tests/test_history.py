"""History merge, appends and the dated export."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from fleetline.operators import history as H

HIST = "id bigint, vehicle_id bigint, timestamp timestamp_ntz, distance_covered float, engine_speed float, fuel_consumed float"
UPD = "update_id bigint, vehicle_id bigint, timestamp timestamp_ntz, distance_covered float, engine_speed float, fuel_consumed float"
T0, T1, T2 = (dt.datetime(2026, 3, 2, 0, 0, s) for s in (0, 1, 2))


def test_upsert_hand_case_and_idempotence(spark):
    target = spark.createDataFrame([(1, 7, T0, 1.0, 70.0, 1.0), (2, 7, T0, 1.0, 71.0, 1.0), (3, 7, T1, 1.0, 72.0, 1.0)], HIST)
    updates = spark.createDataFrame(
        [(1, 7, T0, 1.0, 85.0, 1.0), (2, 7, T0, 1.0, 90.0, 1.0), (3, 7, T2, 1.0, 60.0, 1.0), (3, 7, T2, 1.0, 60.0, 1.0)], UPD
    )
    merged, changes = H.upsert(target, updates), H.changed_rows(target, updates)
    got = sorted((r.id, r.timestamp, r.engine_speed) for r in merged.collect())
    assert got == [(1, T0, 90.0), (2, T0, 90.0), (3, T1, 72.0), (4, T2, 60.0)]
    assert sorted((r.id, r.update_id, r.old_engine_speed, r.new_engine_speed) for r in changes.collect()) == [
        (1, 2, 70.0, 90.0), (2, 2, 71.0, 90.0)
    ]
    stored = spark.createDataFrame(merged.collect(), HIST)
    again, again_changes = H.upsert(stored, updates), H.changed_rows(stored, updates)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    assert again_changes.count() == 0


def test_upsert_null_measures_win(spark):
    target = spark.createDataFrame([(1, 7, T0, 1.0, 70.0, 1.0)], HIST)
    updates = spark.createDataFrame([(5, 7, T0, None, 80.0, 1.0)], UPD)
    merged, changes = H.upsert(target, updates), H.changed_rows(target, updates)
    assert [tuple(r) for r in merged.collect()] == [(1, 7, T0, None, 80.0, 1.0)]
    assert changes.count() == 1


def test_append_ids_follow_order(spark):
    hist = spark.createDataFrame([(10, 7, T0, 1.0, 1.0, 1.0)], HIST)
    rows = spark.createDataFrame(
        [(7, T2, 2.0, 2.0, 2.0, 3), (7, T1, 1.0, 1.0, 1.0, 1), (8, T1, 1.0, 1.0, 1.0, 2)],
        "vehicle_id bigint, timestamp timestamp_ntz, distance_covered float, engine_speed float, fuel_consumed float, o int",
    )
    out = H.history_append(hist, rows, ["o"]).orderBy("id").collect()
    assert [(r.id, r.vehicle_id, r.timestamp) for r in out] == [(11, 7, T1), (12, 8, T1), (13, 7, T2)]


def test_export_by_day_replaces_output(spark, workdir):
    hist = spark.createDataFrame(
        [(1, 7, T0, 1.0, 1.0, 1.0), (2, 7, dt.datetime(2026, 3, 3, 5), 1.0, 1.0, 1.0), (3, 8, T1, None, 1.0, 1.0)], HIST
    )
    path = f"{workdir}/by_day"
    H.export_by_day(hist, path)
    H.export_by_day(hist, path)
    back = spark.read.parquet(path)
    assert back.count() == 3
    days = {r.day: (r.rows, r.min_id, r.max_id) for r in H.day_summary(back).collect()}
    assert days == {dt.date(2026, 3, 2): (2, 1, 3), dt.date(2026, 3, 3): (1, 2, 2)}
    pruned = back.where(F.col("day") == F.lit(dt.date(2026, 3, 3)))
    assert "PartitionFilters: [isnotnull(day" in pruned._jdf.queryExecution().executedPlan().toString()
    assert pruned.count() == 1


def test_merge_by_day_leaves_other_days_alone(spark, workdir):
    days = [dt.datetime(2026, 3, d, 1) for d in range(1, 6)]
    hist = spark.createDataFrame([(n, 7, t, 1.0, 1.0, 1.0) for n, t in enumerate(days, 1)], HIST)
    updates = spark.createDataFrame(
        [(1, 7, days[1], 2.0, 2.0, None), (2, 8, days[1], 3.0, 3.0, 3.0), (3, 7, dt.datetime(2026, 4, 1), 4.0, 4.0, 4.0), (4, 7, None, 0.0, 0.0, 0.0)], UPD
    )
    H.export_by_day(hist, f"{workdir}/h")

    def files():
        return {f for _, _, names in os.walk(f"{workdir}/h") for f in names if f.endswith(".parquet")}

    before = files()
    for run in range(2):  # the second run finds nothing to change
        H.merge_by_day(updates, f"{workdir}/h", f"{workdir}/staging{run}")
        got = [tuple(r) for r in spark.read.parquet(f"{workdir}/h").select(*H.HISTORY_COLUMNS).orderBy("id").collect()]
        assert got == [
            (1, 7, days[0], 1.0, 1.0, 1.0), (2, 7, days[1], 2.0, 2.0, None), *[(n, 7, days[n - 1], 1.0, 1.0, 1.0) for n in (3, 4, 5)],
            (6, 8, days[1], 3.0, 3.0, 3.0), (7, 7, dt.datetime(2026, 4, 1), 4.0, 4.0, 4.0),
        ]
        assert len(before & files()) == 4
    scan = spark.read.parquet(f"{workdir}/h").where("day = date'2026-03-02'")
    assert scan.count() == 2


def test_hourly_counters(spark):
    def at(hour, minute=0):
        return dt.datetime(2026, 3, 2, hour, minute)

    rows = [(1, 7, at(1), 9.0, 1.0, 9.0), (2, 7, at(1), 0.0, 1.0, 0.0), (3, 7, at(1, 30), None, 1.0, 1.0), (4, 7, at(3, 30), 10.0, 1.0, 5.0),
            (5, 7, at(9), 20.0, 1.0, 6.0), (6, 8, at(2, 10), 1.0, 1.0, 1.0)]
    got = H.hourly_counters(spark.createDataFrame(rows, HIST), max_gap=3 * 3600).orderBy("hour").collect()
    assert [tuple(r) for r in got] == [(7, at(1), 0.0, 0.0), (7, at(2), 4.0, 2.0), (7, at(3), 8.0, 4.0), (7, at(9), 20.0, 6.0)]


def test_gaps_and_trips(spark):
    rows = [(i + 1, 7, dt.datetime(2026, 3, 2) + dt.timedelta(seconds=s), float(i), 1.0, float(i))
            for i, s in enumerate([0, 10, 10, 1810, 3611, 3620])]
    hist = spark.createDataFrame(rows, HIST)
    gaps = [(r.gap_start.second, r.gap_seconds) for r in H.reporting_gaps(hist).collect()]
    assert gaps == [(10, 1801)]  # 00:30:10 -> 01:00:11
    trips = sorted((r.readings, r.km) for r in H.history_trips(hist, block_seconds=60).collect())
    assert trips == [(2, 1.0), (4, 3.0)]
