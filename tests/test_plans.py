"""Plan shape: batch jobs run without Python evaluation and read only the columns they use."""

from __future__ import annotations

import pytest

from fleetline.plans import history, monitoring, readings, sensors, trips
from tests.conftest import data_dir

BATCH_JOBS = {
    "fast_reading_self_join": readings.fast_reading_self_join,
    "derived_union": readings.derived_union,
    "late_messages": monitoring.late_messages,
    "offset_gap_report": monitoring.offset_gap_report,
    "daily_quality_summary": monitoring.daily_quality_summary,
    "speeding_episodes": monitoring.speeding_episodes,
    "odometer_anomalies": monitoring.odometer_anomalies,
    "speed_percentiles_approx": monitoring.speed_percentiles_approx,
    "history_trips": history.history_trips,
    "reporting_gaps": history.reporting_gaps,
    "upsert_change_log": history.upsert_change_log,
    "running_distance": trips.running_distance,
    "until_tank_empty": trips.until_tank_empty,
    "resume_totals": trips.resume_totals,
    "vehicles_out_of_fuel": trips.vehicles_out_of_fuel,
    "sensor_dump_extract": sensors.sensor_dump_extract,
}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_no_python_evaluation(spark, name):
    plan = BATCH_JOBS[name](spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert not [n for n in PYTHON_NODES if n in plan]


def test_decode_reads_only_the_payload(spark):
    plan = readings.scaled_speed(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:binary>" in plan


def test_step_jobs_read_only_step_columns(spark):
    plan = trips.running_distance(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<vehicle_id:bigint,seq:bigint,engine_speed:double,time_elapsed:double>" in plan


def test_windows_are_partitioned_by_key_and_block(spark):
    plan = trips.running_distance(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.split("\n") if "Window [" in line]
    assert windows and all("_block" in line for line in windows)
