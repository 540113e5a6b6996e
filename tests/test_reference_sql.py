"""Each job against its reference SQL, run by DuckDB over the same sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from fleetline.plans import history, ml, monitoring, readings, sensors, streams, trips
from tests.compare import assert_same_rows
from tests.conftest import data_dir

CASES = {
    "step_metrics": (trips.step_metrics, trips.STEP_METRICS_SQL),
    "running_distance": (trips.running_distance, trips.RUNNING_DISTANCE_SQL),
    "running_fuel": (trips.running_fuel, trips.RUNNING_FUEL_SQL),
    "fuel_remaining": (trips.fuel_remaining, trips.FUEL_REMAINING_SQL),
    "until_tank_empty": (trips.until_tank_empty, trips.UNTIL_TANK_EMPTY_SQL),
    "vehicles_out_of_fuel": (trips.vehicles_out_of_fuel, trips.VEHICLES_OUT_OF_FUEL_SQL),
    "resume_totals": (trips.resume_totals, trips.RESUME_TOTALS_SQL),
    "vehicle_trip_summary": (trips.vehicle_trip_summary, trips.VEHICLE_TRIP_SUMMARY_SQL),
    "top_fuel_consumers": (trips.top_fuel_consumers, trips.TOP_FUEL_CONSUMERS_SQL),
    "fuel_by_speed_band": (trips.fuel_by_speed_band, trips.FUEL_BY_SPEED_BAND_SQL),
    "trip_step_quarantine": (trips.trip_step_quarantine, trips.TRIP_STEP_QUARANTINE_SQL),
    "speed_time_correlation": (trips.speed_time_correlation, trips.SPEED_TIME_CORRELATION_SQL),
    "distance_time_correlation": (trips.distance_time_correlation, trips.DISTANCE_TIME_CORRELATION_SQL),
    "latest_record": (history.latest_record, history.LATEST_RECORD_SQL),
    "latest_record_per_vehicle": (history.latest_record_per_vehicle, history.LATEST_RECORD_PER_VEHICLE_SQL),
    "reporting_gaps": (history.reporting_gaps, history.REPORTING_GAPS_SQL),
    "history_timestamp_collisions": (history.history_timestamp_collisions, history.HISTORY_TIMESTAMP_COLLISIONS_SQL),
    "history_trips": (history.history_trips, history.HISTORY_TRIPS_SQL),
    "history_upsert": (history.history_upsert, history.HISTORY_UPSERT_SQL),
    "upsert_change_log": (history.upsert_change_log, history.UPSERT_CHANGE_LOG_SQL),
    "history_append": (history.history_append, history.HISTORY_APPEND_SQL),
    "history_export_by_day": (history.history_export_by_day, history.HISTORY_EXPORT_BY_DAY_SQL),
    "truck_payload_text": (readings.truck_payload_text, readings.TRUCK_PAYLOAD_TEXT_SQL),
    "phone_stream_decode": (streams.phone_stream_decode, sensors.PHONE_STREAM_DECODE_SQL),
    "device_motion_per_minute": (streams.device_motion_per_minute, sensors.DEVICE_MOTION_PER_MINUTE_SQL),
    "training_features": (ml.training_features, ml.TRAINING_FEATURES_SQL),
    "vehicle_daily_report": (history.vehicle_daily_report, history.VEHICLE_DAILY_REPORT_SQL),
    "phone_device_gaps": (sensors.phone_device_gaps, sensors.PHONE_DEVICE_GAPS_SQL),
    "score_readings": (ml.score_readings, ml.SCORE_READINGS_SQL),
    "dual_write_reconcile": (history.dual_write_reconcile, history.DUAL_WRITE_RECONCILE_SQL),
    "truck_message_decode": (readings.truck_message_decode, readings.TRUCK_MESSAGE_DECODE_SQL),
    "scaled_speed": (readings.scaled_speed, readings.SCALED_SPEED_SQL),
    "distance_speed_ratio": (readings.distance_speed_ratio, readings.DISTANCE_SPEED_RATIO_SQL),
    "fast_readings": (readings.fast_readings, readings.FAST_READINGS_SQL),
    "fast_reading_self_join": (readings.fast_reading_self_join, readings.FAST_READING_SELF_JOIN_SQL),
    "fast_self_join_per_vehicle": (readings.fast_self_join_per_vehicle, readings.FAST_SELF_JOIN_PER_VEHICLE_SQL),
    "derived_union": (readings.derived_union, readings.DERIVED_UNION_SQL),
    "derived_union_by_name": (readings.derived_union_by_name, readings.DERIVED_UNION_BY_NAME_SQL),
    "late_messages": (monitoring.late_messages, monitoring.LATE_MESSAGES_SQL),
    "offset_gap_report": (monitoring.offset_gap_report, monitoring.OFFSET_GAP_REPORT_SQL),
    "to_storage_types": (monitoring.to_storage_types, monitoring.TO_STORAGE_TYPES_SQL),
    "topic_rate_per_minute": (monitoring.topic_rate_per_minute, monitoring.TOPIC_RATE_PER_MINUTE_SQL),
    "daily_quality_summary": (monitoring.daily_quality_summary, monitoring.DAILY_QUALITY_SUMMARY_SQL),
    "vehicle_hourly_distance": (monitoring.vehicle_hourly_distance, monitoring.VEHICLE_HOURLY_DISTANCE_SQL),
    "speed_per_minute": (monitoring.speed_per_minute, monitoring.SPEED_PER_MINUTE_SQL),
    "speed_per_minute_stream": (streams.speed_per_minute, monitoring.SPEED_PER_MINUTE_SQL),
    "odometer_anomalies": (monitoring.odometer_anomalies, monitoring.ODOMETER_ANOMALIES_SQL),
    "speeding_episodes": (monitoring.speeding_episodes, monitoring.SPEEDING_EPISODES_SQL),
    "vehicle_latest_message": (monitoring.vehicle_latest_message, monitoring.VEHICLE_LATEST_MESSAGE_SQL),
    "vehicle_latest_message_stream": (streams.vehicle_latest_message, monitoring.VEHICLE_LATEST_MESSAGE_SQL),
    "truck_decode_quarantine": (monitoring.truck_decode_quarantine, monitoring.TRUCK_DECODE_QUARANTINE_SQL),
    "truck_stream_etl": (streams.truck_stream_etl, streams.TRUCK_STREAM_ETL_SQL),
    "truck_stream_to_table": (streams.truck_stream_to_table, streams.TRUCK_STREAM_TO_TABLE_SQL),
    "truck_message_dedup": (streams.truck_message_dedup_stream, streams.TRUCK_MESSAGE_DEDUP_SQL),
    "orientation_log_ingest": (sensors.orientation_log_ingest, sensors.ORIENTATION_LOG_INGEST_SQL),
    "vehicle_fuel_anomalies": (monitoring.vehicle_fuel_anomalies, monitoring.VEHICLE_FUEL_ANOMALIES_SQL),
    "history_merge_by_day": (history.history_merge_by_day, history.HISTORY_UPSERT_SQL),
    "vehicle_hourly_counters": (history.vehicle_hourly_counters, history.VEHICLE_HOURLY_COUNTERS_SQL),
    "topic_field_catalog": (monitoring.topic_field_catalog, monitoring.TOPIC_FIELD_CATALOG_SQL),
    "history_repair": (history.history_repair, history.HISTORY_REPAIR_SQL),
    "stream_trip_totals_late_steps": (
        streams.stream_trip_totals_late_steps, streams.STREAM_TRIP_TOTALS_LATE_STEPS_SQL
    ),
    "stream_trip_totals": (streams.stream_trip_totals, streams.STREAM_TRIP_TOTALS_SQL),
}


FOLDERS = ["sf0.01", "odd"] + (["sf0.1"] if os.environ.get("FLEETLINE_LARGE_TESTS") else [])


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(name, folder, spark, ducks):
    job, sql = CASES[name]
    got = job(spark, data_dir(folder)).toPandas()
    want = ducks[folder].sql(sql).df()
    assert_same_rows(got, want, rel=1e-7, abs_=1e-7)
