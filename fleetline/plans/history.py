"""Jobs over the stored reading history and its corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.operators import history as H
from fleetline.operators import messages as MO
from fleetline.plans.monitoring import TIMED_MESSAGES_SQL
from fleetline.session import job_folder, run_folder
from fleetline.sources.messages import as_messages, publish
from fleetline.sources.tables import is_folder, read_history, read_table


TRUCK_TOPIC = "Truck-Data"


def _history(spark: SparkSession, root: str) -> DataFrame:
    return read_history(spark, root)


def latest_record(spark: SparkSession, root: str) -> DataFrame:
    """The stored row with the highest id: the point production resumes from."""
    return H.latest_record(_history(spark, root))


def latest_record_per_vehicle(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle, its stored row with the highest id."""
    return H.latest_record(_history(spark, root), keys=["vehicle_id"])


def reporting_gaps(spark: SparkSession, root: str, min_gap: int = 1800) -> DataFrame:
    """Telemetry outages: consecutive stored readings of a vehicle more than ``min_gap`` s apart."""
    return H.reporting_gaps(_history(spark, root), min_gap)


def vehicle_daily_report(spark: SparkSession, root: str, min_gap: int = 1800) -> DataFrame:
    """Per vehicle and day of stored readings: readings, distance, fuel and reporting gaps opened."""
    return H.daily_report(_history(spark, root), min_gap)


def history_timestamp_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Stored timestamps shared by several rows (one key to a timestamp-keyed upsert)."""
    return H.timestamp_collisions(_history(spark, root))


def history_trips(spark: SparkSession, root: str, max_gap: int = 1800) -> DataFrame:
    """Trips per vehicle, split at reporting gaps, with span, readings, distance and fuel."""
    return H.history_trips(_history(spark, root), max_gap)


def history_upsert(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the corrections into the history and write the merged table; returns it."""
    merged = H.upsert(_history(spark, root), read_table(spark, root, "history_updates"))
    path = target or f"{run_folder(spark, 'history_upsert')}/truck_history"
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def history_merge_by_day(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the corrections into a history kept by day, rewriting only the days that they touch; returns it all.

    ``target`` is such a history; without it, or where it is absent, the stored one is laid out by day first.
    """
    run = run_folder(spark, "history_merge_by_day")
    path = target or f"{run}/truck_history_by_day"
    if not is_folder(spark, path):
        H.export_by_day(_history(spark, root), path)
    H.merge_by_day(read_table(spark, root, "history_updates"), path, f"{run}/merged_days")
    return spark.read.parquet(path).select(*H.HISTORY_COLUMNS)


def vehicle_hourly_counters(spark: SparkSession, root: str, max_gap: int = 86_400) -> DataFrame:
    """Distance and fuel counters of each vehicle at every full hour, for differences that lose nothing."""
    return H.hourly_counters(_history(spark, root), max_gap)


def upsert_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Audit trail of the merge: each stored row it changes, old and new measures, winning update."""
    return H.changed_rows(_history(spark, root), read_table(spark, root, "history_updates"))


def history_export_by_day(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the history partitioned by reading date; returns rows and id range per written date.

    Another run replaces the export, in ``target`` or the job's own folder.
    """
    path = target or f"{job_folder(spark, 'history_export_by_day', root)}/truck_history_by_day"
    H.export_by_day(_history(spark, root), path)
    return H.day_summary(spark.read.parquet(path))


def _add_rows(spark: SparkSession, history: DataFrame, rows: DataFrame, path: str) -> DataFrame:
    """Append ``rows`` to the table at ``path`` under ids above those there and in ``history``; returns them."""
    if is_folder(spark, path):
        history = history.unionByName(spark.read.parquet(path))
    last = H.max_id(history)
    H.history_append(history, rows, ["broker_ts", "topic", "partition", "offset"]).write.mode("append").parquet(path)
    return spark.read.parquet(path).where(F.col("id") > last)


def history_append(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append the decoded truck messages to the history under new ids; returns the appended rows."""
    path = target or f"{run_folder(spark, 'history_append')}/truck_history"
    return _add_rows(spark, _history(spark, root), MO.storage_rows(read_table(spark, root, "truck_messages")), path)


def history_repair(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the readings that were published but never stored; returns their messages.

    The new history rows go to ``target``, or the job's own folder, which counts as
    part of the history: another run adds nothing. It still returns the messages that
    the table itself lacks.
    """
    run = run_folder(spark, "history_repair")
    path = target or f"{job_folder(spark, 'history_repair', root)}/truck_history"
    history = _history(spark, root)
    missing = H.missing_rows(MO.storage_rows(read_table(spark, root, "truck_messages")), history)
    missing.write.parquet(f"{run}/missing")
    found = spark.read.parquet(f"{run}/missing")
    new = H.missing_rows(found, spark.read.parquet(path)) if is_folder(spark, path) else found
    _add_rows(spark, history, new, path)
    return found.select("topic", "partition", "offset", *[c for c in H.HISTORY_COLUMNS if c != "id"])


def dual_write_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle and second, published messages against stored rows, where they differ."""
    pub = (
        MO.storage_rows(read_table(spark, root, "truck_messages"))
        .where(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id", "timestamp")
        .agg(F.count(F.lit(1)).alias("published"))
    )
    stored = _history(spark, root).groupBy("vehicle_id", "timestamp").agg(F.count(F.lit(1)).alias("stored"))
    both = pub.join(stored, ["vehicle_id", "timestamp"], "full_outer").select(
        "vehicle_id",
        "timestamp",
        F.coalesce("published", F.lit(0)).cast("bigint").alias("published"),
        F.coalesce("stored", F.lit(0)).cast("bigint").alias("stored"),
    )
    return both.where(F.col("published") != F.col("stored"))


def truck_message_encode(spark: SparkSession, root: str, servers: str | None = None,
                         target: str | None = None) -> DataFrame:
    """Stored readings as JSON message payloads keyed by vehicle id, published to the truck topic."""
    encoded = MO.encode_history(_history(spark, root))
    path = target or f"{run_folder(spark, 'truck_message_encode')}/truck_topic"
    publish(as_messages(encoded, "key", "value", TRUCK_TOPIC), TRUCK_TOPIC, servers, path)
    return encoded


# Reference SQL (DuckDB) over the same tables, used by the tests to check the jobs above.
LATEST_RECORD_SQL = "SELECT * FROM truck_history ORDER BY id DESC LIMIT 1"

LATEST_RECORD_PER_VEHICLE_SQL = """
SELECT id, vehicle_id, timestamp, distance_covered, engine_speed, fuel_consumed FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY id DESC) AS rn FROM truck_history
) WHERE rn = 1
"""

REPORTING_GAPS_SQL = """
WITH t AS (SELECT DISTINCT vehicle_id, timestamp FROM truck_history),
p AS (SELECT vehicle_id, lag(timestamp) OVER (PARTITION BY vehicle_id ORDER BY timestamp) AS gap_start,
             timestamp AS gap_end FROM t)
SELECT vehicle_id, gap_start, gap_end, CAST(date_diff('second', gap_start, gap_end) AS BIGINT) AS gap_seconds
FROM p WHERE gap_end > gap_start + INTERVAL 1800 SECOND
"""

HISTORY_TIMESTAMP_COLLISIONS_SQL = """
SELECT timestamp, count(*) AS rows, count(DISTINCT vehicle_id) AS vehicles, min(id) AS min_id, max(id) AS max_id
FROM truck_history GROUP BY timestamp HAVING count(*) > 1
"""

HISTORY_TRIPS_SQL = """
WITH p AS (
  SELECT *, lag(timestamp) OVER (PARTITION BY vehicle_id ORDER BY timestamp, id) AS prev FROM truck_history
),
o AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR timestamp > prev + INTERVAL 1800 SECOND THEN 1 ELSE 0 END)
            OVER (PARTITION BY vehicle_id ORDER BY timestamp, id ROWS UNBOUNDED PRECEDING) AS trip
  FROM p
)
SELECT vehicle_id, min(timestamp) AS trip_start, max(timestamp) AS trip_end, count(*) AS readings,
  max(CAST(distance_covered AS DOUBLE)) - min(CAST(distance_covered AS DOUBLE)) AS km,
  max(CAST(fuel_consumed AS DOUBLE)) - min(CAST(fuel_consumed AS DOUBLE)) AS litres
FROM o GROUP BY vehicle_id, trip
"""

_LAST_UPDATES_SQL = """
WITH w AS (
  SELECT vehicle_id, timestamp, update_id, distance_covered, engine_speed, fuel_consumed FROM (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id, timestamp ORDER BY update_id DESC) AS rn
    FROM history_updates
  ) WHERE rn = 1
)
"""

HISTORY_UPSERT_SQL = _LAST_UPDATES_SQL + """,
top AS (SELECT max(id) AS m FROM truck_history),
fresh AS (
  SELECT w.* FROM w WHERE NOT EXISTS (
    SELECT 1 FROM truck_history h WHERE h.vehicle_id = w.vehicle_id AND h.timestamp = w.timestamp)
)
SELECT h.id, h.vehicle_id, h.timestamp,
  CASE WHEN w.update_id IS NOT NULL THEN w.distance_covered ELSE h.distance_covered END AS distance_covered,
  CASE WHEN w.update_id IS NOT NULL THEN w.engine_speed ELSE h.engine_speed END AS engine_speed,
  CASE WHEN w.update_id IS NOT NULL THEN w.fuel_consumed ELSE h.fuel_consumed END AS fuel_consumed
FROM truck_history h LEFT JOIN w USING (vehicle_id, timestamp)
UNION ALL
SELECT (SELECT m FROM top) + row_number() OVER (ORDER BY timestamp, vehicle_id) AS id,
  vehicle_id, timestamp, distance_covered, engine_speed, fuel_consumed
FROM fresh
"""

UPSERT_CHANGE_LOG_SQL = _LAST_UPDATES_SQL + """
SELECT h.id, w.update_id,
  h.distance_covered AS old_distance_covered, w.distance_covered AS new_distance_covered,
  h.engine_speed AS old_engine_speed, w.engine_speed AS new_engine_speed,
  h.fuel_consumed AS old_fuel_consumed, w.fuel_consumed AS new_fuel_consumed
FROM truck_history h JOIN w USING (vehicle_id, timestamp)
WHERE h.distance_covered IS DISTINCT FROM w.distance_covered
   OR h.engine_speed IS DISTINCT FROM w.engine_speed
   OR h.fuel_consumed IS DISTINCT FROM w.fuel_consumed
"""

_STORED_MESSAGES_SQL = TIMED_MESSAGES_SQL + r""",
stored AS (
  SELECT topic, partition, "offset", timestamp AS broker_ts, vehicle_id,
    date_trunc('second', payload_ts)
      + CASE WHEN regexp_extract(ts_text, '\.(\d)', 1) >= '5' THEN INTERVAL 1 SECOND ELSE INTERVAL 0 SECOND END
      AS storage_ts,
    CAST(distance_covered AS FLOAT) AS distance_covered, CAST(engine_speed AS FLOAT) AS engine_speed,
    CAST(fuel_consumed AS FLOAT) AS fuel_consumed
  FROM once WHERE payload_ts IS NOT NULL
)
"""

HISTORY_APPEND_SQL = _STORED_MESSAGES_SQL + """
SELECT (SELECT max(id) FROM truck_history) + row_number() OVER (ORDER BY broker_ts, partition, "offset") AS id,
  vehicle_id, storage_ts AS timestamp, distance_covered, engine_speed, fuel_consumed
FROM stored
"""

DUAL_WRITE_RECONCILE_SQL = _STORED_MESSAGES_SQL + """,
pub AS (SELECT vehicle_id, storage_ts AS timestamp, count(*) AS published FROM stored
        WHERE vehicle_id IS NOT NULL GROUP BY ALL),
sto AS (SELECT vehicle_id, timestamp, count(*) AS stored FROM truck_history GROUP BY ALL)
SELECT coalesce(p.vehicle_id, s.vehicle_id) AS vehicle_id, coalesce(p.timestamp, s.timestamp) AS timestamp,
  coalesce(p.published, 0) AS published, coalesce(s.stored, 0) AS stored
FROM pub p FULL OUTER JOIN sto s ON p.vehicle_id = s.vehicle_id AND p.timestamp = s.timestamp
WHERE coalesce(p.published, 0) <> coalesce(s.stored, 0)
"""

HISTORY_REPAIR_SQL = _STORED_MESSAGES_SQL + """,
pub AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id, storage_ts ORDER BY broker_ts, topic, partition, "offset") AS place
  FROM stored WHERE vehicle_id IS NOT NULL
),
sto AS (SELECT vehicle_id, timestamp AS storage_ts, count(*) AS n FROM truck_history GROUP BY ALL)
SELECT topic, partition, "offset", vehicle_id, storage_ts AS timestamp, distance_covered, engine_speed, fuel_consumed
FROM pub LEFT JOIN sto USING (vehicle_id, storage_ts) WHERE place > coalesce(n, 0)
"""

HISTORY_EXPORT_BY_DAY_SQL = """
SELECT CAST(timestamp AS DATE) AS day, count(*) AS rows, min(id) AS min_id, max(id) AS max_id
FROM truck_history GROUP BY 1
"""

VEHICLE_DAILY_REPORT_SQL = """
WITH days AS (
  SELECT vehicle_id, CAST(timestamp AS DATE) AS day, count(*) AS readings,
    max(CAST(distance_covered AS DOUBLE)) - min(CAST(distance_covered AS DOUBLE)) AS km,
    max(CAST(fuel_consumed AS DOUBLE)) - min(CAST(fuel_consumed AS DOUBLE)) AS litres
  FROM truck_history GROUP BY ALL
),
t AS (SELECT DISTINCT vehicle_id, timestamp FROM truck_history),
p AS (SELECT vehicle_id, lag(timestamp) OVER (PARTITION BY vehicle_id ORDER BY timestamp) AS prev, timestamp FROM t),
gaps AS (
  SELECT vehicle_id, CAST(prev AS DATE) AS day, count(*) AS gaps FROM p
  WHERE timestamp > prev + INTERVAL 1800 SECOND GROUP BY ALL
)
SELECT d.vehicle_id, d.day, d.readings, d.km, d.litres, coalesce(g.gaps, 0) AS gaps
FROM days d LEFT JOIN gaps g USING (vehicle_id, day)
"""

VEHICLE_HOURLY_COUNTERS_SQL = """
WITH r AS (
  SELECT vehicle_id, timestamp AS t, CAST(distance_covered AS DOUBLE) AS d, CAST(fuel_consumed AS DOUBLE) AS f FROM (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id, timestamp ORDER BY id DESC) AS rn FROM truck_history
    WHERE distance_covered IS NOT NULL AND fuel_consumed IS NOT NULL
  ) WHERE rn = 1
),
p AS (
  SELECT *, lead(t) OVER w AS t2, lead(d) OVER w AS d2, lead(f) OVER w AS f2
  FROM r WINDOW w AS (PARTITION BY vehicle_id ORDER BY t)
),
hours AS (
  SELECT *, unnest(generate_series(date_trunc('hour', t) + INTERVAL 1 HOUR, t2, INTERVAL 1 HOUR)) AS hour
  FROM p WHERE date_diff('second', t, t2) <= 86400
)
SELECT vehicle_id, t AS hour, d AS distance_covered, f AS fuel_consumed FROM r WHERE t = date_trunc('hour', t)
UNION ALL
SELECT vehicle_id, hour, d + (d2 - d) * date_diff('second', t, hour) / date_diff('second', t, t2),
  f + (f2 - f) * date_diff('second', t, hour) / date_diff('second', t, t2)
FROM hours WHERE hour < t2
"""
