"""Jobs that watch the truck topic: delivery quality, lateness, lost offsets, speeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.operators import messages as MO
from fleetline.plans.readings import DECODED_MESSAGES_SQL
from fleetline.operators import stats as S
from fleetline.session import run_folder
from fleetline.sources.tables import read_table


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "truck_messages")


def truck_message_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per topic position: redelivered copies dropped."""
    return MO.dedup_messages(_messages(spark, root))


def late_messages(spark: SparkSession, root: str, lag: float = 300.0) -> DataFrame:
    """Messages that reached the broker more than ``lag`` seconds after their payload time."""
    return MO.late_messages(_messages(spark, root), lag)


def offset_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing offsets inside each topic partition: lost messages."""
    return MO.offset_gaps(_messages(spark, root))


def to_storage_types(spark: SparkSession, root: str) -> DataFrame:
    """Decoded messages in history storage types: whole-second time, 32-bit measures."""
    return MO.to_storage_types(_messages(spark, root))


def truck_decode_quarantine(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Split decoded messages into clean readings and a quarantine with reasons; returns the quarantine.

    One pass writes both outputs: the rows are partitioned into ``outcome=clean``
    and ``outcome=quarantine`` folders of the same table.
    """
    path = target or f"{run_folder(spark, 'truck_decode_quarantine')}/decoded"
    v = MO.validate_readings(_messages(spark, root))
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    split = v.withColumn("outcome", outcome)
    split.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    return spark.read.schema(split.schema).parquet(path).where("outcome = 'quarantine'").select("partition", "offset", "payload", "reason")


def speed_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle and minute of payload time: readings, mean and top speed."""
    return S.speed_per_minute(MO.keyed_readings(_messages(spark, root)))


def vehicle_hourly_distance(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle and hour of payload time: distance driven and fuel burnt."""
    return S.hourly_distance(MO.keyed_readings(_messages(spark, root)))


def daily_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily quality report of the truck topic."""
    return S.daily_quality(_messages(spark, root))


def speeding_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive readings above 80 km/h per vehicle."""
    return S.speeding_episodes(MO.keyed_readings(_messages(spark, root), require=["engine_speed"]))


def speed_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile speed per vehicle."""
    r = _messages(spark, root)
    d = MO.with_decoded(r, "topic", "partition", "offset", "key").select(
        "topic", "partition", "offset", MO.M.key_to_id("key").alias("vehicle_id"), F.col("_r.engine_speed")
    )
    d = d.where(F.col("vehicle_id").isNotNull() & F.col("engine_speed").isNotNull()).dropDuplicates(MO.POSITION)
    return S.speed_percentiles(d)


def active_vehicles_per_hour_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct vehicles reporting in each broker hour."""
    return S.active_vehicles_per_hour(_messages(spark, root))


def topic_rate_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries, distinct messages and payload bytes per partition and broker minute."""
    return S.topic_rate_per_minute(_messages(spark, root))


def lateness_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 99th percentile broker delay per partition and hour."""
    return S.lateness_quantiles(_messages(spark, root))


def odometer_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose odometer went backwards against the vehicle's previous reading."""
    return S.odometer_anomalies(MO.keyed_readings(_messages(spark, root), require=["distance_covered"]))


def vehicle_fuel_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose fuel count went backwards, over the truck topic and the one written after restarts."""
    both = _messages(spark, root).unionByName(read_table(spark, root, "truck_restart_messages"))
    return S.fuel_anomalies(MO.keyed_readings(both, require=["fuel_consumed"]))


def topic_field_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The payload fields that the truck and phone topics really carry, without any list of expected ones."""
    first, *others = [read_table(spark, root, t) for t in ("truck_messages", "truck_restart_messages", "phone_messages")]
    for other in others:
        first = first.unionByName(other)
    return MO.field_catalog(first)


def vehicle_latest_message(spark: SparkSession, root: str) -> DataFrame:
    """Current state per vehicle: its most recent reading by payload time (batch form)."""
    return S.latest_per_vehicle(MO.keyed_readings(_messages(spark, root)))


# Reference SQL (DuckDB) over the same tables, used by the tests to check the jobs above.
TIMED_MESSAGES_SQL = DECODED_MESSAGES_SQL + r""",
timed AS (
  SELECT *, try_cast(trim(try(decode(key))) AS BIGINT) AS vehicle_id,
    CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN try_strptime(substr(ts_text, 1, 19), '%Y-%m-%d %H:%M:%S')
              + to_microseconds(CAST(rpad(regexp_extract(ts_text, '\.(\d+)$', 1), 6, '0') AS BIGINT)) END AS payload_ts
  FROM decoded
),
once AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM timed)
"""

_READINGS_SQL = TIMED_MESSAGES_SQL + """,
readings AS (SELECT * FROM once WHERE vehicle_id IS NOT NULL AND payload_ts IS NOT NULL)
"""

LATE_MESSAGES_SQL = TIMED_MESSAGES_SQL + """
SELECT partition, "offset", timezone('UTC', payload_ts) AS payload_ts, timestamp AS broker_ts,
  (epoch_us(timestamp) - epoch_us(payload_ts)) / 1e6 AS lateness_seconds
FROM once WHERE payload_ts IS NOT NULL AND (epoch_us(timestamp) - epoch_us(payload_ts)) / 1e6 > 300
"""

OFFSET_GAP_REPORT_SQL = """
WITH o AS (SELECT DISTINCT topic, partition, "offset" FROM truck_messages),
p AS (SELECT *, lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev FROM o)
SELECT topic, partition, prev + 1 AS first_missing, "offset" - 1 AS last_missing, "offset" - prev - 1 AS missing
FROM p WHERE "offset" - prev > 1
"""

TO_STORAGE_TYPES_SQL = TIMED_MESSAGES_SQL + r"""
SELECT partition, "offset",
  CASE WHEN payload_ts IS NOT NULL THEN date_trunc('second', payload_ts)
       + CASE WHEN regexp_extract(ts_text, '\.(\d)', 1) >= '5' THEN INTERVAL 1 SECOND ELSE INTERVAL 0 SECOND END
  END AS timestamp,
  CAST(distance_covered AS FLOAT) AS distance_covered, CAST(engine_speed AS FLOAT) AS engine_speed,
  CAST(fuel_consumed AS FLOAT) AS fuel_consumed
FROM timed
"""

TOPIC_RATE_PER_MINUTE_SQL = """
SELECT topic, partition, timezone('UTC', date_trunc('minute', timezone('UTC', timestamp))) AS minute,
  count(*) AS deliveries,
  count(DISTINCT "offset") AS messages, CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS bytes
FROM truck_messages GROUP BY ALL
"""

DAILY_QUALITY_SUMMARY_SQL = TIMED_MESSAGES_SQL + """,
per AS (
  SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, count(*) OVER (PARTITION BY topic, partition, "offset") AS d,
    row_number() OVER (PARTITION BY topic, partition, "offset") AS rn,
    (ts_text IS NULL AND distance_covered IS NULL AND engine_speed IS NULL AND fuel_consumed IS NULL) AS undecodable,
    coalesce((epoch_us(timestamp) - epoch_us(payload_ts)) / 1e6 > 300, false) AS late, key
  FROM timed
)
SELECT day, CAST(sum(d) AS BIGINT) AS deliveries, count(*) AS messages,
  count(*) FILTER (WHERE undecodable) AS undecodable, count(*) FILTER (WHERE late) AS late,
  count(*) FILTER (WHERE key IS NULL) AS unkeyed, count(DISTINCT key) AS vehicles
FROM per WHERE rn = 1 GROUP BY day
"""

VEHICLE_HOURLY_DISTANCE_SQL = _READINGS_SQL + """
SELECT vehicle_id, timezone('UTC', date_trunc('hour', payload_ts)) AS hour, count(*) AS readings,
  max(distance_covered) - min(distance_covered) AS km, max(fuel_consumed) - min(fuel_consumed) AS litres
FROM readings GROUP BY ALL
"""

SPEED_PER_MINUTE_SQL = _READINGS_SQL + """
SELECT vehicle_id, timezone('UTC', date_trunc('minute', payload_ts)) AS minute, count(*) AS readings,
  avg(engine_speed) AS avg_speed, max(engine_speed) AS max_speed
FROM readings GROUP BY ALL
"""

ODOMETER_ANOMALIES_SQL = _READINGS_SQL + """,
p AS (
  SELECT *, lag(distance_covered) OVER (PARTITION BY vehicle_id ORDER BY payload_ts, partition, "offset") AS prev
  FROM readings WHERE distance_covered IS NOT NULL
)
SELECT vehicle_id, partition, "offset", timezone('UTC', payload_ts) AS payload_ts, prev AS previous_distance,
  distance_covered
FROM p WHERE distance_covered < prev
"""

VEHICLE_FUEL_ANOMALIES_SQL = _READINGS_SQL.replace(
    "FROM truck_messages", "FROM (FROM truck_messages UNION ALL BY NAME FROM truck_restart_messages)"
) + """,
p AS (
  SELECT *, lag(fuel_consumed) OVER (PARTITION BY vehicle_id ORDER BY payload_ts, topic, partition, "offset") AS prev
  FROM readings WHERE fuel_consumed IS NOT NULL
)
SELECT vehicle_id, topic, partition, "offset", timezone('UTC', payload_ts) AS payload_ts, prev AS previous_fuel,
  fuel_consumed
FROM p WHERE fuel_consumed < prev
"""

SPEEDING_EPISODES_SQL = _READINGS_SQL + """,
r AS (SELECT *, engine_speed > 80 AS fast FROM readings WHERE engine_speed IS NOT NULL),
p AS (SELECT *, lag(fast) OVER (PARTITION BY vehicle_id ORDER BY payload_ts, partition, "offset") AS prev_fast FROM r),
g AS (
  SELECT *, sum(CASE WHEN fast AND NOT coalesce(prev_fast, false) THEN 1 ELSE 0 END)
    OVER (PARTITION BY vehicle_id ORDER BY payload_ts, partition, "offset" ROWS UNBOUNDED PRECEDING) AS ep
  FROM p
)
SELECT vehicle_id, arg_min(partition, (payload_ts, partition, "offset")) AS first_partition,
  arg_min("offset", (payload_ts, partition, "offset")) AS first_offset,
  timezone('UTC', min(payload_ts)) AS start_ts, timezone('UTC', max(payload_ts)) AS end_ts,
  count(*) AS readings, max(engine_speed) AS max_speed
FROM g WHERE fast GROUP BY vehicle_id, ep
"""

VEHICLE_LATEST_MESSAGE_SQL = _READINGS_SQL + """
SELECT vehicle_id, timezone('UTC', payload_ts) AS payload_ts, distance_covered, engine_speed, fuel_consumed FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY payload_ts DESC, timestamp DESC,
                               partition DESC, "offset" DESC) AS rn
  FROM readings
) WHERE rn = 1
"""

TRUCK_DECODE_QUARANTINE_SQL = TIMED_MESSAGES_SQL + """
SELECT * FROM (
  SELECT partition, "offset", payload,
    CASE WHEN value IS NULL THEN 'no_payload'
         WHEN ts_text IS NULL AND distance_covered IS NULL AND engine_speed IS NULL AND fuel_consumed IS NULL
           THEN 'undecodable'
         WHEN ts_text IS NULL OR distance_covered IS NULL OR engine_speed IS NULL OR fuel_consumed IS NULL
           THEN 'missing_field'
         WHEN payload_ts IS NULL THEN 'bad_timestamp' END AS reason
  FROM timed
) WHERE reason IS NOT NULL
"""

TOPIC_FIELD_CATALOG_SQL = DECODED_MESSAGES_SQL.replace(
    "FROM truck_messages",
    """FROM (SELECT DISTINCT ON (topic, partition, "offset") * FROM (
  FROM truck_messages UNION ALL BY NAME FROM truck_restart_messages UNION ALL BY NAME FROM phone_messages))""",
) + """,
fields AS (
  SELECT DISTINCT obj.topic, obj.partition, obj."offset", obj.timestamp, e.key AS field,
    CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS type
  FROM obj, json_each(obj.o) e WHERE obj.o IS NOT NULL
)
SELECT topic, field, type, count(*) AS messages, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM fields GROUP BY ALL
"""
