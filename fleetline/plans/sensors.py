"""Jobs over phone sensor dumps and the phone topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetline import schemas
from fleetline.operators import sensors as SN
from fleetline.session import run_folder
from fleetline.sources.messages import as_messages, publish
from fleetline.sources.tables import read_table

PHONE_TOPIC = "Mobile-Device-Data"


def sensor_dump_extract(spark: SparkSession, root: str) -> DataFrame:
    """Nine nullable readings per distinct dump.

    Copies of a dump are identical, so the text is parsed first and only the
    narrow parsed rows are shuffled to drop repeats.
    """
    d = read_table(spark, root, "sensor_dumps").select("dump_id", "device_id", "text")
    return SN.distinct_dumps(SN.extract_sensor_readings(d))


def _phone_sensor_readings(dumps: DataFrame) -> DataFrame:
    """Distinct dumps with at least one of the nine readings.

    The text is parsed once, before the dedup shuffle; the empty-reading filter
    comes after the dedup so it is not pushed into (and repeated by) the parsing.
    """
    d = dumps.select("dump_id", "device_id", "captured_at", "text")
    return SN.drop_empty_readings(SN.distinct_dumps(SN.extract_sensor_readings(d)))


def phone_sensor_publish(spark: SparkSession, root: str, servers: str | None = None,
                         target: str | None = None) -> DataFrame:
    """Readings from dumps, empty ones dropped, each published as a JSON message; returns the readings."""
    rows = _phone_sensor_readings(read_table(spark, root, "sensor_dumps"))
    path = target or f"{run_folder(spark, 'phone_sensor_publish')}/phone_topic"
    written = f"{path}/_readings"
    rows.write.mode("errorifexists").parquet(written)
    stored = spark.read.parquet(written)
    publish(as_messages(SN.phone_message_json(stored), "key", "value", PHONE_TOPIC), PHONE_TOPIC, servers, path)
    return stored


def phone_device_gaps(spark: SparkSession, root: str, min_gap_seconds: float = 300.0) -> DataFrame:
    """Outages of phone devices: consecutive broker times of a device more than ``min_gap_seconds`` apart."""
    return SN.device_gaps(read_table(spark, root, "phone_messages"), min_gap_seconds)


def orientation_log_ingest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the phones' orientation recordings into a table of samples; returns the table."""
    path = target or f"{run_folder(spark, 'orientation_log_ingest')}/orientation_log"
    SN.orientation_log(read_table(spark, root, "orientation_logs")).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB) over the same tables, used by the tests to check the phone-topic jobs.
_PHONE_FIELD_SQL = """
    CASE WHEN o IS NOT NULL AND json_type(o, '$.{f}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(o, '$.{f}') AS DOUBLE) END AS {f}"""
DECODED_PHONE_SQL = """
WITH raw AS (SELECT *, try(decode(value)) AS payload FROM phone_messages),
obj AS (
  SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS o FROM raw
),
decoded AS (
  SELECT partition, "offset", key, try_cast(trim(try(decode(key))) AS BIGINT) AS device_id, timestamp AS ts,
""" + ",".join(_PHONE_FIELD_SQL.format(f=f) for f in schemas.PHONE_FIELDS) + """
  FROM obj
)
"""

PHONE_STREAM_DECODE_SQL = DECODED_PHONE_SQL + (
    "SELECT device_id, ts, " + ", ".join(schemas.PHONE_FIELDS) + " FROM decoded"
)

DEVICE_MOTION_PER_MINUTE_SQL = DECODED_PHONE_SQL + """,
once AS (SELECT DISTINCT ON (partition, "offset") * FROM decoded WHERE key IS NOT NULL)
SELECT device_id, timezone('UTC', date_trunc('minute', timezone('UTC', ts))) AS minute, count(*) AS messages,
  count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL) AS accel_readings,
  avg(sqrt(x * x + y * y + z * z)) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL) AS avg_accel
FROM once GROUP BY ALL
"""

PHONE_DEVICE_GAPS_SQL = """
WITH t AS (
  SELECT DISTINCT try_cast(trim(try(decode(key))) AS BIGINT) AS device_id, timestamp AS ts FROM phone_messages
),
p AS (SELECT device_id, lag(ts) OVER (PARTITION BY device_id ORDER BY ts) AS prev, ts FROM t WHERE device_id IS NOT NULL)
SELECT device_id, prev AS gap_start, ts AS gap_end, (epoch_us(ts) - epoch_us(prev)) / 1e6 AS gap_seconds
FROM p WHERE (epoch_us(ts) - epoch_us(prev)) / 1e6 > 300
"""

ORIENTATION_LOG_INGEST_SQL = r"""
WITH logs AS (SELECT DISTINCT ON (log_id) log_id, device_id, string_split(text, chr(10)) AS lines FROM orientation_logs),
numbered AS (SELECT log_id, device_id, unnest(lines) AS text, generate_subscripts(lines, 1) AS line FROM logs),
parts AS (SELECT *, string_split(text, ',') AS parts FROM numbered),
numbers AS (
  SELECT log_id, device_id, line, list_transform(parts, lambda x: CASE WHEN regexp_full_match(
    trim(x, ' ' || chr(9) || chr(13)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN trim(x, ' ' || chr(9) || chr(13)) END) AS n
  FROM parts WHERE len(parts) = 9
)
SELECT log_id, CAST(line AS INT) AS line, device_id, CAST(n[1] AS DOUBLE) AS time,
""" + ", ".join(f"CAST(n[{i + 1}] AS FLOAT) AS {f}" for i, f in enumerate(schemas.ORIENTATION_LOG.names) if i) + """
FROM numbers WHERE len(list_filter(n, lambda x: x IS NOT NULL)) > 0
"""
