"""Jobs over the truck reading topic: the outputs of the streaming ETL in batch form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetline.operators import messages as MO
from fleetline.operators import transforms as TF
from fleetline.sources.tables import read_table


def _decoded(spark: SparkSession, root: str, filtered: bool = False) -> DataFrame:
    return MO.decode_readings(read_table(spark, root, "truck_messages"), keep=(), filtered=filtered)


def truck_payload_text(spark: SparkSession, root: str) -> DataFrame:
    """Each truck message's payload as text, with its partition and offset."""
    return MO.payload_text(read_table(spark, root, "truck_messages"))


def truck_message_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every truck message decoded into the four reading fields; bad input gives nulls."""
    return MO.decode_readings(read_table(spark, root, "truck_messages"))


def scaled_speed(spark: SparkSession, root: str) -> DataFrame:
    """The scaled-speed output: each reading's speed times 1.2 as ``speed_doubled``."""
    return TF.scale_speed(_decoded(spark, root)).select("speed_doubled")


def distance_speed_ratio(spark: SparkSession, root: str) -> DataFrame:
    """The ratio output: distance over speed, null where the speed is zero."""
    return TF.distance_speed_ratio(_decoded(spark, root)).select("distance_engine_ratio")


def fast_readings(spark: SparkSession, root: str, threshold: float = 80.0) -> DataFrame:
    """Readings faster than ``threshold`` km/h."""
    return TF.speed_filter(_decoded(spark, root, filtered=True), threshold)


def fast_reading_self_join(spark: SparkSession, root: str) -> DataFrame:
    """For each fast reading, every speed reported under exactly the same timestamp text."""
    return TF.fast_self_join(_decoded(spark, root, filtered=True))


def fast_self_join_per_vehicle(spark: SparkSession, root: str) -> DataFrame:
    """The self-join within each vehicle: pairs share the vehicle id and the timestamp text."""
    msgs = read_table(spark, root, "truck_messages")
    keyed = MO.with_reading(msgs).where("vehicle_id is not null")
    return TF.fast_self_join(keyed, on=("vehicle_id", "timestamp"))


def derived_union(spark: SparkSession, root: str) -> DataFrame:
    """Positional union of scaled-speed and ratio rows: two rows per reading."""
    return TF.derived_union(_decoded(spark, root))


def derived_union_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Name-matched union: the ratio rows leave ``speed_doubled`` empty."""
    return TF.derived_union(_decoded(spark, root), by_name=True)


# Reference SQL (DuckDB). Payload text that is not JSON as written is retried
# with single quotes turned into double quotes; a field of the wrong JSON type
# is null; text that is not an object gives four nulls.
DECODED_MESSAGES_SQL = """
WITH raw AS (SELECT *, try(decode(value)) AS payload FROM truck_messages),
js AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload
                 WHEN json_valid(replace(payload, '''', '"')) THEN replace(payload, '''', '"') END AS j
  FROM raw
),
obj AS (SELECT *, CASE WHEN j IS NOT NULL AND json_type(j) = 'OBJECT' THEN j END AS o FROM js),
decoded AS (
  SELECT *,
    CASE WHEN o IS NOT NULL AND json_type(o, '$.timestamp') = 'VARCHAR'
         THEN json_extract_string(o, '$.timestamp') END AS ts_text,
    CASE WHEN o IS NOT NULL AND json_type(o, '$.distance_covered') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(o, '$.distance_covered') AS DOUBLE) END AS distance_covered,
    CASE WHEN o IS NOT NULL AND json_type(o, '$.engine_speed') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(o, '$.engine_speed') AS DOUBLE) END AS engine_speed,
    CASE WHEN o IS NOT NULL AND json_type(o, '$.fuel_consumed') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(o, '$.fuel_consumed') AS DOUBLE) END AS fuel_consumed
  FROM obj
)
"""

TRUCK_MESSAGE_DECODE_SQL = DECODED_MESSAGES_SQL + (
    "SELECT partition, \"offset\", ts_text AS timestamp, distance_covered, engine_speed, fuel_consumed FROM decoded"
)

SCALED_SPEED_SQL = DECODED_MESSAGES_SQL + "SELECT engine_speed * 1.2e0 AS speed_doubled FROM decoded"

DISTANCE_SPEED_RATIO_SQL = DECODED_MESSAGES_SQL + (
    "SELECT distance_covered / nullif(engine_speed, 0) AS distance_engine_ratio FROM decoded"
)

FAST_READINGS_SQL = DECODED_MESSAGES_SQL + (
    "SELECT ts_text AS timestamp, distance_covered, engine_speed, fuel_consumed FROM decoded WHERE engine_speed > 80"
)

FAST_READING_SELF_JOIN_SQL = DECODED_MESSAGES_SQL + """
SELECT l.ts_text AS timestamp, l.distance_covered, r.engine_speed
FROM decoded l JOIN decoded r ON l.ts_text = r.ts_text
WHERE l.engine_speed > 80
"""

FAST_SELF_JOIN_PER_VEHICLE_SQL = DECODED_MESSAGES_SQL + """,
k AS (SELECT *, try_cast(trim(try(decode(key))) AS BIGINT) AS vehicle_id FROM decoded)
SELECT l.vehicle_id, l.ts_text AS timestamp, l.distance_covered, r.engine_speed
FROM k l JOIN k r ON l.ts_text = r.ts_text AND l.vehicle_id = r.vehicle_id
WHERE l.engine_speed > 80
"""

DERIVED_UNION_SQL = DECODED_MESSAGES_SQL + """
SELECT engine_speed * 1.2e0 AS speed_doubled, distance_covered / nullif(engine_speed, 0) AS distance_engine_ratio
FROM decoded
UNION ALL
SELECT distance_covered / nullif(engine_speed, 0), distance_covered / nullif(engine_speed, 0) FROM decoded
"""

DERIVED_UNION_BY_NAME_SQL = DECODED_MESSAGES_SQL + """
SELECT engine_speed * 1.2e0 AS speed_doubled, distance_covered / nullif(engine_speed, 0) AS distance_engine_ratio
FROM decoded
UNION ALL
SELECT NULL, distance_covered / nullif(engine_speed, 0) FROM decoded
"""

TRUCK_PAYLOAD_TEXT_SQL = 'SELECT partition, "offset", try(decode(value)) AS payload FROM truck_messages'
