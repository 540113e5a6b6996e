"""Phone sensor readings from service dumps and from the phone topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline import schemas
from fleetline.functions import messages as M
from fleetline.functions import sensors as SN
from fleetline.functions import time as TM
from fleetline.operators.ordered import blocked_previous

PHONE_FIELDS = schemas.PHONE_FIELDS


def extract_sensor_readings(df: DataFrame, column: str = "text") -> DataFrame:
    """Add the nine sensor columns parsed from the dump text in ``column`` (no shuffle, no UDF).

    Each intermediate array is its own column so it is computed once per row.
    """
    keep = [c for c in df.columns if c != column]
    lines = df.select(*keep, SN.dump_lines(column).alias("_lines"))
    heads = lines.select(*keep, "_lines", SN.header_positions("_lines").alias("_heads"))
    parsed = heads.select(*keep, SN.labelled_lines("_lines", "_heads").alias("_parsed"))
    found = parsed.select(*keep, SN.readings_from_lines("_parsed").alias("_s"))
    return found.select(*keep, *[F.col("_s")[n].alias(n) for n in PHONE_FIELDS])


def drop_empty_readings(df: DataFrame, columns: Sequence[str] = PHONE_FIELDS) -> DataFrame:
    """Drop records in which none of ``columns`` was found."""
    return df.dropna(how="all", subset=list(columns))


def distinct_dumps(dumps: DataFrame) -> DataFrame:
    """One row per ``dump_id`` (copies are identical)."""
    return dumps.dropDuplicates(["dump_id"])


def decode_phone(messages: DataFrame) -> DataFrame:
    """Phone messages decoded: ``device_id`` from the key, broker ``ts``, and the nine values.

    A quoted number is not a number (null); a payload that is not a JSON object
    gives nine nulls.
    """
    r = M.decode_json(M.payload_text("value"), schemas.PHONE_READING)
    return messages.withColumn("_r", r).select(
        M.key_to_id("key").alias("device_id"),
        F.col("timestamp").alias("ts"),
        *[F.col("_r")[n].alias(n) for n in PHONE_FIELDS],
    )


def decode_phone_with_position(messages: DataFrame) -> DataFrame:
    """``decode_phone`` output plus the topic position of each message."""
    r = M.decode_json(M.payload_text("value"), schemas.PHONE_READING)
    return messages.withColumn("_r", r).select(
        "partition",
        "offset",
        M.key_to_id("key").alias("device_id"),
        F.col("timestamp").alias("ts"),
        *[F.col("_r")[n].alias(n) for n in PHONE_FIELDS],
    )


def phone_message_json(df: DataFrame) -> DataFrame:
    """Readings as phone-topic messages: device id as key, JSON of the non-null values."""
    return df.select(
        F.col("device_id").cast("string").cast("binary").alias("key"),
        M.encode_json(*PHONE_FIELDS).alias("value"),
    )


def motion_per_minute(decoded: DataFrame) -> DataFrame:
    """Per device and UTC broker minute: messages, full accelerometer readings, mean magnitude."""
    full = F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull()
    magnitude = F.when(full, F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y") + F.col("z") * F.col("z")))
    return decoded.groupBy("device_id", TM.utc_minute("ts").alias("minute")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(magnitude).alias("accel_readings"),
        F.avg(magnitude).alias("avg_accel"),
    )


DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def orientation_log(logs: DataFrame) -> DataFrame:
    """Samples of the recordings in ``text``: lines of nine comma-separated values, at least one a number.

    Headers, blank lines and cut lines give no row; a value that is not a number
    is null. ``line`` counts from 1. Lines are parsed before copies of a recording
    are dropped, so the texts themselves are not shuffled and a long one is split.
    """
    lines = logs.select("log_id", "device_id", F.posexplode(F.split("text", "\n", -1)).alias("line", "_text"))
    parts = lines.withColumn("_parts", F.split("_text", ",", -1)).where(F.size("_parts") == len(schemas.ORIENTATION_LOG.names))
    trimmed = F.transform("_parts", lambda part: F.btrim(part, F.lit(" \t\r")))
    numbers = F.transform(trimmed, lambda part: F.when(part.rlike(DECIMAL), part))
    samples = parts.select("log_id", (F.col("line") + 1).alias("line"), "device_id", numbers.alias("_parts"))
    samples = samples.where(F.exists("_parts", lambda part: part.isNotNull())).dropDuplicates(["log_id", "line"])
    values = [F.col("_parts")[i].cast(f.dataType).alias(f.name) for i, f in enumerate(schemas.ORIENTATION_LOG.fields)]
    return samples.select("log_id", "line", "device_id", *values)


DEVICE_BLOCK_US = 600_000_000  # broker-time span (10 minutes) of one block of a device's messages


def device_gaps(messages: DataFrame, min_gap_seconds: float = 300.0) -> DataFrame:
    """Per phone device, consecutive distinct broker times more than ``min_gap_seconds`` apart.

    Messages without a device key are left out. A device's times are read in
    order in ten-minute blocks, so a device sending a large share of the topic is
    not gathered into one task.
    """
    times = (
        messages.select(M.key_to_id("key").alias("device_id"), F.col("timestamp").alias("ts"))
        .where(F.col("device_id").isNotNull())
        .distinct()
    )
    block = F.floor(F.unix_micros("ts") / F.lit(DEVICE_BLOCK_US))
    prev = blocked_previous(times, ["device_id"], ["ts"], block, ["ts"])
    gap = TM.seconds_between("ts", "prev_ts")
    return prev.where(gap > F.lit(float(min_gap_seconds))).select(
        "device_id", F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"), gap.alias("gap_seconds")
    )
