"""Operators over message-topic rows (Spark's message-source columns).

All of them are stateless projections and filters unless noted, so they work
on a table export and on a live stream alike.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline import schemas
from fleetline.functions import messages as M
from fleetline.functions import time as TM
from fleetline.operators.ordered import blocked_previous

POSITION = ["topic", "partition", "offset"]
TRACE = ["partition", "offset"]
OFFSET_BLOCK = 1 << 20  # offsets per block when scanning a partition's offsets in order


def with_decoded(df: DataFrame, *keep, once: bool = True) -> DataFrame:
    """The ``keep`` columns plus ``_r``, the reading decoded from ``value``.

    With ``once`` (for rows that are filtered on decoded fields next), an
    observed-metrics node (``messages`` and ``undecodable`` counts of the run,
    reported with the query's metrics) sits on the decoded rows. Catalyst does
    not push filters through it, so a filter on a decoded field reads the
    parsed struct instead of running the JSON parser again. Without a filter
    the node only costs time, so plain decoding leaves it out.
    """
    out = df.select(*keep, M.decode_reading("value").alias("_r"))
    if not once:
        return out
    r = F.col("_r")
    undecodable = (
        r["timestamp"].isNull() & r["distance_covered"].isNull() & r["engine_speed"].isNull() & r["fuel_consumed"].isNull()
    )
    return out.observe(
        f"truck_decode_{uuid.uuid4().hex[:12]}",
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(undecodable, F.lit(1))).alias("undecodable"),
    )


def payload_text(df: DataFrame, keep: Sequence[str] = TRACE) -> DataFrame:
    """Each message's payload as UTF-8 text, with only the ``keep`` columns of metadata."""
    return df.select(*keep, M.payload_text("value").alias("payload"))


def decode_readings(df: DataFrame, keep: Sequence[str] = TRACE, filtered: bool = False) -> DataFrame:
    """Decode truck payloads against the fixed reading schema, keeping bad input as nulls.

    Pass ``filtered`` when decoded fields are filtered next (see ``with_decoded``).
    """
    return with_decoded(df, *keep, once=filtered).select(*keep, "_r.*")


def flatten_record(df: DataFrame, column: str) -> DataFrame:
    """Lift the fields of a struct column to top-level columns."""
    others = [c for c in df.columns if c != column]
    return df.select(*others, f"{column}.*")


def with_reading(df: DataFrame) -> DataFrame:
    """Message position, key, broker time (``broker_ts``), ``vehicle_id`` and the decoded fields."""
    d = with_decoded(df, "topic", "partition", "offset", "key", F.col("timestamp").alias("broker_ts"))
    return d.select(
        "topic",
        "partition",
        "offset",
        "key",
        "broker_ts",
        M.key_to_id("key").alias("vehicle_id"),
        *[F.col("_r")[f].alias(f) for f in schemas.READING_FIELDS],
    )


def dedup_messages(df: DataFrame, watermark: str | None = None) -> DataFrame:
    """One row per topic position (copies are identical, so any copy may survive).

    On a stream, ``watermark`` (for instance ``"6 hours"`` of broker time) bounds
    the dedup state; redeliveries carry the original broker timestamp and so are
    recognised for that long. Without it the state keeps every position seen.
    """
    if df.isStreaming and watermark:
        return df.withWatermark("timestamp", watermark).dropDuplicatesWithinWatermark(POSITION)
    return df.dropDuplicates(POSITION)


def keyed_readings(df: DataFrame, require: Sequence[str] = (), watermark: str | None = None) -> DataFrame:
    """Distinct keyed readings with a parsable payload time.

    Columns: position, ``broker_ts``, ``vehicle_id``, ``payload_ts`` (UTC instant)
    and the three decoded measures. Rows lacking a vehicle id, a payload time or
    any column in ``require`` are dropped *before* the dedup shuffle, which is
    safe because copies of a topic position are identical. On a stream,
    ``watermark`` (a delay of broker time) bounds the dedup state.
    """
    r = with_decoded(df, "partition", "offset", "topic", F.col("timestamp").alias("broker_ts"), "key").select(
        "partition",
        "offset",
        "topic",
        "broker_ts",
        M.key_to_id("key").alias("vehicle_id"),
        TM.payload_time_utc(F.col("_r")["timestamp"]).alias("payload_ts"),
        *[F.col("_r")[f].alias(f) for f in schemas.MEASURES],
    )
    cond = F.col("vehicle_id").isNotNull() & F.col("payload_ts").isNotNull()
    for c in require:
        cond = cond & F.col(c).isNotNull()
    kept = r.where(cond)
    if kept.isStreaming and watermark:
        return kept.withWatermark("broker_ts", watermark).dropDuplicatesWithinWatermark(POSITION)
    return kept.dropDuplicates(POSITION)


def to_storage_types(df: DataFrame, keep: Sequence[str] = TRACE) -> DataFrame:
    """Decoded readings in history storage types: whole-second zone-less time, 32-bit measures."""
    d = decode_readings(df, keep)
    return d.select(
        *keep,
        TM.storage_time("timestamp").alias("timestamp"),
        *[M.storage_measure(c).alias(c) for c in schemas.MEASURES],
    )


def _all(conds):
    conds = list(conds)
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def _any(conds):
    conds = list(conds)
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


QUARANTINE_REASONS = ("no_payload", "undecodable", "missing_field", "bad_timestamp")


def validate_readings(df: DataFrame) -> DataFrame:
    """Decoded messages with ``reason``: null for a complete, well-formed reading.

    The first reason that applies: ``no_payload`` (value null), ``undecodable``
    (all four fields null), ``missing_field`` (some field null), ``bad_timestamp``
    (not ``YYYY-MM-DD HH:MM:SS[.f{1,6}]`` naming a real calendar time).
    """
    d = with_decoded(df, "partition", "offset", M.payload_text("value").alias("payload")).select(
        "partition", "offset", "payload", "_r.*"
    )
    fields = [F.col(f) for f in schemas.READING_FIELDS]
    all_null = _all(f.isNull() for f in fields)
    any_null = _any(f.isNull() for f in fields)
    reason = (
        F.when(F.col("payload").isNull(), F.lit("no_payload"))
        .when(all_null, F.lit("undecodable"))
        .when(any_null, F.lit("missing_field"))
        .when(~TM.is_payload_time("timestamp"), F.lit("bad_timestamp"))
    )
    return d.withColumn("reason", reason)


def late_messages(df: DataFrame, lag_seconds: float = 300.0) -> DataFrame:
    """Distinct messages that reached the broker more than ``lag_seconds`` after their payload time."""
    d = with_decoded(df, "topic", "partition", "offset", F.col("timestamp").alias("broker_ts")).select(
        "topic",
        "partition",
        "offset",
        TM.payload_time_utc(F.col("_r")["timestamp"]).alias("payload_ts"),
        "broker_ts",
    )
    d = d.withColumn("lateness_seconds", TM.seconds_between("broker_ts", "payload_ts"))
    late = d.where(F.col("lateness_seconds") > F.lit(float(lag_seconds)))
    return late.dropDuplicates(POSITION).select(
        "partition", "offset", "payload_ts", "broker_ts", "lateness_seconds"
    )


def offset_gaps(df: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Runs of missing offsets strictly inside each (topic, partition).

    Offsets are read in order in blocks of ``block`` offsets so one partition of
    the topic is spread over many tasks.
    """
    present = df.select("topic", "partition", "offset").dropDuplicates()
    with_prev = blocked_previous(
        present, ["topic", "partition"], ["offset"], F.floor(F.col("offset") / F.lit(block)), ["offset"]
    )
    gaps = with_prev.where(F.col("offset") - F.col("prev_offset") > F.lit(1))
    return gaps.select(
        "topic",
        "partition",
        (F.col("prev_offset") + 1).alias("first_missing"),
        (F.col("offset") - 1).alias("last_missing"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


def encode_history(df: DataFrame) -> DataFrame:
    """Stored readings as messages: ``key`` is the vehicle id text, ``value`` JSON bytes."""
    return df.select(
        "id",
        F.col("vehicle_id").cast("string").alias("key"),
        M.reading_json("timestamp", "distance_covered", "engine_speed", "fuel_consumed").alias("value"),
    )


def storage_rows(messages: DataFrame) -> DataFrame:
    """Distinct truck messages in history storage types, with ``vehicle_id`` and broker order.

    Messages whose storage timestamp is null are left out (before the dedup).
    """
    d = with_decoded(messages, "topic", "partition", "offset", F.col("timestamp").alias("broker_ts"), "key").select(
        "topic",
        "partition",
        "offset",
        "broker_ts",
        M.key_to_id("key").alias("vehicle_id"),
        TM.storage_time(F.col("_r")["timestamp"]).alias("timestamp"),
        *[M.storage_measure(F.col("_r")[c]).alias(c) for c in schemas.MEASURES],
    )
    return d.where(F.col("timestamp").isNotNull()).dropDuplicates(POSITION)


def field_catalog(messages: DataFrame) -> DataFrame:
    """Which payload fields each topic carries, of which types, in how many messages and since when.

    Redelivered copies count once. Only the positions and the short lists of fields are
    shuffled, never the payloads.
    """
    fields = messages.select(*POSITION, "timestamp", M.json_fields(M.payload_text("value")).alias("_fields"))
    return fields.dropDuplicates(POSITION).select("topic", "timestamp", F.inline("_fields")).groupBy("topic", "field", "type").agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )
