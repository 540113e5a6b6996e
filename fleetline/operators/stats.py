"""Aggregates over truck and phone messages: rates, quality, speeds, lateness.

Every grouping here is a partial (map-side) aggregate, so a hot vehicle or a
busy minute is combined inside each task before the shuffle. Approximate
quantiles and distinct counts use mergeable sketches for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.functions import messages as M
from fleetline.functions import time as TM
from fleetline.operators.messages import POSITION, with_decoded
from fleetline.operators.ordered import blocked_previous, blocked_running

QUANTILE_ACCURACY = 10_000  # rank error at most n / accuracy
DISTINCT_RSD = 0.01  # relative standard deviation of approximate distinct counts
READING_BLOCK_US = 600_000_000  # payload-time span (10 minutes) of one block of a vehicle's readings


def _reading_block():
    return F.floor(F.unix_micros("payload_ts") / F.lit(READING_BLOCK_US))


def speed_per_minute(readings: DataFrame) -> DataFrame:
    """Per vehicle and UTC minute of payload time: readings, mean and top speed."""
    return readings.groupBy("vehicle_id", TM.utc_minute("payload_ts").alias("minute")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("engine_speed").alias("avg_speed"),
        F.max("engine_speed").alias("max_speed"),
    )


def hourly_distance(readings: DataFrame) -> DataFrame:
    """Per vehicle and UTC hour of payload time: readings, km and litres from cumulative values."""
    return readings.groupBy("vehicle_id", TM.utc_hour("payload_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        (F.max("distance_covered") - F.min("distance_covered")).alias("km"),
        (F.max("fuel_consumed") - F.min("fuel_consumed")).alias("litres"),
    )


def speed_percentiles(readings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per vehicle: exact reading count and approximate median and 95th percentile speed."""
    q = F.percentile_approx("engine_speed", [0.5, 0.95], accuracy)
    return (
        readings.where(F.col("engine_speed").isNotNull())
        .groupBy("vehicle_id")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select("vehicle_id", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def odometer_anomalies(readings: DataFrame) -> DataFrame:
    """Readings whose cumulative distance is below the vehicle's previous reading."""
    r = readings.where(F.col("distance_covered").isNotNull())
    prev = blocked_previous(
        r, ["vehicle_id"], ["payload_ts", "partition", "offset"], _reading_block(), ["distance_covered"]
    )
    return prev.where(F.col("distance_covered") < F.col("prev_distance_covered")).select(
        "vehicle_id",
        "partition",
        "offset",
        "payload_ts",
        F.col("prev_distance_covered").alias("previous_distance"),
        "distance_covered",
    )


def fuel_anomalies(readings: DataFrame) -> DataFrame:
    """Readings of any topic whose cumulative fuel is below the vehicle's previous reading: a restarted count."""
    order = ["payload_ts", "topic", "partition", "offset"]
    r = readings.where(F.col("fuel_consumed").isNotNull())
    prev = blocked_previous(r, ["vehicle_id"], order, _reading_block(), ["fuel_consumed"])
    return prev.where(F.col("fuel_consumed") < F.col("prev_fuel_consumed")).select(
        "vehicle_id",
        "topic",
        "partition",
        "offset",
        "payload_ts",
        F.col("prev_fuel_consumed").alias("previous_fuel"),
        "fuel_consumed",
    )


def speeding_episodes(readings: DataFrame, threshold: float = 80.0) -> DataFrame:
    """Maximal runs of consecutive readings above ``threshold`` per vehicle.

    A fast reading whose predecessor is not fast opens an episode; each fast
    reading belongs to the latest opening at or before it (a running maximum
    over the ordering), then episodes aggregate.
    """
    order = ["payload_ts", "partition", "offset"]
    r = readings.where(F.col("engine_speed").isNotNull()).withColumn(
        "_fast", F.col("engine_speed") > F.lit(float(threshold))
    )
    prev = blocked_previous(r, ["vehicle_id"], order, _reading_block(), ["_fast"], keep_block=True)
    here = F.struct(*order)
    opens = prev.withColumn(
        "_open", F.when(F.col("_fast") & ~F.coalesce(F.col("prev__fast"), F.lit(False)), here)
    )
    tagged = blocked_running(opens, ["vehicle_id"], order, None, {"_episode": ("max", F.col("_open"))})
    fast = tagged.where("_fast")
    return fast.groupBy("vehicle_id", "_episode").agg(
        F.max("payload_ts").alias("end_ts"),
        F.count(F.lit(1)).alias("readings"),
        F.max("engine_speed").alias("max_speed"),
    ).select(
        "vehicle_id",
        F.col("_episode.partition").alias("first_partition"),
        F.col("_episode.offset").alias("first_offset"),
        F.col("_episode.payload_ts").alias("start_ts"),
        "end_ts",
        "readings",
        "max_speed",
    )


def latest_per_vehicle(readings: DataFrame) -> DataFrame:
    """Per vehicle, its reading with the greatest (payload_ts, broker_ts, partition, offset).

    ``max`` of a struct compares fields in order, so this is one partial
    aggregate; it also runs as a streaming aggregation.
    """
    best = F.max(
        F.struct("payload_ts", "broker_ts", "partition", "offset", "distance_covered", "engine_speed", "fuel_consumed")
    )
    return readings.groupBy("vehicle_id").agg(best.alias("_b")).select(
        "vehicle_id",
        F.col("_b.payload_ts").alias("payload_ts"),
        F.col("_b.distance_covered").alias("distance_covered"),
        F.col("_b.engine_speed").alias("engine_speed"),
        F.col("_b.fuel_consumed").alias("fuel_consumed"),
    )


def active_vehicles_per_hour(messages: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct message keys per UTC broker hour (null keys ignored)."""
    return (
        messages.where(F.col("key").isNotNull())
        .groupBy(TM.utc_hour("timestamp").alias("hour"))
        .agg(F.approx_count_distinct("key", rsd).alias("active_vehicles"))
    )


def topic_rate_per_minute(messages: DataFrame) -> DataFrame:
    """Deliveries, distinct offsets and payload bytes per topic partition and UTC broker minute."""
    return messages.groupBy("topic", "partition", TM.utc_minute("timestamp").alias("minute")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("offset").alias("messages"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("bytes"),
    )


def lateness(messages: DataFrame) -> DataFrame:
    """Distinct messages with a parsable payload time and their broker delay in seconds."""
    d = with_decoded(messages, "topic", "partition", "offset", F.col("timestamp").alias("broker_ts")).select(
        "topic",
        "partition",
        "offset",
        "broker_ts",
        TM.payload_time_utc(F.col("_r")["timestamp"]).alias("payload_ts"),
    )
    d = d.where(F.col("payload_ts").isNotNull()).dropDuplicates(POSITION)
    return d.withColumn("lateness_seconds", TM.seconds_between("broker_ts", "payload_ts"))


def lateness_quantiles(messages: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per topic partition and UTC broker hour: message count and approximate p50 and p99 delay."""
    q = F.percentile_approx("lateness_seconds", [0.5, 0.99], accuracy)
    return (
        lateness(messages)
        .groupBy("partition", TM.utc_hour("broker_ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
        .select("partition", "hour", "messages", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))
    )


def daily_quality(messages: DataFrame, lag_seconds: float = 300.0) -> DataFrame:
    """Per UTC broker day: deliveries, distinct messages, undecodable, late, unkeyed, vehicles.

    Stage one groups the copies of each topic position (partial aggregate);
    stage two sums per day. Copies are identical, so any copy's flags serve.
    """
    r = M.decode_reading("value")
    payload_ts = TM.payload_time_utc(r["timestamp"])
    undecodable = (
        r["timestamp"].isNull() & r["distance_covered"].isNull() & r["engine_speed"].isNull() & r["fuel_consumed"].isNull()
    )
    late = TM.seconds_between("timestamp", payload_ts) > F.lit(float(lag_seconds))
    per_message = messages.groupBy("topic", "partition", "offset").agg(
        F.first(TM.utc_date("timestamp")).alias("day"),
        F.count(F.lit(1)).alias("deliveries"),
        F.first(undecodable).alias("undecodable"),
        F.first(F.coalesce(late, F.lit(False))).alias("late"),
        F.first("key").alias("key"),
    )
    return per_message.groupBy("day").agg(
        F.sum("deliveries").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("undecodable"), F.lit(1))).alias("undecodable"),
        F.count(F.when(F.col("late"), F.lit(1))).alias("late"),
        F.count(F.when(F.col("key").isNull(), F.lit(1))).alias("unkeyed"),
        F.count_distinct("key").alias("vehicles"),
    )

