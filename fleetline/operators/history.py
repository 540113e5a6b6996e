"""The stored reading history: resume points, appends, merges, gaps and trips."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetline import schemas
from fleetline.functions.time import ntz_epoch_seconds
from fleetline.operators.ordered import BLOCK, assign_ids, blocked_previous, blocked_running, by_block
from fleetline.operators.trip import latest_per_key

MEASURES = schemas.MEASURES
HISTORY_COLUMNS = schemas.HISTORY_COLUMNS
TIME_BLOCK_SECONDS = 600  # seconds of history per block when scanning a vehicle's readings in order


def latest_record(history: DataFrame, order: str = "id", keys: Sequence[str] = ()) -> DataFrame:
    """The row with the greatest ``order`` (per key when ``keys`` are given); none for an empty table.

    Without keys this is a top-1: each partition keeps its best row and one
    task merges them.
    """
    if keys:
        return latest_per_key(history, list(keys), order).select(*history.columns)
    return history.orderBy(F.desc(order)).limit(1)


def max_id(history: DataFrame, column: str = "id") -> int:
    """The greatest id stored (0 for an empty table): a single aggregated value."""
    value = history.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def missing_rows(published: DataFrame, history: DataFrame) -> DataFrame:
    """Published readings (see ``storage_rows``) that the history lacks.

    Corrections change measures, so readings are matched by number per vehicle
    and second: publishing comes before storing, so the last ones are missing.
    """
    keys = ["vehicle_id", "timestamp"]
    stored = history.groupBy(*keys).agg(F.count(F.lit(1)).alias("_stored"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("broker_ts", "topic", "partition", "offset"))
    ranked = published.where(F.col("vehicle_id").isNotNull()).withColumn("_place", place).join(stored, keys, "left")
    return ranked.where(F.col("_place") > F.coalesce("_stored", F.lit(0))).drop("_place", "_stored")


def history_append(history: DataFrame, rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` numbered above the table's greatest id, in ``order``, in history columns."""
    numbered = assign_ids(rows, order, start=max_id(history))
    return numbered.select(*HISTORY_COLUMNS)


def last_updates(updates: DataFrame, keys: Sequence[str] = ("vehicle_id", "timestamp")) -> DataFrame:
    """Per key, the update with the greatest ``update_id`` (its measures, nulls included)."""
    return updates.groupBy(*keys).agg(
        F.max_by(F.struct("update_id", *MEASURES), F.col("update_id")).alias("_u")
    ).select(*keys, *[F.col("_u")[c].alias(c) for c in ("update_id", *MEASURES)])


def _with_updates(history: DataFrame, win: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Stored rows with their winning update in ``update_id`` and ``new_`` columns."""
    return history.join(win.select(*keys, "update_id", *[F.col(c).alias(f"new_{c}") for c in MEASURES]), list(keys), how)


def changed_rows(history: DataFrame, updates: DataFrame, keys: Sequence[str] = ("vehicle_id", "timestamp")) -> DataFrame:
    """The stored rows that ``upsert`` changes: id, winning update, old and new measures."""
    joined = _with_updates(history, last_updates(updates, keys), keys, "inner")
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in MEASURES])
    return joined.where(~same).select(
        "id", "update_id", *[x for c in MEASURES for x in (F.col(c).alias(f"old_{c}"), F.col(f"new_{c}"))]
    )


def upsert(history: DataFrame, updates: DataFrame, keys: Sequence[str] = ("vehicle_id", "timestamp"),
           last_id: int | None = None) -> DataFrame:
    """Merge the last update per key into the history.

    Every stored row with an updated key takes the winning update's measures and
    keeps its id; keys with no stored row are inserted once with ids above the
    greatest stored id (``last_id`` where ``history`` is only a part), in
    (timestamp, vehicle_id) order. Re-applying the same updates changes nothing.
    """
    win = last_updates(updates, keys)
    hit = F.col("update_id").isNotNull()
    updated = _with_updates(history, win, keys, "left").select(
        "id", "vehicle_id", "timestamp", *[F.when(hit, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in MEASURES]
    )
    fresh = win.join(history.select(*keys).distinct(), list(keys), "left_anti")
    inserted = assign_ids(fresh, ["timestamp", "vehicle_id"], start=max_id(history) if last_id is None else last_id)
    return updated.select(*HISTORY_COLUMNS).unionByName(inserted.select(*HISTORY_COLUMNS))


def timestamp_collisions(history: DataFrame) -> DataFrame:
    """Stored timestamps shared by several rows, with row and vehicle counts and the id range."""
    return (
        history.groupBy("timestamp")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("vehicle_id").alias("vehicles"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
        .where(F.col("rows") > 1)
    )


def _seconds(n: int):
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(n))


def _time_block(seconds: int):
    return F.floor(ntz_epoch_seconds("timestamp") / F.lit(seconds))


def reporting_gaps(history: DataFrame, min_gap: int = 1800, block_seconds: int = TIME_BLOCK_SECONDS) -> DataFrame:
    """Per vehicle, consecutive distinct stored timestamps more than ``min_gap`` seconds apart."""
    times = history.select("vehicle_id", "timestamp").distinct()
    prev = blocked_previous(times, ["vehicle_id"], ["timestamp"], _time_block(block_seconds), ["timestamp"])
    gap = F.timestamp_diff("SECOND", F.col("prev_timestamp"), F.col("timestamp"))
    return prev.where(F.col("timestamp") > F.col("prev_timestamp") + _seconds(min_gap)).select(
        "vehicle_id",
        F.col("prev_timestamp").alias("gap_start"),
        F.col("timestamp").alias("gap_end"),
        gap.cast("bigint").alias("gap_seconds"),
    )


def history_trips(history: DataFrame, max_gap: int = 1800, block_seconds: int = TIME_BLOCK_SECONDS) -> DataFrame:
    """Split each vehicle's readings, ordered by (timestamp, id), into trips at gaps over ``max_gap``.

    A row opens a trip when it is the vehicle's first or comes more than
    ``max_gap`` seconds after the previous row; each row's trip is the latest
    opening at or before it (a running maximum), then trips aggregate.
    """
    order = ["timestamp", "id"]
    block = _time_block(block_seconds)
    prev = blocked_previous(history, ["vehicle_id"], order, block, ["timestamp"], keep_block=True)
    opens = prev.withColumn(
        "_open",
        F.when(
            F.col("prev_timestamp").isNull() | (F.col("timestamp") > F.col("prev_timestamp") + _seconds(max_gap)),
            F.col("timestamp"),
        ),
    )
    tagged = blocked_running(opens, ["vehicle_id"], order, None, {"trip_start": ("max", F.col("_open"))})
    dist = F.col("distance_covered").cast("double")
    fuel = F.col("fuel_consumed").cast("double")
    return tagged.groupBy("vehicle_id", "trip_start").agg(
        F.max("timestamp").alias("trip_end"),
        F.count(F.lit(1)).alias("readings"),
        (F.max(dist) - F.min(dist)).alias("km"),
        (F.max(fuel) - F.min(fuel)).alias("litres"),
    )


def export_by_day(history: DataFrame, path: str, only_days_present: bool = False) -> None:
    """Write the history as Parquet partitioned by reading date, replacing earlier output.

    With ``only_days_present`` days that ``history`` lacks stay as they are. Rows are
    range-partitioned by (day, id) first, so a busy day spreads over several
    writers and each writer produces few files.
    """
    parts = int(history.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    (
        history.withColumn("day", F.to_date("timestamp"))
        .repartitionByRange(parts, "day", "id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if only_days_present else "static")
        .partitionBy("day")
        .parquet(path)
    )


def merge_by_day(updates: DataFrame, path: str, staging: str) -> None:
    """Apply ``upsert`` to a history that ``export_by_day`` wrote, reading and writing just the days with updates.

    The merged days are written to the new folder ``staging`` first: a run that is cut
    short while it replaces them can be repeated from there with ``export_by_day``.
    Updates without a timestamp belong to no day and are left out.
    """
    spark, updates = updates.sparkSession, updates.where("timestamp is not null")
    history = spark.read.parquet(path)
    # One row for each calendar day, whatever the number of updates: small enough to broadcast,
    # which lets the scan skip the folders of all other days.
    days = F.broadcast(updates.select(F.to_date("timestamp").alias("day")).distinct())
    touched = history.join(days, "day", "left_semi").select(*HISTORY_COLUMNS)
    upsert(touched, updates, last_id=max_id(history)).write.parquet(staging)
    export_by_day(spark.read.parquet(staging), path, only_days_present=True)


def day_summary(exported: DataFrame) -> DataFrame:
    """Rows and id range per date of an export written by ``export_by_day``."""
    return exported.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"), F.min("id").alias("min_id"), F.max("id").alias("max_id")
    )


def hourly_counters(history: DataFrame, max_gap: int = 86_400, block_seconds: int = TIME_BLOCK_SECONDS) -> DataFrame:
    """Distance and fuel counters of each vehicle at every full hour, interpolated between its readings.

    Readings that lack a counter are passed over; of several in one second the
    highest id counts. Hours within gaps over ``max_gap`` seconds, and those before a
    vehicle's first reading or after its last, have no row unless a reading falls on them.
    """
    counters = ["distance_covered", "fuel_consumed"]
    complete = history.where(F.col(counters[0]).isNotNull() & F.col(counters[1]).isNotNull())
    last = F.max_by(F.struct(*[F.col(c).cast("double").alias(c) for c in counters]), "id").alias("_last")
    # Grouped within the partitioning by (vehicle, block) that the next step needs anyway.
    readings = by_block(complete, ["vehicle_id"], _time_block(block_seconds)).groupBy("vehicle_id", BLOCK, "timestamp").agg(last)
    readings = readings.select("vehicle_id", BLOCK, "timestamp", "_last.*")
    pairs = blocked_previous(readings, ["vehicle_id"], ["timestamp"], None, ["timestamp", *counters])
    here, before = ntz_epoch_seconds("timestamp"), ntz_epoch_seconds("prev_timestamp")
    near = here - before <= F.lit(max_gap)
    first = F.when(near, F.floor(before / 3600) + 1).otherwise(F.ceil(here / 3600))
    until = F.floor(here / 3600)
    hours = pairs.withColumn("_hour", F.explode(F.when(first <= until, F.sequence(first, until))))
    at = F.col("_hour") * 3600
    share = (at - before) / (here - before)

    def value(counter: str) -> Column:
        earlier = F.col(f"prev_{counter}")
        return F.when(at == here, F.col(counter)).otherwise(earlier + (F.col(counter) - earlier) * share).alias(counter)

    hour = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("_hour").cast("int"))
    return hours.select("vehicle_id", hour.alias("hour"), *[value(c) for c in counters])


def daily_report(history: DataFrame, min_gap: int = 1800, block_seconds: int = TIME_BLOCK_SECONDS) -> DataFrame:
    """Per vehicle and reading date: readings, km and litres from the cumulative values, and gaps opened that day.

    ``gaps`` counts reporting gaps longer than ``min_gap`` seconds whose
    earlier reading falls on that date.
    """
    dist = F.col("distance_covered").cast("double")
    fuel = F.col("fuel_consumed").cast("double")
    days = history.groupBy("vehicle_id", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        (F.max(dist) - F.min(dist)).alias("km"),
        (F.max(fuel) - F.min(fuel)).alias("litres"),
    )
    gaps = (
        reporting_gaps(history, min_gap, block_seconds)
        .groupBy("vehicle_id", F.to_date("gap_start").alias("day"))
        .agg(F.count(F.lit(1)).alias("gaps"))
    )
    return days.join(gaps, ["vehicle_id", "day"], "left").select(
        "vehicle_id", "day", "readings", "km", "litres", F.coalesce("gaps", F.lit(0)).cast("bigint").alias("gaps")
    )
