"""Trip totals carried across micro-batches, exact for any order of arrival.

Each micro-batch adds its new steps to one table and their sums per vehicle and
block of ``seq`` to another, so no task ever holds a whole vehicle and a late step
only adds to its own block. A third table remembers which steps have come, with one
bit for each, so the stream has no state that would grow in memory. Readers carry the block sums forward and stop each vehicle at its empty tank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.functions import exact
from fleetline.functions import trip as TR
from fleetline.operators import trip as T
from fleetline.operators.ordered import BLOCK, blocked_running
from fleetline.operators.seen import bitmaps, unseen
from fleetline.schemas import TRIP_STEP
from fleetline.sources.table_sink import BATCH_COLUMN, write_batch
from fleetline.sources.tables import is_folder

STEPS, SUMS, SEEN, SEEDS = "steps", "sums", "seen", "seeds"  # folders below that of the totals


def _bitmaps(steps: DataFrame) -> DataFrame:
    """Which steps of each vehicle are here."""
    return bitmaps(steps, T.KEYS, "seq")


def new_steps(steps: DataFrame, seen: DataFrame) -> DataFrame:
    """Each (vehicle_id, seq) once, unless the bitmaps ``seen`` hold it."""
    fresh = unseen(T.distinct_steps(steps.select(*TRIP_STEP.names)), seen, T.KEYS, "seq")
    return fresh.select(*TRIP_STEP.names, T.seq_block().alias(BLOCK))


def _block_sums(steps: DataFrame) -> DataFrame:
    sums = [exact.total(x).alias(name) for name, (_, x) in T.total_sums().items()]
    return T.step_metrics(steps).groupBy(*T.KEYS, BLOCK).agg(*sums)


def start_totals(spark: SparkSession, history: DataFrame | None, path: str) -> None:
    """Prepare the folder of a first run: empty tables, and the totals that vehicles resume from.

    The seeds are written last and once. A restarted stream keeps them, so
    totals carry on although the history has grown since.
    """
    if is_folder(spark, f"{path}/{SEEDS}"):
        return
    none = spark.createDataFrame([], TRIP_STEP).withColumn(BLOCK, T.seq_block())
    write_batch(none, -1, f"{path}/{STEPS}")
    write_batch(_bitmaps(none), -1, f"{path}/{SEEN}")
    write_batch(_block_sums(none), -1, f"{path}/{SUMS}")
    if history is None:
        history = spark.createDataFrame([], "vehicle_id long, id long, timestamp timestamp_ntz, distance_covered float, fuel_consumed float")
    T.resume_seeds(history).write.parquet(f"{path}/{SEEDS}")


def add_steps(batch: DataFrame, batch_id: int, path: str) -> None:
    """Add the new steps of a micro-batch, then their sums; a replayed batch replaces its earlier attempt."""
    spark = batch.sparkSession
    seen = spark.read.parquet(f"{path}/{SEEN}").where(F.col(BATCH_COLUMN) < batch_id).drop(BATCH_COLUMN)
    fresh = new_steps(batch, seen)
    write_batch(fresh, batch_id, f"{path}/{STEPS}")
    written = spark.read.schema(fresh.schema).parquet(f"{path}/{STEPS}/{BATCH_COLUMN}={batch_id}")
    write_batch(_bitmaps(written), batch_id, f"{path}/{SEEN}")
    write_batch(_block_sums(written), batch_id, f"{path}/{SUMS}")


def current_totals(spark: SparkSession, path: str, capacity: float = TR.TANK_CAPACITY) -> DataFrame:
    """Distance, fuel burnt and fuel left after each step so far, up to each vehicle's empty tank.

    Steps count once their sums are written too, so a read during a micro-batch
    sees all of it or nothing.
    """
    sums = spark.read.parquet(f"{path}/{SUMS}")
    last = sums.agg(F.max(BATCH_COLUMN)).first()[0]
    complete = F.col(BATCH_COLUMN) <= last
    steps = spark.read.parquet(f"{path}/{STEPS}").where(complete).drop(BATCH_COLUMN)
    blocks = sums.where(complete).groupBy(*T.KEYS, BLOCK).agg(*[exact.total(F.col(name)).alias(name) for name in T.total_sums()])
    totals = blocked_running(
        T.step_metrics(steps), T.KEYS, ["seq"], None, T.total_sums(), keep_block=True, summary=blocks,
        per_key=spark.read.parquet(f"{path}/{SEEDS}"),
    )
    return T.until_tank_empty(T.resumed(totals), capacity).select(
        "vehicle_id",
        "seq",
        exact.value(F.col("distance_x")).alias("distance_covered"),
        exact.value(F.col("fuel_x")).alias("fuel_consumed"),
        exact.value(T.remaining_x(capacity)).alias("fuel_remaining"),
    )
