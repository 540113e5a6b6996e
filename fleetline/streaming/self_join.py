"""The self-join of fast readings on a stream, without streaming state.

Readings that came before are rows of a table, not of an operator's state, so
memory doesn't grow and readings match however late they come. A micro-batch adds
the pairs that its own readings take part in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetline.functions import trip as TR
from fleetline.functions.time import payload_time_local
from fleetline.operators.transforms import speed_filter
from fleetline.sources.table_sink import BATCH_COLUMN, write_batch

#: Columns of the readings that the join needs; ``_day`` lets a micro-batch read just the days that it touches.
SEEN = "timestamp string, distance_covered double, engine_speed double, _day date"


def new_pairs(batch: DataFrame, batch_id: int, seen: str, threshold: float = TR.FAST_SPEED) -> DataFrame:
    """The pairs of ``fast_self_join`` that the readings of this micro-batch add to those of earlier ones.

    The readings are stored in the table at ``seen``. A replayed micro-batch
    replaces its own rows there and doesn't see later ones.
    """
    spark = batch.sparkSession
    day = F.coalesce(F.to_date(payload_time_local("timestamp")), F.date_from_unix_date(F.lit(0)))
    rows = batch.where("timestamp is not null").select("timestamp", "distance_covered", "engine_speed", day.alias("_day"))
    write_batch(rows, batch_id, seen, partition_by=["_day"])
    stored = spark.read.schema(f"{SEEN}, {BATCH_COLUMN} long").parquet(seen)
    new, old = stored.where(F.col(BATCH_COLUMN) == batch_id), stored.where(F.col(BATCH_COLUMN) < batch_id)

    def pairs(fast: DataFrame, others: DataFrame) -> DataFrame:
        left = speed_filter(fast, threshold).select("_day", "timestamp", "distance_covered")
        right = others.select("_day", "timestamp", "engine_speed")
        return left.join(right, ["_day", "timestamp"]).drop("_day")

    return pairs(new, old).union(pairs(new, new)).union(pairs(old, new))


def self_join_stream(readings: DataFrame, seen: str, checkpoint: str, write: Callable[[DataFrame, int], None],
                     trigger: dict | None = None, threshold: float = TR.FAST_SPEED) -> StreamingQuery:
    """Give each micro-batch's new pairs to ``write``, which must replace what an earlier attempt wrote."""

    def add(batch: DataFrame, batch_id: int) -> None:
        write(new_pairs(batch, batch_id, seen, threshold), batch_id)

    w = readings.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"processingTime": "15 seconds"})).start()
