"""A table fed by a stream, one idempotent Parquet partition per micro-batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

BATCH_COLUMN = "batch_id"


def write_batch(batch: DataFrame, batch_id: int, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch as partition ``batch_id=N`` of the table at ``path``.

    Only that partition is replaced, so a batch replayed after a failure or a
    restart overwrites its own earlier attempt instead of adding rows twice.
    The table is created by the first batch.
    """
    batch.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def table_stream_append(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                        name: str | None = None):
    """Append every micro-batch of ``stream`` to the table at ``path``; returns the query."""
    w = stream.writeStream.foreachBatch(lambda b, i: write_batch(b, i, path)).option(
        "checkpointLocation", checkpoint
    )
    if name:
        w = w.queryName(name)
    return w.trigger(**(trigger or {"processingTime": "15 seconds"})).start()


def read_stream_table(spark: SparkSession, path: str) -> DataFrame:
    """The table's rows without the batch partition column."""
    return spark.read.parquet(path).drop(BATCH_COLUMN)


def changelog_stream(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Keep an aggregate's current result as a change log at ``path``.

    The aggregation runs in update mode: each micro-batch writes only the
    groups it changed, as partition ``batch_id=N`` (replayed batches overwrite
    their own partition). ``read_latest`` gives the current table.
    """
    w = (
        stream.writeStream.outputMode("update")
        .foreachBatch(lambda b, i: write_batch(b, i, path))
        .option("checkpointLocation", checkpoint)
    )
    return w.trigger(**(trigger or {"processingTime": "15 seconds"})).start()


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The latest version of each key in a change log written by ``changelog_stream``.

    One partial aggregate per key: the row of the highest batch id wins.
    """
    from pyspark.sql import functions as F

    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])
