"""Relational tables over JDBC: partitioned scans, appends and per-batch table sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_scan(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              num_partitions: int = 8, properties: dict | None = None, quote: str = '"') -> DataFrame:
    """Read ``table``; with ``partition_column`` the read is split into ``num_partitions`` ranges.

    The range bounds come from one ``min``/``max`` query on the table, which
    names the column with the database's identifier ``quote`` (ANSI ``"`` by default).
    """
    props = dict(properties or {})
    reader = spark.read.format("jdbc").option("url", url).options(**props)
    if not partition_column:
        return reader.option("dbtable", table).load()
    q = f"{quote}{partition_column}{quote}"
    bounds = (
        spark.read.format("jdbc").option("url", url).options(**props)
        .option("query", f"SELECT MIN({q}) AS lo, MAX({q}) AS hi FROM {table}")
        .load().first()
    )
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return reader.option("dbtable", table).load()
    return (
        reader.option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lo))
        .option("upperBound", str(int(hi) + 1))
        .option("numPartitions", num_partitions)
        .load()
    )


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None,
                column_types: str | None = None) -> None:
    """Append rows to ``table``, creating it when absent (``column_types`` sets its DDL types)."""
    w = df.write.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {}))
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.mode("append").save()


def jdbc_stream_append(stream: DataFrame, url: str, table: str, checkpoint: str,
                       properties: dict | None = None, trigger: dict | None = None):
    """Append each micro-batch of a stream to ``table`` with its ``batch_id``.

    A batch replayed after a failure is appended again (at-least-once); readers
    drop repeats by keeping one ``batch_id``'s rows once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        jdbc_append(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), url, table, properties)

    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"processingTime": "15 seconds"})).start()
