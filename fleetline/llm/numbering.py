"""Numbers for rows: one for each row of a table, or gapless within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetline.llm.storage import written


def number_rows(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a different number in column ``name`` for each row.

    The numbers are written with the rows, so they are the same whenever the result is read.
    """
    return written(df.withColumn(name, F.monotonically_increasing_id()), "numbered-rows")


def number_within(df: DataFrame, key: str, order: str, name: str) -> DataFrame:
    """``df`` with column ``name``: 0, 1, 2, ... within each value of ``key``.

    Rows are numbered inside (task, key), where a group is never larger than one
    task's share, and shifted by the counts of the tasks before. The rows are
    written first, so a task that runs again can't deal them differently. A null
    key is a group of its own; ties in ``order`` are numbered in any order.
    """
    parts = written(df.withColumn("_part", F.spark_partition_id()), "numbering")
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        parts.groupBy("_part", key)
        .agg(F.count("*").alias("_n"))
        .select(
            F.col("_part").alias("_p"),
            F.col(key).alias("_k"),
            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"),
        )
    )
    inside = F.row_number().over(Window.partitionBy("_part", key).orderBy(order)) - 1
    return (
        parts.withColumn("_inside", inside)
        .join(shifts, (F.col("_part") == F.col("_p")) & F.col(key).eqNullSafe(F.col("_k")))
        .withColumn(name, (F.col("_inside") + F.col("_shift")).cast("long"))
        .drop("_part", "_inside", "_p", "_k", "_shift")
    )
