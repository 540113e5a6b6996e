"""Ids for appends that run at the same time and know nothing of each other."""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.operators.ordered import assign_ids
from fleetline.sources.tables import create_new, exists, make_folder

RANGE = 1 << 20  # ids that one reservation holds


def reserve(spark: SparkSession, folder: str, above: int, ids: int, size: int = RANGE) -> list[int]:
    """The first ids of as many ranges of ``size`` as ``ids`` ids need, all higher than ``above``.

    A range belongs to whoever creates the file of its number in ``folder``. One
    that is reserved and not used, for instance before a failure, stays a gap.
    """
    make_folder(spark, folder)
    first, reach = above // size + 1, 1

    def free(ahead: int) -> bool:
        return not exists(spark, f"{folder}/{first + ahead}")

    while not free(reach):
        reach *= 2
    number, got = first + bisect_left(range(reach), True, key=free), []
    while len(got) * size < ids:
        if create_new(spark, f"{folder}/{number}"):
            got.append(number * size)
        number += 1
    return got


def with_reserved_ids(rows: DataFrame, order: list[str], folder: str, above: int, size: int = RANGE) -> DataFrame:
    """Add an ``id`` that no other append gets, rising in ``order``."""
    placed = assign_ids(rows, order, start=-1, name="_place")
    count = placed.agg(F.max("_place")).first()[0]
    starts = reserve(rows.sparkSession, folder, above, 0 if count is None else count + 1, size)
    return placed.withColumn("id", _nth(starts, size)).drop("_place")


def _nth(starts: list[int], size: int) -> Column:
    place = F.col("_place")
    ranges = F.array(*[F.lit(start).cast("long") for start in starts]) if starts else F.array().cast("array<long>")
    return F.get(ranges, F.floor(place / size).cast("int")) + place % size
