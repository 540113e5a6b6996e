"""Which numbered rows have come before: one bit for each, in tables that any number of tasks share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bitmaps(rows: DataFrame, keys: Sequence[str], number: str) -> DataFrame:
    """The numbers of each key that are here: 4 KB for 32,768 of them before compression."""
    buckets = rows.groupBy(*keys, F.bitmap_bucket_number(number).alias("_bucket"))
    return buckets.agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("_bits"))


def unseen(rows: DataFrame, seen: DataFrame, keys: Sequence[str], number: str) -> DataFrame:
    """The rows whose number is in none of the bitmaps ``seen``; only buckets that ``rows`` touch are read."""
    bucket = [*keys, "_bucket"]
    rows = rows.withColumn("_bucket", F.bitmap_bucket_number(number))
    touched = rows.select(*bucket).distinct()
    earlier = seen.join(touched, bucket, "left_semi").groupBy(*bucket).agg(F.bitmap_or_agg("_bits").alias("_bits"))
    place = F.bitmap_bit_position(number)
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    known = F.getbit(byte, (place % 8).cast("int")) == 1
    return rows.join(earlier, bucket, "left").where(F.col("_bits").isNull() | ~known).drop("_bucket", "_bits")
