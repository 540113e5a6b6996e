"""Stateless enrichments of decoded truck readings, plus the fast-reading self-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.functions import trip as TR
from fleetline.functions.messages import encode_json
from fleetline.functions.time import payload_time_utc


def project(df: DataFrame, *columns: str) -> DataFrame:
    """Keep the named columns, in that order."""
    return df.select(*columns)


def scale_speed(df: DataFrame, factor: float = TR.SPEED_SCALE) -> DataFrame:
    """Add ``speed_doubled``: the speed times ``factor`` (1.2; the name is historical)."""
    return df.withColumn("speed_doubled", TR.scaled_speed("engine_speed", factor))


def distance_speed_ratio(df: DataFrame) -> DataFrame:
    """Add ``distance_engine_ratio``: distance over speed, null where the speed is zero or null."""
    return df.withColumn("distance_engine_ratio", TR.distance_speed_ratio())


def speed_filter(df: DataFrame, threshold: float = TR.FAST_SPEED) -> DataFrame:
    """Keep readings whose speed is strictly above ``threshold``; null speeds are dropped."""
    return df.where(F.col("engine_speed") > F.lit(float(threshold)))


def derived_union(df: DataFrame, by_name: bool = False, factor: float = TR.SPEED_SCALE) -> DataFrame:
    """Two rows per reading: (scaled speed, ratio) and then the ratio row.

    The union matches columns by position, so the ratio row carries the ratio
    under ``speed_doubled`` too. With ``by_name`` the ratio row leaves
    ``speed_doubled`` null instead. Duplicates are kept.
    """
    speed, ratio = F.col("speed_doubled"), F.col("distance_engine_ratio")
    first = F.lit(None).cast("double") if by_name else ratio
    rows = [F.struct(c.alias("speed_doubled"), ratio.alias("distance_engine_ratio")) for c in (speed, first)]
    both = df.select(
        TR.scaled_speed("engine_speed", factor).alias("speed_doubled"),
        TR.distance_speed_ratio().alias("distance_engine_ratio"),
    )
    return both.select(F.inline(F.array(*rows)))


def fast_self_join(
    df: DataFrame,
    threshold: float = TR.FAST_SPEED,
    on: Sequence[str] = ("timestamp",),
    watermark: str | None = None,
) -> DataFrame:
    """Join each fast reading to every reading (fast or not) with equal ``on`` values.

    Returns the ``on`` columns, the fast side's ``distance_covered`` and the other
    side's ``engine_speed``. A group of ``n`` rows with ``f`` fast gives ``f * n``
    rows; null join values never match. With ``watermark`` (a delay such as
    ``"10 minutes"``) both sides of a stream also match on the parsed event time,
    which lets Spark drop join state older than the watermark; rows later than
    the watermark are dropped.
    """
    on = list(on)
    left = speed_filter(df, threshold).select(*on, "distance_covered")
    right = df.select(*on, "engine_speed")
    cond = [left[c] == right[c] for c in on]
    if watermark:
        left = left.withColumn("_event", payload_time_utc("timestamp")).withWatermark("_event", watermark)
        right = right.withColumn("_event", payload_time_utc("timestamp")).withWatermark("_event", watermark)
        cond = [left[c] == right[c] for c in on] + [left["_event"] == right["_event"]]
    joined = left.alias("l").join(right.alias("r"), on=cond, how="inner")
    return joined.select(*[F.col(f"l.{c}").alias(c) for c in on], F.col("l.distance_covered"), F.col("r.engine_speed"))


def round_measures(df: DataFrame, columns: Sequence[str], digits: int = 2) -> DataFrame:
    """Round ``columns`` half to even to ``digits`` places as NumPy does (1.015 gives 1.01).

    Running totals keep their exact values; round only what is emitted.
    """
    out = df
    for c in columns:
        out = out.withColumn(c, TR.round_half_even(c, digits))
    return out


def encode_message(df: DataFrame, columns: Sequence[str], key: str | None = None) -> DataFrame:
    """Rows as message ``value`` bytes: UTF-8 JSON of ``columns``, absent (null) fields left out.

    With ``key`` the message key is that column as text.
    """
    value = encode_json(*columns).alias("value")
    if key:
        return df.select(F.col(key).cast("string").cast("binary").alias("key"), value)
    return df.select(value)
