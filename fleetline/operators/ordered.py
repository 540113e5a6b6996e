"""Order-dependent operators that stay parallel when one key is hot.

A window partitioned by a key alone sends all of that key's rows to one task:
one vehicle holding a third of the data would run in a single task. These
operators split each key's ordered series into blocks (a bucket of the
ordering column), run the window inside (key, block), and carry each block's
summary forward with a window over the small per-block table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetline.functions import exact
from fleetline.session import ensure_checkpoint_dir

_BLOCK = "_block"

_COMBINE = {"sum": F.sum, "max": F.max, "min": F.min}


def _combined(kind: str, x: Column, window: WindowSpec | None = None) -> Column:
    if kind == "exact":
        return exact.total(x, window)
    return _COMBINE[kind](x) if window is None else _COMBINE[kind](x).over(window)


def _carry(kind: str, before: Column, running: Column) -> Column:
    if kind == "exact":
        return exact.plus(before, running)
    if kind == "sum":
        return F.coalesce(before, F.lit(0)) + running
    if kind == "max":
        return F.greatest(before, running)
    return F.least(before, running)


BLOCK = _BLOCK


def by_block(df: DataFrame, keys: Sequence[str], block: Column | None, dedup_on: Sequence[str] = ()) -> DataFrame:
    """Hash-partition rows by (keys, block) once; optionally drop repeats of (keys, dedup_on).

    ``dedup_on`` must determine the block (it includes the ordering column),
    so the dedup runs inside the existing partitioning without another shuffle.
    With ``block`` None the rows already carry ``_block`` from an earlier
    blocked operator (``keep_block``) and keep its partitioning: no shuffle.
    """
    if block is None:
        return df.dropDuplicates([*keys, _BLOCK, *dedup_on]) if dedup_on else df
    # A non-nullable block keeps the join from inferring an extra filter on one
    # side only, so both uses of the partitioned rows share one shuffle.
    d = df.withColumn(_BLOCK, F.coalesce(block.cast("bigint"), F.lit(0).cast("bigint"))).repartition(*keys, _BLOCK)
    if dedup_on:
        d = d.dropDuplicates([*keys, _BLOCK, *dedup_on])
    return d


def blocked_running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column | None,
    aggs: dict[str, tuple[str, Column]],
    dedup_on: Sequence[str] = (),
    keep_block: bool = False,
    summary: DataFrame | None = None,
    per_key: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates per key in ``order`` over this and all earlier rows.

    ``aggs`` maps an output name to ``(kind, expression)`` with kind ``sum``,
    ``max``, ``min`` or ``exact`` (a sum of doubles, see ``functions.exact``). ``block`` must be non-decreasing in ``order`` within a key
    (for instance ``seq div 65536``). Sums should be exact (``exact``, or of integers)
    so the result does not depend on how the work is split.

    The rows are shuffled once, by (key, block). Block summaries are aggregated
    inside that partitioning, carried forward by a window over the small
    per-block table, and joined back without moving the large side again.
    With ``keep_block`` the ``_block`` column stays for ``attach_per_key``.
    ``summary`` has the aggregates of each (key, block) where they are known already.
    The columns of ``per_key`` (a row for each key, or none) are added by way of the
    summaries, so the rows aren't read or moved again for them.
    """
    keys, order = list(keys), list(order)
    d = by_block(df, keys, block, dedup_on)
    if summary is None:
        summary = d.groupBy(*keys, _BLOCK).agg(*[_combined(k, e).alias(n) for n, (k, e) in aggs.items()])
    earlier = Window.partitionBy(*keys).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        *keys,
        _BLOCK,
        *[_combined(k, F.col(n), earlier).alias(f"_before_{n}") for n, (k, _) in aggs.items()],
    )
    if per_key is not None:
        carried = carried.join(per_key, keys, "left")
    upto = Window.partitionBy(*keys, _BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = d
    for n, (k, e) in aggs.items():
        out = out.withColumn(f"_run_{n}", _combined(k, e, upto))
    out = out.join(carried, on=[*keys, _BLOCK], how="inner")
    for n, (k, _) in aggs.items():
        out = out.withColumn(n, _carry(k, F.col(f"_before_{n}"), F.col(f"_run_{n}")))
    out = out.drop(*[f"_before_{n}" for n in aggs], *[f"_run_{n}" for n in aggs])
    return out if keep_block else out.drop(_BLOCK)


def attach_per_key(blocked: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join a per-key table to rows partitioned by (keys, ``_block``) without moving those rows.

    The per-key table is first spread over the key's blocks (a small table),
    so the join is on (keys, block) and a hot key is not sent to one task.
    """
    keys = list(keys)
    index = blocked.select(*keys, _BLOCK).distinct().join(per_key, keys, "left" if how == "left" else "inner")
    return blocked.join(index, [*keys, _BLOCK], how)


def blocked_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column | None,
    columns: Sequence[str],
    prefix: str = "prev_",
    dedup_on: Sequence[str] = (),
    keep_block: bool = False,
) -> DataFrame:
    """Add the immediately preceding row's ``columns`` per key in ``order``.

    The first row of a key gets nulls. ``block`` must be non-decreasing in
    ``order`` within a key; ``order`` must be unique within a key. Rows are
    shuffled once, by (key, block), as in ``blocked_running``.
    """
    keys, order, columns = list(keys), list(order), list(columns)
    d = by_block(df, keys, block, dedup_on)
    last = d.groupBy(*keys, _BLOCK).agg(F.max_by(F.struct(*columns), F.struct(*order)).alias("_last"))
    carried = last.select(
        *keys, _BLOCK, F.lag("_last").over(Window.partitionBy(*keys).orderBy(_BLOCK)).alias("_carry")
    )
    within = F.lag(F.struct(*columns)).over(Window.partitionBy(*keys, _BLOCK).orderBy(*order))
    out = d.withColumn("_within", within).join(carried, on=[*keys, _BLOCK], how="inner").withColumn(
        "_prev", F.when(F.col("_within").isNull(), F.col("_carry")).otherwise(F.col("_within"))
    )
    for c in columns:
        out = out.withColumn(prefix + c, F.col("_prev")[c])
    out = out.drop("_carry", "_prev", "_within")
    return out if keep_block else out.drop(_BLOCK)


def assign_ids(df: DataFrame, order: Sequence[str], start: Column | int = 0, name: str = "id") -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order`` without a global window.

    Rows are range-partitioned and sorted by ``order``, and each row takes its
    partition and position. Range bounds come from a sample whose input order
    is not fixed, so the partitioned rows are checkpointed (written below
    ``spark.checkpoint.dir``) before counting: the per-partition counts (one
    small row per partition) and the positions then come from the same data,
    and a lost executor cannot change the numbering. ``order`` should be
    unique for a stable numbering.
    """
    order = list(order)
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    ranged = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_pid", F.shiftright(F.col("_mid"), 33))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    base = start if isinstance(start, Column) else F.lit(start)
    # One row per partition: the offset table's size is bounded by the partition count.
    out = ranged.join(F.broadcast(offsets), "_pid").withColumn(
        name, (base + F.col("_off") + F.col("_pos") + F.lit(1)).cast("bigint")
    )
    return out.drop("_mid", "_pid", "_pos", "_off")
