"""Trip totals per vehicle: distance, fuel, tank level and resume seeds.

Steps are deduplicated on (vehicle_id, seq). Running totals are exact
sums (see ``functions.exact``) computed with ``blocked_running``, so one
vehicle's long series is spread over blocks of ``seq`` instead of one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetline.functions import exact
from fleetline.functions import trip as TR
from fleetline.operators.ordered import BLOCK, attach_per_key, blocked_running

KEYS = ["vehicle_id"]
RUN = [*KEYS, "run_id"]
SEQ_BLOCK = 1 << 16  # seq values per block of a vehicle's running totals


def distinct_steps(steps: DataFrame) -> DataFrame:
    """One row per (vehicle_id, seq); repeated rows are exact copies."""
    return steps.dropDuplicates(["vehicle_id", "seq"])


def step_metrics(steps: DataFrame) -> DataFrame:
    """Add ``step_distance`` (km), ``fuel_rate`` (litres per km) and ``step_fuel`` (litres)."""
    return steps.select(
        *steps.columns,
        TR.step_distance().alias("step_distance"),
        TR.fuel_rate().alias("fuel_rate"),
        TR.step_fuel().alias("step_fuel"),
    )


def seq_block(span: int = SEQ_BLOCK) -> Column:
    return F.floor(F.col("seq") / F.lit(span))


def total_sums() -> dict[str, tuple[str, Column]]:
    """The running totals over ``step_metrics``, as ``blocked_running`` takes them."""
    return {
        "total_distance_x": ("exact", exact.parts(F.col("step_distance"))),
        "total_fuel_x": ("exact", exact.parts(F.col("step_fuel"))),
    }


def running_totals(
    steps: DataFrame, span: int = SEQ_BLOCK, elapsed: bool = False, seeds: DataFrame | None = None
) -> DataFrame:
    """Distinct steps with exact running ``total_distance_x`` and ``total_fuel_x`` per vehicle.

    A null step adds zero; negative steps count as given. With ``elapsed`` also
    ``total_elapsed_x``, the running sum of ``time_elapsed``; with ``seeds`` also what
    ``resume_totals`` adds, without another pass over the steps. The rows keep the
    ``_block`` column and their (vehicle, block) partitioning, so per-vehicle
    tables are attached with ``attach_per_key`` without a hot-key shuffle.
    """
    m = step_metrics(steps)
    aggs = total_sums()
    if elapsed:
        aggs["total_elapsed_x"] = ("exact", exact.parts(F.col("time_elapsed")))
    totals = blocked_running(m, KEYS, ["seq"], seq_block(span), aggs, dedup_on=["seq"], keep_block=True, per_key=seeds)
    return totals if seeds is None else resumed(totals)


def remaining_x(capacity: float = TR.TANK_CAPACITY) -> Column:
    """Exact fuel left: capacity minus the fuel burnt so far in this run."""
    return exact.minus(exact.parts(F.lit(float(capacity))), F.col("total_fuel_x"))


def _dry(capacity: float) -> Column:
    return exact.value(remaining_x(capacity)) <= 0


def first_dry_step(totals: DataFrame, capacity: float = TR.TANK_CAPACITY, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per vehicle that runs dry, ``dry_seq``: the first step leaving no fuel (partial aggregate)."""
    return totals.where(_dry(capacity)).groupBy(*keys).agg(F.min("seq").alias("dry_seq"))


def _dry_index(totals: DataFrame, capacity: float, keys: Sequence[str] = KEYS) -> DataFrame:
    """(vehicle, block, dry_seq) for every block from a vehicle's dry step to its last block.

    One partial aggregate over the totals gives the dry step, its block and the
    vehicle's last block; the blocks in between come from ``sequence``, so the
    index needs no second pass over the steps. Earlier blocks need no entry:
    their steps all come before the dry step.
    """
    dry = _dry(capacity)
    per_vehicle = totals.groupBy(*keys).agg(
        F.min(F.when(dry, F.col("seq"))).alias("dry_seq"),
        F.min_by(F.col(BLOCK), F.when(dry, F.col("seq"))).alias("_dry_block"),
        F.max(BLOCK).alias("_last_block"),
    )
    return per_vehicle.where(F.col("dry_seq").isNotNull()).select(
        *keys, F.explode(F.sequence("_dry_block", "_last_block")).alias(BLOCK), "dry_seq"
    )


def until_tank_empty(totals: DataFrame, capacity: float = TR.TANK_CAPACITY, keys: Sequence[str] = KEYS) -> DataFrame:
    """Keep steps before the first dry step of each vehicle (or run, by ``keys``); the stop is permanent.

    The dry step reaches the steps through a (vehicle, block) index, so a hot
    vehicle's steps are not gathered into one task.
    """
    if BLOCK in totals.columns:
        kept = totals.join(_dry_index(totals, capacity, keys), [*keys, BLOCK], "left")
    else:
        kept = totals.join(first_dry_step(totals, capacity, keys), list(keys), "left")
    return kept.where(F.col("dry_seq").isNull() | (F.col("seq") < F.col("dry_seq"))).drop("dry_seq")


def _attach(totals: DataFrame, per_vehicle: DataFrame, how: str) -> DataFrame:
    if BLOCK in totals.columns:
        return attach_per_key(totals, per_vehicle, KEYS, how)
    return totals.join(per_vehicle, KEYS, how)


def vehicles_out_of_fuel(totals: DataFrame, capacity: float = TR.TANK_CAPACITY) -> DataFrame:
    """Vehicles whose tank runs dry: first dry step, steps kept before it, distance by then.

    One aggregate per vehicle: the dry step is the least seq with no fuel left,
    and the steps before it are those whose running minimum of fuel left is
    still positive.
    """
    dry = _dry(capacity)
    per_vehicle = totals.groupBy(*KEYS).agg(F.min(F.when(dry, F.col("seq"))).alias("dry_seq"))
    flagged = totals.join(per_vehicle.where("dry_seq is not null"), KEYS, "inner") if BLOCK not in totals.columns \
        else totals.join(_dry_index(totals, capacity), [*KEYS, BLOCK], "left")
    before = flagged.where(F.col("dry_seq").isNull() | (F.col("seq") < F.col("dry_seq")))
    agg = before.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("steps_kept"), F.max_by("total_distance_x", "seq").alias("_d")
    )
    return per_vehicle.where("dry_seq is not null").join(agg, KEYS, "left").select(
        *KEYS,
        "dry_seq",
        F.coalesce("steps_kept", F.lit(0)).cast("bigint").alias("steps_kept"),
        F.coalesce(exact.value(F.col("_d")), F.lit(0.0)).alias("distance_before"),
    )


def latest_per_key(df: DataFrame, keys=KEYS, order: str = "id") -> DataFrame:
    """Per key, its row with the greatest ``order`` (a partial aggregate, safe for hot keys)."""
    others = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order)).alias("_row")).select(
        *keys, *[F.col("_row")[c].alias(c) for c in others]
    )


def resume_seeds(history: DataFrame) -> DataFrame:
    """Per vehicle, distance and fuel of its highest-id stored row, widened to exact numbers.

    Null parts give zero. ``seed_time`` is that row's timestamp.
    """
    last = latest_per_key(history.select("vehicle_id", "id", "timestamp", "distance_covered", "fuel_consumed"))
    return last.select(
        "vehicle_id",
        exact.parts(F.col("distance_covered").cast("double")).alias("seed_distance_x"),
        exact.parts(F.col("fuel_consumed").cast("double")).alias("seed_fuel_x"),
        F.col("timestamp").alias("seed_time"),
    )


def resume_totals(totals: DataFrame, history: DataFrame) -> DataFrame:
    """Totals continued from each vehicle's last stored record (zero without one).

    Adds ``distance_x`` and ``fuel_x`` (seed plus running total) and
    ``seed_time``; the tank level ignores the seed (the tank is refilled).
    """
    return resumed(_attach(totals, resume_seeds(history), "left"))


def resumed(totals: DataFrame) -> DataFrame:
    """Totals that carry the columns of ``resume_seeds``, continued from them."""
    return (
        totals.withColumn("distance_x", exact.plus(F.col("seed_distance_x"), F.col("total_distance_x")))
        .withColumn("fuel_x", exact.plus(F.col("seed_fuel_x"), F.col("total_fuel_x")))
        .drop("seed_distance_x", "seed_fuel_x")
    )


def totals_within_runs(steps: DataFrame, capacity: float = TR.TANK_CAPACITY, span: int = SEQ_BLOCK) -> DataFrame:
    """The steps of each run before its tank is empty, with exact totals since the run began.

    Every run starts with a full tank, also when the one before ended early.
    """
    totals = blocked_running(step_metrics(steps), RUN, ["seq"], seq_block(span), total_sums(), dedup_on=["seq"], keep_block=True)
    return until_tank_empty(totals, capacity, RUN).drop(BLOCK)


def run_starts(totals: DataFrame, seeds: DataFrame) -> DataFrame:
    """Per run, ``distance_start_x`` and ``fuel_start_x``: the rounded totals that the vehicle's run before ended with.

    The first run continues from ``seeds`` (see ``resume_seeds``). Rounded totals stay rounded
    when rounded sums are added, so the runs needn't be computed one after the other.
    The window is over runs, not steps: a vehicle has a few a week.
    """
    measures = {"distance": "total_distance_x", "fuel": "total_fuel_x"}
    ends = totals.groupBy(*RUN).agg(F.max_by(F.struct(*measures.values()), "seq").alias("_end"))
    in_order = Window.partitionBy(*KEYS).orderBy("run_id")
    runs = ends.join(seeds, KEYS, "left").withColumn("_first", F.row_number().over(in_order) == 1)
    for name, total in measures.items():
        seed = F.when(F.col("_first"), F.col(f"seed_{name}_x"))
        runs = runs.withColumn(f"_{name}", exact.parts(exact.rounded(exact.plus(seed, F.col("_end")[total]))))
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    starts = [
        F.when(F.col("_first"), F.col(f"seed_{name}_x")).otherwise(exact.total(F.col(f"_{name}"), before)).alias(f"{name}_start_x")
        for name in measures
    ]
    return runs.select(*RUN, *starts)


def late_steps(arrivals: DataFrame, slack: int = 100, span: int = SEQ_BLOCK) -> DataFrame:
    """Steps whose first delivery came more than ``slack`` seq units behind the vehicle's newest step.

    ``arrivals`` has every delivery with its place ``arrival`` in the order of
    delivery. ``sealed_seq`` is the newest seq by then, less the slack.
    """
    block = F.floor(F.col("arrival") / F.lit(span))
    newest = blocked_running(arrivals, KEYS, ["arrival"], block, {"_newest": ("max", F.col("seq"))})
    first = newest.groupBy(*KEYS, "seq").agg(F.min("arrival").alias("arrival"), F.min("_newest").alias("_newest"))
    sealed = F.col("_newest") - F.lit(slack)
    return first.where(F.col("seq") < sealed).select(*KEYS, "seq", "arrival", sealed.alias("sealed_seq"))


def vehicle_summary(steps: DataFrame) -> DataFrame:
    """Per vehicle over distinct steps: counts, distance, fuel, economy and top speed."""
    m = step_metrics(distinct_steps(steps))
    incomplete = F.col("engine_speed").isNull() | F.col("time_elapsed").isNull()
    agg = m.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("steps"),
        F.count(F.when(incomplete, F.lit(1))).alias("incomplete_steps"),
        exact.value(exact.total(exact.parts(F.col("step_distance")))).alias("_km"),
        exact.value(exact.total(exact.parts(F.col("step_fuel")))).alias("_l"),
        F.max("engine_speed").alias("max_speed"),
    )
    return agg.select(
        *KEYS,
        "steps",
        "incomplete_steps",
        F.col("_km").alias("total_distance"),
        F.col("_l").alias("total_fuel"),
        F.when(F.col("_km") > 0, F.col("_l") / F.col("_km") * F.lit(100.0)).alias(
            "litres_per_100km"
        ),
        "max_speed",
    )


def fuel_by_speed_band(steps: DataFrame, width: int = 10) -> DataFrame:
    """Fleet economy per speed band of ``width`` km/h over complete distinct steps."""
    m = step_metrics(distinct_steps(steps)).where(
        F.col("engine_speed").isNotNull() & F.col("time_elapsed").isNotNull()
    )
    band = (F.floor(F.col("engine_speed") / F.lit(width)) * F.lit(width)).cast("int")
    agg = m.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("steps"),
        exact.value(exact.total(exact.parts(F.col("step_distance")))).alias("_km"),
        exact.value(exact.total(exact.parts(F.col("step_fuel")))).alias("_l"),
    )
    return agg.select(
        "band",
        "steps",
        F.col("_km").alias("distance"),
        F.col("_l").alias("fuel"),
        F.when(F.col("_km") > 0, F.col("_l") / F.col("_km") * F.lit(100.0)).alias(
            "litres_per_100km"
        ),
    )


STEP_REASONS = ("null_speed", "null_elapsed", "negative_speed", "negative_elapsed")


def validate_steps(steps: DataFrame) -> DataFrame:
    """Distinct steps with ``reason``: null when the step passes every check."""
    s, e = F.col("engine_speed"), F.col("time_elapsed")
    reason = (
        F.when(s.isNull(), F.lit("null_speed"))
        .when(e.isNull(), F.lit("null_elapsed"))
        .when(s < 0, F.lit("negative_speed"))
        .when(e < 0, F.lit("negative_elapsed"))
    )
    return distinct_steps(steps).withColumn("reason", reason)


def correlation_per_vehicle(pairs: DataFrame, x: str, y: str) -> DataFrame:
    """Per vehicle: number of (x, y) pairs with both present and their Pearson correlation."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    px = F.when(both, F.col(x))
    py = F.when(both, F.col(y))
    agg = pairs.groupBy(*KEYS).agg(
        F.count(F.when(both, F.lit(1))).alias("pairs"),
        F.covar_samp(px, py).alias("_cov"),
        F.stddev_samp(px).alias("_sx"),
        F.stddev_samp(py).alias("_sy"),
    )
    denom = F.col("_sx") * F.col("_sy")
    corr = F.when((F.col("pairs") >= 2) & (denom > 0), F.col("_cov") / denom)
    return agg.select(*KEYS, "pairs", corr.alias("correlation"))
