"""Jobs over trip steps: per-step arithmetic, running totals, tank stops, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetline.functions import exact
from fleetline.functions import trip as TR
from fleetline.operators import trip as T
from fleetline.session import run_folder
from fleetline.sources.tables import read_history, read_table


def _steps(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trip_steps")


def step_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct step: distance driven, fuel rate by speed and litres burnt."""
    m = T.step_metrics(T.distinct_steps(_steps(spark, root)))
    return m.select("vehicle_id", "seq", "step_distance", "fuel_rate", "step_fuel")


def running_distance(spark: SparkSession, root: str) -> DataFrame:
    """Odometer per vehicle: running sum of step distance in step order."""
    t = T.running_totals(_steps(spark, root))
    return t.select("vehicle_id", "seq", exact.value(F.col("total_distance_x")).alias("total_distance"))


def running_fuel(spark: SparkSession, root: str) -> DataFrame:
    """Fuel burnt so far per vehicle: running sum of step fuel in step order."""
    t = T.running_totals(_steps(spark, root))
    return t.select("vehicle_id", "seq", exact.value(F.col("total_fuel_x")).alias("total_fuel"))


def fuel_remaining(spark: SparkSession, root: str, capacity: float = TR.TANK_CAPACITY) -> DataFrame:
    """Fuel left in the tank after each step (may be zero or negative)."""
    t = T.running_totals(_steps(spark, root))
    return t.select("vehicle_id", "seq", exact.value(T.remaining_x(capacity)).alias("fuel_remaining"))


def until_tank_empty(spark: SparkSession, root: str, capacity: float = TR.TANK_CAPACITY) -> DataFrame:
    """Each vehicle's steps before the first one that leaves no fuel."""
    kept = T.until_tank_empty(T.running_totals(_steps(spark, root)), capacity)
    return kept.select(
        "vehicle_id", "seq", "engine_speed", "time_elapsed", exact.value(T.remaining_x(capacity)).alias("fuel_remaining")
    )


def vehicles_out_of_fuel(spark: SparkSession, root: str, capacity: float = TR.TANK_CAPACITY) -> DataFrame:
    """Vehicles that run the tank dry, the step where it happens and the distance before it."""
    return T.vehicles_out_of_fuel(T.running_totals(_steps(spark, root)), capacity)


def resume_totals(spark: SparkSession, root: str, capacity: float = TR.TANK_CAPACITY) -> DataFrame:
    """Totals continued from each vehicle's last stored record; the tank is refilled."""
    t = T.running_totals(_steps(spark, root), seeds=T.resume_seeds(read_history(spark, root)))
    return t.select(
        "vehicle_id",
        "seq",
        exact.value(F.col("distance_x")).alias("distance_covered"),
        exact.value(F.col("fuel_x")).alias("fuel_consumed"),
        exact.value(T.remaining_x(capacity)).alias("fuel_remaining"),
    )


def vehicle_trip_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-vehicle report: steps, incomplete steps, distance, fuel, economy, top speed."""
    return T.vehicle_summary(_steps(spark, root))


def top_fuel_consumers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` vehicles that burnt the most fuel (ties to the smaller id).

    ``orderBy(...).limit(k)`` plans a per-partition top-k and a final merge of
    at most ``k`` rows per partition; the rank is numbered over those k rows.
    """
    s = T.vehicle_summary(_steps(spark, root))
    top = s.orderBy(F.desc("total_fuel"), F.asc("vehicle_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("total_fuel"), F.asc("vehicle_id")))
    return top.select(rank.cast("int").alias("rank"), "vehicle_id", "total_fuel", "total_distance")


def fuel_by_speed_band(spark: SparkSession, root: str) -> DataFrame:
    """Fleet distance, litres and litres per 100 km for each 10 km/h speed band."""
    return T.fuel_by_speed_band(_steps(spark, root))


def trip_step_quarantine(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Split distinct steps into a clean output and a quarantine with the first failing reason.

    One pass writes both: ``outcome=clean`` holds passing steps unchanged and
    ``outcome=quarantine`` the failing ones with their reason. Returns the quarantine.
    """
    path = target or f"{run_folder(spark, 'trip_step_quarantine')}/steps"
    v = T.validate_steps(_steps(spark, root))
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    split = v.withColumn("outcome", outcome)
    split.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    q = spark.read.schema(split.schema).parquet(path).where("outcome = 'quarantine'")
    return q.select("vehicle_id", "seq", "engine_speed", "time_elapsed", "reason")


def _write_table(spark: SparkSession, df: DataFrame, job: str, target: str | None) -> DataFrame:
    path = target or f"{run_folder(spark, job)}/table"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def distance_time_correlation(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Per vehicle, Pearson correlation of cumulative distance with step duration, written as a table."""
    t = T.running_totals(_steps(spark, root)).withColumn("total_distance", exact.value(F.col("total_distance_x")))
    corr = T.correlation_per_vehicle(t, "total_distance", "time_elapsed")
    return _write_table(spark, corr, "distance_time_correlation", target)


def speed_time_correlation(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Per vehicle, Pearson correlation of speed with step duration, written as a table."""
    corr = T.correlation_per_vehicle(T.distinct_steps(_steps(spark, root)), "engine_speed", "time_elapsed")
    return _write_table(spark, corr, "speed_time_correlation", target)


# Reference SQL (DuckDB) over the same tables, used by the tests to check the jobs above.
# Doubles are written as 1e-2 and so on: in DuckDB 0.01 would be a decimal.
_DISTINCT_STEPS_SQL = """
WITH steps AS (SELECT DISTINCT vehicle_id, seq, engine_speed, time_elapsed FROM trip_steps),
metrics AS (
  SELECT *, time_elapsed / 3600 * engine_speed AS step_distance,
    CASE WHEN engine_speed <= 80 THEN 1e-2 WHEN engine_speed >= 200 THEN 1e-1
         ELSE 1e-2 + (engine_speed - 80) * 9e-2 / 120 END AS fuel_rate
  FROM steps
),
m AS (SELECT *, step_distance * fuel_rate AS step_fuel FROM metrics),
totals AS (
  SELECT *,
    sum(coalesce(CAST(step_distance AS DECIMAL(38,18)), 0)) OVER w AS total_distance_x,
    sum(coalesce(CAST(step_fuel AS DECIMAL(38,18)), 0)) OVER w AS total_fuel_x
  FROM m WINDOW w AS (PARTITION BY vehicle_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
"""

STEP_METRICS_SQL = _DISTINCT_STEPS_SQL + "SELECT vehicle_id, seq, step_distance, fuel_rate, step_fuel FROM m"

RUNNING_DISTANCE_SQL = _DISTINCT_STEPS_SQL + (
    "SELECT vehicle_id, seq, CAST(total_distance_x AS DOUBLE) AS total_distance FROM totals"
)

RUNNING_FUEL_SQL = _DISTINCT_STEPS_SQL + "SELECT vehicle_id, seq, CAST(total_fuel_x AS DOUBLE) AS total_fuel FROM totals"

FUEL_REMAINING_SQL = _DISTINCT_STEPS_SQL + (
    "SELECT vehicle_id, seq, CAST(600 - total_fuel_x AS DOUBLE) AS fuel_remaining FROM totals"
)

UNTIL_TANK_EMPTY_SQL = _DISTINCT_STEPS_SQL + """,
dry AS (SELECT vehicle_id, min(seq) AS dry_seq FROM totals WHERE 600 - total_fuel_x <= 0 GROUP BY vehicle_id)
SELECT t.vehicle_id, t.seq, t.engine_speed, t.time_elapsed, CAST(600 - t.total_fuel_x AS DOUBLE) AS fuel_remaining
FROM totals t LEFT JOIN dry d USING (vehicle_id)
WHERE d.dry_seq IS NULL OR t.seq < d.dry_seq
"""

VEHICLES_OUT_OF_FUEL_SQL = _DISTINCT_STEPS_SQL + """,
dry AS (SELECT vehicle_id, min(seq) AS dry_seq FROM totals WHERE 600 - total_fuel_x <= 0 GROUP BY vehicle_id)
SELECT d.vehicle_id, d.dry_seq,
  (SELECT count(*) FROM totals t WHERE t.vehicle_id = d.vehicle_id AND t.seq < d.dry_seq) AS steps_kept,
  coalesce((SELECT CAST(arg_max(t.total_distance_x, t.seq) AS DOUBLE) FROM totals t
            WHERE t.vehicle_id = d.vehicle_id AND t.seq < d.dry_seq), 0) AS distance_before
FROM dry d
"""

RESUME_TOTALS_SQL = _DISTINCT_STEPS_SQL + """,
seeds AS (
  SELECT vehicle_id, arg_max_null(distance_covered, id) AS sd, arg_max_null(fuel_consumed, id) AS sf
  FROM truck_history GROUP BY vehicle_id
)
SELECT t.vehicle_id, t.seq,
  CAST(coalesce(CAST(CAST(s.sd AS DOUBLE) AS DECIMAL(38,18)), 0) + t.total_distance_x AS DOUBLE) AS distance_covered,
  CAST(coalesce(CAST(CAST(s.sf AS DOUBLE) AS DECIMAL(38,18)), 0) + t.total_fuel_x AS DOUBLE) AS fuel_consumed,
  CAST(600 - t.total_fuel_x AS DOUBLE) AS fuel_remaining
FROM totals t LEFT JOIN seeds s USING (vehicle_id)
"""

VEHICLE_TRIP_SUMMARY_SQL = _DISTINCT_STEPS_SQL + """,
agg AS (
  SELECT vehicle_id, count(*) AS steps,
    count(*) FILTER (WHERE engine_speed IS NULL OR time_elapsed IS NULL) AS incomplete_steps,
    coalesce(sum(step_distance), 0) AS total_distance, coalesce(sum(step_fuel), 0) AS total_fuel,
    max(engine_speed) AS max_speed
  FROM m GROUP BY vehicle_id
)
SELECT vehicle_id, steps, incomplete_steps, total_distance, total_fuel,
  CASE WHEN total_distance > 0 THEN total_fuel / total_distance * 100 END AS litres_per_100km, max_speed
FROM agg
"""

TOP_FUEL_CONSUMERS_SQL = _DISTINCT_STEPS_SQL + """,
agg AS (
  SELECT vehicle_id, coalesce(sum(CAST(step_fuel AS DECIMAL(38,18))), 0) AS f,
    coalesce(sum(CAST(step_distance AS DECIMAL(38,18))), 0) AS d
  FROM m GROUP BY vehicle_id
)
SELECT CAST(row_number() OVER (ORDER BY f DESC, vehicle_id) AS INTEGER) AS rank, vehicle_id,
  CAST(f AS DOUBLE) AS total_fuel, CAST(d AS DOUBLE) AS total_distance
FROM agg ORDER BY f DESC, vehicle_id LIMIT 10
"""

FUEL_BY_SPEED_BAND_SQL = _DISTINCT_STEPS_SQL + """,
b AS (
  SELECT CAST(10 * floor(engine_speed / 10) AS INTEGER) AS band, count(*) AS steps,
    sum(step_distance) AS distance, sum(step_fuel) AS fuel
  FROM m WHERE engine_speed IS NOT NULL AND time_elapsed IS NOT NULL GROUP BY 1
)
SELECT band, steps, distance, fuel, CASE WHEN distance > 0 THEN fuel / distance * 100 END AS litres_per_100km FROM b
"""

TRIP_STEP_QUARANTINE_SQL = """
WITH steps AS (SELECT DISTINCT vehicle_id, seq, engine_speed, time_elapsed FROM trip_steps)
SELECT * FROM (
  SELECT vehicle_id, seq, engine_speed, time_elapsed,
    CASE WHEN engine_speed IS NULL THEN 'null_speed' WHEN time_elapsed IS NULL THEN 'null_elapsed'
         WHEN engine_speed < 0 THEN 'negative_speed' WHEN time_elapsed < 0 THEN 'negative_elapsed' END AS reason
  FROM steps
) WHERE reason IS NOT NULL
"""

_CORRELATION_SQL = """,
p AS (SELECT vehicle_id, {x} AS x, time_elapsed AS y, ({x} IS NOT NULL AND time_elapsed IS NOT NULL) AS ok FROM {src}),
agg AS (
  SELECT vehicle_id, count(*) FILTER (WHERE ok) AS pairs,
    covar_samp(x, y) FILTER (WHERE ok) AS c, stddev_samp(x) FILTER (WHERE ok) AS sx,
    stddev_samp(y) FILTER (WHERE ok) AS sy
  FROM p GROUP BY vehicle_id
)
SELECT vehicle_id, pairs, CASE WHEN pairs >= 2 AND sx * sy > 0 THEN c / (sx * sy) END AS correlation FROM agg
"""

SPEED_TIME_CORRELATION_SQL = _DISTINCT_STEPS_SQL + _CORRELATION_SQL.format(x="engine_speed", src="m")

DISTANCE_TIME_CORRELATION_SQL = _DISTINCT_STEPS_SQL + _CORRELATION_SQL.format(
    x="CAST(total_distance_x AS DOUBLE)", src="totals"
)
