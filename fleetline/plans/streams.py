"""Streaming jobs run to completion over the tables read as streams.

Each job reads its input table as a stream, writes to a fresh folder below
the shared checkpoint root with ``availableNow`` (every file present is
processed, then the query stops), and returns the written output. Restarting
on the same folder resumes from the checkpoints without loss or repeats.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline import schemas
from fleetline.functions import exact
from fleetline.functions import trip as TR
from fleetline.functions.messages import reading_json
from fleetline.functions.time import storage_time, timestamp_text
from fleetline.operators import history as H
from fleetline.operators import ml as ML
from fleetline.operators import trip as T
from fleetline.operators.messages import decode_readings
from fleetline.plans import trips
from fleetline.plans.readings import DECODED_MESSAGES_SQL
from fleetline.session import run_folder
from fleetline.sources.dual import dual_write
from fleetline.sources.files import read_csv_output
from fleetline.sources.messages import as_messages, publish
from fleetline.sources.table_sink import read_latest, read_stream_table, table_stream_append
from fleetline.sources.tables import read_history, read_table, stream_table
from fleetline.streaming import etl
from fleetline.streaming import jobs as J

ONCE = {"availableNow": True}
TRUCK_TOPIC = "Truck-Data"
MAX_ELAPSED = 1e11  # seconds after which a reading has no time: past what a timestamp can say


def _finish(q) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def truck_stream_etl(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the six-output ETL over the truck topic; returns the enriched-readings output."""
    out = out or run_folder(spark, "truck_stream_etl")
    run = etl.multi_output_etl(stream_table(spark, root, "truck_messages"), out, trigger=ONCE)
    run.await_all()
    schema = ", ".join(
        f"{c} {'string' if c == 'timestamp' else 'double'}" for c in etl.OUTPUTS["enriched_readings"]
    )
    return read_csv_output(spark, f"{out}/enriched_readings", schema)


def truck_stream_to_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append every decoded truck message to a table, one micro-batch at a time; returns the table."""
    out = out or run_folder(spark, "truck_stream_to_table")
    decoded = decode_readings(stream_table(spark, root, "truck_messages"), keep=())
    _finish(table_stream_append(decoded, f"{out}/table", f"{out}/_checkpoint", ONCE))
    return read_stream_table(spark, f"{out}/table")


def truck_message_dedup_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Deduplicate the truck topic as a stream into a folder; returns the folder's rows."""
    out = out or run_folder(spark, "truck_message_dedup")
    _finish(J.dedup_stream(stream_table(spark, root, "truck_messages"), f"{out}/messages", f"{out}/_checkpoint",
                           trigger=ONCE))
    return spark.read.schema(schemas.MESSAGE).parquet(f"{out}/messages")


def phone_stream_decode(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decode the phone topic as a stream into a folder; returns the decoded readings."""
    out = out or run_folder(spark, "phone_stream_decode")
    _finish(J.phone_decode_stream(stream_table(spark, root, "phone_messages"), f"{out}/readings",
                                  f"{out}/_checkpoint", ONCE))
    return spark.read.parquet(f"{out}/readings")


def device_motion_per_minute(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per device and broker minute: messages and mean accelerometer magnitude, kept by a stream."""
    out = out or run_folder(spark, "device_motion_per_minute")
    _finish(J.device_motion_stream(stream_table(spark, root, "phone_messages"), f"{out}/motion",
                                   f"{out}/_checkpoint", ONCE))
    return read_latest(spark, f"{out}/motion", ["device_id", "minute"])


def speed_per_minute(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per vehicle and payload minute: readings, mean and top speed, kept by a stream."""
    out = out or run_folder(spark, "speed_per_minute")
    _finish(J.speed_per_minute_stream(stream_table(spark, root, "truck_messages"), f"{out}/speeds",
                                      f"{out}/_checkpoint", ONCE))
    return read_latest(spark, f"{out}/speeds", ["vehicle_id", "minute"])


def vehicle_latest_message(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-vehicle table of the most recent reading by payload time, kept by a stream."""
    out = out or run_folder(spark, "vehicle_latest_message")
    _finish(J.latest_message_stream(stream_table(spark, root, "truck_messages"), f"{out}/latest",
                                    f"{out}/_checkpoint", ONCE))
    return read_latest(spark, f"{out}/latest", ["vehicle_id"])


def fast_self_join_watermarked(spark: SparkSession, root: str, out: str | None = None,
                               watermark: str = "10 minutes") -> DataFrame:
    """Streaming self-join of fast readings with a watermark on parsed event time."""
    out = out or run_folder(spark, "fast_self_join_watermarked")
    _finish(J.watermarked_self_join_stream(stream_table(spark, root, "truck_messages"), f"{out}/pairs",
                                           f"{out}/_checkpoint", watermark, ONCE))
    return spark.read.parquet(f"{out}/pairs")


def stream_trip_totals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Trip totals carried across micro-batches, seeded from stored history."""
    out = out or run_folder(spark, "stream_trip_totals")
    q = J.trip_totals_stream(stream_table(spark, root, "trip_steps"), read_history(spark, root),
                             f"{out}/totals", f"{out}/_checkpoint", ONCE)
    _finish(q)
    return J.read_trip_totals(spark, f"{out}/totals")


def stream_trip_totals_late_steps(spark: SparkSession, root: str, out: str | None = None, slack: int = 100) -> DataFrame:
    """Steps delivered far behind their vehicle's newest one, from a log of deliveries kept by a stream."""
    out = out or run_folder(spark, "stream_trip_totals_late_steps")
    _finish(table_stream_append(stream_table(spark, root, "step_arrivals"), f"{out}/arrivals", f"{out}/_checkpoint", ONCE))
    return T.late_steps(read_stream_table(spark, f"{out}/arrivals"), slack)


def classifier_train_score(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit the logistic classifier on a batch snapshot, save it, and score the steps as a stream."""
    out = out or run_folder(spark, "classifier_train_score")
    model = ML.fit_classifier(ML.training_rows(read_table(spark, root, "trip_steps")), kind="logistic")
    model.write().save(f"{out}/model")
    saved = PipelineModel.load(f"{out}/model")
    _finish(J.score_stream(stream_table(spark, root, "trip_steps"), saved, f"{out}/scores",
                           f"{out}/_checkpoint", ONCE))
    return J.read_scores(spark, f"{out}/scores").select("vehicle_id", "seq", "label", "prediction", "probability")


def truck_reading_production(spark: SparkSession, root: str, out: str | None = None,
                             servers: str | None = None, capacity: float = TR.TANK_CAPACITY) -> DataFrame:
    """Turn trip steps into rounded cumulative readings, publish them and append them to history.

    Totals resume from each vehicle's last stored row (the tank is refilled),
    stop before the first step that empties the tank, and are rounded half to
    even to two places. A reading's time is its vehicle's last stored time (or
    the run's start time) plus the elapsed seconds so far. The batch is written
    once to a staging table; the topic and the history are both fed from it.
    """
    out = out or run_folder(spark, "truck_reading_production")
    history = read_history(spark, root)
    totals = T.running_totals(read_table(spark, root, "trip_steps"), elapsed=True, seeds=T.resume_seeds(history))
    kept = T.until_tank_empty(totals, capacity)
    start = F.coalesce(F.col("seed_time"), F.localtimestamp())
    elapsed = F.when(F.abs(exact.value(F.col("total_elapsed_x"))) < MAX_ELAPSED, F.col("total_elapsed_x.fine"))
    micros = (elapsed * F.lit(1_000_000)).cast("decimal(38,0)").cast("bigint")
    stamp = F.timestamp_add("MICROSECOND", micros, start)
    readings = kept.select(
        "vehicle_id",
        "seq",
        stamp.alias("_ts"),
        exact.rounded(F.col("distance_x")).alias("distance_covered"),
        TR.round_half_even("engine_speed").alias("engine_speed"),
        exact.rounded(F.col("fuel_x")).alias("fuel_consumed"),
    )
    staged = f"{out}/_staged"
    readings.write.mode("errorifexists").parquet(staged)
    return _publish_and_store(spark.read.parquet(staged), ["vehicle_id", "seq"], history, out, servers)


def _publish_and_store(batch: DataFrame, order: list[str], history: DataFrame, out: str, servers: str | None) -> DataFrame:
    """Feed the truck topic and the history from the same stored readings; returns them with their time as text."""

    def to_topic(rows: DataFrame) -> None:
        msgs = as_messages(rows, F.col("vehicle_id").cast("string"),
                           reading_json("_ts", "distance_covered", "engine_speed", "fuel_consumed"), TRUCK_TOPIC)
        publish(msgs, TRUCK_TOPIC, servers, f"{out}/truck_topic")

    def to_table(rows: DataFrame) -> None:
        stored = rows.select(
            *order,
            storage_time(timestamp_text("_ts")).alias("timestamp"),
            *[F.col(c).cast("float").alias(c) for c in schemas.MEASURES],
        )
        H.history_append(history, stored, order).write.mode("append").parquet(f"{out}/truck_history")

    dual_write(batch, to_topic, to_table, stored=True)
    return batch.select(*order, timestamp_text("_ts").alias("timestamp"), *schemas.MEASURES)


def truck_run_production(spark: SparkSession, root: str, out: str | None = None, servers: str | None = None,
                         capacity: float = TR.TANK_CAPACITY) -> DataFrame:
    """Turn the timed steps of successive runs into readings, publish them and append them to history.

    Each run starts with a full tank and continues the totals of the vehicle's last
    reading, or of the stored history before its first. Readings bear the time of their step.
    """
    out = out or run_folder(spark, "truck_run_production")
    history = read_history(spark, root)
    T.totals_within_runs(read_table(spark, root, "timed_steps"), capacity).write.parquet(f"{out}/_totals")
    totals = spark.read.parquet(f"{out}/_totals")
    readings = totals.join(T.run_starts(totals, T.resume_seeds(history)), T.RUN).select(
        *T.RUN,
        "seq",
        F.col("step_time").alias("_ts"),
        exact.rounded(exact.plus(F.col("distance_start_x"), F.col("total_distance_x"))).alias("distance_covered"),
        TR.round_half_even("engine_speed").alias("engine_speed"),
        exact.rounded(exact.plus(F.col("fuel_start_x"), F.col("total_fuel_x"))).alias("fuel_consumed"),
    )
    readings.write.parquet(f"{out}/_staged")
    return _publish_and_store(spark.read.parquet(f"{out}/_staged"), [*T.RUN, "seq"], history, out, servers)


# Reference SQL (DuckDB) over the same tables, used by the tests to check the stream jobs above.
TRUCK_STREAM_ETL_SQL = DECODED_MESSAGES_SQL + (
    "SELECT ts_text AS timestamp, distance_covered, engine_speed, fuel_consumed, "
    "engine_speed * 1.2e0 AS speed_doubled FROM decoded"
)

TRUCK_STREAM_TO_TABLE_SQL = DECODED_MESSAGES_SQL + (
    "SELECT ts_text AS timestamp, distance_covered, engine_speed, fuel_consumed FROM decoded"
)

TRUCK_MESSAGE_DEDUP_SQL = (
    'SELECT key, value, topic, partition, "offset", timestamp, "timestampType" '
    'FROM (SELECT DISTINCT ON (topic, partition, "offset") * FROM truck_messages)'
)

STREAM_TRIP_TOTALS_LATE_STEPS_SQL = """
WITH d AS (
  SELECT *, max(seq) OVER (PARTITION BY vehicle_id ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 100
    AS sealed_seq FROM step_arrivals
),
first AS (SELECT DISTINCT ON (vehicle_id, seq) * FROM d ORDER BY vehicle_id, seq, arrival)
SELECT vehicle_id, seq, arrival, sealed_seq FROM first WHERE seq < sealed_seq
"""

STREAM_TRIP_TOTALS_SQL = trips.RESUME_TOTALS_SQL.replace(
    "FROM totals t LEFT JOIN seeds s USING (vehicle_id)",
    """FROM totals t LEFT JOIN seeds s USING (vehicle_id)
LEFT JOIN (SELECT vehicle_id, min(seq) AS dry_seq FROM totals WHERE 600 - total_fuel_x <= 0 GROUP BY vehicle_id) d
  USING (vehicle_id)
WHERE d.dry_seq IS NULL OR t.seq < d.dry_seq""",
)
