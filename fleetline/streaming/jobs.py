"""Streaming jobs over topics and landing folders, each with its own checkpoint."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetline.functions import messages as M
from fleetline.functions import time as TM
from fleetline.operators import messages as MO
from fleetline.operators import ml as ML
from fleetline.operators import sensors as SN
from fleetline.operators import stats as S
from fleetline.operators import transforms as TF
from fleetline.sources.table_sink import changelog_stream, read_latest, write_batch
from fleetline.streaming.state import add_steps, current_totals, start_totals

TRIGGER = {"processingTime": "15 seconds"}
#: Every topic position is remembered. A watermark would bound that state, but Spark then also
#: discards messages that are older than it, redelivered or not.
DEDUP_WATERMARK = None


def _start(df: DataFrame, path: str, checkpoint: str, trigger: dict | None, mode: str = "append") -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or TRIGGER))
        .start(path)
    )


def _start_state_table(df: DataFrame, path: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Keep an aggregate's result at ``path`` as a change log (see ``changelog_stream``)."""
    return changelog_stream(df, path, checkpoint, trigger or TRIGGER)


def dedup_stream(messages: DataFrame, path: str, checkpoint: str, watermark: str | None = DEDUP_WATERMARK,
                 trigger: dict | None = None) -> StreamingQuery:
    """Write each topic position once to ``path``; a restart adds no row already written."""
    return _start(MO.dedup_messages(messages, watermark), path, checkpoint, trigger)


def phone_decode_stream(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write decoded phone readings (device, broker time, nine values) to ``path``."""
    return _start(SN.decode_phone(messages), path, checkpoint, trigger)


def device_motion_stream(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                         watermark: str | None = DEDUP_WATERMARK) -> StreamingQuery:
    """Keep the per-device, per-minute motion table at ``path`` up to date (a change log).

    Every message counts in its minute however late it comes, unless a
    ``watermark`` bounds the state that recognises redelivered copies: messages
    older than that are lost.
    """
    m = messages.where(F.col("key").isNotNull())
    m = MO.dedup_messages(m, watermark) if watermark else m.dropDuplicates(MO.POSITION)
    agg = SN.motion_per_minute(SN.decode_phone_with_position(m))
    return _start_state_table(agg, path, checkpoint, trigger)


def speed_per_minute_stream(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                            watermark: str | None = DEDUP_WATERMARK) -> StreamingQuery:
    """Keep the per-vehicle, per-minute speed table at ``path`` up to date, late readings included.

    A ``watermark`` bounds the state that recognises redelivered copies, and loses older messages.
    """
    readings = MO.keyed_readings(messages, watermark=watermark)
    return _start_state_table(S.speed_per_minute(readings), path, checkpoint, trigger)


def latest_message_stream(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep a per-vehicle table of the most recent reading by payload time at ``path``.

    Copies of a message cannot change a maximum, so no dedup state is needed.
    """
    d = MO.with_decoded(messages, "partition", "offset", F.col("timestamp").alias("broker_ts"), "key").select(
        "partition",
        "offset",
        "broker_ts",
        M.key_to_id("key").alias("vehicle_id"),
        TM.payload_time_utc(F.col("_r")["timestamp"]).alias("payload_ts"),
        F.col("_r.distance_covered"),
        F.col("_r.engine_speed"),
        F.col("_r.fuel_consumed"),
    ).where(F.col("vehicle_id").isNotNull() & F.col("payload_ts").isNotNull())
    return _start_state_table(S.latest_per_vehicle(d), path, checkpoint, trigger)


def watermarked_self_join_stream(messages: DataFrame, path: str, checkpoint: str, watermark: str = "10 minutes",
                                 trigger: dict | None = None) -> StreamingQuery:
    """Self-join of fast readings on timestamp text and event time, with bounded join state."""
    decoded = MO.decode_readings(messages, keep=(), filtered=True)
    return _start(TF.fast_self_join(decoded, watermark=watermark), path, checkpoint, trigger)


def trip_totals_stream(steps: DataFrame, history: DataFrame | None, path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep each vehicle's trip totals below ``path``; ``read_trip_totals`` gives the current ones.

    Totals resume from the last rows of ``history`` as it is at the first start.
    Steps may come in any order, days late or repeated.
    """
    start_totals(steps.sparkSession, history, path)
    w = steps.writeStream.foreachBatch(lambda b, i: add_steps(b, i, path))
    return w.option("checkpointLocation", checkpoint).trigger(**(trigger or TRIGGER)).start()


def read_trip_totals(spark, path: str) -> DataFrame:
    """Current trip totals: one row per step before its vehicle's tank ran empty."""
    return current_totals(spark, path)


def score_stream(steps: DataFrame, model: PipelineModel, path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Score a stream of trip steps with a saved model into a change log at ``path``.

    A score depends only on its step, so repeated steps are not tracked in
    streaming state: each micro-batch's scores go to their own partition and
    ``read_scores`` keeps one row per (vehicle_id, seq).
    """
    rows = ML.training_rows(steps, distinct=False)
    scored = ML.score(rows, model).select("vehicle_id", "seq", "label", "prediction", "probability")
    w = scored.writeStream.foreachBatch(lambda b, i: write_batch(b, i, path)).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or TRIGGER)).start()


def read_scores(spark, path: str) -> DataFrame:
    """One score per (vehicle_id, seq) from a change log written by ``score_stream``."""
    return read_latest(spark, path, ["vehicle_id", "seq"])
