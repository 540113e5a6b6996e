"""Streams over several micro-batches: old messages count, failures surface, clean tables stay readable."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetline import schemas
from fleetline.plans import trips
from fleetline.streaming import jobs as J
from fleetline.streaming.etl import EtlRun


def test_messages_days_out_of_order_are_kept(spark, workdir):
    day = dt.datetime(2031, 5, 9)
    for n in range(4):  # each file is two days older than the one before
        rows = [(b"1", b"{}", "t", 0, 10 * n + i % 5, day - dt.timedelta(days=2 * n), 0) for i in range(6)]
        spark.createDataFrame(rows, schemas.MESSAGE).coalesce(1).write.mode("append").parquet(f"{workdir}/in")
    source = spark.readStream.schema(schemas.MESSAGE).option("maxFilesPerTrigger", 1).parquet(f"{workdir}/in")
    J.dedup_stream(source, f"{workdir}/out", f"{workdir}/ck", trigger={"availableNow": True}).awaitTermination()
    assert spark.read.parquet(f"{workdir}/out").count() == 20


def test_a_failing_output_is_reported_while_others_run(spark, workdir):
    rate = spark.readStream.format("rate").load()
    good = rate.writeStream.format("noop").option("checkpointLocation", f"{workdir}/a").start()
    broken = rate.select(F.raise_error(F.lit("broken")).cast("string").alias("x"))
    bad = broken.writeStream.format("noop").option("checkpointLocation", f"{workdir}/b").start()
    with pytest.raises(RuntimeError, match="output bad failed"):
        EtlRun({"good": good, "bad": bad}).await_all(timeout=60)
    assert not good.isActive


def test_quarantine_of_clean_steps_is_empty(spark, workdir):
    steps = spark.createDataFrame([(1, 1, 50.0, 10.0)], "vehicle_id long, seq long, engine_speed double, time_elapsed double")
    steps.write.parquet(f"{workdir}/trip_steps.parquet")
    assert trips.trip_step_quarantine(spark, workdir).count() == 0
