"""Streams replayed file by file equal the batch results, and restarts add nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fleetline.functions import exact
from fleetline.operators import messages as MO
from fleetline.operators import trip as T
from fleetline.sources.files import read_csv_output
from fleetline.sources.messages import message_source
from fleetline.sources.table_sink import read_stream_table
from fleetline.streaming import etl
from fleetline.streaming import jobs as J
from tests.compare import assert_same_rows
from tests.conftest import data_dir

ONCE = {"availableNow": True}


def _land(df, folder, name, column, bounds):
    """Write ``df`` as one Parquet file per range of ``column`` under ``folder``, in order."""
    paths = []
    for i, (lo, hi) in enumerate(bounds):
        part = df.where((F.col(column) >= lo) & (F.col(column) < hi))
        path = os.path.join(folder, f"part{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(spark, src_paths, landing):
    """Move prepared files into the landing folder one run at a time (new files only)."""
    os.makedirs(landing, exist_ok=True)
    for p in src_paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing, f"{os.path.basename(p)}-{f}"))


def _run(q):
    q.awaitTermination()
    assert q.exception() is None, q.exception()


def test_etl_restart_adds_nothing(spark, workdir):
    msgs = spark.read.parquet(f"{data_dir('sf0.01')}/truck_messages.parquet")
    parts = _land(msgs, f"{workdir}/prep", "truck_messages", "offset", [(0, 1000), (1000, 10**12)])
    landing, out = f"{workdir}/landing", f"{workdir}/out"
    _stage(spark, parts[:1], landing)
    etl.multi_output_etl(message_source(spark, path=landing, files_per_trigger=1), out, trigger=ONCE).await_all()
    _stage(spark, parts[1:], landing)
    etl.multi_output_etl(message_source(spark, path=landing, files_per_trigger=1), out, trigger=ONCE).await_all()
    etl.multi_output_etl(message_source(spark, path=landing), out, trigger=ONCE).await_all()
    n = msgs.count()
    schema = "timestamp string, distance_covered double, engine_speed double, fuel_consumed double, speed_doubled double"
    enriched = read_csv_output(spark, f"{out}/enriched_readings", schema)
    assert enriched.count() == n
    assert read_csv_output(spark, f"{out}/derived_union", "a double, b double").count() == 2 * n
    assert read_stream_table(spark, f"{out}/decoded_table").count() == n
    batch_join = MO.decode_readings(msgs, keep=())
    from fleetline.operators.transforms import fast_self_join

    want = fast_self_join(batch_join).toPandas()
    got = read_csv_output(spark, f"{out}/fast_self_join", "timestamp string, distance_covered double, engine_speed double")
    assert_same_rows(got.toPandas(), want)


def test_dedup_stream_equals_batch(spark, workdir):
    msgs = spark.read.parquet(f"{data_dir('sf0.01')}/truck_messages.parquet")
    parts = _land(msgs, f"{workdir}/prep", "truck_messages", "offset", [(0, 500), (500, 1500), (1500, 10**12)])
    landing = f"{workdir}/landing"
    _stage(spark, parts, landing)
    src = message_source(spark, path=landing, files_per_trigger=1)
    _run(J.dedup_stream(src, f"{workdir}/out", f"{workdir}/ck", trigger=ONCE))
    _run(J.dedup_stream(message_source(spark, path=landing), f"{workdir}/out", f"{workdir}/ck", trigger=ONCE))
    got = spark.read.parquet(f"{workdir}/out")
    assert got.count() == MO.dedup_messages(msgs).count()
    assert got.select("topic", "partition", "offset").distinct().count() == got.count()


def test_trip_totals_stream_equals_batch_and_resumes(spark, workdir):
    root = data_dir("sf0.01")
    steps = spark.read.parquet(f"{root}/trip_steps.parquet")
    history = spark.read.parquet(f"{root}/truck_history.parquet")
    parts = _land(steps, f"{workdir}/prep", "trip_steps", "seq", [(0, 3000), (3000, 7000), (7000, 10**12)])
    landing, out, ck = f"{workdir}/landing", f"{workdir}/out", f"{workdir}/ck"
    schema = steps.schema
    _stage(spark, parts[:2], landing)
    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    _run(J.trip_totals_stream(src, history, out, ck, ONCE))
    _stage(spark, parts[2:], landing)
    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    _run(J.trip_totals_stream(src, history, out, ck, ONCE))
    got = J.read_trip_totals(spark, out).toPandas()
    kept = T.until_tank_empty(T.resume_totals(T.running_totals(steps), history))
    want = kept.select(
        "vehicle_id", "seq", exact.value(F.col("distance_x")).alias("distance_covered"),
        exact.value(F.col("fuel_x")).alias("fuel_consumed"), exact.value(T.remaining_x()).alias("fuel_remaining"),
    ).toPandas()
    assert_same_rows(got[list(want.columns)], want, rel=1e-12, abs_=1e-9)


def test_fit_on_stream_raises(spark):
    from fleetline.operators import ml as ML

    src = spark.readStream.schema("vehicle_id bigint, seq bigint, engine_speed double, time_elapsed double").parquet(
        data_dir("sf0.01")
    )
    with pytest.raises(ValueError):
        ML.fit_classifier(src)


def test_changelog_aggregate_equals_batch_across_batches(spark, workdir):
    from fleetline.operators import stats as S
    from fleetline.sources.table_sink import read_latest

    msgs = spark.read.parquet(f"{data_dir('sf0.01')}/truck_messages.parquet")
    parts = _land(msgs, f"{workdir}/prep", "truck_messages", "offset", [(0, 700), (700, 1400), (1400, 10**12)])
    landing = f"{workdir}/landing"
    _stage(spark, parts, landing)
    src = message_source(spark, path=landing, files_per_trigger=1)
    _run(J.speed_per_minute_stream(src, f"{workdir}/out", f"{workdir}/ck", ONCE))
    log = spark.read.parquet(f"{workdir}/out")
    assert log.select("batch_id").distinct().count() == 3
    got = read_latest(spark, f"{workdir}/out", ["vehicle_id", "minute"]).toPandas()
    want = S.speed_per_minute(MO.keyed_readings(msgs)).toPandas()
    assert_same_rows(got[list(want.columns)], want)


def test_trip_totals_stream_places_out_of_order_steps(spark, workdir):
    root = data_dir("sf0.01")
    steps = spark.read.parquet(f"{root}/trip_steps.parquet")
    history = spark.read.parquet(f"{root}/truck_history.parquet")
    # Files cut by a hash of the step, so every micro-batch mixes early and late steps.
    mixed = steps.withColumn("_f", F.pmod(F.xxhash64("vehicle_id", "seq"), F.lit(4)))
    parts = _land(mixed, f"{workdir}/prep", "trip_steps", "_f", [(0, 1), (1, 2), (2, 3), (3, 4)])
    landing, out, ck = f"{workdir}/landing", f"{workdir}/out", f"{workdir}/ck"
    _stage(spark, parts, landing)
    src = spark.readStream.schema(steps.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    _run(J.trip_totals_stream(src, history, out, ck, ONCE))
    got = J.read_trip_totals(spark, out).toPandas()
    kept = T.until_tank_empty(T.resume_totals(T.running_totals(steps), history))
    want = kept.select(
        "vehicle_id", "seq", exact.value(F.col("distance_x")).alias("distance_covered"),
        exact.value(F.col("fuel_x")).alias("fuel_consumed"), exact.value(T.remaining_x()).alias("fuel_remaining"),
    ).toPandas()
    assert spark.read.parquet(f"{out}/steps").where("batch_id >= 0").select("batch_id").distinct().count() == 4
    assert_same_rows(got[list(want.columns)], want, rel=1e-12, abs_=1e-9)


def test_etl_outputs_keep_text_as_it_is(spark, workdir):
    import json

    from fleetline.schemas import MESSAGE

    # Time texts made up for the test, deliberately awkward.
    texts = [" a ", "", "line\nbreak", 'quo"te', "com,ma", "back\\slash", "é", None]
    rows = [(b"1", json.dumps({"timestamp": t, "engine_speed": 90}).encode(), "t", 0, i, None, 0) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, MESSAGE).write.parquet(f"{workdir}/topic")
    etl.multi_output_etl(message_source(spark, path=f"{workdir}/topic"), f"{workdir}/out", trigger=ONCE).await_all()
    schema = "timestamp string, distance_covered double, engine_speed double"
    enriched = read_csv_output(spark, f"{workdir}/out/enriched_readings", f"{schema}, fuel_consumed double, speed_doubled double")
    assert {(r.timestamp, r.distance_covered, r.engine_speed) for r in enriched.collect()} == {(t, None, 90.0) for t in texts}
    joined = read_csv_output(spark, f"{workdir}/out/fast_self_join", schema)
    assert {r.timestamp for r in joined.collect()} == set(texts[:-1])
