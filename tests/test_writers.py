"""What the writing jobs leave behind: positions of published messages, new tables, second runs."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetline import schemas
from fleetline.operators.messages import dedup_messages
from fleetline.plans import history
from fleetline.sources.files import console_sink
from fleetline.sources.messages import message_sink
from fleetline.sources.tables import read_table
from fleetline.streaming.etl import incremental_ingest
from fleetline.streaming.state import _bitmaps, new_steps
from tests.conftest import data_dir

ONCE = {"availableNow": True}


def test_messages_published_from_a_stream_have_positions(spark, workdir):
    for n in range(3):
        rows = spark.range(5).select(F.lit(b"1").alias("key"), F.lit(f"{n}").cast("binary").alias("value"))
        rows.coalesce(1).write.mode("append").parquet(f"{workdir}/in")
    stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(f"{workdir}/in")
    message_sink(stream, "T", path=f"{workdir}/topic", checkpoint=f"{workdir}/ck", trigger=ONCE).awaitTermination()
    topic = spark.read.schema(schemas.MESSAGE).parquet(f"{workdir}/topic")
    assert dedup_messages(topic).count() == 15
    assert topic.where("timestamp is null or topic != 'T'").count() == 0


def test_first_append_creates_the_history(spark, workdir):
    read_table(spark, data_dir("sf0.001"), "truck_messages").write.parquet(f"{workdir}/truck_messages.parquet")
    added = history.history_append(spark, workdir, target=f"{workdir}/truck_history.parquet").agg(F.min("id"), F.max("id"), F.count("id"))
    assert added.first()[0] == 1 and added.first()[1] == added.first()[2]
    assert read_table(spark, workdir, "truck_history").count() == added.first()[2]


def test_second_runs_replace_an_export_and_repair_nothing(spark):
    root = data_dir("odd")
    stored = read_table(spark, root, "truck_history").count()
    for _ in range(2):
        assert history.history_export_by_day(spark, root).agg(F.sum("rows")).first()[0] == stored
    missing = history.history_repair(spark, root).count()
    again = history.history_repair(spark, root)
    assert again.count() == missing > 0
    folder = history.job_folder(spark, "history_repair", root)
    assert spark.read.parquet(f"{folder}/truck_history").count() == missing


def test_ingest_continues_where_it_stopped(spark, workdir):
    for n in range(3):
        spark.range(10 * n, 10 * n + 10).coalesce(1).write.mode("append").parquet(f"{workdir}/in")
        stream = spark.readStream.schema("id long").parquet(f"{workdir}/in")
        incremental_ingest(stream, f"{workdir}/out", f"{workdir}/ck", ONCE).awaitTermination()
        assert sorted(r.id for r in spark.read.parquet(f"{workdir}/out").collect()) == list(range(10 * n + 10))


def test_console_shows_whole_values(spark, capsys):
    console_sink(spark.createDataFrame([("x" * 50,)], "text string"))
    assert "x" * 50 in capsys.readouterr().out


def test_steps_seen_take_one_bit_each(spark):
    def steps(rows):
        return rows.select(F.lit(1).cast("long").alias("vehicle_id"), F.col("id").alias("seq"), F.lit(1.0).alias("engine_speed"), F.lit(1.0).alias("time_elapsed"))

    seen = _bitmaps(steps(spark.range(-5, 1_000_000, 2)))
    assert seen.agg(F.sum(F.octet_length("_bits"))).first()[0] < 1_000_000
    fresh = new_steps(steps(spark.range(-6, 70_000)), seen).select("seq").toPandas()["seq"]
    assert sorted(fresh) == list(range(-6, 70_000, 2))
