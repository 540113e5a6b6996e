"""Tables fed by streams, and the options of message topics."""

from __future__ import annotations

from fleetline.sources.messages import sink_options, source_options
from fleetline.sources.table_sink import read_stream_table, table_stream_append


def test_table_sink_replay_adds_nothing(spark, workdir):
    from fleetline.sources.table_sink import write_batch

    df = spark.createDataFrame([(1,), (2,)], "x int")
    write_batch(df, 0, f"{workdir}/t")
    write_batch(df, 0, f"{workdir}/t")  # the same batch replayed
    write_batch(df.limit(1), 1, f"{workdir}/t")
    assert read_stream_table(spark, f"{workdir}/t").count() == 3
    assert table_stream_append is not None


def test_option_maps():
    src = source_options("Truck-Data", "broker:9092")
    assert src["subscribe"] == "Truck-Data" and src["startingOffsets"] == "earliest"
    assert src["failOnDataLoss"] == "false"
    sink = sink_options("Truck-Data", "broker:9092")
    assert (sink["kafka.acks"], sink["kafka.retries"], sink["kafka.compression.type"]) == ("all", "5", "lz4")


def test_stream_table_reads_a_folder_of_files(spark, workdir):
    from fleetline.sources.tables import stream_table

    root = f"{workdir}/tables"
    spark.range(0, 50).selectExpr("id AS vehicle_id").repartition(3).write.parquet(f"{root}/trip_steps.parquet")
    q = (stream_table(spark, root, "trip_steps", files_per_trigger=1).writeStream.format("parquet")
         .option("checkpointLocation", f"{workdir}/ck").trigger(availableNow=True).start(f"{workdir}/out"))
    q.awaitTermination()
    assert spark.read.parquet(f"{workdir}/out").count() == 50
