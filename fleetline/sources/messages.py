"""Message topics: the Kafka source and sink, and their offline Parquet form.

With ``servers`` the real Kafka connector is used (it must be on the
classpath). Without it, a folder of Parquet files holding Spark's
message-source columns stands in for the topic, so jobs and tests run offline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline import schemas
from fleetline.sources.tables import is_folder

POLL_TIMEOUT_MS = 512  # consumer poll timeout of the streaming ETL


def source_options(topic: str, servers: str, start: str = "earliest", fail_on_loss: bool = False,
                   max_offsets: int | None = None, poll_ms: int | None = POLL_TIMEOUT_MS) -> dict[str, str]:
    """Kafka source options: subscribe to ``topic`` from ``start``, optionally tolerating lost offsets."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": start,
        "failOnDataLoss": str(fail_on_loss).lower(),
    }
    if poll_ms is not None:
        opts["kafkaConsumer.pollTimeoutMs"] = str(poll_ms)
    if max_offsets is not None:
        opts["maxOffsetsPerTrigger"] = str(max_offsets)
    return opts


def sink_options(topic: str, servers: str) -> dict[str, str]:
    """Kafka sink options: every replica acknowledges, five retries, lz4 batches."""
    return {
        "kafka.bootstrap.servers": servers,
        "topic": topic,
        "kafka.acks": "all",
        "kafka.retries": "5",
        "kafka.compression.type": "lz4",
    }


def message_source(spark: SparkSession, topic: str | None = None, servers: str | None = None,
                   path: str | None = None, start: str = "earliest", fail_on_loss: bool = False,
                   max_offsets: int | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of messages with Spark's message-source columns.

    Reads ``topic`` from Kafka when ``servers`` is given, else the Parquet
    message files under ``path``.
    """
    if servers:
        opts = source_options(topic, servers, start, fail_on_loss, max_offsets)
        return spark.readStream.format("kafka").options(**opts).load()
    reader = spark.readStream.schema(schemas.MESSAGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def as_messages(df: DataFrame, key, value, topic: str) -> DataFrame:
    """Shape rows into topic messages: binary ``key`` and ``value`` plus the topic name."""
    k = key if not isinstance(key, str) else F.col(key)
    v = value if not isinstance(value, str) else F.col(value)
    return df.select(k.cast("binary").alias("key"), v.cast("binary").alias("value"), F.lit(topic).alias("topic"))


def publish(messages: DataFrame, topic: str, servers: str | None = None, path: str | None = None) -> None:
    """Publish a batch of ``key``/``value`` messages to ``topic`` (Kafka) or append them under ``path``.

    Delivery to Kafka is at-least-once. Under ``path`` messages get what a broker
    would add: a time, and offsets above those already there, with gaps.
    """
    if servers:
        messages.write.format("kafka").options(**sink_options(topic, servers)).save()
        return
    last = None
    if is_folder(messages.sparkSession, path):
        last = messages.sparkSession.read.schema(schemas.MESSAGE).parquet(path).agg(F.max("offset")).first()[0]
    messages.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        F.lit(0).alias("partition"),
        (F.monotonically_increasing_id() + F.lit(0 if last is None else last + 1)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    ).write.mode("append").parquet(path)


def publish_stream(messages: DataFrame, topic: str, checkpoint: str, servers: str | None = None,
                   path: str | None = None, trigger: dict | None = None):
    """Publish a stream of messages; returns the running query.

    Delivery is at-least-once: a micro-batch that is replayed after a failure may be published again.
    """
    w = messages.writeStream.option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or {"processingTime": "15 seconds"}))
    if servers:
        return w.format("kafka").options(**sink_options(topic, servers)).start()
    return w.foreachBatch(lambda batch, _: publish(batch, topic, path=path)).start()


def message_sink(df: DataFrame, topic: str, servers: str | None = None, path: str | None = None,
                 checkpoint: str | None = None, trigger: dict | None = None):
    """Publish ``key``/``value`` rows of a batch or a stream to ``topic``; streams need a checkpoint."""
    if df.isStreaming:
        return publish_stream(df, topic, checkpoint, servers, path, trigger)
    publish(df, topic, servers, path)
    return None
