"""Topics loaded into one stored history at the same time, each by a stream of its own.

The history is a table with a folder for every stream and micro-batch, so streams never
touch each other's files and a replayed micro-batch replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetline import schemas
from fleetline.operators import messages as MO
from fleetline.operators.history import HISTORY_COLUMNS, max_id
from fleetline.operators.seen import bitmaps, unseen
from fleetline.sources.ids import with_reserved_ids
from fleetline.sources.table_sink import BATCH_COLUMN, write_batch
from fleetline.sources.tables import exists, stream_landing
from fleetline.streaming.etl import TRIGGER, EtlRun

SOURCE = "source"  # partition column: the stream that a row came by
OLDER = "older"  # its value for the rows that the history began with
POSITION_TYPES = "topic string, partition int, offset long"
PARTITION = ["topic", "partition"]


def start_history(spark: SparkSession, older: DataFrame, path: str) -> None:
    """Create the history at ``path`` with the rows stored before; one that exists is left as it is."""
    folder = f"{path}/{SOURCE}={OLDER}"
    if exists(spark, f"{folder}/{BATCH_COLUMN}=0/_SUCCESS"):
        return
    unknown = [F.lit(None).cast(kind).alias(name) for name, kind in (f.split() for f in POSITION_TYPES.split(", "))]
    write_batch(older.select(*unknown, *HISTORY_COLUMNS), 0, folder)


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """The whole history; ``source`` tells by which stream a row came."""
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.HISTORY.fields)
    return spark.read.schema(f"{POSITION_TYPES}, {types}, {SOURCE} string, {BATCH_COLUMN} long").parquet(path).drop(BATCH_COLUMN)


def history_stream(messages: DataFrame, source: str, path: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a topic's readings to the history at ``path``, each message once however often it is delivered.

    The positions stored so far are bits of a table beside the history, not state in memory.
    """
    spark = messages.sparkSession
    above = max_id(read_ingested(spark, path).where(F.col(SOURCE) == OLDER))
    seen = f"{path}/_seen/{source}"
    write_batch(bitmaps(spark.createDataFrame([], POSITION_TYPES), PARTITION, "offset"), -1, seen)

    def add(batch: DataFrame, batch_id: int) -> None:
        earlier = batch.sparkSession.read.parquet(seen).where(F.col(BATCH_COLUMN) < batch_id).drop(BATCH_COLUMN)
        fresh = unseen(MO.storage_rows(batch), earlier, PARTITION, "offset")
        rows = with_reserved_ids(fresh, ["broker_ts", *MO.POSITION], f"{path}/_ids", above)
        write_batch(rows.select(*MO.POSITION, *HISTORY_COLUMNS), batch_id, f"{path}/{SOURCE}={source}")
        write_batch(bitmaps(rows, PARTITION, "offset"), batch_id, seen)

    w = messages.writeStream.foreachBatch(add).option("checkpointLocation", f"{path}/_checkpoints/{source}")
    return w.queryName(f"history of {source}").trigger(**(trigger or TRIGGER)).start()


def ingest_topics(spark: SparkSession, landings: dict[str, str], older: DataFrame, path: str, archive: str,
                  trigger: dict | None = None, files_per_trigger: int | None = None) -> EtlRun:
    """Start one stream for each landing folder of messages (by name); all append to the history at ``path``.

    Consumed files move to ``archive``. Each stream resumes from its own checkpoint.
    """
    start_history(spark, older, path)
    run = EtlRun()
    for name, folder in landings.items():
        messages = stream_landing(spark, folder, schemas.MESSAGE, f"{archive}/{name}", files_per_trigger)
        run.queries[name] = history_stream(messages, name, path, trigger)
    return run
