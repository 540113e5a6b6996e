"""The truck reading ETL as a set of checkpointed streaming queries."""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetline.operators import messages as MO
from fleetline.operators import transforms as TF
from fleetline.sources.files import CSV, MAX_RECORDS_PER_FILE, csv_sink
from fleetline.sources.table_sink import BATCH_COLUMN
from fleetline.sources.tables import make_folder
from fleetline.streaming.self_join import self_join_stream

TRIGGER = {"processingTime": "15 seconds"}

# Output folders of the ETL and their columns.
OUTPUTS = {
    "scaled_speed": ["speed_doubled"],
    "enriched_readings": ["timestamp", "distance_covered", "engine_speed", "fuel_consumed", "speed_doubled"],
    "distance_ratio": ["distance_engine_ratio"],
    "derived_union": ["speed_doubled", "distance_engine_ratio"],
    "fast_self_join": ["timestamp", "distance_covered", "engine_speed"],
}
TABLE_OUTPUT = "decoded_table"


@dataclass
class EtlRun:
    """Handles of a running ETL: one streaming query per output."""

    queries: dict[str, StreamingQuery] = field(default_factory=dict)

    def await_all(self, timeout: float | None = None) -> None:
        """Wait until every query ends, or for ``timeout`` seconds; stop all and raise as soon as one fails."""
        end = None if timeout is None else time.monotonic() + timeout
        while True:
            active = any(q.isActive for q in self.queries.values())
            for name, q in self.queries.items():
                err = None if q.isActive else q.exception()
                if err is not None:
                    self.stop()
                    raise RuntimeError(f"output {name} failed: {err}")
            if not active or (end is not None and time.monotonic() >= end):
                return
            time.sleep(0.2)

    def progress(self) -> dict[str, dict | None]:
        return {n: q.lastProgress for n, q in self.queries.items()}

    def stop(self) -> None:
        for q in self.queries.values():
            if q.isActive:
                q.stop()


def derived_outputs(readings: DataFrame) -> dict[str, DataFrame]:
    """The outputs of the ETL that need one reading at a time."""
    return {
        "scaled_speed": TF.scale_speed(readings).select("speed_doubled"),
        "enriched_readings": TF.scale_speed(readings),
        "distance_ratio": TF.distance_speed_ratio(readings).select("distance_engine_ratio"),
        "derived_union": TF.derived_union(readings),
    }


def multi_output_etl(messages: DataFrame, root: str, trigger: dict | None = None,
                     max_records: int = MAX_RECORDS_PER_FILE, writers: int | None = None) -> EtlRun:
    """Start the ETL: one table of decoded readings and five headerless CSV folders under ``root``.

    One query decodes the messages into the table; the others read that table as
    their stream, so each message is parsed once. Every output has its own
    checkpoint under ``root/_checkpoints``: it resumes where it stopped and can be
    rebuilt alone.
    """
    spark, trigger = messages.sparkSession, trigger or TRIGGER
    table, run = f"{root}/{TABLE_OUTPUT}", EtlRun()
    make_folder(spark, table)
    decoded = MO.decode_readings(messages, keep=())
    first = incremental_ingest(decoded, table, f"{root}/_checkpoints/{TABLE_OUTPUT}", trigger)
    run.queries[TABLE_OUTPUT] = first
    if "availableNow" in trigger or "once" in trigger:  # a run that ends: the others read what this one has written
        first.awaitTermination()
    readings = spark.readStream.schema(decoded.schema).parquet(table)
    for name, df in derived_outputs(readings).items():
        run.queries[name] = csv_sink(
            df, f"{root}/{name}", f"{root}/_checkpoints/{name}", max_records, writers, trigger
        )

    def write_pairs(pairs: DataFrame, batch_id: int) -> None:
        out = pairs.coalesce(writers) if writers else pairs
        out = out.write.mode("overwrite").options(**CSV).option("maxRecordsPerFile", max_records)
        out.csv(f"{root}/fast_self_join/{BATCH_COLUMN}={batch_id}")

    run.queries["fast_self_join"] = self_join_stream(
        readings, f"{root}/_readings_seen", f"{root}/_checkpoints/fast_self_join", write_pairs, trigger
    )
    return run


def incremental_ingest(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                       fmt: str = "parquet", output_mode: str = "append") -> StreamingQuery:
    """Write only new input on each trigger, resuming from ``checkpoint`` after a restart."""
    return (
        stream.writeStream.format(fmt)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or TRIGGER))
        .start(path)
    )
