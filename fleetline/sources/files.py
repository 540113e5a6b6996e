"""File and console outputs of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

MAX_RECORDS_PER_FILE = 100_000
#: Headerless CSV that keeps text as it is: blanks at its ends, quotes, line breaks, and empty text apart from null.
CSV = {
    "header": "false",
    "quoteAll": "true",
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_sink(df: DataFrame, path: str, checkpoint: str, max_records: int = MAX_RECORDS_PER_FILE,
             writers: int | None = None, trigger: dict | None = None, name: str | None = None):
    """Append each micro-batch as headerless CSV, at most ``max_records`` rows per file.

    The file sink commits each batch in its own log, so a restart on the same
    checkpoint neither loses nor repeats rows. ``writers`` coalesces the final
    stage (one writer reproduces single-file output; it serialises the write).
    """
    out = df.coalesce(writers) if writers else df
    w = (
        out.writeStream.format("csv")
        .outputMode("append")
        .options(**CSV)
        .option("maxRecordsPerFile", max_records)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "15 seconds"}))
    )
    if name:
        w = w.queryName(name)
    return w.start(path)


def read_csv_output(spark, path: str, schema) -> DataFrame:
    """Read back a headerless CSV output (a file-sink folder or one partition per micro-batch)."""
    df = spark.read.schema(schema).options(**CSV, multiLine="true").csv(path)
    return df.drop("batch_id") if "batch_id" in df.columns else df


def console_sink(df: DataFrame, truncate: bool = False, trigger: dict | None = None):
    """Print a batch result, or start printing each micro-batch of a stream."""
    if not df.isStreaming:
        df.show(truncate=truncate)
        return None
    w = df.writeStream.format("console").option("truncate", str(truncate).lower())
    return w.trigger(**(trigger or {"processingTime": "15 seconds"})).start()
