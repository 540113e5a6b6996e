"""Parquet tables of the telemetry workload, one file or folder per table."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetline import schemas

TABLE_SCHEMAS = {
    "truck_messages": schemas.MESSAGE,
    "phone_messages": schemas.MESSAGE,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored readings; none where the history has not been created yet."""
    path = table_path(root, "truck_history")
    return spark.read.parquet(path) if exists(spark, path) else spark.createDataFrame([], schemas.HISTORY)


def stream_table(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of its files, the offline form of a topic or a landing folder.

    Every file below ``root`` matching ``<name>.parquet`` (a single file, or the
    files of a folder of that name) enters as it appears.
    """
    path = table_path(root, name)
    schema = read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def stream_landing(spark: SparkSession, folder: str, schema: StructType, archive: str,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet files that land in ``folder`` as a stream, each once.

    Files move to ``archive`` (outside ``folder``) when the micro-batch after theirs begins, so
    listing the folder stays cheap however long the stream runs.
    """
    reader = spark.readStream.schema(schema).option("cleanSource", "archive").option("sourceArchiveDir", archive)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _located(spark: SparkSession, path: str):
    """The file system of ``path``, and the path on it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a file or a folder."""
    fs, p = _located(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on its file system."""
    fs, p = _located(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _located(spark, path)
    fs.mkdirs(p)


def create_new(spark: SparkSession, path: str) -> bool:
    """Create an empty file. Of all who try, however close together, only one gets True."""
    fs, p = _located(spark, path)
    if fs.getUri().getScheme() == "file":  # there Hadoop looks first and creates afterwards
        return spark.sparkContext._jvm.java.io.File(p.toUri().getPath()).createNewFile()
    try:
        fs.create(p, False).close()
        return True
    except Py4JJavaError:
        if fs.exists(p):
            return False
        raise
