"""Shared fixtures: a local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["truck_messages", "trip_steps", "truck_history", "history_updates", "sensor_dumps", "phone_messages",
          "orientation_logs", "step_arrivals", "truck_restart_messages"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="fleetline-tests-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("fleetline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", os.path.join(work, "shared"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="fleetline-run-")


def duck_over(folder: str):
    """A DuckDB connection with one view per table in ``folder``."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'Asia/Kolkata'")  # the SQL must not depend on the session zone
    root = data_dir(folder)
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def ducks():
    return {folder: duck_over(folder) for folder in ("sf0.01", "odd", "sf0.1")}
