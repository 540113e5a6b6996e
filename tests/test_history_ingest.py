"""Topics that are loaded into one history at the same time: ids, repeats, restarts and archived files."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from fleetline import schemas
from fleetline.sources.ids import reserve, with_reserved_ids
from fleetline.sources.tables import read_table
from fleetline.streaming.history import OLDER, ingest_topics, read_ingested
from tests.conftest import data_dir

ONCE = {"availableNow": True}


def test_ranges_reserved_together_never_meet(spark, workdir):
    with ThreadPoolExecutor(8) as pool:
        got = list(pool.map(lambda _: reserve(spark, f"{workdir}/ids", above=25, ids=21, size=10), range(40)))
    starts = [start for ranges in got for start in ranges]
    assert all(len(ranges) == 3 for ranges in got)
    assert sorted(starts) == list(range(30, 30 + 10 * 120, 10))


def test_ids_run_over_several_ranges(spark, workdir):
    reserve(spark, f"{workdir}/ids", above=0, ids=1, size=10)
    rows = with_reserved_ids(spark.range(25).withColumnRenamed("id", "n"), ["n"], f"{workdir}/ids", 0, size=10)
    assert [r.id for r in rows.orderBy("n").collect()] == list(range(20, 45))
    assert with_reserved_ids(rows.drop("id").limit(0), ["n"], f"{workdir}/ids", 0).count() == 0


def test_files_are_taken_once_and_archived(spark, workdir):
    topics = ("truck_messages", "truck_restart_messages")
    tables = {t: read_table(spark, data_dir("sf0.001"), t) for t in topics}
    older = read_table(spark, data_dir("sf0.001"), "truck_history")
    landings = {t: f"{workdir}/landing/{t}" for t in topics}
    for part in range(3):  # the third delivery repeats the first
        for t in topics:
            some = tables[t].where(F.col("offset") % 2 == part % 2)
            some.repartition(2).write.mode("append").parquet(landings[t])
        run = ingest_topics(spark, landings, older, f"{workdir}/history", f"{workdir}/archive", ONCE, files_per_trigger=1)
        run.await_all()
    history = read_ingested(spark, f"{workdir}/history")
    kept = history.where(F.col("source") == OLDER).select(*schemas.HISTORY.names)
    assert kept.exceptAll(older).count() == 0 and kept.count() == older.count()
    added = history.where(F.col("source") != OLDER)
    assert added.count() == added.select("topic", "partition", "offset").distinct().count() > 0
    assert history.count() == history.select("id").distinct().count()
    assert added.agg(F.min("id")).first()[0] > older.agg(F.max("id")).first()[0]
    left = [f for t in topics for f in os.listdir(landings[t]) if f.endswith(".parquet")]
    moved = [f for _, _, files in os.walk(f"{workdir}/archive") for f in files if f.endswith(".parquet")]
    assert (len(left), len(moved)) == (2, 10)  # each topic's last file moves when the next one is taken
