"""The self-join on a stream gives the batch join's pairs, whatever the order and however often it restarts."""

from __future__ import annotations

import random

import pytest

from fleetline.operators.transforms import fast_self_join
from fleetline.sources.table_sink import write_batch
from fleetline.streaming.self_join import new_pairs, self_join_stream

SCHEMA = "timestamp string, distance_covered double, engine_speed double, fuel_consumed double"


def _rows(n: int, seed: int) -> list[tuple]:
    rnd = random.Random(seed)
    times = ["2026-03-02 00:00:01", "2026-03-02 00:00:02.5", "2026-03-03 00:00:01", "no time", "", None]
    return [(rnd.choice(times), float(i), rnd.choice([None, 50.0, 80.0, 81.0, 120.0]), 1.0) for i in range(n)]


def _sorted(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_the_batch_join_for_any_order_of_arrival(spark, workdir, seed):
    rows = _rows(60, seed)
    random.Random(seed).shuffle(rows)
    source, out, stopped = f"{workdir}/in", f"{workdir}/out", 0
    for part in (rows[:25], rows[25:26], rows[26:]):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
        for _ in range(2):  # the second start finds nothing new
            query = self_join_stream(stream, f"{workdir}/seen", f"{workdir}/ck", lambda b, i: write_batch(b, i, out),
                                     {"availableNow": True})
            query.awaitTermination()
            assert query.exception() is None
        stopped += len(part)
        want = fast_self_join(spark.createDataFrame(rows[:stopped], SCHEMA))
        assert _sorted(spark.read.parquet(out).drop("batch_id")) == _sorted(want)


def test_a_replayed_batch_gives_the_same_pairs(spark, workdir):
    first, second = (spark.createDataFrame(_rows(30, seed), SCHEMA) for seed in (3, 4))
    new_pairs(first, 0, workdir + "/seen").count()
    once = _sorted(new_pairs(second, 1, workdir + "/seen"))
    assert once and _sorted(new_pairs(second, 1, workdir + "/seen")) == once
