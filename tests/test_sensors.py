"""Sensor dump extraction: hand-written dumps and a line-by-line Python reading of the tables."""

from __future__ import annotations

import math
import re

import pytest

from fleetline.operators import sensors as SN
from fleetline.plans import sensors as plans
from fleetline.schemas import PHONE_FIELDS
from tests.conftest import data_dir

SECTIONS = {
    "Accelerometer Sensor:": {"x": "x", "y": "y", "z": "z"},
    "Gyroscope Sensor:": {"x": "gyro_x", "y": "gyro_y", "z": "gyro_z"},
    "Orientation Sensor:": {"azimuth": "azimuth", "pitch": "pitch", "roll": "roll"},
}
NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def read_dump(text):
    """Plain Python reading of one dump, line by line."""
    out = dict.fromkeys(PHONE_FIELDS)
    if not text:
        return out
    lines = [ln.strip(" \t\r") for ln in text.split("\n")]
    for i, line in enumerate(lines):
        if line not in SECTIONS:
            continue
        for j in range(i + 1, min(i + 5, len(lines))):
            nxt = lines[j]
            if nxt.endswith("Sensor:"):
                break
            if ":" not in nxt:
                continue
            label = nxt.split(":", 1)[0].strip(" \t\r")
            if label in SECTIONS[line]:
                token = nxt.split(" ")[-1]
                value = float(token) if NUMBER.match(token) else None
                out[SECTIONS[line][label]] = value if value is not None and math.isfinite(value) else None
    return out


# Made-up dumps for the test.
DUMPS = [
    ("Accelerometer Sensor:\nx: 0.5\ny: -1.25\nz: 9.75", {"x": 0.5, "y": -1.25, "z": 9.75}),
    ("Accelerometer Sensor:\nx: 1\nGyroscope Sensor:\nx: 2", {"x": 1.0, "gyro_x": 2.0}),
    ("Orientation Sensor:\nazimuth: 270\npitch: bad\nroll: 3", {"azimuth": 270.0, "roll": 3.0}),
    ("Gyroscope Sensor:\nx: 1\nGyroscope Sensor:\nx: 4", {"gyro_x": 4.0}),
    ("Accelerometer Sensor:\nmax: 39", {}),
    ("Light Sensor:\nlux: 40", {}),
    ("  Accelerometer Sensor:\r\n  x: 1e2\r\nresolution: 0.1\r\ny: 1,5\r\nz: 3", {"x": 100.0}),
    ("accelerometer sensor:\nx: 1", {}),
    ("Accelerometer Sensor:\na\nb\nc\nd\nx: 5", {}),
    ("Accelerometer Sensor:\nx: 5\nx: NaN", {}),
    ("", {}),
    (None, {}),
]


def test_hand_written_dumps(spark):
    rows = [(i, 1, t) for i, (t, _) in enumerate(DUMPS)]
    df = spark.createDataFrame(rows, "dump_id bigint, device_id bigint, text string")
    got = {r.dump_id: r.asDict() for r in SN.extract_sensor_readings(df).collect()}
    for i, (_, expected) in enumerate(DUMPS):
        assert {k: v for k, v in got[i].items() if k in PHONE_FIELDS and v is not None} == expected, i
    kept = SN.drop_empty_readings(SN.extract_sensor_readings(df))
    assert sorted(r.dump_id for r in kept.collect()) == [0, 1, 2, 3, 6]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_match_line_by_line_reading(spark, folder):
    got = {r.dump_id: r.asDict() for r in plans.sensor_dump_extract(spark, data_dir(folder)).collect()}
    dumps = spark.read.parquet(f"{data_dir(folder)}/sensor_dumps.parquet").select("dump_id", "text").collect()
    want = {r.dump_id: read_dump(r.text) for r in dumps}
    assert got.keys() == want.keys()
    for k, w in want.items():
        assert {f: got[k][f] for f in PHONE_FIELDS} == w, k


def test_publish_round_trip(spark, workdir):
    from fleetline.functions import messages as M
    from fleetline.schemas import PHONE_READING

    target = f"{workdir}/phone_topic"
    rows = plans.phone_sensor_publish(spark, data_dir("sf0.01"), target=target)
    published = spark.read.parquet(target)
    assert published.count() == rows.count()
    decoded = published.select(
        M.key_to_id("key").alias("device_id"), M.decode_json(M.payload_text("value"), PHONE_READING).alias("r")
    ).select("device_id", "r.*")
    want = rows.select("device_id", *PHONE_FIELDS)
    assert sorted(map(tuple, decoded.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert rows.count() == rows.select("dump_id").distinct().count()
    assert all(b"null" not in bytes(r.value) for r in published.collect())
