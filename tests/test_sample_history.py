"""Ten stored readings of one truck, sent through the message path end to end."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetline.operators import history as H
from fleetline.operators import messages as MO
from fleetline.operators import transforms as TF

# Made-up stored readings: id, timestamp, distance, speed, fuel.
SAMPLE = [
    (501, "2031-05-07 08:15:01", 12.0, 61.5, 3.1),
    (502, "2031-05-07 08:15:01", 12.4, 88.25, 3.2),
    (503, "2031-05-07 08:15:02", 13.1, 90.5, 3.2),
    (504, "2031-05-07 08:15:02", 13.5, 80.0, 3.4),
    (505, "2031-05-07 08:15:02", 13.9, 83.75, 3.5),
    (506, "2031-05-07 08:15:03", 14.0, 40.0, 3.5),
    (507, "2031-05-07 08:15:04", 14.6, 81.5, 3.7),
    (508, "2031-05-07 08:15:04", 15.2, 95.0, 3.8),
    (509, "2031-05-07 08:15:04", 15.3, 12.25, 3.8),
    (510, "2031-05-07 08:15:04", 15.8, 79.99, 4.0),
]
HIST = "id bigint, vehicle_id bigint, timestamp timestamp_ntz, distance_covered float, engine_speed float, fuel_consumed float"


def test_sample_through_the_message_path(spark):
    rows = [(i, 1, dt.datetime.fromisoformat(t), d, s, f) for i, t, d, s, f in SAMPLE]
    hist = spark.createDataFrame(rows, HIST)
    msgs = MO.encode_history(hist).select(
        F.col("key").cast("binary").alias("key"), "value", F.lit("Truck-Data").alias("topic"),
        F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    decoded = MO.decode_readings(msgs, keep=())
    assert TF.speed_filter(decoded).count() == 5
    assert TF.fast_self_join(decoded).count() == 16  # 2 + 6 + 0 + 8 pairs over the four seconds
    assert TF.derived_union(decoded).count() == 20
    assert H.latest_record(hist).first().id == 510
