"""Decoding, encoding and time handling of truck messages, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetline.functions import messages as M
from fleetline.functions import time as TM
from fleetline.operators import messages as MO
from fleetline.operators import sensors as SN


def _msgs(spark, payloads):
    rows = [(None if p is None else p.encode(), i) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "value binary, offset bigint")
    return df.select(
        F.lit(b"7").cast("binary").alias("key"), "value", F.lit("Truck-Data").alias("topic"),
        F.lit(0).alias("partition"), "offset", F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )


def test_decode_quirks(spark):
    # Payloads made up for the test, including deliberately broken ones.
    payloads = [
        "{'timestamp': 'T', 'distance_covered': 1.5, 'engine_speed': 2, 'fuel_consumed': 3}",
        '{"timestamp": "T", "distance_covered": "1.5", "engine_speed": 2, "fuel_consumed": 3, "extra": 1}',
        "{'timestamp': 'T', 'distance_covered': np.float64(1.5), 'engine_speed': 2}",
        '  {"timestamp": "T",\n "engine_speed": 2}\n',
        "", "{}", "null", "junk", '{"timestamp": "T", "engine_speed": 2', None,
    ]
    got = MO.decode_readings(_msgs(spark, payloads)).orderBy("offset").collect()
    as_tuples = [(r.timestamp, r.distance_covered, r.engine_speed, r.fuel_consumed) for r in got]
    assert as_tuples[0] == ("T", 1.5, 2.0, 3.0)
    assert as_tuples[1] == ("T", None, 2.0, 3.0)  # a quoted number nulls only that field
    assert as_tuples[3] == ("T", None, 2.0, None)
    for i in (2, 4, 5, 6, 7, 8, 9):
        assert as_tuples[i] == (None, None, None, None), i


def test_only_whole_objects_decode(spark):
    # Payloads made up for the test: a good object with something before or after it.
    good = '{"timestamp": "T", "distance_covered": 1.5, "engine_speed": 90, "fuel_consumed": 3}'
    payloads = [
        good + ', "x": 1', good + '},{"r":{"x":1}', good + ',"r":{"engine_speed":5}', f"{good},{good}", f"{good}],[{good}",
        f"[{good}]", good + "]", good + "x", "5 " + good,
    ]
    for decode in (MO.decode_readings, SN.decode_phone):
        for row in decode(_msgs(spark, payloads)).drop("key", "device_id", "partition", "offset").collect():
            assert not any(value is not None for value in row.asDict().values() if not isinstance(value, dt.datetime)), row
    assert MO.decode_readings(_msgs(spark, [f" {good}\n"])).first().engine_speed == 90.0


def test_quarantine_reasons(spark):
    # Payloads made up for the test.
    payloads = [
        None, "junk", '{"timestamp": "2026-03-02 00:00:01", "engine_speed": 1}',
        '{"timestamp": "2026-02-30 00:00:01", "distance_covered": 1, "engine_speed": 1, "fuel_consumed": 1}',
        '{"timestamp": "2026-03-02 00:00:01.1234567", "distance_covered": 1, "engine_speed": 1, "fuel_consumed": 1}',
        '{"timestamp": "2026-03-02 00:00:01.25", "distance_covered": 1, "engine_speed": 1, "fuel_consumed": 1}',
    ]
    got = MO.validate_readings(_msgs(spark, payloads)).orderBy("offset").collect()
    assert [r.reason for r in got] == [
        "no_payload", "undecodable", "missing_field", "bad_timestamp", "bad_timestamp", None
    ]


def test_storage_time_rounds_half_up(spark):
    df = spark.createDataFrame(
        [("2026-03-02 00:00:01.499999",), ("2026-03-02 00:00:01.5",), ("2026-03-02 23:59:59.5",), ("bad",)], "t string"
    )
    got = [r[0] for r in df.select(TM.storage_time("t")).collect()]
    assert got == [
        dt.datetime(2026, 3, 2, 0, 0, 1), dt.datetime(2026, 3, 2, 0, 0, 2), dt.datetime(2026, 3, 3, 0, 0, 0), None
    ]


def test_time_helpers_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2026-03-08 02:30:00.25",)], "t string")
        r = df.select(
            F.unix_micros(TM.payload_time_utc("t")).alias("us"),
            TM.storage_time("t").cast("string").alias("stored"),
            TM.utc_date(TM.payload_time_utc("t")).alias("day"),
        ).first()
        assert r.us == 1772937000250000
        assert r.stored == "2026-03-08 02:30:00"
        assert r.day == dt.date(2026, 3, 8)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_timestamp_text_drops_zero_fraction(spark):
    df = spark.sql("SELECT timestamp_ntz'2026-03-02 00:00:01.12' a, timestamp_ntz'2026-03-02 00:00:01' b")
    r = df.select(TM.timestamp_text("a").alias("a"), TM.timestamp_text("b").alias("b")).first()
    assert (r.a, r.b) == ("2026-03-02 00:00:01.120000", "2026-03-02 00:00:01")


def test_encode_then_decode_round_trip(spark):
    hist = spark.createDataFrame(
        [(1, 5, dt.datetime(2026, 3, 2, 0, 0, 1, 120000), 1.1, None, 3.25),
         (2, 6, dt.datetime(2026, 3, 2, 0, 0, 2), 271765.0, 80.0, None)],
        "id bigint, vehicle_id bigint, timestamp timestamp_ntz, distance_covered float, engine_speed float, "
        "fuel_consumed float",
    )
    enc = MO.encode_history(hist)
    dec = enc.select("id", "key", M.decode_reading("value").alias("r")).select("id", "key", "r.*").orderBy("id")
    rows = dec.collect()
    assert rows[0].key == "5" and rows[0].timestamp == "2026-03-02 00:00:01.120000"
    assert rows[1].timestamp == "2026-03-02 00:00:02"
    back = dec.select(*[F.col(c).cast("float").alias(c) for c in ("distance_covered", "engine_speed", "fuel_consumed")])
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in hist.orderBy("id").select(
        "distance_covered", "engine_speed", "fuel_consumed").collect()]
    assert "engine_speed" not in bytes(enc.orderBy("id").first().value).decode()


def test_key_to_id(spark):
    df = spark.createDataFrame([(b"10000174",), (b" 12 ",), (b"abc",), (None,), (b"1.5",)], "k binary")
    assert [r[0] for r in df.select(M.key_to_id("k")).collect()] == [10000174, 12, None, None, None]


def test_decode_takes_only_whole_objects_and_right_types(spark):
    # Payloads made up for the test, most of them deliberately broken.
    whole = '{"timestamp": "T", "engine_speed": 2}'
    typed = {
        '{"timestamp": 5, "engine_speed": 2}': (None, 2.0),
        '{"timestamp": "T", "engine_speed": "NaN"}': ("T", None),
        '{"timestamp": "T", "engine_speed": "Infinity"}': ("T", None),
        '{"timestamp": "T", "engine_speed": NaN}': (None, None),
        '{"timestamp": "NaN", "engine_speed": true}': ("NaN", None),
        '{"timestamp": " a\\n\\"", "engine_speed": [2]}': (' a\n"', None),
        whole: ("T", 2.0),
    }
    typed |= {broken: (None, None) for broken in (f"{whole} junk", whole + "}", whole + "]", f"{whole},{{}}", f"[{whole}]", "5")}
    got = MO.decode_readings(_msgs(spark, list(typed))).orderBy("offset").collect()
    assert {text: (r.timestamp, r.engine_speed) for text, r in zip(typed, got)} == typed


def test_time_text_is_the_same_in_every_session_zone(spark):
    df = spark.sql("SELECT timestamp_ntz'2026-03-08 02:30:00' AS a, timestamp_ntz'2026-03-08 02:30:00.25' AS b")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = tuple(df.select(TM.timestamp_text("a"), TM.timestamp_text("b")).first())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ("2026-03-08 02:30:00", "2026-03-08 02:30:00.250000")


def test_published_messages_read_back_as_a_topic(spark, workdir):
    from fleetline.sources.messages import as_messages, message_source, publish

    rows = spark.range(5).select(F.col("id").cast("string").alias("k"), F.lit("{}").alias("v"))
    for _ in range(2):
        publish(as_messages(rows, "k", "v", "t"), "t", path=f"{workdir}/topic")
    stream = message_source(spark, path=f"{workdir}/topic")
    topic = spark.read.schema(stream.schema).parquet(f"{workdir}/topic")
    assert MO.dedup_messages(topic).count() == 10
    assert topic.where("timestamp IS NULL OR topic <> 't'").count() == 0


def test_fields_of_a_payload(spark):
    texts = {  # made-up payloads
        """{'a': 1, "b": "1.5", 'c d': null, "é": [1], "A": {"x": 1}, "t": true, "n": -1e3}""":
            {("a", "number"), ("b", "string"), ("c d", "null"), ("é", "array"), ("A", "object"), ("t", "boolean"), ("n", "number")},
        "{}": set(), "[1]": None, "5": None, "": None, "null": None, '{"a": 1}, "x": 1': None, '{"a": 1}},{"r":{"x":1}': None, '{"a": ': None,
        '{"a": 1, "a": 2}': {("a", "number")},
    }
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", M.json_fields("text").alias("fields"))
    for row in rows.collect():
        got = None if row.fields is None else {tuple(f) for f in row.fields}
        assert (got or None) == (texts[row.text] or None), row.text


def test_fields_are_found_by_reading_a_payload_once(spark):
    plan = _msgs(spark, ['{"a": 1, "b": "x"}']).select(M.json_fields(M.payload_text("value")).alias("fields"))
    assert plan._jdf.queryExecution().analyzed().toString().count("from_json(") == 1
