"""Record schemas of the telemetry workload."""

from pyspark.sql import types as T

# Spark's message-source columns (only ``value`` carries the reading).
MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# One truck reading as published: the timestamp text is never parsed here.
TRUCK_READING = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("distance_covered", T.DoubleType()),
        T.StructField("engine_speed", T.DoubleType()),
        T.StructField("fuel_consumed", T.DoubleType()),
    ]
)
READING_FIELDS = [f.name for f in TRUCK_READING.fields]
MEASURES = ["distance_covered", "engine_speed", "fuel_consumed"]

# Trip step inputs: speed in km/h and seconds since the vehicle's previous step.
TRIP_STEP = T.StructType(
    [
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("engine_speed", T.DoubleType()),
        T.StructField("time_elapsed", T.DoubleType()),
    ]
)

# Stored reading history: whole-second zone-less time and 32-bit measures.
HISTORY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("distance_covered", T.FloatType()),
        T.StructField("engine_speed", T.FloatType()),
        T.StructField("fuel_consumed", T.FloatType()),
    ]
)
HISTORY_COLUMNS = [f.name for f in HISTORY.fields]

# Phone reading: any non-empty subset of nine sensor values.
PHONE_FIELDS = ["x", "y", "z", "gyro_x", "gyro_y", "gyro_z", "azimuth", "pitch", "roll"]
PHONE_READING = T.StructType([T.StructField(n, T.DoubleType()) for n in PHONE_FIELDS])

# Declared orientation log table: epoch seconds, elapsed time, quaternion and Euler angles.
ORIENTATION_LOG = T.StructType(
    [T.StructField("time", T.DoubleType())]
    + [T.StructField(n, T.FloatType()) for n in ("seconds_elapsed", "qz", "qy", "qx", "qw", "roll", "pitch", "yaw")]
)
