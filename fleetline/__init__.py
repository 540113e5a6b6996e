"""fleetline: truck-fleet and phone-sensor telemetry on Apache Spark.

The library is a set of DataFrame -> DataFrame functions and column
expressions that work on batch and streaming DataFrames alike, with
readers and writers at the edges:

* ``fleetline.functions``  column expressions (decoding, trip arithmetic, sensor text)
* ``fleetline.operators``  DataFrame operators (messages, trips, history, sensors, stats, ML)
* ``fleetline.sources``    table, message-topic, file and JDBC readers and writers
* ``fleetline.streaming``  restartable Structured Streaming jobs
* ``fleetline.plans``      named jobs over a folder of input tables
"""

__version__ = "0.1.0"
