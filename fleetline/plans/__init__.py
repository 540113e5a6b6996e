"""Named jobs: each takes ``(spark, root)``, reads the tables stored under
``root`` as ``<name>.parquet``, and returns its result as a DataFrame."""
