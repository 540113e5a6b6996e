"""Tables written between the steps of an operator.

A written table cuts the lineage and survives the loss of any executor. It goes
below the folder that the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from fleetline.session import CHECKPOINT_DIR_KEY, run_folder


def step_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one step; a local session without a shared folder gets one of its own."""
    if not spark.conf.get(CHECKPOINT_DIR_KEY, None) and spark.sparkContext.getCheckpointDir() is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_DIR_KEY} must name a folder that every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetline-"))
    return run_folder(spark, job)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet and read back."""
    path = f"{step_folder(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
