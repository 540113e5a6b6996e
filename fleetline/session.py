"""Session helpers: where jobs keep checkpoints and written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, written tables and lineage cuts go below it, so
    they survive the loss of any executor. A checkpoint directory set on the
    SparkContext is used when the setting is absent; with neither, this raises.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/fleetline/{job}/{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str, root: str) -> str:
    """The folder that each run of ``job`` over the tables below ``root`` uses again."""
    return f"{shared_root(spark)}/fleetline/{job}/{uuid.uuid5(uuid.NAMESPACE_URL, root.rstrip('/')).hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give ``SparkContext.checkpoint`` the shared root as its directory."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/fleetline/rdd-checkpoints")
