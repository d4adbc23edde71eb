"""Locations for intermediate tables, bundles and stream checkpoints.

Everything a job writes on its own behalf lives below the shared folder the
cluster names in ``spark.checkpoint.dir``; a machine-local temporary folder
would vanish with its executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    Only a local-mode session (one machine, no executors elsewhere) with no
    setting gets a fresh temporary folder of its own; on a cluster the
    setting is required.
    """
    path = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="revlens-")
        spark.conf.set(CHECKPOINT_KEY, path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder below the shared folder for one run of ``name``."""
    return f"{shared_dir(spark)}/revlens/{name}/{uuid.uuid4().hex}"


def stable_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared folder whose name depends only on ``parts``."""
    return "/".join([shared_dir(spark), "revlens", *parts])


def materialize(spark: SparkSession, df, name: str):
    """Write ``df`` as Parquet in a fresh folder of the shared folder and read it back.

    Used where a job's output is a stored table, and to cut long lineage
    (a re-run after a lost executor then starts from the written table).
    """
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
