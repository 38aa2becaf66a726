"""Where jobs keep checkpoints and output tables: the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required, since every executor must reach the
    folder. Only a local-mode session without the setting gets a fresh folder
    of its own, which is then registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach "
                "(checkpoints and job outputs are written there)")
        folder = tempfile.mkdtemp(prefix="kibble-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's tables under the shared folder."""
    return f"{shared_folder(spark)}/kibble-{label}-{uuid.uuid4().hex[:12]}"
