"""Where jobs keep the tables they write.

Written tables live in the shared folder the cluster names in
``spark.checkpoint.dir``; the same folder serves ``DataFrame.checkpoint``.
Every run takes a fresh sub-folder, so runs never clash and nothing is
deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints."""
    folder = spark.conf.get(CHECKPOINT_CONF, None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: name a folder that every executor "
            "can reach (HDFS, object store or shared file system)"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder for one run of a job, under the shared folder."""
    return f"{shared_folder(spark)}/tallyhouse/{label}-{uuid.uuid4().hex[:12]}"
