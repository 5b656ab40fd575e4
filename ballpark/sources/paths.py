"""Locations: checking for existing outputs and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store).

    Asks the file source to resolve the path without reading any row; a missing
    path is reported as ``PATH_NOT_FOUND`` and any other failure is raised.
    """
    try:
        spark.read.format("text").load(path).limit(0).collect()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, named by ``spark.checkpoint.dir``.

    Outputs, stream checkpoints and tables that must outlive an executor go here.
    The setting is read from the session. Only a local session without it gets a
    fresh temporary folder, which then becomes the session's checkpoint folder;
    on a cluster the setting is required, as a machine-local folder is not shared.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="ballpark-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A path that does not exist yet, unique to this call, under :func:`shared_dir`."""
    return f"{shared_dir(spark)}/ballpark-out/{label}-{uuid.uuid4().hex}"
