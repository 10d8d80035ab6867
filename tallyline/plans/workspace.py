"""Where jobs write their tables.

Jobs that persist results (reports, quarantine tables, archives, stream
state) write below the folder the cluster names in ``spark.checkpoint.dir``,
which must be shared by all executors. Each run takes a fresh sub-folder, so
runs never overwrite each other and a job only ever replaces what it wrote.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

PACKAGE_FOLDER = "tallyline"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When none is configured and Spark runs in local mode (a laptop or a test),
    a fresh local folder is registered as the checkpoint folder. On a cluster
    an unset folder is an error: a machine-local folder would not be seen by
    the other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyline-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, below the shared root, for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/{PACKAGE_FOLDER}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
