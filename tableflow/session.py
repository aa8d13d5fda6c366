"""Session settings and shared working folders.

Jobs take the session they are given. ``prepare`` sets only the runtime option
the results depend on: the UTC session time zone, in which text times are read
and day windows are cut. Adaptive execution and its skew-join handling are on
by default in Spark and are left to the session. ``work_dir`` hands out a fresh
folder under the cluster's shared checkpoint directory for stream checkpoints,
sinks and round-trip writes.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_RUNTIME_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Set the runtime options every job assumes. Safe to call repeatedly."""
    for key, value in _RUNTIME_OPTIONS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach. Only a
    local-mode session without the setting gets a private folder of its own,
    which is then registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="tableflow-")
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root for one run of a job."""
    root = shared_root(spark).rstrip("/")
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1) if path.startswith("file:") else path, exist_ok=True)
    return path


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size explicit repartitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
