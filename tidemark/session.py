"""Where jobs keep the tables and checkpoints they write.

Executors can be lost at any time, so everything a job writes for later stages lives
in a folder every node can reach: the session's checkpoint folder
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``). Only a local-mode
session without one gets a fresh temporary folder, which is then set as its
checkpoint folder; a cluster session without one is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a temporary one in local mode if unset."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach; "
            "jobs write their intermediate tables and stream checkpoints there"
        )
    folder = tempfile.mkdtemp(prefix="tidemark-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of the named job under the shared folder."""
    return f"{shared_dir(spark)}/tidemark-runs/{name}-{uuid.uuid4().hex[:12]}"


def local_session(app_name: str = "tidemark", cores: int | str = "*") -> SparkSession:
    """A local session configured the way the jobs expect; for scripts and tests."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.shuffle.partitions", "8")
        .getOrCreate()
    )
