"""Tables that grow in steps, each visible only once it is complete.

Steps that are built together write all of their files into one new folder. Then each is
committed, in order: one empty marker file under ``_commits``, created in a single operation.
Readers go by the markers, so what a failed run wrote for steps without one is never read, and
running it again starts a new folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_MARKERS = "_commits"


def _path(spark: SparkSession, path: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_folder(root: str) -> str:
    """A new folder for one attempt at one or more steps."""
    return f"{root.rstrip('/')}/{uuid.uuid4().hex[:12]}"


def commit(spark: SparkSession, folder: str, names: list[str]) -> None:
    """Make the named steps in a folder from :func:`new_folder` visible, after everything in it is written."""
    root, folder = folder.rsplit("/", 1)
    for name in names:
        marker, fs = _path(spark, f"{root}/{_MARKERS}/{name}@{folder}")
        fs.create(marker, False).close()


def committed(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of each committed step by its name, in order of the names."""
    root = root.rstrip("/")
    markers, fs = _path(spark, f"{root}/{_MARKERS}")
    if not fs.exists(markers):
        return {}
    names = sorted(m.getPath().getName() for m in fs.listStatus(markers))
    return {name: f"{root}/{folder}" for name, folder in (n.split("@") for n in names)}
