"""Where jobs put the data they write for themselves.

Jobs that need scratch or output space (checkpoints of sorted data, stream
checkpoints, exported files) take it under the shared folder the cluster
names in ``spark.checkpoint.dir``.  Nothing here falls back to a
machine-local temporary folder: on a cluster that folder would not be visible
to the other executors.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, registered with the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors (for example on HDFS or object storage)"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark).rstrip('/')}/earshot/{name}-{uuid.uuid4().hex}"


def _hadoop(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """A path and its file system, in any file system that Spark reads."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    hadoop_path, files = _hadoop(spark, path)
    return files.exists(hadoop_path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a pattern with ``*``; none if the folder doesn't exist."""
    hadoop_path, files = _hadoop(spark, pattern)
    return [str(found.getPath()) for found in files.globStatus(hadoop_path) or []]


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the caller made itself in this run."""
    hadoop_path, files = _hadoop(spark, path)
    files.delete(hadoop_path, True)


def publish(spark: SparkSession, store: str, state: dict) -> str:
    """Make ``state`` what :func:`published` returns for a store, in one step; the path of its file.

    The file gets its final name when it is complete, and the highest number counts, so that
    readers find the earlier state or the new one at any moment.  A store has one publisher at a time.
    """
    folder = f"{store.rstrip('/')}/_published"
    last = max((int(path.rsplit("/", 1)[1]) for path in matching_paths(spark, f"{folder}/[0-9]*")), default=-1)
    draft, files = _hadoop(spark, f"{folder}/.draft-{uuid.uuid4().hex}")
    out = files.create(draft)
    out.write(bytearray(json.dumps(state).encode()))
    out.close()
    path = f"{folder}/{last + 1:012d}"
    if not files.rename(draft, _hadoop(spark, path)[0]):
        raise RuntimeError(f"{path} could not be published; another job may be writing to the store")
    return path


def published(spark: SparkSession, store: str) -> dict | None:
    """The state of a store that was published last, or None."""
    found = matching_paths(spark, f"{store.rstrip('/')}/_published/[0-9]*")
    if not found:
        return None
    path, files = _hadoop(spark, max(found))
    stream = files.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()).decode())
    finally:
        stream.close()
