"""Session-level helpers: where jobs keep checkpoints, stream state and intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder for checkpoints and intermediate tables.

    The folder comes from ``spark.checkpoint.dir``. When that setting is missing and Spark runs in
    local mode, a private folder is created and registered, so that notebooks and tests work out of
    the box. On a cluster a missing setting is an error: a machine-local folder would not be visible
    to the executors and would not survive the loss of one.
    """
    configured = spark.conf.get(_CHECKPOINT_CONF, None)
    if configured:
        return _local_path(configured.rstrip("/"))
    context = _context(spark)
    if context is None:
        raise RuntimeError(f"Set {_CHECKPOINT_CONF} when the session starts.")
    current = context.getCheckpointDir()
    if current:
        return _local_path(os.path.dirname(current.rstrip("/")))
    master = context.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {_CHECKPOINT_CONF} to a shared folder (HDFS, S3, ...) before running jobs "
            "that checkpoint or stage intermediate results."
        )
    # The setting is static once the session runs; registering the folder with the SparkContext
    # makes later calls (and DataFrame.checkpoint) find it.
    folder = tempfile.mkdtemp(prefix="tallyflow-")
    context.setCheckpointDir(folder)
    return folder


def _context(spark: SparkSession):
    """The SparkContext, or None where the session has none (Spark Connect clients)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def _local_path(location: str) -> str:
    """A ``file:`` URI as a plain path (other schemes are kept), so every caller sees one form."""
    if location.startswith("file://"):
        return location[len("file://"):] or "/"
    if location.startswith("file:"):
        return location[len("file:"):]
    return location


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: point the SparkContext at the shared folder (Spark
    Connect servers take the folder from their own ``spark.checkpoint.dir``)."""
    context = _context(spark)
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(spark))


@contextmanager
def setting(spark: SparkSession, name: str, value: int | str | None) -> Iterator[None]:
    """Change a setting of the session for what starts inside the block; None leaves it as it is."""
    if value is None:
        yield
        return
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def on_local_disk(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` lies in a file system that is mounted, not in HDFS, S3 or another store."""
    if ":/" in path:
        return path.startswith("file:/")
    context = _context(spark)
    return context is not None and context._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///").startswith("file:/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/tallyflow/{job}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet file (or folder) holding table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))
