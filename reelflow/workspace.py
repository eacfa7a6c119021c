"""Where jobs that write keep their tables and checkpoints.

Jobs that store tables (full refreshes, vendor loads, streams) write under a
shared folder that every executor can reach.  The folder comes from the
session's ``spark.checkpoint.dir`` setting (or the directory set with
``SparkContext.setCheckpointDir``); the library picks a temporary folder
only for a local-mode session, never on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the cluster-wide checkpoint folder of the session.

    A session in local mode without one gets a fresh temporary folder (on a
    single machine every executor shares it).  Any other session without
    ``spark.checkpoint.dir`` or a SparkContext checkpoint directory raises
    ``RuntimeError``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelflow-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (a folder shared by all executors) "
            "before running jobs that store tables"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/reelflow-runs/{label}-{uuid.uuid4().hex[:12]}"


def _hadoop(spark: SparkSession):
    return spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    fs, settings = _hadoop(spark)
    path = fs.Path(path)
    return bool(path.getFileSystem(settings).exists(path))


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a directory on its file system."""
    fs, settings = _hadoop(spark)
    path = fs.Path(path)
    system = path.getFileSystem(settings)
    return bool(system.exists(path) and system.getFileStatus(path).isDirectory())


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None if there is none."""
    fs, settings = _hadoop(spark)
    path = fs.Path(path)
    system = path.getFileSystem(settings)
    if not system.exists(path):
        return None
    stream = system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def replace_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file beside ``path`` and rename it over, so that readers
    see the old text or the new one, never a part."""
    fs, settings = _hadoop(spark)
    target, written = fs.Path(path), fs.Path(f"{path}.{uuid.uuid4().hex[:12]}")
    stream = written.getFileSystem(settings).create(written, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    rename = getattr(fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    fs.FileContext.getFileContext(target.toUri(), settings).rename(written, target, options)
