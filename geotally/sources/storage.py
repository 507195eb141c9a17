"""Folders on the storage that the cluster shares, and tables written there between steps."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    """True when the file or folder exists."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into ``folder`` committed (``_SUCCESS`` exists)."""
    return exists(spark, folder.rstrip("/") + "/_SUCCESS")


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Full paths of the direct sub-folders of ``folder`` (empty if missing)."""
    fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory())


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of ``name`` under ``spark.checkpoint.dir``.

    Intermediate tables and job outputs go to the shared folder the cluster
    names for checkpoints, never to a machine-local temporary folder.
    """
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/geotally/{name}/{uuid.uuid4().hex[:16]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh work folder and read it back, which cuts its lineage."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster it must be set (``spark.checkpoint.dir``) to shared storage.
    A local-mode session without one gets a fresh folder of its own, since
    its tasks all run on this machine.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="geotally-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for intermediate tables")
