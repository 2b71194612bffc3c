"""Where jobs put the files they make for their own use.

Jobs that need a folder of their own (a CSV result, a quarantine, a stream checkpoint, a
copy that cuts lineage) take it under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor and a restarted driver see the same files.
Only a local-mode session without that setting gets a fresh temporary folder, which is
then also set as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder all executors share"
        )
    local = tempfile.mkdtemp(prefix="vatio-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared root (created by the first write)."""
    return f"{shared_root(spark)}/vatio/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique name (database, view)."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder and continue from it.

    Used between rounds of iterative jobs so plans do not grow without bound; the copy is
    reliable (it survives the loss of an executor), unlike a local checkpoint."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found
