"""Where jobs keep their tables, checkpoints and documents.

Everything a job writes lives under the shared folder that the cluster names
in ``spark.checkpoint.dir``, so that every executor and a restarted driver see
the same files.  Only when the session names no such folder (a laptop or a
test) is one created locally and registered with the session.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; without one, a local session gets a new one and a cluster an error."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[[^\]]*\])?", master):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share (master {master})")
        root = tempfile.mkdtemp(prefix="ledgerlake-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/ledgerlake/{job}/{uuid.uuid4().hex}"


def run_tag() -> str:
    """A short tag that keeps one run's catalog names apart from others in the session."""
    return "r" + uuid.uuid4().hex[:10]


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """The folders directly in ``path``, without hidden ones, on whatever file system the path names."""
    files, folder = _file_system(spark, path)
    found = [status.getPath() for status in files.listStatus(folder) if status.isDirectory()]
    return sorted(p.toString() for p in found if not p.getName().startswith(("_", ".")))


def file_exists(spark: SparkSession, path: str) -> bool:
    files, file = _file_system(spark, path)
    return bool(files.exists(file))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder and all it holds.  Only for folders that the calling job has made itself."""
    files, folder = _file_system(spark, path)
    files.delete(folder, True)


def _file_system(spark: SparkSession, path: str):
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), file
