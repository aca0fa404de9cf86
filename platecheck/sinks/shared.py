"""The cluster's shared work folder and small file operations on shared storage.

They go through Hadoop's file system interface, so they work wherever Spark
itself reads and writes.
"""

from __future__ import annotations

import threading

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

#: Folders that this process made and may remove again.
_made: set[str] = set()
_lock = threading.Lock()


def shared_work_dir(spark: SparkSession) -> str:
    """``spark.checkpoint.dir`` of the session: shared storage every executor
    can read, where jobs cut lineage by writing intermediate tables and keep
    streaming checkpoints."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for intermediate results")
    return configured.rstrip("/")


def _open(spark: SparkSession, path: str):
    """The path and its file system."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def own_folder(path: str) -> str:
    """Note that this process is about to make the folder ``path``."""
    with _lock:
        _made.add(path)
    return path


def remove_own_folder(spark: SparkSession, path: str) -> bool:
    """Remove a folder that this process made; others are left alone.  Says whether it is gone."""
    with _lock:
        if path not in _made:
            return False
    place, files = _open(spark, path)
    files.delete(place, True)
    with _lock:
        _made.discard(path)
    return True


def path_exists(spark: SparkSession, path: str) -> bool:
    place, files = _open(spark, path)
    return files.exists(place)


def file_stamp(spark: SparkSession, path: str) -> str:
    """Length and modification time of a file; empty for a folder or nothing."""
    place, files = _open(spark, path)
    if not files.exists(place) or files.getFileStatus(place).isDirectory():
        return ""
    status = files.getFileStatus(place)
    return f"{status.getLen()}-{status.getModificationTime()}"


def put_if_absent(spark: SparkSession, path: str, text: str, draft: str) -> bool:
    """Make the file ``path`` with ``text``, whole, unless there is one; says whether it was made.

    The text is written to ``draft`` and moved into place.  The move never
    replaces a file.  It is atomic on HDFS; on object stores without an atomic
    move, two writers in the same instant could both succeed.
    """
    jvm = spark._jvm
    place, files = _open(spark, draft)
    out = files.create(place, True)
    out.write(bytearray(text.encode()))
    out.close()
    target = jvm.org.apache.hadoop.fs.Path(path)
    files.mkdirs(target.getParent())
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    keep = spark.sparkContext._gateway.new_array(rename, 1)
    keep[0] = rename.NONE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration())
    try:
        context.rename(place, target, keep)
    except Py4JJavaError as error:
        if files.exists(target):
            files.delete(place, False)
            return False
        raise error
    return True
