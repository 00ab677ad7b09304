"""File-system steps on the cluster's shared storage, through Hadoop's API.

Paths may name any Hadoop file system (HDFS, object stores, local disk), so
these helpers go through the JVM's ``FileSystem`` rather than Python's
``os`` module.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def new_name() -> str:
    """A name that no other file or folder has."""
    return uuid.uuid4().hex[:12]


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Move a folder in one step; readers see all of it or none of it."""
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    return bool(fs.rename(src, dst))


def copy_tree(spark: SparkSession, source: str, target: str) -> None:
    """Copy a folder (for example a query's saved progress) to a new place."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_fs, src = _fs(spark, source)
    dst_fs, dst = _fs(spark, target)
    if not jvm.org.apache.hadoop.fs.FileUtil.copy(src_fs, src, dst_fs, dst, False, conf):
        raise OSError(f"could not copy {source} to {target}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def delete_tree(spark: SparkSession, path: str) -> None:
    """Remove a folder. Callers pass only folders that they wrote themselves in the same run."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)
