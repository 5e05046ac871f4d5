"""File-system calls through Hadoop's API, so they work on any Spark file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    system, hpath = _located(spark, path)
    return bool(system.exists(hpath))


def is_local(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is in a folder of the machine itself or one mounted there."""
    system, _ = _located(spark, path)
    return system.getUri().getScheme() == "file"


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """The values of the ``column=value`` folders right under ``path``."""
    system, hpath = _located(spark, path)
    names = [status.getPath().getName() for status in system.listStatus(hpath) if status.isDirectory()]
    return sorted(name[len(column) + 1 :] for name in names if name.startswith(f"{column}="))


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job made itself."""
    system, hpath = _located(spark, path)
    system.delete(hpath, True)
