"""The few file operations that Spark's readers and writers don't offer, on every file system that Hadoop knows."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked of the file system that its scheme names."""
    fs, target = _at(spark, path)
    return fs.exists(target)


def children(spark: SparkSession, path: str) -> list[str]:
    """The names of what lies in a folder; none if there is no such folder."""
    fs, target = _at(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(target)] if fs.exists(target) else []


def move(spark: SparkSession, source: str, target: str, replace: bool = False) -> bool:
    """Rename ``source``, making the folders above ``target``; False if ``target`` exists and isn't to be replaced.

    HDFS decides this in one step, so that of two writers only one succeeds.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    fs, old = _at(spark, source)
    new = hadoop.Path(target)
    fs.mkdirs(new.getParent())
    # A plain rename is much faster; where it doesn't replace a file, it says so by returning False.
    if replace and not fs.isDirectory(new) and fs.rename(old, new):
        return True
    context = hadoop.FileContext.getFileContext(fs.makeQualified(old).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    kinds = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(kinds, int(replace))
    if replace:
        options[0] = kinds.OVERWRITE
    try:
        context.rename(fs.makeQualified(old), fs.makeQualified(new), options)
    except Py4JJavaError as error:
        if not replace and fs.exists(new):
            return False
        raise error
    return True


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself made in this run."""
    fs, target = _at(spark, path)
    fs.delete(target, True)
