"""Folders on the file system behind a path, local or shared."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    try:
        files, where = _located(spark, path)
        return bool(files.exists(where))
    except AttributeError:
        # Sessions without a JVM gateway (Spark Connect) fall back to trying a read.
        try:
            spark.read.format("binaryFile").load(path).limit(0).collect()
            return True
        except AnalysisException:
            return False


def make_folder(spark: SparkSession, path: str) -> None:
    """Make a folder and those above it, unless they exist."""
    files, where = _located(spark, path)
    files.mkdirs(where)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right below a path, sorted; none if the path does not exist."""
    files, where = _located(spark, path)
    if not files.exists(where):
        return []
    return sorted(s.getPath().getName() for s in files.listStatus(where) if s.isDirectory())
