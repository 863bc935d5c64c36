"""Where the corpus jobs find their tables and the tokenizer."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def byte_tokenizer(folder: str | None = None) -> str:
    """The byte-level tokenizer file in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def work_path(spark: SparkSession, name: str) -> str:
    """A new folder for a table of this run, below the shared folder of ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def remove_work(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``work_path`` named and this run filled."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)


def whole_components(vector: Column, scale: int) -> Column:
    """Every component of a vector times ``scale``, rounded down; null where it is null or not finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.transform(vector, lambda x: F.when(finite(x), F.floor(scale * x.cast("double"))))
