"""Spark settings the jobs are designed for on a large cluster.

The library never changes a running session; pass these to the session builder
(or spark-defaults) when starting one. Sizes assume executors with a few GB of
memory per core and feeds of many files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_SETTINGS = {
    # Re-plan at run time: merge small shuffle partitions, split skewed ones,
    # switch to broadcast joins when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    # Start with enough shuffle partitions for the largest stage; adaptive
    # execution coalesces them for smaller ones.
    "spark.sql.shuffle.partitions": "8000",
    # Scan splits of 256 MB keep tasks long enough to amortise scheduling.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Broadcast only what is measured to be small.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Recomputed shuffle output must not depend on row order.
    "spark.sql.execution.sortBeforeRepartition": "true",
    # Wall-clock times in the feeds carry no zone; read them as UTC.
    "spark.sql.session.timeZone": "UTC",
}


def cluster_session(app_name: str = "starforge", **overrides: str) -> SparkSession:
    """A session built with ``CLUSTER_SETTINGS`` (and any overrides).

    ``spark.checkpoint.dir`` is left to the cluster's own configuration; it must
    name shared storage.
    """
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**CLUSTER_SETTINGS, **overrides}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
