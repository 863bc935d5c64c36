"""Batch load of a landing folder of CSV files into its bronze table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.feeds import Feed
from ..sources.lake import Lake
from ..sources.landing import read_landing_csv
from .bronze import bronze_feed


def load_landing_folder(spark: SparkSession, folder: str, feed: Feed, lake: Lake) -> DataFrame:
    """Replace the feed's bronze table by all files below ``folder``, and return its fields, file and load time.

    Every text is kept as sent, and a missing value stays apart from an empty one (see
    ``csv_read_options``). The file is its path below the folder. A rerun gives the same rows.
    """
    lake.overwrite(bronze_feed(read_landing_csv(spark, folder, feed), feed), "bronze", feed.bronze_table)
    names = [feed.lineage_column(role) for role in ("file", "loaded")]
    return lake.read("bronze", feed.bronze_table).select(*feed.fields, *names)
