"""Exactly-once ingestion of landing files with Structured Streaming.

The landing folder is read as a file stream: each new file is taken once, its
name recorded in the checkpoint's source log, and its rows appended to the
bronze table by the file sink, whose commit log makes every micro-batch appear
exactly once. Stopping and restarting with the same checkpoint resumes after the
last committed batch; a file that arrives again under a known name is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.bronze import bronze_feed
from ..sources.feeds import ORDER_ITEMS, Feed
from ..sources.landing import stream_landing_csv


def ingest_landing_stream(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                          feed: Feed = ORDER_ITEMS, max_files_per_trigger: int = 64) -> DataFrame:
    """Append every not-yet-seen landing file to the bronze table, then stop.

    Runs all available files in micro-batches of at most ``max_files_per_trigger``
    files (oldest first) and returns the bronze table as committed so far.
    """
    stream = bronze_feed(stream_landing_csv(spark, landing, feed, max_files_per_trigger), feed)
    query = (
        stream.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # Before the first row there is no stored schema to read.
    return spark.read.schema(stream.schema).parquet(table_path)
