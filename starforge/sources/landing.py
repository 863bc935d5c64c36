"""Reading landed feed data, batch or stream.

A *landing relation* is a feed's declared fields plus ``feed_file`` (the file a
row arrived in) and ``landed_at`` (when that file landed). It comes either from a
Parquet export of the landing zone, which already carries both columns, or from a
folder of comma-separated files, where the file path and the file's modification
time supply them.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .feeds import FILE_COLUMN, LANDED_COLUMN, Feed
from .files import make_folder


def csv_read_options() -> dict[str, str]:
    """CSV options that keep every field exactly as sent.

    Nothing is trimmed, a field without any character is null, and two quotes are an
    empty text. Spark needs some text that stands for null while it parses; it is drawn
    anew for each read, so no text that a file holds can be taken for it. A quoted field
    may hold line breaks of any kind, so each file is read by one task. Only where a file's
    own lines end in CR LF is a CR LF within a field read as LF.
    """
    return {
        "header": "true",
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "nullValue": uuid.uuid4().hex,
        "mode": "PERMISSIVE",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "recursiveFileLookup": "true",
    }


def _declared(df: DataFrame, feed: Feed) -> list[Column]:
    """The feed's fields in declared order and type; a value that does not fit is null."""
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in feed.schema.fields:
        c = F.col(field.name)
        if have.get(field.name) != field.dataType:
            c = c.try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return cols


def feed_export_path(folder: str, feed: Feed) -> str:
    return f"{folder.rstrip('/')}/{feed.name}.parquet"


def read_feed_export(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Landing relation from ``<folder>/<feed>.parquet`` (fields, feed_file, landed_at)."""
    df = spark.read.parquet(feed_export_path(folder, feed))
    return df.select(*_declared(df, feed), F.col(FILE_COLUMN), F.col(LANDED_COLUMN))


def csv_scan(spark: SparkSession, path: str, feed: Feed, **options: str) -> DataFrame:
    """Read comma-separated files with a header, binding columns by position.

    Empty fields, values that do not parse in the declared type and missing
    trailing fields are null; extra fields are dropped; the row is kept.
    """
    return spark.read.schema(feed.schema).options(**{**csv_read_options(), **options}).csv(path)


def file_lineage(df: DataFrame, root: str | None = None) -> DataFrame:
    """Add ``feed_file`` (the source file) and ``landed_at`` (its modification time).

    Both come from the file source's hidden ``_metadata`` column, so they are
    taken at the scan with no extra pass. With ``root``, ``feed_file`` is the path
    relative to that landing folder; otherwise it is the full path. ``landed_at``
    is wall-clock time in the session time zone, as ``timestamp_ntz``.
    """
    # The path is URL-encoded, except that a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    if root is not None:
        prefix = re.escape(root.rstrip("/").split(":", 1)[-1].lstrip("/")) + "/"
        path = F.regexp_replace(path, "^.*?" + prefix, "")
    return df.select(
        *[F.col(c) for c in df.columns],
        path.alias(FILE_COLUMN),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias(LANDED_COLUMN),
    )


def read_landing_csv(spark: SparkSession, path: str, feed: Feed, **options: str) -> DataFrame:
    """Landing relation from a folder of CSV files (searched recursively)."""
    return file_lineage(csv_scan(spark, path, feed, **options), root=path)


def stream_landing_csv(spark: SparkSession, path: str, feed: Feed, max_files_per_trigger: int | None = None,
                       **options: str) -> DataFrame:
    """Streaming landing relation: new CSV files under ``path`` as they arrive, oldest first.

    A landing folder that does not exist yet is made, and has no rows so far. Files are
    tracked by name for as long as the checkpoint lives, so a file that
    arrives again under the same name is not read again.
    """
    make_folder(spark, path)
    reader = spark.readStream.schema(feed.schema).options(
        **{**csv_read_options(), "maxFileAge": "36500d", **options}
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return file_lineage(reader.csv(path), root=path)
