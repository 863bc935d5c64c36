"""Removes passages of lines that an earlier document already has."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.inputs import table

WINDOW = 3
#: White space of all scripts, which is left out at both ends when lines are compared.
BLANKS = "".join(c for c in map(chr, range(1 << 16)) if c.isspace())


def bare(line: Column) -> Column:
    """A line without the white space around it."""
    return F.trim(line, F.lit(BLANKS))


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text", kept: Sequence[str] = ()) -> DataFrame:
    """Drop every run of ``window`` or more lines that occurs earlier in the corpus.

    Lines are compared without the white space around them, and blank lines are passed over. Every
    ``window`` consecutive lines are hashed; of each window that occurs more than once,
    the first occurrence (by id, then position) stays and the lines that later ones cover
    are removed. A text of fewer lines has no window and stays as it is.

    Returns the id column, the text column, ``n_lines`` and ``n_removed`` (blank lines not
    counted), and any ``kept`` columns, one row per input row. A null text stays null with no lines; a text whose
    lines all go becomes empty. Rows that repeat both id and text are one document, so
    they never remove each other's lines. An empty table gives no rows. Everything runs in
    Spark's own functions; a window shared by a third of all documents is counted before it
    is shuffled, and its occurrences join against a single row.
    """
    lines = F.split("text", "\n")
    others = [F.col(name).alias(f"kept_{i}") for i, name in enumerate(kept)]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), *others).withColumn("text_key", F.xxhash64("text"))
    written = F.filter(F.transform(lines, lambda line, i: F.struct(i.alias("at"), bare(line).alias("line"))), lambda x: x.line != "")
    marks = F.transform("written", lambda x, i: F.struct(x.at.alias("at"), F.xxhash64(x.line).alias("a"), F.xxhash64(x.line, F.lit(window)).alias("b")))
    starts = F.expr(f"sequence(1, size(marks) - {window - 1})")
    ahead = lambda i, field: [F.element_at("marks", i + k)[field] for k in range(window)]
    windows = F.transform(starts, lambda i: F.struct(F.xxhash64(*ahead(i, "a")).alias("a"), F.xxhash64(*ahead(i, "b")).alias("b"), F.array(*ahead(i, "at")).alias("covers")))
    found = (
        rows.select("id", "text_key", written.alias("written"))
        .select("id", "text_key", marks.alias("marks"))
        .where(F.size("marks") >= window)
        .select("id", "text_key", F.explode(windows).alias("w"))
        .select("id", "text_key", "w.a", "w.b", "w.covers")
    )
    place = F.struct("id", "text_key", F.col("covers")[0].alias("at"))
    repeated = found.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").select("a", "b", "first")
    later = found.join(repeated, ["a", "b"]).where(place != F.col("first"))
    covered = later.groupBy(F.col("id").alias("later_id"), F.col("text_key").alias("later_key")).agg(F.array_distinct(F.flatten(F.collect_set("covers"))).alias("covered"))

    same = F.col("id").eqNullSafe(F.col("later_id")) & (F.col("text_key") == F.col("later_key"))
    left = F.transform(F.array_except(F.expr("sequence(0, size(lines) - 1)"), "covered"), lambda i: F.get("lines", i))
    return (
        rows.join(covered, same, "left")
        .select("id", "text", lines.alias("lines"), "covered", *(f"kept_{i}" for i in range(len(kept))))
        .select(
            F.col("id").alias(id_col),
            F.when(F.col("covered").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias(text_col),
            F.coalesce(F.size(F.filter("lines", lambda x: bare(x) != "")), F.lit(0)).cast("long").alias("n_lines"),
            F.coalesce(F.size("covered"), F.lit(0)).cast("long").alias("n_removed"),
            *(F.col(f"kept_{i}").alias(name) for i, name in enumerate(kept)),
        )
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one already has."""
    return remove_repeated_lines(table(spark, sf_dir, "documents"))
