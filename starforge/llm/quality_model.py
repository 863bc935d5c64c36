"""Document quality: logistic regression over hashed word n-grams, trained on labelled documents."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.llm.inputs import table

#: Hash buckets of the n-grams (a power of two).
BUCKETS = 1 << 18
#: About so many labelled documents of each label are drawn for training.
ROWS_PER_LABEL = 2500
#: A document with this score or more is predicted to be good.
GOOD_SCORE = 0.3

#: In UTF-8: runs of letters and digits, and runs of signs. Case is kept, since shouting tells something.
WORDS = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+")
_PAIR, _MIX = np.uint32(2654435761), np.uint32(2246822519)
#: Stands for every pair in which a word follows itself.
_REPEATED = np.uint32(1)


def word_ngrams(text: bytes | None, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's words and word pairs, and values of unit length that grow with their counts.

    The constant comes last, in a bucket of its own behind the others.
    """
    words = np.fromiter(map(crc32, WORDS.findall(text or b"")), np.uint32)
    pairs = np.where(words[1:] == words[:-1], _REPEATED, (words[:-1] * _PAIR) ^ words[1:])
    mixed = np.concatenate([words, pairs * _MIX])
    used, counts = np.unique((mixed ^ (mixed >> np.uint32(15))) & np.uint32(buckets - 1), return_counts=True)
    values = 1 + np.log(counts)
    return np.append(used, buckets).astype(np.int64), np.append(values / max(np.sqrt(values @ values), 1.0), 1.0)


def _chance(logit: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


@dataclass
class QualityModel:
    """A weight per n-gram bucket; the last one is the constant."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS + 1, np.float32))

    def score(self, text: bytes | None) -> float:
        """The chance, from 0 to 1, that a text is good. An empty or null text gets that of the constant alone."""
        used, values = word_ngrams(text, len(self.weights) - 1)
        return _chance(self.weights[used] @ values)


def follow_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int, passes: int = 4,
                  rate: float = 3.0, l1: float = 0.01, l2: float = 0.01, seed: int = 7) -> np.ndarray:
    """Weights of a two-class logistic regression by FTRL-proximal steps, one row at a time."""
    push, squares = np.zeros(size), np.zeros(size)

    def leader(p: np.ndarray, s: np.ndarray) -> np.ndarray:
        return np.where(np.abs(p) <= l1, 0.0, (np.sign(p) * l1 - p) / ((1 + np.sqrt(s)) / rate + l2))

    random = np.random.default_rng(seed)
    for _ in range(passes):
        for i in random.permutation(len(rows)):
            used, values = rows[i]
            p, s = push[used], squares[used]
            now = leader(p, s)
            step = (_chance(now @ values) - labels[i]) * values
            grown = s + step**2
            push[used] = p + step - (np.sqrt(grown) - np.sqrt(s)) / rate * now
            squares[used] = grown
    return leader(push, squares)


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", rows_per_label: int = ROWS_PER_LABEL) -> QualityModel:
    """Learn from texts which documents ``labels`` marks 1 (good) rather than 0.

    The model is fitted on about ``rows_per_label`` labelled documents of each label, drawn
    by a hash of their id; the constant is then set back to the labels' true shares. Rows
    without an id, or with another label than 0 or 1, are skipped; a document labelled both
    ways counts as bad. Labels without a document teach nothing. Without any label every
    score is 0.5, and with one label alone the scores lean to it.
    """
    rated = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("rated")).agg(
        F.min(F.col(label_col).cast("int")).alias("label"))
    sizes = {r["label"]: r["n"] for r in rated.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return QualityModel()
    share = F.when(F.col("label") == 0, min(1.0, rows_per_label / sizes.get(0, 1))).otherwise(min(1.0, rows_per_label / sizes.get(1, 1)))
    drawn = rated.where(F.pmod(F.xxhash64("rated"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select(F.col(id_col).alias("rated"), F.col(text_col).cast("string").cast("binary").alias("text"))
    # The drawn labels are a bounded number of ids, so the texts need no shuffle.
    sample = texts.join(F.broadcast(drawn), "rated")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                found = [word_ngrams(t.as_py()) for t in part.column("text")]
                yield pa.RecordBatch.from_arrays([
                    pa.array(part.column("rated").cast(pa.string())), part.column("label"),
                    pa.array([u.astype(np.int32) for u, _ in found], pa.list_(pa.int32())),
                    pa.array([v.astype(np.float32) for _, v in found], pa.list_(pa.float32())),
                ], names=["id", "label", "used", "values"])

    rows = sample.mapInArrow(count, "id string, label int, used array<int>, values array<float>").toPandas()
    rows = rows.sort_values(["id", "label"], ignore_index=True)
    marks = rows["label"].to_numpy(np.float64)
    features = [(np.asarray(u, np.int64), np.asarray(v, np.float64)) for u, v in zip(rows["used"], rows["values"], strict=True)]
    weights = follow_leader(features, marks, BUCKETS + 1)
    if 0 < marks.sum() < len(marks):
        weights[-1] += np.log(sizes[1] / sizes[0]) - np.log(marks.sum() / (len(marks) - marks.sum()))
    return QualityModel(weights.astype(np.float32))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1, higher is better), one row per input row, repeated rows included.

    Each text is read whole, and nothing but the text decides. An empty table gives no rows.
    """
    rows = docs.select(F.col(text_col).cast("string").cast("binary"), F.col(id_col))
    schema = T.StructType([rows.schema.fields[1], T.StructField("score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([shared.value.score(t.as_py()) for t in batch.column(0)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(1), scores], names=schema.names)

    return rows.mapInArrow(score, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: one in five, by its id's checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document, by a model that never saw the held-out fifth of the labels."""
    docs = table(spark, sf_dir, "documents")
    model = train_quality_model(docs, table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id"))))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
