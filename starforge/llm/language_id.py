"""Language identification: a sparse linear model over character n-grams, trained on the corpus itself."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.llm.inputs import table

#: Hash buckets of the n-grams (a power of two) and the n-gram lengths.
BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
#: About so many labelled rows of each language are drawn for training.
ROWS_PER_LANGUAGE = 1000
UNKNOWN = "und"

_MULTIPLIERS = np.array([2654435761, 2246822519, 3266489917], np.uint32)
_folded: list[np.ndarray] = []


def fold_characters() -> np.ndarray:
    """For every character of the basic plane: its lower-case letter, or a space for all else."""
    if not _folded:
        _folded.append(np.array([ord(c.lower()[0]) if c.isalpha() else 32 for c in map(chr, range(1 << 16))], np.uint32))
    return _folded[0]


def ngram_counts(text: str, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's n-grams and how often each occurs; runs of non-letters count as one space."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(codes < 1 << 16, fold_characters()[np.minimum(codes, (1 << 16) - 1)], codes)
    space = codes == 32
    codes = codes[np.append(True, ~(space[1:] & space[:-1]))[: len(codes)]]
    shift = np.uint32(32 - (buckets.bit_length() - 1))
    total = np.zeros(buckets, np.int64)
    rolling = np.zeros(len(codes), np.uint32)
    for n in ORDERS:
        if len(codes) < n:
            break
        rolling = rolling[: len(codes) - n + 1] + codes[n - 1 :] * _MULTIPLIERS[n - 1]
        mixed = (rolling ^ (rolling >> np.uint32(15))) * np.uint32(2246822519) + np.uint32(n)
        total += np.bincount(((mixed ^ (mixed >> np.uint32(13))) * np.uint32(3266489917)) >> shift, minlength=buckets)
    used = np.flatnonzero(total)
    return used, total[used]


@dataclass
class LanguageModel:
    """Weights per n-gram bucket and language; the last row is the constant."""

    languages: list[str] = field(default_factory=list)
    idf: np.ndarray = field(default_factory=lambda: np.ones(BUCKETS, np.float32))
    weights: np.ndarray = field(default_factory=lambda: np.zeros((BUCKETS + 1, 0), np.float32))
    temperature: float = 1.0

    def features(self, used: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Normalised TF-IDF values, with the constant behind them."""
        values = (1 + np.log(counts)) * self.idf[used]
        return np.append(used, len(self.idf)), np.append(values / max(np.sqrt(values @ values), 1e-9), 1.0)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        used, values = self.features(*ngram_counts(text, len(self.idf)))
        chances = softmax(values @ self.weights[used] / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(min(chances[best], 1.0))


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def follow_regularised_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int, n_labels: int, passes: int = 3, rate: float = 1.0, l1: float = 0.05, l2: float = 0.05, seed: int = 7) -> np.ndarray:
    """Multinomial logistic regression by FTRL-proximal steps with an elastic-net penalty."""
    push, squares = np.zeros((size, n_labels)), np.zeros((size, n_labels))
    solve = lambda p, s: np.where(np.abs(p) <= l1, 0.0, (np.sign(p) * l1 - p) / ((1 + np.sqrt(s)) / rate + l2))
    random = np.random.default_rng(seed)
    for _ in range(passes):
        for i in random.permutation(len(rows)):
            used, values = rows[i]
            p, s = push[used], squares[used]
            now = solve(p, s)
            error = softmax(values @ now)
            error[labels[i]] -= 1
            step = np.outer(values, error)
            grown = s + step**2
            push[used] = p + step - (np.sqrt(grown) - np.sqrt(s)) / rate * now
            squares[used] = grown
    return solve(push, squares)


def calibrated_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the labels are most likely."""
    if not len(labels):
        return 1.0
    tried = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def _counted(docs: DataFrame, text_col: str, *kept: Column) -> DataFrame:
    """The n-gram buckets and counts of each text that has letters."""
    rows = docs.select(F.col(text_col).cast("string").alias("text"), *kept)
    schema = T.StructType([*rows.schema.fields[1:], *T._parse_datatype_string("used array<int>, counts array<int>").fields])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [ngram_counts(t.as_py() or "") for t in part.column(0)]
                arrays = [pa.array([x[k].astype(np.int32) for x in found], pa.list_(pa.int32())) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *arrays], names=schema.names)

    return rows.mapInArrow(count, schema)


def _document_frequencies(docs: DataFrame, text_col: str) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs, over all rows; one partial sum leaves each task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total[ngram_counts(text.as_py() or "")[0]] += 1
                total[BUCKETS] += 1
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    summed = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(BUCKETS + 1, np.int64)
    total[summed["bucket"]] = summed["n"]
    return total[:BUCKETS], int(total[BUCKETS])


def train_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn to tell the values of ``lang_col`` apart from texts alone.

    Document frequencies cover all labelled rows. The model itself is fitted on a sample
    of about ``rows_per_language`` rows of each language, drawn by a hash of the text,
    copies once; a fifth of it sets the temperature instead. Rows without a label or text are skipped;
    without any labelled row the model knows no language.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy(F.col(lang_col).cast("string").alias("lang")).agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return LanguageModel()
    frequencies, n_rows = _document_frequencies(labelled, text_col)
    model = LanguageModel(sorted(sizes), (1 + np.log((1 + n_rows) / (1 + frequencies))).astype(np.float32))

    share = F.lit(0.0)
    for language, n in sizes.items():
        share = F.when(F.col(lang_col) == language, min(1.0, rows_per_language / n)).otherwise(share)
    drawn = labelled.where(F.pmod(F.xxhash64(text_col), F.lit(1_000_000)) < share * 1_000_000).dropDuplicates([text_col, lang_col])
    sample: pd.DataFrame = _counted(drawn, text_col, F.col(lang_col).cast("string").alias("lang"), F.xxhash64(text_col, F.lit(1)).alias("draw")).toPandas().sort_values("draw", ignore_index=True)
    rows = [model.features(np.asarray(u), np.asarray(c)) for u, c in zip(sample["used"], sample["counts"], strict=True)]
    labels = np.searchsorted(model.languages, sample["lang"])
    tuning = len(rows) // 5
    model.weights = follow_regularised_leader(rows[tuning:], labels[tuning:], BUCKETS + 1, len(model.languages)).astype(np.float32)
    logits = np.array([v @ model.weights[u] for u, v in rows[:tuning]]).reshape(tuning, len(model.languages))
    model.temperature = calibrated_temperature(logits, labels[:tuning])
    return model


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", *kept: str) -> DataFrame:
    """The id column, any ``kept`` columns, ``lang_pred`` and its chance ``score``, one row per input row.

    Texts that are null, empty or without a letter are ``und`` with a score of 0. Each
    text is read whole, and nothing but the text decides.
    """
    rows = docs.select(F.col(text_col).cast("string").alias(text_col), F.col(id_col), *(c for c in kept if c != text_col))
    returned = [*rows.schema.fields[1:], *(rows.schema.fields[:1] if text_col in kept else [])]
    schema = T.StructType([*returned, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*[*batch.columns[1:], batch.column(0)][: len(returned)], pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())], names=schema.names)

    return rows.mapInArrow(predict, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by its id's checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out fifth."""
    docs = table(spark, sf_dir, "documents")
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    return identify_language(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
