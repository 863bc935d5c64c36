"""Exact k-means over whole-number vectors whose parts are looked up in dictionaries."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.llm.inputs import table, whole_components

#: Vectors that share dictionaries; their codes fit in 16 bits.
CHUNK_ROWS = 1 << 16
#: Components must stay below this, so that every squared distance fits in 64 bits.
LARGEST_COMPONENT = 1 << 26


class EncodedVectors:
    """Vectors cut into blocks of dimensions, each block a dictionary of distinct subvectors and a code per vector.

    Neighbouring blocks are joined while a quarter of the vectors or fewer differ in them,
    so columns of few values and repeated vectors are looked up in one step.
    """

    def __init__(self, blocks: list[tuple[np.ndarray, np.ndarray]]) -> None:
        self.blocks = blocks  # (distinct subvectors, code per vector), in the order of the dimensions

    @classmethod
    def of(cls, vectors: np.ndarray) -> EncodedVectors:
        blocks = []
        for column in vectors.T:
            values, codes = np.unique(column, return_inverse=True)
            blocks.append((values[:, None], codes))
        joined = True
        while joined and len(blocks) > 1:
            joined, before, blocks = False, blocks, []
            for at in range(0, len(before), 2):
                pair = before[at : at + 2]
                both = cls._joined(*pair, most=len(vectors) // 4) if len(pair) == 2 else None
                blocks += [both] if both else pair
                joined = joined or both is not None
        return cls(blocks)

    @staticmethod
    def _joined(left: tuple, right: tuple, most: int) -> tuple[np.ndarray, np.ndarray] | None:
        if max(len(left[0]), len(right[0])) > most:
            return None
        pairs, codes = np.unique(left[1] * len(right[0]) + right[1], return_inverse=True)
        if len(pairs) > most:
            return None
        return np.hstack([left[0][pairs // len(right[0])], right[0][pairs % len(right[0])]]), codes

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first nearest centroid of every vector and the squared distance to it."""
        total, start = 0, 0
        for entries, codes in self.blocks:
            own = centroids[:, start : start + entries.shape[1]]
            start += entries.shape[1]
            total = total + ((entries[:, None, :] - own) ** 2).sum(2)[codes]
        cluster = total.argmin(1)
        return cluster, total[np.arange(len(cluster)), cluster]

    def sums(self, cluster: np.ndarray, k: int) -> np.ndarray:
        """The sum of each cluster's vectors, from how often it has each dictionary entry."""
        parts = []
        for entries, codes in self.blocks:
            often = np.bincount(cluster * len(entries) + codes, minlength=k * len(entries))
            parts.append(often.reshape(k, len(entries)) @ entries)
        return np.hstack(parts)

    def stored(self) -> dict[str, object]:
        return {
            "shapes": [n for entries, _ in self.blocks for n in entries.shape],
            "entries": b"".join(entries.astype("<i8").tobytes() for entries, _ in self.blocks),
            "codes": b"".join(codes.astype("<u2").tobytes() for _, codes in self.blocks),
        }

    @classmethod
    def read(cls, shapes: list[int], entries: bytes, codes: bytes) -> EncodedVectors:
        sizes = list(zip(shapes[::2], shapes[1::2], strict=True))
        values, at, blocks = np.frombuffer(entries, "<i8"), 0, []
        rows = np.frombuffer(codes, "<u2").reshape(len(sizes), -1)
        for (n, width), own in zip(sizes, rows, strict=True):
            blocks.append((values[at : at + n * width].reshape(n, width), own.astype(np.int64)))
            at += n * width
        return cls(blocks)


def _encoded(vectors: DataFrame) -> DataFrame:
    """One row per chunk of (``id``, ``v``) rows: their ids and encoded vectors."""
    ids = T.ArrayType(vectors.schema["id"].dataType)
    schema = T.StructType([T.StructField("ids", ids), *T._parse_datatype_string("shapes array<int>, entries binary, codes binary").fields])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(at, CHUNK_ROWS)
                values = part.column("v").flatten().to_numpy().reshape(part.num_rows, -1)
                if values.size and np.abs(values).max() >= LARGEST_COMPONENT:
                    raise ValueError(f"a vector has a component of {LARGEST_COMPONENT} or more")
                stored = EncodedVectors.of(values).stored()
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("id")),
                    pa.array([stored["shapes"]], pa.list_(pa.int32())), pa.array([stored["entries"]]), pa.array([stored["codes"]]),
                ], names=schema.names)

    return vectors.mapInArrow(encode, schema)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, EncodedVectors]]:
    for batch in batches:
        for i in range(batch.num_rows):
            shapes, entries, codes = (batch.column(c)[i].as_py() for c in ("shapes", "entries", "codes"))
            yield batch.column("ids")[i].values, EncodedVectors.read(shapes, entries, codes)


def _totals(chunks: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, list[int], list[int]]:
    """Each cluster's vector sum, size and summed distance; one partial sum leaves each task."""
    k, dims = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, dims + 2), np.int64)
        for _, vectors in _chunks(batches):
            cluster, distance = vectors.nearest(centroids)
            total[:, :dims] += vectors.sums(cluster, k)
            total[:, dims] += np.bincount(cluster, minlength=k)
            np.add.at(total[:, dims + 1], cluster, distance)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "total"])

    # Exact beyond 64 bits: decimals hold the sums of all tasks.
    rows = chunks.mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total")).collect()
    totals = np.zeros(k * (dims + 2), object)
    for row in rows:
        totals[row["place"]] = int(row["total"])
    totals = totals.reshape(k, dims + 2)
    return totals[:, :dims], list(totals[:, dims]), list(totals[:, dims + 1])


def cluster_vectors(vectors: DataFrame, dims: int, k: int = 8, rounds: int = 10, id_col: str = "vec_id", vector_col: str = "vector",
                    first: Callable[[Column], Column] = lambda i: F.xxhash64(i)) -> DataFrame:
    """K-means with exact whole-number arithmetic: one row per vector that takes part.

    The first centroids are the ``k`` vectors whose ids come first by ``first``. Each round
    assigns every vector to its nearest centroid (ties: the smaller number) and moves each
    centroid that has vectors to their mean, rounded down. Returns the id, ``cluster``,
    ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed over the
    cluster and over all) and ``centroid``.

    The vectors are arrays of ``dims`` whole numbers below ``LARGEST_COMPONENT``. They are
    encoded once, and a round only computes the distances of the distinct subvectors. Rows
    with a null id, a null vector, one of another length or a null in it take no part.
    Repeated rows count as often as they occur. Fewer than ``k`` vectors give fewer
    clusters, and none give no rows.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("v"))
    rows = rows.where(f"id is not null and size(v) = {dims} and not exists(v, x -> x is null)")
    seeds = rows.orderBy(first(F.col("id")), "id", "v").limit(k).collect()
    name = vectors.schema[id_col]
    schema = T.StructType([T.StructField(name.name, name.dataType), *T._parse_datatype_string("cluster int, distance long").fields])
    centroids = np.array([r["v"] for r in seeds], np.int64).reshape(len(seeds), dims)
    chunks = _encoded(rows).checkpoint() if seeds else _encoded(rows)
    for _ in range(rounds if seeds else 0):
        sums, sizes, _ = _totals(chunks, centroids)
        moved = np.array([[x // n for x in total] if n else old for total, n, old in zip(sums, sizes, centroids, strict=True)], np.int64)
        if (moved == centroids).all():  # further rounds would change nothing
            break
        centroids = moved
    inertia = _totals(chunks, centroids)[2] if seeds else []

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, encoded in _chunks(batches):
            cluster, distance = encoded.nearest(centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], names=schema.names)

    about = [(i, own, sum(inertia), c.tolist()) for i, (own, c) in enumerate(zip(inertia, centroids, strict=True))]
    clusters = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    # There are k clusters, so they are sent to every task.
    return chunks.mapInArrow(assign, schema).join(F.broadcast(clusters), "cluster").select(
        name.name, "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight clusters of the 64-dimensional embeddings, in whole 1024ths, with each centroid's checksum."""
    vectors = table(spark, sf_dir, "embeddings").select("vec_id", whole_components(F.col("embedding"), 1024).alias("vector"))
    found = cluster_vectors(vectors, dims=64, first=lambda i: F.sha2(F.concat(F.lit("3:"), i.cast("string")), 256))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
