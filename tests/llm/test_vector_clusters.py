"""Exact k-means against a plain version."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from starforge.llm.vector_clusters import EncodedVectors, cluster_vectors

SCHEMA = "vec_id string, vector array<long>, cluster string, distance string"


def plain_clusters(rows: list, k: int, rounds: int) -> list:
    """Rows of (id, vector) with their cluster, distance and the two sums; ids in order of the first centroids."""
    vectors = [v for _, v in rows]
    centroids = [v for _, v in sorted(rows)[:k]]
    for n in range(rounds + 1):
        found = [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids)) for v in vectors]
        for i in range(len(centroids) if n < rounds else 0):
            own = [v for v, (_, c) in zip(vectors, found, strict=True) if c == i]
            centroids[i] = [sum(x) // len(own) for x in zip(*own, strict=True)] if own else centroids[i]
    inertia = [sum(d for d, c in found if c == i) for i in range(len(centroids))]
    return sorted((i, c, d, inertia[c], sum(inertia), centroids[c]) for (i, _), (d, c) in zip(rows, found, strict=True))


@pytest.mark.parametrize("rounds", [0, 1, 10])
def test_equals_a_plain_version(spark, rounds: int) -> None:
    rng = random.Random(rounds)
    rows = [(f"{i:03}", [rng.randint(-9, 9) for _ in range(5)]) for i in range(300)]
    rows += [("000", rows[0][1])] * 150  # one vector makes up a third of the rows, and two first centroids are equal
    odd = [(None, [1] * 5), ("x", None), ("y", []), ("z", [1, 2]), ("w", [1, None, 1, 1, 1])]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows + odd], SCHEMA)
    got = cluster_vectors(df, dims=5, k=4, rounds=rounds, first=lambda i: i)
    assert sorted(tuple(r) for r in got.collect()) == plain_clusters(rows, 4, rounds)


def test_few_and_no_vectors(spark) -> None:
    df = spark.createDataFrame([("a", [5, 5], "x", "y"), ("b", [1, 1], "x", "y")], SCHEMA)
    assert {r.distance for r in cluster_vectors(df, dims=2, k=8).collect()} == {0}
    assert cluster_vectors(df.limit(0), dims=2).count() == 0


def test_components_that_would_overflow_are_refused(spark) -> None:
    df = spark.createDataFrame([("a", [1 << 40, 5], "x", "y")], SCHEMA)
    with pytest.raises(Exception, match="component"):
        cluster_vectors(df, dims=2).count()


def test_encoding_is_lossless_and_joins_repeated_parts() -> None:
    random_ = np.random.default_rng(2)
    few = random_.integers(0, 3, (2000, 4))
    vectors = np.hstack([few, random_.integers(-500, 500, (2000, 3))])
    stored = EncodedVectors.of(vectors).stored()
    read = EncodedVectors.read(**stored)
    assert (np.hstack([entries[codes] for entries, codes in read.blocks]) == vectors).all()
    assert read.blocks[0][0].shape == (81, 4)
    distance = ((vectors[:, None] - vectors[:5]) ** 2).sum(2)
    cluster, nearest = read.nearest(vectors[:5])
    assert (nearest == distance.min(1)).all() and (cluster == distance.argmin(1)).all()
