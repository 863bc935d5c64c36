"""Nearest vectors against scores of all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from starforge.llm import vector_search
from starforge.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, vector array<long>, score string, rank string"


def all_pairs(queries: list, vectors: list, k: int) -> list:
    out = []
    usable = lambda r: r[0] is not None and r[1] and None not in r[1]
    for q in filter(usable, queries):
        others = [v for v in vectors if usable(v) and len(v[1]) == len(q[1])]
        if q in others:
            others.remove(q)
        scores = sorted((-sum(a * b for a, b in zip(q[1], v[1], strict=True)), v[0]) for v in others)[:k]
        out += [(q[0], rank + 1, i, -s) for rank, (s, i) in enumerate(scores)]
    return sorted(out)


@pytest.mark.parametrize("shard_rows", [10_000, 60])
def test_equals_all_pairs(spark, shard_rows: int) -> None:
    rng = random.Random(shard_rows)
    vectors = [(i, [rng.randint(-3, 3) for _ in range(4)]) for i in range(600)]
    vectors += [(7, vectors[7][1]), (8, [9, 9, 9, 9]), (700, None), (701, []), (702, [1, None, 2, 3]), (None, [1, 2, 3, 4]), (703, [1, 2]), (704, [3, 4])]
    queries = [v for v in vectors if v[0] is None or v[0] % 20 in (0, 3, 7, 8)]
    frame = lambda rows: spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    got = nearest_vectors(frame(queries), frame(vectors), shard_rows=shard_rows, query_rows=50).collect()
    assert sorted(map(tuple, got)) == all_pairs(queries, vectors, 5)


def test_tasks_hold_a_bounded_number_of_queries(spark, monkeypatch) -> None:
    monkeypatch.setattr(vector_search, "TASK_NUMBERS", 400)
    most = 150  # two blocks of about 50 queries with 4 numbers each
    real = PandasCogroupedOps.applyInPandas

    def bounded(self, func, schema):
        def checked(asked, shard):
            assert len(asked) <= most, len(asked)
            return func(asked, shard)

        return real(self, checked, schema)

    monkeypatch.setattr(PandasCogroupedOps, "applyInPandas", bounded)
    rng = random.Random(5)
    vectors = [(i, [rng.randint(-9, 9) for _ in range(4)]) for i in range(600)]
    df = spark.createDataFrame([(*r, "x", "y") for r in vectors], SCHEMA)
    got = nearest_vectors(df, df, shard_rows=200, query_rows=50).collect()
    assert sorted(map(tuple, got)) == all_pairs(vectors, vectors, 5)


def test_shards_out_of_reach_get_no_queries(spark, monkeypatch) -> None:
    met = spark.sparkContext.accumulator(0)
    real = PandasCogroupedOps.applyInPandas

    def counted(self, func, schema):
        def search(asked, shard):
            met.add(len(asked))
            return func(asked, shard)

        return real(self, search, schema)

    monkeypatch.setattr(PandasCogroupedOps, "applyInPandas", counted)
    rng = random.Random(9)
    # Eight clusters far apart; a third of all vectors are equal.
    middles = [[rng.choice([-500, 500]) for _ in range(6)] for _ in range(8)]
    vectors = [(i, [x + rng.randint(-9, 9) for x in middles[i % 8]] if i % 3 else [500] * 6) for i in range(2400)]
    df = spark.createDataFrame([(*r, "x", "y") for r in vectors], SCHEMA)
    queries = [v for v in vectors if v[0] % 10 == 0]
    got = nearest_vectors(df.where("vec_id % 10 = 0"), df, shard_rows=100).collect()
    assert sorted(map(tuple, got)) == all_pairs(queries, vectors, 5)
    assert met.value < len(queries) * 24 / 2, met.value


def test_empty_tables(spark) -> None:
    df = spark.createDataFrame([(1, [1, 2], "x", "y")], SCHEMA)
    assert nearest_vectors(df, df).count() == 0
    assert nearest_vectors(df, df.limit(0)).count() == 0
    assert nearest_vectors(df.limit(0), df).count() == 0
