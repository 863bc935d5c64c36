"""Hard negatives against a plain search over all rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from starforge.llm.hard_negatives import hard_negatives, negatives_in_order

SCHEMA = "vec_id long, label int, vector array<long>, score string, anchor string"


def plain_search(rows: list, positives: int = 5, negatives: int = 5, percent: int = 80) -> list:
    usable = [r for r in rows if r[0] is not None and r[1] is not None and r[2] and None not in r[2]]
    by_id: dict = {}
    for r in usable:
        by_id[r[0]] = min(by_id.get(r[0], r), r)
    out = []
    for anchor in (r for r in by_id.values() if r[0] % 10 == 0):
        scored = sorted((-sum(a * b for a, b in zip(anchor[2], r[2], strict=True)), r[0], r[1])
                        for r in by_id.values() if r[0] != anchor[0] and len(r[2]) == len(anchor[2]))
        for top, positive, _ in [s for s in scored if s[2] == anchor[1]][:positives]:
            near = [s for s in scored if s[2] != anchor[1] and percent * -top <= 100 * -s[0] <= 100 * -top]
            out += [(anchor[0], positive, n, s[1], -top, -s[0]) for n, s in enumerate(near[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_rows", [10_000, 70])
def test_equals_a_plain_search(spark, shard_rows: int) -> None:
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 2), [rng.randint(-3, 3) for _ in range(4)]) for i in range(400)]
    rows += [(10, 0, [3, 3, 3, 3]), rows[20], rows[21], (None, 1, [1, 2, 3, 4]), (500, None, [1, 2, 3, 4]), (510, 1, None), (520, 1, []),
             (530, 1, [1, None, 2, 2]), (540, 1, [1, 2]), (541, 1, [2, 2]), (542, 2, [2, 2]), (550, 1, [0, 0, 0, 0])]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    got = hard_negatives(df, F.col("vec_id") % 10 == 0, shard_rows=shard_rows)
    assert sorted(map(tuple, got.collect())) == plain_search(rows)


def test_a_third_of_all_rows_are_equal(spark) -> None:
    rng = random.Random(4)
    rows = [(i, i % 2, [2, 1, 2] if i % 3 == 0 else [rng.randint(0, 3) for _ in range(3)]) for i in range(300)]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    got = hard_negatives(df, F.col("vec_id") % 10 == 0, positives=3, negatives=4, percent=60, shard_rows=90)
    assert sorted(map(tuple, got.collect())) == plain_search(rows, 3, 4, 60)


def test_windows_stay_open_across_batches(spark) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        pairs = [(1, 10, 3, False), (1, 10, 5, True), (1, 9, 4, False), (1, 8, 6, False), (1, 7, 7, False), (2, 8, 1, False)]
        df = spark.createDataFrame(pairs, "anchor long, score long, id long, positive boolean")
        got = negatives_in_order(df, 5, 80).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, got)) == [(1, 5, 1, 3, 10, 10), (1, 5, 2, 4, 10, 9), (1, 5, 3, 6, 10, 8)]


def test_tables_without_anchors_or_negatives(spark) -> None:
    df = spark.createDataFrame([(1, 1, [1, 2], "x", "y"), (2, 1, [2, 2], "x", "y")], SCHEMA)
    for rows, anchor in ((df.limit(0), F.lit(True)), (df, F.lit(False)), (df, F.lit(True))):
        assert hard_negatives(rows, anchor).count() == 0
