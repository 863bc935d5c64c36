"""Operators built for scale, checked against brute force on small made-up data."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from starforge.operators import dedup
from starforge.operators.dedup import asc, keep_first
from starforge.operators.graph import connected_components
from starforge.operators.quality import duplicate_key_summary, null_counts, table_profile
from starforge.operators.sequence import global_row_number, previous_in_sequence
from starforge.operators.sketches import frequent_items
from starforge.plans import checks


def _events(spark, n=3000, seed=1):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot key holds about a third of the rows; some keys and order values are null.
        key = "hot" if rnd.random() < 0.35 else rnd.choice(["a", "b", "c", None])
        day = rnd.randint(1, 20)
        rows.append((key, f"2025-01-{day:02d} {rnd.randint(0, 23):02d}:00:00", rnd.choice([None, str(i)]), i))
    return spark.createDataFrame(rows, "k string, ts string, tie string, v int").withColumn(
        "ts", F.to_timestamp("ts"))


def test_previous_in_sequence_matches_a_plain_window(spark):
    df = _events(spark)
    got = previous_in_sequence(df, ["k"], ["ts", "tie", "v"], F.to_date("ts"), ["v"])
    w = Window.partitionBy("k").orderBy(*asc("ts", "tie", "v"))
    expected = df.withColumn("prev_v", F.lag("v").over(w))
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in expected.collect())


def test_global_row_number_is_a_permutation_in_order(spark):
    df = _events(spark)
    order = [F.col("v").desc()]
    got = global_row_number(df, order, partitions=5).select("v", "row_no").collect()
    expected = df.select("v", F.row_number().over(Window.orderBy(*order)).alias("row_no")).collect()
    assert sorted(tuple(r) for r in got) == sorted(tuple(r) for r in expected)


def test_keep_first_takes_the_first_by_order(spark):
    df = spark.createDataFrame([("toy", "Toys"), ("toy", "Games"), (None, "x"), (None, "a")], "code string, name string")
    got = sorted(keep_first(df, ["code"], asc("name")).collect(), key=lambda r: str(r.code))
    assert [tuple(r) for r in got] == [(None, "a"), ("toy", "Games")]


def test_frequent_items_error_bound(spark):
    rnd = random.Random(3)
    values = ["hot"] * 3000 + ["warm"] * 600 + [str(rnd.randint(0, 4000)) for _ in range(7000)] + [None] * 500
    df = spark.createDataFrame([(v,) for v in values], "item string").repartition(6)
    truth = Counter(v for v in values if v)
    found = {r["item"]: r for r in frequent_items(df, "item", 0.05, tracked=500).collect()}
    assert set(found) == {"hot", "warm"}
    for item, row in found.items():
        assert row.total == 10_600
        assert abs(truth[item] - row.estimate) <= 3.5 / 500 * row.total
    assert frequent_items(df.limit(0), "item", 0.05).count() == 0


def _brute_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_link = {}
    for node, link in pairs:
        find(node)
        if link is not None:
            by_link.setdefault(link, []).append(node)
    for nodes in by_link.values():
        for other in nodes[1:]:
            parent[find(other)] = find(nodes[0])
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return {node: min(members) for members in groups.values() for node in members}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(5)
    pairs = [(f"C{rnd.randint(0, 300):03d}", rnd.choice([None, f"p{rnd.randint(0, 200)}"])) for _ in range(600)]
    df = spark.createDataFrame(pairs, "node string, link string")
    got = {r.node: r.component for r in connected_components(df.select("node"), df).collect()}
    assert got == _brute_components(pairs)


def test_quality_profiles(spark):
    df = spark.createDataFrame([(1, None), (1, "x"), (2, "")], "a int, b string")
    nulls = {r.column_name: (r.null_count, r.row_count) for r in null_counts(df).collect()}
    assert nulls == {"a": (0, 3), "b": (1, 3)}
    assert tuple(duplicate_key_summary(df, ["a"]).first()) == (1, 1)
    profile = [tuple(r) for r in table_profile(df).orderBy("position").collect()]
    assert profile == [(1, "a", "int", 3, 0), (2, "b", "string", 3, 1)]


def test_a_long_chain_of_links_is_one_component(spark):
    chain = [(f"{i:04d}", f"link{i + k}") for i in range(1000) for k in (0, 1)]
    df = spark.createDataFrame([*chain, ("x", None), ("y", "alone")], "node string, link string")
    got = {r.node: r.component for r in connected_components(df.select("node"), df).collect()}
    assert got == {f"{i:04d}": "0000" for i in range(1000)} | {"x": "x", "y": "y"}


def test_many_rows_are_deduplicated_and_compared_in_small_parts(spark, monkeypatch):
    rows = [(None if i % 3 == 0 else f"k{i % 150}", i) for i in range(600)]
    df = spark.createDataFrame(rows, "code string, n int")
    expected = sorted(map(str, keep_first(df, ["code"], asc("n")).collect()))
    monkeypatch.setattr(dedup, "TASK_ROWS", 10)
    got = dedup.keep_first_of_many(df, ["code"], asc("n"))
    assert sorted(map(str, got.collect())) == expected
    assert got.rdd.getNumPartitions() > 60
    # Rows are sorted after they were dealt; only those without a key are thinned out before.
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and "isnotnull(code" in plan
    assert dedup.small_parts(df).rdd.getNumPartitions() == 60
    assert dedup.deal(df, ["code"]).rdd.getNumPartitions() == 60


def test_feeds_of_many_rows_are_counted_and_checked_in_small_parts(spark, monkeypatch):
    df = spark.createDataFrame([(i // 2, None) for i in range(600)], "n int, text string")
    monkeypatch.setattr(dedup, "TASK_ROWS", 10)
    counts = checks.feed_row_counts([("feed", df)])
    assert "REPARTITION_BY_NUM" in counts._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in counts.collect()] == [("feed", 600, 300, 2)]


def test_very_large_tables_are_dealt_without_sorting_in_the_shuffle():
    """More parts than the shuffle writes directly would make it hold all rows that a task reads."""
    assert dedup.parts_for(0, 200) == 0
    assert dedup.parts_for(4_600_000, 200) == 19
    assert dedup.parts_for(280_000_000, 200) == 200
    assert dedup.parts_for(4_000_000_000, 200) == 2_000
