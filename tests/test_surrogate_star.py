"""A star with lasting keys, on made-up feeds."""

from __future__ import annotations

import pyspark.sql.functions as F

from starforge.plans import surrogate_star
from starforge.plans.surrogate_star import assign_keys, publish_star, with_keys
from starforge.sources.lake import Lake

FACT = "product_id string, customer_id string, date_id int, quantity int"


def test_every_fact_row_has_its_members_and_keys_last(spark, scratch):
    lake = Lake(spark, scratch)
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    products, customers = "product_id string, color string", "customer_id string, phone string"
    days = frame([(20250101, "January"), (None, None)], "date_id int, month_name string")

    def publish(lines: list, product_rows: list) -> dict:
        masters = {"product": frame(product_rows, products), "customer": frame([("C1", "1")], customers), "date": days}
        rows = publish_star(lake, frame(lines, FACT), masters).collect()
        assert len({(r["dimension"], r["surrogate_key"]) for r in rows}) == len(rows)
        star = lake.read("gold", "star_fact")
        for name in ("product", "customer", "date"):
            assert sum(r["fact_lines"] for r in rows if r["dimension"] == name) == len(lines)
            joined = star.join(lake.read("gold", f"star_{name}").withColumnRenamed("surrogate_key", f"{name}_key"), f"{name}_key")
            assert joined.count() == len(lines)
            assert joined.where(~F.col("member_id").eqNullSafe(F.col(f"{name}_id").cast("string"))).count() == 0
        return {(r["dimension"], r["member_id"]): (r["surrogate_key"], r["is_inferred"], r["fact_lines"]) for r in rows}

    lines = [("P2", "C1", 20250101, 1), ("P2", None, None, 1), ("p2", " C1", 20250102, 1)]
    first = publish(lines, [("P1", "red"), ("P2", None)])
    assert {k: v[1:] for k, v in first.items()} == {
        ("product", "P1"): (False, 0), ("product", "P2"): (False, 2), ("product", "p2"): (True, 1), ("product", None): (True, 0),
        ("customer", "C1"): (False, 1), ("customer", " C1"): (True, 1), ("customer", None): (True, 1),
        ("date", "20250101"): (False, 1), ("date", "20250102"): (True, 1), ("date", None): (True, 1),
    }
    # P1 is gone for one run, others are new; all keep their keys.
    second = publish([*lines, ("A0", "A0", 20241231, 1)], [("P2", None)])
    assert ("product", "P1") not in second and second["product", "A0"][1:] == (True, 1)
    third = publish([], [("P1", "blue"), ("p2", "now known")])
    for later in (second, third):
        assert all(first[k][0] == v[0] for k, v in later.items() if k in first)
    assert third["product", "p2"][1:] == (False, 0)
    assert set(third) == {("product", "P1"), ("product", "p2"), ("product", None), ("customer", "C1"), ("customer", None), ("date", "20250101"), ("date", None)}


def test_ids_that_come_to_one_key_and_earlier_numbers_keep_their_own(spark, scratch, monkeypatch):
    lake = Lake(spark, scratch)
    lake.overwrite(spark.createDataFrame([(None, 0), ("old", 1)], "member_id string, surrogate_key long"), "gold", "product_keys")
    monkeypatch.setattr(surrogate_star, "computed_key", lambda c: F.lit(surrogate_star.COMPUTED_KEYS) + F.length(c))
    members = spark.createDataFrame([("old",), ("a",), ("b",), ("cc",), (None,)], "member_id string")
    keys = assign_keys(lake, "product", members)
    found = {r.member_id: r.surrogate_key for r in keys.collect()}
    assert len(set(found.values())) == 5 and found["old"] == 1 and found[None] == 0
    again = assign_keys(lake, "product", members.unionByName(spark.createDataFrame([("d",)], "member_id string")))
    later = {r.member_id: r.surrogate_key for r in again.collect()}
    assert len(set(later.values())) == 6 and found.items() <= later.items()
    fact = with_keys(members.withColumnRenamed("member_id", "product_id"), "product_id", again, "product_key")
    assert {r.product_id: r.product_key for r in fact.collect()} == found


def test_fact_rows_get_their_keys_where_they_are(spark, scratch):
    fact = spark.range(1000).select(F.col("id").cast("string").alias("product_id"))
    keys = assign_keys(Lake(spark, scratch), "product", fact.withColumnRenamed("product_id", "member_id"))
    plan = with_keys(fact, "product_id", keys, "product_key")._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
