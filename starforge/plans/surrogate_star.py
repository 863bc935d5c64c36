"""A star schema with lasting surrogate keys, in which every fact row has its product, customer and date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sequence import global_row_number
from ..sources.lake import Lake
from . import history
from .pipeline import RetailPipeline

#: The id column that each dimension's master table and the fact share.
DIMENSIONS = {"product": "product_id", "customer": "customer_id", "date": "date_id"}
#: Key of the member that stands for fact rows without an id.
NO_ID_KEY = 0
#: Keys from here on are computed from the id. Smaller ones are numbers, which only a look-up tells.
COMPUTED_KEYS = 1 << 62
#: Up to so many looked-up keys are sent to every task.
SENT_KEYS = 1_000_000


def computed_key(member_id: Column) -> Column:
    """The key that an id gets, unless another id has it."""
    return F.xxhash64(member_id).bitwiseAND(F.lit(COMPUTED_KEYS - 1)).bitwiseOR(F.lit(COMPUTED_KEYS))


def assign_keys(lake: Lake, dimension: str, members: DataFrame) -> DataFrame:
    """All keys of a dimension (``member_id``, ``surrogate_key``), after giving one to the members that lack it.

    Assigned keys are stored and never change, also while a member is missing from the feeds.
    A key is computed from its id; of ids that come to the same key, one keeps it and the others are numbered.
    """
    table = f"{dimension}_keys"
    if not lake.versions("gold", table):
        lake.overwrite(lake.spark.createDataFrame([(None, NO_ID_KEY)], "member_id string, surrogate_key long").coalesce(1), "gold", table)
    keys = lake.read("gold", table)
    added = members.where("member_id is not null").select("member_id").distinct().join(keys, "member_id", "left_anti").checkpoint()
    if not added.isEmpty():
        first = added.groupBy(computed_key(F.col("member_id")).alias("surrogate_key")).agg(F.min("member_id").alias("member_id"))
        new = first.join(keys.select("surrogate_key"), "surrogate_key", "left_anti").select("member_id", "surrogate_key").checkpoint()
        others = added.join(new, "member_id", "left_anti").checkpoint()
        if not others.isEmpty():
            last = keys.where(F.col("surrogate_key") < COMPUTED_KEYS).agg(F.max("surrogate_key")).first()[0]
            new = new.unionByName(global_row_number(others, [F.col("member_id")], "place").select("member_id", (F.col("place") + last).alias("surrogate_key")))
        lake.overwrite(keys.unionByName(new), "gold", table)
    return lake.read("gold", table)


def with_keys(fact: DataFrame, id_col: str, keys: DataFrame, name: str) -> DataFrame:
    """The fact with the key of each row's member as ``name``. Rows only move where very many keys have to be looked up."""
    member = F.col(id_col).cast("string")
    key = computed_key(member)
    numbered = keys.where(F.col("member_id").isNotNull() & (F.col("surrogate_key") < COMPUTED_KEYS)).select(F.col("member_id").alias("__member"), F.col("surrogate_key").alias("__key"))
    count = numbered.count()
    if count:
        fact = fact.join(F.broadcast(numbered) if count <= SENT_KEYS else numbered, member == F.col("__member"), "left")
        key = F.coalesce("__key", key)
    return fact.withColumn(name, F.when(member.isNull(), F.lit(NO_ID_KEY).cast("long")).otherwise(key)).drop("__member", "__key")


def publish_star(lake: Lake, fact: DataFrame, masters: dict[str, DataFrame]) -> DataFrame:
    """Store the dimensions ``star_<name>`` and the fact ``star_fact``; one row per dimension and member.

    ``masters`` holds one table per name in DIMENSIONS with one row per id. An id that only
    the fact has becomes an inferred member without attributes, and fact rows without an id
    belong to a member of their own, so joins on the keys neither drop nor repeat fact rows.
    ``fact_lines`` counts each member's fact rows. ``fact`` should be a stored table, since
    it is read once per dimension and once more to be stored with its keys.
    """
    reports = []
    keyed = fact
    for name, id_col in DIMENSIONS.items():
        member = F.col(id_col).cast("string").alias("member_id")
        master = masters[name].where(F.col(id_col).isNotNull()).select(member, *[c for c in masters[name].columns if c != id_col], F.lit(False).alias("is_inferred"))
        members = master.select("member_id").unionByName(fact.select(member)).distinct()
        keys = assign_keys(lake, name, members)
        current = keys.join(members.where("member_id is not null"), "member_id", "left_semi").unionByName(keys.where("member_id is null"))
        rows = current.join(master, "member_id", "left").withColumn("is_inferred", F.coalesce("is_inferred", F.lit(True)))
        lake.overwrite(rows, "gold", f"star_{name}")
        keyed = with_keys(keyed, id_col, keys, f"{name}_key")
    lake.overwrite(keyed, "gold", "star_fact")
    stored = lake.read("gold", "star_fact")
    for name in DIMENSIONS:
        lines = stored.groupBy(F.col(f"{name}_key").alias("surrogate_key")).agg(F.count(F.lit(1)).alias("fact_lines"))
        reports.append(lake.read("gold", f"star_{name}").join(lines, "surrogate_key", "left").select(
            F.lit(name).alias("dimension"), "member_id", "surrogate_key", "is_inferred", F.coalesce("fact_lines", F.lit(0)).alias("fact_lines")))
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def run_surrogate_key_star(spark: SparkSession, feed_dir: str, lake: Lake | None = None) -> DataFrame:
    """Refresh the fact and the date dimension, then publish the star in the same lake."""
    lake = lake or Lake.in_work_dir(spark)
    pipeline = RetailPipeline.from_feed_folder(spark, feed_dir, lake)
    masters = {"product": history.run_product_latest_version(spark, feed_dir), "customer": history.run_customer_latest_snapshot(spark, feed_dir),
               "date": pipeline.table("gld_dim_date")}
    return publish_star(lake, pipeline.table("gld_fact_order_items"), masters)
