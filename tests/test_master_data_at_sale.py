"""Order lines with the master data of their time, and golden records, on made-up rows."""

from __future__ import annotations

from made_up import  products
from pyspark.sql import functions as F

from starforge.operators.as_of import as_of_join
from starforge.plans.silver import silver_order_items


def test_rows_of_a_frequent_key_are_split(spark):
    hot = spark.range(200_000).select(F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(-1).alias("k"), (F.col("id") % 100).alias("t"), F.repeat(F.lit("x"), 200).alias("pad"))
    versions = spark.range(-1, 3000).select(F.col("id").alias("k"), F.explode(F.array(F.lit(0).cast("long"), F.lit(50).cast("long"))).alias("since")).withColumn("v", F.col("since") + F.col("k"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        joined = as_of_join(hot, versions, "k", "t", "since")
        wrong = joined.where("k < 3000 and v != k + if(t < 50, 0, 50) or k >= 3000 and v is not null or k < 3000 and v is null")
        assert wrong.count() == 0 and joined.count() == 200_000
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in settings:
            spark.conf.unset(name)
