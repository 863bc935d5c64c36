"""Small constant lookup tables: currency rates and sales regions.

Both have a fixed, tiny size (7 and 35 rows), so they ask to be broadcast: the
other side of a join is never shuffled for them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# INR per unit of each billing currency, one fixed snapshot dated 2025-10-15.
INR_RATES = {
    "INR": 1.00,
    "AED": 24.18,
    "AUD": 57.55,
    "CAD": 62.93,
    "GBP": 117.98,
    "SGD": 68.18,
    "USD": 88.29,
}

# Sales region by country name, then region, then the state codes in it.
REGIONS = {
    "India": {"West": ["MH", "GJ", "RJ"], "South": ["KA", "TN", "TS", "AP", "KL"], "North": ["UP", "WB", "DL"]},
    "Australia": {"SouthEast": ["VIC"], "West": ["WA"], "East": ["NSW"], "NorthEast": ["QLD"]},
    "United Kingdom": {"England": ["ENG"], "Wales": ["WLS"], "Northern Ireland": ["NIR"], "Scotland": ["SCT"]},
    "United States": {"NorthEast": ["MA", "NJ", "NY"], "South": ["FL", "TX"], "West": ["CA"]},
    "United Arab Emirates": {"Abu Dhabi": ["AUH"], "Dubai": ["DU"], "Sharjah": ["SHJ"]},
    "Singapore": {"Singapore": ["SG"]},
    "Canada": {"West": ["BC", "AB"], "East": ["ON", "QC", "NS"], "Other": ["IL"]},
}

DEFAULT_REGION = "Other"

RATE_SCHEMA = StructType([
    StructField("currency_code", StringType(), False),
    StructField("inr_rate", DoubleType(), False),
])

REGION_SCHEMA = StructType([
    StructField("country", StringType(), False),
    StructField("state", StringType(), False),
    StructField("region", StringType(), False),
])


def lookup_table(spark: SparkSession, pairs: Mapping[str, float], schema: StructType = RATE_SCHEMA) -> DataFrame:
    """A two-column lookup table from key/value pairs, with an explicit schema."""
    return spark.createDataFrame([(k, float(v)) for k, v in pairs.items()], schema)


def nested_lookup_table(spark: SparkSession, mapping: Mapping[str, Mapping[str, list[str]]],
                        schema: StructType = REGION_SCHEMA) -> DataFrame:
    """Flatten country -> region -> states into one row per (country, state)."""
    rows = [(country, state, region)
            for country, regions in mapping.items()
            for region, states in regions.items()
            for state in states]
    return spark.createDataFrame(rows, schema)


def currency_rates(spark: SparkSession) -> DataFrame:
    return F.broadcast(lookup_table(spark, INR_RATES))


def region_lookup(spark: SparkSession) -> DataFrame:
    return F.broadcast(nested_lookup_table(spark, REGIONS))
