"""Declared schemas of the six raw retail feeds and their lineage columns.

Each feed is read with a fixed schema, never inferred. Dirty fields are declared
as text and typed later in the silver layer. Lineage column names differ per feed
because the published tables use these spellings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import FloatType, IntegerType, StringType, StructField, StructType


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


@dataclass(frozen=True)
class Feed:
    """A raw feed: its declared fields and where bronze puts its lineage.

    ``lineage`` lists, in output order after the fields, the roles 'file'
    (source file path), 'landed' (when the file landed) and 'loaded' (the load
    time), each with its column name.
    """

    name: str
    schema: StructType
    lineage: tuple[tuple[str, str], ...]
    bronze_table: str

    @property
    def fields(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def lineage_column(self, role: str) -> str:
        return dict(self.lineage)[role]

    @property
    def bronze_columns(self) -> list[str]:
        return self.fields + [name for _, name in self.lineage]


ORDER_ITEMS = Feed(
    name="order_item_feed",
    schema=StructType(_text(
        "dt", "order_ts", "customer_id", "order_id", "item_seq", "product_id", "quantity",
        "unit_price_currency", "unit_price", "discount_pct", "tax_amount", "channel", "coupon_code",
    )),
    lineage=(("file", "file_name"), ("landed", "landed_at"), ("loaded", "ingest_timestamp")),
    bronze_table="brz_order_items",
)

PRODUCTS = Feed(
    name="product_feed",
    schema=StructType(
        _text("product_id", "sku", "category_code", "brand_code", "color", "size", "material",
              "weight_grams", "length_cm")
        + [StructField("width_cm", FloatType(), True), StructField("height_cm", FloatType(), True),
           StructField("rating_count", IntegerType(), True)]
    ),
    lineage=(("file", "file_name"), ("landed", "landed_at"), ("loaded", "ingest_timestamp")),
    bronze_table="brz_products",
)

CUSTOMERS = Feed(
    name="customer_feed",
    schema=StructType(_text("customer_id", "phone", "country_code", "country", "state")),
    lineage=(("file", "file_name"), ("landed", "landed_at"), ("loaded", "ingest_timestamp")),
    bronze_table="brz_customers",
)

BRANDS = Feed(
    name="brand_feed",
    schema=StructType(_text("brand_code", "brand_name", "category_code")),
    lineage=(("file", "_source_file"), ("landed", "landed_at"), ("loaded", "ingested_at")),
    bronze_table="brz_brand",
)

CATEGORIES = Feed(
    name="category_feed",
    schema=StructType(_text("category_code", "category_name")),
    lineage=(("loaded", "_ingested_at"), ("file", "_source_file"), ("landed", "landed_at")),
    bronze_table="brz_category",
)

CALENDAR = Feed(
    name="calendar_feed",
    schema=StructType(
        _text("date")
        + [StructField("year", IntegerType(), True)]
        + _text("day_name")
        + [StructField("quarter", IntegerType(), True), StructField("week_of_year", IntegerType(), True)]
    ),
    lineage=(("loaded", "_ingested_at"), ("file", "_source_file"), ("landed", "landed_at")),
    bronze_table="brz_calendar",
)

ALL_FEEDS = (BRANDS, CATEGORIES, PRODUCTS, CUSTOMERS, CALENDAR, ORDER_ITEMS)
FEEDS_BY_NAME = {f.name: f for f in ALL_FEEDS}

# Columns every landing relation carries besides the feed's fields.
FILE_COLUMN = "feed_file"
LANDED_COLUMN = "landed_at"
