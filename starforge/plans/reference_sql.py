"""The library's queries restated in DuckDB SQL over the raw feed tables.

Each constant computes the same result as the Spark query of the same name,
independently, with the feeds registered as views under their table names
(order_item_feed, product_feed, customer_feed, brand_feed, category_feed,
calendar_feed). The test-suite runs both engines and compares the rows.
Columns whose value is the run's clock time are ``now()`` here and are not compared.
"""

from __future__ import annotations

from ..sources.lookups import INR_RATES, REGIONS
from ..sources.feeds import BRANDS, CALENDAR, CATEGORIES, CUSTOMERS, ORDER_ITEMS, PRODUCTS
from .gold import FACT_COLUMNS

ORDER_FIELDS = ["dt", "order_ts", "customer_id", "order_id", "item_seq", "product_id", "quantity",
                "unit_price_currency", "unit_price", "discount_pct", "tax_amount", "channel", "coupon_code"]


def int_text(x: str) -> str:
    """Whole part of integer-like text, else NULL."""
    return (f"CASE WHEN regexp_full_match({x}, ' *([+-]?[0-9]+)([.][0-9]*)? *') "
            f"THEN TRY_CAST(regexp_extract({x}, '^ *([+-]?[0-9]+)', 1) AS INTEGER) END")


def num_text(x: str, dtype: str = "DOUBLE") -> str:
    """Plain decimal text, surrounding spaces ignored, else NULL."""
    t = f"trim({x}, ' ')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN TRY_CAST({t} AS {dtype}) END")


def order_ts_text(x: str) -> str:
    return (f"coalesce("
            f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END, "
            f"CASE WHEN regexp_full_match({x}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({x}, '%d-%m-%Y %H:%M') END)")


def order_day_text(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END")


def calendar_day_text(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') "
            f"THEN CAST(try_strptime({x}, '%d-%m-%Y') AS DATE) END")


# Cleaned value of each checked order-line field, from the raw column of that name.
ORDER_PARSE_SQL = {
    "dt": order_day_text("dt"),
    "order_ts": order_ts_text("order_ts"),
    "item_seq": int_text("item_seq"),
    "quantity": f"CASE WHEN quantity = 'Two' THEN 2 ELSE {int_text('quantity')} END",
    "unit_price": num_text("replace(unit_price, '$', '')"),
    "discount_pct": num_text("replace(discount_pct, '%', '')"),
    "tax_amount": num_text("regexp_replace(tax_amount, '[^0-9.\\-]', '', 'g')"),
}

RATES_VALUES = ", ".join(f"('{k}', CAST({v} AS DOUBLE))" for k, v in INR_RATES.items())
REGION_VALUES = ", ".join(
    f"('{country}', '{state}', '{region}')"
    for country, regions in REGIONS.items() for region, states in regions.items() for state in states
)

_nl = ", ".join(f"{c} ASC NULLS LAST" for c in ORDER_FIELDS)

SILVER_ORDER_ITEMS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, item_seq
    ORDER BY landed_at DESC, feed_file ASC NULLS LAST, {_nl}) AS rn
  FROM order_item_feed)
SELECT {ORDER_PARSE_SQL['dt']} AS dt, {ORDER_PARSE_SQL['order_ts']} AS order_ts, customer_id, order_id,
  {ORDER_PARSE_SQL['item_seq']} AS item_seq, product_id, {ORDER_PARSE_SQL['quantity']} AS quantity,
  unit_price_currency, {ORDER_PARSE_SQL['unit_price']} AS unit_price,
  {ORDER_PARSE_SQL['discount_pct']} AS discount_pct, {ORDER_PARSE_SQL['tax_amount']} AS tax_amount,
  CASE channel WHEN 'web' THEN 'Website' WHEN 'app' THEN 'Mobile' ELSE channel END AS channel,
  lower(trim(coupon_code, ' ')) AS coupon_code,
  feed_file AS file_name, landed_at, CAST(now() AS TIMESTAMP) AS ingest_timestamp,
  CAST(now() AS TIMESTAMP) AS processed_time
FROM ranked WHERE rn = 1
"""

FACT_ORDER_ITEMS_SQL = f"""
WITH s AS ({SILVER_ORDER_ITEMS_SQL}),
rates(code, rate) AS (VALUES {RATES_VALUES}),
a AS (
  SELECT s.*, quantity * unit_price AS gross FROM s),
b AS (
  SELECT a.*, CAST(ceil(gross * (discount_pct / 100)) AS BIGINT) AS disc FROM a)
SELECT CAST(year(dt) * 10000 + month(dt) * 100 + day(dt) AS INTEGER) AS date_id,
  dt AS transaction_date, order_ts AS transaction_ts, order_id AS transaction_id, customer_id,
  item_seq AS seq_no, product_id, channel, coupon_code,
  CASE WHEN coupon_code IS NULL THEN 0 ELSE 1 END AS coupon_flag,
  unit_price_currency, quantity, unit_price, gross AS gross_amount, discount_pct AS discount_percent,
  disc AS discount_amount, tax_amount, (gross - disc) + tax_amount AS net_amount,
  CAST(ceil(((gross - disc) + tax_amount) * rates.rate) AS BIGINT) AS net_amount_inr
FROM b LEFT JOIN rates ON upper(trim(b.unit_price_currency, ' ')) = rates.code
"""


def _with_fact(body: str) -> str:
    return f"WITH fact AS ({FACT_ORDER_ITEMS_SQL})\n{body}"


def _bronze(fields: str, table: str, lineage: str) -> str:
    return f"SELECT {fields}, {lineage} FROM {table}"


NOW = "CAST(now() AS TIMESTAMP)"

BRONZE_ORDER_ITEMS_SQL = _bronze(", ".join(ORDER_FIELDS), "order_item_feed",
                                 f"feed_file AS file_name, landed_at, {NOW} AS ingest_timestamp")
_PRODUCT_FIELDS = ("product_id, sku, category_code, brand_code, color, size, material, weight_grams, length_cm, "
                   "width_cm, height_cm, rating_count")
BRONZE_PRODUCTS_SQL = _bronze(_PRODUCT_FIELDS, "product_feed",
                              f"feed_file AS file_name, landed_at, {NOW} AS ingest_timestamp")
BRONZE_CUSTOMERS_SQL = _bronze("customer_id, phone, country_code, country, state", "customer_feed",
                               f"feed_file AS file_name, landed_at, {NOW} AS ingest_timestamp")
BRONZE_BRANDS_SQL = _bronze("brand_code, brand_name, category_code", "brand_feed",
                            f"feed_file AS _source_file, landed_at, {NOW} AS ingested_at")
BRONZE_CATEGORIES_SQL = _bronze("category_code, category_name", "category_feed",
                                f"{NOW} AS _ingested_at, feed_file AS _source_file, landed_at")
BRONZE_CALENDAR_SQL = _bronze("date, year, day_name, quarter, week_of_year", "calendar_feed",
                              f"{NOW} AS _ingested_at, feed_file AS _source_file, landed_at")

SILVER_PRODUCTS_SQL = f"""
SELECT product_id, sku, upper(category_code) AS category_code, upper(brand_code) AS brand_code, color, size,
  CASE material WHEN 'Coton' THEN 'Cotton' WHEN 'Alumium' THEN 'Aluminum' WHEN 'Ruber' THEN 'Rubber'
    ELSE material END AS material,
  {int_text("replace(weight_grams, 'g', '')")} AS weight_grams,
  {num_text("replace(length_cm, ',', '.')", "FLOAT")} AS length_cm,
  width_cm, height_cm, coalesce(abs(rating_count), 0) AS rating_count,
  feed_file AS file_name, landed_at, {NOW} AS ingest_timestamp
FROM product_feed
"""

SILVER_CUSTOMERS_SQL = f"""
SELECT customer_id, coalesce(phone, 'Not Available') AS phone, country_code, country, state,
  feed_file AS file_name, landed_at, {NOW} AS ingest_timestamp
FROM customer_feed WHERE customer_id IS NOT NULL
"""

SILVER_BRANDS_SQL = f"""
SELECT brand_code, trim(brand_name, ' ') AS brand_name,
  CASE category_code WHEN 'GROCERY' THEN 'GRCY' WHEN 'BOOKS' THEN 'BKS' WHEN 'TOYS' THEN 'TOY'
    ELSE category_code END AS category_code,
  feed_file AS _source_file, landed_at, {NOW} AS ingested_at
FROM brand_feed
"""

SILVER_CATEGORIES_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY category_code
    ORDER BY landed_at DESC, category_name ASC NULLS LAST, feed_file ASC NULLS LAST) AS rn
  FROM category_feed)
SELECT upper(category_code) AS category_code, category_name, {NOW} AS _ingested_at,
  feed_file AS _source_file, landed_at
FROM r WHERE rn = 1
"""

SILVER_CALENDAR_SQL = f"""
WITH p AS (SELECT *, {calendar_day_text('date')} AS pdate FROM calendar_feed),
r AS (
  SELECT *, row_number() OVER (PARTITION BY pdate
    ORDER BY landed_at DESC, year ASC NULLS LAST, day_name ASC NULLS LAST, quarter ASC NULLS LAST,
      week_of_year ASC NULLS LAST, feed_file ASC NULLS LAST) AS rn
  FROM p)
SELECT pdate AS date, year, upper(substr(day_name, 1, 1)) || lower(substr(day_name, 2)) AS day_name,
  coalesce('Q' || CAST(quarter AS VARCHAR) || '-' || CAST(year AS VARCHAR), '') AS quarter,
  coalesce('Week' || CAST(abs(week_of_year) AS VARCHAR) || '-' || CAST(year AS VARCHAR), '') AS week,
  {NOW} AS _ingested_at, feed_file AS _source_file, landed_at
FROM r WHERE rn = 1
"""

DIM_PRODUCT_SQL = f"""
WITH p AS ({SILVER_PRODUCTS_SQL}), b AS ({SILVER_BRANDS_SQL}), c AS ({SILVER_CATEGORIES_SQL}),
bc AS (SELECT b.brand_code, b.brand_name, c.category_name FROM b JOIN c ON b.category_code = c.category_code)
SELECT p.product_id, p.sku, p.category_code, coalesce(bc.category_name, 'Not Available') AS category_name,
  p.brand_code, coalesce(bc.brand_name, 'Not Available') AS brand_name, p.color, p.size, p.material,
  p.weight_grams, p.length_cm, p.width_cm, p.height_cm, p.rating_count, p.file_name, p.ingest_timestamp
FROM p LEFT JOIN bc ON p.brand_code = bc.brand_code
"""

DIM_CUSTOMER_SQL = f"""
WITH c AS ({SILVER_CUSTOMERS_SQL}), regions(country, state, region) AS (VALUES {REGION_VALUES})
SELECT c.country, c.state, c.customer_id, c.phone, c.country_code, c.file_name, c.ingest_timestamp,
  coalesce(regions.region, 'Other') AS region
FROM c LEFT JOIN regions ON c.country = regions.country AND c.state = regions.state
"""

DIM_DATE_SQL = f"""
WITH c AS ({SILVER_CALENDAR_SQL})
SELECT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_id, date, year,
  monthname(date) AS month_name, day_name,
  CASE WHEN day_name IN ('Saturday', 'Sunday') THEN 1 ELSE 0 END AS is_weekend,
  quarter, week, _ingested_at, _source_file
FROM c
"""

STAR_ORDER_LINES_SQL = _with_fact(f"""
, p AS ({DIM_PRODUCT_SQL}), c AS ({DIM_CUSTOMER_SQL}), d AS ({DIM_DATE_SQL})
SELECT f.transaction_id, f.seq_no, f.date_id, f.customer_id, f.product_id, f.net_amount_inr,
  p.brand_name, p.category_name, c.region, d.month_name, d.is_weekend
FROM fact f LEFT JOIN p ON f.product_id = p.product_id LEFT JOIN c ON f.customer_id = c.customer_id
LEFT JOIN d ON f.date_id = d.date_id
""")

_REFRESH_PARTS = [
    ("bronze", "brz_brand", BRONZE_BRANDS_SQL), ("bronze", "brz_category", BRONZE_CATEGORIES_SQL),
    ("bronze", "brz_products", BRONZE_PRODUCTS_SQL), ("bronze", "brz_customers", BRONZE_CUSTOMERS_SQL),
    ("bronze", "brz_calendar", BRONZE_CALENDAR_SQL), ("bronze", "brz_order_items", BRONZE_ORDER_ITEMS_SQL),
    ("silver", "slv_brands", SILVER_BRANDS_SQL), ("silver", "slv_category", SILVER_CATEGORIES_SQL),
    ("silver", "slv_products", SILVER_PRODUCTS_SQL), ("silver", "slv_customers", SILVER_CUSTOMERS_SQL),
    ("silver", "slv_calendar", SILVER_CALENDAR_SQL), ("silver", "slv_order_items", SILVER_ORDER_ITEMS_SQL),
    ("gold", "gold_dim_product", DIM_PRODUCT_SQL), ("gold", "gld_dim_customers", DIM_CUSTOMER_SQL),
    ("gold", "gld_dim_date", DIM_DATE_SQL), ("gold", "gld_fact_order_items", FACT_ORDER_ITEMS_SQL),
]
REFRESH_ALL_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{layer}' AS layer, '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"
    for layer, name, sql in _REFRESH_PARTS
)

# ---------------------------------------------------------------- master data history

CUSTOMER_LATEST_SNAPSHOT_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, phone ASC NULLS LAST,
    country_code ASC NULLS LAST, country ASC NULLS LAST, state ASC NULLS LAST, feed_file ASC NULLS LAST) AS rn
  FROM customer_feed WHERE customer_id IS NOT NULL)
SELECT customer_id, phone, country_code, country, state, landed_at AS updated_at FROM r WHERE rn = 1
"""

PRODUCT_LATEST_VERSION_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY landed_at DESC, sku ASC NULLS LAST,
    category_code ASC NULLS LAST, brand_code ASC NULLS LAST, color ASC NULLS LAST, size ASC NULLS LAST,
    material ASC NULLS LAST, weight_grams ASC NULLS LAST, length_cm ASC NULLS LAST, width_cm ASC NULLS LAST,
    height_cm ASC NULLS LAST, rating_count ASC NULLS LAST, feed_file ASC NULLS LAST) AS rn
  FROM product_feed)
SELECT product_id, sku, category_code, brand_code, color, size, material, weight_grams, length_cm, width_cm,
  height_cm, rating_count, feed_file, landed_at FROM r WHERE rn = 1
"""

CUSTOMER_HISTORY_SCD2_SQL = """
WITH k AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, landed_at ORDER BY phone ASC NULLS LAST,
    country_code ASC NULLS LAST, country ASC NULLS LAST, state ASC NULLS LAST) AS rn
  FROM customer_feed WHERE customer_id IS NOT NULL),
kept AS (SELECT * FROM k WHERE rn = 1),
l AS (
  SELECT *, lag(phone) OVER w AS p_phone, lag(country_code) OVER w AS p_cc, lag(country) OVER w AS p_country,
    lag(state) OVER w AS p_state, row_number() OVER w AS pos
  FROM kept WINDOW w AS (PARTITION BY customer_id ORDER BY landed_at)),
starts AS (
  SELECT * FROM l WHERE pos = 1 OR phone IS DISTINCT FROM p_phone OR country_code IS DISTINCT FROM p_cc
    OR country IS DISTINCT FROM p_country OR state IS DISTINCT FROM p_state)
SELECT customer_id, phone, country_code, country, state, landed_at AS valid_from,
  lead(landed_at) OVER (PARTITION BY customer_id ORDER BY landed_at) AS valid_to,
  lead(landed_at) OVER (PARTITION BY customer_id ORDER BY landed_at) IS NULL AS is_current
FROM starts
"""

CUSTOMER_REGION_HISTORY_SQL = f"""
WITH h AS ({CUSTOMER_HISTORY_SCD2_SQL}),
regions(country, state, region) AS (VALUES {REGION_VALUES}),
r AS (
  SELECT h.customer_id, h.valid_from, coalesce(regions.region, 'Other') AS region
  FROM h LEFT JOIN regions ON h.country = regions.country AND h.state = regions.state),
s AS (
  SELECT *, lag(region) OVER (PARTITION BY customer_id ORDER BY valid_from) AS prev FROM r)
SELECT customer_id, region, valid_from,
  lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
  lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) IS NULL AS is_current
FROM s WHERE prev IS NULL OR prev <> region
"""

# ---------------------------------------------------------------- reports over the fact

DAILY_NET_REVENUE_INR_SQL = _with_fact("""
SELECT transaction_date, count(*) AS line_count, count(DISTINCT transaction_id) AS order_count,
  CAST(coalesce(sum(net_amount_inr), 0) AS BIGINT) AS revenue_inr,
  count(*) FILTER (WHERE net_amount_inr IS NULL) AS unconverted_lines
FROM fact GROUP BY transaction_date
""")

MONTHLY_REVENUE_BY_CHANNEL_SQL = _with_fact("""
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, channel, count(*) AS line_count,
  CAST(coalesce(sum(net_amount_inr), 0) AS BIGINT) AS revenue_inr
FROM fact GROUP BY ALL
""")

CHANNEL_MONTH_PIVOT_SQL = _with_fact("""
SELECT strftime(transaction_date, '%Y-%m') AS month,
  CAST(coalesce(sum(net_amount_inr) FILTER (WHERE channel = 'Website'), 0) AS BIGINT) AS website_inr,
  CAST(coalesce(sum(net_amount_inr) FILTER (WHERE channel = 'Mobile'), 0) AS BIGINT) AS mobile_inr,
  CAST(coalesce(sum(net_amount_inr) FILTER (WHERE channel = 'store'), 0) AS BIGINT) AS store_inr,
  CAST(coalesce(sum(net_amount_inr) FILTER (WHERE channel = 'marketplace'), 0) AS BIGINT) AS marketplace_inr,
  CAST(coalesce(sum(net_amount_inr) FILTER (WHERE channel IS NULL
    OR channel NOT IN ('Website', 'Mobile', 'store', 'marketplace')), 0) AS BIGINT) AS other_inr,
  CAST(coalesce(sum(net_amount_inr), 0) AS BIGINT) AS total_inr
FROM fact WHERE transaction_date IS NOT NULL GROUP BY 1
""")

RUNNING_REVENUE_PER_CUSTOMER_SQL = _with_fact("""
, d AS (
  SELECT customer_id, transaction_date, count(*) AS day_lines,
    CAST(coalesce(sum(net_amount_inr), 0) AS BIGINT) AS day_inr
  FROM fact WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(sum(day_inr) OVER (PARTITION BY customer_id ORDER BY transaction_date
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_inr FROM d
""")

CUSTOMER_ORDER_SUMMARY_SQL = _with_fact("""
SELECT customer_id, min(transaction_ts) AS first_order_ts, max(transaction_ts) AS last_order_ts,
  count(DISTINCT transaction_id) AS order_count, count(*) AS line_count,
  CAST(coalesce(sum(net_amount_inr), 0) AS BIGINT) AS revenue_inr,
  count(*) FILTER (WHERE quantity < 0) AS returned_lines
FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id
""")

BASKET_STATS_PER_ORDER_SQL = _with_fact("""
SELECT transaction_id, min(customer_id) AS customer_id, min(transaction_ts) AS order_ts, count(*) AS line_count,
  CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT product_id) AS distinct_products,
  max(coupon_flag) AS has_coupon, CAST(sum(net_amount_inr) AS BIGINT) AS order_inr
FROM fact WHERE transaction_id IS NOT NULL GROUP BY transaction_id
""")

_CUSTOMER_MONTHS = """
cm AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month
  FROM fact WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
cf AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS first_month FROM cm)
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = _with_fact(f"""
, {_CUSTOMER_MONTHS}
SELECT month, count(*) AS active_customers, count(*) FILTER (WHERE month = first_month) AS new_customers
FROM cf GROUP BY month
""")

COHORT_RETENTION_MONTHLY_SQL = _with_fact(f"""
, {_CUSTOMER_MONTHS},
cells AS (
  SELECT first_month AS cohort_month,
    CAST((year(month) - year(first_month)) * 12 + month(month) - month(first_month) AS INTEGER) AS months_since,
    count(*) AS active_customers
  FROM cf GROUP BY 1, 2)
SELECT cohort_month, months_since, active_customers,
  max(active_customers) FILTER (WHERE months_since = 0) OVER (PARTITION BY cohort_month) AS cohort_size,
  active_customers / (max(active_customers) FILTER (WHERE months_since = 0)
    OVER (PARTITION BY cohort_month)) AS retention
FROM cells
""")

CUSTOMER_RFM_SCORES_SQL = _with_fact("""
, c AS (
  SELECT customer_id, CAST(DATE '2026-01-01' - max(transaction_date) AS INTEGER) AS recency_days,
    count(DISTINCT transaction_id) AS frequency, CAST(coalesce(sum(net_amount_inr), 0) AS BIGINT) AS monetary
  FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id),
n AS (SELECT count(*) AS n FROM c)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY recency_days DESC NULLS FIRST, customer_id) - 1) / n.n) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY frequency, customer_id) - 1) / n.n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY monetary, customer_id) - 1) / n.n) AS INTEGER) AS m_score
FROM c, n
""")

DAYS_BETWEEN_ORDERS_SQL = _with_fact("""
, o AS (
  SELECT customer_id, transaction_id, min(transaction_ts) AS order_ts FROM fact
  WHERE customer_id IS NOT NULL AND transaction_id IS NOT NULL AND transaction_ts IS NOT NULL GROUP BY 1, 2)
SELECT customer_id, transaction_id, order_ts,
  lag(transaction_id) OVER w AS prev_transaction_id, lag(order_ts) OVER w AS prev_order_ts,
  epoch_us(order_ts - lag(order_ts) OVER w) / 86400000000.0 AS gap_days
FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY order_ts, transaction_id)
""")

TOP_CUSTOMERS_BY_REVENUE_SQL = _with_fact("""
, c AS (
  SELECT customer_id, CAST(coalesce(sum(net_amount_inr), 0) AS BIGINT) AS revenue_inr,
    count(DISTINCT transaction_id) AS order_count, count(*) AS line_count
  FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY revenue_inr DESC, customer_id) AS INTEGER) AS rank_no, * FROM c)
SELECT * FROM r WHERE rank_no <= 100
""")

TOP_PRODUCTS_BY_REVENUE_SQL = _with_fact("""
, p AS (
  SELECT product_id, CAST(coalesce(sum(net_amount_inr), 0) AS BIGINT) AS revenue_inr,
    CAST(sum(quantity) AS BIGINT) AS units, count(*) AS line_count
  FROM fact WHERE product_id IS NOT NULL GROUP BY product_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY revenue_inr DESC, product_id) AS INTEGER) AS rank_no, * FROM p)
SELECT * FROM r WHERE rank_no <= 100
""")

REVENUE_BY_REGION_SQL = _with_fact(f"""
, cur AS ({CUSTOMER_LATEST_SNAPSHOT_SQL}),
regions(country, state, region) AS (VALUES {REGION_VALUES}),
placed AS (
  SELECT f.customer_id, f.net_amount_inr,
    CASE WHEN cur.customer_id IS NULL THEN 'Unknown' ELSE coalesce(regions.region, 'Other') END AS region
  FROM fact f LEFT JOIN cur ON f.customer_id = cur.customer_id
  LEFT JOIN regions ON cur.country = regions.country AND cur.state = regions.state)
SELECT region, count(*) AS line_count, count(DISTINCT customer_id) AS customer_count,
  CAST(coalesce(sum(net_amount_inr), 0) AS BIGINT) AS revenue_inr
FROM placed GROUP BY region
""")

REVENUE_ROLLUP_COUNTRY_STATE_SQL = _with_fact(f"""
, cur AS ({CUSTOMER_LATEST_SNAPSHOT_SQL}),
placed AS (SELECT f.net_amount_inr, cur.country, cur.state FROM fact f LEFT JOIN cur ON f.customer_id = cur.customer_id)
SELECT CASE grouping(country, state) WHEN 0 THEN 'state' WHEN 1 THEN 'country' ELSE 'total' END AS level,
  country, state, count(*) AS line_count, CAST(coalesce(sum(net_amount_inr), 0) AS BIGINT) AS revenue_inr
FROM placed GROUP BY ROLLUP (country, state)
""")

REVENUE_BY_CATEGORY_SQL = _with_fact(f"""
, latest AS ({PRODUCT_LATEST_VERSION_SQL})
SELECT upper(latest.category_code) AS category_code, count(*) AS line_count,
  CAST(sum(f.quantity) AS BIGINT) AS units, CAST(coalesce(sum(f.net_amount_inr), 0) AS BIGINT) AS revenue_inr
FROM fact f LEFT JOIN latest ON f.product_id = latest.product_id GROUP BY 1
""")

REVENUE_BY_BRAND_SQL = _with_fact(f"""
, latest AS ({PRODUCT_LATEST_VERSION_SQL}),
names AS (SELECT brand_code, min(trim(brand_name, ' ')) AS brand_name FROM brand_feed GROUP BY brand_code),
per AS (
  SELECT upper(latest.brand_code) AS brand_code, count(*) AS line_count,
    CAST(coalesce(sum(f.net_amount_inr), 0) AS BIGINT) AS revenue_inr
  FROM fact f LEFT JOIN latest ON f.product_id = latest.product_id GROUP BY 1)
SELECT per.brand_code, names.brand_name, per.line_count, per.revenue_inr
FROM per LEFT JOIN names ON per.brand_code = names.brand_code
""")

RETURNED_LINES_BY_PRODUCT_SQL = _with_fact("""
SELECT product_id, count(*) AS return_lines, CAST(sum(-quantity) AS BIGINT) AS returned_units,
  CAST(coalesce(sum(net_amount_inr), 0) AS BIGINT) AS refund_inr
FROM fact WHERE quantity < 0 GROUP BY product_id
""")

PRODUCT_PRICE_CHANGES_SQL = _with_fact("""
, r AS (
  SELECT product_id, upper(trim(unit_price_currency, ' ')) AS currency, transaction_ts, transaction_id, seq_no,
    unit_price FROM fact
  WHERE product_id IS NOT NULL AND transaction_ts IS NOT NULL AND unit_price IS NOT NULL),
l AS (
  SELECT *, lag(unit_price) OVER (PARTITION BY product_id, currency ORDER BY transaction_ts ASC NULLS LAST,
    transaction_id ASC NULLS LAST, seq_no ASC NULLS LAST, unit_price ASC NULLS LAST) AS previous_price
  FROM r)
SELECT product_id, currency, transaction_ts, transaction_id, seq_no, previous_price, unit_price
FROM l WHERE previous_price IS NOT NULL AND previous_price <> unit_price
""")

COUPON_USAGE_BY_CHANNEL_SQL = _with_fact("""
SELECT channel, count(*) AS line_count, CAST(sum(coupon_flag) AS BIGINT) AS coupon_lines,
  sum(coupon_flag) / count(*) AS coupon_share,
  CAST(coalesce(sum(discount_amount), 0) AS BIGINT) AS discount_total,
  count(DISTINCT coupon_code) AS distinct_coupons
FROM fact GROUP BY channel
""")

WEEKEND_VS_WEEKDAY_REVENUE_SQL = _with_fact(f"""
, d AS ({DIM_DATE_SQL})
SELECT d.is_weekend, count(*) AS line_count, CAST(coalesce(sum(f.net_amount_inr), 0) AS BIGINT) AS revenue_inr,
  avg(f.net_amount_inr) AS avg_line_inr
FROM fact f LEFT JOIN (SELECT * FROM d WHERE date_id IS NOT NULL) d ON f.date_id = d.date_id
GROUP BY d.is_weekend
""")

REVENUE_BY_CURRENCY_SQL = _with_fact("""
SELECT upper(trim(unit_price_currency, ' ')) AS currency, count(*) AS line_count,
  sum(net_amount) AS net_amount_total, CAST(coalesce(sum(net_amount_inr), 0) AS BIGINT) AS revenue_inr,
  count(*) FILTER (WHERE net_amount_inr IS NULL) AS unconverted_lines
FROM fact GROUP BY 1
""")

_CODES = ", ".join(f"'{k}'" for k in INR_RATES)
UNCONVERTED_CURRENCY_LINES_SQL = _with_fact(f"""
SELECT unit_price_currency, count(*) AS line_count, sum(net_amount) AS net_amount_total
FROM fact WHERE upper(trim(unit_price_currency, ' ')) IS NULL
  OR upper(trim(unit_price_currency, ' ')) NOT IN ({_CODES})
GROUP BY unit_price_currency
""")

# ---------------------------------------------------------------- streaming results

STREAMING_HOURLY_REVENUE_SQL = _with_fact("""
SELECT date_trunc('hour', transaction_ts) AS window_start,
  date_trunc('hour', transaction_ts) + INTERVAL 1 HOUR AS window_end,
  count(*) AS line_count, CAST(coalesce(sum(net_amount_inr), 0) AS BIGINT) AS revenue_inr
FROM fact WHERE transaction_ts IS NOT NULL GROUP BY 1, 2
""")

STREAMING_FIRST_SEEN_LINES_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, item_seq
    ORDER BY landed_at ASC, feed_file ASC NULLS LAST, {_nl}) AS rn
  FROM order_item_feed)
SELECT {", ".join(ORDER_FIELDS)}, feed_file, landed_at FROM r WHERE rn = 1
"""

CUSTOMER_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE rows AS (
  SELECT DISTINCT customer_id,
    CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10
      THEN right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) END AS k
  FROM customer_feed WHERE customer_id IS NOT NULL),
edges AS (
  SELECT a.customer_id AS src, b.customer_id AS dst FROM rows a JOIN rows b ON a.k = b.k
  UNION SELECT customer_id, customer_id FROM rows),
reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION SELECT reach.src, edges.dst FROM reach JOIN edges ON reach.dst = edges.src),
comp AS (SELECT src AS customer_id, min(dst) AS cluster_id FROM reach GROUP BY src)
SELECT customer_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp
"""

PRODUCT_CO_PURCHASE_PAIRS_SQL = _with_fact("""
, b AS (SELECT DISTINCT transaction_id, product_id FROM fact
  WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL),
o AS (SELECT product_id, count(*) AS orders FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
  FROM b x JOIN b y ON x.transaction_id = y.transaction_id AND x.product_id < y.product_id
  GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT p.product_a, p.product_b, p.orders_together, oa.orders AS orders_a, ob.orders AS orders_b
FROM p JOIN o oa ON p.product_a = oa.product_id JOIN o ob ON p.product_b = ob.product_id
""")

PRODUCT_RECOMMENDATIONS_SQL = _with_fact(f"""
, pairs AS ({PRODUCT_CO_PURCHASE_PAIRS_SQL}),
ways AS (SELECT product_a AS has, product_b AS other, orders_together FROM pairs
  UNION ALL SELECT product_b, product_a, orders_together FROM pairs),
bought AS (SELECT DISTINCT customer_id, product_id FROM fact WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
scores AS (SELECT customer_id, other AS product_id, sum(orders_together)::BIGINT AS score
  FROM bought JOIN ways ON has = product_id GROUP BY customer_id, other)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id)::INTEGER AS rank, product_id, score
FROM scores ANTI JOIN bought USING (customer_id, product_id)
QUALIFY rank <= 10
""")

# ---------------------------------------------------------------- quality checks

_FEEDS = ["order_item_feed", "product_feed", "customer_feed", "brand_feed", "category_feed", "calendar_feed"]

FEED_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE {t})) AS column_count"
    for t in _FEEDS
)

DUPLICATE_ORDER_ITEM_KEYS_SQL = """
SELECT order_id, item_seq, count(*) AS line_count,
  count(DISTINCT (dt, order_ts, customer_id, product_id, quantity, unit_price_currency, unit_price, discount_pct,
    tax_amount, channel, coupon_code)) AS payload_count,
  count(DISTINCT feed_file) AS file_count
FROM order_item_feed GROUP BY order_id, item_seq HAVING count(*) > 1
"""

DUPLICATE_KEY_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys, "
    f"CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows FROM (SELECT count(*) AS n FROM {src} GROUP BY {keys})"
    for name, src, keys in [
        ("order_items", "order_item_feed", "order_id, item_seq"),
        ("products", "product_feed", "product_id"),
        ("customers", "(SELECT * FROM customer_feed WHERE customer_id IS NOT NULL)", "customer_id"),
        ("categories", "category_feed", "category_code"),
        ("calendar", "calendar_feed", calendar_day_text("date")),
    ]
)

NEGATIVE_RATING_PRODUCTS_SQL = "SELECT product_id, rating_count, feed_file FROM product_feed WHERE rating_count < 0"

CUSTOMERS_MISSING_ID_SQL = """
SELECT phone, country_code, country, state, feed_file, landed_at FROM customer_feed WHERE customer_id IS NULL
"""


def _failed_sql(f: str) -> str:
    return f"({f} IS NOT NULL AND ({ORDER_PARSE_SQL[f]}) IS NULL)"


PARSE_FAILURE_SCORECARD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS field_name, count({f}) AS sent, count(*) FILTER (WHERE {_failed_sql(f)}) AS failed, "
    f"CASE WHEN count({f}) > 0 THEN (count(*) FILTER (WHERE {_failed_sql(f)})) / count({f}) END AS failure_share "
    f"FROM order_item_feed"
    for f in ORDER_PARSE_SQL
)

QUARANTINE_BAD_ORDER_LINES_SQL = f"""
WITH t AS (
  SELECT order_id, item_seq, feed_file,
    list_filter([{", ".join(f"CASE WHEN {_failed_sql(f)} THEN '{f}' END" for f in ORDER_PARSE_SQL)}],
      lambda x: x IS NOT NULL) AS failed_fields
  FROM order_item_feed)
SELECT * FROM t WHERE len(failed_fields) > 0
"""

LANDING_FILE_SUMMARY_SQL = f"""
WITH r AS (SELECT *, {order_day_text('dt')} AS d FROM order_item_feed)
SELECT feed_file, max(landed_at) AS landed_at, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
  min(d) AS first_order_day, max(d) AS last_order_day,
  count(*) FILTER (WHERE CAST(landed_at AS DATE) - d > 1) AS late_lines,
  count(*) FILTER (WHERE d IS NULL) AS bad_dt_lines
FROM r GROUP BY feed_file
"""

LATE_ARRIVING_LINES_SQL = f"""
WITH r AS (SELECT *, {order_day_text('dt')} AS d FROM order_item_feed)
SELECT order_id, item_seq, feed_file, d AS order_day, landed_at,
  CAST(CAST(landed_at AS DATE) - d AS INTEGER) AS days_late
FROM r WHERE CAST(landed_at AS DATE) - d > 1
"""

ORPHAN_FACT_PRODUCTS_SQL = _with_fact("""
SELECT product_id, count(*) AS line_count, CAST(coalesce(sum(net_amount_inr), 0) AS BIGINT) AS revenue_inr
FROM fact WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM product_feed WHERE product_id IS NOT NULL)
GROUP BY product_id
""")

ORPHAN_FACT_CUSTOMERS_SQL = _with_fact("""
SELECT customer_id, count(*) AS line_count, CAST(coalesce(sum(net_amount_inr), 0) AS BIGINT) AS revenue_inr
FROM fact WHERE customer_id IS NULL
  OR customer_id NOT IN (SELECT customer_id FROM customer_feed WHERE customer_id IS NOT NULL)
GROUP BY customer_id
""")

PRODUCTS_NEVER_SOLD_SQL = _with_fact("""
SELECT product_id, max(landed_at) AS last_landed_at FROM product_feed
WHERE product_id NOT IN (SELECT product_id FROM fact WHERE product_id IS NOT NULL)
GROUP BY product_id
""")

CUSTOMERS_WITHOUT_ORDERS_SQL = _with_fact("""
SELECT customer_id, min(landed_at) AS first_seen_at FROM customer_feed
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM fact WHERE customer_id IS NOT NULL)
GROUP BY customer_id
""")

BRANDS_WITHOUT_CATEGORY_SQL = f"""
WITH b AS ({SILVER_BRANDS_SQL}), c AS ({SILVER_CATEGORIES_SQL})
SELECT brand_code, brand_name, category_code FROM b
WHERE category_code IS NULL OR category_code NOT IN (SELECT category_code FROM c WHERE category_code IS NOT NULL)
"""

PRODUCT_DIMENSION_FANOUT_SQL = f"""
WITH d AS ({DIM_PRODUCT_SQL}),
n AS (SELECT product_id, count(*) AS row_count FROM d GROUP BY product_id HAVING count(*) > 1),
s AS (SELECT product_id, count(*) AS source_rows FROM product_feed GROUP BY product_id)
SELECT n.product_id, n.row_count, s.source_rows FROM n LEFT JOIN s ON n.product_id = s.product_id
"""

CATEGORY_MISMATCH_PRODUCTS_SQL = f"""
WITH p AS ({SILVER_PRODUCTS_SQL}), b AS ({SILVER_BRANDS_SQL}), c AS ({SILVER_CATEGORIES_SQL}),
bc AS (SELECT b.brand_code, b.category_code AS brand_category, c.category_name
  FROM b JOIN c ON b.category_code = c.category_code)
SELECT p.product_id, p.category_code AS product_category, p.brand_code, bc.brand_category, bc.category_name
FROM p JOIN bc ON p.brand_code = bc.brand_code
WHERE p.category_code IS NULL OR p.category_code <> bc.brand_category
"""

_FACT_TYPES = ["int", "date", "timestamp", "string", "string", "int", "string", "string", "string", "int",
               "string", "int", "double", "double", "double", "bigint", "double", "double", "bigint"]
FACT_TABLE_PROFILE_SQL = _with_fact("\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"count(*) AS row_count, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM fact"
    for i, (c, t) in enumerate(zip(FACT_COLUMNS, _FACT_TYPES))
))

FACT_PREVIEW_FIRST_ROWS_SQL = _with_fact(
    "SELECT * FROM fact ORDER BY "
    + ", ".join(f"{c} ASC NULLS LAST" for c in ["transaction_id", "seq_no"]
                + [c for c in FACT_COLUMNS if c not in ("transaction_id", "seq_no")])
    + " LIMIT 10"
)

CODE_REPAIR_CHECK_SQL = f"""
WITH b AS ({SILVER_BRANDS_SQL}), p AS ({SILVER_PRODUCTS_SQL})
SELECT 'brand.category_code' AS column_name, 'before' AS stage, category_code AS value, count(*) AS row_count
  FROM brand_feed GROUP BY 3
UNION ALL SELECT 'brand.category_code', 'after', category_code, count(*) FROM b GROUP BY 3
UNION ALL SELECT 'product.material', 'before', material, count(*) FROM product_feed GROUP BY 3
UNION ALL SELECT 'product.material', 'after', material, count(*) FROM p GROUP BY 3
"""

FEED_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{feed.name}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, count(*) AS row_count, "
    f"(count(*) FILTER (WHERE \"{c}\" IS NULL)) / count(*) AS null_share FROM {feed.name}"
    for feed in [ORDER_ITEMS, PRODUCTS, CUSTOMERS, BRANDS, CATEGORIES, CALENDAR]
    for c in feed.fields + ["feed_file", "landed_at"]
)

# ---------------------------------------------------------------- versions and restatements

_inr_gross = f"(({ORDER_PARSE_SQL['quantity']}) * ({ORDER_PARSE_SQL['unit_price']}))"
# INR value of a raw order line, by the rates joined as ``rates``.
RAW_LINE_INR_SQL = (f"CAST(ceil((({_inr_gross} - CAST(ceil({_inr_gross} * (({ORDER_PARSE_SQL['discount_pct']}) / 100)) AS BIGINT)) "
                    f"+ ({ORDER_PARSE_SQL['tax_amount']})) * rates.rate) AS BIGINT)")

ORDER_LINES_AS_OF_SALE_SQL = _with_fact(f"""
, f AS (SELECT *, row_number() OVER () AS line FROM fact),
c AS (
  SELECT f.line, x.country, x.state, row_number() OVER (PARTITION BY f.line ORDER BY x.landed_at DESC, phone ASC NULLS LAST,
    country_code ASC NULLS LAST, country ASC NULLS LAST, state ASC NULLS LAST, feed_file ASC NULLS LAST) AS rn
  FROM f JOIN customer_feed x ON f.customer_id = x.customer_id AND x.landed_at <= f.transaction_ts),
p AS (
  SELECT f.line, upper(x.category_code) AS category_code, upper(x.brand_code) AS brand_code,
    CASE material WHEN 'Coton' THEN 'Cotton' WHEN 'Alumium' THEN 'Aluminum' WHEN 'Ruber' THEN 'Rubber' ELSE material END AS material,
    row_number() OVER (PARTITION BY f.line ORDER BY x.landed_at DESC, sku ASC NULLS LAST, x.category_code ASC NULLS LAST,
      x.brand_code ASC NULLS LAST, color ASC NULLS LAST, size ASC NULLS LAST, x.material ASC NULLS LAST, weight_grams ASC NULLS LAST,
      length_cm ASC NULLS LAST, width_cm ASC NULLS LAST, height_cm ASC NULLS LAST, rating_count ASC NULLS LAST, feed_file) AS rn
  FROM f JOIN product_feed x ON f.product_id = x.product_id AND x.landed_at <= f.transaction_ts),
regions(country, state, region) AS (VALUES {REGION_VALUES})
SELECT f.transaction_id, f.seq_no, f.transaction_ts, f.customer_id, f.product_id, f.net_amount_inr,
  CASE WHEN c.line IS NULL THEN 'Unknown' ELSE coalesce(regions.region, 'Other') END AS region,
  p.category_code, p.brand_code, p.material
FROM f LEFT JOIN c ON f.line = c.line AND c.rn = 1 LEFT JOIN p ON f.line = p.line AND p.rn = 1
LEFT JOIN regions ON c.country = regions.country AND c.state = regions.state
""")

# The fact of every landing month, computed anew from all rows that had landed by its end.
SALES_RESTATEMENT_BY_MONTH_SQL = f"""
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', landed_at) AS DATE) AS as_of_month FROM order_item_feed),
rates(code, rate) AS (VALUES {RATES_VALUES}),
ranked AS (
  SELECT months.as_of_month, f.*, row_number() OVER (PARTITION BY as_of_month, order_id, item_seq
    ORDER BY landed_at DESC, feed_file ASC NULLS LAST, {_nl}) AS rn
  FROM order_item_feed f JOIN months ON date_trunc('month', f.landed_at) <= months.as_of_month),
books AS (
  SELECT as_of_month, CAST(date_trunc('month', {ORDER_PARSE_SQL['dt']}) AS DATE) AS sales_month, count(*) AS line_count,
    CAST(coalesce(sum({RAW_LINE_INR_SQL}), 0) AS BIGINT) AS revenue_inr
  FROM ranked LEFT JOIN rates ON upper(trim(unit_price_currency, ' ')) = rates.code WHERE rn = 1 GROUP BY 1, 2),
steps AS (SELECT as_of_month, lag(as_of_month) OVER (ORDER BY as_of_month) AS before FROM months)
SELECT b.as_of_month, b.sales_month, b.line_count, b.revenue_inr, b.revenue_inr - coalesce(p.revenue_inr, 0) AS change_inr
FROM books b JOIN steps s ON b.as_of_month = s.as_of_month
LEFT JOIN books p ON p.as_of_month = s.before AND p.sales_month IS NOT DISTINCT FROM b.sales_month
"""

_sent = f"row({', '.join(ORDER_FIELDS)})"
LANDING_BATCH_REPLAY_REPORT_SQL = f"""
WITH rates(code, rate) AS (VALUES {RATES_VALUES}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, item_seq, feed_file ORDER BY landed_at DESC, {_nl}) AS rn
  FROM order_item_feed),
versions AS (
  SELECT ranked.*, {RAW_LINE_INR_SQL} AS inr, {_sent} AS sent
  FROM ranked LEFT JOIN rates ON upper(trim(unit_price_currency, ' ')) = rates.code WHERE rn = 1),
told AS (
  SELECT *, row_number() OVER w AS pos, lag(sent) OVER w AS before FROM versions
  WINDOW w AS (PARTITION BY order_id, item_seq ORDER BY landed_at, feed_file DESC)),
kept AS (
  SELECT *, lead(feed_file) OVER w AS corrected_by, lead(landed_at) OVER w AS corrected_at, lead(inr) OVER w AS new_inr
  FROM told WHERE pos = 1 OR sent IS DISTINCT FROM before
  WINDOW w AS (PARTITION BY order_id, item_seq ORDER BY landed_at, feed_file DESC))
SELECT feed_file, landed_at, order_id, item_seq, corrected_by, corrected_at, inr AS old_inr, new_inr, new_inr - inr AS change_inr
FROM kept WHERE corrected_by IS NOT NULL
"""

# Sums over spans of days, each taken anew from the fact's daily sales.
SALES_CALENDAR_SQL = _with_fact(f"""
, dates AS ({DIM_DATE_SQL}),
s AS (SELECT transaction_date AS day, sum(net_amount_inr) AS inr FROM fact WHERE transaction_date IS NOT NULL GROUP BY 1)
SELECT date_id, date, month_name, is_weekend,
  CAST(coalesce((SELECT sum(inr) FROM s WHERE day = date), 0) AS BIGINT) AS revenue_inr,
  CAST(coalesce((SELECT sum(inr) FROM s WHERE day BETWEEN date_trunc('month', date) AND date), 0) AS BIGINT) AS month_to_date_inr,
  CAST(coalesce((SELECT sum(inr) FROM s WHERE day BETWEEN date_trunc('year', date) AND date), 0) AS BIGINT) AS year_to_date_inr,
  CASE WHEN strftime(date, '%m-%d') <> '02-29'
    THEN CAST(coalesce((SELECT sum(inr) FROM s WHERE day = date - INTERVAL 1 YEAR), 0) AS BIGINT) END AS prior_year_inr
FROM dates WHERE date IS NOT NULL
""")

CUSTOMER_GOLDEN_RECORDS_SQL = _with_fact(f"""
, k AS ({CUSTOMER_IDENTITY_CLUSTERS_SQL}),
r AS (SELECT k.cluster_id, c.* FROM customer_feed c JOIN k ON c.customer_id = k.customer_id),
phones AS (
  SELECT cluster_id, phone, row_number() OVER (PARTITION BY cluster_id ORDER BY landed_at DESC, phone) AS rn
  FROM r WHERE trim(phone, ' ') <> ''),
places AS (
  SELECT cluster_id, country, state, row_number() OVER (PARTITION BY cluster_id ORDER BY landed_at DESC, country, state) AS rn
  FROM r WHERE trim(country, ' ') <> '' AND trim(state, ' ') <> ''),
members AS (SELECT cluster_id, list_sort(list(DISTINCT customer_id)) AS member_ids FROM k GROUP BY cluster_id),
sales AS (
  SELECT k.cluster_id, count(DISTINCT transaction_id) AS order_count, sum(net_amount_inr) AS inr
  FROM fact JOIN k ON fact.customer_id = k.customer_id GROUP BY 1)
SELECT m.cluster_id, m.member_ids, phones.phone, places.country, places.state,
  coalesce(sales.order_count, 0) AS order_count, CAST(coalesce(sales.inr, 0) AS BIGINT) AS revenue_inr
FROM members m LEFT JOIN phones ON m.cluster_id = phones.cluster_id AND phones.rn = 1
LEFT JOIN places ON m.cluster_id = places.cluster_id AND places.rn = 1 LEFT JOIN sales ON m.cluster_id = sales.cluster_id
""")


def _repeated(keys: str, rows: str) -> str:
    return f"(SELECT count(*) FROM (SELECT 1 FROM ({rows}) GROUP BY {keys} HAVING count(*) > 1))"


_QUALITY_CHECKS = [
    *[(silver, "row_count", f"(SELECT count(*) FROM {feed})", f"(SELECT count(*) FROM ({sql}))") for silver, feed, sql in [
        ("slv_brands", "brand_feed", SILVER_BRANDS_SQL), ("slv_category", "category_feed", SILVER_CATEGORIES_SQL),
        ("slv_products", "product_feed", SILVER_PRODUCTS_SQL), ("slv_customers", "customer_feed", SILVER_CUSTOMERS_SQL),
        ("slv_calendar", "calendar_feed", SILVER_CALENDAR_SQL), ("slv_order_items", "order_item_feed", SILVER_ORDER_ITEMS_SQL)]],
    ("slv_category", "repeated_keys", _repeated("category_code", "SELECT * FROM category_feed"), _repeated("category_code", SILVER_CATEGORIES_SQL)),
    ("slv_calendar", "repeated_keys", _repeated("d", f"SELECT {calendar_day_text('date')} AS d FROM calendar_feed"), _repeated("date", SILVER_CALENDAR_SQL)),
    ("slv_order_items", "repeated_keys", _repeated("order_id, item_seq", "SELECT * FROM order_item_feed"), _repeated("order_id, item_seq", SILVER_ORDER_ITEMS_SQL)),
    ("slv_customers", "null_ids", "(SELECT count(*) FROM customer_feed WHERE customer_id IS NULL)", "0"),
    ("slv_customers", "null_phones", "(SELECT count(*) FROM customer_feed WHERE customer_id IS NOT NULL AND phone IS NULL)", "0"),
    ("slv_products", "negative_ratings", "(SELECT count(*) FROM product_feed WHERE rating_count < 0)", "0"),
]
REFRESH_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{check}' AS check_name, {before} AS before_cleaning, {after} AS after_cleaning"
    for table, check, before, after in _QUALITY_CHECKS
)


# Every query with a DuckDB statement, by name.
QUERIES_SQL = {
    "order_lines_as_of_sale": ORDER_LINES_AS_OF_SALE_SQL,
    "sales_restatement_by_month": SALES_RESTATEMENT_BY_MONTH_SQL,
    "landing_batch_replay_report": LANDING_BATCH_REPLAY_REPORT_SQL,
    "sales_calendar": SALES_CALENDAR_SQL,
    "customer_golden_records": CUSTOMER_GOLDEN_RECORDS_SQL,
    "refresh_quality_report": REFRESH_QUALITY_REPORT_SQL,
    "bronze_order_items": BRONZE_ORDER_ITEMS_SQL,
    "bronze_products": BRONZE_PRODUCTS_SQL,
    "bronze_customers": BRONZE_CUSTOMERS_SQL,
    "bronze_brands": BRONZE_BRANDS_SQL,
    "bronze_categories": BRONZE_CATEGORIES_SQL,
    "bronze_calendar": BRONZE_CALENDAR_SQL,
    "silver_order_items": SILVER_ORDER_ITEMS_SQL,
    "silver_products": SILVER_PRODUCTS_SQL,
    "silver_customers": SILVER_CUSTOMERS_SQL,
    "silver_brands": SILVER_BRANDS_SQL,
    "silver_categories": SILVER_CATEGORIES_SQL,
    "silver_calendar": SILVER_CALENDAR_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_date": DIM_DATE_SQL,
    "fact_order_items": FACT_ORDER_ITEMS_SQL,
    "refresh_all_tables": REFRESH_ALL_TABLES_SQL,
    "customer_latest_snapshot": CUSTOMER_LATEST_SNAPSHOT_SQL,
    "product_latest_version": PRODUCT_LATEST_VERSION_SQL,
    "customer_history_scd2": CUSTOMER_HISTORY_SCD2_SQL,
    "customer_region_history": CUSTOMER_REGION_HISTORY_SQL,
    "daily_net_revenue_inr": DAILY_NET_REVENUE_INR_SQL,
    "monthly_revenue_by_channel": MONTHLY_REVENUE_BY_CHANNEL_SQL,
    "channel_month_pivot": CHANNEL_MONTH_PIVOT_SQL,
    "running_revenue_per_customer": RUNNING_REVENUE_PER_CUSTOMER_SQL,
    "customer_order_summary": CUSTOMER_ORDER_SUMMARY_SQL,
    "basket_stats_per_order": BASKET_STATS_PER_ORDER_SQL,
    "star_order_lines": STAR_ORDER_LINES_SQL,
    "monthly_active_customers": MONTHLY_ACTIVE_CUSTOMERS_SQL,
    "cohort_retention_monthly": COHORT_RETENTION_MONTHLY_SQL,
    "customer_rfm_scores": CUSTOMER_RFM_SCORES_SQL,
    "days_between_orders": DAYS_BETWEEN_ORDERS_SQL,
    "top_customers_by_revenue": TOP_CUSTOMERS_BY_REVENUE_SQL,
    "top_products_by_revenue": TOP_PRODUCTS_BY_REVENUE_SQL,
    "revenue_by_region": REVENUE_BY_REGION_SQL,
    "revenue_rollup_country_state": REVENUE_ROLLUP_COUNTRY_STATE_SQL,
    "revenue_by_category": REVENUE_BY_CATEGORY_SQL,
    "revenue_by_brand": REVENUE_BY_BRAND_SQL,
    "returned_lines_by_product": RETURNED_LINES_BY_PRODUCT_SQL,
    "product_price_changes": PRODUCT_PRICE_CHANGES_SQL,
    "coupon_usage_by_channel": COUPON_USAGE_BY_CHANNEL_SQL,
    "weekend_vs_weekday_revenue": WEEKEND_VS_WEEKDAY_REVENUE_SQL,
    "revenue_by_currency": REVENUE_BY_CURRENCY_SQL,
    "unconverted_currency_lines": UNCONVERTED_CURRENCY_LINES_SQL,
    "feed_row_counts": FEED_ROW_COUNTS_SQL,
    "feed_null_counts": FEED_NULL_COUNTS_SQL,
    "code_repair_check": CODE_REPAIR_CHECK_SQL,
    "duplicate_order_item_keys": DUPLICATE_ORDER_ITEM_KEYS_SQL,
    "duplicate_key_counts": DUPLICATE_KEY_COUNTS_SQL,
    "negative_rating_products": NEGATIVE_RATING_PRODUCTS_SQL,
    "customers_missing_id": CUSTOMERS_MISSING_ID_SQL,
    "parse_failure_scorecard": PARSE_FAILURE_SCORECARD_SQL,
    "quarantine_bad_order_lines": QUARANTINE_BAD_ORDER_LINES_SQL,
    "landing_file_summary": LANDING_FILE_SUMMARY_SQL,
    "late_arriving_lines": LATE_ARRIVING_LINES_SQL,
    "orphan_fact_products": ORPHAN_FACT_PRODUCTS_SQL,
    "orphan_fact_customers": ORPHAN_FACT_CUSTOMERS_SQL,
    "products_never_sold": PRODUCTS_NEVER_SOLD_SQL,
    "customers_without_orders": CUSTOMERS_WITHOUT_ORDERS_SQL,
    "brands_without_category": BRANDS_WITHOUT_CATEGORY_SQL,
    "product_dimension_fanout": PRODUCT_DIMENSION_FANOUT_SQL,
    "category_mismatch_products": CATEGORY_MISMATCH_PRODUCTS_SQL,
    "fact_table_profile": FACT_TABLE_PROFILE_SQL,
    "fact_preview_first_rows": FACT_PREVIEW_FIRST_ROWS_SQL,
    "order_items_incremental_ingest": BRONZE_ORDER_ITEMS_SQL,
    "silver_order_items_merge": SILVER_ORDER_ITEMS_SQL,
    "fact_order_items_streaming": FACT_ORDER_ITEMS_SQL,
    "streaming_hourly_revenue": STREAMING_HOURLY_REVENUE_SQL,
    "streaming_first_seen_lines": STREAMING_FIRST_SEEN_LINES_SQL,
    "customer_identity_clusters": CUSTOMER_IDENTITY_CLUSTERS_SQL,
    "product_co_purchase_pairs": PRODUCT_CO_PURCHASE_PAIRS_SQL,
    "product_recommendations": PRODUCT_RECOMMENDATIONS_SQL,
}
