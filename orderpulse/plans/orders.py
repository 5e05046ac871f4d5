"""Order enrichment reports over the source exports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.operators import enrich
from orderpulse.plans.sql_common import LINES_CTE, ORDERS_WITH_CUSTOMER_CTE, money
from orderpulse.sources.exports import read_exports, read_table

log = logging.getLogger(__name__)

ITEM_COLUMNS = ("order_id", "order_item_id", "product_id", "price", "freight_value")


def items_with_category(spark: SparkSession, folder: str) -> DataFrame:
    """Each order line with its catalogue category."""
    ex = read_exports(spark, folder)
    lines = enrich.items_with_category(ex.order_items.select(*ITEM_COLUMNS), ex.products)
    return lines.select(*ITEM_COLUMNS, "category")


ITEMS_WITH_CATEGORY_SQL = "WITH " + LINES_CTE + """
SELECT order_id, order_item_id, product_id, price, freight_value, category FROM lines"""


def orders_with_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with its customer's state and city (one row per matching customer row)."""
    ex = read_exports(spark, folder)
    return enrich.orders_with_customer(ex.orders.select(*enrich.ORDER_COLUMNS), ex.customers)


ORDERS_WITH_CUSTOMER_SQL = "WITH " + ORDERS_WITH_CUSTOMER_CTE + "\nSELECT * FROM located"


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-order value, freight and item count from the order lines."""
    ex = read_exports(spark, folder)
    return enrich.order_totals(ex.order_items)


ORDER_TOTALS_SQL = f"""
SELECT order_id, {money('price')} AS order_value, {money('freight_value')} AS freight_value,
       count(order_item_id) AS item_count
FROM order_items GROUP BY order_id"""


def nest_items(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's lines, with category, as one sorted list."""
    ex = read_exports(spark, folder)
    return enrich.nest_items(ex.order_items, ex.products)


_ITEMS_LIST = """list(struct_pack(product_id := product_id, category := category, price := price,
                 freight_value := freight_value, order_item_id := order_item_id)
     ORDER BY order_item_id NULLS FIRST, product_id NULLS FIRST, price NULLS FIRST, freight_value NULLS FIRST)"""

NEST_ITEMS_SQL = "WITH " + LINES_CTE + f"""
SELECT order_id, {_ITEMS_LIST} AS items FROM lines GROUP BY order_id"""


def first_category(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's first known product category in line order."""
    ex = read_exports(spark, folder)
    return enrich.first_category(ex.order_items, ex.products)


FIRST_CATEGORY_SQL = "WITH " + LINES_CTE + """,
ranked AS (
  SELECT order_id, category, row_number() OVER (PARTITION BY order_id ORDER BY order_item_id NULLS FIRST,
         product_id NULLS FIRST, price NULLS FIRST, freight_value NULLS FIRST) AS rn
  FROM lines WHERE category IS NOT NULL
)
SELECT o.order_id, r.category AS first_category
FROM (SELECT DISTINCT order_id FROM order_items) o LEFT JOIN ranked r ON o.order_id = r.order_id AND r.rn = 1"""


ENRICHED_COLUMNS = (
    *enrich.ORDER_COLUMNS, "customer_state", "customer_city", "order_value", "freight_value", "item_count", "items",
)


def enrich_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One enriched row per (order, customer row): location, totals, sorted items."""
    ex = read_exports(spark, folder)
    enriched = enrich.enrich_orders(ex.orders, ex.order_items, ex.customers, ex.products)
    return enriched.select(*ENRICHED_COLUMNS)


ENRICH_ORDERS_SQL = "WITH " + ORDERS_WITH_CUSTOMER_CTE + "," + LINES_CTE + f""",
rollup AS (
  SELECT order_id, {money('price')} AS order_value, {money('freight_value')} AS freight_value,
         count(order_item_id) AS item_count, {_ITEMS_LIST} AS items
  FROM lines GROUP BY order_id
)
SELECT l.*, r.order_value, r.freight_value, r.item_count, r.items
FROM located l LEFT JOIN rollup r ON l.order_id = r.order_id"""


def reviews_with_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Each review (as exported) with the order's customer id and state."""
    ex = read_exports(spark, folder)
    reviews = read_table(spark, folder, "order_reviews").select(
        "review_id", "order_id", "review_score", "review_creation_date"
    )
    return enrich.reviews_with_customer(reviews, ex.orders, ex.customers)


REVIEWS_WITH_CUSTOMER_SQL = "WITH " + ORDERS_WITH_CUSTOMER_CTE + """
SELECT r.review_id, r.order_id, r.review_score, r.review_creation_date, l.customer_id, l.customer_state
FROM order_reviews r LEFT JOIN located l ON r.order_id = l.order_id AND r.order_id <> ''"""


def load_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and untypeable values per source export, read by column name."""
    from orderpulse.sources.exports import EXPORT_FILES, load_report

    raw = {name: read_table(spark, folder, file) for name, file in EXPORT_FILES.items()}
    report = load_report(raw)
    for row in report.collect():
        log.info("loaded %s: %d rows, %d values not typeable", row["table_name"], row["rows"], row["bad_values"])
    return report


_BAD_TIME = """(CASE WHEN {c} IS NOT NULL AND {c} <> '' AND NOT coalesce(
  regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?)?')
  AND TRY_CAST({c} AS TIMESTAMP) IS NOT NULL, false) THEN 1 ELSE 0 END)"""

LOAD_TABLES_SQL = f"""
SELECT 'orders' AS table_name, count(*) AS "rows", CAST(0 AS BIGINT) AS bad_values FROM shop_orders
UNION ALL SELECT 'order_items', count(*), 0 FROM order_items
UNION ALL SELECT 'customers', count(*), 0 FROM shoppers
UNION ALL SELECT 'products', count(*), 0 FROM products
UNION ALL SELECT 'reviews', count(*),
  CAST(coalesce(sum({_BAD_TIME.format(c='review_creation_date')} + {_BAD_TIME.format(c='review_answer_timestamp')}), 0) AS BIGINT)
FROM order_reviews"""


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per export, enriched orders, events per stage and all events."""
    from orderpulse.functions.times import parse_time_text
    from orderpulse.operators.audit import stage_counts as count_stages

    ex = read_exports(spark, folder)
    located = enrich.orders_with_customer(ex.orders.select(*enrich.ORDER_COLUMNS), ex.customers)
    valid_reviews = read_table(spark, folder, "order_reviews").filter(
        parse_time_text(F.col("review_creation_date")).isNotNull()
    )
    return count_stages(ex.as_dict(), located, valid_reviews)


STAGE_COUNTS_SQL = "WITH " + ORDERS_WITH_CUSTOMER_CTE + """,
per_order AS (SELECT order_id, count(*) AS n FROM located GROUP BY order_id),
valid_reviews AS (
  SELECT r.order_id FROM order_reviews r
  WHERE regexp_full_match(review_creation_date, '\\d{4}-\\d{2}-\\d{2}( \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?)?')
    AND TRY_CAST(review_creation_date AS TIMESTAMP) IS NOT NULL
),
stages AS (
  SELECT 'orders' AS stage, count(*) AS "rows" FROM shop_orders
  UNION ALL SELECT 'order_items', count(*) FROM order_items
  UNION ALL SELECT 'customers', count(*) FROM shoppers
  UNION ALL SELECT 'products', count(*) FROM products
  UNION ALL SELECT 'reviews', count(*) FROM order_reviews
  UNION ALL SELECT 'enriched_orders', count(*) FROM located
  UNION ALL SELECT 'order_placed', count(order_purchase_timestamp) FROM located
  UNION ALL SELECT 'order_approved', count(order_approved_at) FROM located
  UNION ALL SELECT 'order_shipped', count(order_delivered_carrier_date) FROM located
  UNION ALL SELECT 'order_delivered', count(order_delivered_customer_date) FROM located
  UNION ALL SELECT 'review_submitted', coalesce(sum(coalesce(p.n, 1)), 0)
    FROM valid_reviews v LEFT JOIN per_order p ON v.order_id = p.order_id
)
SELECT stage, CAST("rows" AS BIGINT) AS "rows" FROM stages
UNION ALL SELECT 'all_events', CAST(sum("rows") AS BIGINT) FROM stages
  WHERE stage IN ('order_placed', 'order_approved', 'order_shipped', 'order_delivered', 'review_submitted')"""


def delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders, average delivery days and late share per customer state."""
    ex = read_exports(spark, folder)
    located = enrich.orders_with_customer(
        ex.orders.select(*enrich.ORDER_COLUMNS, "order_estimated_delivery_date"), ex.customers
    )
    from orderpulse.operators.metrics import delivery_performance as per_state

    return per_state(located)


DELIVERY_PERFORMANCE_SQL = """
WITH located AS (
  SELECT o.*, c.customer_state FROM shop_orders o
  LEFT JOIN shoppers c ON o.customer_id = c.customer_id AND o.customer_id <> ''
),
done AS (
  SELECT * FROM located WHERE order_delivered_customer_date IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    AND order_delivered_customer_date >= order_purchase_timestamp
)
SELECT customer_state, count(*) AS delivered_orders,
       CAST(round(CAST(sum(epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) AS DECIMAL(38,10))
                  / 86400000000 / count(*), 2) AS DOUBLE) AS avg_delivery_days,
       count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS late_orders,
       CAST(round(CAST(count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date)
                       AS DECIMAL(38,10)) / count(*), 4) AS DOUBLE) AS late_share
FROM done GROUP BY customer_state"""


def seller_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Line revenue, lines and distinct orders per seller."""
    from orderpulse.operators.metrics import seller_revenue as per_seller

    return per_seller(read_exports(spark, folder).order_items)


SELLER_REVENUE_SQL = f"""
SELECT seller_id, {money('price')} AS revenue, count(*) AS items, count(DISTINCT order_id) AS orders
FROM order_items GROUP BY seller_id"""


def customer_repeat_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of people with two or more orders, and days to their second order, per state."""
    from orderpulse.operators.metrics import customer_repeat_rate as repeat_rate

    ex = read_exports(spark, folder)
    located = enrich.orders_with_customer(ex.orders.select(*enrich.ORDER_COLUMNS), ex.customers)
    return repeat_rate(located, ex.customers)


CUSTOMER_REPEAT_RATE_SQL = "WITH " + ORDERS_WITH_CUSTOMER_CTE + """,
ids AS (SELECT DISTINCT customer_id, customer_unique_id FROM shoppers WHERE customer_id IS NOT NULL AND customer_id <> ''),
r AS (
  SELECT DISTINCT l.customer_state, i.customer_unique_id, l.order_id, l.order_purchase_timestamp AS t
  FROM located l JOIN ids i ON l.customer_id = i.customer_id
  WHERE l.order_purchase_timestamp IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_state, customer_unique_id ORDER BY t, order_id) AS rn,
         count(DISTINCT order_id) OVER (PARTITION BY customer_state, customer_unique_id) AS n
  FROM r
),
per_person AS (
  SELECT customer_state, customer_unique_id, max(n) AS n,
         max(CASE WHEN rn = 2 THEN epoch_us(t) END) - max(CASE WHEN rn = 1 THEN epoch_us(t) END) AS micros
  FROM ranked GROUP BY customer_state, customer_unique_id
)
SELECT customer_state, count(*) AS people, count(*) FILTER (WHERE n >= 2) AS repeat_people,
       CAST(round(CAST(count(*) FILTER (WHERE n >= 2) AS DECIMAL(38,10)) / count(*), 4) AS DOUBLE) AS repeat_rate,
       CAST(round(CAST(sum(CASE WHEN n >= 2 THEN micros END) AS DECIMAL(38,10)) / 86400000000
                  / count(*) FILTER (WHERE n >= 2), 2) AS DOUBLE) AS avg_days_to_second
FROM per_person GROUP BY customer_state"""


def seller_delivery_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Lines handed to the carrier after their shipping limit, per seller."""
    from orderpulse.operators.metrics import seller_delivery_delays as per_seller

    ex = read_exports(spark, folder)
    return per_seller(ex.order_items, ex.orders)


SELLER_DELIVERY_DELAYS_SQL = """
WITH lines AS (
  SELECT i.seller_id, i.shipping_limit_date AS lim, o.order_delivered_carrier_date AS car
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  WHERE o.order_delivered_carrier_date IS NOT NULL
)
SELECT seller_id, count(*) AS lines, count(*) FILTER (WHERE car > lim) AS late_lines,
       CAST(round(CAST(count(*) FILTER (WHERE car > lim) AS DECIMAL(38,10)) / count(*), 4) AS DOUBLE) AS late_share,
       CAST(round(CAST(sum(CASE WHEN car > lim THEN epoch_us(car) - epoch_us(lim) END) AS DECIMAL(38,10))
                  / 3600000000 / count(*) FILTER (WHERE car > lim), 2) AS DOUBLE) AS avg_late_hours
FROM lines GROUP BY seller_id"""


def state_delivery_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders, average delivery days and late share per delivery month and state."""
    ex = read_exports(spark, folder)
    located = enrich.orders_with_customer(
        ex.orders.select(*enrich.ORDER_COLUMNS, "order_estimated_delivery_date"), ex.customers
    )
    from orderpulse.operators.metrics import delivery_performance as per_state

    return per_state(located, by_month=True)


STATE_DELIVERY_TREND_SQL = """
WITH located AS (
  SELECT o.*, c.customer_state FROM shop_orders o
  LEFT JOIN shoppers c ON o.customer_id = c.customer_id AND o.customer_id <> ''
),
done AS (
  SELECT * FROM located WHERE order_delivered_customer_date IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    AND order_delivered_customer_date >= order_purchase_timestamp
)
SELECT CAST(date_trunc('month', order_delivered_customer_date) AS DATE) AS month, customer_state,
       count(*) AS delivered_orders,
       CAST(round(CAST(sum(epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) AS DECIMAL(38,10))
                  / 86400000000 / count(*), 2) AS DOUBLE) AS avg_delivery_days,
       count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS late_orders,
       CAST(round(CAST(count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date)
                       AS DECIMAL(38,10)) / count(*), 4) AS DOUBLE) AS late_share
FROM done GROUP BY 1, 2"""
