"""Dashboard KPIs and charts over the serving fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderpulse.operators import metrics
from orderpulse.operators.decode import decode_stored
from orderpulse.operators.facts import fct_reviews
from orderpulse.plans.sql_common import DECODED_STORE_CTE, money
from orderpulse.sources.exports import read_table


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "served_events")


def _items(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "served_items")


_PLACED = "(SELECT * FROM served_events WHERE event_type = 'order_placed')"


def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Total revenue over placed-order facts."""
    return metrics.total_revenue(_events(spark, folder))


TOTAL_REVENUE_SQL = f"SELECT {money('order_value')} AS total_revenue FROM {_PLACED}"


def average_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Average value of placed-order facts that carry a value."""
    return metrics.average_order_value(_events(spark, folder))


AVERAGE_ORDER_VALUE_SQL = f"""
SELECT CAST(round(sum(CAST(order_value AS DECIMAL(38,10))) / count(order_value), 2) AS DOUBLE) AS avg_order_value
FROM {_PLACED}"""


def total_states(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customer states among placed orders."""
    return metrics.total_states(_events(spark, folder))


TOTAL_STATES_SQL = f"SELECT count(DISTINCT customer_state) AS total_states FROM {_PLACED}"


def total_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders among placed-order facts."""
    return metrics.total_orders(_events(spark, folder))


TOTAL_ORDERS_SQL = f"SELECT count(DISTINCT order_id) AS total_orders FROM {_PLACED}"


def approx_total_orders(spark: SparkSession, folder: str) -> DataFrame:
    """A sketch estimate of distinct placed orders (within a few percent)."""
    return metrics.approx_total_orders(_events(spark, folder))


def top_categories(spark: SparkSession, folder: str, k: int = 10, by: str = "revenue") -> DataFrame:
    """The top k item categories by revenue (or by item count)."""
    return metrics.top_categories(_items(spark, folder), k, by)


TOP_CATEGORIES_SQL = f"""
WITH g AS (SELECT category, {money('price')} AS revenue, count(*) AS items FROM served_items GROUP BY category)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, category ASC NULLS LAST) AS INTEGER) AS rank,
       category, revenue, items
FROM g ORDER BY revenue DESC NULLS LAST, category ASC NULLS LAST LIMIT 10"""


def weekly_orders(spark: SparkSession, folder: str, k: int | None = None) -> DataFrame:
    """Placed orders per Monday-start week, ranked; rank 1 is the peak week."""
    return metrics.weekly_orders(_events(spark, folder), k)


WEEKLY_ORDERS_SQL = f"""
WITH w AS (
  SELECT CAST(date_trunc('week', occurred_at) AS DATE) AS week_start, count(DISTINCT order_id) AS orders
  FROM {_PLACED} WHERE occurred_at IS NOT NULL GROUP BY 1
)
SELECT week_start, orders, CAST(row_number() OVER (ORDER BY orders DESC, week_start ASC) AS INTEGER) AS rank FROM w"""


def revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Placed orders and revenue per customer state."""
    return metrics.revenue_by_state(_events(spark, folder))


REVENUE_BY_STATE_SQL = f"""
SELECT customer_state, count(DISTINCT order_id) AS orders, {money('order_value')} AS revenue
FROM {_PLACED} GROUP BY customer_state"""


def review_score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Number and share of review facts per score 1..5, from the event store."""
    reviews = fct_reviews(decode_stored(read_table(spark, folder, "event_store")))
    return metrics.review_score_distribution(reviews)


REVIEW_SCORE_DISTRIBUTION_SQL = "WITH " + DECODED_STORE_CTE + """,
ranked AS (
  SELECT event_id, CAST(trunc(score) AS INTEGER) AS review_score,
         row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, payload) AS rn
  FROM scored WHERE event_type = 'review_submitted' AND order_id IS NOT NULL AND order_id <> ''
    AND trunc(score) BETWEEN 1 AND 5 AND event_id IS NOT NULL
),
facts AS (SELECT review_score FROM ranked WHERE rn = 1),
scores AS (SELECT CAST(range AS INTEGER) AS review_score FROM range(1, 6))
SELECT s.review_score, count(f.review_score) AS reviews,
       CASE WHEN (SELECT count(*) FROM facts) > 0 THEN
         CAST(round(CAST(count(f.review_score) AS DECIMAL(38,10)) / (SELECT count(*) FROM facts), 4) AS DOUBLE) END AS share
FROM scores s LEFT JOIN facts f ON s.review_score = f.review_score
GROUP BY s.review_score"""


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's headline figures in one row."""
    return metrics.dashboard_kpis(_events(spark, folder), _items(spark, folder))


DASHBOARD_KPIS_SQL = f"""
WITH head AS (
  SELECT {money('order_value')} AS total_revenue,
         CAST(round(sum(CAST(order_value AS DECIMAL(38,10))) / count(order_value), 2) AS DOUBLE) AS avg_order_value,
         count(DISTINCT customer_state) AS total_states, count(DISTINCT order_id) AS total_orders
  FROM {_PLACED}
),
cat AS (
  SELECT category AS top_category, {money('price')} AS top_category_revenue FROM served_items
  GROUP BY category ORDER BY top_category_revenue DESC NULLS LAST, category ASC NULLS LAST LIMIT 1
),
wk AS (
  SELECT CAST(date_trunc('week', occurred_at) AS DATE) AS peak_week, count(DISTINCT order_id) AS peak_week_orders
  FROM {_PLACED} WHERE occurred_at IS NOT NULL GROUP BY 1 ORDER BY peak_week_orders DESC, peak_week ASC LIMIT 1
)
SELECT head.*, cat.top_category, cat.top_category_revenue, wk.peak_week, wk.peak_week_orders
FROM head LEFT JOIN cat ON true LEFT JOIN wk ON true"""


def category_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Item revenue, items and orders per category and purchase month."""
    return metrics.category_monthly_revenue(_items(spark, folder))


CATEGORY_MONTHLY_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', occurred_at) AS DATE) AS month, category, {money('price')} AS revenue,
       count(*) AS items, count(DISTINCT order_id) AS orders
FROM served_items WHERE occurred_at IS NOT NULL GROUP BY 1, 2"""


def category_review_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Average review score and share of low scores per product category."""
    reviews = fct_reviews(decode_stored(read_table(spark, folder, "event_store")))
    return metrics.category_review_scores(reviews, _items(spark, folder))


CATEGORY_REVIEW_SCORES_SQL = "WITH " + DECODED_STORE_CTE + """,
ranked AS (
  SELECT event_id, order_id, CAST(trunc(score) AS INTEGER) AS review_score,
         row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, payload) AS rn
  FROM scored WHERE event_type = 'review_submitted' AND order_id IS NOT NULL AND order_id <> ''
    AND trunc(score) BETWEEN 1 AND 5 AND event_id IS NOT NULL
),
facts AS (SELECT * FROM ranked WHERE rn = 1),
pairs AS (
  SELECT DISTINCT f.event_id, f.review_score, c.category
  FROM facts f JOIN (SELECT DISTINCT order_id, category FROM served_items) c ON f.order_id = c.order_id
)
SELECT category, count(*) AS reviews,
       CAST(round(CAST(sum(review_score) AS DECIMAL(38,10)) / count(*), 2) AS DOUBLE) AS avg_score,
       CAST(round(CAST(count(*) FILTER (WHERE review_score <= 2) AS DECIMAL(38,10)) / count(*), 4) AS DOUBLE)
         AS low_share
FROM pairs GROUP BY category"""
