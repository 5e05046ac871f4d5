"""Sales reports over the source exports, each next to the same result in SQL."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.operators import baskets, buyers, late_delivery, sales, segments
from orderpulse.plans.sql_common import ORDERS_WITH_CUSTOMER_CTE, VALID_REVIEW_TIME, money
from orderpulse.session import new_run_dir
from orderpulse.sources.exports import read_table


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What each order's lines charge next to what was paid, with every gap named."""
    return sales.payment_reconciliation(
        read_table(spark, folder, "order_items"), read_table(spark, folder, "order_payments")
    )


PAYMENT_RECONCILIATION_SQL = f"""
WITH c AS (
  SELECT order_id, round(sum(CAST(price AS DECIMAL(38,10)) + coalesce(CAST(freight_value AS DECIMAL(38,10)), 0)), 2) AS charged
  FROM order_items GROUP BY order_id
),
p AS (
  SELECT order_id, round(sum(CAST(payment_value AS DECIMAL(38,10))), 2) AS paid, count(*) AS payments
  FROM order_payments GROUP BY order_id
),
j AS (
  SELECT coalesce(c.order_id, p.order_id) AS order_id, charged, paid, coalesce(payments, 0) AS payments,
         coalesce(paid, 0) - coalesce(charged, 0) AS difference
  FROM c FULL JOIN p ON c.order_id = p.order_id
)
SELECT order_id, CAST(charged AS DOUBLE) AS charged, CAST(paid AS DOUBLE) AS paid,
       CAST(difference AS DOUBLE) AS difference, payments,
       CASE WHEN payments = 0 THEN 'unpaid' WHEN charged IS NULL THEN 'no_lines' WHEN difference = 0 THEN 'matched'
            WHEN difference < 0 THEN 'underpaid' ELSE 'overpaid' END AS status
FROM j"""


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of products that share an order, with how much more often than by chance."""
    return sales.bought_together(read_table(spark, folder, "order_items"))


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id <> ''),
sold AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
pairs AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, orders, sa.n AS orders_a, sb.n AS orders_b,
       CAST(orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (CAST(sa.n AS DOUBLE) * sb.n) AS lift
FROM pairs JOIN sold sa ON product_a = sa.product_id JOIN sold sb ON product_b = sb.product_id"""


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """People by month of first purchase and months since then."""
    return sales.customer_cohorts(read_table(spark, folder, "shop_orders"), read_table(spark, folder, "shoppers"))


CUSTOMER_COHORTS_SQL = """
WITH bought AS (
  SELECT DISTINCT s.customer_unique_id AS person, date_trunc('month', o.order_purchase_timestamp) AS month
  FROM shop_orders o JOIN shoppers s ON o.customer_id = s.customer_id
),
first AS (SELECT person, min(month) AS cohort FROM bought GROUP BY person),
size AS (SELECT cohort, count(*) AS n FROM first GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       count(*) AS people, any_value(n) AS cohort_size, count(*) / any_value(n) AS retention
FROM bought JOIN first USING (person) JOIN size USING (cohort) GROUP BY cohort, month"""


def review_response_times(spark: SparkSession, folder: str) -> DataFrame:
    """Average days from a review's creation to its answer, per score."""
    return sales.review_response_times(read_table(spark, folder, "order_reviews"))


REVIEW_RESPONSE_TIMES_SQL = f"""
WITH r AS (
  SELECT review_score,
         CASE WHEN {VALID_REVIEW_TIME} AND {VALID_REVIEW_TIME.replace("review_creation_date", "review_answer_timestamp")}
              THEN epoch_us(TRY_CAST(review_answer_timestamp AS TIMESTAMP)) - epoch_us(TRY_CAST(review_creation_date AS TIMESTAMP))
         END AS wait
  FROM order_reviews
)
SELECT review_score, count(*) AS reviews, count(wait) AS answered, sum(wait) / count(wait) / 86400000000 AS avg_days
FROM r GROUP BY review_score"""


def freight_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Freight as a share of order value per customer state and purchase month."""
    return sales.freight_share_by_state(
        read_table(spark, folder, "shop_orders"), read_table(spark, folder, "order_items"),
        read_table(spark, folder, "shoppers"),
    )


FREIGHT_SHARE_BY_STATE_SQL = "WITH " + ORDERS_WITH_CUSTOMER_CTE + f""",
totals AS (
  SELECT order_id, {money('price')} AS v, {money('freight_value')} AS f FROM order_items GROUP BY order_id
),
sums AS (
  SELECT customer_state, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
         {money('v')} AS order_value, {money('f')} AS freight_value
  FROM located LEFT JOIN totals USING (order_id) GROUP BY 1, 2
)
SELECT *, freight_value / nullif(order_value, 0) AS freight_share FROM sums"""


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment type's share of orders and of paid value per purchase month."""
    return sales.payment_method_mix(read_table(spark, folder, "order_payments"), read_table(spark, folder, "shop_orders"))


PAYMENT_METHOD_MIX_SQL = f"""
WITH p AS (
  SELECT p.*, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
  FROM order_payments p LEFT JOIN shop_orders o ON p.order_id = o.order_id
),
whole AS (SELECT month, count(DISTINCT order_id) AS n, {money('payment_value')} AS value FROM p GROUP BY month),
mix AS (
  SELECT month, payment_type, count(DISTINCT order_id) AS orders, {money('payment_value')} AS paid_value
  FROM p GROUP BY month, payment_type
)
SELECT mix.month, payment_type, orders, CAST(orders AS DOUBLE) / n AS order_share, paid_value,
       CASE WHEN value <> 0 THEN paid_value / value END AS value_share
FROM mix JOIN whole ON mix.month IS NOT DISTINCT FROM whole.month"""


def customer_segments(spark: SparkSession, folder: str, as_of: str = "2023-09-01 00:00:00") -> DataFrame:
    """Every person's latest purchase, orders and spending up to ``as_of``, each scored from 1 to 5."""
    people = segments.purchases_per_person(
        read_table(spark, folder, "shop_orders"), read_table(spark, folder, "order_items"), read_table(spark, folder, "shoppers"), as_of
    )
    return segments.score_people(people)


CUSTOMER_SEGMENTS_SQL = f"""
WITH own AS (
  SELECT DISTINCT customer_unique_id, order_id, order_purchase_timestamp
  FROM shop_orders JOIN shoppers USING (customer_id) WHERE order_purchase_timestamp <= TIMESTAMP '2023-09-01'
),
people AS (
  SELECT customer_unique_id, max(order_purchase_timestamp) AS last_purchase, count(DISTINCT order_id) AS orders,
         coalesce({money('price')}, 0) AS spent
  FROM own LEFT JOIN order_items USING (order_id) GROUP BY customer_unique_id
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS INTEGER) AS money_score
FROM people"""


def distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """About how many people bought in each month, quarter and year, from a table of daily sketches."""
    path = new_run_dir(spark, "daily-buyers")
    buyers.daily_buyers(read_table(spark, folder, "shop_orders"), read_table(spark, folder, "shoppers")).write.parquet(path)
    return buyers.buyers_per_period(spark.read.parquet(path))


def product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Every set of three or more products that at least two orders hold in full."""
    return baskets.product_sets(read_table(spark, folder, "order_items"))


def late_delivery_risk(spark: SparkSession, folder: str, cut_off: str = "2023-01-01 00:00:00") -> DataFrame:
    """How likely each order placed from ``cut_off`` on is to miss its promised day, learnt from those delivered before.

    The model is saved, and scores with ``late_delivery.score`` whenever new orders come.
    """
    orders, items, customers = (read_table(spark, folder, name) for name in ("shop_orders", "order_items", "shoppers"))
    path = new_run_dir(spark, "late-delivery-model")
    late_delivery.train(orders, items, customers, cut_off).save(path)
    placed = orders.where(F.col("order_purchase_timestamp") >= F.lit(cut_off).cast("timestamp_ntz"))
    return late_delivery.score(PipelineModel.load(path), placed, items, customers)
