"""Order enrichment: categories, customer location, per-order totals and items.

Shapes of the joins at scale:

* products are a small catalogue, which Spark broadcasts by its size on disk; beyond
  that size the join shuffles, with lines without a product spread over partitions;
* customers grow with orders, so the customer join shuffles on customer_id; the
  NULL/empty ids skip the join and a hot customer is split by adaptive
  execution;
* order lines are aggregated per order *before* joining the orders (map-side
  partial aggregation), so the join sees one row per order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.money import exact_sum, round_money
from orderpulse.operators.joins import left_join_by_key

ITEM_FIELDS = ("product_id", "category", "price", "freight_value", "order_item_id")
# Line order inside an order: line number, then product, price and freight, NULLs first.
LINE_ORDER = ("order_item_id", "product_id", "price", "freight_value")


def items_with_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Each order line with ``category`` from the catalogue (NULL when unknown, NULL or empty id)."""
    catalogue = products.select("product_id", F.col("product_category_name").alias("category"))
    return left_join_by_key(items, catalogue, "product_id")


def orders_with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order with ``customer_state`` and ``customer_city``; repeated customer ids multiply it."""
    location = customers.select("customer_id", "customer_state", "customer_city")
    return left_join_by_key(orders, location, "customer_id")


def _line_key() -> Column:
    return F.struct(*[F.col(c) for c in LINE_ORDER])


def nested_items() -> Column:
    """Aggregate: the order's lines as item structs sorted in line order, repeats kept."""
    wrapped = F.struct(_line_key().alias("k"), F.struct(*[F.col(c) for c in ITEM_FIELDS]).alias("item"))
    return F.transform(F.sort_array(F.collect_list(wrapped)), lambda x: x["item"])


def first_known_category() -> Column:
    """Aggregate: the category of the first line, in line order, that has one."""
    return F.min_by(F.col("category"), F.when(F.col("category").isNotNull(), _line_key()))


def order_rollup(lines: DataFrame, with_items: bool = True, with_first_category: bool = False) -> DataFrame:
    """Per-order aggregates of lines that already carry ``category``.

    ``order_value`` (sum of price) and ``freight_value`` (sum of non-NULL freight,
    NULL when all are NULL) are summed exactly and rounded half-up to cents;
    ``item_count`` counts non-NULL line numbers; ``line_count`` counts all lines.
    """
    aggs = [
        round_money(exact_sum("price")).alias("order_value"),
        round_money(exact_sum("freight_value")).alias("freight_value"),
        F.count("order_item_id").alias("item_count"),
        F.count(F.lit(1)).alias("line_count"),
    ]
    if with_items:
        aggs.append(nested_items().alias("items"))
    if with_first_category:
        aggs.append(first_known_category().alias("first_category"))
    return lines.groupBy("order_id").agg(*aggs)


def order_totals(items: DataFrame) -> DataFrame:
    """``order_id, order_value, freight_value, item_count`` per order id found in the lines."""
    return order_rollup(items, with_items=False).select("order_id", "order_value", "freight_value", "item_count")


def nest_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """``order_id, items``: each order's lines with category, sorted, repeats kept."""
    lines = items_with_category(items, products)
    return lines.groupBy("order_id").agg(nested_items().alias("items"))


def first_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """``order_id, first_category``: the first known category in line order."""
    lines = items_with_category(items, products)
    return lines.groupBy("order_id").agg(first_known_category().alias("first_category"))


ORDER_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date",
)


def enrich_orders(orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame,
                  with_items: bool = True, with_first_category: bool = False) -> DataFrame:
    """One row per (order, matching customer row) with location, totals and sorted items.

    Orders without lines keep NULL totals, count and items (not 0 or an empty
    list); lines of unknown orders are dropped.
    """
    located = orders_with_customer(orders.select(*ORDER_COLUMNS), customers)
    rollup = order_rollup(items_with_category(items, products), with_items, with_first_category)
    return located.join(rollup, "order_id", "left")


def stream_totals(enriched: DataFrame) -> DataFrame:
    """The stream layer's flat order: freight counts NULL as 0 when the order has
    lines, and the first known category replaces the item list."""
    has_lines = F.col("line_count").isNotNull()
    return enriched.withColumn(
        "freight_value", F.when(has_lines, F.coalesce(F.col("freight_value"), F.lit(0.0)))
    ).withColumnRenamed("first_category", "product_category")


def reviews_with_customer(reviews: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each review with the order's ``customer_id`` and ``customer_state``.

    One row per matching (order, customer) row; reviews with a NULL or unknown
    order keep NULL customer fields.
    """
    located = orders_with_customer(orders.select("order_id", "customer_id"), customers)
    return left_join_by_key(reviews, located.select("order_id", "customer_id", "customer_state"), "order_id")
