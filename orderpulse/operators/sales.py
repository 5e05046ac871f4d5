"""Sales reports over the source exports: payments, baskets, cohorts, answers and freight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.functions.money import EXACT, exact_sum, round_money
from orderpulse.functions.times import micros_between, parse_time_text
from orderpulse.operators import enrich

MICROS_PER_DAY = 86_400_000_000


def payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """``order_id, charged, paid, difference, payments, status`` per order of either table.

    Lines and payments are stacked and summed by one aggregate, so each table is
    shuffled once, already combined per task.
    """
    amount = lambda c: F.coalesce(F.col(c).cast(EXACT), F.lit(0).cast(EXACT))
    none = F.lit(None).cast(EXACT)
    charges = items.select("order_id", (amount("price") + amount("freight_value")).cast(EXACT).alias("charge"),
                           none.alias("payment"))
    paid = payments.select("order_id", none.alias("charge"), amount("payment_value").alias("payment"))
    sums = charges.unionByName(paid).groupBy("order_id").agg(
        F.round(F.sum("charge"), 2).alias("charged"), F.round(F.sum("payment"), 2).alias("paid"),
        F.count("payment").alias("payments"),
    )
    gap = F.coalesce("paid", F.lit(0)) - F.coalesce("charged", F.lit(0))
    status = (
        F.when(F.col("paid").isNull(), "unpaid").when(F.col("charged").isNull(), "no_lines")
        .when(gap == 0, "matched").when(gap < 0, "underpaid").otherwise("overpaid")
    )
    return sums.select(
        "order_id", F.col("charged").cast("double").alias("charged"), F.col("paid").cast("double").alias("paid"),
        gap.cast("double").alias("difference"), "payments", status.alias("status"),
    )


def bought_together(items: DataFrame) -> DataFrame:
    """``product_a, product_b, orders, orders_a, orders_b, lift`` per pair of products sharing an order.

    Lines are spread by order once; the repeats are dropped, the pairs joined and
    the orders counted on that layout, and pairs are counted per task before they
    are shuffled. A popular product is only ever a count, never a join key with
    its own orders.
    """
    baskets = (
        items.filter(F.col("product_id") != "").select("order_id", "product_id")
        .repartition("order_id").distinct()
    )
    a = baskets.select("order_id", F.col("product_id").alias("product_a"))
    b = baskets.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, "order_id").filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    )
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    all_orders = baskets.agg(F.count_distinct("order_id").alias("n")).scalar()
    double = lambda c: F.col(c).cast("double")
    return (
        pairs.join(sold.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
        .join(sold.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
        .select("product_a", "product_b", "orders", "orders_a", "orders_b",
                (double("orders") * all_orders.cast("double") / (double("orders_a") * double("orders_b"))).alias("lift"))
    )


def _month(c: str) -> Column:
    return F.trunc(F.col(c), "month")


def customer_cohorts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``cohort_month, months_since, people, cohort_size, retention`` of returning people.

    Purchases shrink to the months each customer id bought in before they meet the
    customers, so a customer with very many orders is a few rows in the join.
    """
    months = orders.select("customer_id", _month("order_purchase_timestamp").alias("month")).dropna().distinct()
    people = customers.select("customer_id", "customer_unique_id").dropna().distinct()
    active = months.join(people, "customer_id").select("customer_unique_id", "month").distinct()
    number = lambda c: F.year(c) * 12 + F.month(c)
    counted = (
        active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_unique_id")))
        .groupBy("cohort_month", (number("month") - number("cohort_month")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("people"))
    )
    # Everyone in a cohort bought in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("people"))).over(Window.partitionBy("cohort_month"))
    return counted.withColumn("cohort_size", size).withColumn("retention", F.col("people") / F.col("cohort_size"))


def review_response_times(reviews: DataFrame) -> DataFrame:
    """``review_score, reviews, answered, avg_days``: how long reviews of each score wait for an answer."""
    created, answer = parse_time_text("review_creation_date"), parse_time_text("review_answer_timestamp")
    return (
        reviews.select("review_score", micros_between(created, answer).alias("wait"))
        .groupBy("review_score")
        .agg(F.count(F.lit(1)).alias("reviews"), F.count("wait").alias("answered"),
             F.sum(F.col("wait").cast("decimal(38,0)")).alias("total"))
        .select("review_score", "reviews", "answered",
                F.try_divide(F.col("total").cast("double"), F.col("answered") * F.lit(float(MICROS_PER_DAY))).alias("avg_days"))
    )


def freight_share_by_state(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """``customer_state, month, order_value, freight_value, freight_share`` of the orders
    with their customer's state (one row per matching customer row)."""
    located = enrich.orders_with_customer(orders.select("order_id", "customer_id", "order_purchase_timestamp"), customers)
    totals = enrich.order_totals(items)
    sums = (
        located.join(totals, "order_id", "left")
        .groupBy("customer_state", _month("order_purchase_timestamp").alias("month"))
        .agg(round_money(exact_sum("order_value")).alias("order_value"),
             round_money(exact_sum("freight_value")).alias("freight_value"))
    )
    return sums.withColumn("freight_share", F.try_divide("freight_value", "order_value"))


def payment_method_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """``month, payment_type, orders, order_share, paid_value, value_share`` per purchase month and payment type.

    Payments of unknown orders have no month. An order paid in several ways counts under each.
    """
    months = orders.select("order_id", _month("order_purchase_timestamp").alias("month"))
    # One row for each order and type, so that counting orders needs no second look at the payments.
    paid = payments.groupBy("order_id", "payment_type").agg(exact_sum("payment_value").alias("value")).join(months, "order_id", "left")
    totals = paid.groupBy("month").agg(F.count_distinct("order_id").alias("all_orders"), round_money(F.sum("value")).alias("all_value"))
    mix = paid.groupBy("month", "payment_type").agg(F.count(F.lit(1)).alias("orders"), round_money(F.sum("value")).alias("paid_value"))
    totals = totals.withColumnRenamed("month", "_month")
    return mix.join(totals, F.col("month").eqNullSafe(F.col("_month"))).select(
        "month", "payment_type", "orders", (F.col("orders") / F.col("all_orders")).alias("order_share"),
        "paid_value", F.try_divide("paid_value", "all_value").alias("value_share"),
    )
