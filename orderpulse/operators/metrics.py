"""Dashboard metrics over the serving fact tables.

``placed`` is the ``order_placed`` slice of ``fct_events``. Money is summed
exactly in decimal and rounded half-up to cents; every chart is a grouped
aggregate whose output is small (states, weeks, categories), so ranking the
grouped rows with a window is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.functions.money import exact_sum, ratio, round_money


def placed(fct_events: DataFrame) -> DataFrame:
    return fct_events.filter(F.col("event_type") == F.lit("order_placed"))


def total_revenue(fct_events: DataFrame) -> DataFrame:
    """``total_revenue``: exact sum of order values over placed facts, to cents."""
    return placed(fct_events).agg(round_money(exact_sum("order_value")).alias("total_revenue"))


def average_order_value(fct_events: DataFrame) -> DataFrame:
    """``avg_order_value``: revenue over placed facts that carry a value, to cents."""
    avg = ratio(exact_sum("order_value"), F.count("order_value"), 2)
    return placed(fct_events).agg(avg.alias("avg_order_value"))


def total_states(fct_events: DataFrame) -> DataFrame:
    """``total_states``: distinct non-NULL customer states among placed facts."""
    return placed(fct_events).agg(F.count_distinct("customer_state").alias("total_states"))


def total_orders(fct_events: DataFrame) -> DataFrame:
    """``total_orders``: distinct order ids among placed facts."""
    return placed(fct_events).agg(F.count_distinct("order_id").alias("total_orders"))


def approx_total_orders(fct_events: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """``approx_orders``: a HyperLogLog++ estimate of distinct placed order ids.

    The sketch merges per partition, so its memory is fixed whatever the data
    size; the default relative standard deviation of 1% keeps the estimate well
    inside 5% of the exact count.
    """
    return placed(fct_events).agg(
        F.approx_count_distinct("order_id", rsd=relative_error).cast("double").alias("approx_orders")
    )


def top_categories(fct_order_items: DataFrame, k: int = 10, by: str = "revenue") -> DataFrame:
    """``rank, category, revenue, items``: the k categories leading by item revenue
    (or by item count with ``by='items'``); ties by category name, NULL last."""
    if by not in ("revenue", "items"):
        raise ValueError("by must be 'revenue' or 'items'")
    grouped = fct_order_items.groupBy("category").agg(
        round_money(exact_sum("price")).alias("revenue"), F.count(F.lit(1)).alias("items")
    )
    order = [F.col(by).desc_nulls_last(), F.col("category").asc_nulls_last()]
    top = grouped.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "category", "revenue", "items"
    )


def weekly_orders(fct_events: DataFrame, k: int | None = None) -> DataFrame:
    """``week_start, orders, rank``: distinct placed orders per Monday-start week,
    ranked by orders (earlier week first on ties); rank 1 is the peak week."""
    weeks = (
        placed(fct_events).filter(F.col("occurred_at").isNotNull())
        .groupBy(F.date_trunc("week", F.col("occurred_at")).cast("date").alias("week_start"))
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    ranked = weeks.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("orders").desc(), F.col("week_start").asc())).cast("int")
    )
    if k is not None:
        ranked = ranked.filter(F.col("rank") <= k)
    return ranked.select("week_start", "orders", "rank")


def revenue_by_state(fct_events: DataFrame) -> DataFrame:
    """``customer_state, orders, revenue`` over placed facts; NULL state is its own group."""
    return placed(fct_events).groupBy("customer_state").agg(
        F.count_distinct("order_id").alias("orders"), round_money(exact_sum("order_value")).alias("revenue")
    )


def review_score_distribution(fct_reviews: DataFrame) -> DataFrame:
    """``review_score, reviews, share`` for scores 1..5 (zero rows count as 0);
    share is reviews over all review facts, to 4 places, NULL when there are none."""
    aggs = [F.count_if(F.col("review_score") == s).alias(f"s{s}") for s in range(1, 6)]
    counts = fct_reviews.agg(F.count(F.lit(1)).alias("total"), *aggs)
    rows = F.array(*[F.struct(F.lit(s).alias("review_score"), F.col(f"s{s}").alias("reviews")) for s in range(1, 6)])
    share = ratio("reviews", "total", 4)
    return counts.select("total", F.inline(rows)).select(
        F.col("review_score").cast("int").alias("review_score"), F.col("reviews").cast("bigint").alias("reviews"),
        share.alias("share"),
    )


def dashboard_kpis(fct_events: DataFrame, fct_order_items: DataFrame) -> DataFrame:
    """The headline figures in one row: revenue, average order value, states,
    orders, top category with its revenue, and the peak week with its orders.

    Each figure is a one-row aggregate; they are stacked with a union and folded
    into a single row, so no join is needed.
    """
    head = placed(fct_events).agg(
        exact_sum("order_value").alias("rev"), F.count("order_value").alias("n_valued"),
        F.count_distinct("customer_state").alias("total_states"), F.count_distinct("order_id").alias("total_orders"),
    )
    top = top_categories(fct_order_items, 1, "revenue").select(
        F.col("category").alias("top_category"), F.col("revenue").alias("top_category_revenue")
    )
    peak = weekly_orders(fct_events, 1).select(
        F.col("week_start").alias("peak_week"), F.col("orders").alias("peak_week_orders")
    )
    stacked = (
        head.select(F.lit(0).alias("part"), "*")
        .unionByName(top.select(F.lit(1).alias("part"), "*"), allowMissingColumns=True)
        .unionByName(peak.select(F.lit(2).alias("part"), "*"), allowMissingColumns=True)
    )
    folded = stacked.agg(
        F.max(F.when(F.col("part") == 0, F.col("rev"))).alias("rev"),
        F.max(F.when(F.col("part") == 0, F.col("n_valued"))).alias("n_valued"),
        F.max(F.when(F.col("part") == 0, F.col("total_states"))).alias("total_states"),
        F.max(F.when(F.col("part") == 0, F.col("total_orders"))).alias("total_orders"),
        F.max(F.when(F.col("part") == 1, F.col("top_category"))).alias("top_category"),
        F.max(F.when(F.col("part") == 1, F.col("top_category_revenue"))).alias("top_category_revenue"),
        F.max(F.when(F.col("part") == 2, F.col("peak_week"))).alias("peak_week"),
        F.max(F.when(F.col("part") == 2, F.col("peak_week_orders"))).alias("peak_week_orders"),
    )
    return folded.select(
        round_money("rev").alias("total_revenue"),
        ratio("rev", "n_valued", 2).alias("avg_order_value"),
        F.coalesce(F.col("total_states"), F.lit(0)).cast("bigint").alias("total_states"),
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        "top_category", F.col("top_category_revenue").cast("double").alias("top_category_revenue"),
        "peak_week", F.col("peak_week_orders").cast("bigint").alias("peak_week_orders"),
    )


def delivery_performance(located: DataFrame, by_month: bool = False) -> DataFrame:
    """``customer_state, delivered_orders, avg_delivery_days, late_orders, late_share``.

    ``located`` holds orders joined to customers (one row per match). Only
    orders delivered no earlier than they were placed count; delivery days are
    measured from purchase to customer delivery, late means delivered after the
    estimated date. NULL state is its own group. With ``by_month`` the figures
    are also split by the calendar month of delivery (a leading ``month``).
    """
    purchase, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    done = located.filter(delivered.isNotNull() & purchase.isNotNull() & (delivered >= purchase))
    # Wall-clock difference of zone-free times, independent of the session zone.
    seconds = F.timestamp_diff("MICROSECOND", purchase, delivered)
    late = F.col("order_estimated_delivery_date").isNotNull() & (delivered > F.col("order_estimated_delivery_date"))
    keys = [F.trunc(delivered.cast("date"), "month").alias("month")] if by_month else []
    grouped = done.groupBy(*keys, "customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.sum(seconds.cast("decimal(38,0)")).alias("__micros"),
        F.count_if(late).alias("late_orders"),
    )
    return grouped.select(
        *(["month"] if by_month else []), "customer_state", "delivered_orders",
        ratio(F.col("__micros") / F.lit(86_400_000_000), "delivered_orders", 2).alias("avg_delivery_days"),
        "late_orders", ratio("late_orders", "delivered_orders", 4).alias("late_share"),
    )


def category_monthly_revenue(fct_order_items: DataFrame) -> DataFrame:
    """``month, category, revenue, items, orders``: item revenue per category and
    calendar month of the order's purchase; NULL category is its own group."""
    return (
        fct_order_items.filter(F.col("occurred_at").isNotNull())
        .groupBy(F.trunc(F.col("occurred_at").cast("date"), "month").alias("month"), "category")
        .agg(round_money(exact_sum("price")).alias("revenue"), F.count(F.lit(1)).alias("items"),
             F.count_distinct("order_id").alias("orders"))
    )


def seller_revenue(items: DataFrame) -> DataFrame:
    """``seller_id, revenue, items, orders`` per seller from the order lines;
    revenue is the exact sum of line prices (refund lines included), to cents."""
    return items.groupBy("seller_id").agg(
        round_money(exact_sum("price")).alias("revenue"), F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
    )


def customer_repeat_rate(located: DataFrame, people: DataFrame) -> DataFrame:
    """``customer_state, people, repeat_people, repeat_rate, avg_days_to_second``.

    ``located`` holds orders with ``customer_state`` (one row per matching
    customer row) and ``people`` maps ``customer_id`` to ``customer_unique_id``.
    Per state, a person repeats with two or more distinct orders there; the days
    to the second order run from the first purchase to the next one in
    (purchase time, order id) order. Each person's first and second order are two
    grouped minimums with a join between them, so a person with a huge number of
    orders is combined map-side and never collected into one group.
    """
    ids = people.select("customer_id", "customer_unique_id").filter(
        F.col("customer_id").isNotNull() & (F.col("customer_id") != "")
    ).distinct()
    rows = (
        located.filter(F.col("order_purchase_timestamp").isNotNull())
        .join(ids, "customer_id", "inner")
        .select("customer_state", "customer_unique_id", "order_id",
                F.struct("order_purchase_timestamp", "order_id").alias("at"))
        .distinct()
    )
    key = ["customer_state", "customer_unique_id"]
    # People without a state are a group like any other.
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in key]
    first = rows.groupBy(*key).agg(F.min("at").alias("first"), F.count_distinct("order_id").alias("n"))
    second = (
        rows.join(first.select(*[F.col(k).alias(f"__{k}") for k in key], "first"), same, "inner")
        .filter(F.col("at") > F.col("first"))
        .groupBy(*[F.col(k).alias(f"__{k}") for k in key]).agg(F.min("at").alias("second"))
    )
    per_person = first.join(second, same, "left").withColumn(
        "days", F.timestamp_diff("MICROSECOND", F.col("first.order_purchase_timestamp"),
                                 F.col("second.order_purchase_timestamp")).cast("decimal(38,0)")
    )
    grouped = per_person.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("people"), F.count_if(F.col("n") >= 2).alias("repeat_people"),
        F.sum(F.when(F.col("n") >= 2, F.col("days"))).alias("__micros"),
    )
    return grouped.select(
        "customer_state", "people", "repeat_people", ratio("repeat_people", "people", 4).alias("repeat_rate"),
        ratio(F.col("__micros") / F.lit(86_400_000_000), "repeat_people", 2).alias("avg_days_to_second"),
    )


def seller_delivery_delays(items: DataFrame, orders: DataFrame) -> DataFrame:
    """``seller_id, lines, late_lines, late_share, avg_late_hours`` per seller.

    A line counts when its order exists and reached the carrier; it is late when
    the carrier time is after the line's shipping limit, and the average delay
    is over late lines only. Lines are joined to their order by id (orders are
    unique per id), then grouped per seller with partial aggregation, so a
    seller with a large share of the lines is combined before the shuffle.
    """
    shipped = orders.select("order_id", "order_delivered_carrier_date").filter(
        F.col("order_delivered_carrier_date").isNotNull()
    )
    lines = items.select("order_id", "seller_id", "shipping_limit_date").join(shipped, "order_id", "inner")
    carrier, limit = F.col("order_delivered_carrier_date"), F.col("shipping_limit_date")
    late = limit.isNotNull() & (carrier > limit)
    grouped = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late_lines"),
        F.sum(F.when(late, F.timestamp_diff("MICROSECOND", limit, carrier))).cast("decimal(38,0)").alias("__micros"),
    )
    return grouped.select(
        "seller_id", "lines", "late_lines", ratio("late_lines", "lines", 4).alias("late_share"),
        ratio(F.col("__micros") / F.lit(3_600_000_000), "late_lines", 2).alias("avg_late_hours"),
    )


def category_review_scores(fct_reviews: DataFrame, fct_order_items: DataFrame) -> DataFrame:
    """``category, reviews, avg_score, low_share`` per product category.

    A review counts once for each category among its order's items (reviews of
    orders without item facts are left out); ``low_share`` is the share of those
    reviews scoring 1 or 2. NULL category is its own group. The join is by order
    id on distinct (order, category) pairs, so an order with many lines of one
    category adds its reviews once.
    """
    categories = fct_order_items.select("order_id", "category").distinct()
    pairs = fct_reviews.select("event_id", "order_id", "review_score").join(categories, "order_id", "inner")
    grouped = pairs.groupBy("category").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum(F.col("review_score").cast("decimal(38,0)")).alias("__sum"),
        F.count_if(F.col("review_score") <= 2).alias("low"),
    )
    return grouped.select(
        "category", "reviews", ratio("__sum", "reviews", 2).alias("avg_score"),
        ratio("low", "reviews", 4).alias("low_share"),
    )


def kpi_drift(batch_facts: DataFrame, stream_facts: DataFrame) -> DataFrame:
    """``measure, batch, stream, difference`` for placed orders, revenue and states.

    Both sides are one-row aggregates over placed facts (distinct orders, exact
    revenue to cents, distinct states); they are stacked and folded, so no join
    is needed. ``difference`` is stream minus batch.
    """
    def totals(facts: DataFrame, side: str) -> DataFrame:
        return placed(facts).agg(
            F.count_distinct("order_id").cast("decimal(38,2)").alias("orders"),
            round_money(exact_sum("order_value")).cast("decimal(38,2)").alias("revenue"),
            F.count_distinct("customer_state").cast("decimal(38,2)").alias("states"),
        ).select(F.lit(side).alias("side"), "*")

    both = totals(batch_facts, "batch").unionByName(totals(stream_facts, "stream"))
    measures = ("orders", "revenue", "states")
    folded = both.agg(*[
        F.max(F.when(F.col("side") == s, F.col(m))).alias(f"{s}_{m}") for m in measures for s in ("batch", "stream")
    ])
    rows = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"batch_{m}").alias("batch"), F.col(f"stream_{m}").alias("stream"))
        for m in measures
    ])
    return folded.select(F.inline(rows)).select(
        "measure", F.col("batch").cast("double").alias("batch"), F.col("stream").cast("double").alias("stream"),
        (F.col("stream") - F.col("batch")).cast("double").alias("difference"),
    )
