"""Risk of late delivery: better than chance, honest on average, and blind to what comes after the purchase."""

import os

from pyspark.sql import functions as F

from orderpulse.operators import late_delivery
from orderpulse.plans import sales
from orderpulse.sources.exports import read_table

CUT_OFF = "2023-01-01 00:00:00"


def test_late_orders_rank_above_punctual_ones(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    orders = read_table(spark, folder, "shop_orders")
    risks = {r.order_id: r.late_risk for r in sales.late_delivery_risk(spark, folder).collect()}
    new = orders.where(F.col("order_purchase_timestamp") >= F.lit(CUT_OFF).cast("timestamp_ntz"))
    late = {r.order_id: r.late for r in new.select("order_id", late_delivery.was_late().alias("late")).collect()}
    assert risks.keys() == late.keys() and all(0 <= risk <= 1 for risk in risks.values())
    missed, kept = ([risks[o] for o, x in late.items() if x == value] for value in (1, 0))
    assert len(missed) >= 30
    higher = sum((m > k) + (m == k) / 2 for m in missed for k in kept)
    assert higher >= 0.8 * len(missed) * len(kept)
    assert abs((sum(missed) + sum(kept)) / (len(missed) + len(kept)) - len(missed) / (len(missed) + len(kept))) < 0.05


def test_risk_rests_on_the_purchase_alone(spark, small):
    orders, items, customers = (read_table(spark, small, name) for name in ("shop_orders", "order_items", "shoppers"))
    new = F.col("order_purchase_timestamp") >= F.lit(CUT_OFF).cast("timestamp_ntz")
    later = ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")
    # Made-up outcomes: every new order delivered before it was placed.
    changed = orders.withColumns({c: F.when(new, F.lit("2022-01-01").cast("timestamp_ntz")).otherwise(F.col(c)) for c in later})
    found = []
    for own in (orders, changed.withColumn("order_status", F.lit("canceled"))):
        model = late_delivery.train(own, items, customers, CUT_OFF)
        found.append({r.order_id: round(r.late_risk, 9) for r in late_delivery.score(model, own.where(new), items, customers).collect()})
    assert found[0] == found[1]


def test_no_history_lines_or_customers(spark, small):
    orders, items, customers = (read_table(spark, small, name) for name in ("shop_orders", "order_items", "shoppers"))
    model = late_delivery.train(orders.limit(0), items.limit(0), customers.limit(0), CUT_OFF)
    found = late_delivery.score(model, orders, items.limit(0), customers.limit(0))
    assert found.count() == orders.count() and found.where("late_risk is null or late_risk not between 0 and 1").isEmpty()
    assert late_delivery.score(model, orders.limit(0), items, customers).isEmpty()
