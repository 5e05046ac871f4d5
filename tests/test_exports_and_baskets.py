"""Order history, product sets, buyer sketches, order status across a stop, and Bloom-filtered lookups."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from orderpulse import schemas as sc
from orderpulse.operators.baskets import product_sets
from orderpulse.operators.buyers import buyers_between, buyers_per_period, daily_buyers
from orderpulse.plans import exports, sales
from orderpulse.sources.exports import read_table
from orderpulse.sources.order_history import OrderHistory
from orderpulse.streaming import status


def test_product_sets_match_brute_force(spark, small):
    random.seed(6)
    # Made-up orders over few products, so that large sets repeat; then lines without a product.
    rows = [(f"o{i}", random.choice("abcdefgh")) for i in range(40) for _ in range(6)] + [("o1", None), ("o1", ""), (None, "a"), ("o2", "z")]
    made = spark.createDataFrame(rows, "order_id string, product_id string")
    for items in (made, read_table(spark, small, "order_items").select("order_id", "product_id")):
        orders: dict = {}
        for r in items.collect():
            if r.product_id and r.order_id is not None:
                orders.setdefault(r.order_id, set()).add(r.product_id)
        pairs = Counter(p for held in orders.values() for p in combinations(sorted(held), 2))
        plain = Counter()
        for held in orders.values():
            if any(pairs[p] > 1 for p in combinations(sorted(held), 2)):
                plain.update(s for n in range(3, min(len(held), 8) + 1) for s in combinations(sorted(held), n))
        found = {tuple(r.products): (r.size, r.orders) for r in product_sets(items).collect()}
        assert {s: v for s, v in found.items() if v[0] <= 8} == {s: (len(s), n) for s, n in plain.items() if n > 1}
    assert product_sets(made.limit(0)).collect() == []


def test_buyer_estimates_stay_within_five_percent(spark, small, odd):
    for folder in (small, odd):
        orders, people = read_table(spark, folder, "shop_orders"), read_table(spark, folder, "shoppers")
        bought = orders.join(people.select("customer_id", "customer_unique_id").distinct(), "customer_id")
        found = {(r.period, r.period_start): r.buyers for r in sales.distinct_buyers(spark, folder).collect()}
        for period in ("month", "quarter", "year"):
            start = F.trunc(F.col("order_purchase_timestamp").cast("date"), period).alias("start")
            exact = {r.start: r.n for r in bought.groupBy(start).agg(F.count_distinct("customer_unique_id").alias("n")).collect()}
            own = {start: n for (p, start), n in found.items() if p == period}
            assert own.keys() == exact.keys() and all(abs(own[s] - n) <= 0.05 * n for s, n in exact.items())


def test_buyer_sketches_of_a_large_period(spark):
    # 60,000 people who each buy on two days count once.
    orders = spark.range(120_000).select(
        (F.col("id") % 60_000).cast("string").alias("customer_id"), F.expr("timestamp_ntz'2022-01-01' + make_dt_interval(id % 7)").alias("order_purchase_timestamp")
    )
    people = spark.range(60_000).select(F.col("id").cast("string").alias("customer_id"), F.col("id").cast("string").alias("customer_unique_id"))
    daily = daily_buyers(orders, people)
    (whole,) = buyers_between(daily, dt.date(2022, 1, 1), dt.date(2022, 1, 7)).first()
    assert abs(whole - 60_000) < 3000 and daily.count() == 7 and buyers_per_period(daily).count() == 3
    assert buyers_between(daily, dt.date(2021, 1, 1), dt.date(2021, 1, 7)).first()[0] in (None, 0)


def test_adding_an_export_again_changes_nothing(spark, small, scratch):
    history = OrderHistory(f"{scratch}/history")
    earlier, later = (read_table(spark, small, t) for t in ("earlier_orders", "shop_orders"))
    history.add(earlier, exports.EARLIER_EXPORT)
    history.add(later, exports.LATER_EXPORT)
    before = history.read(spark).collect()
    history.add(later, exports.LATER_EXPORT)
    history.add(later, dt.datetime(2023, 10, 1))
    assert sorted(map(str, history.read(spark).collect())) == sorted(map(str, before))
    for export, moment in ((earlier, dt.datetime(2023, 8, 15)), (later, dt.datetime(2023, 9, 1))):
        shown = history.as_of(spark, moment)
        assert shown.exceptAll(export.select(*shown.columns)).isEmpty() and shown.count() == export.count()
    with pytest.raises(ValueError):
        history.add(earlier, exports.EARLIER_EXPORT)


def _messages(spark, rows):
    """Made-up topic records: (order, event type, day of January 2022)."""
    day = dt.datetime(2022, 1, 1)
    value = '{{"event_type":"order_{1}","occurred_at":"2022-01-{2:02d} 00:00:00","payload":{{"order_id":"{0}"}}}}'
    data = [(bytearray(r[0].encode()), bytearray(value.format(*r).encode()), "t", 0, i, day, 0) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, sc.TOPIC_RECORD)
