"""How many people bought in a period, from one small sketch a day.

A sketch holds a day's buyers in a few kilobytes, however many there are. Sketches of any
days merge into that of the whole period, in which people who came back count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^14 registers: a standard error of 0.8%, and exact for small numbers.
SKETCH_BITS = 14


def daily_buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``day, buyers``: a mergeable sketch of the people with a purchase on each day."""
    people = customers.select("customer_id", "customer_unique_id").dropna().distinct()
    bought = orders.select("customer_id", F.col("order_purchase_timestamp").cast("date").alias("day")).dropna()
    return bought.join(people, "customer_id").groupBy("day").agg(F.hll_sketch_agg("customer_unique_id", SKETCH_BITS).alias("buyers"))


def _merged():
    return F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("buyers")


def buyers_between(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row: about how many people bought from ``first`` to ``last``, both included; NULL if nobody did."""
    return daily.where(F.col("day").between(F.lit(first), F.lit(last))).agg(_merged())


def buyers_per_period(daily: DataFrame) -> DataFrame:
    """``period, period_start, buyers`` for every month, quarter and year with a purchase."""
    starts = [F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) for p in ("month", "quarter", "year")]
    return daily.select("buyers", F.inline(F.array(*starts))).groupBy("period", "period_start").agg(_merged())
