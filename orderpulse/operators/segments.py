"""Marketing scores: how recently, how often and for how much people bought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.money import exact_sum, round_money
from orderpulse.operators.ordering import number_rows
from orderpulse.session import new_run_dir

MEASURES = {"recency_score": "last_purchase", "frequency_score": "orders", "money_score": "spent"}


def purchases_per_person(orders: DataFrame, items: DataFrame, customers: DataFrame, as_of: str) -> DataFrame:
    """``customer_unique_id, last_purchase, orders, spent`` of everyone with an order up to ``as_of``."""
    people = customers.select("customer_id", "customer_unique_id").dropna().distinct()
    known = orders.where(F.col("order_purchase_timestamp") <= F.lit(as_of).cast("timestamp_ntz"))
    # A customer id that changed hands in the export must not count an order twice for one person.
    own = known.join(people, "customer_id").select("customer_unique_id", "order_id", "order_purchase_timestamp").distinct()
    value = items.groupBy("order_id").agg(exact_sum("price").alias("value"))
    return own.join(value, "order_id", "left").groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("last_purchase"), F.count(F.lit(1)).alias("orders"),
        F.coalesce(round_money(F.sum("value")), F.lit(0.0)).alias("spent"),
    )


def score_people(people: DataFrame, levels: int = 5) -> DataFrame:
    """Add a score from 1 to ``levels`` for each measure: 1 + floor(levels * w / n), where w of all n people are strictly worse.

    Someone reaches the next score when the value at a fixed place of the sorted
    column is below theirs, so ``levels`` - 1 values a measure settle all scores.
    """
    spark = people.sparkSession
    path = new_run_dir(spark, "people")
    people.write.parquet(path)
    people = scored = spark.read.schema(people.schema).parquet(path)
    total = people.count()
    places = [-(-total * k // levels) for k in range(1, levels)]
    for score, measure in MEASURES.items():
        marks = number_rows(people.select(measure), [F.col(measure)]).where(F.col("position").isin(places))
        # A place that two scores share counts for both.
        marks = marks.select(measure, F.explode(F.filter(F.array(*map(F.lit, places)), lambda p: p == F.col("position"))))
        marks = marks.agg(F.collect_list(measure).alias("_marks"))
        scored = scored.crossJoin(F.broadcast(marks))
        scored = scored.withColumn(score, (F.size(F.filter("_marks", lambda m: m < F.col(measure))) + 1).cast("int")).drop("_marks")
    return scored
