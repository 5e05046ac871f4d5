"""The risk, at the time of purchase, that an order will miss its promised day."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.times import micros_between
from orderpulse.operators.joins import left_join_by_key
from orderpulse.session import new_run_dir

MICROS_PER_DAY = 86_400_000_000
# Risk falls with the days promised, steeply at first: a line that may bend at each of these days.
BENDS = (10, 14, 18, 24, 32)
LONGEST_PROMISE = 60


def known_at_purchase(orders: DataFrame, items: DataFrame, customers: DataFrame, *more: Column) -> DataFrame:
    """``order_id`` and what can be told of each order when it is placed, one row per order row.

    ``more`` columns are taken from the orders. Orders without lines count as having none; the state of an unknown customer is "unknown".
    """
    lines = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("seller_id").alias("sellers"), F.sum("freight_value").alias("freight")
    )
    states = customers.groupBy("customer_id").agg(F.min("customer_state").alias("state"))
    days = micros_between(F.col("order_purchase_timestamp"), F.col("order_estimated_delivery_date")) / MICROS_PER_DAY
    # Mistyped years would otherwise outweigh everything else.
    promised = F.greatest(F.lit(0.0), F.least(F.lit(float(LONGEST_PROMISE)), F.coalesce(days, F.lit(float(LONGEST_PROMISE)))))
    size = lambda c: F.log1p(F.greatest(F.lit(0.0), F.coalesce(F.col(c).cast("double"), F.lit(0.0)))).alias(c)
    return (
        left_join_by_key(orders.join(lines, "order_id", "left"), states, "customer_id")
        .select(
            "order_id", promised.alias("promised"), size("lines"), size("sellers"), size("freight"),
            F.when(F.col("state") != "", F.col("state")).otherwise("unknown").alias("state"),
            *[F.greatest(F.lit(0.0), F.lit(float(day)) - promised).alias(f"under_{day}") for day in BENDS], *more,
        )
    )


def was_late() -> Column:
    """1 if an order came on a later day than promised, else 0."""
    return (F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")).cast("double")


def train(orders: DataFrame, items: DataFrame, customers: DataFrame, cut_off: str) -> PipelineModel:
    """Learn from the orders that were placed and delivered before ``cut_off``.

    Twenty assumed orders, one of them late, join in at a small weight, so that a history without
    late orders, or no history at all, still gives a risk.
    """
    spark, end = orders.sparkSession, F.lit(cut_off).cast("timestamp_ntz")
    past = orders.where((F.col("order_purchase_timestamp") < end) & (F.col("order_delivered_customer_date") < end))
    seen = known_at_purchase(past, items, customers, was_late().alias("late")).dropna(subset="late")
    numbers = [c for c in seen.columns if c not in ("order_id", "state", "late")]
    assumed = spark.range(20).select(
        F.lit(None).cast("string").alias("order_id"), *[F.lit(0.0).alias(c) for c in numbers], F.lit("unknown").alias("state"),
        (F.col("id") == 0).cast("double").alias("late"),
    ).withColumn("promised", F.lit(25.0))
    rows = seen.withColumn("weight", F.lit(1.0)).unionByName(assumed.withColumn("weight", F.lit(0.05)))
    model = Pipeline(stages=[
        StringIndexer(inputCol="state", outputCol="state_number", handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCol="state_number", outputCol="state_flags"),
        VectorAssembler(inputCols=[*numbers, "state_flags"], outputCol="features"),
        LogisticRegression(labelCol="late", weightCol="weight", regParam=0.001, maxIter=100),
    ]).fit(rows)
    # A fitted model holds on to its session, which can't always be sent to tasks; a stored one does not.
    path = new_run_dir(spark, "late-delivery-model")
    model.save(path)
    return PipelineModel.load(path)


def score(model: PipelineModel, orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """``order_id, late_risk`` of each order, from 0 to 1."""
    scored = model.transform(known_at_purchase(orders, items, customers))
    return scored.select("order_id", vector_to_array("probability")[1].alias("late_risk"))
