"""One view over the batch and the stream layer's order events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse import schemas as sc
from orderpulse.functions.columns import non_empty
from orderpulse.operators.facts import pick_winners

VIEW_COLUMNS = (
    "order_id", "event_type", "layer", "event_id", "occurred_at", "customer_id", "customer_state", "customer_city",
    "order_status", "order_value", "freight_value", "item_count", "product_category",
)


def combine_layers(batch_facts: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per order and event type: the batch fact with the smallest event id, else the
    decoded message with the lowest partition, then offset.

    Both layers are stacked with their rank and the smallest row of each pair is taken, so
    the layers need no join and copies are combined before the shuffle.
    """
    fields = [c for c in VIEW_COLUMNS if c != "layer"]
    gated = messages.filter(
        F.col("parsed") & non_empty("customer_id") & (F.col("order_value").isNull() | (F.col("order_value") >= 0))
    ).withColumn("item_count", F.col("item_count").try_cast("int"))
    from_batch = batch_facts.select(
        *fields, F.lit("batch").alias("layer"), F.struct(
            F.lit(0).alias("rank"), F.col("event_id").alias("id"), F.lit(None).cast("int").alias("partition"),
            F.lit(None).cast("bigint").alias("offset")).alias("precedence"),
    )
    from_stream = gated.select(
        *fields, F.lit("stream").alias("layer"), F.struct(
            F.lit(1).alias("rank"), F.lit(None).cast("string").alias("id"), F.col("kafka_partition").alias("partition"),
            F.col("kafka_offset").alias("offset")).alias("precedence"),
    )
    stacked = from_batch.unionByName(from_stream).filter(
        non_empty("order_id") & (F.col("event_type") != F.lit(sc.REVIEW_EVENT))
    )
    return pick_winners(stacked, ["order_id", "event_type"], ["precedence"], VIEW_COLUMNS)
