"""Stored events with their JSON payload decoded once into typed fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse import schemas as sc
from orderpulse.functions.json_codec import decode_payload

PAYLOAD_COLUMN = "p"


def decode_stored(events: DataFrame) -> DataFrame:
    """Add ``p``: the decoded payload struct (see ``decode_payload``)."""
    return decode_payload(events, "payload", PAYLOAD_COLUMN)


def p(field: str) -> Column:
    """A decoded payload field."""
    return F.col(f"{PAYLOAD_COLUMN}.{field}")


def is_order_row() -> Column:
    """Order events: any type but ``review_submitted``, untyped events included."""
    return ~F.col("event_type").eqNullSafe(sc.REVIEW_EVENT)


def is_review_row() -> Column:
    return F.col("event_type") == F.lit(sc.REVIEW_EVENT)


def is_type(event_type: str) -> Column:
    return F.col("event_type") == F.lit(event_type)


def as_decoded(stored: DataFrame) -> DataFrame:
    """Events from the columnar store (nested ``payload`` struct) in the decoded
    shape: ``p`` with the payload fields. ``payload`` stays the struct; structs
    compare field by field, so it still breaks ties between copies."""
    payload = F.col("payload")
    p_struct = F.struct(
        F.lit(False).alias("malformed"),
        *[payload[f.name].alias(f.name) for f in sc.PAYLOAD.fields if f.name != "review_score"],
        payload["review_score"].alias("review_score"),
        F.lit(None).cast("int").alias("col4"),
        payload["review_score"].cast("double").alias("score"),
    )
    return stored.select(
        "event_id", "event_type", "occurred_at", "ingested_at", "source",
        payload.alias("payload"), p_struct.alias(PAYLOAD_COLUMN),
    )
