"""Declared schemas for the source exports, the event model and the fact tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, I, L, D, T = StringType(), IntegerType(), LongType(), DoubleType(), TimestampNTZType()


def struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# --- source exports, typed as the jobs use them --------------------------------

ORDERS = struct(
    ("order_id", S), ("customer_id", S), ("order_status", S),
    ("order_purchase_timestamp", T), ("order_approved_at", T),
    ("order_delivered_carrier_date", T), ("order_delivered_customer_date", T),
    ("order_estimated_delivery_date", T),
)
ORDER_ITEMS = struct(
    ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
    ("shipping_limit_date", T), ("price", D), ("freight_value", D),
)
CUSTOMERS = struct(
    ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
    ("customer_city", S), ("customer_state", S),
)
PRODUCTS = struct(
    ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
    ("product_description_lenght", I), ("product_photos_qty", I), ("product_weight_g", I),
)
REVIEWS = struct(
    ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
    ("review_comment_message", S), ("review_creation_date", T), ("review_answer_timestamp", T),
)

# Logical export name -> declared schema. The parquet copies of the exports carry
# the names shop_orders / shoppers / order_reviews for orders / customers / reviews.
EXPORT_SCHEMAS = {
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "reviews": REVIEWS,
}

# --- event model ---------------------------------------------------------------

ITEM = struct(("product_id", S), ("category", S), ("price", D), ("freight_value", D), ("order_item_id", I))
ITEMS = ArrayType(ITEM, True)

# Lifecycle stages in their natural order: event type and the order column that
# dates it. Reviews follow as the fifth event type.
STAGES = (
    ("order_placed", "order_purchase_timestamp"),
    ("order_approved", "order_approved_at"),
    ("order_shipped", "order_delivered_carrier_date"),
    ("order_delivered", "order_delivered_customer_date"),
)
REVIEW_EVENT = "review_submitted"
EVENT_TYPES = tuple(t for t, _ in STAGES) + (REVIEW_EVENT,)

ENVELOPE = (("event_id", S), ("event_type", S), ("occurred_at", T), ("ingested_at", T), ("source", S))

# The payload is one nullable superset of the three shapes (batch order, review,
# stream order); fields an event does not have are NULL.
PAYLOAD = struct(
    ("order_id", S), ("customer_id", S), ("customer_state", S), ("customer_city", S),
    ("order_status", S), ("order_value", D), ("freight_value", D), ("item_count", L),
    ("items", ITEMS), ("product_category", S), ("review_score", I), ("review_id", S),
)
EVENT = struct(*ENVELOPE, *[(f.name, f.dataType) for f in PAYLOAD.fields])
STORED_EVENT = struct(*ENVELOPE, ("payload", PAYLOAD))

# --- topic record --------------------------------------------------------------

TOPIC_RECORD = struct(
    ("key", BinaryType()), ("value", BinaryType()), ("topic", S), ("partition", I),
    ("offset", L), ("timestamp", T), ("timestampType", I),
)

# --- serving fact tables -------------------------------------------------------

FCT_EVENTS = struct(
    ("event_id", S), ("event_type", S), ("occurred_at", T), ("ingested_at", T), ("source", S),
    ("order_id", S), ("customer_id", S), ("customer_state", S), ("customer_city", S),
    ("order_status", S), ("order_value", D), ("freight_value", D), ("item_count", I),
    ("product_category", S),
)
FCT_REVIEWS = struct(
    ("event_id", S), ("occurred_at", T), ("ingested_at", T), ("order_id", S),
    ("customer_id", S), ("customer_state", S), ("review_score", I),
)
FCT_ORDER_ITEMS = struct(
    ("order_id", S), ("product_id", S), ("category", S), ("price", D), ("freight_value", D),
    ("order_item_id", I), ("customer_state", S), ("occurred_at", T),
)

# Fact table name -> (schema, primary key columns).
FACT_TABLES = {
    "fct_events": (FCT_EVENTS, ("event_id",)),
    "fct_reviews": (FCT_REVIEWS, ("event_id",)),
    "fct_order_items": (FCT_ORDER_ITEMS, ("order_id", "product_id", "order_item_id")),
}
