"""SQL fragments shared by the SQL statements of the query results (DuckDB dialect)."""

# Orders with their customer rows; NULL or empty ids never match.
ORDERS_WITH_CUSTOMER_CTE = """
located AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
         o.order_delivered_carrier_date, o.order_delivered_customer_date, c.customer_state, c.customer_city
  FROM shop_orders o LEFT JOIN shoppers c ON o.customer_id = c.customer_id AND o.customer_id <> ''
)"""

# Order lines with the catalogue category; NULL or empty product ids never match.
LINES_CTE = """
lines AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.price, i.freight_value, p.product_category_name AS category
  FROM order_items i LEFT JOIN products p ON i.product_id = p.product_id AND i.product_id <> ''
)"""

# Lifecycle stage times unpivoted; stage ranks 1..4.
STAGES_UNION = """
  SELECT {cols}, 'order_placed' AS event_type, 1 AS stage, order_purchase_timestamp AS occurred_at FROM {src}
    WHERE order_purchase_timestamp IS NOT NULL
  UNION ALL SELECT {cols}, 'order_approved', 2, order_approved_at FROM {src} WHERE order_approved_at IS NOT NULL
  UNION ALL SELECT {cols}, 'order_shipped', 3, order_delivered_carrier_date FROM {src}
    WHERE order_delivered_carrier_date IS NOT NULL
  UNION ALL SELECT {cols}, 'order_delivered', 4, order_delivered_customer_date FROM {src}
    WHERE order_delivered_customer_date IS NOT NULL"""

# Valid review time text: yyyy-MM-dd with optional HH:mm:ss[.ffffff], a real date.
VALID_REVIEW_TIME = (
    "(regexp_full_match(review_creation_date, '\\d{4}-\\d{2}-\\d{2}( \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?)?') "
    "AND TRY_CAST(review_creation_date AS TIMESTAMP) IS NOT NULL)"
)

# Decoded stored payload fields.
DECODED_STORE_CTE = """
decoded AS (
  SELECT event_id, event_type, occurred_at, ingested_at, source, payload,
    CASE WHEN json_type(payload, '$.order_id') = 'VARCHAR' THEN json_extract_string(payload, '$.order_id') END AS order_id,
    CASE WHEN json_type(payload, '$.customer_id') = 'VARCHAR' THEN json_extract_string(payload, '$.customer_id') END AS customer_id,
    CASE WHEN json_type(payload, '$.customer_state') = 'VARCHAR' THEN json_extract_string(payload, '$.customer_state') END AS customer_state,
    CASE WHEN json_type(payload, '$.customer_city') = 'VARCHAR' THEN json_extract_string(payload, '$.customer_city') END AS customer_city,
    CASE WHEN json_type(payload, '$.order_status') = 'VARCHAR' THEN json_extract_string(payload, '$.order_status') END AS order_status,
    CASE WHEN json_type(payload, '$.order_value') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.order_value') AS DOUBLE) END AS order_value,
    CASE WHEN json_type(payload, '$.freight_value') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.freight_value') AS DOUBLE) END AS freight_value,
    CASE WHEN json_type(payload, '$.item_count') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.item_count') AS BIGINT) END AS item_count,
    CASE WHEN json_type(payload, '$.product_category') = 'VARCHAR' THEN json_extract_string(payload, '$.product_category') END AS product_category,
    CASE WHEN json_type(payload, '$.review_score') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.review_score') AS DOUBLE) END AS rs,
    CASE WHEN json_type(payload, '$.col4') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.col4') AS DOUBLE) END AS c4,
    CASE WHEN json_type(payload, '$.review_id') = 'VARCHAR' THEN json_extract_string(payload, '$.review_id') END AS review_id,
    CASE WHEN json_type(payload, '$.items') = 'ARRAY' THEN json_transform(json_extract(payload, '$.items'),
      '[{"product_id":"VARCHAR","category":"VARCHAR","price":"DOUBLE","freight_value":"DOUBLE","order_item_id":"INTEGER"}]')
      END AS items
  FROM event_store
),
scored AS (
  SELECT *, coalesce(CASE WHEN rs <> 0 THEN rs END, c4) AS score FROM decoded
)"""

# Topic values decoded; bare NaN tokens read as null.
DECODED_TOPIC_CTE = """
raw AS (
  SELECT "partition" AS kafka_partition, "offset" AS kafka_offset, key, value,
         regexp_replace(decode(value), ':\\s*NaN\\b', ': null', 'g') AS v
  FROM topic_messages
),
checked AS (
  SELECT kafka_partition, kafka_offset, key, value, coalesce(json_valid(v), false) AS valid, v FROM raw
),
msg AS (
  SELECT kafka_partition, kafka_offset, key, value,
         coalesce(valid AND json_type(CASE WHEN valid THEN v END) = 'OBJECT', false) AS parsed,
         CASE WHEN valid THEN v END AS v
  FROM checked
),
topic_decoded AS (
  SELECT kafka_partition, kafka_offset, parsed,
    CASE WHEN parsed AND json_type(v, '$.event_id') = 'VARCHAR' THEN json_extract_string(v, '$.event_id') END AS event_id,
    CASE WHEN parsed AND json_type(v, '$.event_type') = 'VARCHAR' THEN json_extract_string(v, '$.event_type') END AS event_type,
    CASE WHEN parsed AND regexp_full_match(json_extract_string(v, '$.occurred_at'), '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?')
      THEN TRY_CAST(json_extract_string(v, '$.occurred_at') AS TIMESTAMP) END AS occurred_at,
    CASE WHEN parsed AND regexp_full_match(json_extract_string(v, '$.ingested_at'), '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?')
      THEN TRY_CAST(json_extract_string(v, '$.ingested_at') AS TIMESTAMP) END AS ingested_at,
    CASE WHEN parsed AND json_type(v, '$.source') = 'VARCHAR' THEN json_extract_string(v, '$.source') END AS source,
    CASE WHEN parsed AND json_type(v, '$.payload.order_id') = 'VARCHAR' THEN json_extract_string(v, '$.payload.order_id') END AS order_id,
    CASE WHEN parsed AND json_type(v, '$.payload.customer_id') = 'VARCHAR' THEN json_extract_string(v, '$.payload.customer_id') END AS customer_id,
    CASE WHEN parsed AND json_type(v, '$.payload.customer_state') = 'VARCHAR' THEN json_extract_string(v, '$.payload.customer_state') END AS customer_state,
    CASE WHEN parsed AND json_type(v, '$.payload.customer_city') = 'VARCHAR' THEN json_extract_string(v, '$.payload.customer_city') END AS customer_city,
    CASE WHEN parsed AND json_type(v, '$.payload.order_status') = 'VARCHAR' THEN json_extract_string(v, '$.payload.order_status') END AS order_status,
    CASE WHEN parsed AND json_type(v, '$.payload.order_value') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.payload.order_value') AS DOUBLE) END AS order_value,
    CASE WHEN parsed AND json_type(v, '$.payload.freight_value') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.payload.freight_value') AS DOUBLE) END AS freight_value,
    CASE WHEN parsed AND json_type(v, '$.payload.item_count') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.payload.item_count') AS BIGINT) END AS item_count,
    CASE WHEN parsed AND json_type(v, '$.payload.product_category') = 'VARCHAR' THEN json_extract_string(v, '$.payload.product_category') END AS product_category
  FROM msg
)"""

# Stream facts: decoded order events passing the gate, one per event id.
STREAM_FACTS_CTE = DECODED_TOPIC_CTE + """,
stream_candidates AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY kafka_partition, kafka_offset) AS rn
  FROM topic_decoded
  WHERE parsed AND event_type IS DISTINCT FROM 'review_submitted' AND event_id IS NOT NULL
    AND order_id IS NOT NULL AND order_id <> '' AND customer_id IS NOT NULL AND customer_id <> ''
    AND (order_value IS NULL OR order_value >= 0)
),
stream_facts AS (
  SELECT event_id, event_type, occurred_at, ingested_at, source, order_id, customer_id, customer_state,
         customer_city, order_status, order_value, freight_value, CAST(item_count AS INTEGER) AS item_count,
         product_category
  FROM stream_candidates WHERE rn = 1
)"""


def money(expr: str) -> str:
    """Exact sum rounded half-up to cents, as a double."""
    return f"CAST(round(sum(CAST({expr} AS DECIMAL(38,10))), 2) AS DOUBLE)"
