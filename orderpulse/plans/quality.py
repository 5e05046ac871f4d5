"""Data-quality reports over the event store."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from orderpulse.operators import audit, quality
from orderpulse.operators.decode import decode_stored
from orderpulse.plans.sql_common import DECODED_STORE_CTE
from orderpulse.session import new_run_dir
from orderpulse.sources.exports import read_table

log = logging.getLogger(__name__)

# The exports' extract time: the clock for the load-time "not in the future" rule.
EXTRACT_TIME = "2023-09-01 00:00:00"


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    return decode_stored(read_table(spark, folder, "event_store"))


def _stored_valid(valid: DataFrame, check: str, counts: Observation) -> DataFrame:
    """Write the valid rows, which counts all rows on the way, log the counts, and read the rows back."""
    spark = valid.sparkSession
    path = new_run_dir(spark, check)
    valid.write.parquet(path)
    total, passed = (counts.get.get(name, 0) for name in ("total", "passed"))
    share = round(100 * (total - passed) / total, 1) if total else None
    log.info("%s: %d/%d passed, %d dropped (%s%%)", check, passed, total, total - passed, share)
    return spark.read.schema(valid.schema).parquet(path)


def validate_events(spark: SparkSession, folder: str, now: str = EXTRACT_TIME) -> DataFrame:
    """Stored order events that pass the load-time rule, unchanged; logs the
    total, passed, dropped and dropped percentage."""
    counts = Observation()
    return _stored_valid(quality.validate_events(_decoded(spark, folder), now, counts), "validate_events", counts)


_ORDER_ROWS = "event_type IS DISTINCT FROM 'review_submitted'"
_EVENT_RULE = (
    f"order_id IS NOT NULL AND customer_id IS NOT NULL AND occurred_at IS NOT NULL "
    f"AND occurred_at <= TIMESTAMP '{EXTRACT_TIME}' AND (order_value IS NULL OR order_value >= 0)"
)
_REVIEW_RULE = "order_id IS NOT NULL AND score IS NOT NULL AND score = floor(score) AND score BETWEEN 1 AND 5"
_ORDER_GATE = (
    "order_id IS NOT NULL AND order_id <> '' AND customer_id IS NOT NULL AND customer_id <> '' "
    "AND (order_value IS NULL OR order_value >= 0)"
)
_REVIEW_GATE = "order_id IS NOT NULL AND order_id <> '' AND trunc(score) BETWEEN 1 AND 5"
_HAS_ITEMS = "coalesce(len(items) > 0, false)"
_STORED = "event_id, event_type, occurred_at, ingested_at, source, payload"

VALIDATE_EVENTS_SQL = "WITH " + DECODED_STORE_CTE + f"""
SELECT {_STORED} FROM scored WHERE {_ORDER_ROWS} AND {_EVENT_RULE}"""


def validate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Stored review events that name an order and carry a score 1..5, unchanged;
    logs passed and total."""
    counts = Observation()
    return _stored_valid(quality.validate_reviews(_decoded(spark, folder), counts), "validate_reviews", counts)


VALIDATE_REVIEWS_SQL = "WITH " + DECODED_STORE_CTE + f"""
SELECT {_STORED} FROM scored WHERE event_type = 'review_submitted' AND {_REVIEW_RULE}"""


def gate_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """The serving gate's decision for every stored order event."""
    return quality.gate_order_events(_decoded(spark, folder))


GATE_ORDER_EVENTS_SQL = "WITH " + DECODED_STORE_CTE + f"""
SELECT event_id, event_type, ingested_at, coalesce({_ORDER_GATE}, false) AS passed
FROM scored WHERE {_ORDER_ROWS}"""


def gate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The review gate's decision and truncated score for every stored review event."""
    return quality.gate_reviews(_decoded(spark, folder))


GATE_REVIEWS_SQL = "WITH " + DECODED_STORE_CTE + f"""
SELECT event_id, ingested_at, CAST(trunc(score) AS INTEGER) AS score, coalesce({_REVIEW_GATE}, false) AS passed
FROM scored WHERE event_type = 'review_submitted'"""


def gate_items(spark: SparkSession, folder: str) -> DataFrame:
    """The item gate's decision per item of each stored ``order_placed`` event."""
    return quality.gate_items(_decoded(spark, folder))


GATE_ITEMS_SQL = "WITH " + DECODED_STORE_CTE + f""",
placed AS (SELECT event_id, items FROM scored WHERE event_type = 'order_placed')
SELECT event_id, CAST(NULL AS INTEGER) AS item_position, CAST(NULL AS VARCHAR) AS product_id, false AS passed
FROM placed WHERE NOT {_HAS_ITEMS}
UNION ALL
SELECT event_id, CAST(pos AS INTEGER), it.product_id, coalesce(it.product_id <> '', false)
FROM (SELECT event_id, unnest(items) AS it, generate_subscripts(items, 1) AS pos FROM placed WHERE {_HAS_ITEMS})"""


def quality_report(spark: SparkSession, folder: str, now: str = EXTRACT_TIME) -> DataFrame:
    """Total, passed, dropped and dropped percentage for each rule set."""
    return quality.quality_report(_decoded(spark, folder), now)


QUALITY_REPORT_SQL = "WITH " + DECODED_STORE_CTE + f""",
counts AS (
  SELECT 'validate_events' AS "check", count(*) FILTER (WHERE {_ORDER_ROWS}) AS total,
         count(*) FILTER (WHERE {_ORDER_ROWS} AND coalesce({_EVENT_RULE}, false)) AS passed FROM scored
  UNION ALL SELECT 'validate_reviews', count(*) FILTER (WHERE event_type = 'review_submitted'),
         count(*) FILTER (WHERE event_type = 'review_submitted' AND coalesce({_REVIEW_RULE}, false)) FROM scored
  UNION ALL SELECT 'gate_order_events', count(*) FILTER (WHERE {_ORDER_ROWS}),
         count(*) FILTER (WHERE {_ORDER_ROWS} AND coalesce({_ORDER_GATE}, false)) FROM scored
  UNION ALL SELECT 'gate_reviews', count(*) FILTER (WHERE event_type = 'review_submitted'),
         count(*) FILTER (WHERE event_type = 'review_submitted' AND coalesce({_REVIEW_GATE}, false)) FROM scored
  UNION ALL SELECT 'gate_items', count(*) FILTER (WHERE event_type = 'order_placed'),
         count(*) FILTER (WHERE event_type = 'order_placed' AND {_HAS_ITEMS}) FROM scored
)
SELECT "check", total, passed, total - passed AS dropped,
       CASE WHEN total > 0 THEN CAST(round(CAST(total - passed AS DECIMAL(38,10)) * 100 / total, 1) AS DOUBLE) END
         AS dropped_pct
FROM counts"""


def store_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Stored event total, distinct types and untyped rows."""
    return audit.store_summary(read_table(spark, folder, "event_store"))


STORE_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM event_store) AS total,
       coalesce((SELECT list(event_type ORDER BY event_type) FROM
         (SELECT DISTINCT event_type FROM event_store WHERE event_type IS NOT NULL)), []) AS event_types,
       (SELECT count(*) FROM event_store WHERE event_type IS NULL) AS untyped"""


def duplicate_events_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Events stored more than once under different ids."""
    return audit.duplicate_events_audit(_decoded(spark, folder))


DUPLICATE_EVENTS_AUDIT_SQL = "WITH " + DECODED_STORE_CTE + """
SELECT event_type, occurred_at, order_id, review_id, count(DISTINCT event_id) AS copies, count(*) AS "rows",
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM scored GROUP BY event_type, occurred_at, order_id, review_id
HAVING count(DISTINCT event_id) > 1"""
