"""The serving sync: event store -> the three fact tables, inserting only new keys."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderpulse import schemas as sc
from orderpulse.operators import audit, facts
from orderpulse.operators.decode import decode_stored, is_order_row, is_review_row, is_type
from orderpulse.operators.quality import has_items, order_gate, review_gate
from orderpulse.plans.sql_common import DECODED_STORE_CTE
from orderpulse.session import new_run_dir
from orderpulse.sources import fact_tables
from orderpulse.sources.exports import read_table

log = logging.getLogger(__name__)


def _true(c):
    return F.coalesce(c, F.lit(False))


def load_fct_events(spark: SparkSession, decoded: DataFrame, root: str) -> dict:
    """Insert new order-event facts; count valid and skipped events."""
    gate = Observation("fct_events_gate")
    scoped = decoded.filter(is_order_row()).observe(
        gate, F.count(F.lit(1)).alias("total"), F.count_if(_true(order_gate())).alias("valid")
    )
    keys = Observation("fct_events_keys")
    candidates = facts.fct_event_candidates(scoped).observe(
        keys, F.count_if(facts.has_null_key("fct_events")).alias("rejected_null_key")
    )
    result = fact_tables.insert_if_absent(spark, root, "fct_events", facts.fact_rows(candidates, "fct_events"))
    stats = gate.get
    report = {"valid": stats["valid"], "skipped": stats["total"] - stats["valid"], **keys.get, **result}
    log.info("fct_events: %s", report)
    return report


def load_fct_reviews(spark: SparkSession, decoded: DataFrame, root: str) -> dict:
    """Insert new review facts; count valid and skipped reviews."""
    gate = Observation("fct_reviews_gate")
    scoped = decoded.filter(is_review_row()).observe(
        gate, F.count(F.lit(1)).alias("total"), F.count_if(_true(review_gate())).alias("valid")
    )
    keys = Observation("fct_reviews_keys")
    candidates = facts.fct_review_candidates(scoped).observe(
        keys, F.count_if(facts.has_null_key("fct_reviews")).alias("rejected_null_key")
    )
    result = fact_tables.insert_if_absent(spark, root, "fct_reviews", facts.fact_rows(candidates, "fct_reviews"))
    stats = gate.get
    report = {"valid": stats["valid"], "skipped": stats["total"] - stats["valid"], **keys.get, **result}
    log.info("fct_reviews: %s", report)
    return report


def load_fct_order_items(spark: SparkSession, decoded: DataFrame, root: str) -> dict:
    """Insert new item facts; count orders skipped for having no items and
    candidates rejected for a NULL key."""
    orders = Observation("fct_order_items_orders")
    keys = Observation("fct_order_items_keys")
    scoped = decoded.filter(is_type("order_placed")).observe(
        orders, F.count_if(~_true(has_items())).alias("skipped_orders")
    )
    candidates = facts.fct_item_candidates(scoped).observe(
        keys, F.count(F.lit(1)).alias("candidates"),
        F.count_if(facts.has_null_key("fct_order_items")).alias("rejected_null_key"),
    )
    result = fact_tables.insert_if_absent(
        spark, root, "fct_order_items", facts.fact_rows(candidates, "fct_order_items")
    )
    report = {**orders.get, **keys.get, **result}
    log.info("fct_order_items: %s", report)
    return report


def decode_once(spark: SparkSession, decoded: DataFrame, root: str) -> DataFrame:
    """Write the decoded store once as Parquet under ``root`` and read it back, so
    the three fact loads neither re-parse the JSON payloads nor share a cache;
    each load then reads only the decoded columns it needs."""
    path = f"{root.rstrip('/')}/_decoded_store"
    decoded.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def sync(spark: SparkSession, decoded: DataFrame, root: str) -> dict:
    """Create missing fact tables, then insert new rows into all three."""
    fact_tables.create_facts(spark, root)
    report = {
        "fct_events": load_fct_events(spark, decoded, root),
        "fct_reviews": load_fct_reviews(spark, decoded, root),
        "fct_order_items": load_fct_order_items(spark, decoded, root),
    }
    total_reviews = fact_tables.read_fact(spark, root, "fct_reviews").count()
    log.info("fct_reviews total: %d", total_reviews)
    return report


def _store(spark: SparkSession, folder: str) -> DataFrame:
    return decode_stored(read_table(spark, folder, "event_store"))


def _single_table(spark: SparkSession, folder: str, table: str, loader) -> DataFrame:
    root = new_run_dir(spark, "facts")
    fact_tables.create_facts(spark, root, {table: sc.FACT_TABLES[table]})
    loader(spark, _store(spark, folder), root)
    return fact_tables.read_fact(spark, root, table)


def fct_events(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order-event facts from the store into an empty table; return it."""
    return _single_table(spark, folder, "fct_events", load_fct_events)


_ORDER_GATE = (
    "order_id IS NOT NULL AND order_id <> '' AND customer_id IS NOT NULL AND customer_id <> '' "
    "AND (order_value IS NULL OR order_value >= 0)"
)
_FCT_EVENTS_ROWS = "WITH " + DECODED_STORE_CTE + f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, payload) AS rn
  FROM scored WHERE event_type IS DISTINCT FROM 'review_submitted' AND {_ORDER_GATE} AND event_id IS NOT NULL
),
winners AS (
  SELECT event_id, event_type, occurred_at, ingested_at, source, order_id, customer_id, customer_state,
         customer_city, order_status, order_value, freight_value, CAST(item_count AS INTEGER) AS item_count,
         product_category
  FROM ranked WHERE rn = 1
)"""

FCT_EVENTS_SQL = _FCT_EVENTS_ROWS + "\nSELECT * FROM winners"


def fct_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Load the review facts from the store into an empty table; return it."""
    return _single_table(spark, folder, "fct_reviews", load_fct_reviews)


FCT_REVIEWS_SQL = "WITH " + DECODED_STORE_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, payload) AS rn
  FROM scored WHERE event_type = 'review_submitted' AND order_id IS NOT NULL AND order_id <> ''
    AND trunc(score) BETWEEN 1 AND 5 AND event_id IS NOT NULL
)
SELECT event_id, occurred_at, ingested_at, order_id, customer_id, customer_state,
       CAST(trunc(score) AS INTEGER) AS review_score
FROM ranked WHERE rn = 1"""


def fct_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Load the item facts from the store into an empty table; return it."""
    return _single_table(spark, folder, "fct_order_items", load_fct_order_items)


_ITEM_ROWS = "WITH " + DECODED_STORE_CTE + """,
placed AS (SELECT * FROM scored WHERE event_type = 'order_placed' AND coalesce(len(items) > 0, false)),
exploded AS (
  SELECT order_id, customer_state, occurred_at, ingested_at, payload, unnest(items) AS it,
         generate_subscripts(items, 1) AS pos
  FROM placed
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, it.product_id, it.order_item_id
                               ORDER BY ingested_at, pos, payload) AS rn
  FROM exploded
  WHERE it.product_id IS NOT NULL AND it.product_id <> '' AND order_id IS NOT NULL AND it.order_item_id IS NOT NULL
),
item_winners AS (
  SELECT order_id, it.product_id AS product_id, it.category AS category, it.price AS price,
         it.freight_value AS freight_value, it.order_item_id AS order_item_id, customer_state, occurred_at
  FROM ranked WHERE rn = 1
)"""

FCT_ORDER_ITEMS_SQL = _ITEM_ROWS + "\nSELECT * FROM item_winners"


def _seeded_root(spark: SparkSession, folder: str, with_items: bool = True) -> str:
    """A fresh fact root where fct_events (and fct_order_items) start as the
    facts an earlier sync left behind."""
    root = new_run_dir(spark, "facts")
    fact_tables.seed_fact_table(spark, root, "fct_events", read_table(spark, folder, "served_events"))
    if with_items:
        fact_tables.seed_fact_table(spark, root, "fct_order_items", read_table(spark, folder, "served_items"))
    return root


def create_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Create the missing fact tables next to existing ones (twice, to show the
    second call changes nothing); report columns and rows per table."""
    root = _seeded_root(spark, folder)
    fact_tables.create_facts(spark, root)
    fact_tables.create_facts(spark, root)
    parts = []
    for table, (schema, _) in sc.FACT_TABLES.items():
        parts.append(
            fact_tables.read_fact(spark, root, table).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(table).alias("table_name"), F.lit(len(schema.fields)).alias("columns"), "rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CREATE_FACTS_SQL = """
SELECT 'fct_events' AS table_name, 14 AS columns, count(*) AS "rows" FROM served_events
UNION ALL SELECT 'fct_reviews', 7, 0
UNION ALL SELECT 'fct_order_items', 8, count(*) FROM served_items"""


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new order-event facts into fct_events as left by an earlier sync
    (twice: the second insert adds nothing); return the whole table."""
    root = _seeded_root(spark, folder, with_items=False)
    decoded = _store(spark, folder)
    load_fct_events(spark, decoded, root)
    load_fct_events(spark, decoded, root)
    return fact_tables.read_fact(spark, root, "fct_events")


INSERT_IF_ABSENT_SQL = _FCT_EVENTS_ROWS + """
SELECT * FROM served_events
UNION ALL SELECT * FROM winners WHERE event_id NOT IN (SELECT event_id FROM served_events)"""


def serving_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the store into the three fact tables; return fct_events rows per type."""
    root = _seeded_root(spark, folder)
    sync(spark, decode_once(spark, _store(spark, folder), root), root)
    events = fact_tables.read_fact(spark, root, "fct_events")
    return events.groupBy("event_type").agg(F.count(F.lit(1)).alias("rows"))


SERVING_SYNC_SQL = _FCT_EVENTS_ROWS + """,
target AS (
  SELECT event_type FROM served_events
  UNION ALL SELECT event_type FROM winners WHERE event_id NOT IN (SELECT event_id FROM served_events)
)
SELECT event_type, count(*) AS "rows" FROM target GROUP BY event_type"""


def fact_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Order-event fact rows per type, largest first."""
    return audit.fact_breakdown(read_table(spark, folder, "served_events"))


FACT_BREAKDOWN_SQL = """
SELECT event_type, count(*) AS "rows",
       CAST(row_number() OVER (ORDER BY count(*) DESC, event_type ASC NULLS LAST) AS INTEGER) AS rank
FROM served_events GROUP BY event_type"""
