"""Jobs that take one order export after another: only what is new, or every version."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.operators import enrich, events
from orderpulse.plans.sql_common import ORDERS_WITH_CUSTOMER_CTE, STAGES_UNION, money
from orderpulse.session import new_run_dir
from orderpulse.sources import event_store
from orderpulse.sources.exports import Exports, read_exports, read_table
from orderpulse.sources.order_history import OrderHistory

EARLIER_EXPORT, LATER_EXPORT = dt.datetime(2023, 8, 1), dt.datetime(2023, 9, 1)


def new_stage_events(exports: Exports, previous: DataFrame) -> DataFrame:
    """Lifecycle events of the export's orders that the ``previous`` export did not have at the same time.

    Stages are compared before anything is joined, so locations, totals and items are only
    worked out for orders with something new.
    """
    stages = events.explode_stages(exports.orders.select(*enrich.ORDER_COLUMNS))
    known = events.explode_stages(previous.select(*enrich.ORDER_COLUMNS)).select("order_id", "event_type", "occurred_at")
    fresh = stages.join(known, ["order_id", "event_type", "occurred_at"], "left_anti")
    items = exports.order_items.join(fresh.select("order_id").distinct(), "order_id", "left_semi")
    located = enrich.orders_with_customer(fresh, exports.customers)
    rollup = enrich.order_rollup(enrich.items_with_category(items, exports.products))
    return events.to_events(located.join(rollup, "order_id", "left"), "batch", "uuid")


def incremental_event_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append the events that the previous order export did not have to the event store; return them."""
    path = new_run_dir(spark, "event-store")
    event_store.append_events(new_stage_events(read_exports(spark, folder), read_table(spark, folder, "earlier_orders")), path)
    return event_store.read_store(spark, path).select(
        "event_type", "occurred_at", "order_id", "customer_id", "customer_state", "customer_city", "order_status", "order_value", "item_count"
    )


INCREMENTAL_EVENT_LOAD_SQL = "WITH " + ORDERS_WITH_CUSTOMER_CTE + f""",
stages AS ({STAGES_UNION.format(cols='*', src='located')}),
known AS ({STAGES_UNION.format(cols='order_id', src='earlier_orders')}),
totals AS (SELECT order_id, {money('price')} AS order_value, count(order_item_id) AS item_count FROM order_items GROUP BY order_id)
SELECT event_type, occurred_at, s.order_id, customer_id, customer_state, customer_city, order_status, order_value, item_count
FROM stages s LEFT JOIN totals t ON s.order_id = t.order_id
WHERE NOT EXISTS (FROM known k WHERE k.order_id = s.order_id AND k.event_type = s.event_type AND k.occurred_at = s.occurred_at)"""


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every order in two exports, with the time from and up to which it held."""
    history = OrderHistory(new_run_dir(spark, "order-history"))
    history.add(read_table(spark, folder, "earlier_orders"), EARLIER_EXPORT)
    history.add(read_table(spark, folder, "shop_orders"), LATER_EXPORT)
    return history.read(spark)


_VERSION = "order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date"
ORDER_HISTORY_SQL = f"""
WITH a AS (SELECT {_VERSION} FROM earlier_orders), b AS (SELECT {_VERSION} FROM shop_orders),
kept AS (SELECT * FROM a INTERSECT SELECT * FROM b)
SELECT *, TIMESTAMP '2023-08-01' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to FROM kept
UNION ALL SELECT *, TIMESTAMP '2023-08-01', TIMESTAMP '2023-09-01' FROM (SELECT * FROM a EXCEPT SELECT * FROM kept)
UNION ALL SELECT *, TIMESTAMP '2023-09-01', NULL FROM (SELECT * FROM b EXCEPT SELECT * FROM kept)"""
