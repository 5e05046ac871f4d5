"""Stream jobs: publish order events to the topic, ingest the topic into the
stream event store, feed the stream facts, and reconcile with the batch layer.

Jobs that read the topic "as a stream" first lay the exported topic records out
as the file-backed topic (segments of at most 500 records), then run Structured
Streaming over it, so every micro-batch is bounded and the job stops by itself
once everything present at its start is done.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderpulse import schemas as sc
from orderpulse.functions.json_codec import encode_event_json
from orderpulse.functions.times import time_text
from orderpulse.operators import audit
from orderpulse.operators.events import stage_rank
from orderpulse.operators.layers import combine_layers
from orderpulse.plans.events import stream_event_frame
from orderpulse.plans.sql_common import STREAM_FACTS_CTE, DECODED_TOPIC_CTE
from orderpulse.session import new_run_dir
from orderpulse.sources.exports import read_table
from orderpulse.sources.topic import SEGMENT_RECORDS, FileTopic
from orderpulse.sources.topic_stream import drain
from orderpulse.streaming import facts as stream_facts
from orderpulse.streaming import ingest, status

log = logging.getLogger(__name__)

PAYLOAD_FIELDS = (
    "order_id", "customer_id", "customer_state", "customer_city", "order_status", "order_value",
    "freight_value", "item_count", "product_category",
)


def stream_publish(spark: SparkSession, folder: str, partitions: int = 3) -> DataFrame:
    """Publish the stream events to an empty topic as keyed JSON messages; return
    each record with its partition and position (offset)."""
    events = stream_event_frame(spark, folder)
    envelope = [
        F.col("event_id"), F.col("event_type"),
        time_text("occurred_at", "yyyy-MM-dd HH:mm:ss").alias("occurred_at"),
        time_text("ingested_at").alias("ingested_at"), F.col("source"),
    ]
    value = encode_event_json(envelope, [F.col(c) for c in PAYLOAD_FIELDS], keep_nulls=True)
    messages = events.select(
        "event_id", "occurred_at", "order_id", "event_type",
        F.encode(F.col("order_id"), "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"),
    )
    topic = FileTopic(new_run_dir(spark, "topic"), partitions=partitions)
    published = topic.publish(
        messages, [F.col("occurred_at"), F.col("order_id"), stage_rank("event_type")]
    )
    log.info("published %d records to %s", topic.read(spark).count(), topic.path)
    return published.select("event_id", "key", "value", "partition", F.col("offset").alias("position"))


def _topic(spark: SparkSession, folder: str, root: str, segment_records: int = SEGMENT_RECORDS) -> FileTopic:
    """The exported topic records laid out as a file-backed topic under ``root``."""
    topic = FileTopic(f"{root}/topic", segment_records=segment_records)
    topic.write_records(read_table(spark, folder, "topic_messages"))
    return topic


def _shares(spark: SparkSession, folder: str, root: str, segment_records: int = SEGMENT_RECORDS, per_core: int = 1) -> list[FileTopic]:
    """The exported topic records laid out for consumers that work side by side, ``per_core`` for each core at most.

    A micro-batch is too small to keep more than one core busy.
    """
    topic = FileTopic(f"{root}/shares", segment_records=segment_records)
    return topic.write_shares(read_table(spark, folder, "topic_messages"), per_core * spark.sparkContext.defaultParallelism)


def _run(*queries: StreamingQuery, wait: Callable[[StreamingQuery], object] = StreamingQuery.awaitTermination) -> None:
    """Let queries that run at the same time finish; if one fails, stop the others."""
    try:
        for query in queries:
            wait(query)
            if query.exception() is not None:
                raise query.exception()
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def _ingest(spark: SparkSession, folder: str) -> tuple[str, str]:
    root = new_run_dir(spark, "ingest")
    # While one consumer's micro-batch is planned or committed, another's can use the core.
    shares = _shares(spark, folder, root, per_core=2)
    events_root, rejects_root = f"{root}/stream_events", f"{root}/rejects"
    with ingest.quick_checkpoints(spark, root):
        _run(*[
            ingest.start_ingest(share.read_stream(spark), events_root, rejects_root, f"{root}/ckpt-{n}", consumer=n, consumers=len(shares))
            for n, share in enumerate(shares)
        ])
    return events_root, rejects_root


def read_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic record, delivered once through bounded micro-batches."""
    root = new_run_dir(spark, "read-topic")
    shares = _shares(spark, folder, root)
    out = f"{root}/records"

    def start(n: int, share: FileTopic) -> StreamingQuery:
        def keep(batch: DataFrame, batch_id: int) -> None:
            ingest.write_batch(batch, out, batch_id * len(shares) + n)

        return share.read_stream_in_order(spark).writeStream.foreachBatch(keep).option("checkpointLocation", f"{root}/ckpt-{n}").start()

    with ingest.quick_checkpoints(spark, root):
        _run(*[start(n, share) for n, share in enumerate(shares)], wait=drain)
    return ingest.read_batches(spark, out, sc.TOPIC_RECORD).select("key", "value", "topic", "partition", "offset", "timestamp")


READ_TOPIC_SQL = """SELECT key, value, topic, "partition", "offset", timestamp FROM topic_messages"""


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic record decoded into a typed stream event, unparseable ones flagged."""
    decoded = ingest.decode_messages(read_table(spark, folder, "topic_messages"))
    return decoded.drop("key", "value")


DECODE_MESSAGES_SQL = "WITH " + DECODED_TOPIC_CTE + "\nSELECT * FROM topic_decoded"


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the topic into the stream event store; return the stored events."""
    events_root, _ = _ingest(spark, folder)
    return ingest.read_batches(spark, events_root, ingest.STREAM_EVENT_SCHEMA).drop("batch_id")


STREAM_INGEST_SQL = "WITH " + DECODED_TOPIC_CTE + """
SELECT event_id, event_type, occurred_at, ingested_at, source, order_id, customer_id, customer_state,
       customer_city, order_status, order_value, freight_value, item_count, product_category,
       kafka_offset, kafka_partition
FROM topic_decoded WHERE parsed"""


def quarantine_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Topic messages that are not one JSON object, set aside with their position."""
    _, rejects_root = _ingest(spark, folder)
    return ingest.read_batches(spark, rejects_root, ingest.REJECT_SCHEMA).drop("batch_id")


QUARANTINE_MESSAGES_SQL = "WITH " + DECODED_TOPIC_CTE + """
SELECT m.kafka_partition, m.kafka_offset, decode(m.key) AS key_text, decode(m.value) AS raw_value
FROM msg m WHERE NOT m.parsed"""


def drain_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Process every message present at start and stop; report read, stored, rejected."""
    events_root, rejects_root = _ingest(spark, folder)
    stored = ingest.read_batches(spark, events_root, ingest.STREAM_EVENT_SCHEMA).agg(F.count(F.lit(1)).alias("n"))
    rejected = ingest.read_batches(spark, rejects_root, ingest.REJECT_SCHEMA).agg(F.count(F.lit(1)).alias("n"))
    both = stored.select(F.col("n").alias("stored"), F.lit(0).cast("bigint").alias("rejected")).unionByName(
        rejected.select(F.lit(0).cast("bigint").alias("stored"), F.col("n").alias("rejected"))
    )
    return both.agg(F.sum("stored").alias("stored"), F.sum("rejected").alias("rejected")).select(
        (F.col("stored") + F.col("rejected")).cast("bigint").alias("read"),
        F.col("stored").cast("bigint").alias("stored"), F.col("rejected").cast("bigint").alias("rejected"),
    )


DRAIN_STREAM_SQL = "WITH " + DECODED_TOPIC_CTE + """
SELECT count(*) AS read, count(*) FILTER (WHERE parsed) AS stored, count(*) FILTER (WHERE NOT parsed) AS rejected
FROM msg"""


def stream_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Stored, rejected and running stored counts after each micro-batch."""
    events_root, rejects_root = _ingest(spark, folder)
    return ingest.progress(
        ingest.read_batches(spark, events_root, ingest.STREAM_EVENT_SCHEMA),
        ingest.read_batches(spark, rejects_root, ingest.REJECT_SCHEMA),
    )


# Records per micro-batch for jobs without the consumer's limit of 500: larger
# batches spend less time on per-batch overhead.
FACT_BATCH_RECORDS = 10_000
# Each micro-batch of facts is compared with the event ids stored before. With a fixed size of
# batches that work would grow with the square of the topic, so long topics come in this many batches.
FACT_BATCHES = 20


def _facts_job(spark: SparkSession, folder: str, root: str, with_kpis: bool = False,
               least_records: int = FACT_BATCH_RECORDS) -> tuple[str, str | None, Callable[[], StreamingQuery]]:
    """Where the facts and the totals go, and a function that starts the job or goes on with it."""
    batch_records = max(least_records, -(-read_table(spark, folder, "topic_messages").count() // FACT_BATCHES))
    topic = _topic(spark, folder, root, min(batch_records, FACT_BATCH_RECORDS))
    facts_path, kpis_root = f"{root}/stream_facts", (f"{root}/kpis" if with_kpis else None)

    def start() -> StreamingQuery:
        records = topic.read_stream_in_order(spark, batch_records)
        return stream_facts.start_stream_facts(spark, records, facts_path, f"{root}/ckpt-facts", kpis_root,
                                               available_now=False, every="0 seconds")

    return facts_path, kpis_root, start


def _facts(spark: SparkSession, folder: str, with_kpis: bool) -> tuple[str, str | None]:
    facts_path, kpis_root, start = _facts_job(spark, folder, new_run_dir(spark, "stream-facts"), with_kpis)
    drain(start())
    return facts_path, kpis_root


def stream_to_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Feed the topic into the stream fact table, once per event id; return it."""
    facts_path, _ = _facts(spark, folder, with_kpis=False)
    return stream_facts.read_stream_facts(spark, facts_path)


STREAM_TO_FACTS_SQL = "WITH " + STREAM_FACTS_CTE + "\nSELECT * FROM stream_facts"


def stream_running_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's order, revenue and state totals after the last micro-batch."""
    _, kpis_root = _facts(spark, folder, with_kpis=True)
    return stream_facts.latest_kpis(spark, kpis_root)


STREAM_RUNNING_KPIS_SQL = "WITH " + STREAM_FACTS_CTE + """
SELECT count(DISTINCT order_id) AS orders,
       CAST(round(sum(CAST(order_value AS DECIMAL(38,10))), 2) AS DOUBLE) AS revenue,
       count(DISTINCT customer_state) AS states
FROM stream_facts WHERE event_type = 'order_placed'"""


def _stop_after_first_batch(query, timeout: float = 300.0) -> None:
    deadline = time.time() + timeout
    while query.isActive and time.time() < deadline:
        progress = query.lastProgress
        if progress is not None and progress.get("batchId", -1) >= 0:
            break
        time.sleep(0.05)
    else:
        if query.isActive:
            query.stop()
            raise TimeoutError(f"no micro-batch finished within {timeout:g} seconds")
    query.stop()


def stream_restart(spark: SparkSession, folder: str, segment_records: int = SEGMENT_RECORDS) -> DataFrame:
    """Stop the ingest and stream-to-facts jobs after their first micro-batches (of
    ``segment_records`` for the ingest), restart both from their checkpoints and finish;
    report rows and distinct keys."""
    root = new_run_dir(spark, "restart")
    shares = _shares(spark, folder, root, segment_records)
    events_root, rejects_root = f"{root}/stream_events", f"{root}/rejects"

    def start_ingest(n: int) -> StreamingQuery:
        return ingest.start_ingest(shares[n].read_stream(spark), events_root, rejects_root, f"{root}/ckpt-{n}",
                                   consumer=n, consumers=len(shares))

    with ingest.quick_checkpoints(spark, root):
        for n in range(len(shares)):
            _stop_after_first_batch(start_ingest(n))
        log.info("stopped with %d events stored",
                 ingest.read_batches(spark, events_root, ingest.STREAM_EVENT_SCHEMA).count())
        _run(*map(start_ingest, range(len(shares))))

    facts_path, _, start_facts = _facts_job(spark, folder, root, least_records=segment_records)
    _stop_after_first_batch(start_facts())
    drain(start_facts())

    events = ingest.read_batches(spark, events_root, ingest.STREAM_EVENT_SCHEMA)
    facts = stream_facts.read_stream_facts(spark, facts_path)
    ev = events.agg(
        F.lit("stream_events").alias("store"), F.count(F.lit(1)).alias("rows"),
        F.count_distinct("kafka_partition", "kafka_offset").alias("distinct_keys"),
    )
    fc = facts.agg(
        F.lit("stream_facts").alias("store"), F.count(F.lit(1)).alias("rows"),
        F.count_distinct("event_id").alias("distinct_keys"),
    )
    return ev.unionByName(fc)


STREAM_RESTART_SQL = "WITH " + STREAM_FACTS_CTE + """
SELECT 'stream_events' AS store, count(*) AS "rows", count(*) AS distinct_keys FROM msg WHERE parsed
UNION ALL SELECT 'stream_facts', count(*), count(DISTINCT event_id) FROM stream_facts"""


def batch_stream_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Order events on the topic against those rebuilt from the order export."""
    decoded = ingest.decode_messages(read_table(spark, folder, "topic_messages"))
    orders = read_table(spark, folder, "shop_orders")
    return audit.batch_stream_reconciliation(orders, decoded)


BATCH_STREAM_RECONCILIATION_SQL = "WITH " + DECODED_TOPIC_CTE + """,
stream AS (SELECT DISTINCT order_id, event_type, occurred_at AS stream_at FROM topic_decoded WHERE parsed),
stream_orders AS (SELECT DISTINCT order_id FROM stream WHERE order_id IS NOT NULL),
batch AS (
  SELECT * FROM (
    SELECT order_id, 'order_placed' AS event_type, order_purchase_timestamp AS batch_at FROM shop_orders
    UNION ALL SELECT order_id, 'order_approved', order_approved_at FROM shop_orders
    UNION ALL SELECT order_id, 'order_shipped', order_delivered_carrier_date FROM shop_orders
    UNION ALL SELECT order_id, 'order_delivered', order_delivered_customer_date FROM shop_orders
  ) WHERE batch_at IS NOT NULL AND order_id IN (SELECT order_id FROM stream_orders)
),
j AS (
  SELECT coalesce(b.order_id, s.order_id) AS order_id, coalesce(b.event_type, s.event_type) AS event_type,
         b.batch_at, s.stream_at, b.order_id IS NOT NULL OR b.event_type IS NOT NULL AS in_batch,
         s.order_id IS NOT NULL OR s.event_type IS NOT NULL OR s.stream_at IS NOT NULL AS in_stream
  FROM batch b FULL OUTER JOIN stream s ON b.order_id = s.order_id AND b.event_type = s.event_type
)
SELECT order_id, event_type, batch_at, stream_at,
       CASE WHEN NOT in_batch THEN 'stream_only' WHEN NOT in_stream THEN 'batch_only' ELSE 'time_differs' END AS status
FROM j WHERE NOT in_batch OR NOT in_stream OR batch_at IS DISTINCT FROM stream_at"""


def late_messages_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Topic messages published after a newer event of the same order."""
    decoded = ingest.decode_messages(read_table(spark, folder, "topic_messages"))
    return audit.late_messages_audit(decoded)


LATE_MESSAGES_AUDIT_SQL = "WITH " + DECODED_TOPIC_CTE + """,
rows AS (
  SELECT d.kafka_partition, d.kafka_offset, decode(m.key) AS k, d.order_id, d.event_type, d.occurred_at
  FROM topic_decoded d JOIN msg m ON d.kafka_partition = m.kafka_partition AND d.kafka_offset = m.kafka_offset
  WHERE d.parsed AND d.occurred_at IS NOT NULL
),
flagged AS (
  SELECT *, max(occurred_at) OVER (PARTITION BY kafka_partition, k ORDER BY kafka_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM rows
)
SELECT kafka_partition, kafka_offset, order_id, event_type, occurred_at, newest_before,
       CAST(trunc((epoch_us(newest_before) - epoch_us(occurred_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM flagged WHERE occurred_at < newest_before"""


def stream_batch_kpi_drift(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's order, revenue and state totals from the batch facts next to
    those from the topic's order events, one row per measure."""
    from orderpulse.operators.metrics import kpi_drift

    stream_side = stream_facts.stream_fact_rows(ingest.decode_messages(read_table(spark, folder, "topic_messages")))
    return kpi_drift(read_table(spark, folder, "served_events"), stream_side)


STREAM_BATCH_KPI_DRIFT_SQL = "WITH " + STREAM_FACTS_CTE + """,
b AS (
  SELECT CAST(count(DISTINCT order_id) AS DOUBLE) AS orders,
         CAST(round(sum(CAST(order_value AS DECIMAL(38,10))), 2) AS DOUBLE) AS revenue,
         CAST(count(DISTINCT customer_state) AS DOUBLE) AS states
  FROM served_events WHERE event_type = 'order_placed'
),
s AS (
  SELECT CAST(count(DISTINCT order_id) AS DOUBLE) AS orders,
         CAST(round(sum(CAST(order_value AS DECIMAL(38,10))), 2) AS DOUBLE) AS revenue,
         CAST(count(DISTINCT customer_state) AS DOUBLE) AS states
  FROM stream_facts WHERE event_type = 'order_placed'
)
SELECT 'orders' AS measure, b.orders AS batch, s.orders AS stream, s.orders - b.orders AS difference FROM b, s
UNION ALL SELECT 'revenue', b.revenue, s.revenue, CAST(CAST(s.revenue AS DECIMAL(38,2)) - CAST(b.revenue AS DECIMAL(38,2)) AS DOUBLE) FROM b, s
UNION ALL SELECT 'states', b.states, s.states, s.states - b.states FROM b, s"""



def stream_order_status(spark: SparkSession, folder: str, batch_records: int = FACT_BATCH_RECORDS) -> DataFrame:
    """Every order's furthest stage and stage times, kept current from the topic."""
    root = new_run_dir(spark, "order-status")
    topic = _topic(spark, folder, root)
    records = topic.read_stream(spark, max(1, batch_records // topic.segment_records))
    _run(status.start_order_status(records, f"{root}/times", f"{root}/ckpt"))
    return status.current_status(spark, f"{root}/times")


STREAM_ORDER_STATUS_SQL = "WITH " + DECODED_TOPIC_CTE + """,
times AS (
  SELECT order_id, min(occurred_at) FILTER (WHERE event_type = 'order_placed') AS placed_at,
         min(occurred_at) FILTER (WHERE event_type = 'order_approved') AS approved_at,
         min(occurred_at) FILTER (WHERE event_type = 'order_shipped') AS shipped_at,
         min(occurred_at) FILTER (WHERE event_type = 'order_delivered') AS delivered_at
  FROM topic_decoded
  WHERE order_id <> '' AND occurred_at IS NOT NULL
    AND event_type IN ('order_placed', 'order_approved', 'order_shipped', 'order_delivered')
  GROUP BY order_id
)
SELECT order_id, CASE WHEN delivered_at IS NOT NULL THEN 'order_delivered' WHEN shipped_at IS NOT NULL THEN 'order_shipped'
                      WHEN approved_at IS NOT NULL THEN 'order_approved' ELSE 'order_placed' END AS stage,
       placed_at, approved_at, shipped_at, delivered_at
FROM times"""


def combined_order_facts(spark: SparkSession, folder: str) -> DataFrame:
    """All order events of both layers, each once: the batch fact, or the stream event where there is none."""
    messages = ingest.decode_messages(read_table(spark, folder, "topic_messages"))
    return combine_layers(read_table(spark, folder, "served_events"), messages)


COMBINED_ORDER_FACTS_SQL = "WITH " + DECODED_TOPIC_CTE + """,
both_layers AS (
  SELECT order_id, event_type, 'batch' AS layer, event_id, occurred_at, customer_id, customer_state, customer_city,
         order_status, order_value, freight_value, item_count, product_category, NULL AS part, NULL AS pos
  FROM served_events
  UNION ALL
  SELECT order_id, event_type, 'stream', event_id, occurred_at, customer_id, customer_state, customer_city,
         order_status, order_value, freight_value, CAST(item_count AS INTEGER), product_category, kafka_partition, kafka_offset
  FROM topic_decoded WHERE parsed AND customer_id <> '' AND (order_value IS NULL OR order_value >= 0)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, event_type
                               ORDER BY layer, part, pos, CASE WHEN layer = 'batch' THEN event_id END) AS place
  FROM both_layers WHERE order_id <> '' AND event_type <> 'review_submitted'
)
SELECT order_id, event_type, layer, event_id, occurred_at, customer_id, customer_state, customer_city, order_status,
       order_value, freight_value, item_count, product_category
FROM ranked WHERE place = 1"""


def stalled_orders(spark: SparkSession, folder: str, days: float = 14, as_of: str = "2023-09-01 00:00:00") -> DataFrame:
    """Undelivered orders without a new event on the topic for more than ``days`` days."""
    root = new_run_dir(spark, "stalled-orders")
    topic = _topic(spark, folder, root)
    records = topic.read_stream(spark, max(1, FACT_BATCH_RECORDS // topic.segment_records))
    _run(status.start_newest_events(records, f"{root}/newest", f"{root}/ckpt"))
    return status.stalled_orders(spark, f"{root}/newest", as_of, days)


STALLED_ORDERS_SQL = "WITH " + DECODED_TOPIC_CTE + """,
used AS (
  SELECT order_id, event_type, occurred_at,
         list_position(['order_placed', 'order_approved', 'order_shipped', 'order_delivered'], event_type) AS rank
  FROM topic_decoded WHERE order_id <> '' AND occurred_at IS NOT NULL
),
newest AS (
  SELECT order_id, arg_max(event_type, (occurred_at, rank)) AS stage, max(occurred_at) AS stage_at
  FROM used WHERE rank > 0 GROUP BY order_id HAVING max(rank) < 4
)
SELECT order_id, stage, stage_at, epoch_us(TIMESTAMP '2023-09-01' - stage_at) / 86400000000.0 AS days_waiting
FROM newest WHERE stage_at < TIMESTAMP '2023-09-01' - INTERVAL 14 DAY"""
