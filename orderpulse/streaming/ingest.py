"""Topic ingest: decode each micro-batch, store parseable events, set aside the rest.

Each micro-batch is written to its own ``batch_id=N`` folder with overwrite, so a
batch that is replayed after a stop (Spark re-runs the last planned batch with
the same offsets) replaces its own output instead of adding to it: every message
is stored exactly once, and progress is committed only after the write.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderpulse.functions.json_codec import decode_topic_value
from orderpulse.sources.paths import exists, is_local

log = logging.getLogger(__name__)

DECODED_FIELDS = (
    "event_id", "event_type", "occurred_at", "ingested_at", "source", "order_id", "customer_id",
    "customer_state", "customer_city", "order_status", "order_value", "freight_value", "item_count",
    "product_category",
)


def decode_messages(records: DataFrame) -> DataFrame:
    """Every record decoded: ``kafka_partition, kafka_offset, parsed`` and the event
    fields (all NULL when the value is not one JSON object)."""
    decoded = decode_topic_value(
        records.select(
            F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"), "key", "value"
        ),
        "value", "d",
    )
    return decoded.select(
        "kafka_partition", "kafka_offset", "key", "value", "d.parsed", *[f"d.{c}" for c in DECODED_FIELDS]
    )


def stream_event_rows(decoded: DataFrame) -> DataFrame:
    """Parseable messages as stored stream events, tagged with offset and partition."""
    return decoded.filter("parsed").drop("parsed", "key", "value")


def reject_rows(decoded: DataFrame) -> DataFrame:
    """Unparseable messages with their position, for replay or repair."""
    return decoded.filter(~F.col("parsed")).select(
        "kafka_partition", "kafka_offset",
        F.col("key").cast("string").alias("key_text"), F.col("value").cast("string").alias("raw_value"),
    )


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    # The stream's checkpoint tells which batches are complete, so no marker file is needed.
    unmarked = df.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    unmarked.parquet(f"{root.rstrip('/')}/batch_id={batch_id}")


def store_decoded(events_root: str, rejects_root: str, consumer: int = 0, consumers: int = 1):
    """A ``foreachBatch`` function writing events and rejects of one micro-batch of decoded messages.

    Where several ``consumers`` feed the same tables, their micro-batches are numbered in turn,
    so that none replaces another's. ``consumer`` counts from 0.
    Rows written are counted while each write runs and logged with running
    totals, so progress is visible during the ingest.
    """
    totals = {"stored": 0, "rejected": 0}
    counted = F.count_if(F.col("parsed")).alias("stored"), F.count_if(~F.col("parsed")).alias("rejected")

    def run(decoded: DataFrame, batch_id: int) -> None:
        batch_id = batch_id * consumers + consumer
        # A micro-batch is one bounded topic segment. The events write also
        # counts the rejects, and the rejects are written (reading the segment
        # again, cheaper than caching it) only when there are any.
        counts = Observation(f"ingest_{batch_id}")
        write_batch(stream_event_rows(decoded.observe(counts, *counted)), events_root, batch_id)
        got = counts.get
        if got.get("rejected", 0):
            write_batch(reject_rows(decoded), rejects_root, batch_id)
        totals["stored"] += int(got.get("stored", 0))
        totals["rejected"] += int(got.get("rejected", 0))
        log.info("batch %d: stored so far %d, rejected so far %d", batch_id, totals["stored"], totals["rejected"])

    return run


def ingest_batch(events_root: str, rejects_root: str, consumer: int = 0, consumers: int = 1):
    """Like ``store_decoded``, for micro-batches of topic records."""
    store = store_decoded(events_root, rejects_root, consumer, consumers)

    def run(batch: DataFrame, batch_id: int) -> None:
        store(decode_messages(batch), batch_id)

    return run


CHECKPOINT_FILES = "spark.sql.streaming.checkpointFileManagerClass"
RENAMED_BY_FILE_SYSTEM = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@contextmanager
def quick_checkpoints(spark: SparkSession, root: str) -> Iterator[None]:
    """Let streams that start and run inside this block commit small micro-batches faster under a local ``root``.

    By default, Spark renames checkpoint files in a way that starts about 30 processes for each micro-batch
    on a local file system. The other way is as safe there; elsewhere, and where a session has
    chosen for itself, nothing changes.
    """
    if spark.conf.get(CHECKPOINT_FILES, None) is not None or not is_local(spark, root):
        yield
        return
    spark.conf.set(CHECKPOINT_FILES, RENAMED_BY_FILE_SYSTEM)
    try:
        yield
    finally:
        spark.conf.unset(CHECKPOINT_FILES)


def start_ingest(records: DataFrame, events_root: str, rejects_root: str, checkpoint: str,
                 available_now: bool = True, name: str | None = None, consumer: int = 0, consumers: int = 1) -> StreamingQuery:
    """Start the ingest over a streaming DataFrame of topic records (see ``store_decoded`` for several consumers).

    With ``available_now`` the query processes every record present at its start
    (the last partial micro-batch included) and stops by itself.
    """
    # Decoding is part of the stream's own plan: it is built once, not again for each micro-batch.
    writer = decode_messages(records).writeStream.foreachBatch(
        store_decoded(events_root, rejects_root, consumer, consumers)
    ).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


STREAM_EVENT_SCHEMA = (
    "event_id string, event_type string, occurred_at timestamp_ntz, ingested_at timestamp_ntz, "
    "source string, order_id string, customer_id string, customer_state string, customer_city string, "
    "order_status string, order_value double, freight_value double, item_count bigint, "
    "product_category string, kafka_offset bigint, kafka_partition int, batch_id bigint"
)
REJECT_SCHEMA = "kafka_partition int, kafka_offset bigint, key_text string, raw_value string, batch_id bigint"


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """A micro-batch table written by ``write_batch``, with ``batch_id`` as a column;
    empty when no batch has been written yet."""
    if not exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root)


def progress(events: DataFrame, rejects: DataFrame) -> DataFrame:
    """``batch_id, stored, rejected, read, running_stored`` per micro-batch.

    The per-batch table has one row per micro-batch, so the running sum over it
    is small.
    """
    stored = events.groupBy("batch_id").agg(F.count(F.lit(1)).alias("stored"))
    rejected = rejects.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rejected"))
    per_batch = stored.join(rejected, "batch_id", "full_outer").select(
        "batch_id", F.coalesce("stored", F.lit(0)).alias("stored"), F.coalesce("rejected", F.lit(0)).alias("rejected")
    )
    running = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.select(
        F.col("batch_id").cast("bigint").alias("batch_id"), F.col("stored").cast("bigint").alias("stored"),
        F.col("rejected").cast("bigint").alias("rejected"),
        (F.col("stored") + F.col("rejected")).cast("bigint").alias("read"),
        F.sum("stored").over(running).cast("bigint").alias("running_stored"),
    )
