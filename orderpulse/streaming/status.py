"""Where every order stands, kept current from the topic.

Each micro-batch writes the earliest time of each stage per order that it saw. The
status of an order is the minimum over those rows: minimums can be merged in any
order and more than once, so late, resent and replayed messages need no watermark
and no state between micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderpulse import schemas as sc
from orderpulse.functions.columns import non_empty
from orderpulse.functions.times import micros_between
from orderpulse.streaming.ingest import decode_messages, read_batches, write_batch

# Column that holds each stage's time, in the order in which the stages follow each other.
STAGE_COLUMNS = {event_type: event_type.replace("order_", "") + "_at" for event_type, _ in sc.STAGES}
TIMES_SCHEMA = "order_id string, " + ", ".join(f"{c} timestamp_ntz" for c in STAGE_COLUMNS.values())


def _stage_events(decoded: DataFrame) -> DataFrame:
    return decoded.filter(
        non_empty("order_id") & F.col("event_type").isin(*STAGE_COLUMNS) & F.col("occurred_at").isNotNull()
    )


def stage_times(decoded: DataFrame) -> DataFrame:
    """``order_id`` and the earliest time of each stage among decoded messages."""
    used = _stage_events(decoded)
    earliest = [F.min(F.when(F.col("event_type") == t, F.col("occurred_at"))).alias(c) for t, c in STAGE_COLUMNS.items()]
    return used.groupBy("order_id").agg(*earliest)


def _furthest_stage() -> Column:
    furthest_first = reversed(STAGE_COLUMNS.items())
    return F.coalesce(*[F.when(F.col(c).isNotNull(), F.lit(t)) for t, c in furthest_first])


def current_status(spark: SparkSession, times_root: str) -> DataFrame:
    """``order_id, stage`` and the stage times, from all micro-batches written so far."""
    batches = read_batches(spark, times_root, TIMES_SCHEMA)
    merged = batches.groupBy("order_id").agg(*[F.min(c).alias(c) for c in STAGE_COLUMNS.values()])
    return merged.select("order_id", _furthest_stage().alias("stage"), *STAGE_COLUMNS.values())


def start_order_status(records: DataFrame, times_root: str, checkpoint: str) -> StreamingQuery:
    """Process every record present at the start, micro-batch by micro-batch, and stop."""

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(stage_times(decode_messages(batch)), times_root, batch_id)

    return records.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


NEWEST_SCHEMA = "order_id string, newest struct<occurred_at: timestamp_ntz, rank: int, stage: string>, delivered boolean"


def newest_events(decoded: DataFrame) -> DataFrame:
    """``order_id``, its newest event among decoded messages (later stages win ties), and whether it was delivered."""
    used = _stage_events(decoded)
    rank = F.array_position(F.array(*map(F.lit, STAGE_COLUMNS)), F.col("event_type")).cast("int")
    return used.groupBy("order_id").agg(
        F.max(F.struct("occurred_at", rank.alias("rank"), F.col("event_type").alias("stage"))).alias("newest"),
        F.max(F.col("event_type") == "order_delivered").alias("delivered"),
    )


def start_newest_events(records: DataFrame, newest_root: str, checkpoint: str) -> StreamingQuery:
    """Note every order's newest event, micro-batch by micro-batch, for all records present at the start."""

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(newest_events(decode_messages(batch)), newest_root, batch_id)

    return records.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def stalled_orders(spark: SparkSession, newest_root: str, as_of: str, days: float = 14) -> DataFrame:
    """``order_id, stage, stage_at, days_waiting`` of undelivered orders without news for more than ``days`` days.

    Maximums merge like minimums do, so the list follows the micro-batches written so far: an
    order leaves it as soon as a newer event is in.
    """
    merged = read_batches(spark, newest_root, NEWEST_SCHEMA).groupBy("order_id").agg(F.max("newest").alias("newest"), F.max("delivered").alias("delivered"))
    waited = micros_between(F.col("newest.occurred_at"), F.lit(as_of).cast("timestamp_ntz")) / F.lit(86_400_000_000.0)
    rows = merged.where(~F.col("delivered")).select("order_id", "newest.stage", F.col("newest.occurred_at").alias("stage_at"), waited.alias("days_waiting"))
    return rows.where(F.col("days_waiting") > days)
