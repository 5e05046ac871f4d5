"""Repair of a stored event log: one row per event, scores under one key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.columns import non_empty
from orderpulse.operators.decode import decode_stored, p

def current_score() -> Column:
    """The decoded payload's ``review_score``, or its ``col4`` where that is absent or 0."""
    return F.coalesce(F.when(p("review_score") != 0, p("review_score")), p("col4"))


def names_an_order() -> Column:
    """True for events whose payload is a JSON object with an order id."""
    return F.coalesce(~p("malformed") & non_empty(p("order_id")), F.lit(False))


def _without_scores(payload: Column) -> Column:
    """The payload text without its score keys and bare ``NaN`` values; all other fields stay."""
    fields = F.from_json(payload, "map<string,variant>", {"allowNonNumericNumbers": "true"})
    bare_nan = lambda v: (F.schema_of_variant(v) == "DOUBLE") & F.isnan(F.try_variant_get(v, "$", "double"))
    keep = lambda name, v: ~name.isin("review_score", "col4") & ~F.coalesce(bare_nan(v), F.lit(False))
    return F.to_json(F.map_filter(fields, keep))


def repaired_events(stored: DataFrame) -> DataFrame:
    """One row per event, with ``copies``: how many stored rows it had.

    Rows are copies when type, time, order id and review id are equal. The copy loaded
    first (then the smallest id, then the smallest payload text) is kept, with its score
    as ``review_score``. The kept copy is a minimum, so a much repeated event is combined
    before the shuffle.
    """
    score = current_score()
    rows = decode_stored(stored).filter(names_an_order()).select(
        "event_type", "occurred_at", p("order_id").alias("order_id"), p("review_id").alias("review_id"),
        F.struct("ingested_at", "event_id", "payload", "source", score.alias("score")).alias("copy"),
    )
    kept = rows.groupBy("event_type", "occurred_at", "order_id", "review_id").agg(
        F.min("copy").alias("copy"), F.count(F.lit(1)).alias("copies")
    )
    parts = kept.select("*", _without_scores(F.col("copy.payload")).alias("rest"))
    # Every kept payload names its order, so there is always a field before the score.
    scored = F.concat(F.regexp_replace("rest", r"\}$", ',"review_score":'), F.col("copy.score").cast("string"), F.lit("}"))
    return parts.select(
        "copy.event_id", "event_type", "occurred_at", "copy.ingested_at", "copy.source",
        F.coalesce(scored, "rest").alias("payload"), "copies",
    )


def rejected_events(stored: DataFrame) -> DataFrame:
    """Stored rows that name no order, as they are."""
    return decode_stored(stored).filter(~names_an_order()).drop("p")
