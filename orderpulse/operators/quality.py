"""Data-quality rule sets over stored events.

Five rule sets, kept apart because they differ on purpose:

* ``validate_events`` (load-time check): ids and time present, empty ids pass,
  value not negative, time not in the future;
* ``validate_reviews``: order named, score a whole number 1..5;
* ``gate_order_events`` (serving gate): ids non-empty, value not negative, no
  time check;
* ``gate_reviews``: order id non-empty, score truncated to an integer in 1..5;
* ``gate_items``: orders without items are skipped, items need a product id.

Every rule is a ``Column`` so the filters stay inside code generation, and the
report counts all of them in a single pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from orderpulse.functions.columns import non_empty
from orderpulse.functions.money import ratio
from orderpulse.functions.scores import truncated_score
from orderpulse.operators.decode import is_order_row, is_review_row, is_type, p

STORED_COLUMNS = ("event_id", "event_type", "occurred_at", "ingested_at", "source", "payload")


def _now(now) -> Column:
    if now is None:
        return F.localtimestamp()
    if isinstance(now, (dt.datetime, str)):
        return F.lit(now).cast("timestamp_ntz")
    return now


def event_rule(now=None) -> Column:
    """Load-time order-event rule; ``now`` is the clock (defaults to the query time)."""
    return (
        p("order_id").isNotNull() & p("customer_id").isNotNull() & F.col("occurred_at").isNotNull()
        & (F.col("occurred_at") <= _now(now))
        & (p("order_value").isNull() | (p("order_value") >= 0))
    )


def review_rule() -> Column:
    s = p("score")
    return p("order_id").isNotNull() & s.isNotNull() & (s == F.floor(s)) & s.between(1, 5)


def order_gate() -> Column:
    return non_empty(p("order_id")) & non_empty(p("customer_id")) & (
        p("order_value").isNull() | (p("order_value") >= 0)
    )


def review_gate_score() -> Column:
    return truncated_score(p("score"))


def review_gate() -> Column:
    return non_empty(p("order_id")) & review_gate_score().between(1, 5)


def has_items() -> Column:
    return F.coalesce(F.size(p("items")) > 0, F.lit(False))


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def validate_events(decoded: DataFrame, now=None, counts: Observation | None = None) -> DataFrame:
    """Order rows passing the load-time rule, unchanged, repeats kept.

    ``counts`` takes ``total`` and ``passed`` while the result is being made.
    """
    return _passing(decoded.filter(is_order_row()), event_rule(now), counts)


def validate_reviews(decoded: DataFrame, counts: Observation | None = None) -> DataFrame:
    """Review rows passing the review rule, unchanged, repeats kept; ``counts`` as in ``validate_events``."""
    return _passing(decoded.filter(is_review_row()), review_rule(), counts)


def _passing(rows: DataFrame, rule: Column, counts: Observation | None) -> DataFrame:
    checked = rows.select(*STORED_COLUMNS, _true(rule).alias("_passed"))
    if counts is not None:
        checked = checked.observe(counts, F.count(F.lit(1)).alias("total"), F.count_if("_passed").alias("passed"))
    return checked.filter("_passed").drop("_passed")


def gate_order_events(decoded: DataFrame) -> DataFrame:
    """``event_id, event_type, ingested_at, passed`` for every order row."""
    return decoded.filter(is_order_row()).select(
        "event_id", "event_type", "ingested_at", _true(order_gate()).alias("passed")
    )


def gate_reviews(decoded: DataFrame) -> DataFrame:
    """``event_id, ingested_at, score, passed`` for every review row."""
    return decoded.filter(is_review_row()).select(
        "event_id", "ingested_at", review_gate_score().alias("score"), _true(review_gate()).alias("passed")
    )


def gate_items(decoded: DataFrame) -> DataFrame:
    """One row per item of each ``order_placed`` row (1-based position, product id,
    passed); an order without items gives one row with NULLs and passed false."""
    items = F.when(has_items(), p("items"))
    exploded = decoded.filter(is_type("order_placed")).select(
        "event_id", F.posexplode_outer(items).alias("pos", "item")
    )
    return exploded.select(
        "event_id",
        (F.col("pos") + 1).cast("int").alias("item_position"),
        F.col("item.product_id").alias("product_id"),
        _true(non_empty(F.col("item.product_id"))).alias("passed"),
    )


CHECKS = ("validate_events", "validate_reviews", "gate_order_events", "gate_reviews", "gate_items")


def quality_report(decoded: DataFrame, now=None) -> DataFrame:
    """``check, total, passed, dropped, dropped_pct`` for each rule set, in one pass.

    ``dropped_pct`` is 100 * dropped / total rounded half-up to one place, NULL
    when the check saw no rows.
    """
    order, review, placed = is_order_row(), is_review_row(), is_type("order_placed")
    rules = {
        "validate_events": (order, event_rule(now)),
        "validate_reviews": (review, review_rule()),
        "gate_order_events": (order, order_gate()),
        "gate_reviews": (review, review_gate()),
        "gate_items": (placed, has_items()),
    }
    aggs = []
    for name, (scope, rule) in rules.items():
        aggs.append(F.count_if(_true(scope)).alias(f"{name}__total"))
        aggs.append(F.count_if(_true(scope) & _true(rule)).alias(f"{name}__passed"))
    totals = decoded.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(n).alias("check"), F.col(f"{n}__total").alias("total"), F.col(f"{n}__passed").alias("passed"))
        for n in rules
    ])
    report = totals.select(F.inline(rows))
    dropped = F.col("total") - F.col("passed")
    pct = ratio(dropped, F.col("total"), 1, scale=100)
    return report.select(
        "check", F.col("total").cast("bigint").alias("total"), F.col("passed").cast("bigint").alias("passed"),
        dropped.cast("bigint").alias("dropped"), pct.alias("dropped_pct"),
    )
