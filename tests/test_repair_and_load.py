"""Repairing a repaired store changes nothing, and the batch load takes CSV files and empty exports."""

import json

from pyspark.sql import functions as F

from orderpulse.operators.repair import rejected_events, repaired_events
from orderpulse.sources.exports import read_export_csv

STORED = "event_id string, event_type string, occurred_at timestamp_ntz, ingested_at timestamp_ntz, source string, payload string"


def test_repair_keeps_other_fields_and_is_stable(spark):
    at = lambda d: F.lit(f"2022-01-0{d} 00:00:00").cast("timestamp_ntz")
    # Made-up events: a first load's score, its rerun, a broken payload and one without an order.
    payloads = [
        ("b", 2, '{"order_id":"o","review_id":"r","review_score":0,"col4":4}'),
        ("a", 1, '{"order_id":"o","review_id":"r","col4":5,"extra":{"x":[1,null]},"customer_state":NaN}'),
        ("c", 1, '{"order_id":'), ("d", 1, '{"order_id":""}'),
    ]
    stored = None
    for event_id, day, payload in payloads:
        row = spark.range(1).select(F.lit(event_id).alias("event_id"), F.lit("review_submitted").alias("event_type"),
                                    at(1).alias("occurred_at"), at(day).alias("ingested_at"), F.lit("batch").alias("source"),
                                    F.lit(payload).alias("payload"))
        stored = row if stored is None else stored.unionByName(row)
    repaired = repaired_events(stored)
    (only,) = repaired.collect()
    assert (only.event_id, only.copies) == ("a", 2)
    assert json.loads(only.payload) == {"order_id": "o", "review_id": "r", "review_score": 5, "extra": {"x": [1, None]}}
    assert sorted(r.event_id for r in rejected_events(stored).collect()) == ["c", "d"]
    (again,) = repaired_events(repaired.drop("copies")).collect()
    assert again[:6] == only[:6]


def test_csv_export_tells_empty_text_from_null(spark, scratch):
    path = f"{scratch}/customers.csv"
    with open(path, "w") as out:
        out.write('customer_id,customer_city,customer_state\na," x ",""\nb,"say ""hi"", ok",\n"",,SP\n')
    rows = {tuple(r) for r in read_export_csv(spark, path, "customers").collect()}
    assert rows == {("a", " x ", ""), ("b", 'say "hi", ok', None), ("", None, "SP")}
