"""Decoding rules for JSON payloads, topic messages and CSV exports."""

import datetime as dt
import json
import os

from orderpulse.functions.json_codec import decode_topic_value
from orderpulse.operators import quality
from orderpulse.operators.decode import decode_stored, p
from orderpulse.sources.exports import read_exports_csv

NOW = dt.datetime(2018, 1, 1)


def stored(spark, rows):
    """Made-up stored events: (event_id, event_type, payload text)."""
    data = [(eid, et, NOW, NOW, "batch", payload) for eid, et, payload in rows]
    df = spark.createDataFrame(
        data, "event_id string, event_type string, occurred_at timestamp_ntz, ingested_at timestamp_ntz, "
              "source string, payload string")
    return decode_stored(df)


def test_empty_id_passes_load_rule_but_not_serving_gate(spark):
    d = stored(spark, [("e", "order_placed", '{"order_id":"","customer_id":"c1"}')])
    assert quality.validate_events(d, NOW).count() == 1
    assert quality.gate_order_events(d).first()["passed"] is False


def test_malformed_and_wrong_types(spark):
    d = stored(spark, [
        ("m", "order_placed", "{bad"),
        ("n", "order_placed", '[1, 2]'),
        ("w", "order_placed", '{"order_id":"o1","order_value":"x","item_count":2}'),
    ])
    rows = {r["event_id"]: r for r in d.select("event_id", "p.*").collect()}
    assert rows["m"]["malformed"] and rows["m"]["order_id"] is None
    assert rows["n"]["malformed"]
    assert not rows["w"]["malformed"]
    assert (rows["w"]["order_id"], rows["w"]["order_value"], rows["w"]["item_count"]) == ("o1", None, 2)


def test_bare_nan_is_null(spark):
    # A made-up message with the bare NaN an earlier producer wrote for unknown customers.
    value = ('{"event_id":"stream-o1-order_placed","event_type":"order_placed","occurred_at":"2017-11-24 10:00:00",'
             '"ingested_at":"2018-01-01 00:00:00.5","source":"stream",'
             '"payload":{"order_id":"o1","customer_id":NaN,"customer_state":NaN,"order_value":NaN}}')
    df = spark.createDataFrame([(bytearray(value.encode()),), (bytearray(b"{bad"),)], "value binary")
    rows = decode_topic_value(df).select("d.*").collect()
    good, bad = rows
    assert good["parsed"] and good["customer_state"] is None and good["customer_id"] is None
    assert good["order_value"] is None and good["order_id"] == "o1"
    assert good["ingested_at"] == dt.datetime(2018, 1, 1, 0, 0, 0, 500000)
    assert not bad["parsed"] and bad["event_id"] is None


def test_empty_input_report(spark):
    d = stored(spark, [])
    report = {r["check"]: r for r in quality.quality_report(d, NOW).collect()}
    assert all(r["total"] == 0 and r["dropped_pct"] is None for r in report.values())


def test_csv_exports_keep_quoted_newlines_and_null_bad_times(spark, scratch):
    files = {
        # Made-up export rows; the review comment holds a line break and quotes.
        "orders": "order_id,customer_id,order_status,order_purchase_timestamp,extra\n"
                  "o1,c1,delivered,2017-11-24 10:00:00,x\n",
        "order_items": "order_item_id,order_id,product_id,price,freight_value\n1,o1,p1,10.5,1.25\n",
        "customers": "customer_state,customer_id,customer_city\nSP,c1,são paulo\n",
        "products": "product_id,product_category_name\np1,beauty\n",
        "reviews": 'review_id,order_id,review_score,review_comment_message,review_creation_date\n'
                   'r1,o1,5,"line one\nline ""two""",2017-12-02 00:00:00\n'
                   'r2,o1,4,fine,junk\n',
    }
    paths = {}
    for name, text in files.items():
        path = os.path.join(scratch, f"{name}.csv")
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
        paths[name] = path
    ex = read_exports_csv(spark, paths)
    reviews = {r["review_id"]: r for r in ex.reviews.collect()}
    assert len(reviews) == 2
    assert reviews["r1"]["review_comment_message"] == 'line one\nline "two"'
    assert reviews["r1"]["review_creation_date"] == dt.datetime(2017, 12, 2)
    assert reviews["r2"]["review_creation_date"] is None
    item = ex.order_items.first()
    assert (item["order_id"], item["order_item_id"], item["price"]) == ("o1", 1, 10.5)
    assert ex.customers.first()["customer_state"] == "SP"
