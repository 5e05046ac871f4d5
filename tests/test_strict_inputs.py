"""Values that only look like JSON objects or times, table keys, missing states, and bulk writes."""

import datetime as dt
import json
import os
import uuid

from pyspark.sql import functions as F

from orderpulse.functions.json_codec import decode_payload, decode_topic_value
from orderpulse.functions.times import parse_time_text
from orderpulse.operators.metrics import customer_repeat_rate
from orderpulse.sources.document_store import bulk_write
from orderpulse.sources.fact_tables import create_facts, seed_fact_table, table_key


def test_only_complete_json_objects_are_taken(spark):
    # Made-up values, most of them broken on purpose.
    good = ['{"a":1}', ' {"a":{"b":[1,2]}}\n', "{}", '{"order_id":"}{"}']
    bad = ['{"a":1}{"b":2}', '{"a":1} junk}', "{'a':'b'}", "[1]", '{"a":1},{"b":2}', '{"a":1', "null", "", "7", '{"a":1}]', None]
    rows = spark.createDataFrame([(v,) for v in good + bad], "payload string")
    stored = [not r[0] for r in decode_payload(rows).select("p.malformed").collect()]
    sent = [r[0] for r in decode_topic_value(rows.select(F.col("payload").cast("binary").alias("value"))).select("d.parsed").collect()]
    assert stored == sent == [True] * len(good) + [False] * len(bad)


def test_text_fields_take_only_text(spark):
    values = ['"o1"', "123", "true", '{"x":1}', "NaN", '"NaN"', "null"]
    rows = spark.createDataFrame([(f'{{"order_id":{v}}}',) for v in values], "payload string")
    assert [r[0] for r in decode_payload(rows).select("p.order_id").collect()] == ["o1", None, None, None, None, "NaN", None]


def test_time_text_ends_with_the_time(spark):
    rows = spark.createDataFrame([("2017-12-02",), ("2017-12-02\n",), ("2017-12-02 10:00:00\n",)], "t string")
    assert [r[0] for r in rows.select(parse_time_text("t")).collect()] == [dt.datetime(2017, 12, 2), None, None]


def test_keys_are_recorded_for_adopted_tables(spark, scratch, small):
    root = f"{scratch}/facts"
    seed_fact_table(spark, root, "fct_events", spark.read.parquet(f"{small}/served_events.parquet"))
    assert "fct_events" not in create_facts(spark, root)
    assert table_key(spark, root, "fct_events") == ["event_id"]
    assert table_key(spark, root, "fct_order_items") == ["order_id", "product_id", "order_item_id"]


def test_people_without_a_state_can_repeat(spark):
    day = dt.datetime(2022, 1, 1)
    located = spark.createDataFrame(
        [("o1", "c1", None, day), ("o2", "c1", None, day + dt.timedelta(days=10))],
        "order_id string, customer_id string, customer_state string, order_purchase_timestamp timestamp_ntz",
    )
    people = spark.createDataFrame([("c1", "u1")], "customer_id string, customer_unique_id string")
    row = customer_repeat_rate(located, people).first()
    assert (row.people, row.repeat_people, row.avg_days_to_second) == (1, 1, 10.0)


def test_bulk_write_in_batches(spark, scratch):
    class Client:
        """Notes each batch in a file and rejects documents whose number ends in 7."""

        def insert_many(self, documents, writer):
            with open(os.path.join(scratch, f"{uuid.uuid4()}.json"), "w") as out:
                json.dump(len(documents), out)
            return sum(d["id"] % 10 != 7 for d in documents)

        def close(self):
            pass

    row = bulk_write(spark.range(0, 2500, 1, 1), Client).first()
    sizes = sorted(json.load(open(os.path.join(scratch, f))) for f in os.listdir(scratch))
    assert sizes == [500, 1000, 1000]
    assert (row.total, row.inserted, row.failed) == (2500, 2250, 250)
