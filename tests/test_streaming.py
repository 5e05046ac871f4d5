"""Streaming recovery: redelivery, restart from a checkpoint, bounded batches."""

import datetime as dt

import pytest

from orderpulse import schemas as sc
from orderpulse.plans import stream
from orderpulse.streaming import ingest


def message(order_id: str, event_type: str) -> bytes:
    # A made-up order event as the stream layer publishes it.
    return (
        f'{{"event_id":"stream-{order_id}-{event_type}","event_type":"{event_type}",'
        f'"occurred_at":"2017-11-24 10:00:00","ingested_at":"2018-01-01 00:00:00","source":"stream",'
        f'"payload":{{"order_id":"{order_id}","customer_id":"c1","customer_state":"SP","order_value":10.5}}}}'
    ).encode()


def records(spark, rows):
    ts = dt.datetime(2018, 1, 1)
    data = [(bytearray(k.encode()), bytearray(v), "order-events", part, off, ts, 0) for k, v, part, off in rows]
    return spark.createDataFrame(data, sc.TOPIC_RECORD)


def test_replayed_batch_overwrites_its_own_output(spark, scratch):
    batch = records(spark, [("o1", message("o1", "order_placed"), 1, 7)])
    run = ingest.ingest_batch(f"{scratch}/ev", f"{scratch}/rej")
    run(batch, 0)
    run(batch, 0)
    assert ingest.read_batches(spark, f"{scratch}/ev", ingest.STREAM_EVENT_SCHEMA).count() == 1


def test_restart_stops_before_the_end(spark, small, caplog):
    from oracle import compare

    with caplog.at_level("INFO", logger="orderpulse.plans.stream"):
        found = stream.stream_restart(spark, small, segment_records=20)
    ok, message = compare(found, small, stream.STREAM_RESTART_SQL)
    assert ok, message
    (halfway,) = [r.args[0] for r in caplog.records if r.msg.startswith("stopped with")]
    assert 0 < halfway < found.filter("store = 'stream_events'").first()["rows"]


def made_up_topic(spark, folder):
    """Messages of two partitions, every 100th of them broken; returns their places."""
    places = [(p, o) for p in (0, 1) for o in range(4500)]
    rows = [(f"o{p}-{o}", b"{bad" if o % 100 == 0 else message(f"o{p}-{o}", "order_placed"), p, o) for p, o in places]
    records(spark, rows).write.parquet(f"{folder}/topic_messages.parquet")
    return places


def test_rejects_of_all_consumers_are_kept(spark, scratch):
    places = made_up_topic(spark, scratch)
    bad = stream.quarantine_messages(spark, scratch).select("kafka_partition", "kafka_offset").collect()
    assert sorted(map(tuple, bad)) == [(p, o) for p, o in places if o % 100 == 0]


def test_every_record_is_delivered_once(spark, scratch):
    places = made_up_topic(spark, scratch)
    assert sorted(map(tuple, stream.read_topic(spark, scratch).select("partition", "offset").collect())) == places


def test_events_of_all_consumers_are_stored_once(spark, scratch):
    places = made_up_topic(spark, scratch)
    stored = stream.stream_ingest(spark, scratch).select("kafka_partition", "kafka_offset").collect()
    assert sorted(map(tuple, stored)) == [(p, o) for p, o in places if o % 100]


def test_progress_counts_the_batches_of_all_consumers(spark, scratch):
    made_up_topic(spark, scratch)
    steps = sorted(stream.stream_progress(spark, scratch).collect())
    assert max(s["read"] for s in steps) <= 500 and sum(s["read"] for s in steps) == 9000
    assert steps[-1]["running_stored"] == 8910


@pytest.fixture
def decoded_plans(monkeypatch):
    """One entry for each time that the plan of decoding is built."""
    built, decode = [], ingest.decode_messages
    monkeypatch.setattr(ingest, "decode_messages", lambda records: built.append(records.isStreaming) or decode(records))
    return built


def test_rejects_come_from_one_plan_for_each_consumer(spark, scratch, decoded_plans):
    made_up_topic(spark, scratch)
    assert stream.quarantine_messages(spark, scratch).count() == 90
    assert decoded_plans == [True, True]


def test_events_come_from_one_plan_for_each_consumer(spark, scratch, decoded_plans):
    made_up_topic(spark, scratch)
    assert stream.stream_ingest(spark, scratch).count() == 8910
    assert decoded_plans == [True, True]


def test_progress_comes_from_one_plan_for_each_consumer(spark, scratch, decoded_plans):
    made_up_topic(spark, scratch)
    assert sum(step.read for step in stream.stream_progress(spark, scratch).collect()) == 9000
    assert decoded_plans == [True, True]


def test_ingest_checkpoints_are_quick_on_local_files(spark, scratch, monkeypatch):
    made_up_topic(spark, scratch)
    seen, run = [], stream._run
    monkeypatch.setattr(stream, "_run", lambda *queries: seen.append(spark.conf.get(ingest.CHECKPOINT_FILES, None)) or run(*queries))
    assert stream.stream_ingest(spark, scratch).count() == 8910
    assert seen == [ingest.RENAMED_BY_FILE_SYSTEM]
    assert spark.conf.get(ingest.CHECKPOINT_FILES, None) is None


def test_a_chosen_way_to_write_checkpoints_stays(spark, scratch):
    spark.conf.set(ingest.CHECKPOINT_FILES, "chosen")
    try:
        with ingest.quick_checkpoints(spark, scratch):
            assert spark.conf.get(ingest.CHECKPOINT_FILES) == "chosen"
        assert spark.conf.get(ingest.CHECKPOINT_FILES) == "chosen"
    finally:
        spark.conf.unset(ingest.CHECKPOINT_FILES)
