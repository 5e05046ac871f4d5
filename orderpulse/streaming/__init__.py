"""Structured Streaming jobs over the order-event topic: ingest into the stream
event store with a rejects table, and feed the stream fact table and running
dashboard totals."""
