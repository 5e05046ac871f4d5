"""End-to-end jobs and reports over a data folder.

Every public function here takes ``(spark, folder)``: ``folder`` holds the
exports and stores as Parquet tables (``shop_orders``, ``order_items``,
``shoppers``, ``products``, ``order_reviews``, ``event_store``,
``topic_messages``, ``served_events``, ``served_items``). Jobs that write put
their output in a fresh folder under the session's shared checkpoint folder and
return what they wrote, read back. Constants ending in ``_SQL`` state the same
results in plain SQL over those tables, for testing.
"""
