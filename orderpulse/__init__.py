"""orderpulse: order-event analytics on Apache Spark.

The package turns a marketplace's order exports into an event log, checks the
events against data-quality rules, loads them into serving fact tables that are
safe to rerun, streams them through a keyed topic, and answers the dashboard's
revenue, order, category and weekly-trend questions. Every step is a lazy
DataFrame function; I/O lives in ``sources`` and the end-to-end jobs in
``plans``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
