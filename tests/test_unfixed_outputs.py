"""Queries whose ids or publish times are not fixed: everything else about their
rows is compared with SQL, and the free parts are checked for their promises."""

import json
from orderpulse.plans import  stream
from orderpulse.plans.sql_common import ORDERS_WITH_CUSTOMER_CTE, STAGES_UNION, VALID_REVIEW_TIME

LIFECYCLE_WITHOUT_IDS_SQL = "WITH " + ORDERS_WITH_CUSTOMER_CTE + f""",
ev AS ({STAGES_UNION.format(cols='*', src='located')})
SELECT event_type, occurred_at, 'batch' AS source, order_id, customer_id, customer_state, customer_city, order_status
FROM ev"""

REVIEWS_WITHOUT_IDS_SQL = "WITH " + ORDERS_WITH_CUSTOMER_CTE + f"""
SELECT 'review_submitted' AS event_type, CAST(r.review_creation_date AS TIMESTAMP) AS occurred_at, 'batch' AS source,
       r.order_id, l.customer_id, l.customer_state, r.review_score, r.review_id
FROM order_reviews r LEFT JOIN located l ON r.order_id = l.order_id AND r.order_id <> ''
WHERE {VALID_REVIEW_TIME}"""


def test_approx_orders_within_bound(spark, small, odd):
    from orderpulse.plans import dashboard

    for folder in (small, odd):
        exact = dashboard.total_orders(spark, folder).first()[0]
        approx = dashboard.approx_total_orders(spark, folder).first()[0]
        assert abs(approx - exact) <= 0.05 * exact


def test_stream_progress_adds_up(spark, small):
    progress = stream.stream_progress(spark, small).orderBy("batch_id").collect()
    assert progress[-1]["running_stored"] == sum(r["stored"] for r in progress)
    assert all(r["read"] <= 500 for r in progress)
    drained = stream.drain_stream(spark, small).first()
    assert drained["stored"] == progress[-1]["running_stored"]
    assert drained["read"] == sum(r["read"] for r in progress)
