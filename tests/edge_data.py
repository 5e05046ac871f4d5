"""A small hand-made set of exports with one of each awkward case.

All rows are made up for the tests. o1 has the full lifecycle; o2 skips a stage
and repeats an item line; o3 has no items; o4 has an unknown customer, tied
times, an unknown and a NULL product and only NULL freight; o5 has no customer
id; o6 a negative value; o7 a zero value and a future date; the item of o8 has
no order. Reviews include a repeated id, scores 0, 6 and NULL, an unknown and a
NULL order, and a missing creation time.
"""

import datetime as dt

from pyspark.sql import functions as F

from orderpulse import schemas as sc
from orderpulse.sources.exports import Exports

T = dt.datetime.fromisoformat
CLOCK = "2018-01-01 00:00:00"

ORDERS = [
    ("o1", "c1", "delivered", T("2017-11-24 10:00:00"), T("2017-11-24 11:00:00"), T("2017-11-27 09:00:00"), T("2017-12-01 15:00:00")),
    ("o2", "c2", "shipped", T("2017-11-26 23:59:59"), None, T("2017-11-28 08:00:00"), None),
    ("o3", "c1", "canceled", T("2017-11-27 00:00:00"), None, None, None),
    ("o4", "c9", "approved", T("2017-11-28 12:00:00"), T("2017-11-28 12:00:00"), None, None),
    ("o5", None, "created", T("2017-11-29 08:00:00"), None, None, None),
    ("o6", "c2", "created", T("2017-11-30 08:00:00"), None, None, None),
    ("o7", "c1", "created", T("2099-01-01 00:00:00"), None, None, None),
]
ITEMS = [
    ("o1", 1, "p3", 10.00, 1.00), ("o1", 2, "p2", 20.50, 2.25), ("o1", 3, "p1", 30.25, 3.00),
    ("o2", 1, "p1", 100.00, 10.00), ("o2", 1, "p1", 100.00, 10.00),
    ("o4", 1, "p9", 5.00, None), ("o4", 2, None, 7.00, None),
    ("o5", 1, "p2", 8.00, 1.00), ("o6", 1, "p2", -5.00, 1.00), ("o7", 1, "p1", 0.00, 0.00), ("o8", 1, "p1", 9.00, 1.00),
]
CUSTOMERS = [("c1", "SP", "são paulo"), ("c2", "RJ", "rio de janeiro")]
PRODUCTS = [("p1", "beauty"), ("p2", "sports"), ("p3", None)]
REVIEWS = [
    ("r1", "o1", 5, "2017-12-02 00:00:00"), ("r2", "o1", 1, "2017-12-03 00:00:00"),
    ("r1", "o2", 4, "2017-12-02 00:00:00"), ("r3", "o2", 0, "2017-12-04 00:00:00"),
    ("r4", "o3", 6, "2017-12-04 00:00:00"), ("r5", "o4", None, "2017-12-04 00:00:00"),
    ("r6", "o9", 3, "2017-12-05 00:00:00"), ("r7", "o1", 4, None), ("r8", None, 2, "2017-12-06 00:00:00"),
]


def exports(spark) -> tuple[Exports, object]:
    def typed(rows, schema_ddl, declared):
        df = spark.createDataFrame(rows, schema_ddl)
        return df.select(*[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in declared.fields
        ])

    orders = typed(ORDERS, "order_id string, customer_id string, order_status string, order_purchase_timestamp "
                           "timestamp_ntz, order_approved_at timestamp_ntz, order_delivered_carrier_date "
                           "timestamp_ntz, order_delivered_customer_date timestamp_ntz", sc.ORDERS)
    items = typed(ITEMS, "order_id string, order_item_id int, product_id string, price double, freight_value double",
                  sc.ORDER_ITEMS)
    customers = typed(CUSTOMERS, "customer_id string, customer_state string, customer_city string", sc.CUSTOMERS)
    products = typed(PRODUCTS, "product_id string, product_category_name string", sc.PRODUCTS)
    reviews_text = spark.createDataFrame(
        REVIEWS, "review_id string, order_id string, review_score int, review_creation_date string"
    )
    reviews = typed(REVIEWS, "review_id string, order_id string, review_score int, review_creation_date string",
                    sc.REVIEWS)
    return Exports(orders, items, customers, products, reviews), reviews_text
