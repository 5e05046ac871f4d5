"""Keyed tables: pruned buckets, repeated and replayed inserts, totals that merge."""

import io

from pyspark.sql import functions as F

from orderpulse import schemas as sc
from orderpulse.sources import fact_tables
from orderpulse.sources.paths import partition_values

SCHEMA = sc.struct(("k", sc.S), ("v", sc.S))


def test_repeated_fact_load_writes_nothing(spark, scratch):
    fact_tables.create_facts(spark, scratch)
    facts = spark.createDataFrame([("o1", "p1", 1), ("o1", "p2", 2)], "order_id string, product_id string, order_item_id int")
    for name in set(fact_tables.fact_table(scratch, "fct_order_items").columns) - set(facts.columns):
        facts = facts.withColumn(name, F.lit(None))
    assert fact_tables.insert_if_absent(spark, scratch, "fct_order_items", facts) == {"attempted": 2, "inserted": 2}
    loads = partition_values(spark, f"{scratch}/fct_order_items", "load")
    assert fact_tables.insert_if_absent(spark, scratch, "fct_order_items", facts) == {"attempted": 2, "inserted": 0}
    assert partition_values(spark, f"{scratch}/fct_order_items", "load") == loads
