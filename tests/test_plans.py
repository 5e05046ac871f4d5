"""Physical plans: no Python in the hot paths, pushed-down filters, pruned
partitions, a broadcast only for the bounded catalogue."""

import io
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from orderpulse.plans import dashboard, orders


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_projection_reaches_the_scan(spark, small):
    text = plan(dashboard.total_revenue(spark, small))
    assert "ReadSchema: struct<event_type:string,order_value:double>" in text
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,order_placed)]" in text


def test_catalogue_is_broadcast(spark, small):
    assert "BroadcastHashJoin" in plan(orders.items_with_category(spark, small))


def test_blank_keys_do_not_share_one_join_key(spark, small):
    from pyspark.sql import functions as F

    from orderpulse.operators.joins import left_join_by_key

    # Made-up rows: most keys blank, joined by shuffle (broadcast disabled for the check).
    left = spark.range(0, 2000).select(
        F.when(F.col("id") % 3 == 0, F.col("id").cast("string")).when(F.col("id") % 3 == 1, F.lit("")).alias("k"),
        "id",
    )
    right = spark.range(0, 2000, 3).select(F.col("id").cast("string").alias("k"), (F.col("id") * 2).alias("v"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = left_join_by_key(left, right, "k")
        rows = joined.collect()
        assert "SortMergeJoin" in plan(joined)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(rows) == 2000
    assert all((r["v"] == 2 * r["id"]) if r["id"] % 3 == 0 else r["v"] is None for r in rows)
