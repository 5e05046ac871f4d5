"""Sets of products that customers order together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.columns import non_empty
from orderpulse.session import new_run_dir


def product_sets(items: DataFrame, min_orders: int = 2, least: int = 3) -> DataFrame:
    """``products, size, orders``: every set of ``least`` or more products that ``min_orders`` orders hold in full.

    Sets grow by one product at a time. A set can only be frequent if the set without its last
    product is, so each step extends the frequent sets of the step before, inside the
    orders that hold them. Every step is written, which keeps the next one's plan short.
    """
    spark = items.sparkSession
    lines = items.where(non_empty("product_id")).where("order_id is not null").select("order_id", "product_id").distinct()
    often = lines.groupBy("product_id").count().where(F.col("count") >= min_orders).select("product_id")
    baskets = lines.join(often, "product_id").groupBy("order_id").agg(F.array_sort(F.collect_list("product_id")).alias("rest"))
    # ``rest``: the order's products that come after all those in the set.
    held = baskets.select("order_id", F.array().cast("array<string>").alias("products"), "rest")
    root, size, found = new_run_dir(spark, "product-sets"), 0, []
    while True:
        size += 1
        longer = held.select("order_id", "products", "rest", F.posexplode("rest").alias("at", "product"))
        longer = longer.select(
            "order_id", F.concat("products", F.array("product")).alias("products"), F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest")
        )
        longer.write.parquet(f"{root}/held-{size}")
        longer = spark.read.schema(longer.schema).parquet(f"{root}/held-{size}")
        counts = longer.groupBy("products").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)
        counts.write.parquet(f"{root}/sets-{size}")
        counts = spark.read.schema(counts.schema).parquet(f"{root}/sets-{size}")
        if size >= least:
            found.append(counts.select("products", F.lit(size).alias("size"), "orders"))
        if counts.isEmpty():
            break
        held = longer.where(F.size("rest") > 0).join(counts.select("products"), "products", "left_semi").select("order_id", "products", "rest")
    if not found:
        return counts.select("products", F.lit(size).alias("size"), "orders")
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out
