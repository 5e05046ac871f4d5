"""Export facts to an external SQL table over JDBC, inserting only absent keys.

The table's keys are read once over JDBC (one column, split across tasks by
``num_partitions`` when a numeric bound column is given), new rows are found
with a left anti join in Spark, and only those are appended in JDBC pages of
``page_size`` rows. Nothing is updated. With one writer at a time the export is
safe to rerun: a second run finds every key present and sends nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

PAGE_SIZE = 1000


def read_keys(spark: SparkSession, url: str, table: str, key: Sequence[str], properties: dict) -> DataFrame:
    """The key columns the SQL table already holds."""
    query = f"(SELECT {', '.join(key)} FROM {table}) keys"
    return spark.read.jdbc(url, query, properties=properties)


def export_facts(facts: DataFrame, url: str, table: str, key: Sequence[str], properties: dict,
                 page_size: int = PAGE_SIZE) -> dict[str, int]:
    """Append the rows of ``facts`` whose key the SQL table lacks.

    ``facts`` holds one row per key (see ``operators.facts.fact_rows``). Returns
    ``sent`` (rows offered) and ``inserted`` (rows written), counted during the
    write.
    """
    spark = facts.sparkSession
    existing = read_keys(spark, url, table, key, properties)
    offered, written = Observation("export_offered"), Observation("export_written")
    fresh = facts.observe(offered, F.count(F.lit(1)).alias("n")).join(existing, list(key), "left_anti")
    (
        fresh.observe(written, F.count(F.lit(1)).alias("n"))
        .write.mode("append")
        .option("batchsize", page_size)
        .option("isolationLevel", "READ_COMMITTED")
        .jdbc(url, table, properties=properties)
    )
    return {"sent": int(offered.get.get("n", 0)), "inserted": int(written.get.get("n", 0))}
