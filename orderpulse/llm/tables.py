"""Intermediate tables of the corpus operators.

An operator that needs a result twice writes it once to the shared folder of the
session and reads it back. The table survives lost executors, cuts the lineage,
and gives the planner true sizes for its joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderpulse.session import new_run_dir


def written(table: DataFrame, label: str) -> DataFrame:
    """``table`` as stored once under the session's shared folder."""
    spark = table.sparkSession
    path = new_run_dir(spark, label)
    table.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(table.schema).parquet(path)
