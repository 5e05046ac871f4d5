"""Join helpers that keep hot keys under control."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_by_key(left: DataFrame, right: DataFrame, key: str, salt_buckets: int = 4096) -> DataFrame:
    """Left outer equi-join on a text key, matching exactly.

    Left rows whose key is NULL or empty can never match. Instead of one shared
    join key (which would put all of them, a third of the rows say, into a single
    shuffle partition) they get a surrogate key spread over ``salt_buckets``
    values and a join condition that is false for them, so they pass through the
    join unmatched from a single scan. Hot non-empty keys are split by adaptive
    execution's skew-join handling.
    """
    right_cols = [c for c in right.columns if c != key]
    r = right.filter(F.col(key).isNotNull() & (F.col(key) != "")).select(
        F.col(key).alias("__rk"), *right_cols
    )
    valid = F.col(key).isNotNull() & (F.col(key) != "")
    surrogate = F.concat(F.lit("\u0000"), (F.monotonically_increasing_id() % salt_buckets).cast("string"))
    keyed = left.withColumn("__lok", valid).withColumn("__lk", F.when(F.col("__lok"), F.col(key)).otherwise(surrogate))
    joined = keyed.join(r, (F.col("__lk") == F.col("__rk")) & F.col("__lok"), "left")
    return joined.drop("__lk", "__rk", "__lok")
