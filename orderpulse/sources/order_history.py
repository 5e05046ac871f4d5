"""Every version of every order, from one full export after another.

Versions that ended lie in ``ended/load=<time>`` and are never touched again; those that still
hold lie in ``open/load=<time>``. Adding an export reads the newest open versions only, so
the work depends on the export's size, not on how long the history is.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from orderpulse import schemas as sc
from orderpulse.sources.paths import exists, partition_values

VERSION = StructType(sc.ORDERS.fields + [StructField("valid_from", TimestampNTZType()), StructField("valid_to", TimestampNTZType())])


@dataclass(frozen=True)
class OrderHistory:
    path: str

    def _loads(self, spark: SparkSession) -> list[str]:
        return partition_values(spark, f"{self.path}/open", "load") if exists(spark, f"{self.path}/open") else []

    def _read(self, spark: SparkSession, part: str) -> DataFrame:
        return spark.read.schema(VERSION).parquet(f"{self.path}/{part}").select(*VERSION.names)

    def add(self, orders: DataFrame, taken_at: dt.datetime) -> None:
        """Add the export taken at ``taken_at``, which must not be older than the last one.

        An order that changed ends its version and begins another; one that is gone ends.
        Adding an export again, whether after a failure or not, changes nothing.
        """
        spark, load = orders.sparkSession, taken_at.strftime("%Y%m%dT%H%M%S%f")
        earlier = [name for name in self._loads(spark) if name < load]
        if any(name > load for name in self._loads(spark)):
            raise ValueError(f"the history already holds an export taken after {taken_at}")
        now, columns = F.lit(taken_at.isoformat(" ")).cast("timestamp_ntz"), [f.name for f in sc.ORDERS.fields]
        held = self._read(spark, f"open/load={earlier[-1]}") if earlier else spark.createDataFrame([], VERSION)
        old = held.select("order_id", F.struct(*VERSION.names).alias("old"))
        new = orders.select("order_id", F.struct(*columns).alias("new"))
        both = old.join(new, "order_id", "full_outer")
        same = F.coalesce(F.struct(*[F.col("old")[c] for c in columns]) == F.col("new"), F.lit(False))
        began = F.struct(*[F.col("new")[c].alias(c) for c in columns], now.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))
        still = both.where("new is not null").select(F.when(same, F.col("old")).otherwise(began).alias("v")).select("v.*")
        ended = both.where(F.col("old").isNotNull() & ~same).select("old.*").withColumn("valid_to", now)
        ended.write.mode("overwrite").parquet(f"{self.path}/ended/load={load}")
        # Written last: only now does the export count as added.
        still.write.mode("overwrite").parquet(f"{self.path}/open/load={load}")

    def read(self, spark: SparkSession) -> DataFrame:
        """All versions: ``valid_to`` is NULL for those that still hold."""
        return self._read(spark, "ended").unionByName(self._read(spark, f"open/load={self._loads(spark)[-1]}"))

    def as_of(self, spark: SparkSession, moment: dt.datetime) -> DataFrame:
        """The orders as the exports up to ``moment`` showed them."""
        at = F.lit(moment.isoformat(" ")).cast("timestamp_ntz")
        held = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
        return self.read(spark).where(held).drop("valid_from", "valid_to")
