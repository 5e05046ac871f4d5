"""Bulk writes to an external document store, one client per partition.

``bulk_write`` hands each partition's rows to a client from a caller-supplied
factory in unordered batches (1,000 documents by default, plus a final partial
batch). A rejected document (say, a duplicate key) does not stop its batch or
the job; each partition reports how many documents it offered and how many the
store accepted, and the job returns the totals instead of discarding them.

A client has ``insert_many(documents, writer)``, which returns how many were accepted, and
``close()``. ``writer`` names the partition and batch, so a store can tell a retry from a repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.session import ship_package

BATCH_SIZE = 1000


def _partition_writer(client_factory: Callable[[], object], batch_size: int):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx is not None else 0
        client = client_factory()
        offered = accepted = 0
        pending: list[dict] = []
        n_batch = 0

        def flush():
            nonlocal offered, accepted, pending, n_batch
            if pending:
                accepted += client.insert_many(pending, writer=f"{part}:{n_batch}")
                offered += len(pending)
                n_batch += 1
                pending = []

        try:
            for pdf in batches:
                for doc in pdf.to_dict(orient="records"):
                    pending.append({k: (None if _is_missing(v) else v) for k, v in doc.items()})
                    if len(pending) >= batch_size:
                        flush()
            flush()
        finally:
            client.close()
        yield pd.DataFrame({"total": [offered], "inserted": [accepted]})

    return write


def _is_missing(value) -> bool:
    try:
        return value is None or (not isinstance(value, (list, dict, str, bytes)) and pd.isna(value))
    except (TypeError, ValueError):
        return False


def bulk_write(docs: DataFrame, client_factory: Callable[[], object], batch_size: int = BATCH_SIZE) -> DataFrame:
    """Write every row as one document; return one row ``total, inserted, failed``."""
    if docs.sparkSession.sparkContext.master.startswith("local"):
        ship_package(docs.sparkSession)
    per_partition = docs.mapInPandas(
        _partition_writer(client_factory, batch_size), schema="total long, inserted long"
    )
    return per_partition.agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum("inserted"), F.lit(0)).cast("bigint").alias("inserted"),
    ).select("total", "inserted", (F.col("total") - F.col("inserted")).alias("failed"))
