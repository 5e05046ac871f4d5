"""Bounded, repeatable samples of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document is kept from training: one in four, by the CRC-32 of its id as text."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def per_class(docs: DataFrame, label: str, most: int) -> DataFrame:
    """About ``most`` documents of each value of ``label``, or all where there are fewer.

    Documents are picked by a hash of their id, so the sample is the same on every run
    and in every partitioning. Rows without a label go.
    """
    known = docs.where(F.col(label).isNotNull())
    counts = {row[0]: row[1] for row in known.groupBy(label).count().collect()}
    if not counts:
        return known.limit(0)
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col(label) == F.lit(value), min(1.0, most / count)).otherwise(share)
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
