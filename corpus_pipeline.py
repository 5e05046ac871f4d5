"""From raw documents to training sequences, in stages.

Each stage takes (spark, docs, folder), works on all that the one before kept, and returns the
columns of ``documents``; the last returns the packed pieces. ``run`` writes each stage's
output to the session's shared folder, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm import contamination, language_id, packing, pii, simhash
from orderpulse.llm.queries import rank_file
from orderpulse.llm.tables import written

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language is recognised."""
    found = language_id.identify(docs.select(*COLUMNS), language_id.train(docs))
    return found.where(~F.col("lang_rejected")).select(*COLUMNS)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    found = simhash.near_duplicates(docs, words=4, radius=4)
    # Documents without an id can't be told apart, so they stay.
    copies = found.where("doc_id != component_id").select("doc_id").distinct()
    return docs.select(*COLUMNS).join(written(copies, "near-copies"), "doc_id", "left_anti").select(*COLUMNS)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = contamination.find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    leaks = written(found.select("doc_id").distinct(), "leaks")
    return docs.select(*COLUMNS).join(leaks, "doc_id", "left_anti").select(*COLUMNS)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    found = pii.redact(pii.find_personal_data(docs.select(*COLUMNS)))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 2048 ids."""
    return packing.pack(docs, rank_file(), length=2048, end_id=1)


STAGES = [
    ("language ID", known_language),
    ("near-duplicates", without_near_copies),
    ("decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
