"""The corpus operators applied to whole tables of a data folder.

Each function takes (spark, folder) and reduces an operator's output to columns that are
easy to compare: counts, digests and joined lists.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.llm import (
    bit_index,
    contamination,
    html_text,
    language_id,
    lexical_search,
    licenses,
    mixing,
    packing,
    passages,
    pii,
    resampling,
    simhash,
    toxicity,
)
from orderpulse.llm.samples import held_out
from orderpulse.llm.tables import written


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rank_file() -> str:
    """The vocabulary for packing, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when passages of earlier documents are cut out, and a digest of the rest."""
    found = passages.remove_repeated_passages(_table(spark, folder, "documents"), 50)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id of its group of near copies."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), words=4, radius=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    found = pii.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    # A second parameter of the inner function would be given the span's place in the list.
    count = lambda kind: F.size(F.filter("pii", lambda s: s["kind"] == kind)).cast("long")
    counts = [count(kind.name).alias(f"n_{kind.name}") for kind in pii.BASE]
    base = F.filter("pii", lambda s: s["rank"] < len(pii.BASE))
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("pii")).alias("spans"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in each document; the score is the best match's containment."""
    found = licenses.find_licenses(_table(spark, folder, "documents"))
    exact = F.filter("matches", lambda m: m["exact"])
    starts = F.transform(exact, lambda m: m["start"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["containment"])), F.lit(0.0)).alias("score"),
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors, by quantised inner product, of every fiftieth one."""
    vectors = _table(spark, folder, "embeddings")
    return bit_index.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5, scale=256)


def toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, learnt from labelled ones outside the held-out quarter."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out())
    found = toxicity.score(docs, toxicity.train(docs, labels))
    return found.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2048 ids."""
    found = packing.pack(_table(spark, folder, "documents"), rank_file(), length=2048, end_id=1)
    return found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place and the similarity."""
    return contamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learnt from documents outside the held-out quarter."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = language_id.identify(docs.select("doc_id", "text"), language_id.train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    found = html_text.extract(pages, html_text.train(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix that weighs the sources 1, 2, 3, repeating, in name order."""
    # Sizes are counted once; the mix itself needs no texts.
    docs = written(_table(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "document-sizes")
    # One row a source.
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weights = docs.select("source").distinct().select("source", ((F.row_number().over(order) - 1) % 3 + 1).alias("weight"))
    found = mixing.mix(docs, weights, most=3)
    shards = F.array_join(F.transform("places", lambda p: p["shard"].cast("string")), ",").alias("shards")
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("places")).alias("taken"), shards)


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the quarter that is drawn."""
    found = resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), percent=25, least_words=20, seed=7)
    return found.select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long"))


def documents_for_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that rank highest for each benchmark item's words."""
    index = lexical_search.build_index(_table(spark, folder, "documents"))
    return lexical_search.search(index, _table(spark, folder, "benchmark"), k=20)
