"""Draw the documents that look most like a target collection.

Words and pairs of words are hashed into buckets. How much more often a bucket occurs in the
target than in the corpus is its gain, and a document's weight is the mean gain of its features.
With Gumbel noise added, taking the highest scores is a weighted draw without replacement.

Exact ranks over all documents come from parallel sorting by regular sampling: every task
writes its scores as one sorted run, rows at regular distances in the runs give splitters, the
segments between splitters are exchanged and merged, and the counts of earlier segments turn
places inside a segment into ranks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.llm.tables import written
from orderpulse.llm.words import byte_words

BUCKETS = 10_000
_SEGMENT_ROWS = 1 << 20
# Splitters are picked from this many sampled rows a segment, which evens out segments.
_SAMPLES = 8


def feature_buckets(words: list[bytes]) -> np.ndarray:
    """The bucket of each word and of each pair of neighbours, joined by a space."""
    single = list(map(crc32, words))
    # The checksum of a pair goes on from that of its first word.
    pairs = map(crc32, (b" " + word for word in words[1:]), single)
    return np.fromiter(chain(single, pairs), np.int64) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of the ``text`` column fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(feature_buckets(byte_words(text.as_py())), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    found = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long")
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of smoothed shares in target and corpus, in thousandths, rounded down."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def _noise(seed: int, doc_id: int | None) -> int:
    """Gumbel noise in thousandths, fixed by seed and id."""
    h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def scored(docs: DataFrame, gain: np.ndarray, seed: int) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of each row of ``docs``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = byte_words(text.as_py())
                found = feature_buckets(words)
                weight = int(gain[found].sum()) // len(found) if len(found) else 0
                rows.append((doc_id, len(words), len(found), weight, weight + _noise(seed, doc_id)))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "n_words", "n_features", "weight", "score"])

    schema = "doc_id long, n_words long, n_features long, weight long, score long"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, schema)


def _keys(score: pd.Series, doc_id: pd.Series, row: pd.Series) -> np.ndarray:
    return np.rec.fromarrays([-score.to_numpy(np.int64), doc_id.to_numpy(np.int64), row.to_numpy(np.int64)], names="score,doc_id,row")


def best_ranked(rows: DataFrame, among: Column, percent: int) -> DataFrame:
    """``rows`` with ``rank``: from 1 by descending score, then ascending doc_id.

    Ranked are the best ``percent`` of the rows where ``among`` holds, rounded down; others have
    null. Repeated rows get ranks of their own. ``rows`` has long columns doc_id and score.
    """
    spark = rows.sparkSession
    runs = rows.withColumn("_in", F.coalesce(among, F.lit(False))).withColumn("_id", F.coalesce("doc_id", F.lit((1 << 63) - 1)))
    # The id counts rows within a task, so it holds a row's place in its sorted run, and tells equal rows apart.
    runs = runs.sortWithinPartitions(F.desc("_in"), F.desc("score"), "_id").withColumn("_row", F.monotonically_increasing_id())
    runs = written(runs, "sorted-runs")
    inside = runs.where("_in")
    count = inside.count()
    segments = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-count // _SEGMENT_ROWS))
    gap = max(1, count // (segments * _SAMPLES))
    sample = inside.where(F.col("_row").bitwiseAND((1 << 33) - 1) % gap == gap // 2).select("score", "_id", "_row").toPandas()
    sample = np.sort(_keys(sample["score"], sample["_id"], sample["_row"]), order=["score", "doc_id", "row"])
    splitters = sample[[len(sample) * i // segments for i in range(1, segments)]] if len(sample) else sample

    @F.pandas_udf("int")
    def segment(score: pd.Series, doc_id: pd.Series, row: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, _keys(score, doc_id, row), "right"), dtype="int32")

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.iloc[np.lexsort((rows["_row"], rows["_id"], -rows["score"]))]
        return rows[["_segment", "_row"]].assign(place=np.arange(1, len(rows) + 1))

    dealt = inside.select("score", "_id", "_row", segment("score", "_id", "_row").alias("_segment"))
    places = written(dealt.groupBy("_segment").applyInPandas(merge, "_segment int, _row long, place long"), "places")
    sizes = places.groupBy("_segment").count()
    before = Window.orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
    # One row a segment; stored so that the join knows how small it is.
    base = written(sizes.select("_segment", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base")), "segments")
    ranks = places.join(base, "_segment").select("_row", (F.col("base") + F.col("place")).alias("rank"))
    ranks = ranks.where(F.col("rank") <= count * percent // 100)
    return runs.join(ranks, "_row", "left").drop("_in", "_id", "_row")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Score every document by its likeness to ``target`` and draw ``percent`` of those with ``least_words`` words.

    ``docs`` has doc_id and text, ``target`` has text; other columns are ignored. Returns doc_id,
    n_words, n_features, weight, score and rank, which is null for documents not drawn. A text that
    is null or has no words weighs 0 and is never drawn. The number drawn is rounded down.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))
    return best_ranked(scored(docs, gain, seed), F.col("n_words") >= least_words, percent)
