"""Exact ranked search by words, with bounds for single terms and for pairs of them.

The index is a table of posting lists, one for each term and block of documents. For the terms
that most documents hold, each pair has an intersection list: the blocks where both
terms share a document, with the highest joint impact there. A search reads a query's lists by
descending bound. As soon as all that is still to come can't lift a new document into the
best k, only documents seen so far go on, and of these only the ones that can still make it. What is
to come is bounded by joint impacts where a pair has them, which are lower than the sum of both
terms' own maxima, so the search skips sooner. No document among the best k is ever skipped.

A term's weight falls with the number of documents that hold it; its impact on a document
grows with its occurrences there, less so in long documents. All scores are integers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.llm.tables import written
from orderpulse.llm.words import byte_words

_BLOCK_CHARS = 8_000_000
_BLOCK_DOCS = 1 << 14
_PART_QUERIES = 256
_PAIRED_TERMS = 64
_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _posting_lists(block: int, ids: list[int], texts: list[str]) -> pa.RecordBatch:
    """The block's lists: for each term, positions of documents and occurrences; under the empty term, all ids and lengths."""
    order = np.argsort(np.array(ids, np.int64), kind="stable")
    known: defaultdict[bytes, int] = defaultdict(count().__next__)
    terms = [np.fromiter(map(known.__getitem__, byte_words(texts[at])), np.int64) for at in order]
    lengths = np.array([len(own) for own in terms], np.int32)
    found, counts = np.unique(np.concatenate(terms) * len(ids) + np.repeat(np.arange(len(ids)), lengths), return_counts=True)
    term, doc = np.divmod(found, len(ids))
    starts = np.searchsorted(term, np.arange(len(known) + 1))

    def lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
        """One binary value a term, and ``first`` before them."""
        offsets = np.concatenate([[0], first.nbytes + starts * 4]).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(known) + 1, [None, pa.py_buffer(offsets), pa.py_buffer(first.tobytes() + values.astype(np.int32).tobytes())])

    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(known) + 1, block)),
            pa.array([b"", *known], pa.binary()).cast(pa.string()),
            pa.array(np.concatenate([[np.count_nonzero(lengths)], np.diff(starts)]).astype(np.int64)),
            pa.array(np.concatenate([[lengths.sum()], np.diff(np.concatenate([[0], np.cumsum(counts)])[starts])]).astype(np.int64)),
            lists(doc, np.array(ids, np.int64)[order]),
            lists(counts, lengths),
        ],
        ["block", "term", "df", "uses", "docs", "counts"],
    )


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc_id)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= _BLOCK_CHARS or len(ids) == _BLOCK_DOCS:
                yield _posting_lists(block, ids, texts)
                block, ids, texts, size = block + 1, [], [], 0
    if ids:
        yield _posting_lists(block, ids, texts)


@dataclass(frozen=True)
class Index:
    """``lists``: postings by block and term. ``terms``: the number of documents that hold each term. ``pairs``: intersection lists.

    ``totals`` are the number of documents with a term, and of all terms in them.
    """

    lists: DataFrame
    terms: DataFrame
    pairs: DataFrame
    totals: tuple[int, int]


def _impacts(counts: bytes, docs: np.ndarray, lengths: np.ndarray, weight: int, totals: tuple[int, int]) -> np.ndarray:
    """What a term adds to the score of each of its documents."""
    size = 75 + 25 * totals[0] * lengths[docs] // max(totals[1], 1)
    times = np.frombuffer(counts, np.int32).astype(np.int64)
    return weight * (1_000_000_000 * times // (1000 * times + 12 * size))


def _joint_impacts(totals: tuple[int, int]):
    def joint(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = np.frombuffer(rows.loc[rows["term"] == "", "counts"].iloc[0], np.int32).astype(np.int64)
        frequent = rows[rows["term"] != ""].sort_values("term")
        impacts = np.zeros((len(frequent), len(lengths)), np.int64)
        for own, row in zip(impacts, frequent.itertuples()):
            docs = np.frombuffer(row.docs, np.int32)
            own[docs] = _impacts(row.counts, docs, lengths, row.weight, totals)
        best = np.zeros((len(frequent), len(frequent)), np.int64)
        for i, own in enumerate(impacts):
            best[i] = np.where((own > 0) & (impacts > 0), own + impacts, 0).max(1, initial=0)
        return pd.DataFrame({"block": rows["block"].iloc[:1], "paired": [frequent["term"].tolist()], "joint": [best.tobytes()]})

    return joint


def build_index(docs: DataFrame) -> Index:
    """Index all words of ``docs`` (doc_id, text; other columns are ignored) for any number of searches.

    Each row is a document of its own. Rows without an id are left out; null texts hold no terms.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    lists = written(rows.mapInArrow(_index, "block long, term string, df long, uses long, docs binary, counts binary"), "posting-lists")
    terms = written(lists.groupBy("term").agg(F.sum("df").alias("df"), F.sum("uses").alias("uses")), "terms")
    whole = terms.where("term = ''").first()
    totals = (whole.df, whole.uses) if whole else (0, 0)
    weight = F.floor(1000 * F.log((2 * F.lit(totals[0]) + 2).cast("double") / (2 * F.col("df") + 1)))
    terms = terms.where("term != ''").select("term", weight.alias("weight"), "df")
    frequent = terms.orderBy(F.desc("df"), "term").limit(_PAIRED_TERMS).select("term", "weight")
    frequent = written(frequent.union(lists.sparkSession.sql("select '', 0L")), "frequent-terms")
    met = lists.join(frequent, "term").select("block", "term", "weight", "docs", "counts")
    pairs = met.groupBy("block").applyInPandas(_joint_impacts(totals), "block long, paired array<string>, joint binary")
    return Index(lists, terms, written(pairs, "term-pairs"), totals)


@dataclass(frozen=True)
class Posting:
    """A query term's documents in a block. ``bound`` is the most it can add; ``slot`` its place among the paired terms."""

    bound: int
    times: int
    slot: int | None
    docs: np.ndarray
    impacts: np.ndarray


def bounds(query: list[Posting], joint: np.ndarray) -> list[int]:
    """The most that the postings from each place on can add to one document.

    Neighbours that are paired add their joint impact, or one of them its own, whichever is
    highest; the lowest sum over all ways to pair neighbours counts.
    """
    rest = [0] * (len(query) + 1)
    for i in range(len(query) - 1, -1, -1):
        a = query[i]
        rest[i] = a.bound + rest[i + 1]
        if i + 1 < len(query) and a.slot is not None and query[i + 1].slot is not None:
            b = query[i + 1]
            both = max(a.bound, b.bound, int(joint[a.slot, b.slot]) * max(a.times, b.times))
            rest[i] = min(rest[i], both + rest[i + 2])
    return rest


def best_documents(query: list[Posting], joint: np.ndarray, size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the k best of a block's ``size`` documents, ties to the lower position."""
    query = sorted(query, key=lambda p: -p.bound)
    rest = bounds(query, joint)
    scores, open_, least = np.zeros(size, np.int64), None, 0
    for posting, more in zip(query, rest[1:]):
        if open_ is None:
            scores[posting.docs] += posting.impacts * posting.times
            seen = scores
        else:
            at = np.minimum(np.searchsorted(posting.docs, open_), len(posting.docs) - 1)
            hit = posting.docs[at] == open_
            scores[open_[hit]] += posting.impacts[at[hit]] * posting.times
            seen = scores[open_]
        if len(seen) >= k:
            least = max(least, int(np.partition(seen, len(seen) - k)[-k]))
        if open_ is not None:
            open_ = open_[seen + more >= least]
        elif more < least:
            # No document that is still unseen can get among the best.
            open_ = np.flatnonzero((scores > 0) & (scores + more >= least))
    found = np.flatnonzero(scores) if open_ is None else open_[scores[open_] > 0]
    found = found[np.lexsort((found, -scores[found]))[:k]]
    return found, scores[found]


def _search(totals: tuple[int, int], k: int):
    def search(lists: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        whole = lists[lists["term"] == ""].iloc[0]
        ids, lengths = np.frombuffer(whole["docs"], np.int64), np.frombuffer(whole["counts"], np.int32).astype(np.int64)
        paired = list(pairs["paired"].iloc[0])
        joint = np.frombuffer(pairs["joint"].iloc[0], np.int64).reshape(len(paired), len(paired))
        slots = {term: i for i, term in enumerate(paired)}
        queries: defaultdict[int, list[Posting]] = defaultdict(list)
        for row in lists[lists["term"] != ""].itertuples():
            docs = np.frombuffer(row.docs, np.int32)
            impacts = _impacts(row.counts, docs, lengths, row.weight, totals)
            top = int(impacts.max())
            for item, times in zip(row.items, row.times):
                queries[item].append(Posting(top * int(times), int(times), slots.get(row.term), docs, impacts))
        found = [(item, *best_documents(query, joint, len(ids), k)) for item, query in queries.items()]
        return pd.DataFrame({
            "item_id": np.repeat([item for item, *_ in found], [len(at) for _, at, _ in found]).astype(np.int64),
            "doc_id": np.concatenate([ids[at] for _, at, _ in found] or [ids[:0]]),
            "score": np.concatenate([scores for *_, scores in found] or [ids[:0]]),
        })

    return search


def search(index: Index, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k documents with the highest score above 0 for each of ``queries`` (item_id, text), ties to the smaller doc_id.

    Repeated query rows count once; the texts of different rows that share an item_id make one query.
    Rows without an id and texts without words find nothing. Returns item_id, rank (from 1), doc_id, score.
    """
    texts = queries.select(F.col("item_id").cast("long"), F.translate(F.col("text").cast("string"), _UPPER, _LOWER).alias("text")).where("item_id is not null").distinct()
    terms = texts.select("item_id", F.explode(F.regexp_extract_all("text", F.lit(_TERM), F.lit(0))).alias("term"))
    terms = written(terms.groupBy("item_id", "term").agg(F.count("*").alias("times")), "query-terms")
    parts = max(1, -(-terms.select("item_id").distinct().count() // _PART_QUERIES))
    part = F.pmod(F.xxhash64("item_id"), F.lit(parts)).cast("int").alias("part")
    needed = terms.groupBy(part, "term").agg(F.collect_list(F.struct("item_id", "times")).alias("uses")).join(index.terms, "term")
    needed = needed.select("part", "term", "weight", F.col("uses.item_id").alias("items"), F.col("uses.times").alias("times"))
    # Every part also needs the blocks' ids and lengths.
    whole = needed.select("part").distinct().selectExpr("part", "'' term", "0L weight", "array(0L) items", "array(0L) times")
    needed = written(needed.union(whole), "needed-terms")
    lists = index.lists.join(needed, "term").select("part", "block", "term", "weight", "items", "times", "docs", "counts")
    pairs = index.pairs.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    pairs = pairs.join(needed.select("part").distinct(), "part", "left_semi")
    met = lists.groupBy("part", "block").cogroup(pairs.groupBy("part", "block"))
    found = met.applyInPandas(_search(index.totals, k), "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
