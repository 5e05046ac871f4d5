"""Exact top-k inner-product search over a bit-sliced index.

Vectors are quantised to integers and stored by bit: slice (i, b) is a bitmap of the rows
whose component i has bit b set. A query adds the slices that its own bits select, with
carry-save bitmap adders, which gives every row's score as bitmaps from the least to the
most significant bit. The best rows are read off from the most significant slice downward;
rows that tie at the boundary are told apart by their id.

Index and queries are packed in blocks of bounded size, and each query block meets each
index block once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.llm.tables import written

_INDEX_ROWS = 1 << 16
_QUERY_ROWS = 256


def quantised(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and the vector as floor(scale * x), repeated rows once; vectors that are null, empty or hold null, NaN or infinite parts go."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return (
        vectors.select(F.col("vec_id").cast("long"), x.alias("embedding"))
        .where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
        .select("vec_id", F.transform("embedding", lambda v: F.floor(v * scale)).alias("parts"))
        .distinct()
    )


def _blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and matrices of up to ``most`` vectors of one length, by id."""
    held: dict[int, list] = {}

    def made(width: int) -> tuple[np.ndarray, np.ndarray]:
        ids, rows = zip(*held.pop(width))
        ids = np.array(ids, np.int64)
        order = np.argsort(ids, kind="stable")
        return ids[order], np.array(rows, np.int64)[order]

    for batch in batches:
        parts = batch.column(1)
        bounds, values = parts.offsets.to_numpy(), parts.values.to_numpy()
        for vec_id, a, b in zip(batch.column(0).to_pylist(), bounds, bounds[1:]):
            held.setdefault(int(b - a), []).append((vec_id, values[a:b]))
            if len(held[int(b - a)]) == most:
                yield made(int(b - a))
    for width in list(held):
        yield made(width)


def _index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, rows in _blocks(batches, _INDEX_ROWS):
        low = int(rows.min())
        bits = max(1, int(rows.max() - low).bit_length())
        flags = ((rows.T - low)[:, None, :] >> np.arange(bits)[None, :, None] & 1).astype(np.uint8)
        flags = np.pad(flags, ((0, 0), (0, 0), (0, -len(ids) % 64)))
        yield pa.RecordBatch.from_pydict(
            {"width": [rows.shape[1]], "low": [low], "bits": [bits], "ids": [ids.tobytes()], "slices": [np.packbits(flags, -1, "little").tobytes()]},
            pa.schema([("width", pa.int32()), ("low", pa.int64()), ("bits", pa.int32()), ("ids", pa.binary()), ("slices", pa.binary())]),
        )


def _query_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, rows in _blocks(batches, _QUERY_ROWS):
        yield pa.RecordBatch.from_pydict(
            {"query_width": [rows.shape[1]], "query_ids": [ids.tobytes()], "parts": [rows.tobytes()]},
            pa.schema([("query_width", pa.int32()), ("query_ids", pa.binary()), ("parts", pa.binary())]),
        )


def scores(slices: np.ndarray, query: np.ndarray) -> tuple[list[np.ndarray], int]:
    """Bitmaps of each row's score from the lowest bit up, and what to add to it.

    ``slices`` is (components, bits, words). A negative part of the query adds the inverted
    slices, as -q * x = q * (m - x) - q * m with m the largest value the bits can hold.
    """
    bits = slices.shape[1]
    size = np.abs(query)
    due: dict[int, list[np.ndarray]] = {}
    for weight in range(int(size.max()).bit_length()):
        used = np.flatnonzero(size >> weight & 1)
        flip = np.where(query[used] < 0, np.uint64(0xFFFFFFFFFFFFFFFF), np.uint64(0))[:, None]
        for bit in range(bits):
            due.setdefault(weight + bit, []).append(slices[used, bit] ^ flip)
    total, at = [], 0
    while due:
        stack = np.concatenate(due.pop(at)) if at in due else np.zeros((1, slices.shape[2]), np.uint64)
        while len(stack) > 1:
            if len(stack) == 2:
                carry, stack = stack[:1] & stack[1:], stack[:1] ^ stack[1:]
            else:
                third = len(stack) // 3
                a, b, c, rest = stack[:third], stack[third : 2 * third], stack[2 * third : 3 * third], stack[3 * third :]
                half = a ^ b
                carry, stack = a & b | half & c, np.concatenate([half ^ c, rest])
            due.setdefault(at + 1, []).append(carry)
        total.append(stack[0] if len(stack) else np.zeros(slices.shape[2], np.uint64))
        at += 1
    return total, -int(size[query < 0].sum()) * ((1 << bits) - 1)


def best(total: list[np.ndarray], allowed: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores among ``allowed`` rows, ties to the lower position."""
    sure, open_ = np.zeros_like(allowed), allowed
    for bitmap in reversed(total):
        higher = sure | open_ & bitmap
        n = int(np.bitwise_count(higher).sum())
        if n > k:
            open_ = open_ & bitmap
        else:
            sure, open_ = higher, open_ & ~bitmap
            if n == k:
                break
    positions = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
    found = positions(sure)
    return np.concatenate([found, positions(open_)[: k - len(found)]])


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found: list[tuple[int, int, int]] = []
                if row["width"] == row["query_width"]:
                    ids = np.frombuffer(row["ids"], np.int64)
                    slices = np.frombuffer(row["slices"], np.uint64).reshape(row["width"], row["bits"], -1)
                    present = np.packbits(np.arange(slices.shape[2] * 64) < len(ids), bitorder="little").view(np.uint64)
                    queries = np.frombuffer(row["parts"], np.int64).reshape(-1, row["width"])
                    for query_id, query in zip(np.frombuffer(row["query_ids"], np.int64), queries):
                        allowed = present.copy()
                        for own in range(*np.searchsorted(ids, [query_id, query_id + 1])):
                            allowed[own // 64] &= ~np.uint64(1 << own % 64)
                        total, more = scores(slices, query)
                        more += row["low"] * int(query.sum())
                        for at in best(total, allowed, k):
                            score = sum((int(bitmap[at // 64]) >> int(at % 64) & 1) << bit for bit, bitmap in enumerate(total))
                            found.append((int(query_id), int(ids[at]), score + more))
                columns = zip(*found) if found else [[]] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The k rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``; other columns are ignored. Components become
    floor(scale * x), and scores are exact over these integers as long as they fit a long.
    Vectors that are null, empty or hold null or non-finite components take no part, nor does
    a row with the query's own id. Vectors are compared with those of their own length.
    Repeated rows count once; ties go to the smaller id. Returns query_id, rank (from 1),
    vec_id, score.
    """
    index = written(
        quantised(vectors, scale).mapInArrow(_index_blocks, "width int, low long, bits int, ids binary, slices binary"), "bit-index"
    )
    asked = written(quantised(queries, scale).mapInArrow(_query_blocks, "query_width int, query_ids binary, parts binary"), "queries")
    # Block rows, not vectors: a stated query set against the whole index.
    pairs = index.crossJoin(asked)
    found = pairs.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
