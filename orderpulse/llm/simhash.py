"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Equal fingerprints are merged first. The 64 bits are cut into two blocks more than the bits
that may differ, so two near fingerprints agree on at least two whole blocks. Fingerprints that
share a pair of blocks form a shard, and a BK-tree over the shard (children keyed by their
Hamming distance to the parent) answers which of them are near: a search follows only the
edges whose distance is within the radius of its own. A shard gives just enough links to connect
what is near, not all pairs.

Large shards are dealt into several trees of bounded size, and each fingerprint of the shard
is looked up in all of them. A tree's own fingerprints come first; those to look up follow and
are dropped as soon as they are answered, so a task never holds a whole shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.components import components
from orderpulse.llm.tables import written

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_SLICE = 1 << 18
_LEAF = 512
_HELD = 1 << 16


def fingerprint(text: str | None, words: int, seed: int = 42) -> int:
    """SimHash of a text's word shingles: a bit is 1 if set in over half of their hashes.

    Letters A to Z are lower-cased, words end at ASCII white space, repeated shingles count each
    time. A text with fewer words is one shingle; one without words has fingerprint 0.
    """
    parts = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = np.cumsum([len(part) + 1 for part in parts]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(parts) - words + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    digest, totals = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, _SLICE):
        hashes = np.array([digest(line[a:b], seed) for a, b in zip(starts[at : at + _SLICE], ends[at : at + _SLICE])], "<u8")
        totals += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(totals * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and fingerprint of every document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(text.as_py(), words) for text in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(hashed, "doc_id long, fingerprint long")


class BKTree:
    """A tree over distinct 64-bit values; small subtrees are kept as plain arrays."""

    def __init__(self, values: np.ndarray, places: np.ndarray | None = None) -> None:
        places = np.arange(len(values)) if places is None else places
        self.values, self.places, self.children = values, places, {}
        if len(values) > _LEAF:
            distance = np.bitwise_count(values ^ values[0])
            self.values, self.places = values[:1], places[:1]
            for d in np.unique(distance[1:]):
                own = np.flatnonzero(distance == d)
                own = own[own > 0]
                self.children[int(d)] = BKTree(values[own], places[own])

    def near(self, value: np.uint64, radius: int, take: bool = False) -> list[np.ndarray]:
        """Places of the values within ``radius``; with ``take`` they leave the tree, but still guide searches."""
        found = []
        if self.children:
            distance = int(np.bitwise_count(self.values[0] ^ value))
            for d in range(distance - radius, distance + radius + 1):
                if d in self.children:
                    found += self.children[d].near(value, radius, take)
            if distance <= radius and len(self.places):
                found.append(self.places)
                self.places = self.places[:0] if take else self.places
        elif len(self.values):
            close = np.bitwise_count(self.values ^ value) <= radius
            if close.any():
                found.append(self.places[close])
                if take:
                    self.values, self.places = self.values[~close], self.places[~close]
        return found


def shard_links(values: np.ndarray, indexed: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect what is near in a shard: ``indexed`` values to each other, the others to those."""
    inside, outside = np.flatnonzero(indexed), np.flatnonzero(~indexed)
    links, group, tree = [], np.full(len(values), -1), BKTree(values[inside])
    for start in inside:
        if group[start] >= 0:
            continue
        group[start], todo = start, [start]
        tree.near(values[start], 0, take=True)
        while todo:
            at = todo.pop()
            for places in tree.near(values[at], radius, take=True):
                for other in inside[places]:
                    group[other] = start
                    links.append((int(at), int(other)))
                    todo.append(other)
    if len(outside):
        tree = BKTree(values[inside])
        for at in outside:
            if found := tree.near(values[at], radius):
                places = inside[np.concatenate(found)]
                links += [(int(at), int(places[first])) for first in np.unique(group[places], return_index=True)[1]]
    return links


def _linked(radius: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def done(table: pa.Table) -> pa.RecordBatch:
            shard, tile, node, value, indexed = (table.column(k).to_numpy() for k in range(5))
            value = value.view(np.uint64)
            starts = np.flatnonzero(np.concatenate([[True], (shard[1:] != shard[:-1]) | (tile[1:] != tile[:-1])]))
            sizes = np.diff(np.append(starts, len(shard)))
            pairs = starts[sizes == 2]
            pairs = pairs[np.bitwise_count(value[pairs] ^ value[pairs + 1]) <= radius]
            a, b = [node[pairs]], [node[pairs + 1]]
            for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
                own = slice(start, start + size)
                if found := shard_links(value[own], indexed[own], radius):
                    x, y = np.array(found).T + start
                    a.append(node[x])
                    b.append(node[y])
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            # The last shard of a batch may go on in the next one.
            shard, tile = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            last = int(np.flatnonzero((shard != shard[-1]) | (tile != tile[-1]))[-1]) + 1 if shard[0] != shard[-1] or tile[0] != tile[-1] else 0
            if last or held and (shard[0], tile[0]) != (held[0].column(0)[-1].as_py(), held[0].column(1)[-1].as_py()):
                yield done(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
            if sum(part.num_rows for part in held) > _HELD:
                # What was looked up is answered; only the tree's own values are needed further on.
                so_far = pa.Table.from_batches(held)
                yield done(so_far)
                held = [part for part in so_far.filter(so_far.column(4)).to_batches() if part.num_rows]
        if held:
            yield done(pa.Table.from_batches(held))

    return link


def links(nodes: DataFrame, radius: int, tree_size: int = 8192) -> DataFrame:
    """Links a, b that connect the near ones of ``nodes`` (node, fingerprint; fingerprints are distinct)."""
    blocks = radius + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    part = lambda i: F.shiftrightunsigned("fingerprint", cuts[i]).bitwiseAND((1 << cuts[i + 1] - cuts[i]) - 1)
    keys = [F.xxhash64(F.lit(k), part(i), part(j)) for k, (i, j) in zip(count(), combinations(range(blocks), 2))]
    members = nodes.select("node", "fingerprint", F.explode(F.array(*keys)).alias("shard"))
    sizes = members.groupBy("shard").count().where(F.col("count") > 1)
    large = written(sizes.where(F.col("count") > tree_size).select("shard", F.ceil(F.col("count") / tree_size).cast("int").alias("trees")), "large-shards")
    trees = F.coalesce("trees", F.lit(1))
    dealt = members.join(large, "shard", "left").select(
        "shard", F.explode(F.sequence(F.lit(0), trees - 1)).alias("tree"), "node", "fingerprint", F.pmod(F.xxhash64("fingerprint"), trees).alias("own")
    )
    return (
        dealt.select("shard", "tree", "node", "fingerprint", (F.col("own") == F.col("tree")).alias("indexed"))
        .repartition("shard", "tree")
        .sortWithinPartitions("shard", "tree", F.desc("indexed"))
        .mapInArrow(_linked(radius), "a long, b long")
    )


def near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """doc_id, fingerprint (as a long) and component_id of every document.

    Documents are linked when their fingerprints differ in at most ``radius`` bits;
    component_id is the smallest doc_id that can be reached. ``docs`` has doc_id and text; other
    columns are ignored. Null texts are empty, and empty texts are linked like any other. Rows that
    repeat a doc_id are one document with several texts, and stay as rows.
    """
    hashed = written(fingerprints(docs, words), "fingerprints")
    nodes = written(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    found = components(links(nodes.where("node is not null"), radius))
    grouped = nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return hashed.join(grouped, "fingerprint").select("doc_id", "fingerprint", "component_id")
