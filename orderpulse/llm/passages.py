"""Remove passages that an earlier document already holds, by suffix sorting.

A byte goes when some string of ``length`` bytes that covers it also starts in a document
with a smaller id. Finding these strings takes the order of all suffixes to that depth, which
is made in parts:

1. Documents are packed in slabs. Each window of ``length`` bytes is filed under the least hash
   of the short strings in it. Neighbouring windows mostly share that key and travel as one
   stretch of text; equal windows always have equal keys. Of equal stretches in a slab, all but
   those of the smallest document are removed at once, so a passage that stands everywhere
   is sent once for each slab.
2. Keys are dealt into buckets. Each slab first sends its keys alone and learns which of them
   others have; only text under keys of more than one document follows. Its suffixes are then
   sorted deep-shallow: a multikey quicksort, eight bytes to a key, orders them to a shallow
   depth, and blind tries order the groups that still tie.
3. Runs of equal strings tell which windows go; these are gathered by slab and cut out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.tables import written

_SLAB_BYTES = 4 << 20
_GRAM = 20
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
_BASE = np.uint64(0x5851F42D4C957F2D)
_BLOCK = 1 << 18
_SHALLOW = 18


def _pack(*arrays: np.ndarray) -> bytes:
    """Arrays in one compressed value, each after its size."""
    raw = b"".join(np.int64(a.nbytes).tobytes() + a.tobytes() for a in arrays)
    return zstandard.ZstdCompressor(level=1).compress(raw)


def _unpack(value: bytes, *kinds: str) -> list[np.ndarray]:
    raw, at, found = zstandard.ZstdDecompressor().decompress(value), 0, []
    for kind in kinds:
        size = int(np.frombuffer(raw, np.int64, 1, at)[0])
        found.append(np.frombuffer(raw, kind, size // np.dtype(kind).itemsize, at + 8))
        at += 8 + size
    return found


def _slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, made, ids, texts, size = TaskContext.get().partitionId(), 0, [], [], 0

    def slab() -> pa.RecordBatch:
        known = np.array([x is not None for x in ids])
        numbers = np.array([x or 0 for x in ids], np.int64)
        packed = _pack(numbers, known, np.array([len(t) for t in texts], np.int64), np.frombuffer(b"".join(texts), np.uint8))
        return pa.RecordBatch.from_arrays([pa.array([(part << 32) + made], pa.int64()), pa.array([packed], pa.binary())], ["slab", "docs"])

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc_id)
            texts.append((text.as_py() or "").encode("utf-8", "surrogatepass"))
            size += len(texts[-1])
            if size >= _SLAB_BYTES:
                yield slab()
                made, ids, texts, size = made + 1, [], [], 0
    if ids:
        yield slab()


def _words(text: np.ndarray, kind: str = "<u8") -> np.ndarray:
    """The eight bytes from each position on, as a number; ``text`` has seven bytes to spare."""
    return np.ndarray((len(text) - 7,), kind, text, strides=(1,))


def window_keys(text: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` bytes, the least hash of the short strings in it."""
    gram = min(_GRAM, length)
    span, found = length - gram + 1, []
    words = _words(np.concatenate([text, np.zeros(8, np.uint8)]))
    for at in range(0, len(text) - length + 1, _BLOCK):
        n = min(_BLOCK, len(text) - length + 1 - at) + span - 1
        if gram >= 8:
            low = sum(words[at + shift : at + shift + n] * mix for shift, mix in zip((0, max(0, min(8, gram - 8)), gram - 8), _MIX))
        else:
            low = (words[at : at + n] & np.uint64((1 << 8 * gram) - 1)) * _MIX[0]
        low = (low ^ low >> np.uint64(29)) * _MIX[1]
        width = 1
        while width < span:
            step = min(width, span - width)
            low = np.minimum(low[:-step], low[step:])
            width += step
        found.append(low)
    return np.concatenate(found) if found else np.empty(0, np.uint64)


@dataclass
class Slab:
    """A slab's stretches of windows with one key. ``docs`` are ids, null ones the largest number."""

    text: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    docs: np.ndarray
    keys: np.ndarray

    def only(self, which: np.ndarray) -> Slab:
        return Slab(self.text, self.starts[which], self.counts[which], self.docs[which], self.keys[which])

    def by_bucket(self, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct (bucket, key) pairs as sorted numbers, each stretch's place among them, and the buckets' bounds."""
        distinct, place = np.unique(self.keys % np.uint64(buckets) << np.uint64(32) | self.keys, return_inverse=True)
        return distinct, place, np.searchsorted(distinct, np.arange(buckets + 1, dtype=np.uint64) << np.uint64(32))


def _outline(packed: bytes, length: int) -> Slab:
    ids, known, sizes, text = _unpack(packed, "<i8", "?", "<i8", "u1")
    ids = np.where(known, ids, np.iinfo(np.int64).max)
    key, bounds = window_keys(text, length), np.concatenate([[0], np.cumsum(sizes)])
    # Windows stay inside their document; a new stretch begins with each new key.
    first = np.ones(len(key), bool)
    np.not_equal(key[1:], key[:-1], out=first[1:])
    lasts = np.maximum(bounds[1:] - length + 1, bounds[:-1])
    first[bounds[:-1][bounds[:-1] < len(key)]] = True
    first[lasts[lasts < len(key)]] = True
    starts = np.flatnonzero(first)
    doc = np.searchsorted(bounds, starts, "right") - 1
    found = Slab(text, starts, np.diff(np.append(starts, len(key))), ids[doc], key[starts] * _MIX[2] >> np.uint64(32))
    return found.only(starts < lasts[doc])


_SENT = {"bucket": pa.int32(), "slab": pa.int64(), "data": pa.binary()}


def _rows(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(kinds), kinds.values())], list(kinds))


def _keys(length: int, buckets: int):
    """Each slab's distinct keys by bucket, in order and as differences."""

    def list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slab, packed in zip(*(c.to_pylist() for c in batch.columns)):
                distinct, _, cuts = _outline(packed, length).by_bucket(buckets)
                own = distinct.astype(np.uint32)
                yield _rows([(k, slab, _pack(np.diff(own[a:b], prepend=np.uint32(0)))) for k, a, b in zip(range(buckets), cuts, cuts[1:]) if a < b], _SENT)

    return list_keys


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[int], list[bytes]]]:
    """Buckets with their slabs and data, from rows in order of the bucket."""
    current, slabs, held = None, [], []
    for batch in batches:
        for bucket, slab, data in zip(*(c.to_pylist() for c in batch.columns)):
            if bucket != current and held:
                yield current, slabs, held
                slabs, held = [], []
            current = bucket
            slabs.append(slab)
            held.append(data)
    if held:
        yield current, slabs, held


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slab and bucket, a bit for each key: whether another slab has it too."""
    for bucket, slabs, held in _by_bucket(batches):
        keys = [np.cumsum(_unpack(data, "<u4")[0], dtype=np.uint32) for data in held]
        _, place, count = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
        flags = np.split(count[place] > 1, np.cumsum([len(k) for k in keys])[:-1])
        yield _rows([(bucket, slab, np.packbits(own).tobytes()) for slab, own in zip(slabs, flags) if own.any()], _SENT)


def _stretches(length: int, buckets: int):
    """Text under keys that several documents have, and what a slab can remove by itself (bucket -1)."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slab, packed, flags in zip(*(c.to_pylist() for c in batch.columns)):
                found = _outline(packed, length)
                if not len(found.starts):
                    continue
                distinct, place, cuts = found.by_bucket(buckets)
                least, most = np.full(len(distinct), np.iinfo(np.int64).max), np.full(len(distinct), np.iinfo(np.int64).min)
                np.minimum.at(least, place, found.docs)
                np.maximum.at(most, place, found.docs)
                shared = least != most
                for flag in flags or []:
                    a, b = cuts[flag["bucket"]], cuts[flag["bucket"] + 1]
                    shared[a:b] |= np.unpackbits(np.frombuffer(flag["data"], np.uint8), count=b - a).astype(bool)
                found = found.only(shared[place])
                gone = _known_before(found, length)
                rows = [(-1, slab, _pack(found.starts[gone], found.starts[gone] + found.counts[gone] + length - 1))]
                found = found.only(~gone)
                bucket = found.keys % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
                for k, a, b in zip(range(buckets), cuts, cuts[1:]):
                    if a < b:
                        own = found.only(order[a:b])
                        text = own.text[_ranges(own.starts, own.counts + length - 1)]
                        rows.append((k, slab, _pack(own.keys.astype("<u4"), own.docs, own.starts.astype("<u4"), own.counts.astype("<u4"), text)))
                yield _rows(rows, _SENT)

    return split


def _known_before(found: Slab, length: int) -> np.ndarray:
    """Which stretches stand word for word in a smaller document of the slab."""
    gone = np.zeros(len(found.starts), bool)
    if not len(gone):
        return gone
    text, starts, ends = found.text, found.starts, found.starts + found.counts + length - 1
    # Equal texts have equal hashes; those with equal hashes are compared.
    powers = np.cumprod(np.full(len(text) + 1, _BASE))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((text + np.uint64(1)) * powers[:-1])])
    mark = (sums[ends] - sums[starts]) * powers[len(text) - starts] ^ found.keys
    order = np.lexsort((found.docs, mark))
    head = np.concatenate([[True], mark[order][1:] != mark[order][:-1]])
    heads = order[np.flatnonzero(head)[np.cumsum(head) - 1]]
    later = found.docs[order] > found.docs[heads]
    raw, spans = text.tobytes(), [x[y].tolist() for y in (order[later], heads[later]) for x in (starts, ends)]
    gone[order[later]] = [raw[a:b] == raw[c:d] for a, b, c, d in zip(*spans)]
    return gone


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class BlindTrie:
    """Orders strings of one length: a node knows only where its strings first differ."""

    def __init__(self, text: bytes, member: int) -> None:
        self.root: list = [len(text), text, [member]]  # a leaf; inner nodes are [depth, {byte: node}]

    def add(self, text: bytes, member: int) -> None:
        node = self.root
        while len(node) == 2:  # blindly: bytes between branches aren't compared
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        if node[1] == text:
            node[2].append(member)
            return
        differ = int.from_bytes(text, "big") ^ int.from_bytes(node[1], "big")
        depth = len(text) - (differ.bit_length() + 7) // 8
        leaf, other, above, node = [len(text), text, [member]], node[1][depth], None, self.root
        while len(node) == 2 and node[0] < depth:
            above, node = node, node[1][text[node[0]]]
        if len(node) == 2 and node[0] == depth:
            node[1][text[depth]] = leaf
            return
        branch = [depth, {other: node, text[depth]: leaf}]
        if above is None:
            self.root = branch
        else:
            above[1][text[above[0]]] = branch

    def groups(self) -> Iterator[list[int]]:
        """Members with equal strings, in the strings' order."""
        todo = [self.root]
        while todo:
            node = todo.pop()
            if len(node) == 3:
                yield node[2]
            else:
                todo += [node[1][byte] for byte in sorted(node[1], reverse=True)]


def sorted_groups(text: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``at`` whose string of ``length`` bytes occurs more than once, in the strings' order.

    Returns indexes into ``at``, and where each run of equal strings begins among them.
    """
    words = _words(np.concatenate([text, np.zeros(length + 8, np.uint8)]), ">u8")
    order, group, depth = np.arange(len(at)), np.zeros(len(at), np.uint64), 0
    while depth < min(_SHALLOW, length) and len(order):
        # Eight bytes at first; then the group's number and as many as fit beside it.
        taken = min(8 if depth == 0 else min(7, (64 - int(group[-1]).bit_length()) // 8), length - depth)
        key = words[at[order] + depth].astype(np.uint64) >> np.uint64(64 - 8 * taken)
        if depth:
            key |= group << np.uint64(8 * taken)
        by = np.argsort(key)
        order, key = order[by], key[by]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        tied = ~(new & np.append(new[1:], True))
        order, new, depth = order[tied], new[tied], depth + taken
        group = np.cumsum(new).astype(np.uint64) - np.uint64(1)
    if not len(order):
        return order, order
    heads = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    first, same, where = at[order[heads]][group.astype(np.int64)], np.ones(len(order), bool), at[order]
    for shift in [*range(depth, length - 8, 8), max(0, length - 8)] if length > depth else []:
        same &= words[where + shift] == words[first + shift]
    mixed = ~np.logical_and.reduceat(same, heads)
    sizes, raw = np.diff(np.append(heads, len(order))), text.tobytes()
    plain = np.repeat(~mixed, sizes)
    parts, starts = [order[plain]], [np.concatenate([[0], np.cumsum(sizes[~mixed])])[:-1]]
    total, deep, begun = int(plain.sum()), [], []
    for a, n in zip(heads[mixed].tolist(), sizes[mixed].tolist()):
        members = order[a : a + n].tolist()
        strings = [raw[p + depth : p + length] for p in where[a : a + n].tolist()]
        trie = BlindTrie(strings[0], members[0])
        for string, member in zip(strings[1:], members[1:]):
            trie.add(string, member)
        for equal in trie.groups():
            if len(equal) > 1:
                begun.append(total + len(deep))
                deep += equal
    return np.concatenate([*parts, np.array(deep, np.int64)]), np.concatenate([*starts, np.array(begun, np.int64)])


def repeated(keys, docs, starts, counts, text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a bucket's stretches, what a smaller document also has: index of the stretch, start and end."""
    order = np.lexsort((docs, keys))
    new = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])
    heads = np.flatnonzero(new)
    shared = np.maximum.reduceat(docs[order], heads) != np.minimum.reduceat(docs[order], heads)
    used = np.sort(order[shared[np.cumsum(new) - 1]])
    sizes = counts + length - 1
    offsets = np.cumsum(sizes) - sizes
    text, offsets = text[_ranges(offsets[used], sizes[used])], np.cumsum(sizes[used]) - sizes[used]
    owner = np.repeat(np.arange(len(used)), counts[used])
    at = _ranges(offsets, counts[used])
    found, runs = sorted_groups(text, at, length)
    if not len(found):
        return found, found, found
    doc = docs[used][owner[found]]
    least = np.repeat(np.minimum.reduceat(doc, runs), np.diff(np.append(runs, len(found))))
    gone = np.zeros(len(at) + 1, bool)
    gone[found[doc > least]] = True
    first = np.flatnonzero(gone[:-1] & ~(np.concatenate([[False], gone[:-2]]) & (np.concatenate([[-1], owner[:-1]]) == owner)))
    last = np.flatnonzero(gone[:-1] & ~(gone[1:] & (np.append(owner[1:], -1) == owner)))
    stretch = used[owner[first]]
    begin = starts[stretch] + at[first] - offsets[owner[first]]
    return stretch, begin, begin + last - first + length


def _repeats(length: int):
    kinds = {"slab": pa.int64(), "gone": pa.binary()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, slabs, held in _by_bucket(batches):
            if bucket < 0:
                yield _rows(list(zip(slabs, held)), kinds)
                continue
            parts = list(zip(*(_unpack(data, "<u4", "<i8", "<u4", "<u4", "u1") for data in held)))
            source = np.repeat(np.arange(len(slabs)), [len(x) for x in parts[0]])
            keys, docs, starts, counts, text = (np.concatenate(x) for x in parts)
            stretch, begin, end = repeated(keys, docs, starts.astype(np.int64), counts.astype(np.int64), text, length)
            order = np.argsort(source[stretch], kind="stable")
            cuts = np.searchsorted(source[stretch][order], np.arange(len(slabs) + 1))
            yield _rows([(slab, _pack(begin[order[a:b]], end[order[a:b]])) for slab, a, b in zip(slabs, cuts, cuts[1:]) if a < b], kinds)

    return search


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed, gone in zip(*(c.to_pylist() for c in batch.columns)):
            ids, known, sizes, text = _unpack(packed, "<i8", "?", "<i8", "u1")
            change = np.zeros(len(text) + 1, np.int32)
            for spans in gone or []:
                starts, ends = _unpack(spans, "<i8", "<i8")
                np.add.at(change, starts, 1)
                np.add.at(change, ends, -1)
            removed, rows, at = np.cumsum(change[:-1]) > 0, [], 0
            for size in sizes.tolist():
                own, at = slice(at, at + size), at + size
                mask = removed[own]
                n = int(np.count_nonzero(mask))
                runs = int(mask[:1].sum()) + int(np.count_nonzero(mask[1:] & ~mask[:-1])) if n else 0
                rows.append((size, n, runs, (text[own][~mask] if n else text[own]).tobytes()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64(), mask=~known), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Each document without the bytes that a document with a smaller id already holds.

    ``docs`` has doc_id and text; other columns are ignored. Texts are taken as UTF-8, null ones
    as empty. Strings are judged on the input, and strings that overlap all count. Rows with the
    same doc_id don't remove each other's bytes; a null id is the largest. Returns doc_id, n_bytes,
    n_removed, n_spans (maximal removed runs) and kept (the remaining bytes; a cut can fall inside
    a character).
    """
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    slabs = written(rows.mapInArrow(_slabs, "slab long, docs binary"), "slabs")
    sent = "bucket int, slab long, data binary"
    deal = lambda rows: rows.repartition(F.when(F.col("bucket") < 0, F.col("slab")).otherwise(F.col("bucket"))).sortWithinPartitions("bucket")
    shared = deal(slabs.mapInArrow(_keys(length, buckets), sent)).mapInArrow(_shared, sent)
    flags = shared.groupBy("slab").agg(F.collect_list(F.struct("bucket", "data")).alias("flags"))
    stretches = slabs.join(flags, "slab", "left").select("slab", "docs", "flags").mapInArrow(_stretches(length, buckets), sent)
    gone = deal(stretches).mapInArrow(_repeats(length), "slab long, gone binary").groupBy("slab").agg(F.collect_list("gone").alias("gone"))
    kinds = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return slabs.join(gone, "slab", "left").select("docs", "gone").mapInArrow(_cut, kinds)
