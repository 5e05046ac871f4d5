"""Pack a tokenized corpus into fixed-length training sequences.

Concatenate and cut: every document is tokenized once, and its ids are written with
their position inside the task that made them. Totals per task, summed in task order,
turn those positions into offsets in one corpus-wide stream of ids. The stream is cut
every ``length`` ids; a document that crosses a cut gives one piece on each side. Only
the last sequence needs padding.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.llm.tables import written

# The split pattern that belongs to the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Strings that are one id wherever they stand in a text.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

# A space before more white space or the end: there, words can't be encoded one by one.
_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
_CACHED_WORDS = 400_000
_CHUNK_CHARS = 1_000_000


class WordEncoder:
    """Byte-pair ids of whole texts, with the ids of each word looked up when known.

    No token of the vocabulary spans the start of a word that follows a single space,
    so a text's ids are those of its words in turn.
    """

    def __init__(self, rank_file: str, special_tokens: dict[str, int]) -> None:
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special_tokens)
        self.special_tokens = special_tokens
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.token_bytes[rank] = len(token)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _learn(self, words: set[str]) -> None:
        fresh = list(words)
        ids = np.asarray(self.encoding.encode_ordinary(" " + " ".join(fresh)), np.uint32)
        ends = np.cumsum([len(word.encode()) + 1 for word in fresh])
        stops = np.searchsorted(np.cumsum(self.token_bytes[ids]), ends) + 1
        self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh))))
        self.starts = np.concatenate([self.starts, stops + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        heads, words, counts = [], [], []
        for text in texts:
            if any(token in text for token in self.special_tokens):
                heads.append(self.encoding.encode(text, allowed_special="all"))
                counts.append(0)
            elif _LOOSE_SPACE.search(text):
                heads.append(self.encoding.encode_ordinary(text))
                counts.append(0)
            else:
                head, *rest = text.split(" ")
                heads.append(self.encoding.encode_ordinary(head))
                words += rest
                counts.append(len(rest))
        if len(self.known) > _CACHED_WORDS:
            self._forget()
        if fresh := set(words).difference(self.known):
            self._learn(fresh)
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        first, sizes = self.starts[at], self.starts[at + 1] - self.starts[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(first - ends[:-1], sizes)]
        bounds = ends[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)]
        return [np.concatenate([np.asarray(head, np.uint32), ids[a:b]]) for head, a, b in zip(heads, bounds, bounds[1:])]


def _chunks(texts: list[str]) -> Iterator[list[str]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= _CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def tokenized(docs: DataFrame, rank_file: str, end_id: int, special_tokens: dict[str, int]) -> DataFrame:
    """One row per document: its ids with ``end_id`` last, and where they start in their task's ids."""
    small = "<u2"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, at = WordEncoder(rank_file, special_tokens), TaskContext.get().partitionId(), 0
        kind = small if max(len(encoder.token_bytes), end_id, *special_tokens.values()) < 1 << 16 else "<u4"
        for batch in batches:
            done = 0
            for texts in _chunks([text or "" for text in batch.column(1).to_pylist()]):
                ids = [np.append(x, end_id).astype(kind) for x in encoder.encode(texts)]
                sizes = np.array([len(x) for x in ids], np.int64)
                starts = at + np.cumsum(sizes) - sizes
                at += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(done, len(texts)),
                        pa.array(np.full(len(texts), part, np.int32)),
                        pa.array(starts),
                        pa.array(sizes),
                        pa.array([x.tobytes() for x in ids], pa.binary()),
                    ],
                    ["doc_id", "part", "part_start", "doc_tokens", "ids"],
                )
                done += len(texts)

    schema = "doc_id long, part int, part_start long, doc_tokens long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, schema)


def pack(docs: DataFrame, rank_file: str, length: int = 2048, end_id: int = 1, special_tokens: dict[str, int] = SPECIAL_TOKENS) -> DataFrame:
    """Pieces of documents in sequences of ``length`` ids.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Each row is a
    document of its own, repeated ids included. A null or empty text has just the end
    id. ``rank_file`` is the vocabulary in tiktoken's rank format, readable on every
    executor. ``special_tokens`` found in a text become their id; pass an empty dict to take
    them as ordinary text.

    Returns doc_id, start (the document's ids before the piece), length, doc_tokens,
    sequence_id, offset (in the sequence) and ids (little-endian unsigned 32-bit).
    """
    tokens = written(tokenized(docs, rank_file, end_id, special_tokens), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per writing task; stored so that the join below knows how small it is.
    offsets = written(totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base")), "offsets")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, starts, sizes, ids = (batch.column(k).to_pylist() for k in range(4))
            rows = []
            for doc_id, at, size, raw in zip(doc_ids, starts, sizes, ids):
                own = np.frombuffer(raw, f"<u{len(raw) // size}").astype("<u4")
                done = 0
                while done < size:
                    sequence, offset = divmod(at + done, length)
                    take = min(length - offset, size - done)
                    rows.append((doc_id, done, take, size, sequence, offset, own[done : done + take].tobytes()))
                    done += take
            columns = zip(*rows) if rows else [[]] * 7
            kinds = [pa.int64()] * 6 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, kinds)],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    placed = tokens.join(offsets, "part").select("doc_id", (F.col("base") + F.col("part_start")).alias("at"), "doc_tokens", "ids")
    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return placed.mapInArrow(cut, schema)
