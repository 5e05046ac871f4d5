"""Toxicity scores for texts, obfuscated words included.

Writers hide words behind look-alike signs (``1d10t``), spacing (``s c u m``) and repetition
(``stuuupid``). Such a token is taken as the output of a noisy channel: each sign may stand
for some letters, a run of one letter for one or two of them. A Viterbi search over that
lattice finds the reading that a character model of the corpus finds likeliest. Where signs
stand apart or words are chained, the search also decides where words begin and end, with the
help of the corpus's frequent words. A logistic model then scores the text's words together with the restored ones.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.samples import per_class
from orderpulse.llm.tables import written

# The letters that a sign may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "*": "aeiou",
}
# Letters and digits that all stand alone, between any marks.
_APART = re.compile(r"[\W_]*(?:[^\W_][\W_]+)*[^\W_]?")
_REPEATED = re.compile(r"(.)\1\1")
_EDGE = "".join(map(chr, range(33, 48))) + ":;<=>?@[\\]^_`{|}~«»“”„’…"
# Log probabilities: a sign that stands for nothing, and a word that isn't among the frequent ones.
_NOISE, _UNKNOWN = -5.0, -5.0
_FREQUENT_WORDS = 50_000
_BUCKETS = 1 << 18
_CACHED_WORDS = 400_000
# The character model tells these apart; all other letters share one class. Class 0 is a word's edge.
_ALPHABET = "abcdefghijklmnopqrstuvwxyzàâäáæçèéêëìíîïñòóôöœùúûüßÿ"
_CLASSES = len(_ALPHABET) + 2
_OTHER = _CLASSES - 1
_CLASS_OF = {c: i + 1 for i, c in enumerate(_ALPHABET)}


def _trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = np.array([_CLASS_OF.get(chr(c), _OTHER if chr(c).isalpha() else 0) for c in range(1 << 16)], np.int64)
    counts = np.zeros(_CLASSES**3, np.int64)
    for batch in batches:
        for text in batch.column(0).to_pylist():
            for start in range(0, len(text or ""), 1 << 20):
                points = np.frombuffer(text[start : start + (1 << 20)].lower().encode("utf-16-le", "replace"), np.uint16)
                c = np.concatenate([[0, 0], table[points], [0]])
                counts += np.bincount((c[:-2] * _CLASSES + c[1:-1]) * _CLASSES + c[2:], minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["trigram", "n"])


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probabilities of a letter after two others, from every document's whole text.

    What reaches the driver has a fixed bound: one count for each triple of letter classes.
    """
    counts = np.zeros(_CLASSES**3)
    found = docs.select(F.col("text").cast("string")).mapInArrow(_trigrams, "trigram long, n long")
    for row in found.groupBy("trigram").agg(F.sum("n").alias("n")).collect():
        counts[row.trigram] = row.n
    cube = counts.reshape(_CLASSES, _CLASSES, _CLASSES)
    pair = cube.sum(0) + 0.5
    back = pair / pair.sum(1, keepdims=True)
    return np.log((cube + 5 * back[None]) / (cube.sum(2, keepdims=True) + 5))


@dataclass
class Spelling:
    """The character model, and the log probabilities of frequent words."""

    characters: np.ndarray
    words: dict[str, float]

    def __post_init__(self) -> None:
        self.starts = {word[:n] for word in self.words for n in range(1, len(word) + 1)}
        self.longest = max(map(len, self.words), default=20)


def frequent_words(texts: DataFrame, least_documents: int) -> dict[str, float]:
    """Log probabilities of the words found in at least ``least_documents`` rows of ``text``, up to a fixed number of words."""
    words = F.array_distinct(F.split(F.lower(F.col("text").cast("string")), r"[^\p{L}]+"))
    counts = texts.select(F.explode(words).alias("word")).where("length(word) between 1 and 30").groupBy("word").agg(F.count("*").alias("n"))
    found = counts.where(F.col("n") >= least_documents).orderBy(F.desc("n"), "word").limit(_FREQUENT_WORDS).collect()
    total = sum(row.n for row in found)
    return {row.word: math.log(row.n / total) for row in found}


def _spelled(cell: tuple | None) -> str:
    """The text of a chain of pieces, linked from the last to the first."""
    pieces = []
    while cell:
        cell, piece = cell
        pieces.append(piece)
    return "".join(reversed(pieces))


def restore(token: str, model: np.ndarray) -> str:
    """The likeliest reading of an obfuscated lower-case token as one word."""
    # State: the last two classes. Value: log probability and the text so far.
    states: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for run in re.finditer(r"(.)\1*", token):
        letters, n = LOOKALIKES.get(run[1], run[1] if run[1].isalpha() else ""), len(run[0])
        if not letters:
            continue
        after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (p, text) in states.items():
            for option in [c * k for c in letters for k in ((1, 2) if n > 1 else (1,))]:
                x, y, q = a, b, p
                for c in option:
                    z = _CLASS_OF.get(c, _OTHER)
                    x, y, q = y, z, q + float(model[x, y, z])
                if (x, y) not in after or after[x, y][0] < q:
                    after[x, y] = (q, (text, option))
        states = after
    return _spelled(max(states.items(), key=lambda s: s[1][0] + float(model[s[0][0], s[0][1], 0]))[1][1])


def split(signs: str, spelling: Spelling) -> list[str]:
    """The likeliest words behind lower-case signs, wherever these stand apart or together."""
    model, words, starts = spelling.characters, spelling.words, spelling.starts
    # State: the start of a frequent word, or the last two classes of another word; "" between words.
    states: dict[str | tuple[int, int], tuple[float, tuple | None]] = {"": (0.0, None)}
    before = ""
    for sign in re.sub(r"(.)\1{2,}", r"\1\1", re.sub(r"\s+", "", signs)):
        letters = LOOKALIKES.get(sign, sign if sign.isalpha() else "")
        if not letters:
            continue
        after: dict[str | tuple[int, int], tuple[float, tuple | None]] = {}

        def reach(state: str | tuple[int, int], p: float, text: tuple | None) -> None:
            if state not in after or after[state][0] < p:
                after[state] = (p, text)

        for state, (p, text) in states.items():
            if sign == before or not sign.isalnum():
                reach(state, p + (0.0 if sign == "*" else _NOISE), text)
            for c in letters:
                if isinstance(state, str) and state + c in starts:
                    reach(state + c, p, (text, c))
                if state == "" or not isinstance(state, str):
                    (x, y), q = (state, p) if state else ((0, 0), p + _UNKNOWN)
                    z = _CLASS_OF.get(c, _OTHER)
                    reach((y, z), q + float(model[x, y, z]), (text, c))
        ends = [(p + (words.get(s, -math.inf) if isinstance(s, str) else float(model[s[0], s[1], 0])), text) for s, (p, text) in after.items() if s]
        if ends:
            p, text = max(ends, key=lambda end: end[0])
            if p > -math.inf:
                reach("", p, (text, " "))
        states, before = after, sign
    return _spelled(states[""][1]).split() if "" in states else []


def readings(token: str, spelling: Spelling) -> list[str]:
    """A lower-case token, or a run of single signs, as words: itself without outer marks, and its restored form."""
    word = token.strip(_EDGE)
    found = [word] if word else []
    if not any(map(str.isalpha, token)):
        return found
    if len(word) > spelling.longest or len(token) > 2 and not token[:2].isalnum() and _APART.fullmatch(token):
        return found + split(token, spelling)
    if not word.isalpha() or len(word) < len(token.rstrip(".,;:?!")) or _REPEATED.search(word):
        if (other := restore(token.strip(".,;:?\"'!"), spelling.characters)) and other != word:
            found.append(other)
    return found


def buckets(words: list[str]) -> set[int]:
    """Hashed features of words: each word, and its start where that may be a stem."""
    found = {w for w in words} | {f"^{w[:n]}" for w in words for n in (4, 5) if len(w) > n}
    return {zlib.crc32(x.encode("utf-8", "replace")) % _BUCKETS for x in found}


def spaced(tokens: list[str]) -> list[str]:
    """Runs of neighbouring tokens that hold single signs only, each run joined by spaces."""
    alone = lambda token: len(token) < 2 or not token[:2].isalnum() and _APART.fullmatch(token) is not None
    runs = (list(run) for single, run in groupby(tokens, alone) if single)
    return [" ".join(run) for run in runs if len(run) > 1]


@dataclass
class ToxicityModel:
    spelling: Spelling
    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        self.known: dict[str, frozenset[int]] = {}

    def _used(self, token: str) -> frozenset[int]:
        """The token's features that carry weight."""
        return frozenset(b for b in buckets(readings(token, self.spelling)) if self.weights[b])

    def score(self, text: str | None) -> float:
        text = (text or "").lower()
        parts = text.split()
        tokens = {*parts, *spaced(parts)}
        if len(self.known) > _CACHED_WORDS:
            self.known.clear()
        known = self.known
        for token in tokens.difference(known):
            known[token] = self._used(token)
        used = sorted(set().union(*map(known.__getitem__, tokens)))
        logit = self.bias + float(self.weights[used].sum(dtype=np.float64))
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, logit))))


def _features(spelling: Spelling):
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                tokens = (text or "").lower().split()
                words = [w for token in {*tokens, *spaced(tokens)} for w in readings(token, spelling)]
                rows.append(np.array(sorted(buckets(words)), "<u4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["toxic", "buckets"])

    return features


def train(docs: DataFrame, labels: DataFrame, per_label: int = 3000, epochs: int = 12, least_documents: int = 4) -> ToxicityModel:
    """Fit the character model and the list of frequent words on all texts of ``docs``, and the scorer on about ``per_label`` documents of each label.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic (0 or 1; other values don't count).
    Features found in fewer than ``least_documents`` documents of the sample are left out.
    """
    characters = character_model(docs)
    # Labels are sampled before texts are fetched. The sample is bounded, so it goes to the texts, not they to it.
    chosen = written(per_class(labels.select("doc_id", F.col("toxic").cast("int")).where("toxic in (0, 1)"), "toxic", per_label), "labels")
    sample = written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text"), "labelled-texts")
    spelling = Spelling(characters, frequent_words(docs, least_documents))
    found = sample.select("toxic", F.col("text").cast("string")).mapInArrow(_features(spelling), "toxic int, buckets binary").collect()
    data = sorted((row.toxic, bytes(row.buckets)) for row in found)
    weights = np.zeros(_BUCKETS)
    if len({label for label, _ in data}) < 2:
        return ToxicityModel(spelling, weights.astype(np.float32), 6.0 if data and data[0][0] else -6.0)
    rows = [(label, np.frombuffer(b, "<u4")) for label, b in data]
    frequent = np.bincount(np.concatenate([b for _, b in rows]), minlength=_BUCKETS) >= least_documents
    rows = [(label, b[frequent[b]]) for label, b in rows]
    # A text without words isn't toxic.
    rows += [(0, np.empty(0, np.uint32))] * max(1, len(rows) // 20)
    positive = sum(label for label, _ in rows) / len(rows)
    cost = (0.5 / (1 - positive), 0.5 / positive)
    bias, random = 0.0, np.random.default_rng(5)
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            label, used = rows[i]
            logit = bias + weights[used].sum()
            error = (1 / (1 + math.exp(-max(-50.0, min(50.0, logit)))) - label) * cost[label]
            weights[used] -= 0.5 * error / math.sqrt(len(used) + 1) + 1e-4 * weights[used]
            bias -= 0.05 * error
    return ToxicityModel(spelling, weights.astype(np.float32), bias)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1 (a column of this name is replaced).

    ``docs`` has ``text``; a null text is scored as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a bounded size: buckets, letter triples and frequent words

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = shared.value
        own.known = {}
        for texts in batches:
            yield pd.Series([own.score(text) for text in texts], dtype="float64")

    return docs.withColumn("toxicity", F.pandas_udf(scores, "double")(F.col("text").cast("string")))
