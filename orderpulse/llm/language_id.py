"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its hashed character n-grams; a linear softmax
on top gives a probability for each language, and one for being none of them. Both are trained
together by stochastic gradient descent on a bounded sample of labelled documents. What none of
the languages looks like is learnt from some of these texts with their letters shuffled, and
from random n-grams, as a script that was never seen gives. A temperature fitted on part of
the sample calibrates the probabilities. Predictions are rejected by the evidence before the
softmax: how far the language stands above none of them. A text in a language that was never
learnt may look most like one of the others, but not as much as that one's own texts do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.samples import per_class

UNKNOWN = "und"
_BUCKETS = 1 << 15
_WIDTH = 16
_SLICE = 1 << 20
# Odd multipliers that mix the characters of an n-gram.
_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


def _letters() -> np.ndarray:
    """For each code point of the basic plane, itself if it is a letter, else a space."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(1 << 16)], np.uint32)


def subwords(text: str, letters: np.ndarray) -> Iterator[np.ndarray]:
    """Bucket numbers of the text's n-grams of 2 to 4 characters, a slice of the text at a time."""
    for start in range(0, len(text), _SLICE):
        points = np.frombuffer(text[start : start + _SLICE + 3].lower().encode("utf-32-le", "replace"), np.uint32)
        # Characters beyond the basic plane are taken as letters.
        points = np.where(points < 1 << 16, letters[np.minimum(points, (1 << 16) - 1)], points)
        points = points[(points != 32) | (np.append(points[1:], 0) != 32)]
        sums = points * _MIX[0]
        for n in range(1, 4):
            if len(points) <= n:
                break
            sums = sums[:-1] + points[n:] * _MIX[n]
            yield (sums ^ sums >> np.uint32(15)) * _MIX[2] >> np.uint32(17)


@dataclass
class LanguageModel:
    """Scores of each bucket for each language and for none of them, ready to be averaged, and the cut-off for rejection."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    least: float

    def score(self, text: str | None, letters: np.ndarray) -> tuple[str, float, bool]:
        """The likeliest language, its probability, and whether to reject it."""
        total, n = np.zeros(len(self.bias)), 0
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        for buckets in subwords(text, letters):
            total += self.table.take(buckets, 0).sum(0, dtype=np.float64)
            n += len(buckets)
        logits = total / max(n, 1) + self.bias
        best = int(logits[:-1].argmax())
        return self.languages[best], float(_softmax(logits[:-1] / self.temperature)[best]), bool(logits[best] - logits[-1] < self.least)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def _shares(text: str, letters: np.ndarray) -> np.ndarray:
    counts = np.zeros(_BUCKETS)
    for buckets in subwords(text, letters):
        counts += np.bincount(buckets, minlength=_BUCKETS)
    return counts / max(counts.sum(), 1)


def _strange(text: str, shares: np.ndarray, letters: np.ndarray) -> np.ndarray | None:
    """For half of the texts, one that is in none of the languages: shuffled letters, or n-grams of an unknown script."""
    choice = crc32(text.encode("utf-8", "replace"))
    random = np.random.default_rng(choice)
    if choice % 4 == 0:
        inner = np.array([c for c in text[:_SLICE] if c.isalpha()])
        random.shuffle(inner)
        moved = iter(inner.tolist())
        return _shares("".join(next(moved) if c.isalpha() else c for c in text[:_SLICE]), letters)
    return random.permutation(shares) if choice % 4 == 1 else None


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label, bucket numbers and their shares in the text; the label is null for texts in none of the languages."""
    letters = _letters()
    for batch in batches:
        rows = []
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            shares = _shares(text or "", letters)
            for name, own in ((label, shares), (None, _strange(text or "", shares, letters))):
                if own is not None and own.any():
                    used = np.flatnonzero(own)
                    rows.append((name, used.astype("<u2").tobytes(), own[used].astype("<f4").tobytes()))
        columns = zip(*rows) if rows else [[]] * 3
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, (pa.string(), pa.binary(), pa.binary()))], ["lang", "buckets", "shares"]
        )


def train(labelled: DataFrame, per_language: int = 500, epochs: int = 12, lost: float = 0.003) -> LanguageModel:
    """Fit on about ``per_language`` documents of each value of ``lang``.

    ``labelled`` has doc_id, text and lang. A fifth of the sample sets the temperature and the
    least evidence to accept: a quarter of what all but a share of ``lost`` of its right predictions have.
    """
    sample = per_class(labelled.select("doc_id", "text", F.col("lang").cast("string")), "lang", per_language)
    found = sample.select("lang", "text").mapInArrow(_features, "lang string, buckets binary, shares binary").collect()
    languages = sorted({r.lang for r in found} - {None})
    # None of the languages comes last.
    number = {name: i for i, name in enumerate([*languages, None])}
    rows = sorted((number[r.lang], bytes(r.buckets), bytes(r.shares)) for r in found)
    if not languages:
        return LanguageModel([], np.zeros((_BUCKETS, 0), np.float32), np.zeros(0), 1.0, 0.0)
    data = [(label, np.frombuffer(b, "<u2"), np.frombuffer(s, "<f4")) for label, b, s in rows]
    random = np.random.default_rng(7)
    data = [data[i] for i in random.permutation(len(data))]
    check, fit = data[::5], [x for i, x in enumerate(data) if i % 5] or data
    embedding = random.normal(0, 0.1, (_BUCKETS, _WIDTH)).astype(np.float32)
    weights, bias = np.zeros((_WIDTH, len(number)), np.float32), np.zeros(len(number), np.float32)
    weights += random.normal(0, 0.1, weights.shape)
    steps, done = epochs * len(fit), 0
    for _ in range(epochs):
        for i in random.permutation(len(fit)):
            label, buckets, shares = fit[i]
            rate = 0.2 * (1 - done / steps)
            hidden = shares @ embedding[buckets]
            error = _softmax(hidden @ weights + bias)
            error[label] -= 1
            back = weights @ error
            weights -= rate * np.outer(hidden, error)
            bias -= 0.1 * rate * error
            # Shares sum to one, so a text's step is spread over its n-grams.
            embedding[buckets] -= rate * np.outer(shares * 20, back)
            done += 1
    table = (embedding @ weights).astype(np.float32)
    logits = np.array([shares @ table[buckets] + bias for _, buckets, shares in check])
    labels = np.array([label for label, *_ in check])
    own = labels < len(languages)
    logits, labels = (logits[own], labels[own]) if own.any() else (logits, labels * 0)
    loss = lambda t: -np.log(_softmax(logits[:, :-1] / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    temperature = min(np.geomspace(0.2, 5, 33), key=loss)
    best = logits[:, :-1].argmax(1)
    above = np.sort((logits[:, :-1].max(1) - logits[:, -1])[best == labels])
    # Nearer to where being none of the languages would be as likely.
    least = float(above[int(lost * len(above))]) / 4 if len(above) else 0.0
    return LanguageModel(languages, table, bias, float(temperature), least)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred, lang_score and lang_rejected (columns of these names are replaced).

    ``docs`` has ``text``. A text that is null or has no letter gets ``und``, score 0, and is
    rejected, as are predictions below the model's cut-off.
    """
    # The model has a fixed size: buckets times languages.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own, letters = shared.value, _letters()
        for texts in batches:
            found = [own.score(text, letters) for text in texts]
            yield pd.DataFrame(
                {
                    "lang": [lang for lang, *_ in found],
                    "score": [score for _, score, _ in found],
                    "rejected": [rejected for *_, rejected in found],
                }
            )

    guess = F.pandas_udf(predict, "lang string, score double, rejected boolean")
    kept = docs.drop("lang_pred", "lang_score", "lang_rejected", "_guess")
    return kept.withColumn("_guess", guess(F.col("text").cast("string"))).select(
        *[kept[c] for c in kept.columns],
        F.col("_guess.lang").alias("lang_pred"),
        F.col("_guess.score").alias("lang_score"),
        F.col("_guess.rejected").alias("lang_rejected"),
    )
