"""Find license notices in texts by an exact set-similarity join.

A template is a set of words with a threshold; a block is any stretch of a document as many
words long as the template. A block matches when it holds at least that share of the template's
words. Words are ordered by how often they stand in the corpus, rarest first. A match must
then hold one of a template's first words (the prefix filter), the document must be long enough
(length), and what is left of the template after the first shared word must still reach the
threshold (position). Only blocks that pass are counted in full.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters A to Z become lower-case; bytes that end a word become spaces. Other bytes are kept.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


@dataclass(frozen=True)
class Template:
    """``exact``: the words must also stand in this order."""

    text: str
    label: str
    threshold: float = 0.8
    exact: bool = False


PHRASES = (
    Template("gnu general public license", "gpl", 1.0, True),
    Template("apache license", "apache", 1.0, True),
    Template("cc by", "cc-by", 1.0, True),
    Template("mit license", "mit", 1.0, True),
)
# Opening words of common notices.
NOTICES = (
    Template("licensed under the apache license version 2 0 you may not use this file except in compliance with the license", "apache-2.0"),
    Template("licensed under the apache license version 2 0", "apache-2.0"),
    Template("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    Template("this work is licensed under the gnu general public license version 3", "gpl-3.0"),
    Template("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gpl"),
    Template("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    Template("released under the mit license", "mit"),
    Template("licensed under cc by nc 4 0", "cc-by-nc", 1.0),
    Template("licensed under cc by sa 4 0", "cc-by-sa", 1.0),
    Template("mozilla public license", "mpl", 1.0),
    Template("all rights reserved", "all-rights-reserved", 1.0),
)


def words(text: str | None) -> list[bytes]:
    """Lower-case words of digits, letters a to z and all characters beyond ASCII."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


def word_counts(docs: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """How often each word of ``vocabulary`` stands in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                total.update(filter(vocabulary.__contains__, words(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())], ["word", "n"])

    found = docs.select(F.col("text").cast("string")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(row.word): row.n for row in found.collect()}


class TemplateIndex:
    """Templates by the words of their prefixes."""

    def __init__(self, templates: tuple[Template, ...], counts: dict[bytes, int]) -> None:
        self.by_word: dict[bytes, list[tuple[int, int]]] = {}
        self.templates, self.parts, self.needed = templates, [words(t.text) for t in templates], []
        self.sets = [frozenset(part) for part in self.parts]
        for number, (template, own) in enumerate(zip(templates, self.sets)):
            needed = ceil(template.threshold * len(own) - 1e-9)
            self.needed.append(needed)
            order = sorted(own, key=lambda word: (counts.get(word, 0), word))
            for place, word in enumerate(order[: len(own) - needed + 1]):
                self.by_word.setdefault(word, []).append((number, len(own) - place))

    def matches(self, text: list[bytes]) -> list[tuple[int, int, int, float]]:
        """Template, first word, length and containment of each match.

        For an exact template, every place where it stands. For another, the first of the best
        blocks of each group of matching blocks that overlap.
        """
        by_word, starts = self.by_word, {}
        for at in [i for i, word in enumerate(text) if word in by_word]:
            for number, left in by_word[text[at]]:
                size = len(self.parts[number])
                # Rarer words of the prefix are sought on their own, so `left` bounds what a block
                # first found by this word can share.
                if size <= len(text) and left >= self.needed[number]:
                    starts.setdefault(number, set()).update(range(max(0, at - size + 1), min(at, len(text) - size) + 1))
        found = []
        for number, own in sorted(starts.items()):
            part, members, size = self.parts[number], self.sets[number], len(self.parts[number])
            best = None
            for start in sorted(own):
                block = text[start : start + size]
                shared = len(members.intersection(block))
                if shared < self.needed[number]:
                    continue
                share = shared / len(members)
                if self.templates[number].exact:
                    if block == part:
                        found.append((number, start, size, share))
                elif best and start < best[1] + size:
                    if share > best[3]:
                        best = (number, start, size, share)
                else:
                    found += [best] if best else []
                    best = (number, start, size, share)
            found += [best] if best else []
        return found


def find_licenses(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES) -> DataFrame:
    """doc_id, n_words and matches of every document.

    A match has label, exact, start (words from 0), length (in words) and containment. ``docs`` has
    doc_id and text; other columns are ignored, and null texts are empty.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    vocabulary = frozenset(word for template in templates for word in words(template.text))
    index = TemplateIndex(templates, word_counts(rows, vocabulary))
    match = pa.struct([("label", pa.string()), ("exact", pa.bool_()), ("start", pa.int64()), ("length", pa.int32()), ("containment", pa.float64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1):
                own = words(text.as_py())
                sizes.append(len(own))
                found.append(
                    [
                        {"label": templates[n].label, "exact": templates[n].exact, "start": start, "length": size, "containment": share}
                        for n, start, size, share in index.matches(own)
                    ]
                )
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(match))], ["doc_id", "n_words", "matches"])

    kinds = "doc_id long, n_words long, matches array<struct<label:string,exact:boolean,start:long,length:int,containment:double>>"
    return rows.mapInArrow(search, kinds)
