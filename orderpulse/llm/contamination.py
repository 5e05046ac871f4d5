"""Find benchmark items in training documents with built-in expressions only.

A document is compared with an item in windows as long as the item, or shorter where the
document begins or ends within the item. Five-word shingles of both
are hashed; a window that is similar enough must share one of the item's first few shingles
(so many that the others can't reach the threshold alone), which says where windows are worth
a look. Their SimHash fingerprints, over words, are cut into one block more than the bits that
may differ, so every pair within that radius agrees on a block. What is found that way is
verified by the exact similarity of the weighted shingles. Equal windows are compared once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.tables import written

SHINGLE = 5


def _words(text: str) -> Column:
    """Lower-case words; one empty word for a null or blank text."""
    return F.split(F.btrim(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), F.lit(" \t\n\r\f\x0b")), r"\s+")


def _places(words: str) -> Column:
    """Where the runs of five words begin, from 0; null without any."""
    return F.when(F.size(words) >= SHINGLE, F.sequence(F.lit(0), F.size(words) - SHINGLE))


def _shingle(words: str, at: Column) -> Column:
    return F.xxhash64(*[F.get(words, at + i) for i in range(SHINGLE)])


def _shingles(words: str) -> Column:
    """Hashes of the runs of five words, in order."""
    return F.transform(_places(words), lambda at: _shingle(words, at))


def _fingerprint(words: str) -> Column:
    """SimHash over words: a bit is 1 if set in over half of the words' hashes."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    ones = lambda bit: F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int"))
    bits = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda bit: F.when(ones(bit) * 2 > F.size(words), F.lit("1")).otherwise(F.lit("0")))
    return F.array_join(F.reverse(bits), "")


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two lists of shingles; a shingle's weight is how often it occurs."""
    count = lambda all_, one: F.size(F.filter(all_, lambda x: x == one))
    total = lambda f: F.aggregate(F.array_union(a, b), F.lit(0), lambda n, s: n + f(count(a, s), count(b, s)))
    return total(F.least) / total(F.greatest)


def find_contamination(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, radius: int = 16) -> DataFrame:
    """doc_id, item_id, start (the window's first word, from 0) and similarity of each match.

    ``docs`` has doc_id and text, ``benchmark`` has item_id and text; other columns are ignored.
    For each document and item the best window is given, the first of equals. Fingerprints may
    differ in ``radius`` bits, and similarity is at least ``least``. Items of fewer than five words,
    null texts and rows without an id have no matches.
    """
    items = benchmark.select(F.col("item_id").cast("long"), _words("text").alias("item_words")).where("item_id is not null")
    items = items.withColumn("item_shingles", _shingles("item_words")).where("size(item_shingles) > 0")
    items = written(items.withColumn("item_bits", _fingerprint("item_words")), "benchmark-items")
    first = F.size("item_shingles") - F.ceil(F.size("item_shingles") * least).cast("int") + 1
    # The order by hash is the same for every item, and as good as random.
    prefix = F.slice(F.array_sort(F.transform("item_shingles", lambda s, i: F.struct(s.alias("shingle"), i.alias("place")))), F.lit(1), first)
    seeds = written(
        items.select(F.explode(prefix).alias("seed"), F.size("item_words").alias("size")).select("seed.shingle", "seed.place", "size").distinct(), "benchmark-seeds"
    )

    texts = docs.select(F.col("doc_id").cast("long"), _words("text").alias("words")).where("doc_id is not null")
    # Exploding numbers, not hashes, keeps the hashing in generated code.
    places = texts.select("doc_id", "words", F.explode(_places("words")).alias("at"))
    places = places.select("doc_id", F.size("words").alias("n_words"), "at", _shingle("words", F.col("at")).alias("shingle")).join(seeds, "shingle")
    # Where the item would reach over an edge of the document, the part inside is one window, and the nearest whole one another.
    begin = F.col("at") - F.col("place")
    inside = F.struct(F.greatest(F.lit(0), begin).alias("start"), (F.col("size") + F.least(F.lit(0), begin)).alias("length"), "size")
    whole = F.struct(F.greatest(F.lit(0), F.least(begin, F.col("n_words") - F.col("size"))).alias("start"), F.col("size").alias("length"), "size")
    places = places.select("doc_id", F.explode(F.array_distinct(F.array(inside, whole))).alias("spot"))
    # Texts don't travel with their shingles: each is read again, once, for all its windows.
    spots = written(places.groupBy("doc_id").agg(F.collect_set("spot").alias("spots")), "benchmark-spots")
    cut = texts.join(spots, "doc_id").select("doc_id", "words", F.explode("spots").alias("spot"))
    window = F.slice("words", F.col("spot.start") + 1, F.col("spot.length")).alias("window")
    windows = written(cut.select("doc_id", "spot.start", "spot.size", window).distinct(), "benchmark-windows")

    blocks = radius + 1
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    keys = lambda bits: F.posexplode(F.array(*[F.substring(bits, a + 1, b - a) for a, b in zip(cuts, cuts[1:])])).alias("block", "value")
    distinct = windows.select("window", "size").distinct().withColumn("bits", _fingerprint("window"))
    left = distinct.select("window", "bits", "size", keys("bits"))
    right = items.select("item_id", "item_bits", "item_shingles", F.size("item_words").alias("size"), keys("item_bits"))
    differ = F.aggregate(F.sequence(F.lit(1), F.lit(64)), F.lit(0), lambda n, i: n + (F.substring("bits", i, F.lit(1)) != F.substring("item_bits", i, F.lit(1))).cast("int"))
    near = left.join(right, ["size", "block", "value"]).where(differ <= radius).select("window", "size", "item_id", "item_shingles").distinct()
    near = near.withColumn("similarity", similarity(_shingles("window"), F.col("item_shingles"))).where(F.col("similarity") >= least)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best")
    matches = windows.join(near.select("window", "size", "item_id", "similarity"), ["window", "size"]).groupBy("doc_id", "item_id").agg(best)
    return matches.select("doc_id", "item_id", (-F.col("best.back")).alias("start"), "best.similarity")
