"""Mixing, importance resampling and ranked word search against plain versions, odd rows included."""

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderpulse.llm import lexical_search, mixing, resampling

# Made-up texts: nulls, blanks, repeats, one very long, and letters beyond ASCII.
TEXTS = [None, "", " ,. ", "One", "one TWO Éa ünd two", "one two three four five " * 5, "one two three four five " * 5, "word " * 50_000, "x" * 100_000, "É😀 É", "two, Three-four"]


@pytest.fixture(scope="module")
def documents(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")


@pytest.fixture(scope="module")
def benchmark(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet")


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, score string, rank int").repartition(3)


def _plain_targets(sizes, weights, most=3):
    """Reshare what stands above the limits until nothing does."""
    target, full = {}, set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        shares = sum(weights[s] for s in sizes if s not in full)
        target = {s: most * sizes[s] if s in full else left * weights[s] / shares for s in sizes}
        above = {s for s in sizes if s not in full and target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


def test_targets_stop_at_the_limit(spark):
    rows = {"a": (1000, 1), "b": (10, 2), "c": (40, 3), None: (500, 1), "e": (0, 2), "é": (90, 3)}
    sources = spark.createDataFrame([(s, *v) for s, v in rows.items()], "source string, source_size long, weight int")
    found = {r.source: r.target for r in mixing.targets(sources).collect()}
    assert found == pytest.approx(_plain_targets({s: v[0] for s, v in rows.items()}, {s: v[1] for s, v in rows.items()}))


def test_mix_meets_its_targets(spark, documents):
    sized = documents.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    # A few rows that stand out: no source, no size, nothing in it, and one that holds a third of its source.
    more = spark.createDataFrame([(10_001, None, 50), (10_002, "src1", None), (10_003, "src1", 0), (None, "src2", 70), (10_004, "src3", 12_000)], "doc_id long, source string, size long")
    docs = sized.union(more).withColumn("target", F.lit("old")).drop("target").cache()
    names = [r.source for r in docs.select("source").distinct().orderBy(F.col("source").asc_nulls_last()).collect()]
    weights = spark.createDataFrame([(s, i % 3 + 1) for i, s in enumerate(names)], "source string, weight int")
    mixed = mixing.mix(docs, weights, shard_words=20_000).cache()
    rows = mixed.collect()
    assert len(rows) == docs.count() and all(len(r.places) <= 3 and (r["size"] or not r.places) for r in rows)
    taken, target = Counter(), {r.source: r.target for r in rows}
    for r in rows:
        taken[r.source] += (r["size"] or 0) * len(r.places)
    sizes = {r.source: r.source_size for r in rows}
    assert target == pytest.approx(_plain_targets(sizes, {r.source: r.weight for r in weights.collect()}))
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] for s in names if s is not None)
    # Every shard is a sample of the whole mix, and a rerun gives the same one.
    shards = Counter(p.shard for r in rows for p in r.places)
    assert len(shards) == math.ceil(sum(sizes.values()) / 20_000) and min(shards.values()) > 0.7 * max(shards.values())
    again = mixing.mix(docs.repartition(5), weights, shard_words=20_000).collect()
    key = lambda r: (str(r.doc_id), r.places)
    assert sorted(map(key, again)) == sorted(map(key, rows))
    order = mixing.shuffled(mixed).where("shard = 3").select("position").collect()
    assert len(order) == shards[3] and order == sorted(order)


def test_splitting_tree_keeps_quotas(spark):
    quotas = {1: 1000, 2: 10, 3: 0, 4: 333}
    found = mixing.split_quotas(spark.createDataFrame(list(quotas.items()), "source_no int, n long"), 13).toPandas()
    assert found.groupby("source_no").n.sum().to_dict() == {s: n for s, n in quotas.items() if n}
    per_shard = found.groupby("shard").n.sum()
    assert len(per_shard) == 13 and per_shard.max() - per_shard.min() <= 3
    # The share of the largest source in a shard is that of the mix, up to chance.
    assert found[found.source_no == 1].n.between(60, 95).all()


def _plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2) for i in range(len(words) - n + 1)]


def test_resampling_matches_plain_version(documents, benchmark, odd_docs):
    for docs in (odd_docs, documents):
        texts = {r.doc_id: _plain_features(r.text) for r in docs.collect()}
        corpus, target = Counter(b for _, f in texts.values() for b in f), Counter(b for r in benchmark.collect() for b in _plain_features(r.text)[1])
        s, t = corpus.total(), target.total()
        gain = [math.floor(1000 * math.log((target[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000)))) for b in range(10_000)]
        plain = {}
        for doc_id, (words, found) in texts.items():
            weight = sum(gain[b] for b in found) // len(found) if found else 0
            h = int(sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
            plain[doc_id] = (len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
        best = sorted((i for i in plain if plain[i][0] >= 20), key=lambda i: (-plain[i][3], i))
        ranks = {i: k for k, i in enumerate(best[: len(best) // 4], 1)}
        found = resampling.resample(docs, benchmark).collect()
        assert {r.doc_id: (r.n_words, r.n_features, r.weight, r.score, r["rank"]) for r in found} == {i: (*v, ranks.get(i)) for i, v in plain.items()}


def test_ranks_are_exact_over_many_segments_with_ties(spark):
    random.seed(5)
    # A third of the rows are one and the same; others tie in score.
    rows = [(7, 3)] * 700 + [(random.randrange(500), random.randrange(5)) for _ in range(1400)] + [(None, 9)]
    found = resampling.best_ranked(spark.createDataFrame(rows, "doc_id long, score long").repartition(5), F.col("score") > 0, 50).collect()
    order = sorted(((-s, math.inf if i is None else i) for i, s in rows if s > 0))
    kept = sorted((r["rank"], (-r.score, math.inf if r.doc_id is None else r.doc_id)) for r in found if r["rank"])
    assert len(found) == len(rows) and kept == list(enumerate(order[: len(order) // 2], 1))


def _plain_search(docs, queries, k=20):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    texts = {i: Counter(words(t)) for i, t in docs}
    count, total = sum(1 for c in texts.values() if c), sum(c.total() for c in texts.values())
    df, best = Counter(w for c in texts.values() for w in c), {}
    for item, text in queries:
        scores = defaultdict(int)
        for word in words(text):
            weight = math.floor(1000 * math.log((2 * count + 2) / (2 * df[word] + 1)))
            for i, c in texts.items():
                if c[word]:
                    scores[i] += weight * (1_000_000_000 * c[word] // (1000 * c[word] + 12 * (75 + 25 * c.total() * count // total)))
        best[item] = sorted(((-s, i) for i, s in scores.items() if s > 0))[:k]
    return {(item, rank, i, -s) for item, own in best.items() for rank, (s, i) in enumerate(own, 1)}


def test_word_search_matches_plain_scores(spark, documents, benchmark, odd_docs, monkeypatch):
    # Small blocks, so that bounds and merging of blocks both matter.
    monkeypatch.setattr(lexical_search, "_BLOCK_DOCS", 90)
    items = [(r.item_id, r.text) for r in benchmark.collect()]
    odd = [(1, "one two TWO É"), (2, None), (3, "?!"), (4, "unheard"), (5, "word x word")]
    for docs, queries in ((documents, items), (odd_docs, odd)):
        asked = spark.createDataFrame(queries + queries[:1] + [(None, "one two")], "item_id long, text string")
        found = lexical_search.search(lexical_search.build_index(docs), asked)
        plain = _plain_search([(r.doc_id, r.text) for r in docs.collect()], queries)
        assert found.count() == len(plain) and {tuple(r) for r in found.collect()} == plain


def test_pair_bounds_skip_sooner_and_lose_nothing():
    random = np.random.default_rng(3)
    # Two frequent terms that never share a document, and a rare one.
    docs = np.arange(1000, dtype=np.int32)
    halves = [docs[::2], docs[1::2]]
    query = [lexical_search.Posting(100, 1, slot, own, random.integers(50, 101, len(own))) for slot, own in enumerate(halves)]
    query.append(lexical_search.Posting(120, 1, None, docs[:40], np.full(40, 120)))
    joint = np.zeros((2, 2), np.int64)
    assert lexical_search.bounds(query, joint)[0] == 220 and lexical_search.bounds(query, joint + 200)[0] == 320
    whole = np.zeros(1000, np.int64)
    for posting in query:
        whole[posting.docs] += posting.impacts
    at, scores = lexical_search.best_documents(query, joint, 1000, 20)
    assert at.tolist() == np.lexsort((docs, -whole))[:20].tolist() and (scores == whole[at]).all()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, size long")
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    assert mixing.mix(docs, weights).collect() == [] and mixing.shuffled(mixing.mix(docs, weights)).collect() == []
    assert resampling.resample(docs, items).collect() == []
    assert lexical_search.search(lexical_search.build_index(docs), items).collect() == []
    filled = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    assert lexical_search.search(lexical_search.build_index(filled), items.limit(0)).collect() == []
    assert resampling.resample(filled, items.limit(0)).count() == 1
