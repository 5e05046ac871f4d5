"""The corpus pipeline stage by stage and from end to end, recall of benchmark leaks, odd web pages, and long lists of spans."""

import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderpulse.llm import contamination, html_text, language_id, passages, pii, simhash
from orderpulse.llm.samples import held_out

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    """Documents with odd rows among them, one leaked benchmark item, and made-up personal data."""
    target = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars")
    benchmark = spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet")
    benchmark.write.parquet(f"{target}/benchmark.parquet")
    clean = docs.where("lang = 'en' and n_chars between 800 and 1500").orderBy("doc_id").first().text.split("\n")[0]
    item = benchmark.orderBy("item_id").first().text
    rows = [(5000, None, None, None, None), (5001, "", "en", "x", 0), (5002, f"{clean} {item}", "en", None, 1), (5003, f"{clean} write to someone@example.org now", "en", "x", 1)]
    rows += [(5004, f"{clean} and nothing else here at all", "en", "x", 1)] * 2
    docs.unionByName(spark.createDataFrame(rows, DOCS)).write.parquet(f"{target}/documents.parquet")
    return target


def test_pipeline_from_end_to_end(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder).cache()
        assert docs.columns == [*corpus_pipeline.COLUMNS]
        kept[name] = {r.doc_id for r in before.select("doc_id").collect()} - {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.count() > 0.7 * before.count()
    assert {5000, 5001} <= kept["language ID"] and 5002 in kept["decontamination"] and not kept["personal data"]
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert texts[5003].endswith("write to [EMAIL] now") if 5003 in texts else 5003 in kept["near-duplicates"]
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(texts)


def test_stages_take_empty_tables(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], DOCS), folder).collect() == []


def test_near_benchmark_items_are_found(spark):
    random.seed(8)
    word = lambda: "".join(random.choices("abcdefghijklmnop", k=random.randint(2, 7)))
    items = [[word() for _ in range(random.randint(15, 70))] for _ in range(60)]
    shingles = lambda words: Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    alike = lambda a, b: (a & b).total() / max(1, (a | b).total())
    docs = []
    for doc_id in range(600):
        own = list(items[doc_id % 60])
        for _ in range(random.randint(0, 2)):
            # Changes near an end leave more of an item alike than those in its middle.
            own[random.choice([0, 1, 2, -1, -2, -3, len(own) // 2])] = word()
        docs.append([*(word() for _ in range(random.randint(0, 30))), *own, *(word() for _ in range(random.randint(0, 30)))])
    expected = {}
    for doc_id, words in enumerate(docs):
        item = items[doc_id % 60]
        best = max(alike(shingles(words[at : at + len(item)]), shingles(item)) for at in range(len(words) - len(item) + 1))
        if best >= 0.8:
            expected[doc_id, doc_id % 60] = best
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(docs)], "doc_id long, text string")
    asked = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.find_contamination(table, asked).collect()}
    for low, high in ((0.8, 0.85), (0.85, 0.9), (0.9, 1.01)):
        band = {pair for pair, best in expected.items() if low <= best < high}
        assert len(band) > 20 and len(band & found) >= 0.95 * len(band)
    assert found <= expected.keys()


def test_unknown_languages_are_rejected(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text", "lang")
    model = language_id.train(docs.where(~held_out() & (F.col("lang") != "de")))
    found = language_id.identify(docs.where(held_out()), model).groupBy((F.col("lang") == "de").alias("new")).agg(F.avg(F.col("lang_rejected").cast("int")).alias("share"))
    shares = {r.new: r.share for r in found.collect()}
    assert shares[True] > 0.9 and shares[False] < 0.01
    strange = ["Это предложение написано по-русски, и в нём достаточно слов.", "これは日本語で書かれた文章です。", "qzx wvk jrp lmn bgt hyu fds ewq plk mnb"]
    rows = language_id.identify(spark.createDataFrame([(t,) for t in strange], "text string"), model).collect()
    assert all(r.lang_rejected for r in rows)


def test_page_layouts_and_broken_markup(spark, data_root):
    model = html_text.train(spark.read.parquet(f"{data_root}/sf0.01/pages.parquet"))
    body = "<h1>The heading</h1><p>First paragraph of a text about something.</p><p>Let <math><mi>x</mi>=2</math> hold, as the second one says.</p></article>"
    starts = ['<body><article class="post format-ad">', '<body><article class="related-post">', '<body class="has-header-image"><article>', '<body><svg><svg></svg><text>no</text></svg><article id="p17">']
    pages = spark.createDataFrame([(i, f'<html>{s}{body}<div class="cookie-notice">We use cookies</div><footer>Contact</footer>') for i, s in enumerate(starts)], "page_id int, html string")
    for row in html_text.extract(pages, model).collect():
        assert row.text.split("\n") == ["The heading", "First paragraph of a text about something.", "Let x=2 hold, as the second one says."]
    for html in ("<a " * 400_000, '<p class="' * 200_000, "<svg>" + "<script " * 150_000, "<p>a</p><a '\">" * 80_000):
        begin = time.time()
        html_text.blocks(html)
        assert time.time() - begin < 15


def test_many_spans_take_linear_time(spark):
    def seconds(count: int) -> float:
        text = " ".join(f"user{i}@example.org" for i in range(count))
        begin = time.time()
        row = pii.redact(pii.find_personal_data(spark.createDataFrame([(text,)], "text string"))).first()
        assert len(row.pii) == count and row.text == " ".join(["[EMAIL]"] * count)
        return time.time() - begin

    seconds(10_000)
    assert seconds(40_000) < 4 * seconds(20_000) + 3


def test_tree_edges_are_followed_in_large_shards(spark, monkeypatch):
    random.seed(9)
    values = sorted({sum(1 << b for b in random.sample(range(24), random.randrange(9))) for _ in range(400)})
    nodes = spark.createDataFrame(list(enumerate(values)), "node long, fingerprint long")
    found = lambda: {frozenset(r[:2]) for r in simhash.links(nodes, 2, 10_000).collect()}
    plain = found()
    monkeypatch.setattr(simhash, "_LEAF", 8)
    assert found() == plain


def test_tied_groups_keep_their_own_numbers():
    random.seed(10)
    text = bytes(random.choice(b"ab") for _ in range(6000))
    import numpy as np

    at = np.arange(len(text) - 30)
    order, starts = passages.sorted_groups(np.frombuffer(text, np.uint8), at, 30)
    groups = [sorted(g.tolist()) for g in np.split(order, starts[1:])] if len(order) else []
    plain: dict = {}
    for i in at.tolist():
        plain.setdefault(text[i : i + 30], []).append(i)
    assert groups == [plain[s] for s in sorted(plain) if len(plain[s]) > 1]
