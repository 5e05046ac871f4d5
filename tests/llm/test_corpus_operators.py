"""The corpus operators against brute force, round trips and held-out rows, odd rows included."""

import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from orderpulse.llm import (
    bit_index,
    contamination,
    html_text,
    language_id,
    licenses,
    packing,
    passages,
    pii,
    queries,
    simhash,
    toxicity,
)
from orderpulse.llm.components import components
from orderpulse.llm.samples import held_out

# Made-up texts: nulls, blanks, repeats, characters beyond ASCII, and one without any space.
SHARED = "a passage of more than fifty bytes that several of these documents hold, é included"
TEXTS = [
    None, "", "   ", "one", "One two  three\nfour five six", "One two  three\nfour five six", SHARED, f"before {SHARED} after",
    f"{SHARED} {SHARED}", "x" * 3000, "é😀" * 40, "ab" * 60 + " tail", "ends with spaces   ", "\n\n mixed \t white   space \n",
    "one <|endoftext|> two<|endoftext|>",
]
KIND = "doc_id long, text string, label string, component_id int"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, text, "x", None) for i, text in enumerate(TEXTS)], KIND).repartition(3)


@pytest.fixture(scope="module")
def documents(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_repeated_passages_match_brute_force(spark, odd_docs, documents):
    for docs in (odd_docs, documents.limit(150)):
        rows = {r.doc_id: (r.text or "").encode() for r in docs.select("doc_id", "text").collect()}
        found = {r.doc_id: r for r in passages.remove_repeated_passages(docs.where(F.col("doc_id").isin(list(rows)))).collect()}
        owner = {}
        for doc_id, text in sorted(rows.items()):
            gone = np.zeros(len(text), bool)
            for at in range(len(text) - 49):
                if owner.setdefault(text[at : at + 50], doc_id) < doc_id:
                    gone[at : at + 50] = True
            assert bytes(found[doc_id].kept) == bytes(np.frombuffer(text, np.uint8)[~gone])
            assert found[doc_id].n_spans == np.count_nonzero(np.diff(np.concatenate([[0], gone.astype(int)])) == 1)


def test_blind_trie_orders_strings():
    random.seed(2)
    strings = [bytes(random.choice(b"ab") for _ in range(8)) for _ in range(300)]
    trie = passages.BlindTrie(strings[0], 0)
    for i, s in enumerate(strings[1:], 1):
        trie.add(s, i)
    groups = list(trie.groups())
    assert [strings[g[0]] for g in groups] == sorted(set(strings))
    assert all(len({strings[i] for i in g}) == 1 for g in groups) and sum(map(len, groups)) == 300


def _plain_fingerprint(text, words=4):
    parts = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(odd_docs, documents):
    for docs in (odd_docs, documents):
        found = docs.select("doc_id", "text").toPandas().merge(simhash.near_duplicates(docs).toPandas(), on="doc_id").sort_values("doc_id")
        bits, ids, parent = found.fingerprint.to_numpy().view(np.uint64), found.doc_id.tolist(), {}

        def root(x):
            while parent.setdefault(x, x) != x:
                x = parent[x]
            return x

        assert [int(b) for b in bits[:100]] == [_plain_fingerprint(t) for t in found.text[:100]]
        for i, own in enumerate(bits):
            for j in np.flatnonzero(np.bitwise_count(bits[i + 1 :] ^ own) <= 4) + i + 1:
                a, b = root(ids[i]), root(ids[j])
                parent[max(a, b)] = min(a, b)
        assert found.component_id.tolist() == [root(i) for i in ids]


def test_large_shards_are_split_without_losing_links(spark, monkeypatch):
    random.seed(4)
    values = sorted({sum(1 << b for b in random.sample(range(20), random.randrange(8))) for _ in range(250)})
    nodes = spark.createDataFrame(list(enumerate(values)), "node long, fingerprint long")
    groups = lambda size: {tuple(r) for r in components(simhash.links(nodes, 2, size)).collect()}
    whole = groups(10_000)
    monkeypatch.setattr(simhash, "_HELD", 40)
    assert groups(30) == whole


def _plain_pii(text):
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
    found = []
    for rank, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text or ""):
            digits = [int(c) for c in m[0] if c.isdecimal()][::-1]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
            right = (True, rank == 1 and all(int(p) <= 255 for p in m[0].split(".")), 14 <= len(digits) <= 19 and luhn, 10 <= len(digits) <= 15)
            if right[rank]:
                found.append((m.start(), rank, m.end()))
    return sorted(found)


def test_personal_data_matches_plain_patterns(spark, documents):
    random.seed(3)
    # Invented addresses and numbers, and noise made of the signs that patterns look for.
    texts = [*TEXTS, "😀 a@b.co 10.0.0.1", "a@b.c_d@e.f", "4111 1111 1111 1111", "+1 (555) 010-9999", "1.2.3.4.5.6.7.8", "call 555-010-1234", "GB82 WEST 1234 5698 7654 32"]
    texts += ["".join(random.choices("0123456789 .-+@a(b)", k=200)) for _ in range(150)]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("pii", F.lit(1))
    for docs in (made, documents):
        rows = pii.find_personal_data(docs).collect()
        assert all([(s.start, s.rank, s.end) for s in r.pii if s.rank < 4] == _plain_pii(r.text) for r in rows)
    kinds = {r.text: [s.kind for s in r.pii] for r in pii.find_personal_data(made).collect()}
    assert kinds["call 555-010-1234"] == ["local_phone"] and kinds["GB82 WEST 1234 5698 7654 32"] == ["iban"]
    assert "😀 [EMAIL] [IP]" in {r.text for r in pii.redact(pii.find_personal_data(made)).collect()}


def test_personal_data_is_counted_by_kind(spark, scratch):
    # Invented addresses and numbers; the order of kinds in a text differs from their order in the list.
    texts = ["+1 (555) 010-9999, 10.0.0.1 and a@b.co, c@d.co", "4111 1111 1111 1111", "10.0.0.1 10.0.0.2 10.0.0.3", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = queries.personal_data(spark, scratch).select("doc_id", "n_email", "n_ip", "n_card", "n_phone")
    assert sorted(map(tuple, found.collect())) == [(0, 2, 1, 0, 1), (1, 0, 0, 1, 0), (2, 0, 3, 0, 0), (3, 0, 0, 0, 0)]


def test_very_long_texts(spark, ranks):
    # Made-up runs that make patterns and word splitters work hardest.
    runs = ["1", "1 ", "a.", "a@", "1.", "+1 ", "word ", "é", "AB12 ", " "]
    docs = spark.createDataFrame([(i, run * 300_000) for i, run in enumerate(runs)], "doc_id long, text string").repartition(4)
    items = docs.where("doc_id = 6").selectExpr("doc_id item_id", "substr(text, 1, 100) text")
    assert pii.redact(pii.find_personal_data(docs)).count() == simhash.near_duplicates(docs).count() == len(runs)
    assert packing.pack(docs, ranks).agg(F.count_distinct("doc_id")).first()[0] == len(runs)
    assert [r.doc_id for r in contamination.find_contamination(docs, items).collect()] == [6]


def test_licenses(spark, odd_docs):
    texts = ["The MIT License. MIT license", "GNU General, Public License", "license apache", "Licensed under CC BY-NC 4.0.", "all rights reserved", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in licenses.find_licenses(docs).collect()}
    exact = lambda i: [(m.label, m.start) for m in rows[i].matches if m.exact]
    assert exact(0) == [("mit", 1), ("mit", 3)] and exact(1) == [("gpl", 0)] and exact(2) == [] and exact(3) == [("cc-by", 2)]
    assert {m.label for m in rows[3].matches} == {"cc-by", "cc-by-nc"} and rows[4].matches[0].label == "all-rights-reserved"
    assert rows[5].n_words == 0 and licenses.find_licenses(odd_docs).count() == len(TEXTS)


def test_vector_search_is_exact(spark):
    random = np.random.default_rng(1)
    rows = [(i, [float(x) for x in random.normal(0, 0.1, 12)]) for i in range(300)] + [(300, None), (301, [1.0, None]), (302, [float("nan")] * 12), (303, [])]
    rows += [(400 + i, [0.5] * 12) for i in range(8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    found = bit_index.top_k(vectors, vectors.where("vec_id % 50 = 0")).collect()
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in rows if i < 300 or i >= 400}
    for query in range(0, 450, 50):
        own = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        order = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5] if query in whole else []
        assert own == [(k, i, -s) for k, (s, i) in enumerate(order, 1)]


def test_repeated_vectors_take_one_place(spark):
    rows = [(1, [1.0, 0.0])] + [(2, [0.9, 0.0])] * 7 + [(i, [0.9 - i / 20, 0.0]) for i in range(3, 9)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").coalesce(1)
    found = bit_index.top_k(vectors, vectors.where("vec_id in (1, 2)")).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(1, i) for i in (2, 3, 4, 5, 6)] + [(2, i) for i in (1, 3, 4, 5, 6)]


def test_packing_round_trip(odd_docs, documents, ranks):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(ranks.replace(".tiktoken", ".json"))
    for docs in (odd_docs, documents.limit(200)):
        docs = docs.select("doc_id", "text").toPandas().pipe(docs.sparkSession.createDataFrame) if docs is odd_docs else docs
        found = packing.pack(docs, ranks, 256).toPandas().sort_values(["sequence_id", "offset"])
        sizes = found.groupby("sequence_id").length.sum()
        assert (sizes.iloc[:-1] == 256).all() and (found.offset == found.groupby("sequence_id").length.cumsum() - found.length).all()
        for doc_id, pieces in found.sort_values("start").groupby("doc_id"):
            ids = np.frombuffer(b"".join(pieces.ids), "<u4").tolist()
            assert ids[-1] == 1 and len(ids) == pieces.doc_tokens.iloc[0]
            if docs.count() == len(TEXTS):
                assert ids[:-1] == whole.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids


def test_benchmark_leaks(spark, documents, data_root):
    item = "the quick brown fox jumps over the lazy dog near the old river bank while seven small birds sing quietly today"
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (None, item)], "item_id long, text string")
    texts = [f"start {item.upper()} end", item.replace("today", "now"), item.replace("dog", "cat"), "clean text about a quick brown fox jumps over", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.start): r.similarity for r in contamination.find_contamination(docs, items).collect()}
    assert set(found) == {(0, 1, 1), (1, 1, 0)} and found[0, 1, 1] == 1.0
    benchmark = spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet")
    plain = lambda text: " ".join(text.lower().split())
    verbatim = {(d.doc_id, b.item_id) for d in documents.collect() for b in benchmark.collect() if plain(b.text) in plain(d.text)}
    assert verbatim <= {(r.doc_id, r.item_id) for r in contamination.find_contamination(documents, benchmark).collect()}


def test_benchmark_items_cut_off_by_the_document(spark):
    # Made-up words: an item of 59, without its last or first ones, alone or beside other text.
    item, other = [f"word{i}" for i in range(59)], [f"other{i}" for i in range(40)]
    texts = [item[:-1], item[:-10], other + item[:-6], item[6:] + other, item[:30]]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    found = contamination.find_contamination(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert {r.doc_id: (r.start, round(r.similarity * 55)) for r in found} == {0: (0, 54), 1: (0, 45), 2: (40, 49), 3: (0, 49)}


def test_language_of_held_out_documents(documents, odd_docs):
    model = language_id.train(documents.where(~held_out()))
    rows = language_id.identify(documents.where(held_out()), model).select("lang", "lang_pred", "lang_rejected").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97 and np.mean([r.lang_rejected for r in rows]) < 0.01
    odd = {r.doc_id: r for r in language_id.identify(odd_docs, model).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].lang_rejected for i in (0, 1, 2)) and odd[3].lang_pred != "und"


def test_toxicity(spark):
    random.seed(1)
    # An invented vocabulary; "grubnok" and "flazzit" play the toxic words.
    clean = ["table", "garden", "winter", "letter", "morning", "paper", "simple", "yellow"]
    rows = [(i, " ".join(random.choices(clean, k=20) + (["grubnok", "flazzit"] if i % 3 == 0 else [])), int(i % 3 == 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs)
    tests = [("a garden grubnok", 1), ("a winter gru8n0k", 1), ("yellow g r u b n o k", 1), ("simple flaaazzit", 1), ("simple yellow paper", 0), ("", 0), (None, 0)]
    # The same words spelled out with marks and look-alikes, several in a row, stretched, and chained.
    tests += [(t, 1) for t in ("g r u b n o k!", "a yellow f l @ z z i t.", "p a p e r g r u b n o k t a b l e", "f-l-a-z-z-i-t", "simple gr" + "u" * 60 + "bnok")]
    tests += [("-".join(clean + ["gru8nok"] + clean), 1), ("t a b l e g a r d e n", 0), ("".join(clean), 0)]
    found = toxicity.score(spark.createDataFrame([(t, k) for k, t in enumerate(t for t, _ in tests)], "text string, k int"), model).orderBy("k").collect()
    assert [int(r.toxicity >= 0.3) for r in found] == [label for _, label in tests]


def test_frequent_words_come_from_all_texts(spark):
    # Made-up texts; only the first two have a label.
    docs = spark.createDataFrame([(i, "plain words" if i < 2 else "rarely labelled") for i in range(8)], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([(0, 0), (1, 1)], "doc_id long, toxic int"))
    assert set(model.spelling.words) == {"rarely", "labelled"}


def test_page_text(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    model = html_text.train(pages)
    page = """<html><head><title>T</title></head><body><header><p>Site name</p></header><div class="menu"><a href="/">Home</a></div>
      <div class="cookie-notice">We use cookies</div><article><h1>Title &amp; more</h1><p>First <b>bold</b>
      paragraph, which is about something.</p><script>var x = "<p>no</p>";</script><p>Second paragraph, a little longer.</p></article>
      <form>Your name <input></form><section class="comments"><p>I liked this very much.</p></section><footer>Contact</footer></body></html>"""
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<nav>Menu</nav>")], "page_id int, html string").withColumn("text", F.lit("old"))
    found = {r.page_id: r.text for r in html_text.extract(rows, model).collect()}
    assert found == {1: "Title & more\nFirst bold paragraph, which is about something.\nSecond paragraph, a little longer.", 2: "", 3: "", 4: ""}


def test_silent_elements_end_where_they_should():
    texts = lambda html: [text for _, text in html_text.blocks(html)]
    assert texts("<body><script>for(i=0;i<n;i++){a='<p>'}</script><p>One</p><STYLE>a>b{}</Style ><p>Two</p><script>x</script></body>") == ["One", "Two"]
    assert texts("<html><head><title>a <b</title><meta charset=utf-8><body><p>One</p></body></html>") == ["One"]
    assert html_text.blocks("<head><title>T</title><link rel=icon><p>One") == [(("p",), "One")]
    assert texts("<svg><style>a<b</style><text>no</text></svg><p>One</p>") == ["One"]


def test_empty_tables(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, html string")
    for found in (
        passages.remove_repeated_passages(docs), simhash.near_duplicates(docs), pii.redact(pii.find_personal_data(docs)), licenses.find_licenses(docs),
        bit_index.top_k(vectors, vectors), toxicity.score(docs, toxicity.train(docs, docs)), packing.pack(docs, ranks),
        contamination.find_contamination(docs, items), language_id.identify(docs, language_id.train(docs)), html_text.extract(pages, html_text.train(pages, steps=1)),
    ):
        assert found.collect() == []
