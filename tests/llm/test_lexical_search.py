"""Ranked search against scoring every document for every query."""

import math
import os
import random
import re
from collections import Counter

import pyarrow.parquet as pq

from orgpulse import session
from orgpulse.llm import lexical_search
from orgpulse.llm.jobs import ranked_documents, read


def terms_of(text):
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected_ranking(documents, queries, k=10):
    counts = [(key, Counter(terms_of(text))) for key, text in documents if key is not None]
    n_documents, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    asked = {}
    for key, text in queries:
        asked.setdefault(key, set()).update(terms_of(text))
    for query, terms in asked.items():
        scored = []
        for key, c in counts:
            norm = 10 + 90 * sum(c.values()) * n_documents // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t in terms if c[t])
            if score > 0:
                scored.append((-score, key))
        for rank, (score, key) in enumerate(sorted(scored)[:k], 1):
            yield query, rank, key, -score


def compare(found, documents, queries):
    order = lambda row: (str(row[0]), row[1])
    assert sorted(map(tuple, found.collect()), key=order) == sorted(expected_ranking(documents, queries), key=order)


def made_up_corpus():
    rng = random.Random(8)
    words = [f"w{int(rng.paretovariate(0.7)) % 400}" for _ in range(5000)]
    texts = [None, "", "...", "W1 w1-w1", "É é w2", "w3"] + ["w5 w7 rare"] * 30
    texts += [" ".join(rng.sample(words, rng.randrange(1, 120))) for _ in range(500)]
    documents = [(rng.choice([i, i, i, 3, None]), t) for i, t in enumerate(texts)]
    queries = [(1, None), (2, ""), (3, "unheard of"), (4, "w5, W7! rare"), (4, "w9"), (None, "é w2"), (5, "w1")]
    queries += [(10 + i, " ".join(rng.sample(words, 25))) for i in range(12)]
    return documents, queries


def test_ranking_against_all_scores(spark, monkeypatch):
    documents, queries = made_up_corpus()
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in documents], "doc_id long, text string, score int, rank string")
    items = spark.createDataFrame(queries, "item_id long, text string")
    compare(lexical_search.search_documents(docs.repartition(3), "doc_id", "text", items, "item_id", "text"),
            documents, queries)
    monkeypatch.setattr(lexical_search, "SEGMENT_TERMS", 3000)
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", 100)
    monkeypatch.setattr(lexical_search, "_SHORT_INTERVAL", 2)
    monkeypatch.setattr(lexical_search, "_OPENED_AT_ONCE", 3)
    compare(lexical_search.search_documents(docs, "doc_id", "text", items, "item_id", "text"), documents, queries)


def test_the_benchmark_items(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = [[tuple(r) for r in read(spark, folder, table).select(key, "text").collect()]
            for table, key in (("documents", "doc_id"), ("benchmark", "item_id"))]
    compare(ranked_documents(spark, folder), *rows)


def test_no_documents_or_queries(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    for documents, items in ((docs.limit(0), docs), (docs, docs.limit(0)), (docs.selectExpr("doc_id", "'' AS text"), docs)):
        items = items.withColumnRenamed("doc_id", "item_id")
        assert lexical_search.search_documents(documents, "doc_id", "text", items, "item_id", "text").count() == 0


def test_stored_segments_stay_small(spark, scratch, monkeypatch):
    monkeypatch.setattr(session, "run_folder", lambda *_: scratch)
    docs = spark.range(0, 6000, 1, 1).selectExpr(
        "id AS doc_id", "concat(repeat('five words of a text ', 100), if(id < 20, 'rare', 'other')) AS text")
    items = spark.createDataFrame([(1, "rare text")], "item_id long, text string")
    found = lexical_search.search_documents(docs, "doc_id", "text", items, "item_id", "text").collect()
    assert [r.doc_id for r in sorted(found, key=lambda r: r.rank)] == list(range(10))
    segments = spark.read.parquet(f"{scratch}/index")
    assert segments.agg({"n_terms": "max"}).first()[0] < 200_000
    for file in os.listdir(f"{scratch}/index"):
        if file.endswith(".parquet"):
            stored = pq.ParquetFile(f"{scratch}/index/{file}").metadata
            assert all(stored.row_group(i).num_rows <= 32 for i in range(stored.num_row_groups))
