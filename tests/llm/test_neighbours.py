"""Near duplicates and nearest vectors against all pairs, and the whole pipeline."""

import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from orgpulse.llm import near_duplicates, stages, vector_search
from orgpulse.llm.jobs import read
from orgpulse.operators.components import connected_components


def shingles(text, length=2):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + length]) for i in range(max(len(words) - length + 1, min(len(words), 1)))}


def components_by_all_pairs(rows, length=2):
    """Smallest linked key of every (key, text), by comparing all pairs."""
    sets = [(key, shingles(text, length)) for key, text in rows]
    lowest = {key: key for key, _ in rows}

    def root(key):
        while lowest[key] != key:
            key = lowest[key]
        return key

    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 5 * min(len(x), len(y)) >= 4 * max(len(x), len(y)) and 100 * len(x & y) >= 80 * len(x | y):
                a_root, b_root = sorted((root(a), root(b)))
                lowest[b_root] = a_root
    return {key: root(key) for key, _ in rows}


def edited_copies():
    """Made-up documents: chains of small edits, one large group, and odd rows."""
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "ONE", "one two", "one  two\n", "two one"]
    for group in range(6):
        words = [f"w{rng.randrange(4000)}" for _ in range(60)]
        for _ in range(60 if group == 0 else 12):
            words = words[:]
            for _ in range(rng.choice([0, 1, 2, 3, 6])):
                words[rng.randrange(len(words))] = f"w{rng.randrange(4000)}"
            texts.append(" ".join(words))
    order = rng.sample(range(len(texts)), len(texts))
    return [(1000 + k, t) for k, t in zip(order, texts)]


def test_near_duplicates_against_all_pairs(spark):
    rows = edited_copies()
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id long, text string, key string, size int")
    found = near_duplicates.group_near_duplicates(docs.repartition(4), "doc_id", "text").collect()
    expected = components_by_all_pairs(rows)
    assert {r.doc_id: r.component_id for r in found} == expected and len(found) == len(rows)
    sizes = {k: len(shingles(t)) for k, t in rows}
    assert all(r.n_shingles == sizes[r.doc_id] and r.kept == (r.doc_id == r.component_id) for r in found)


def test_groups_beyond_the_size_of_a_large_component(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LARGE_COMPONENT", 5)
    monkeypatch.setattr(near_duplicates, "_BLOCK_CLASSES", 7)
    rows = edited_copies()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.group_near_duplicates(docs, "doc_id", "text").collect()
    assert {r.doc_id: r.component_id for r in found} == components_by_all_pairs(rows)


def test_near_duplicates_of_the_documents_table(spark):
    docs = read(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents").select("doc_id", "text")
    found = near_duplicates.group_near_duplicates(docs, "doc_id", "text").collect()
    assert {r.doc_id: r.component_id for r in found} == components_by_all_pairs([tuple(r) for r in docs.collect()])


def test_the_near_copy_stage_compares_runs_of_five_words(spark):
    docs = read(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    groups = components_by_all_pairs([tuple(r) for r in docs.select("doc_id", "text").collect()], 5)
    assert stages.drop_near_copies(spark, docs, "").count() == len(set(groups.values())) < len(groups)


@pytest.mark.parametrize("stage", [stages.drop_exact_copies, stages.drop_near_copies])
def test_copies_are_dropped_by_row(spark, stage):
    a, b = (" ".join(f"{letter}{i}" for i in range(40)) for letter in "ab")
    docs = spark.createDataFrame([(3, b), (5, b), (5, a), (7, "twice"), (7, "twice"), (None, a)], "doc_id long, text string")
    left = [(r.doc_id, r.text) for r in stage(spark, docs.filter("doc_id IS NOT NULL"), "").collect()]
    assert sorted(text for _, text in left) == sorted([a, b, "twice"])
    assert (None, a) in [(r.doc_id, r.text) for r in stage(spark, docs, "").collect()]


@pytest.mark.parametrize("stage", [stages.drop_exact_copies, stages.drop_near_copies])
def test_stages_keep_columns_of_any_name(spark, stage):
    names = ["row", "_row", "key", "document", "component", "a.b"]
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(1, text, *names), (2, text, *names)], ["doc_id", "text", *names])
    left = stage(spark, docs, "")
    assert left.columns == docs.columns and [tuple(r)[1:] for r in left.collect()] == [(text, *names)]


def test_near_duplicates_with_missing_and_repeated_keys(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (2, text + " x"), (9, None)], "id long, t string")
    found = near_duplicates.group_near_duplicates(docs, "id", "t").collect()
    assert sorted((r.id or 0, r.component_id or 0) for r in found) == [(0, 0), (2, 2), (3, 2), (3, 2), (9, 9)]
    assert near_duplicates.group_near_duplicates(docs.limit(0), "id", "t").count() == 0


def test_sketches_tell_similar_sets_apart():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 1000, dtype=np.uint64)
    far = rng.integers(0, 1 << 63, 1000, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[n:], far[:n]])) for n in (0, 110, 900)]  # similarity 1, 0.8, 0.05
    _, sketches = near_duplicates.signatures(sets)
    bits = [sum(int(x).bit_count() for x in (sketches[0] ^ s).view(np.uint64)) for s in sketches]
    assert bits[0] == 0 < bits[1] <= near_duplicates.largest_difference(near_duplicates.LEAST_ESTIMATE) < bits[2]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(150)] + [(500, 501), (501, 500), (7, 7), (None, 3)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long").repartition(5)).collect()
    assert {r.id: r.component for r in rows} == {**dict.fromkeys(range(151), 0), 500: 500, 501: 500}
    assert len(rows) == 153


def exact_neighbours(rows, k):
    """All other rows of every query, by cosine and then key."""
    ids, unit = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    found = {}
    for i in np.flatnonzero(ids % 50 == 0):
        score = np.round(unit @ unit[i], 12)
        score[i] = -9
        found[int(ids[i])] = [int(ids[j]) for j in np.lexsort((ids, -score))[:min(k, len(ids) - 1)]]
    return found


def search(df, key="vec_id", vector="embedding"):
    rows = vector_search.nearest(df, key, vector, is_query=df[key] % 50 == 0).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r[key])
        assert r.rank == len(found[r.query_id])
    return found


def test_recall_of_vector_search(spark):
    df = read(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "embeddings")
    expected = exact_neighbours([(r.vec_id, r.embedding) for r in df.collect()], 5)
    found = search(df)
    assert found.keys() == expected.keys() and all(len(f) == 5 for f in found.values())
    assert np.mean([len(set(found[q]) & set(expected[q])) / 5 for q in expected]) >= 0.9


def test_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    same = [1.0, 2.0, -1.0]
    rows = [(i, same) for i in range(200)] + [(i, rng.normal(size=3).tolist()) for i in range(200, 230)]
    odd = [(300, None), (350, [0.0, 0.0, 0.0]), (400, [1.0, None, 2.0]), (450, [float("nan"), 1.0, 1.0]),
           (500, [float("inf"), 1.0, 1.0]), (550, [])]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, id string")
    found = search(df)
    assert found[0] == [1, 2, 3, 4, 5] and found[50] == [0, 1, 2, 3, 4]
    assert found == exact_neighbours(rows, 5)


@pytest.mark.parametrize("n", [0, 1, 3])
def test_fewer_vectors_than_neighbours(spark, n):
    rows = [(i * 50, [float(i + 1), 1.0]) for i in range(n)]
    found = search(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert {q: len(f) for q, f in found.items()} == ({} if n < 2 else {i * 50: n - 1 for i in range(n)})


def test_pipeline_keeps_the_columns_until_it_packs(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read(spark, folder, "documents")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left, stage(spark, left, folder).checkpoint()
        assert left.columns == docs.columns and 0 < left.count() <= before.count()
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == left.count()
