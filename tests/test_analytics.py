"""Analytics jobs against plain-Python statements of their definitions."""

import datetime as dt
import itertools
import os

import pytest
from pyspark.sql import functions as F

from helpers import data_dir, sf_dir
from orgpulse.operators import analytics
from orgpulse.plans import post_jobs, reports


@pytest.fixture(scope="module")
def sets(spark):
    return {r.id: r.entities for r in post_jobs.entity_sets(spark, sf_dir("sf0.01")).collect()}


@pytest.fixture(scope="module")
def scored(spark):
    return {r.id: r for r in post_jobs.scored_posts(spark, sf_dir("sf0.01")).collect()}


def test_sets_sorted_distinct(sets):
    for ents in sets.values():
        assert ents == sorted(set(ents), key=lambda s: s.encode())


def test_cooccurrence_matches_pairs(spark, sets, scored):
    want = {}
    for i, ents in sets.items():
        for a, b in itertools.combinations(ents, 2):
            k = (a, b)
            n, w = want.get(k, (0, 0.0))
            want[k] = (n + 1, w + scored[i].weight)
    got = {(r.entity_a, r.entity_b): (r.posts, r.weight)
           for r in post_jobs.entity_cooccurrence(spark, sf_dir("sf0.01")).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-6


def test_components_match_union_find(spark, sets):
    counts = {}
    for ents in sets.values():
        for a, b in itertools.combinations(ents, 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    parent = {e: e for ents in sets.values() for e in ents}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for (a, b), n in counts.items():
        if n >= 2:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for e in parent:
        groups.setdefault(find(e), []).append(e)
    want = {e: (min(g), len(g)) for g in groups.values() for e in g}
    got = {r.entity: (r.component, r.size)
           for r in post_jobs.entity_cooccurrence_components(spark, sf_dir("sf0.01")).collect()}
    assert got == want


def test_top_posts(spark, scored):
    pairs = {(r.entity, r.id) for r in reports.posts_by_entity(spark, sf_dir("sf0.01")).collect()}
    got = post_jobs.top_posts_per_entity(spark, sf_dir("sf0.01"), k=3).collect()
    by = {}
    for e, i in pairs:
        by.setdefault(e, []).append((-scored[i].weight, i))
    want = {(e, n + 1, i) for e, lst in by.items() for n, (_, i) in enumerate(sorted(lst)[:3])}
    assert {(r.entity, r.rank, r.id) for r in got} == want


def test_approx_within_bounds(spark):
    d = sf_dir("sf0.01")
    truth = {}
    for r in reports.posts_by_entity(spark, d).collect():
        truth[r.entity] = truth.get(r.entity, 0) + 1
    est = {r.entity: r.estimate for r in post_jobs.approx_entity_reach(spark, d).collect()}
    assert set(est) == set(truth)
    assert all(abs(est[e] - truth[e]) <= 0.05 * truth[e] + 1 for e in truth)
    counts = {r.entity: r.mentions for r in reports.entity_mention_counts(spark, d).collect()}
    n = sum(counts.values())
    top = post_jobs.approx_top_entities(spark, d, k=20).orderBy("rank").collect()
    c = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    assert len(top) == min(20, len(counts))
    assert all(abs(r.estimate - counts[r.entity]) <= 0.001 * n for r in top)
    assert all(counts[r.entity] >= c - 0.002 * n for r in top)
    returned = {r.entity for r in top}
    assert all(e in returned for e, v in counts.items() if v > c + 0.002 * n)


def test_quantiles_are_members(spark):
    d = sf_dir("sf0.01")
    q = {r.entity: r for r in post_jobs.approx_weight_quantiles(spark, d).collect()}
    from orgpulse.plans.context import Tables
    from orgpulse.plans.scoring import org_occurrences, score_posts
    t = Tables(spark, d)
    occ = org_occurrences(score_posts(reports.topic_posts(t), t.lexicon_rules), t.matcher,
                          keep=("id", "weight")).collect()
    vals = {}
    for r in occ:
        vals.setdefault(r.entity, []).append(r.weight)
    for e, vs in vals.items():
        n = len(vs)
        for qq, v in ((0.5, q[e].p50), (0.9, q[e].p90)):
            assert v in vs
            assert sum(x < v for x in vs) <= qq * n + 0.01 * n + 1
            assert sum(x <= v for x in vs) >= qq * n - 0.01 * n - 1


def test_quality_counts_shape(spark):
    got = post_jobs.ingest_quality_counts(spark, os.path.join(data_dir(), "odd")).collect()
    assert len(got) == 13 and all(r.value >= 0 for r in got)


def test_late_buckets_and_case_variants(spark):
    d = os.path.join(data_dir(), "odd")
    buckets = {r.bucket for r in post_jobs.late_post_counts(spark, d).collect()}
    assert buckets <= {"unknown", "future", "<1h", "1h-1d", "1d-7d", ">=7d"}
    for r in post_jobs.entity_case_variants(spark, d).collect():
        assert r.folded == r.entity.lower()


def test_mention_spikes_are_exact(spark):
    # Made-up counts: seven days with 8 mentions and seven without give baseline 4, deviation 4.
    day = dt.date(2024, 1, 20)
    rows = [(day - dt.timedelta(days=2 * i + 1), e, 8) for i in range(7) for e in ("tie", "spike")]
    rows += [(day, "tie", 16), (day, "spike", 17), (day, "few", 9), (day, "new", 10)]
    got = {r.entity: (r.baseline, r.spike) for r in analytics.mention_spikes(
        spark.createDataFrame(rows, "day date, entity string, mentions bigint")).where(
        F.col("day") == F.lit(day)).collect()}
    assert got == {"tie": (4.0, False), "spike": (4.0, True), "few": (0.0, False), "new": (0.0, True)}
