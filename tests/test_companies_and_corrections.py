"""The report per company, and stored totals that follow dictionary changes."""

from collections import defaultdict

import pytest

import brute
from helpers import arrow_rows, sf_dir
from orgpulse.operators.companies import company_report
from orgpulse.operators.counted_totals import CountedTotals
from orgpulse.operators.entities import EntityMatcher
from orgpulse.operators.totals import entity_totals
from orgpulse.plans import post_jobs, reports
from orgpulse.plans.context import Tables
from orgpulse.plans.scoring import org_occurrences

TOTALS = "entity string, mentions bigint, negative double, neutral double, positive double"
LISTING = "entity string, ticker string, exchange string"
NAMES = "name string, type string"


def companies_of(totals: dict, listing) -> dict:
    """Company -> its names, merging groups of names one link at a time."""
    group = {}

    def find(name):
        while group.setdefault(name, name) != name:
            name = group[name]
        return name

    for row in listing:
        a, b = ((row[c] or "").strip().lower() for c in ("entity", "ticker"))
        if a and b:
            group[find(a)] = find(b)
    out = defaultdict(list)
    for entity in totals:
        out[find(entity.strip().lower())].append(entity)
    return {min(names, key=lambda e: (-totals[e][0], e)): sorted(names) for names in out.values()}


def check_companies(got, totals, listing):
    want = {}
    for company, names in companies_of(totals, listing).items():
        m, n, u, p = (sum(totals[e][k] for e in names) for k in range(4))
        if m >= 10 and (n, u, p) != (0, 0, 0):
            want[company] = (names, m, brute.advice(m, n, u, p), p)
    assert {r.company: (r.names, r.mentions, r.advice) for r in got} == {c: v[:3] for c, v in want.items()}
    assert all(brute.close(r.positive, want[r.company][3]) for r in got)
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    assert [r.company for r in got] == [r.company for r in sorted(got, key=lambda r: (-r.positive, r.company))]


def test_company_report_on_the_topic(spark):
    totals = {r.entity: tuple(r)[1:] for r in reports.entity_sentiment_totals(spark, sf_dir("sf0.01")).collect()}
    got = reports.company_report(spark, sf_dir("sf0.01")).orderBy("rank").collect()
    check_companies(got, totals, arrow_rows("sf0.01", "company_listing"))
    assert any(len(r.names) > 1 for r in got)


def test_companies_by_chains_case_and_empty_names(spark):
    # Made-up organisations.
    totals = {"Acme": (6, 0.0, 1.0, 2.0), "ACME": (6, 1.0, 0.0, 1.0), "ACM": (2, 0.0, 0.0, 1.0),
              "Roadrunner": (3, 0.0, 0.5, 0.0), "Globex": (12, 4.0, 0.0, 0.0), "": (10, 0.0, 0.0, 1.0),
              "Zero": (20, 0.0, 0.0, 0.0), "Ünion": (5, 0.0, 0.0, 1.0), "üNION": (5, 0.0, 0.0, 1.0)}
    listing = [(" acme", "ACM", "X"), ("Acme Holding", "acm ", "Y"), ("acme holding", "RR", None), ("Roadrunner", "rr", "X"),
               ("Globex", "", "X"), ("", "ACM", "X"), (None, "GLX", "X"), ("Globex", None, "X"), (" acme", "ACM", "X")]
    got = company_report(spark.createDataFrame([(e, *v) for e, v in totals.items()], TOTALS),
                         spark.createDataFrame(listing, LISTING)).orderBy("rank").collect()
    assert got[0].company == "ACME" and got[0].names == ["ACM", "ACME", "Acme", "Roadrunner"]
    check_companies(got, totals, [dict(zip(("entity", "ticker"), row)) for row in listing])
    assert company_report(spark.createDataFrame([], TOTALS), spark.createDataFrame([], LISTING)).count() == 0


def fresh_totals(posts, names):
    return {r.entity: tuple(r)[1:] for r in entity_totals(org_occurrences(posts, EntityMatcher.from_table(names))).collect()}


def same_totals(got: dict, want: dict) -> bool:
    return got.keys() == want.keys() and all(
        got[e][0] == want[e][0] and all(map(brute.close, got[e][1:], want[e][1:])) for e in want)


def test_totals_follow_the_dictionary(spark, scratch):
    posts = post_jobs.scored_texts(spark, sf_dir()).checkpoint()
    names = Tables(spark, sf_dir()).entity_dictionary
    old, new = names.where("crc32(name) % 3 != 0"), names.where("crc32(name) % 3 != 1")
    store = CountedTotals(spark, scratch)
    store.count(posts, old)
    before = fresh_totals(posts, old)
    assert same_totals({r.entity: tuple(r)[1:] for r in store.read().collect()}, before)
    moved = {r.entity: r for r in store.update(posts, new).collect()}
    after = fresh_totals(posts, new)
    assert same_totals({r.entity: tuple(r)[1:] for r in store.read().collect()}, after)
    changed = {e for e in before.keys() | after.keys() if before.get(e, (0,))[0] != after.get(e, (0,))[0]}
    assert changed and changed <= moved.keys()
    for e, r in moved.items():
        assert r.gained + r.lost > 0 and r.gained - r.lost == after.get(e, (0,))[0] - before.get(e, (0,))[0]
        assert all(map(brute.close, tuple(r)[3:], after.get(e, (0, 0.0, 0.0, 0.0))))
    assert store.update(posts, new).count() == 0
    assert same_totals({r.entity: tuple(r)[1:] for r in store.read().collect()}, after)


@pytest.mark.parametrize("taker_type", ["ORG", "PERSON"])
def test_longer_names_take_occurrences_from_shorter_ones(spark, scratch, taker_type):
    # Made-up posts.
    posts = spark.createDataFrame([("1", "Acme Corp. and Acme", "positive", 0.1), ("2", "Acme Corp.", "negative", 0.3),
                                   ("3", "Globex", "neutral", 1.0), ("4", "", "neutral", 1.0)],
                                  "id string, text string, label string, weight double")
    old = spark.createDataFrame([("Acme", "ORG"), ("Globex", "ORG")], NAMES)
    store = CountedTotals(spark, scratch)
    store.count(posts, old)
    moved = store.update(posts, old.unionByName(spark.createDataFrame([("Acme Corp.", taker_type)], NAMES)))
    want = {"Acme": (0, 2, 1, 0.0, 0.0, 0.1)}
    if taker_type == "ORG":
        want["Acme Corp."] = (2, 0, 2, 0.3, 0.0, 0.1)
    assert {r.entity: tuple(r)[1:] for r in moved.collect()} == want
    gone = store.update(posts, spark.createDataFrame([("Globex", "ORG"), ("Globex", "ORG")], NAMES)).collect()
    assert {r.entity: tuple(r)[3:] for r in gone} == {e: (0, 0.0, 0.0, 0.0) for e in want}
    assert [r.entity for r in store.read().collect()] == ["Globex"]
