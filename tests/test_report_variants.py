"""Report variants against plain-Python statements, on the odd tables."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

import brute
from helpers import data_dir
from orgpulse.operators import report
from orgpulse.plans import reports


def odd():
    return os.path.join(data_dir(), "odd")


def rows(name):
    return pq.read_table(os.path.join(odd(), f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module")
def rules():
    lex = rows("lexicon")
    pos = {r["word"] for r in lex if r["polarity"] == 1}
    neg = {r["word"] for r in lex if r["polarity"] == -1}
    dictionary = {(r["name"], r["type"]) for r in rows("entity_dictionary")}
    return pos, neg, dictionary


def _same(got_rows, want_rows, extra=()):
    got = {tuple(getattr(r, k) for k in extra) + (r.entity,): r for r in got_rows}
    want = {tuple(w[k] for k in range(len(extra))) + (w[len(extra)],): w for w in want_rows}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        off = len(extra)
        assert g.mentions == w[off + 1] and g.advice == w[off + 5] and g.rank == w[off + 6]
        assert all(brute.close(a, b) for a, b in zip((g.negative, g.neutral, g.positive), w[off + 2:off + 5]))


def test_community_report(spark, rules):
    pos, neg, dictionary = rules
    best = {}
    for r in rows("submissions"):
        if r["id"] not in best or r["fetched_at"] < best[r["id"]]["fetched_at"]:
            best[r["id"]] = r
    by_comm = {}
    for r in best.values():
        p = dict(r, comms_num=r["num_comments"])
        by_comm.setdefault(r["subreddit"], {})[r["id"]] = p
    want = []
    for comm, posts in by_comm.items():
        want += [(comm,) + w for w in brute.report(brute.entity_totals(posts, dictionary, pos, neg))]
    got = reports.community_sentiment_report(spark, odd()).collect()
    _same(got, want, extra=("subreddit",))


def test_keyword_report_laws(spark):
    a = sorted(map(tuple, reports.keyword_sentiment_report(spark, odd(), "EARNINGS").collect()))
    b = sorted(map(tuple, reports.keyword_sentiment_report(spark, odd(), "earnings").collect()))
    assert a == b
    full = sorted(map(tuple, reports.keyword_sentiment_report(spark, odd(), "").collect()))
    rep = reports.report.build_report(reports.topic_totals(reports.Tables(spark, odd())))
    assert full == sorted(map(tuple, rep.collect()))


def test_archive_report(spark, rules, scratch):
    pos, neg, dictionary = rules

    def to_int(s):
        body = s[1:] if s and s[:1] in "+-" else s
        if not body or not body.isascii() or not body.isdigit():
            return None
        v = int(s)
        return v if -2**31 <= v < 2**31 else None

    def to_ts(s):
        if not s:
            return None
        if s.isascii() and s.isdigit():
            return float(s)
        try:
            return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S").replace(
                tzinfo=dt.timezone.utc).timestamp() if len(s) == 19 else None
        except ValueError:
            return None

    kept = {}
    for r in sorted(rows("archive_rows"), key=lambda r: r["row_no"]):
        if r["body"] is None or r["body"] == "":
            continue
        kept.setdefault(r["id"], r)
    posts = {i: {"title": r["title"], "selftext": r["body"], "score": to_int(r["score"]),
                 "comms_num": to_int(r["comms_num"]), "created_utc": to_ts(r["timestamp"])}
             for i, r in kept.items()}
    want = brute.report(brute.entity_totals(posts, dictionary, pos, neg))
    got = reports.archive_sentiment_report(spark, odd(), out_dir=scratch).collect()
    _same(got, want)


def test_listed_report(spark):
    listing = rows("company_listing")
    names = {}
    for r in listing:
        names.setdefault(r["entity"].strip(), set()).add(r["ticker"])
    rep = {r.entity: r for r in reports.listed_companies(spark, odd()).collect()}
    assert all(r.is_listed == (e in names) for e, r in rep.items())
    listed = reports.listed_sentiment_report(spark, odd()).orderBy("rank").collect()
    expect = sorted((r for r in rep.values() if r.is_listed), key=lambda r: r.rank)
    assert [r.entity for r in listed] == [r.entity for r in expect]
    assert [r.rank for r in listed] == list(range(1, len(listed) + 1))
    assert all(r.tickers == sorted(names[r.entity]) for r in listed)


def test_weekly_sentiment(spark, rules):
    from orgpulse.plans import post_jobs
    pos, neg, dictionary = rules
    msgs = rows("post_messages")
    for r in msgs:
        r["timestamp"] = r["timestamp"].timestamp()
    posts = brute.first_arrivals(msgs)
    names = {n for n, _ in dictionary}
    orgs = {n for n, t in dictionary if t == "ORG"}
    want = {}
    for p in posts.values():
        c = p["created_utc"]
        if c is None:
            week = None
        else:
            day = dt.date(1970, 1, 1) + dt.timedelta(days=int(c // 86400))
            week = day - dt.timedelta(days=day.weekday())
        text = brute.post_text(p["title"], p["selftext"])
        lab = brute.label(brute.polarity(text, pos, neg))
        w = brute.weight(p["score"], p["comms_num"], p["created_utc"])
        for _, name in brute.scan_entities(text, names):
            if name in orgs:
                e = want.setdefault((week, name.strip()), [0, 0.0, 0.0, 0.0])
                e[0] += 1
                e[{"negative": 1, "neutral": 2, "positive": 3}[lab]] += w
    got = {(r.week, r.entity): r for r in post_jobs.entity_weekly_sentiment(spark, odd()).collect()}
    assert set(got) == set(want)
    by_entity = {}
    for (week, e), v in want.items():
        assert got[(week, e)].mentions == v[0]
        assert got[(week, e)].advice == brute.advice(*v)
        if week is not None:
            by_entity.setdefault(e, []).append(week)
    for e, weeks in by_entity.items():
        weeks.sort()
        for a, b in zip(weeks, weeks[1:]):
            assert got[(b, e)].previous == got[(a, e)].advice
        assert got[(weeks[0], e)].previous is None


def test_advice_groups_follow_report_order(spark):
    rep = reports.report.build_report(reports.topic_totals(reports.Tables(spark, odd()))).collect()
    want = {}
    for r in sorted(rep, key=lambda r: r.rank):
        want.setdefault(r.advice, []).append(r.entity)
    got = reports.advice_groups(spark, odd()).collect()
    assert {(r.advice, r.position, r.entity, r.group_size) for r in got} == {
        (a, i + 1, e, len(es)) for a, es in want.items() for i, e in enumerate(es)}


def test_ticker_report_adds_up_names(spark):
    # Made-up totals and listing, with a repeated row and a name under two tickers.
    totals = spark.createDataFrame([("Acme", 6, 0.0, 1.0, 4.0), ("Acme Corp.", 5, 0.0, 0.0, 2.0),
                                    ("Globex", 9, 0.0, 0.0, 9.0)],
                                   "entity string, mentions bigint, negative double, neutral double, positive double")
    listing = spark.createDataFrame([("Acme ", "ACM"), ("Acme", "ACM"), ("Acme Corp.", "ACM"), ("Acme Corp.", "ACX"),
                                     ("Globex", "GLX")], "entity string, ticker string")
    got = [tuple(r) for r in report.ticker_report(totals, listing).collect()]
    assert got == [("ACM", ["Acme", "Acme Corp."], 11, 0.0, 1.0, 6.0, "Buy", 1)]

