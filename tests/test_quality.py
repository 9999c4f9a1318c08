"""Exact checks of the data-quality and per-day views on the odd tables."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq

import brute
from helpers import data_dir
from orgpulse.plans import post_jobs


def odd():
    return os.path.join(data_dir(), "odd")


def rows(name):
    return pq.read_table(os.path.join(odd(), f"{name}.parquet")).to_pylist()


def _to_int(s):
    body = s[1:] if s and s[:1] in "+-" else s
    if not body or not body.isascii() or not body.isdigit():
        return None
    v = int(s)
    return v if -2**31 <= v < 2**31 else None


def _to_ts(s):
    if not s:
        return None
    if s.isascii() and s.isdigit():
        return float(s)
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S").timestamp() if len(s) == 19 else None
    except ValueError:
        return None


def test_quality_counts_exact(spark, scratch):
    msgs = rows("post_messages")
    decoded = [brute.decode_post(r["value"]) for r in msgs]
    with_id = [d["id"] for d in decoded if d is not None and d["id"] is not None]
    arch = rows("archive_rows")
    subs = rows("submissions")
    want = {
        ("post_messages", "records"): len(msgs),
        ("post_messages", "not_json"): sum(d is None for d in decoded),
        ("post_messages", "no_id"): sum(d is not None and d["id"] is None for d in decoded),
        ("post_messages", "repeated"): len(with_id) - len(set(with_id)),
        ("post_messages", "null_created"): sum(d is not None and d["id"] is not None
                                               and d["created_utc"] is None for d in decoded),
        ("archive_rows", "rows"): len(arch),
        ("archive_rows", "no_body"): sum(r["body"] in (None, "") for r in arch),
        ("archive_rows", "bad_score"): sum(r["score"] not in (None, "") and _to_int(r["score"]) is None
                                           for r in arch),
        ("archive_rows", "bad_timestamp"): sum(_to_ts(r["timestamp"]) is None for r in arch),
        ("archive_rows", "repeated_id"): len(arch) - len({r["id"] for r in arch}),
        ("submissions", "rows"): len(subs),
        ("submissions", "distinct_ids"): len({r["id"] for r in subs}),
        ("submissions", "exact_copies"): len(subs) - len({json.dumps(r, default=str, sort_keys=True)
                                                          for r in subs}),
    }
    got = {(r.source, r.metric): r.value
           for r in post_jobs.ingest_quality_counts(spark, odd(), out_dir=scratch).collect()}
    assert got == want


def test_daily_mentions_exact(spark):
    msgs = rows("post_messages")
    for r in msgs:
        r["timestamp"] = r["timestamp"].timestamp()
    posts = brute.first_arrivals(msgs)
    dictionary = {(r["name"], r["type"]) for r in rows("entity_dictionary")}
    names = {n for n, _ in dictionary}
    orgs = {n for n, t in dictionary if t == "ORG"}
    want = {}
    for i, p in posts.items():
        c = p["created_utc"]
        day = None if c is None else dt.date(1970, 1, 1) + dt.timedelta(days=int(c // 86400))
        for _, name in brute.scan_entities(brute.post_text(p["title"], p["selftext"]), names):
            if name in orgs:
                m, ids = want.setdefault((day, name.strip()), [0, set()])
                want[(day, name.strip())][0] = m + 1
                ids.add(i)
    got = {(r.day, r.entity): (r.mentions, r.posts)
           for r in post_jobs.entity_daily_mentions(spark, odd()).collect()}
    assert got == {k: (m, len(ids)) for k, (m, ids) in want.items()}


def test_case_variants_exact(spark):
    counts = {r.entity: r.mentions for r in
              __import__("orgpulse.plans.reports", fromlist=["x"]).entity_mention_counts(spark, odd()).collect()}
    folded = {}
    for e in counts:
        folded.setdefault(e.lower(), []).append(e)
    want = {(f, e, counts[e]) for f, es in folded.items() if len(es) > 1 for e in es}
    got = {(r.folded, r.entity, r.mentions) for r in post_jobs.entity_case_variants(spark, odd()).collect()}
    assert got == want
