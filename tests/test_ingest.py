"""Ingest operators on small made-up rows and on the odd tables."""

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import brute
from helpers import data_dir
from helpers import T0, messages, post_json
from orgpulse.operators import ingest
from orgpulse.sources.archive_csv import read_archive_csv, write_archive_csv


def odd(name):
    return os.path.join(data_dir(), "odd", f"{name}.parquet")


def test_first_arrival_and_idempotence(spark):
    # Made-up records: id a sent twice (later copy has more votes), one bad record.
    vals = [(post_json(id="a", score=1), 1, 5, T0 + dt.timedelta(seconds=5)),
            (post_json(id="a", score=9), 0, 2, T0 + dt.timedelta(seconds=9)),
            (post_json(id="b", score=2), 0, 3, T0),
            (post_json(id="b", score=3), 1, 1, T0),
            (b'{"id": "c"', 0, 4, T0),
            (post_json(id=None), 0, 5, T0)]
    posts = ingest.posts_from_messages(messages(spark, vals))
    got = {r.id: (r.score, r.partition, r.offset) for r in posts.collect()}
    assert got == {"a": (1, 1, 5), "b": (2, 0, 3)}
    again = ingest.first_by(posts, "id", ["arrived_at", "partition", "offset"])
    assert sorted(again.collect()) == sorted(posts.collect())


def test_odd_topic_posts_match_rules(spark):
    rows = pq.read_table(odd("post_messages")).to_pylist()
    for r in rows:
        r["timestamp"] = r["timestamp"].timestamp()
    want = brute.first_arrivals(rows)
    got = {r.id: r for r in ingest.posts_from_messages(spark.read.parquet(odd("post_messages"))).collect()}
    assert set(got) == set(want)
    for i, w in want.items():
        g = got[i]
        assert (g.title, g.selftext, g.score, g.comms_num, g.created_utc, g.url, g.partition, g.offset) == \
               (w["title"], w["selftext"], w["score"], w["comms_num"], w["created_utc"], w["url"],
                w["partition"], w["offset"])


def _brute_archive(rows):
    def to_int(s):
        if s is None:
            return None
        body = s[1:] if s[:1] in "+-" else s
        if not body or not body.isascii() or not body.isdigit():
            return None
        v = int(s)
        return v if -2**31 <= v < 2**31 else None

    def to_ts(s):
        if s is None or s == "":
            return None
        if s.isascii() and s.isdigit():
            return float(s)
        try:
            d = dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
        if len(s) != 19:
            return None
        return d.replace(tzinfo=dt.timezone.utc).timestamp()

    kept = {}
    for r in sorted(rows, key=lambda r: r["row_no"]):
        if r["body"] is None or r["body"] == "":
            continue
        kept.setdefault(r["id"], r)
    return {i: (r["row_no"], r["body"], to_int(r["score"]), to_int(r["comms_num"]), to_ts(r["timestamp"]))
            for i, r in kept.items()}


def test_archive_ingest_matches_rules(spark):
    rows = pq.read_table(odd("archive_rows")).to_pylist()
    want = _brute_archive(rows)
    got = {r.id: (r.row_no, r.selftext, r.score, r.comms_num, r.created_utc)
           for r in ingest.archive_ingest(spark.read.parquet(odd("archive_rows"))).collect()}
    assert got == want


def test_filter_has_body_keeps_blank(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, " "), (4, "\n\t"), (5, "x")],
                               "row_no bigint, body string")
    assert [r.row_no for r in ingest.filter_has_body(df).orderBy("row_no").collect()] == [3, 4, 5]


def test_submissions_first_poll(spark):
    rows = pq.read_table(odd("submissions")).to_pylist()
    best = {}
    for r in rows:
        if r["id"] not in best or r["fetched_at"] < best[r["id"]]["fetched_at"]:
            best[r["id"]] = r
    got = {r.id: r for r in ingest.submissions_ingest(spark.read.parquet(odd("submissions"))).collect()}
    assert set(got) == set(best)
    for i, r in best.items():
        assert (got[i].score, got[i].comms_num, got[i].selftext) == (r["score"], r["num_comments"], r["selftext"])


def test_union_exclude_next_newest(spark):
    live = ingest.submissions_ingest(spark.read.parquet(odd("submissions")))
    arch = ingest.archive_ingest(spark.read.parquet(odd("archive_rows")))
    u = ingest.union_sources(live, arch)
    assert u.count() == live.count() + arch.count()
    seen = spark.read.parquet(odd("seen_ids"))
    seen_ids = {r.id for r in seen.collect()}
    left = ingest.exclude_seen(live, seen)
    assert {r.id for r in left.collect()} == {r.id for r in live.collect()} - seen_ids
    nxt = ingest.next_unseen_posts(spark.read.parquet(odd("archive_rows")), seen, 7).collect()
    cand = sorted((r.row_no, r.id) for r in arch.collect() if r.id not in seen_ids)[:7]
    assert [(r.row_no, r.id) for r in sorted(nxt, key=lambda r: r.position)] == cand
    assert [r.position for r in sorted(nxt, key=lambda r: r.position)] == list(range(1, len(cand) + 1))
    assert ingest.next_unseen_posts(spark.read.parquet(odd("archive_rows")), seen, 0).count() == 0
    top = ingest.newest_posts(live, 5).orderBy("position").collect()
    want = sorted([r for r in live.collect() if r.created_utc is not None],
                  key=lambda r: (-r.created_utc, r.id))[:5]
    assert [r.id for r in top] == [r.id for r in want]


def test_search_keyword_case(spark):
    live = ingest.submissions_ingest(spark.read.parquet(odd("submissions")))
    community = live.groupBy("subreddit").count().orderBy(F.desc("count")).first().subreddit
    a = {r.id for r in ingest.search_posts(live, community, "STOCK").collect()}
    b = {r.id for r in ingest.search_posts(live, community, "stock").collect()}
    c = {r.id for r in ingest.search_posts(live, community, "").collect()}
    assert a == b and a <= c
    assert c == {r.id for r in live.where(F.col("subreddit") == community).collect()}


def test_archive_csv_round_trip(spark, scratch):
    # Made-up archive fields with newlines, doubled quotes, trailing backslashes, emoji.
    rows = [("t1", "5", "a", "u", "1", "1.0", 'line1\nline2 "q" \\', "2024-01-01 00:00:00"),
            ("t,2", "", "b", None, "x", None, "", "n/a"),
            ("🙂", "7", "c", "u3", "2", "2.0", " ", "1700000000")]
    cols = ["title", "score", "id", "url", "comms_num", "created", "body", "timestamp"]
    df = spark.createDataFrame(rows, ", ".join(c + " string" for c in cols))
    write_archive_csv(df.select(*reversed(cols)), scratch + "/csv")
    back = read_archive_csv(spark, scratch + "/csv").orderBy("record_no").collect()
    assert [r.record_no for r in back] == [1, 2, 3]
    for r, w in zip(back, rows):
        for c, v in zip(cols, w):
            assert (r[c] or "") == (v or ""), c
