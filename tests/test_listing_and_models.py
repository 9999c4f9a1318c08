"""Totals of the live listing, models in jobs, exact sums and leave-one-out advice."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from helpers import  sf_dir
from orgpulse.functions.rule_models import TickerRecogniser
from orgpulse.operators.analytics import decisive_posts
from orgpulse.operators.totals import entity_totals
from orgpulse.plans.context import Tables
from orgpulse.plans.scoring import org_occurrences, score_posts
from orgpulse.schemas import POST_COLUMNS
from orgpulse.streaming import listing

SCORED = "sign int, label string, weight double, orgs array<string>"


def rounded(df):
    return {r.entity: (r.mentions, *(round(x, 9) for x in (r.negative, r.neutral, r.positive))) for r in df.collect()}


@pytest.fixture(scope="module")
def polls(spark, tmp_path_factory):
    """The polls in four files that are out of order in time, with made-up late changes."""
    folder = str(tmp_path_factory.mktemp("polls"))
    rows = spark.read.parquet(f"{sf_dir()}/submissions.parquet")
    late = rows.where("crc32(id) % 3 = 0").groupBy("id").agg(F.max_by(F.struct(rows.columns), "fetched_at").alias("r"))
    later = late.select("r.*").withColumn("fetched_at", F.col("fetched_at") + F.expr("INTERVAL 1 DAY"))
    gone = later.withColumn("selftext", F.when(F.expr("crc32(id) % 2 = 0"), "[deleted]")).withColumn("score", F.lit(9))
    for k in range(4):
        (rows.unionByName(gone).where(F.pmod(F.xxhash64("id", "fetched_at"), F.lit(4)) == k).coalesce(1)
         .write.mode("append").parquet(f"{folder}/submissions.parquet"))
    for name in ("entity_dictionary", "lexicon"):
        spark.read.parquet(f"{sf_dir()}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_listing_totals_equal_a_fresh_count(spark, polls, scratch):
    t = Tables(spark, polls)
    latest = {}
    for r in t.submissions.collect():
        if r.id not in latest or r.fetched_at > latest[r.id].fetched_at:
            latest[r.id] = r
    kept = [(r.id, r.title, r.selftext, r.score, r.num_comments, r.created_utc, r.url) for r in latest.values()
            if r.selftext not in ("[deleted]", "[removed]")]
    assert 0 < len(kept) < len(latest)
    posts = spark.createDataFrame(kept, "id string, title string, selftext string, score int, comms_num int, "
                                        "created_utc double, url string").select(*POST_COLUMNS)
    expected = rounded(entity_totals(org_occurrences(score_posts(posts, t.lexicon_rules), t.matcher)))
    assert rounded(listing.live_listing_totals(spark, polls, f"{scratch}/one")) == expected
    assert rounded(listing.live_listing_totals(spark, polls, f"{scratch}/many", max_per_trigger=1)) == expected
    assert rounded(listing.live_listing_totals(spark, polls, f"{scratch}/many", max_per_trigger=1)) == expected
    stored = spark.read.parquet(f"{scratch}/many/post_scores")
    assert set(stored.columns) == {"id", "label", "weight", "orgs", "batch_id"}


def test_tickers_are_whole_words():
    texts = ["$QGP and QGP's", "QGPx qgp QG _QGP ÉQGP QGP1 ABCDEF", ""]
    assert [[t for t, _ in spans] for spans in TickerRecogniser()(texts)] == [["QGP", "QGP"], [], []]


def advice_of(posts, entity):
    named = [(label, weight * orgs.count(entity), orgs.count(entity)) for _, label, weight, orgs in posts if entity in orgs]
    sums = {x: sum(w for label, w, _ in named if label == x) for x in ("positive", "negative", "neutral")}
    total = sum(sums.values())
    if sum(n for *_, n in named) < 10 or total == 0:
        return "insufficient"
    margin = sums["positive"] / total - sums["negative"] / total
    return "Buy" if margin > 0.15 else "Sell" if -margin > 0.15 else "Hold"


def test_decisive_posts_against_removing_each_in_turn(spark):
    rng = random.Random(11)
    posts = [(f"p{i}", rng.choice(["positive", "negative", "neutral"]), rng.choice([0.0, 0.5, 1.0, 3.25]),
              rng.choices("ABCD", [8, 4, 2, 1], k=rng.randint(0, 3))) for i in range(60)]
    posts += [(f"z{i}", "positive", 0.3 * (i == 0), ["Z"]) for i in range(12)]
    found = {r.entity: (r.advice, r.posts, r.decisive) for r in decisive_posts(
        spark.createDataFrame(posts, "id string, label string, weight double, orgs array<string>")).collect()}
    expected = {}
    for entity in "ABCDZ":
        advice, naming = advice_of(posts, entity), [p for p in posts if entity in p[3]]
        if advice != "insufficient":
            changed = sum(advice_of([q for q in posts if q is not p], entity) != advice for p in naming)
            expected[entity] = (advice, len(naming), changed)
    assert found == expected and found["Z"] == ("Buy", 12, 1)
