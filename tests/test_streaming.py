"""Streams equal their batch statements, for any trigger size and across restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import brute
from helpers import sf_dir
from helpers import T0, messages, post_json
from orgpulse.operators.ingest import decode_messages
from orgpulse.plans import reports
from orgpulse.streaming import batches


def split_table(spark, src: str, name: str, dest: str, pieces: int) -> str:
    """Copy a table into `pieces` files ordered by send time, in a tables folder."""
    df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
    n = df.count()
    ranked = df.withColumn("_k", F.row_number().over(
        __import__("pyspark.sql.window", fromlist=["Window"]).Window.orderBy("timestamp", "partition", "offset")))
    for i in range(pieces):
        part = ranked.where((F.col("_k") > i * n // pieces) & (F.col("_k") <= (i + 1) * n // pieces))
        part.drop("_k").coalesce(1).write.mode("append").parquet(f"{dest}/{name}.parquet")
    return dest


@pytest.fixture(scope="module")
def tables_split(spark, tmp_path_factory):
    dest = str(tmp_path_factory.mktemp("split"))
    src = sf_dir("sf0.001")
    for name in ("post_messages", "totals_messages"):
        split_table(spark, src, name, dest, 4)
    for name in ("entity_dictionary", "lexicon"):
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).write.parquet(f"{dest}/{name}.parquet")
    return dest


def _rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(repr(r[i]) for i in key))


def _lookups(spark, folder):
    spark.createDataFrame([("Acme", "ORG"), ("Globex", "ORG")], "name string, type string").write.parquet(
        folder + "/entity_dictionary.parquet")
    spark.createDataFrame([("rallies", 1), ("plunges", -1)], "word string, polarity int").write.parquet(
        folder + "/lexicon.parquet")


def test_day_batches(spark):
    d = sf_dir()
    per = batches.stream_batch_totals(spark, d).collect()
    run = {(r.batch, r.entity): r for r in batches.stream_running_totals(spark, d).collect()}
    snaps = batches.stream_snapshots(spark, d).collect()
    total = {r.entity: r for r in reports.entity_sentiment_totals(spark, d).collect()}
    last = {}
    for (b, e), r in run.items():
        if e not in last or b > last[e].batch:
            last[e] = r
    assert {e: r.mentions for e, r in last.items()} == {e: r.mentions for e, r in total.items()}
    assert {(r.batch, r.entity) for r in per} == set(run)
    final_batch = max(r.batch for r in snaps)
    final = {r.entity: r.mentions for r in snaps if r.batch == final_batch}
    assert final == {e: r.mentions for e, r in total.items()}
    hist = batches.advice_history(spark, d).collect()
    assert len(hist) == len(snaps)
    assert all(r.changed == (r.previous is not None and r.previous != r.advice) for r in hist)


def test_running_totals_go_on_from_stored_days(spark, scratch):
    # Made-up posts: the second delivery completes a stored day and adds another.
    _lookups(spark, scratch)
    for hours in ((0, 24, 25), (26, 50)):
        messages(spark, [(post_json(id=f"p{h}", title="Acme rallies", created_utc=1706659200.0), 0, h,
                          T0 + dt.timedelta(hours=h)) for h in hours]).write.mode("append").parquet(
            scratch + "/post_messages.parquet")
        got = _rows(batches.stream_running_totals(spark, scratch, out_dir=scratch + "/run"), [5, 0])
    assert got == _rows(batches.stream_running_totals(spark, scratch, out_dir=scratch + "/fresh"), [5, 0])
    assert len(got) >= 3 and max(r[1] for r in got) == 5


def test_totals_upsert_replay(spark, scratch):
    d = sf_dir()
    got = {r.entity: r for r in batches.totals_upsert(spark, d, out_dir=scratch + "/u").collect()}
    want = {r.entity: r for r in reports.entity_sentiment_totals(spark, d).collect()}
    assert {e: r.mentions for e, r in got.items()} == {e: r.mentions for e, r in want.items()}
    store = batches.TotalsStore(spark, scratch + "/u")
    before = sorted(map(tuple, store.read().collect()))
    assert store.upsert(store.read().limit(1), "before-x") is True
    assert store.upsert(store.read().limit(1), "before-x") is False
    assert sorted(map(tuple, store.read().collect())) != before
