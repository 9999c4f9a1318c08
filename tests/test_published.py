"""What jobs publish, read back and compared with what they publish it from."""

from helpers import sf_dir
from orgpulse.operators import ingest
from orgpulse.plans import ingest_jobs
from orgpulse.schemas import POST_COLUMNS
from orgpulse.streaming import batches


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_published_posts_hold_every_post_once_also_after_a_rerun(spark, scratch):
    for _ in range(2):
        ingest_jobs.publish_posts(spark, sf_dir(), scratch)
    records = spark.read.parquet(f"{scratch}/investing")
    assert rows(ingest.decode_messages(records).select(*POST_COLUMNS)) == rows(
        ingest_jobs.union_sources(spark, sf_dir()).select(*POST_COLUMNS))


def test_leaderboard_ranks_each_batch(spark):
    totals = batches.stream_batch_totals(spark, sf_dir()).collect()
    board = {(r.batch, r.entity): r["rank"] for r in batches.batch_leaderboard(spark, sf_dir()).collect()}
    for batch in {r.batch for r in totals}:
        own = sorted((r for r in totals if r.batch == batch), key=lambda r: (-round(r.positive, 9), r.entity))
        assert [board.pop((batch, r.entity)) for r in own] == [*range(1, len(own) + 1)]
    assert not board
