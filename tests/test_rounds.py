"""Producer rounds and the seen-id store survive reruns."""

import os


from helpers import data_dir
from orgpulse.plans import rounds


def test_seen_ids_upsert_idempotent(spark, scratch):
    odd = os.path.join(data_dir(), "odd")
    first = sorted(map(tuple, rounds.seen_ids_upsert(spark, odd, out_dir=scratch).collect()))
    second = sorted(map(tuple, rounds.seen_ids_upsert(spark, odd, out_dir=scratch).collect()))
    assert first == second
    assert len({r[0] for r in first}) == len(first)


def test_archive_rounds_never_resend(spark, scratch):
    odd = os.path.join(data_dir(), "odd")
    a = rounds.archive_replay_round(spark, odd, n=5, out_dir=scratch).collect()
    b = rounds.archive_replay_round(spark, odd, n=5, out_dir=scratch).collect()
    ids_a, ids_b = {r.id for r in a}, {r.id for r in b}
    assert len(a) == len(ids_a) and not ids_a & ids_b
    assert min(r.row_no for r in b) > max(r.row_no for r in a)
    sent = spark.read.parquet(scratch + "/topic")
    assert sent.count() == len(a) + len(b)


def test_round_resumes_after_stop_before_upsert(spark, scratch):
    odd = os.path.join(data_dir(), "odd")
    rnd = rounds.ProducerRound(spark, scratch)
    from orgpulse.operators import ingest
    from orgpulse.plans.context import Tables
    t = Tables(spark, odd)
    rnd.store.initialize(t.seen_ids)
    # Simulate a stop after planning and publishing round 0, before the upsert.
    plan = ingest.next_unseen_posts(t.archive_rows, rnd.store.read(), 4)
    plan.write.mode("overwrite").parquet(scratch + "/plan/round=0")
    rnd._publish(0, spark.read.parquet(scratch + "/plan/round=0"))
    resumed = rounds.archive_replay_round(spark, odd, n=4, out_dir=scratch).collect()
    planned = {r.id for r in spark.read.parquet(scratch + "/plan/round=0").collect()}
    assert {r.id for r in resumed} == planned
    assert spark.read.parquet(scratch + "/topic").count() == len(planned)


def test_live_round_second_time_sends_nothing(spark, scratch):
    odd = os.path.join(data_dir(), "odd")
    a = rounds.live_poll_round(spark, odd, out_dir=scratch).count()
    b = rounds.live_poll_round(spark, odd, out_dir=scratch).count()
    assert a > 0 and b == 0
