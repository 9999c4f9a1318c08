"""Distributed ranking equals sorting the whole table."""

import random

from pyspark.sql import functions as F

from orgpulse.operators.ranking import global_rank


def test_global_rank_matches_sort(spark):
    rnd = random.Random(3)
    rows = [(f"e{i:04d}", float(rnd.randint(0, 50))) for i in range(700)]
    df = spark.createDataFrame(rows, "entity string, positive double").repartition(7)
    got = {r.entity: r.rank for r in global_rank(df, [F.desc("positive"), F.asc("entity")]).collect()}
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {e: i + 1 for i, (e, _) in enumerate(want)}


def test_global_rank_empty_and_single(spark):
    empty = spark.createDataFrame([], "entity string, positive double")
    assert global_rank(empty, ["entity"]).count() == 0
    one = spark.createDataFrame([("a", 1.0)], "entity string, positive double")
    assert [r.rank for r in global_rank(one, ["entity"]).collect()] == [1]
