"""Property tests: round trips and invariances over generated inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
from helpers import sf_dir
from orgpulse.functions import text, wire
from orgpulse.plans import reports

TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)
POST = st.tuples(TEXT, st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)), TEXT,
                 st.one_of(st.none(), TEXT), st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)),
                 st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False)),
                 st.one_of(st.none(), TEXT))
SLOW = settings(max_examples=5, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


@SLOW
@given(st.lists(POST, min_size=1, max_size=30))
def test_post_json_round_trip(spark, posts):
    schema = ("title string, score int, id string, url string, comms_num int, "
              "created_utc double, selftext string")
    df = spark.createDataFrame(posts, schema)
    back = df.select(wire.decode_post(wire.encode_post()).alias("p")).select("p.*")
    assert back.collect() == df.collect()


@SLOW
@given(st.lists(st.tuples(st.one_of(st.none(), TEXT), st.one_of(st.none(), TEXT)), min_size=1, max_size=30))
def test_post_text_matches_python_strip(spark, pairs):
    df = spark.createDataFrame(pairs, "title string, selftext string")
    got = [r[0] for r in df.select(text.post_text()).collect()]
    assert got == [brute.post_text(t, s) for t, s in pairs]


def test_totals_independent_of_partitioning(spark):
    base = {r.entity: r for r in reports.entity_sentiment_totals(spark, sf_dir()).collect()}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = {r.entity: r for r in reports.entity_sentiment_totals(spark, sf_dir()).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert set(base) == set(other)
    for e in base:
        assert base[e].mentions == other[e].mentions
        assert all(brute.close(a, b) for a, b in zip(tuple(base[e])[2:], tuple(other[e])[2:]))
