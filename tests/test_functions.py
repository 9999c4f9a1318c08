"""Column functions: weights, advice, text, parsing and wire formats."""

import json
import math

import pytest
from pyspark.sql import functions as F

import brute
from helpers import AS_OF, messages, post_json
from orgpulse.functions import advice, text, weights, wire
from orgpulse.functions.sentiment import Lexicon, argmax_label, label_of, lexicon_probs, polarity

DAY = 86400


@pytest.mark.parametrize("score,comms,age,expected", [
    (0, 0, 0, 1.0), (500, 100, 0, 4.0), (9999, 9999, 0, 4.0), (250, 50, 7 * DAY, 1.125),
    (None, None, 14 * DAY, 0.25), (0, 0, -3600, 1.0), (-250, 0, 0, 0.5), (-1000, 0, 0, -1.0),
])
def test_post_weight_cases(spark, score, comms, age, expected):
    df = spark.createDataFrame([(score, comms, float(AS_OF - age))],
                               "score int, comms_num int, created_utc double")
    got = df.select(weights.post_weight(as_of=AS_OF)).first()[0]
    assert math.isclose(got, expected, rel_tol=1e-12)


def test_null_creation_time_weighs_zero(spark):
    df = spark.createDataFrame([(500, 100, None)], "score int, comms_num int, created_utc double")
    assert df.select(weights.post_weight(as_of=AS_OF)).first()[0] == 0.0


@pytest.mark.parametrize("m,neg,neu,pos,expected", [
    (9, 0, 0, 5, "insufficient"), (10, 0, 0, 5, "Buy"), (10, 0, 0, 0, "insufficient"),
    (20, 0, 17, 3, "Hold"), (20, 1, 15, 4, "Buy"), (20, 4, 15, 1, "Sell"),
    (60, 0, 30.8207, 45.6389, "Buy"), (144, 24.7065, 118.8169, 0, "Sell"),
    (117, 36.9615, 342.6900, 0, "Hold"),
])
def test_advice_boundaries(spark, m, neg, neu, pos, expected):
    df = spark.createDataFrame([(m, float(neg), float(neu), float(pos))],
                               "mentions bigint, negative double, neutral double, positive double")
    assert df.select(advice.investment_advice()).first()[0] == expected
    assert brute.advice(m, float(neg), float(neu), float(pos)) == expected


def test_advice_swap_law(spark):
    rows = [(m, float(n), float(u), float(p)) for m in (10, 30) for n in (0, 1, 4)
            for u in (0, 5) for p in (0, 2, 9)]
    df = spark.createDataFrame(rows, "mentions bigint, negative double, neutral double, positive double")
    got = df.select(advice.investment_advice().alias("a"),
                    advice.investment_advice(negative="positive", positive="negative").alias("b")).collect()
    swap = {"Buy": "Sell", "Sell": "Buy", "Hold": "Hold", "insufficient": "insufficient"}
    assert all(swap[r.a] == r.b for r in got)


def test_ratios_null_on_zero_total(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0), (1.0, -1.0, 2.0)],
                               "negative double, neutral double, positive double")
    r = df.select(advice.ratios().alias("r")).collect()
    assert r[0].r.positive_ratio is None and r[0].r.negative_ratio is None
    assert r[1].r.total == 2.0 and r[1].r.positive_ratio == 1.0


def test_post_text_strips_unicode_space(spark):
    # Made-up titles and bodies wrapped in assorted white space.
    rows = [("\t Acme rallies\n", None), (None, " 　body "), (None, None),
            ("  ", "\x1c\x1f"), ("a", "b"), ("x y", "")]
    df = spark.createDataFrame(rows, "title string, selftext string")
    got = [r[0] for r in df.select(text.post_text()).collect()]
    assert got == [brute.post_text(t, s) for t, s in rows]


def test_decode_dirty_values(spark):
    # Made-up records: a clean one, mistyped fields, truncated and non-object JSON.
    vals = [
        post_json(id="a", title="t", score=3, comms_num=4, created_utc=1.5, selftext="s"),
        post_json(id="b", score="42", comms_num=3000000000, created_utc="1704647938"),
        b'{"id": "c", "title": 123, "selftext": {"k": 1}, "created_utc": "NaN", "flair": "x"}',
        b'{"id": "d", "title": "caf\\u00e9 \\ud83d\\ude00", "score": -5, "created_utc": 17}',
        b'{"id": "e", "score": 1',
        b'[1, 2]',
        b'{"id": "f"} trailing',
        b'{"id": 77, "title": "no id"}',
        b'{"id": "g", "score": 1.0, "created_utc": 1704647938.25}',
    ]
    df = spark.createDataFrame([(v,) for v in vals], "value binary")
    got = [r.p.asDict() for r in df.select(wire.decode_post("value").alias("p")).collect()]
    want = [brute.decode_post(v) for v in vals]
    empty = dict.fromkeys(brute.POST_KEYS)
    assert got == [w if w is not None else empty for w in want]
    reasons = [r[0] for r in df.select(wire.quarantine_reason("value")).collect()]
    assert reasons == [None, None, None, None, "not_json", "not_json", "not_json", "no_id", None]


def test_encode_decode_round_trip(spark):
    # Made-up posts with quotes, backslashes, newlines and non-ASCII text.
    rows = [("p\"1", 'Say "hi"\\', -3, 7, 1704647938.123, "line1\nline2 é\U0001F600", "u"),
            ("p2", None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "id string, title string, score int, comms_num int, "
                                     "created_utc double, selftext string, url string")
    enc = df.select("id", wire.encode_post().alias("value"))
    for r in enc.collect():
        obj = json.loads(bytes(r.value).decode("utf-8"))
        assert list(obj) == ["title", "score", "id", "url", "comms_num", "created_utc", "selftext"]
    back = enc.select(wire.decode_post("value").alias("p")).select("p.*")
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(
        df.select("title", "score", "id", "url", "comms_num", "created_utc", "selftext").collect(),
        key=lambda r: r.id)


def test_totals_round_trip(spark):
    # Made-up entity names: quotes, emoji, a lone no-break space, a URL.
    rows = [('Ac"me', 3, 0.1, 0.2, 0.30000000000000004), ("\U0001F48E", 1, 0.0, 1e-300, 2.0),
            (" ", 2, -1.5, 0.0, 0.0), ("https://x.example/a?b=c", 10, 1.0, 2.0, 3.0)]
    df = spark.createDataFrame(rows, "entity string, mentions bigint, negative double, "
                                     "neutral double, positive double")
    enc = df.select(wire.encode_totals().alias("value"))
    dec = (enc.select(F.explode(wire.totals_entries("value")).alias("entity", "e"))
           .select("entity", wire.decode_totals_entry("e").alias("d"))
           .select("entity", "d.mentions", "d.negative", "d.neutral", "d.positive"))
    assert sorted(map(tuple, dec.collect())) == sorted(rows)


def test_totals_entry_validity(spark):
    vals = ['{"A": {"Comment numbers": 2, "Sentiment counts": {"neutral": 1.5}}, '
            '"B": {"Sentiment counts": {"negative": 1.0}}, "C": {"Comment numbers": 1}}',
            '{"D": {"Comment numbers": 1, "Sentiment',
            '{"E": {"Comment numbers": 2.5, "Sentiment counts": {}}}']
    df = spark.createDataFrame([(v.encode(),) for v in vals], "value binary")
    dec = (df.select(F.explode(wire.totals_entries("value")).alias("entity", "e"))
           .select("entity", wire.decode_totals_entry("e").alias("d")))
    got = {r.entity: (r.d.valid, r.d.mentions, r.d.negative, r.d.neutral) for r in dec.collect()}
    assert got["A"] == (True, 2, 0.0, 1.5)
    assert not got["B"][0] and not got["C"][0] and not got["E"][0]
    assert "D" not in got


def test_sentiment_label_probs_and_limit(spark):
    lex = Lexicon(positive=("rally", "rallies"), negative=("crash",))
    texts = ["Acme RALLIES", "crash crash rally", "", "nothing here", "rally's", "caférally",
             ("x " * 511) + "crash", ("x " * 512) + "crash"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    pol = df.select(polarity("text", lex).alias("d"))
    got = [r.d for r in pol.collect()]
    want = [brute.polarity(t, {"rally", "rallies"}, {"crash"}) for t in texts]
    assert got == want == [1, -1, 0, 0, 1, 1, -1, 0]
    probs = pol.select(lexicon_probs("d").alias("p"), label_of("d").alias("l")).select(
        "l", argmax_label(F.col("p")).alias("a"), "p")
    for r in probs.collect():
        assert r.l == r.a
        assert math.isclose(r.p.negative + r.p.neutral + r.p.positive, 1.0)
    swapped = df.select(polarity("text", lex.swapped()).alias("d")).collect()
    assert [r.d for r in swapped] == [-x for x in got]


def test_topic_records_decode_exactly_when_they_are_not_quarantined(spark):
    """Deliberately damaged records, made up for this test."""
    from orgpulse.operators.ingest import decode_messages, quarantine_messages

    values = ['{"id":"a"}', ' {"id":"b]"}\n', '{"id":"c"} {"id":"d"}', '{"id":"e"}}', '{"id":"f"} junk}', '{"id":"g"},{"id":"h"}',
              '[{"id":"i"}]', '{"id":"j"}], [{}', '{"id":"k"', "null", "", '{"id":"l","title":"}{]["}', '{"id":7}']
    records = messages(spark, [v.encode() for v in values])
    decoded = {r.offset: r.id for r in decode_messages(records).collect()}
    assert [decoded[i] for i in range(len(values))] == ["a", "b]", *[None] * 9, "l", None]
    quarantined = {r.offset for r in quarantine_messages(records).collect()}
    assert quarantined == {i for i, found in decoded.items() if found is None}
