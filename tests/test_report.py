"""The report pipeline against a row-by-row statement of its rules."""

import pytest

from helpers import arrow_rows, sf_dir
import brute
from orgpulse.plans import reports


@pytest.fixture(scope="module")
def expected_totals():
    msgs = arrow_rows("sf0.001", "post_messages")
    for r in msgs:
        r["timestamp"] = r["timestamp"].timestamp()
    posts = brute.first_arrivals(msgs)
    lex = arrow_rows("sf0.001", "lexicon")
    pos = {r["word"] for r in lex if r["polarity"] == 1}
    neg = {r["word"] for r in lex if r["polarity"] == -1}
    dictionary = {(r["name"], r["type"]) for r in arrow_rows("sf0.001", "entity_dictionary")}
    return brute.entity_totals(posts, dictionary, pos, neg)


def test_entity_totals_match_rules(spark, expected_totals):
    got = {r.entity: r for r in reports.entity_sentiment_totals(spark, sf_dir()).collect()}
    assert set(got) == set(expected_totals)
    for e, (m, n, u, p) in expected_totals.items():
        r = got[e]
        assert r.mentions == m
        assert brute.close(r.negative, n) and brute.close(r.neutral, u) and brute.close(r.positive, p)


def test_report_rows_rank_and_text(spark, expected_totals, scratch):
    want = brute.report(expected_totals)
    got = reports.sentiment_report(spark, sf_dir(), out_dir=scratch).orderBy("rank").collect()
    assert [(r.entity, r.advice, r.rank) for r in got] == [(w[0], w[5], w[6]) for w in want]
    text = spark.read.text(scratch + "/report.txt").collect()
    lines = [r.value for r in text]
    assert lines[0] == "" and lines[1].startswith("==========")
    assert len(lines) == 2 + 5 * len(want)
    if want:
        assert lines[2] == "Company: " + want[0][0]
        assert lines[3] == "  Comment numbers: " + str(want[0][1])
