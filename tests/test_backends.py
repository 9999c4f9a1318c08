"""Model backends through Arrow batches, with stub models made up for the test."""

import sys

from pyspark import cloudpickle

from orgpulse.functions.backends import model_sentiment, model_spans, spans_of_type

# The stub models below travel to the Python workers with the UDFs.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class CueModel:
    """Made-up sentiment model: counts 'good' and 'bad' (negative, neutral, positive)."""

    def __call__(self, texts):
        out = []
        for t in texts:
            low = t.lower()
            pos, neg = low.count("good"), low.count("bad")
            out.append((neg, 1 if pos == neg else 0, pos))
        return out


class CapsModel:
    """Made-up entity model: every all-capital word is an ORG, every 'Mr X' a PERSON."""

    def __call__(self, texts):
        out = []
        for t in texts:
            words = t.split()
            spans = [(w + " ", "ORG") for w in words if w.isupper() and len(w) > 1]
            spans += [(f"Mr {words[i + 1]}", "PERSON") for i, w in enumerate(words[:-1]) if w == "Mr"]
            out.append(spans)
        return out


def test_model_sentiment_labels(spark):
    df = spark.createDataFrame([("good good bad",), ("bad",), ("",), (None,), ("nothing",)], "text string")
    got = df.select(model_sentiment("text", CueModel, batch_size=2).alias("s")).select("s.*").collect()
    assert [r.label for r in got] == ["positive", "negative", "neutral", "neutral", "neutral"]
    assert all(abs(r.negative + r.neutral + r.positive - 1.0) < 1e-12 for r in got)


def test_model_spans_filtered_by_type(spark):
    df = spark.createDataFrame([("ACME beat XYZ, said Mr Smith",), ("none here",)], "text string")
    got = df.select(spans_of_type(model_spans("text", CapsModel)).alias("orgs")).collect()
    assert got[0].orgs == ["ACME", "XYZ,"] and got[1].orgs == []


def test_report_with_model_backends(spark):
    from helpers import messages, post_json
    from orgpulse.operators import ingest, totals
    from orgpulse.plans.scoring import org_occurrences, score_posts
    # Made-up posts scored by the stub models.
    vals = [post_json(id="a", title="ACME is good", created_utc=1706659200.0),
            post_json(id="b", title="ACME bad BETA", created_utc=1706659200.0)]
    posts = ingest.posts_from_messages(messages(spark, vals))
    scored = score_posts(posts, None, sentiment_model=CueModel)
    occ = org_occurrences(scored, None, entity_model=CapsModel)
    got = {r.entity: (r.mentions, r.negative, r.positive) for r in totals.entity_totals(occ).collect()}
    assert got == {"ACME": (2, 1.0, 1.0), "BETA": (1, 1.0, 0.0)}
