"""Scoring: one pass per post, then one row per organisation occurrence.

A post's text, label and weight are computed once, before its occurrences are
exploded, so a post naming many organisations is still scored once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgpulse import config
from orgpulse.functions.backends import model_label, model_sentiment, model_spans, spans_of_type
from orgpulse.functions.sentiment import Lexicon, label_of, polarity
from orgpulse.functions.text import post_text
from orgpulse.functions.weights import post_weight
from orgpulse.operators.entities import EntityMatcher, typed_name_mentions, with_typed_names
from orgpulse.operators.ingest import first_by
from orgpulse.operators.totals import entity_totals


def score_posts(posts: DataFrame, lexicon: Lexicon, as_of=config.DEFAULT_AS_OF,
                keep=("id",), sentiment_model=None) -> DataFrame:
    """`keep` columns plus text, polarity, label and weight of every post.

    With `sentiment_model` (a factory, see `functions.backends`) the label
    comes from the model instead of the lexicon, and polarity is NULL.
    """
    texts = posts.select(*keep, post_text().alias("text"), "score", "comms_num", "created_utc")
    if sentiment_model is not None:
        labelled = texts.select(*keep, "text", F.lit(None).cast("int").alias("polarity"),
                                post_weight(as_of=as_of).alias("weight"),
                                model_sentiment("text", sentiment_model)["label"].alias("label"))
        return labelled
    return texts.select(*keep, "text",
                        polarity("text", lexicon).alias("polarity"),
                        post_weight(as_of=as_of).alias("weight")) \
        .withColumn("label", label_of("polarity"))


def org_occurrences(scored: DataFrame, matcher: EntityMatcher,
                    entity_type: str = config.ORG_TYPE, keep=("id", "label", "weight"),
                    entity_model=None) -> DataFrame:
    """One row per occurrence of an organisation: `keep` columns plus entity.

    With `entity_model` (a factory, see `functions.backends`) the spans come
    from the model instead of the dictionary.
    """
    if entity_model is not None:
        spans = spans_of_type(model_spans("text", entity_model), entity_type)
        return scored.select(*keep, F.explode(spans).alias("entity"))
    return typed_name_mentions(scored, matcher, keep=keep, text_col="text",
                               entity_type=entity_type)


def sentiment_totals(posts: DataFrame, lexicon: Lexicon, matcher: EntityMatcher,
                     as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Per organisation: mentions and label weight sums over the given posts."""
    scored = score_posts(posts, lexicon, as_of)
    return entity_totals(org_occurrences(scored, matcher))


def score_texts(texts: DataFrame, keep, lexicon: Lexicon = None, matcher: EntityMatcher = None,
                as_of=config.DEFAULT_AS_OF, entity_type: str = config.ORG_TYPE,
                classifier=None, recogniser=None) -> DataFrame:
    """`keep` columns plus label, weight and orgs of rows with a text and engagement fields.

    `classifier` and `recogniser` are factories of models (see `functions.backends`)
    that take the place of the lexicon and of the dictionary.
    """
    weight = post_weight(as_of=as_of).alias("weight")
    if classifier is None:
        scored = texts.select(*keep, "text", polarity("text", lexicon).alias("polarity"), weight)
        scored = scored.select(*keep, "text", label_of("polarity").alias("label"), "weight")
    else:
        scored = texts.select(*keep, "text", model_label("text", classifier).alias("label"), weight)
    if recogniser is None:
        return with_typed_names(scored, matcher, "text", "orgs", entity_type).drop("text")
    names = spans_of_type(model_spans("text", recogniser), entity_type)
    return scored.select(*keep, "label", "weight", names.alias("orgs"))


def scored_first_arrivals(decoded: DataFrame, lexicon: Lexicon = None, matcher: EntityMatcher = None,
                          as_of=config.DEFAULT_AS_OF, entity_type: str = config.ORG_TYPE,
                          classifier=None, recogniser=None, keep=()) -> DataFrame:
    """Per post id, the first arrival's (label, weight, orgs), scored before the dedup.

    `keep` names parts of the order key (timestamp, partition, offset) to return as well.

    Every record is scored where it is read, and only its order key and its
    scores - not its text - cross the shuffle by id.  Scoring the few repeated
    records costs a little extra CPU; the shuffle shrinks from whole posts to a
    few dozen bytes per record.
    """
    order = ["timestamp", "partition", "offset"]
    texts = decoded.select("id", *order, "score", "comms_num", "created_utc", post_text().alias("text"))
    scored = score_texts(texts, ["id", *order], lexicon, matcher, as_of, entity_type, classifier, recogniser)
    return first_by(scored, "id", order).select("id", *keep, "label", "weight", "orgs")
