"""Per-post jobs (text, weight, sentiment, entity occurrences) and analytics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orgpulse import config, session
from orgpulse.functions.advice import investment_advice
from orgpulse.functions.backends import model_label
from orgpulse.functions.parse import archive_epoch_seconds, strict_int
from orgpulse.functions.rule_models import CueWordClassifier
from orgpulse.functions.sentiment import argmax_label, label_of, lexicon_probs, polarity
from orgpulse.functions.text import post_text as text_of
from orgpulse.functions.weights import comment_weight, post_weight as weight_of
from orgpulse.functions.weights import score_weight, time_decay
from orgpulse.functions import wire
from orgpulse.operators import analytics, totals
from orgpulse.operators.components import connected_components
from orgpulse.operators.entities import mentions_of, typed_mentions, with_typed_names
from orgpulse.operators.ingest import decode_messages
from orgpulse.plans.context import Tables
from orgpulse.plans.reports import topic_posts
from orgpulse.plans.scoring import org_occurrences, score_posts, scored_first_arrivals


def _texts(t: Tables) -> DataFrame:
    return topic_posts(t, ("id", "title", "selftext")).select("id", text_of().alias("text"))


def post_text(spark: SparkSession, tables: str) -> DataFrame:
    """Each post's text: title + ' ' + body, NULL as '', outer white space stripped."""
    return _texts(Tables(spark, tables))


def filter_has_text(spark: SparkSession, tables: str) -> DataFrame:
    """Posts whose text is not empty, ahead of entity or sentiment work."""
    return _texts(Tables(spark, tables)).where(F.col("text") != F.lit(""))


def post_weight(spark: SparkSession, tables: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    posts = topic_posts(Tables(spark, tables), ("id", "score", "comms_num", "created_utc"))
    return posts.select("id", score_weight().alias("score_w"), comment_weight().alias("comment_w"),
                        time_decay(as_of=as_of).alias("decay"), weight_of(as_of=as_of).alias("weight"))


def sentiment_label(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    pol = _texts(t).select("id", polarity("text", t.lexicon_rules).alias("polarity"))
    return pol.withColumn("label", label_of("polarity"))


def model_sentiment_label(spark: SparkSession, tables: str, model=None) -> DataFrame:
    """Each post's label by a user-supplied model, which gets the texts in batches.

    `model` is a factory (see `functions.backends`) of a callable that answers each
    text with a class name; by default cue words decide.
    """
    t = Tables(spark, tables)
    if model is None:
        model = partial(CueWordClassifier, t.lexicon_rules.positive, t.lexicon_rules.negative)
    return _texts(t).select("id", model_label("text", model).alias("label"))


def sentiment_probs(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    pol = _texts(t).select("id", polarity("text", t.lexicon_rules).alias("d"))
    probs = pol.select("id", lexicon_probs("d").alias("p"))
    return probs.select("id", "p.negative", "p.neutral", "p.positive",
                        argmax_label(F.col("p")).alias("label"))


def entity_mentions(spark: SparkSession, tables: str) -> DataFrame:
    """Every dictionary occurrence with its code-point offset, once per type."""
    t = Tables(spark, tables)
    return mentions_of(_texts(t), t.matcher)


def filter_entity_type(spark: SparkSession, tables: str,
                       entity_type: str = config.ORG_TYPE) -> DataFrame:
    t = Tables(spark, tables)
    return typed_mentions(mentions_of(_texts(t), t.matcher), entity_type)


def _entity_sets(t: Tables) -> DataFrame:
    named = with_typed_names(_texts(t), t.matcher, "text", "orgs")
    return named.select("id", F.array_sort(F.array_distinct("orgs")).alias("entities"))


def entity_sets(spark: SparkSession, tables: str) -> DataFrame:
    """Per post, its distinct organisation names sorted by code point ([] when none)."""
    return _entity_sets(Tables(spark, tables))


def _scored(t: Tables) -> DataFrame:
    return score_posts(topic_posts(t), t.lexicon_rules)


def _scored_names(t: Tables) -> DataFrame:
    """Per post its label, weight and organisation names (`orgs`), from one pass over the topic."""
    return scored_first_arrivals(decode_messages(t.post_messages), t.lexicon_rules, t.matcher)


def scored_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Each post's id, text, label and weight, before organisations are searched."""
    return _scored(Tables(spark, tables)).select("id", "text", "label", "weight")


def scored_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Each post scored once: text, label, weight and number of ORG occurrences."""
    t = Tables(spark, tables)
    s = with_typed_names(_scored(t), t.matcher, "text", "orgs")
    return s.select("id", "text", "label", "weight",
                    F.size("orgs").cast("bigint").alias("org_mentions"))


def top_posts_per_entity(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    return analytics.top_posts_per_entity(_scored_names(Tables(spark, tables)), k)


def advice_robustness(spark: SparkSession, tables: str) -> DataFrame:
    """Per reported organisation: its advice, the posts naming it, and how many alone decide it."""
    return analytics.decisive_posts(_scored_names(Tables(spark, tables)).checkpoint())


def entity_cooccurrence(spark: SparkSession, tables: str) -> DataFrame:
    posts = _scored_names(Tables(spark, tables))
    return analytics.cooccurrence(posts.select("weight", F.array_sort(F.array_distinct("orgs")).alias("entities")))


def entity_cooccurrence_components(spark: SparkSession, tables: str, min_posts: int = 2) -> DataFrame:
    """Clusters of organisations linked by at least `min_posts` shared posts."""
    t = Tables(spark, tables)
    sets = _entity_sets(t)
    vertices = sets.select(F.explode("entities").alias("vertex")).distinct()
    pairs = analytics.entity_pairs(sets).groupBy("entity_a", "entity_b").count()
    edges = pairs.where(F.col("count") >= min_posts).select(
        F.col("entity_a").alias("src"), F.col("entity_b").alias("dst"))
    linked = connected_components(edges).withColumnRenamed("id", "vertex")
    comp = (vertices.join(linked, "vertex", "left")
            .select("vertex", F.coalesce("component", "vertex").alias("component")).checkpoint())
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("vertex").alias("entity"), "component", "size")


def entity_daily_mentions(spark: SparkSession, tables: str) -> DataFrame:
    """Mentions and distinct posts per organisation per UTC day of creation."""
    t = Tables(spark, tables)
    posts = topic_posts(t).select("id", text_of().alias("text"),
                                  analytics.utc_day("created_utc").alias("day"))
    occ = org_occurrences(posts, t.matcher, keep=("id", "day"))
    return (occ.groupBy("day", "entity")
            .agg(F.count(F.lit(1)).alias("mentions"), F.count_distinct("id").alias("posts")))


def mention_spikes(spark: SparkSession, tables: str) -> DataFrame:
    """Daily mentions per organisation, with the mean of the two weeks before and a spike flag."""
    return analytics.mention_spikes(entity_daily_mentions(spark, tables).where(F.col("day").isNotNull()))


def utc_week(epoch_seconds) -> F.Column:
    """Monday of the UTC week of epoch seconds, as a date."""
    day = analytics.utc_day(epoch_seconds)
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def entity_weekly_sentiment(spark: SparkSession, tables: str) -> DataFrame:
    """Per organisation and UTC week of post creation: totals, advice, and advice change.

    previous is the organisation's advice in its latest earlier week with
    mentions (NULL in its first); changed flags a different advice.  Posts
    without a creation time form a NULL week, which has no previous week.
    """
    t = Tables(spark, tables)
    posts = topic_posts(t).withColumn("week", utc_week("created_utc"))
    scored = score_posts(posts, t.lexicon_rules, keep=("id", "week"))
    occ = org_occurrences(scored, t.matcher, keep=("id", "week", "label", "weight"))
    weekly = (occ.groupBy("week", "entity")
              .agg(F.count(F.lit(1)).alias("mentions"),
                   *[F.sum(F.when(F.col("label") == lab, F.col("weight")).otherwise(0.0)).alias(lab)
                     for lab in config.LABELS]))
    advised = weekly.withColumn("advice", investment_advice())
    w = Window.partitionBy("entity", F.col("week").isNull()).orderBy("week")
    prev = advised.withColumn("previous", F.lag("advice").over(w))
    return prev.select("week", "entity", "mentions", "negative", "neutral", "positive", "advice",
                       "previous",
                       (F.col("previous").isNotNull() & (F.col("previous") != F.col("advice")))
                       .alias("changed"))


def entity_case_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Organisation names that differ from another only by case."""
    counts = _mention_counts(Tables(spark, tables))
    w = Window.partitionBy("folded")
    return (counts.withColumn("folded", F.lower("entity"))
            .withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") > 1)
            .select("folded", "entity", "mentions"))


def _mention_counts(t: Tables) -> DataFrame:
    occ = org_occurrences(_texts(t), t.matcher, keep=("id",))
    return totals.mention_counts(occ)


def late_post_counts(spark: SparkSession, tables: str) -> DataFrame:
    posts = topic_posts(Tables(spark, tables), ("id", "created_utc"))
    return (posts.select(analytics.lateness_bucket().alias("bucket"))
            .groupBy("bucket").agg(F.count(F.lit(1)).alias("posts")))


def approx_entity_reach(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct posts naming each organisation."""
    t = Tables(spark, tables)
    occ = org_occurrences(_texts(t), t.matcher, keep=("id",))
    return occ.groupBy("entity").agg(F.approx_count_distinct("id", rsd).cast("double").alias("estimate"))


def approx_top_entities(spark: SparkSession, tables: str, k: int = 20,
                        max_items_tracked: int = 10000) -> DataFrame:
    """The k most mentioned organisations from a frequent-items sketch."""
    t = Tables(spark, tables)
    occ = org_occurrences(_texts(t), t.matcher, keep=("id",))
    top = occ.agg(F.expr(f"approx_top_k(entity, {int(k)}, {int(max_items_tracked)})").alias("t"))
    items = top.select(F.explode("t").alias("x")).select(
        F.col("x.item").alias("entity"), F.col("x.count").cast("bigint").alias("estimate"))
    w = Window.orderBy(F.desc("estimate"), F.asc("entity"))
    return items.select(F.row_number().over(w).alias("rank"), "entity", "estimate")


def approx_weight_quantiles(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of post weight over each organisation's mentions."""
    t = Tables(spark, tables)
    occ = org_occurrences(_scored(t), t.matcher, keep=("id", "weight"))
    q = occ.groupBy("entity").agg(
        F.percentile_approx("weight", [0.5, 0.9], accuracy).alias("q"))
    return q.select("entity", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def ingest_quality_counts(spark: SparkSession, tables: str, out_dir: str = None) -> DataFrame:
    """Dirty-input counts per source as 13 (source, metric, value) rows, written as a table."""
    counts = quality_counts(spark, tables)
    out = session.output_folder(spark, "ingest_quality", out_dir)
    return session.write_table(counts, f"{out}/validation")


def quality_counts(spark: SparkSession, tables: str) -> DataFrame:
    """The 13 dirty-input counts, not persisted."""
    t = Tables(spark, tables)
    m = t.post_messages.select(wire.quarantine_reason("value").alias("reason"),
                               wire.decode_post("value").alias("p"))
    msg = m.agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(F.col("reason") == "not_json", 1).otherwise(0)).alias("not_json"),
        F.sum(F.when(F.col("reason") == "no_id", 1).otherwise(0)).alias("no_id"),
        (F.count("p.id") - F.count_distinct("p.id")).alias("repeated"),
        F.sum(F.when(F.col("p.id").isNotNull() & F.col("p.created_utc").isNull(), 1)
              .otherwise(0)).alias("null_created"))
    a = t.archive_rows
    score_bad = (F.col("score").isNotNull() & (F.col("score") != "")
                 & strict_int("score").isNull())
    arc = a.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("body").isNull() | (F.col("body") == ""), 1).otherwise(0)).alias("no_body"),
        F.sum(F.when(score_bad, 1).otherwise(0)).alias("bad_score"),
        F.sum(F.when(archive_epoch_seconds("timestamp").isNull(), 1).otherwise(0)).alias("bad_timestamp"),
        (F.count(F.lit(1)) - F.count_distinct("id")).alias("repeated_id"))
    s = t.submissions
    whole = F.struct(*[F.col(c) for c in s.columns])
    sub = s.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids"),
                (F.count(F.lit(1)) - F.count_distinct(whole)).alias("exact_copies"))

    def long_form(df: DataFrame, source: str) -> DataFrame:
        cols = df.columns
        pairs = ", ".join(f"'{c}', cast(`{c}` as bigint)" for c in cols)
        return df.select(F.lit(source).alias("source"),
                         F.expr(f"stack({len(cols)}, {pairs}) as (metric, value)"))

    return (long_form(msg, "post_messages").unionByName(long_form(arc, "archive_rows"))
            .unionByName(long_form(sub, "submissions")))


# ---- the same results in plain SQL (DuckDB dialect), as independent checks ----

# Python-style strip set: Unicode white space and U+001C..U+001F.
_STRIP_SQL = ("chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || "
              "chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || "
              "chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || "
              "chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || "
              "chr(8233) || chr(8239) || chr(8287) || chr(12288)")


def _topic_posts_sql() -> str:
    from orgpulse.plans.ingest_jobs import TOPIC_POSTS_SQL
    return TOPIC_POSTS_SQL


# Each topic post's text: title and body joined by a space, outer white space stripped.
POST_TEXTS_SQL = f"""
SELECT id, trim(coalesce(title, '') || ' ' || coalesce(selftext, ''), {_STRIP_SQL}) AS text
FROM ({_topic_posts_sql()})
"""

# Topic posts whose text is not empty.
NONEMPTY_POST_TEXTS_SQL = f"SELECT * FROM ({POST_TEXTS_SQL}) WHERE text <> ''"

# Posts per arrival-delay bucket.
LATENESS_BUCKET_COUNTS_SQL = f"""
SELECT bucket, count(*) AS posts FROM (
  SELECT CASE WHEN created_utc IS NULL THEN 'unknown'
              WHEN epoch_us(arrived_at) / 1e6 - created_utc < 0 THEN 'future'
              WHEN epoch_us(arrived_at) / 1e6 - created_utc < 3600 THEN '<1h'
              WHEN epoch_us(arrived_at) / 1e6 - created_utc < 86400 THEN '1h-1d'
              WHEN epoch_us(arrived_at) / 1e6 - created_utc < 604800 THEN '1d-7d'
              ELSE '>=7d' END AS bucket
  FROM ({_topic_posts_sql()}))
GROUP BY bucket
"""
