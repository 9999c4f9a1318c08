"""Batch jobs from posts to per-organisation totals and the advice report.

Each job takes a SparkSession and the folder of the input tables and returns
a DataFrame.  Jobs that the report workflow persists (the report table and its
text file) write them to `out_dir`, or to a fresh folder under the session's
checkpoint directory, and return the table read back from disk.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgpulse import config, session
from orgpulse.functions.sentiment import Lexicon
from orgpulse.functions import wire
from orgpulse.operators import companies, ingest, report, totals
from orgpulse.plans.context import Tables
from orgpulse.plans.scoring import org_occurrences, score_posts, scored_first_arrivals
from orgpulse.schemas import POST_COLUMNS, REPORT_COLUMNS


# ---- shared steps -------------------------------------------------------------

def topic_posts(t: Tables, fields=POST_COLUMNS) -> DataFrame:
    """Posts of the posts topic, one per id (first arrival), with the named post fields."""
    return ingest.posts_from_messages(t.post_messages, fields)


def topic_occurrences(t: Tables, as_of=config.DEFAULT_AS_OF, posts: DataFrame = None,
                      lexicon: Lexicon = None) -> DataFrame:
    """Organisation occurrences (id, label, weight, entity) of the topic's posts."""
    if posts is not None:
        return org_occurrences(score_posts(posts, lexicon or t.lexicon_rules, as_of), t.matcher)
    firsts = scored_first_arrivals(ingest.decode_messages(t.post_messages),
                                   lexicon or t.lexicon_rules, t.matcher, as_of)
    return firsts.select("id", "label", "weight", F.explode("orgs").alias("entity"))


def topic_totals(t: Tables, as_of=config.DEFAULT_AS_OF, lexicon: Lexicon = None) -> DataFrame:
    return totals.entity_totals(topic_occurrences(t, as_of, lexicon=lexicon))


def write_report(rep: DataFrame, out: str) -> DataFrame:
    """Persist the report table and its text file under `out`; return the table."""
    saved = session.write_table(rep, f"{out}/report")
    session.write_text_lines(report.render_lines(saved), f"{out}/report.txt")
    return saved


# ---- totals --------------------------------------------------------------------

def entity_sentiment_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per organisation: occurrences and label weight sums over the topic's posts."""
    return topic_totals(Tables(spark, tables))


def entity_mention_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per organisation: number of occurrences, zero-weight posts included."""
    return totals.mention_counts(topic_occurrences(Tables(spark, tables)))


def posts_by_entity(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct (entity, post id) pairs: which posts name each organisation."""
    return totals.posts_by_entity(topic_occurrences(Tables(spark, tables)))


def post_sentiment_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per organisation: posts naming it and label weight sums, each post once."""
    return totals.post_totals(topic_occurrences(Tables(spark, tables)))


def filter_min_mentions(spark: SparkSession, tables: str,
                        min_mentions: int = config.MIN_MENTIONS) -> DataFrame:
    return report.filter_min_mentions(entity_sentiment_totals(spark, tables), min_mentions)


def filter_nonzero_weight(spark: SparkSession, tables: str) -> DataFrame:
    return report.filter_nonzero_weight(entity_sentiment_totals(spark, tables))


def rank_by_positive(spark: SparkSession, tables: str) -> DataFrame:
    return report.rank_by_positive(entity_sentiment_totals(spark, tables))


def sentiment_ratios(spark: SparkSession, tables: str) -> DataFrame:
    return report.with_ratios(entity_sentiment_totals(spark, tables))


def investment_advice(spark: SparkSession, tables: str) -> DataFrame:
    adv = report.with_advice(entity_sentiment_totals(spark, tables))
    return adv.select("entity", "mentions", "advice")


def encode_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Each organisation's totals as a totals-topic JSON value."""
    return entity_sentiment_totals(spark, tables).select("entity", wire.encode_totals().alias("value"))


# ---- the report -----------------------------------------------------------------

def sentiment_report(spark: SparkSession, tables: str, out_dir: str = None,
                     as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Ranked Buy / Hold / Sell table of organisations from the posts topic.

    Writes `report` (Parquet) and `report.txt` (the text report) under the
    output folder and returns the written table.
    """
    t = Tables(spark, tables)
    rep = report.build_report(topic_totals(t, as_of))
    return write_report(rep, session.output_folder(spark, "sentiment_report", out_dir))


def render_report(spark: SparkSession, tables: str, out_dir: str = None) -> DataFrame:
    """The text report as (line_no, line) rows; also written as one text file."""
    out = session.output_folder(spark, "render_report", out_dir)
    saved = sentiment_report(spark, tables, out_dir=out)
    return report.render_lines(saved)


def listed_companies(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    rep = report.build_report(topic_totals(t))
    return report.mark_listed(rep, t.company_listing)


def listed_sentiment_report(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    rep = report.build_report(topic_totals(t))
    return report.listed_report(rep, t.company_listing)


def listed_ticker_report(spark: SparkSession, tables: str) -> DataFrame:
    """The report per stock ticker, over all organisation names that share it."""
    t = Tables(spark, tables)
    return report.ticker_report(topic_totals(t), t.company_listing)


def company_report(spark: SparkSession, tables: str) -> DataFrame:
    """The report per company, over case variants, tickers and names that the listing ties together."""
    t = Tables(spark, tables)
    return companies.company_report(topic_totals(t), t.company_listing)


def advice_groups(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return report.advice_groups(report.build_report(topic_totals(t)))


def keyword_sentiment_report(spark: SparkSession, tables: str,
                             keyword: str = "earnings") -> DataFrame:
    """The report over only the posts whose text contains `keyword` (any case)."""
    t = Tables(spark, tables)
    posts = ingest.keyword_filter(topic_posts(t), keyword)
    occ = org_occurrences(score_posts(posts, t.lexicon_rules), t.matcher)
    return report.build_report(totals.entity_totals(occ))


def community_sentiment_report(spark: SparkSession, tables: str) -> DataFrame:
    """The report per community of the live listing, ranked within each."""
    t = Tables(spark, tables)
    posts = ingest.submissions_ingest(t.submissions)
    scored = score_posts(posts, t.lexicon_rules, keep=("id", "subreddit"))
    occ = org_occurrences(scored, t.matcher, keep=("id", "subreddit", "label", "weight"))
    sums = (occ.groupBy("subreddit", "entity")
            .agg(F.count(F.lit(1)).alias("mentions"),
                 *[F.sum(F.when(F.col("label") == lab, F.col("weight")).otherwise(0.0)).alias(lab)
                   for lab in config.LABELS]))
    return report.build_report(sums, "subreddit").select(*REPORT_COLUMNS, "subreddit")


def archive_sentiment_report(spark: SparkSession, tables: str, out_dir: str = None) -> DataFrame:
    """The report computed in batch from the archive, timestamps parsed as UTC."""
    t = Tables(spark, tables)
    posts = ingest.archive_ingest(t.archive_rows)
    occ = org_occurrences(score_posts(posts, t.lexicon_rules), t.matcher)
    rep = report.build_report(totals.entity_totals(occ))
    out = session.output_folder(spark, "archive_sentiment_report", out_dir)
    return session.write_table(rep, f"{out}/report")
