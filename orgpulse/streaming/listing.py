"""Organisation totals that follow the live listing.

A post is polled again and again while its votes, replies and text change, and it
may be deleted.  The totals count every post as its latest poll shows it, and
withdrawn posts not at all.

Each poll is scored where it is read.  A streaming aggregation keeps the scores of
each post's latest poll, whatever order polls arrive in, and `RunningTotals` puts
them in place of what the post had added before.  Titles and texts are never
stored: neither the state nor any table holds more than a post's label, weight and
organisations, and those of a withdrawn post are replaced by none.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgpulse import config, session
from orgpulse.functions.sentiment import Lexicon
from orgpulse.functions.text import post_text
from orgpulse.operators.entities import EntityMatcher
from orgpulse.plans.scoring import score_texts
from orgpulse.sources.tables import read_table, table_path
from orgpulse.streaming import runner
from orgpulse.streaming.scoring import RunningTotals

# Bodies that the listing shows in place of a withdrawn text.
WITHDRAWN_BODIES = ("[deleted]", "[removed]")


def latest_poll_scores(polls: DataFrame, lexicon: Lexicon, matcher: EntityMatcher,
                       as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """(id, label, weight, orgs) of every post by its latest poll; withdrawn posts name nothing."""
    withdrawn = F.coalesce(F.col("selftext").isin(*WITHDRAWN_BODIES), F.lit(False))
    texts = polls.where(F.col("id").isNotNull()).select(
        "id", "fetched_at", "score", F.col("num_comments").alias("comms_num"), "created_utc",
        F.when(withdrawn, F.lit("")).otherwise(post_text()).alias("text"))
    scored = score_texts(texts, ["id", "fetched_at"], lexicon, matcher, as_of)
    latest = F.max_by(F.struct("label", "weight", "orgs"), "fetched_at")
    return scored.groupBy("id").agg(latest.alias("post")).select("id", "post.*")


def live_listing_totals(spark: SparkSession, tables: str, out_dir: str = None, max_per_trigger: int = None,
                        trigger: dict = None, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Lifetime totals per organisation over the polls of `submissions`, read as a stream.

    A run with the same output folder goes on where the last one stopped.
    """
    t = runner.tables_of(spark, tables)
    out = session.output_folder(spark, "live_listing", out_dir)
    source = spark.readStream.schema(read_table(spark, tables, "submissions").schema)
    if max_per_trigger:
        source = source.option("maxFilesPerTrigger", int(max_per_trigger))
    polls = source.parquet(table_path(tables, "submissions") + "*")
    totals = RunningTotals(spark, out)
    runner.run(latest_poll_scores(polls, t.lexicon_rules, t.matcher, as_of).writeStream.outputMode("update")
               .option("checkpointLocation", f"{out}/_checkpoint").foreachBatch(totals), trigger)
    return totals.read()
