"""Producer rounds: send posts not sent before, then record their ids.

A round is made restart-safe in three steps, each idempotent:

1. the chosen posts are written as the round's plan (``plan/round=k``);
2. their messages overwrite the round's own topic folder (``topic/round=k``);
3. their ids are merged into the seen-id store.

A rerun first looks for a planned round whose ids are not all in the store,
and finishes it (re-publishing into the same folder replaces, never repeats,
its messages) before planning the next one.  With a Kafka sink step 2 is
at-least-once instead, as Kafka writes cannot be replaced.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgpulse import config, session
from orgpulse.functions import wire
from orgpulse.operators import ingest
from orgpulse.plans.context import Tables
from orgpulse.sources.messages import as_messages


class SeenIdStore:
    """Seen-id table at `path`, append-only; each id's earliest time wins on read."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        return session.read_if_written(self.spark, self.path) is not None

    def initialize(self, seen: DataFrame) -> None:
        if not self.exists():
            seen.select("id", "first_sent").write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        """The table: each id once with its earliest send time."""
        return (self.spark.read.parquet(self.path)
                .groupBy("id").agg(F.min("first_sent").alias("first_sent")))

    def ids(self) -> DataFrame:
        """Stored ids, possibly repeated: enough for anti-joins, with no aggregation."""
        return self.spark.read.parquet(self.path).select("id")

    def upsert(self, sent: DataFrame) -> None:
        """Merge (id, first_sent) rows; rows that change nothing are not written.

        Only the stored rows of the round's ids are aggregated, not the store.
        """
        fresh = ingest.earliest_per_id(sent, "first_sent", "new_time")
        current = (self.spark.read.parquet(self.path).join(fresh.select("id"), "id", "left_semi")
                   .groupBy("id").agg(F.min("first_sent").alias("first_sent")))
        changed = (fresh.join(current, "id", "left")
                   .where(F.col("first_sent").isNull() | (F.col("new_time") < F.col("first_sent")))
                   .select("id", F.col("new_time").alias("first_sent")))
        changed.write.mode("append").parquet(self.path)


def seen_ids_upsert(spark: SparkSession, tables: str, out_dir: str = None) -> DataFrame:
    """The seen-id table after merging the ids sent on the posts topic.

    The store is created from the `seen_ids` table on first use; applying the
    same round again changes nothing.
    """
    t = Tables(spark, tables)
    out = session.output_folder(spark, "seen_ids", out_dir)
    store = SeenIdStore(spark, f"{out}/seen_ids")
    store.initialize(t.seen_ids)
    store.upsert(ingest.sent_ids(t.post_messages))
    return store.read()


class ProducerRound:
    """Restart-safe rounds of one producer, all state under `folder`."""

    def __init__(self, spark: SparkSession, folder: str, topic: str = config.POSTS_TOPIC):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.topic = topic
        self.store = SeenIdStore(spark, f"{self.folder}/seen_ids")

    def _plans(self) -> DataFrame:
        return session.read_if_written(self.spark, f"{self.folder}/plan")

    def _pending(self):
        """Number of the last planned round if some of its ids are not yet recorded."""
        plans = self._plans()
        if plans is None:
            return None, 0
        last = plans.agg(F.max("round")).first()[0]
        if last is None:  # no round has sent anything yet
            return None, 0
        plan = plans.where(F.col("round") == last)
        missing = plan.join(self.store.ids(), "id", "left_anti").limit(1).count()
        return (last if missing else None), last

    def _publish(self, k: int, plan: DataFrame) -> None:
        msgs = plan.select(*as_messages(wire.encode_post(), topic=self.topic))
        (msgs.withColumn("timestamp", F.current_timestamp())
         .write.mode("overwrite").parquet(f"{self.folder}/topic/round={k}"))

    def run(self, choose, seen_init: DataFrame, order: str) -> DataFrame:
        """choose(seen_ids) -> posts to send.  Returns the round's sent posts."""
        self.store.initialize(seen_init)
        pending, last = self._pending()
        k = pending if pending is not None else last + 1
        if pending is None:
            chosen = choose(self.store.ids())
            chosen.write.mode("overwrite").parquet(f"{self.folder}/plan/round={k}")
        plan = self.spark.read.parquet(f"{self.folder}/plan/round={k}")
        self._publish(k, plan)
        sent = self.spark.read.parquet(f"{self.folder}/topic/round={k}")
        send_time = sent.agg(F.max("timestamp")).first()[0]
        self.store.upsert(plan.select("id", F.lit(send_time).cast("timestamp").alias("first_sent")))
        return plan.orderBy(order)


def archive_replay_round(spark: SparkSession, tables: str, n: int = 100,
                         out_dir: str = None) -> DataFrame:
    """Send the next n unseen archive posts with a body, then record their ids."""
    t = Tables(spark, tables)
    folder = session.output_folder(spark, "archive_producer", out_dir)
    archive = t.archive_rows
    rnd = ProducerRound(spark, folder)
    return rnd.run(lambda seen: ingest.next_unseen_posts(archive, seen, n), t.seen_ids, "position")


def live_poll_round(spark: SparkSession, tables: str, out_dir: str = None) -> DataFrame:
    """Send every live post not sent before, with first-poll engagement; record ids."""
    t = Tables(spark, tables)
    folder = session.output_folder(spark, "live_producer", out_dir)
    posts = ingest.submissions_ingest(t.submissions)
    rnd = ProducerRound(spark, folder)
    return rnd.run(lambda seen: ingest.exclude_seen(posts, seen), t.seen_ids, "id")


# The seen-id table after merging the ids sent on the posts topic (DuckDB dialect).
MERGED_SEEN_IDS_SQL = """
SELECT id, min(first_sent) AS first_sent FROM (
  SELECT id, first_sent FROM seen_ids
  UNION ALL
  SELECT CASE WHEN json_valid(s)
              THEN CASE WHEN json_type(s) = 'OBJECT' AND regexp_matches(s, '\\}[ \\t\\n\\r]*$')
                        THEN CASE WHEN json_type(s, '$.id') = 'VARCHAR'
                                  THEN json_extract_string(s, '$.id') END END
         END AS id, "timestamp" AS first_sent
  FROM (SELECT decode(value) AS s, "timestamp" FROM post_messages))
WHERE id IS NOT NULL
GROUP BY id
"""
