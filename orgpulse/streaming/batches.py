"""Micro-batch views of the scorer, with one batch per UTC day of arrival.

A deployed scorer triggers on a schedule; these jobs state its per-batch
outputs for the schedule "one trigger per UTC day" over a posts table, so they
can be recomputed and checked in batch:

* per-batch totals (what one trigger adds) and its leaderboard;
* running totals after each batch for the entities it changed (update mode);
* snapshots: every entity seen so far after each batch (complete mode);
* advice after each batch and whether it changed;
* a stored totals table merged one batch at a time, each batch once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orgpulse import config, session
from orgpulse.functions.advice import investment_advice
from orgpulse.operators import report
from orgpulse.operators.ingest import decode_messages
from orgpulse.plans.context import Tables
from orgpulse.plans.reports import topic_posts
from orgpulse.plans.scoring import scored_first_arrivals
from orgpulse.schemas import TOTALS_COLUMNS

SUMS = ("mentions",) + config.LABELS


def day_batches(posts: DataFrame) -> DataFrame:
    """Adds `batch`: the UTC calendar date of arrived_at."""
    day = F.floor(F.unix_micros("arrived_at") / F.lit(86_400_000_000)).cast("int")
    return posts.withColumn("batch", F.date_from_unix_date(day))


def _occurrences(t: Tables, as_of=config.DEFAULT_AS_OF, since=None) -> DataFrame:
    """Organisation occurrences with their day-batch, of the days from `since` on."""
    firsts = scored_first_arrivals(decode_messages(t.post_messages), t.lexicon_rules, t.matcher, as_of,
                                   keep=("timestamp",))
    posts = day_batches(firsts.withColumnRenamed("timestamp", "arrived_at"))
    if since is not None:
        posts = posts.where(F.col("batch") >= F.lit(since))
    return posts.select("id", "batch", "label", "weight", F.explode("orgs").alias("entity"))


def batch_totals(occurrences: DataFrame) -> DataFrame:
    """entity totals per batch: one row per (batch, entity) with an occurrence."""
    return (occurrences.groupBy("batch", "entity")
            .agg(F.count(F.lit(1)).alias("mentions"),
                 *[F.sum(F.when(F.col("label") == lab, F.col("weight")).otherwise(0.0)).alias(lab)
                   for lab in config.LABELS]))


def running_totals(per_batch: DataFrame) -> DataFrame:
    """Cumulative totals of each entity after each batch that names it."""
    w = (Window.partitionBy("entity").orderBy("batch")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_batch.select("batch", "entity", *[F.sum(c).over(w).alias(c) for c in SUMS])


def snapshots(per_batch: DataFrame, batches: DataFrame) -> DataFrame:
    """Every entity seen so far, after every batch with posts.

    Batches are numbered 0..B-1 in date order; each entity is expanded from its
    first batch to the last one with a sequence (the output is B x entities at
    most, which is the definition of a full snapshot), and carries forward its
    latest running totals.
    """
    numbered = batches.select("batch").distinct().withColumn(
        "bn", F.row_number().over(Window.orderBy("batch")) - 1)
    last_bn = numbered.agg(F.max("bn")).first()[0]
    if last_bn is None:
        return per_batch.select("batch", "entity", *SUMS).limit(0)
    run = running_totals(per_batch).join(F.broadcast(numbered), "batch")
    first = run.groupBy("entity").agg(F.min("bn").alias("first_bn"))
    grid = first.select("entity", F.explode(F.sequence("first_bn", F.lit(last_bn))).alias("bn"))
    filled = grid.join(run.drop("batch"), ["entity", "bn"], "left")
    w = (Window.partitionBy("entity").orderBy("bn")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = filled.select("entity", "bn", *[F.last(c, ignorenulls=True).over(w).alias(c)
                                              for c in SUMS])
    return carried.join(F.broadcast(numbered), "bn").select("batch", "entity", *SUMS)


def _batch_posts(t: Tables) -> DataFrame:
    return day_batches(topic_posts(t, ("id",))).select("batch")


def stream_batch_totals(spark: SparkSession, tables: str, out_dir: str = None) -> DataFrame:
    """Totals of each day-batch alone; written partitioned by batch (a replay replaces)."""
    per_batch = batch_totals(_occurrences(Tables(spark, tables)))
    out = session.output_folder(spark, "batch_totals", out_dir)
    (per_batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(f"{out}/batch_totals"))
    return spark.read.schema(per_batch.schema).parquet(f"{out}/batch_totals").select(*TOTALS_COLUMNS, "batch")


def leaderboard(per_batch: DataFrame) -> DataFrame:
    return report.rank_by_positive(per_batch, "batch").select(*TOTALS_COLUMNS, "batch", "rank")


def print_leaderboards(board: DataFrame, n: int = 10) -> None:
    """Print every batch's top `n` rows to the console (one bounded collect)."""
    rows = board.where(F.col("rank") <= n).orderBy("batch", "rank").collect()
    current = None
    for r in rows:
        if r.batch != current:
            current = r.batch
            print(f"Organisations of day {current} by positive weight")
        print(f"{r.rank:>4}  {r.entity}  mentions={r.mentions}  negative={r.negative:.6f}  "
              f"neutral={r.neutral:.6f}  positive={r.positive:.6f}")


def batch_leaderboard(spark: SparkSession, tables: str, show: int = 10) -> DataFrame:
    """Per day-batch ranking by positive sum; each batch's top `show` rows are printed."""
    board = leaderboard(batch_totals(_occurrences(Tables(spark, tables)))).checkpoint()
    if show:
        print_leaderboards(board, show)
    return board


def stream_running_totals(spark: SparkSession, tables: str, out_dir: str = None) -> DataFrame:
    """Cumulative totals after each day-batch for the entities it changed.

    The rows are stored by day under `out_dir` and are the running state: a later
    run on the same folder goes on from each entity's latest row.  It computes the
    last stored day again, since more posts may have arrived on it, and the days
    after it; earlier days stay as they are.
    """
    out = f"{session.output_folder(spark, 'running_totals', out_dir)}/running_totals"
    stored = session.read_if_written(spark, out)
    last_day = None if stored is None else stored.agg(F.max("batch")).first()[0]
    per_batch = batch_totals(_occurrences(Tables(spark, tables), since=last_day))
    if last_day is None:
        run = running_totals(per_batch)
    else:
        state = (stored.where(F.col("batch") < F.lit(last_day)).groupBy("entity")
                 .agg(F.max_by(F.struct("batch", *SUMS), "batch").alias("latest"))
                 .select("latest.batch", "entity", *[F.col(f"latest.{c}") for c in SUMS]))
        run = running_totals(state.unionByName(per_batch)).where(F.col("batch") >= F.lit(last_day))
    (run.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(out))
    return spark.read.schema(run.schema).parquet(out).select(*TOTALS_COLUMNS, "batch")


def stream_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    snap = snapshots(batch_totals(_occurrences(t)), _batch_posts(t))
    return snap.select(*TOTALS_COLUMNS, "batch")


def advice_history(spark: SparkSession, tables: str) -> DataFrame:
    """Advice of every snapshot row, the previous batch's advice, and a change flag."""
    t = Tables(spark, tables)
    snap = snapshots(batch_totals(_occurrences(t)), _batch_posts(t))
    adv = snap.select("batch", "entity", investment_advice().alias("advice"))
    w = Window.partitionBy("entity").orderBy("batch")
    prev = adv.withColumn("previous", F.lag("advice").over(w))
    return prev.select("batch", "entity", "advice", "previous",
                       (F.col("previous").isNotNull() & (F.col("previous") != F.col("advice")))
                       .alias("changed"))


class TotalsStore:
    """Stored entity totals, merged one increment batch at a time, each batch once.

    Layout under `path`: ``totals/v=N`` holds version N of the table and
    ``applied/v=N`` the batch ids applied up to it; a version counts once its
    ``applied`` part is written.  The table has one row per entity, so each
    merge rewrites a small table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _version(self):
        applied = session.read_if_written(self.spark, f"{self.path}/applied")
        return None if applied is None else applied.agg(F.max("v")).first()[0]

    def read(self) -> DataFrame:
        v = self._version()
        if v is None:
            return self.spark.createDataFrame([], "entity string, mentions bigint, "
                                                  "negative double, neutral double, positive double")
        return self.spark.read.parquet(f"{self.path}/totals/v={v}")

    def applied(self) -> DataFrame:
        v = self._version()
        if v is None:
            return self.spark.createDataFrame([], "batch_id string")
        return self.spark.read.parquet(f"{self.path}/applied/v={v}")

    def upsert(self, increment: DataFrame, batch_id) -> bool:
        """Merge `increment` (totals rows) as batch `batch_id`; False if already applied."""
        key = str(batch_id)
        done = self.applied()
        if done.where(F.col("batch_id") == F.lit(key)).limit(1).count():
            return False
        v = self._version()
        nxt = 0 if v is None else v + 1
        merged = (self.read().unionByName(increment.select(*TOTALS_COLUMNS))
                  .groupBy("entity").agg(*[F.sum(c).alias(c) for c in SUMS])
                  .withColumn("mentions", F.col("mentions").cast("bigint")))
        merged.write.mode("overwrite").parquet(f"{self.path}/totals/v={nxt}")
        (done.unionByName(self.spark.createDataFrame([(key,)], "batch_id string"))
         .write.mode("overwrite").parquet(f"{self.path}/applied/v={nxt}"))
        return True


def totals_upsert(spark: SparkSession, tables: str, out_dir: str = None) -> DataFrame:
    """Stored totals after merging every day's increment once, in order.

    Each day is a batch of its own, so a later run on the same store merges only
    the days that it hasn't applied; the last day is merged twice as a replay,
    which changes nothing.
    """
    per_batch = batch_totals(_occurrences(Tables(spark, tables))).persist()
    try:
        days = [r.batch for r in per_batch.select("batch").distinct().orderBy("batch").collect()]
        store = TotalsStore(spark, session.output_folder(spark, "totals_store", out_dir))
        for day in days + days[-1:]:
            store.upsert(per_batch.where(F.col("batch") == F.lit(day)).drop("batch"), str(day))
        return store.read()
    finally:
        per_batch.unpersist()
