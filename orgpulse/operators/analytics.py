"""Analytics over scored posts and organisation occurrences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orgpulse.config import LABELS
from orgpulse.functions.advice import investment_advice
from orgpulse.operators import report
from orgpulse.schemas import TOTALS_COLUMNS


# Buckets of arrival delay, in seconds after creation.
LATENESS_BUCKETS = (("<1h", 3600), ("1h-1d", 86400), ("1d-7d", 604800))


def utc_day(epoch_seconds) -> F.Column:
    """UTC calendar date of epoch seconds, independent of the session time zone; NULL beyond the calendar."""
    c = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return F.date_from_unix_date(F.floor(c / F.lit(86400)).try_cast("int"))


def top_posts_per_entity(posts: DataFrame, k: int = 3, salt_buckets: int = 32) -> DataFrame:
    """Per entity, its k heaviest posts (weight desc, id asc), rank 1..k.

    `posts` has one row per id with its weight, label and names (`orgs`).
    Two phases keep a popular entity off a single task: first the top k within
    (entity, hash(id) bucket), then the top k of those k * buckets candidates.
    """
    cand = (posts.select("id", "weight", "label", F.explode(F.array_distinct("orgs")).alias("entity"))
            .withColumn("_b", F.pmod(F.xxhash64("id"), F.lit(salt_buckets))))
    order = [F.desc("weight"), F.asc("id")]
    w1 = Window.partitionBy("entity", "_b").orderBy(*order)
    local = cand.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy("entity").orderBy(*order)
    return (local.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)
            .select("entity", "rank", "id", "weight", "label"))


def entity_pairs(posts: DataFrame, keep=("id",)) -> DataFrame:
    """`keep`, entity_a and entity_b for every unordered pair of a post's distinct entities.

    The first name is exploded before the second, so no row ever holds all
    pairs of a post that names many.
    """
    first = posts.select(*keep, "entities", F.posexplode("entities").alias("at", "entity_a"))
    later = F.slice("entities", F.col("at") + 2, F.size("entities"))
    return first.select(*keep, "entity_a", F.explode(later).alias("entity_b"))


def cooccurrence(posts: DataFrame) -> DataFrame:
    """Number and weight of the posts that name both of two entities."""
    return (entity_pairs(posts, keep=("weight",)).groupBy("entity_a", "entity_b")
            .agg(F.count(F.lit(1)).alias("posts"), F.sum("weight").alias("weight")))


def lateness_bucket(arrived_at="arrived_at", created_utc="created_utc") -> F.Column:
    late = F.unix_micros(F.col(arrived_at)) / F.lit(1e6) - F.col(created_utc)
    out = F.when(F.col(created_utc).isNull(), F.lit("unknown")).when(late < 0, F.lit("future"))
    for name, bound in LATENESS_BUCKETS:
        out = out.when(late < bound, F.lit(name))
    return out.otherwise(F.lit(">=7d"))


def mention_spikes(daily: DataFrame, days: int = 14, least: int = 10, deviations: int = 3) -> DataFrame:
    """Marks the days on which an entity is mentioned far more often than before.

    `daily` has one row per (day, entity) with its mentions.  ``baseline`` is the
    mean of the `days` days before, days without a row counting as 0.  A spike
    has at least `least` mentions and exceeds the baseline by more than
    `deviations` standard deviations of those days.  The test is done on whole
    numbers (both sides times `days`, squared), so ties are exact.
    """
    before = Window.partitionBy("entity").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    count = F.col("mentions").cast("decimal(18,0)")
    sums = daily.select("day", "entity", "mentions", count.alias("n"),
                        F.coalesce(F.sum(F.col("mentions")).over(before), F.lit(0)).cast("decimal(18,0)").alias("total"),
                        F.coalesce(F.sum(count * count).over(before), F.lit(0)).cast("decimal(36,0)").alias("squares"))
    excess = (F.col("n") * days - F.col("total")).cast("decimal(18,0)")
    spread = F.col("squares") * days - F.col("total") * F.col("total")
    return sums.select("day", "entity", "mentions", (F.col("total").cast("double") / days).alias("baseline"),
                       ((F.col("mentions") >= least) & (excess > 0)
                        & (excess * excess > spread * deviations ** 2)).alias("spike"))


def decisive_posts(posts: DataFrame) -> DataFrame:
    """Per reported organisation: advice, posts naming it, and those whose removal alone changes the advice.

    `posts` has one row per id with its label, weight and names (`orgs`); it is read
    twice.  Every post is taken out of the totals in turn, not out of the posts, so
    the work is one pass.  A label's sum is exactly 0 once none of its posts with a
    weight is left.
    """
    named = (posts.select("label", "weight", "orgs", F.explode(F.array_distinct("orgs")).alias("entity"))
             .select("entity", "label", F.size(F.filter("orgs", lambda o: o == F.col("entity"))).alias("n"), "weight")
             .select("entity", "label", "n", (F.col("n") * F.col("weight")).alias("added")))

    def of(label: str, value) -> F.Column:
        return F.sum(F.when(F.col("label") == label, value).otherwise(F.lit(0)))

    weighs = (F.col("added") != 0).cast("bigint")
    sums = named.groupBy("entity").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("n").alias("mentions"),
        *[of(x, F.col("added")).alias(x) for x in LABELS], *[of(x, weighs).alias(f"weighing_{x}") for x in LABELS])
    reported = report.build_report(sums.select(*TOTALS_COLUMNS)).select("entity", "advice")

    def without(label: str) -> F.Column:
        rest = F.when(F.col(f"weighing_{label}") > weighs, F.col(label) - F.col("added")).otherwise(F.lit(0.0))
        return F.when(F.col("n_label") == label, rest).otherwise(F.col(label))

    advice = investment_advice(F.col("mentions") - F.col("n"), *[without(x) for x in LABELS])
    judged = (named.withColumnRenamed("label", "n_label").join(sums.join(reported, "entity"), "entity")
              .select("entity", "advice", "posts", (advice != F.col("advice")).cast("bigint").alias("decisive")))
    return judged.groupBy("entity", "advice", "posts").agg(F.sum("decisive").alias("decisive"))
