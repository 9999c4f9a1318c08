"""Ingest: decoding, archive and live-listing posts, deduplication, seen ids.

Deduplication keeps, per id, the first record in an explicit order with
``min_by`` in a grouped aggregation.  Spark runs it as a partial aggregation
before the shuffle, so an id repeated in a large share of the rows is reduced
on the map side instead of landing whole in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orgpulse.functions import wire
from orgpulse.functions.parse import archive_epoch_seconds, strict_int
from orgpulse.functions.text import post_text
from orgpulse.schemas import POST_COLUMNS


def first_by(df: DataFrame, key: str, order: list) -> DataFrame:
    """Per `key`, the row that is first by `order` (a list of column names).

    Rows with a NULL key are dropped.  All columns are kept.  The NULL key is
    dropped by a test on the aggregated value, which Catalyst cannot push
    below the aggregation: a test on the key would be pushed into the scan,
    where a computed key (such as a decoded JSON field) would be evaluated a
    second time.  Before the shuffle the NULL key is one partial row per task.
    """
    cols = [c for c in df.columns if c != key]
    row = F.when(F.col(key).isNotNull(), F.struct(*[F.col(c) for c in cols]))
    best = F.min_by(row, F.struct(*[F.col(c) for c in order]))
    return (df.groupBy(key).agg(best.alias("_r")).where(F.col("_r").isNotNull())
            .select(key, *[F.col("_r." + c).alias(c) for c in cols]))


# ---- posts topic ------------------------------------------------------------

def decode_messages(messages: DataFrame, others=()) -> DataFrame:
    """partition, offset, timestamp and the seven typed post fields of every record.

    The value is parsed once into a VARIANT column; the fields are read from it
    in a second projection, which Catalyst keeps separate because the parse
    is not cheap to repeat.  The columns `others` are kept too.
    """
    parsed = wire.parse_json_objects(messages.select("partition", "offset", "timestamp", "value", *others))
    fields = parsed.select("partition", "offset", "timestamp", *wire.post_fields_of("_obj"), *others)
    return fields.select("partition", "offset", "timestamp", *POST_COLUMNS, *others)


def decode_or_explain(messages: DataFrame) -> DataFrame:
    """`decode_messages` with reason and raw, which only records that belong in quarantine have."""
    reason = wire.quarantine_reason("value")
    explained = messages.withColumn("reason", reason).withColumn(
        "raw", F.when(F.col("reason").isNotNull(), wire.utf8_text("value")))
    return decode_messages(explained, ["reason", "raw"])


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Records that do not decode to a post with an id: partition, offset, reason, raw."""
    return (messages.select("partition", "offset",
                            wire.quarantine_reason("value").alias("reason"),
                            wire.utf8_text("value").alias("raw"))
            .where(F.col("reason").isNotNull()))


def first_arrivals(decoded: DataFrame) -> DataFrame:
    """Each id's first decoded record by (timestamp, partition, offset)."""
    return first_by(decoded, "id", ["timestamp", "partition", "offset"])


def posts_from_messages(messages: DataFrame, fields=POST_COLUMNS) -> DataFrame:
    """The posts table of a posts topic: one row per id, first arrival kept.

    Columns: the post fields, partition, offset, arrived_at.  Only the named
    `fields` (the id among them) cross the shuffle by id.
    """
    firsts = first_arrivals(decode_messages(messages).select("partition", "offset", "timestamp", *fields))
    return firsts.select(*fields, "partition", "offset",
                         F.col("timestamp").alias("arrived_at"))


# ---- archive file ------------------------------------------------------------

def filter_has_body(archive: DataFrame) -> DataFrame:
    """Rows whose body is neither NULL nor ''; white space only is kept."""
    return archive.where(F.col("body").isNotNull() & (F.col("body") != F.lit("")))


def archive_to_posts(archive: DataFrame) -> DataFrame:
    """Archive rows as typed posts, one per row, keyed by row_no."""
    return archive.select(
        "id", "title", F.col("body").alias("selftext"),
        strict_int("score").alias("score"), strict_int("comms_num").alias("comms_num"),
        archive_epoch_seconds("timestamp").alias("created_utc"), "url", "row_no")


def archive_ingest(archive: DataFrame) -> DataFrame:
    """Typed posts of the archive: body filter, then each id's first row by row_no."""
    kept = first_by(filter_has_body(archive), "id", ["row_no"])
    return archive_to_posts(kept)


# ---- live listing --------------------------------------------------------------

def submissions_to_posts(submissions: DataFrame) -> DataFrame:
    """Every poll as the seven post fields, num_comments renamed comms_num."""
    return submissions.select("id", "title", "selftext", "score",
                              F.col("num_comments").alias("comms_num"),
                              "created_utc", "url")


def submissions_ingest(submissions: DataFrame, fields=POST_COLUMNS[1:]) -> DataFrame:
    """One row per post id, from its earliest poll; engagement frozen at that poll.

    Only the named post `fields` cross the shuffle by id.
    """
    polled = {f: "num_comments" if f == "comms_num" else f for f in fields}
    firsts = first_by(submissions.select("id", *polled.values(), "subreddit", "fetched_at"), "id", ["fetched_at"])
    return firsts.select("id", *[F.col(c).alias(f) for f, c in polled.items()],
                         "subreddit", F.col("fetched_at").alias("first_fetched"))


def union_sources(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Live and archive posts in one set, tagged by source, not deduplicated."""
    cols = list(POST_COLUMNS)
    return (live.select(*cols).withColumn("source", F.lit("live"))
            .unionByName(archive.select(*cols).withColumn("source", F.lit("archive"))))


def search_posts(posts: DataFrame, community: str, keyword: str = None) -> DataFrame:
    """Posts of one community and, optionally, whose text contains a keyword (any case)."""
    out = posts.where(F.col("subreddit") == F.lit(community))
    if keyword:
        out = out.where(F.lower(post_text()).contains(keyword.lower()))
    return out


def keyword_filter(posts: DataFrame, keyword: str) -> DataFrame:
    """Posts whose post text contains `keyword` after lower-casing both."""
    if not keyword:
        return posts
    return posts.where(F.lower(post_text()).contains(keyword.lower()))


def newest_posts(posts: DataFrame, n: int = 100, community: str = None) -> DataFrame:
    """The n newest posts (NULL creation excluded), position 1..n; ties by id."""
    src = posts.where(F.col("created_utc").isNotNull())
    if community is not None:
        src = src.where(F.col("subreddit") == F.lit(community))
    # orderBy + limit plans as a top-k (TakeOrderedAndProject): each task keeps
    # n rows, so only n rows per task reach the final merge.
    top = src.orderBy(F.desc("created_utc"), F.asc("id")).limit(n)
    w = Window.orderBy(F.desc("created_utc"), F.asc("id"))
    return top.select("id", "subreddit", "title", "created_utc",
                      F.row_number().over(w).alias("position"))


# ---- seen ids ------------------------------------------------------------------

def exclude_seen(posts: DataFrame, seen: DataFrame) -> DataFrame:
    """Posts whose id does not occur in `seen` (exact comparison)."""
    return posts.join(seen.select("id"), "id", "left_anti")


def sent_ids(messages: DataFrame) -> DataFrame:
    """(id, first_sent) of records; id is NULL where the value has no post id.

    Consumers group by id and drop the NULL id after grouping (see
    `earliest_per_id`), so the JSON is parsed once per record.
    """
    decoded = decode_messages(messages)
    return decoded.select("id", F.col("timestamp").alias("first_sent"))


def earliest_per_id(rows: DataFrame, time_col: str = "first_sent", out: str = "first_sent") -> DataFrame:
    """Each non-NULL id once with its earliest time.

    The NULL id is dropped by a test on the aggregated value, which Catalyst
    cannot push below the aggregation into the scan.
    """
    t = F.min(F.when(F.col("id").isNotNull(), F.col(time_col)))
    return rows.groupBy("id").agg(t.alias(out)).where(F.col(out).isNotNull())


def merge_seen_ids(seen: DataFrame, new: DataFrame) -> DataFrame:
    """Seen-id table after a round: each id once with its earliest send time."""
    both = seen.select("id", "first_sent").unionByName(new.select("id", "first_sent"))
    return earliest_per_id(both)


def next_unseen_posts(archive: DataFrame, seen: DataFrame, n: int = 100) -> DataFrame:
    """Next n archive posts in file order with a body and not yet sent.

    The posts are chosen by id and row number; only the chosen rows' texts are shuffled.
    """
    firsts = first_by(filter_has_body(archive).select("id", "row_no", F.lit(1).alias("_")), "id", ["row_no"])
    chosen = exclude_seen(firsts, seen).orderBy("row_no").limit(max(n, 0)).select("id", "row_no")
    top = archive_ingest(archive.join(chosen, ["id", "row_no"], "left_semi"))
    return top.withColumn("position", F.row_number().over(Window.orderBy("row_no")))
