"""Batch ingest jobs: decoding, typed posts tables, seen ids and producer rounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgpulse import config, session
from orgpulse.functions import wire
from orgpulse.operators import ingest
from orgpulse.plans.context import Tables
from orgpulse.schemas import POST_COLUMNS
from orgpulse.sources.archive_csv import read_archive_csv
from orgpulse.sources.messages import Topic, as_messages, write_messages


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Archive records of a CSV file or folder, bound by header name, with record_no."""
    return read_archive_csv(spark, path)


def decode_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Every posts-topic record decoded to the seven typed post fields."""
    d = ingest.decode_messages(Tables(spark, tables).post_messages)
    return d.select("partition", "offset", *POST_COLUMNS)


def invalid_message_quarantine(spark: SparkSession, tables: str, out_dir: str = None) -> DataFrame:
    """Records without a decodable post id, with reason 'not_json' or 'no_id'; written."""
    q = ingest.quarantine_messages(Tables(spark, tables).post_messages)
    out = session.output_folder(spark, "quarantine", out_dir)
    return session.write_table(q, f"{out}/quarantine")


def dedup_first_seen(spark: SparkSession, tables: str) -> DataFrame:
    """Each post id's first decoded record by (timestamp, partition, offset)."""
    firsts = ingest.first_arrivals(ingest.decode_messages(Tables(spark, tables).post_messages))
    return firsts.select(*POST_COLUMNS, "partition", "offset")


def topic_posts_table(spark: SparkSession, tables: str) -> DataFrame:
    """The posts table of the posts topic, computed in batch."""
    return ingest.posts_from_messages(Tables(spark, tables).post_messages)


def archive_to_posts(spark: SparkSession, tables: str) -> DataFrame:
    return ingest.archive_to_posts(Tables(spark, tables).archive_rows)


def filter_has_body(spark: SparkSession, tables: str) -> DataFrame:
    a = Tables(spark, tables).archive_rows
    return ingest.filter_has_body(a).select("row_no", "title", "score", "id", "url", "comms_num",
                                            "created", "body", "timestamp")


def archive_ingest(spark: SparkSession, tables: str, out_dir: str = None) -> DataFrame:
    """Typed archive posts, one per id; the table is written (a rerun replaces it)."""
    posts = ingest.archive_ingest(Tables(spark, tables).archive_rows)
    out = session.output_folder(spark, "archive_posts", out_dir)
    return session.write_table(posts, f"{out}/posts")


def submissions_to_posts(spark: SparkSession, tables: str) -> DataFrame:
    return ingest.submissions_to_posts(Tables(spark, tables).submissions)


def submissions_ingest(spark: SparkSession, tables: str, out_dir: str = None) -> DataFrame:
    """Live posts, one per id from its first poll; the table is written."""
    posts = ingest.submissions_ingest(Tables(spark, tables).submissions)
    out = session.output_folder(spark, "live_posts", out_dir)
    return session.write_table(posts, f"{out}/posts")


def union_sources(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return ingest.union_sources(ingest.submissions_ingest(t.submissions),
                                ingest.archive_ingest(t.archive_rows))


def encode_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Archive posts as posts-topic JSON values (all seven keys, nulls written)."""
    posts = ingest.archive_ingest(Tables(spark, tables).archive_rows)
    return posts.select("id", wire.encode_post().alias("value"))


def publish_posts(spark: SparkSession, tables: str, out_dir: str = None,
                  topic: str = config.POSTS_TOPIC) -> DataFrame:
    """Every live and archive post as one unkeyed message, written to a topic folder.

    A rerun into the same folder replaces the messages.
    """
    posts = union_sources(spark, tables)
    msgs = posts.select(*as_messages(wire.encode_post(), topic=topic))
    out = session.output_folder(spark, "published_posts", out_dir)
    write_messages(msgs, Topic(topic, path=f"{out}/{topic}"), mode="overwrite")
    return spark.read.parquet(f"{out}/{topic}").select("key", "value", "topic")


def exclude_seen(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return ingest.exclude_seen(ingest.posts_from_messages(t.post_messages), t.seen_ids)


def next_unseen_posts(spark: SparkSession, tables: str, n: int = 100) -> DataFrame:
    t = Tables(spark, tables)
    return ingest.next_unseen_posts(t.archive_rows, t.seen_ids, n)


def newest_posts(spark: SparkSession, tables: str, n: int = 100, community: str = None) -> DataFrame:
    posts = ingest.submissions_ingest(Tables(spark, tables).submissions, ("title", "created_utc"))
    return ingest.newest_posts(posts, n, community)


def busiest_community(posts: DataFrame) -> str:
    """The community with the most posts (ties by name), one small aggregate."""
    top = (posts.groupBy("subreddit").count()
           .orderBy(F.desc("count"), F.asc("subreddit")).limit(1).collect())
    return top[0].subreddit if top else ""


def search_posts(spark: SparkSession, tables: str, community: str = None,
                 keyword: str = None) -> DataFrame:
    """Live posts of one community (default: the busiest), optionally with a keyword."""
    posts = ingest.submissions_ingest(Tables(spark, tables).submissions)
    if community is None:
        community = busiest_community(posts)
    return ingest.search_posts(posts, community, keyword)


# ---- the same results in plain SQL (DuckDB dialect), as independent checks ----

# Archive rows as typed posts: strict integers, UTC timestamps or epoch digits.
TYPED_ARCHIVE_ROWS_SQL = r"""
SELECT id, title, body AS selftext,
       CASE WHEN regexp_full_match(score, '[+-]?[0-9]+') THEN TRY_CAST(score AS INTEGER) END AS score,
       CASE WHEN regexp_full_match(comms_num, '[+-]?[0-9]+') THEN TRY_CAST(comms_num AS INTEGER) END AS comms_num,
       CASE WHEN regexp_full_match("timestamp", '[0-9]+') THEN TRY_CAST("timestamp" AS DOUBLE)
            WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN epoch(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S')) END AS created_utc,
       url, row_no
FROM archive_rows
"""

# Archive rows that have a body (NULL and '' dropped, white space kept).
ARCHIVE_ROWS_WITH_BODY_SQL = """
SELECT row_no, title, score, id, url, comms_num, created, body, "timestamp"
FROM archive_rows WHERE body IS NOT NULL AND body <> ''
"""

# Archive posts: body filter, first row per id by row_no, then typed.
ARCHIVE_POSTS_SQL = TYPED_ARCHIVE_ROWS_SQL.replace("FROM archive_rows", """FROM (
  SELECT * FROM archive_rows WHERE body IS NOT NULL AND body <> ''
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no) = 1)""")

# Every poll as the seven post fields.
SUBMISSION_POLLS_SQL = """
SELECT id, title, selftext, score, num_comments AS comms_num, created_utc, url FROM submissions
"""

# Live posts: each id's first poll.
LIVE_POSTS_SQL = """
SELECT id, title, selftext, score, num_comments AS comms_num, created_utc, url, subreddit,
       fetched_at AS first_fetched
FROM submissions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at) = 1
"""

# Live and archive posts tagged by source.
ALL_SOURCES_POSTS_SQL = f"""
SELECT id, title, selftext, score, comms_num, created_utc, url, 'live' AS source
FROM ({LIVE_POSTS_SQL})
UNION ALL
SELECT id, title, selftext, score, comms_num, created_utc, url, 'archive' AS source
FROM ({ARCHIVE_POSTS_SQL})
"""

# The 100 newest live posts.
NEWEST_LIVE_POSTS_SQL = f"""
SELECT id, subreddit, title, created_utc,
       CAST(row_number() OVER (ORDER BY created_utc DESC, id) AS INTEGER) AS position
FROM ({LIVE_POSTS_SQL}) WHERE created_utc IS NOT NULL
ORDER BY created_utc DESC, id LIMIT 100
"""

# The next 100 archive posts not yet sent.
NEXT_UNSEEN_ARCHIVE_POSTS_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY row_no) AS INTEGER) AS position
FROM ({ARCHIVE_POSTS_SQL}) p
WHERE NOT EXISTS (SELECT 1 FROM seen_ids s WHERE s.id = p.id)
ORDER BY row_no LIMIT 100
"""

# Posts-topic records decoded with strict JSON types.
DECODED_POST_RECORDS_SQL = r"""
WITH raw AS (
  SELECT "partition", "offset", "timestamp", decode(value) AS s FROM post_messages
), obj AS (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN json_valid(s)
              THEN CASE WHEN json_type(s) = 'OBJECT' AND regexp_matches(s, '\}[ \t\n\r]*$')
                        THEN s END END AS j
  FROM raw
)
SELECT "partition", "offset",
  CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id') END AS id,
  CASE WHEN json_type(j, '$.title') = 'VARCHAR' THEN json_extract_string(j, '$.title') END AS title,
  CASE WHEN json_type(j, '$.selftext') = 'VARCHAR' THEN json_extract_string(j, '$.selftext') END AS selftext,
  CASE WHEN json_type(j, '$.score') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract_string(j, '$.score') AS INTEGER) END AS score,
  CASE WHEN json_type(j, '$.comms_num') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract_string(j, '$.comms_num') AS INTEGER) END AS comms_num,
  CASE WHEN json_type(j, '$.created_utc') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
       THEN CAST(json_extract_string(j, '$.created_utc') AS DOUBLE) END AS created_utc,
  CASE WHEN json_type(j, '$.url') = 'VARCHAR' THEN json_extract_string(j, '$.url') END AS url,
  "timestamp"
FROM obj
"""

# decode_posts: the decoded records without the send time.
POST_RECORDS_SQL = f"""
SELECT "partition", "offset", id, title, selftext, score, comms_num, created_utc, url
FROM ({DECODED_POST_RECORDS_SQL})
"""

# Each post id's first decoded record by (timestamp, partition, offset).
FIRST_POST_RECORDS_SQL = f"""
SELECT id, title, selftext, score, comms_num, created_utc, url, "partition", "offset"
FROM ({DECODED_POST_RECORDS_SQL}) WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") = 1
"""

# Topic posts whose id has not been sent before.
UNSEEN_TOPIC_POSTS_SQL = f"""
SELECT id, title, selftext, score, comms_num, created_utc, url, "partition", "offset",
       "timestamp" AS arrived_at
FROM ({DECODED_POST_RECORDS_SQL}) d WHERE id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM seen_ids s WHERE s.id = d.id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") = 1
"""

# The posts table of the posts topic: first arrival per id, with its send time.
TOPIC_POSTS_SQL = f"""
SELECT id, title, selftext, score, comms_num, created_utc, url, "partition", "offset",
       "timestamp" AS arrived_at
FROM ({DECODED_POST_RECORDS_SQL}) WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") = 1
"""

# Records without a decodable post id, with the reason.
QUARANTINED_RECORDS_SQL = r"""
WITH raw AS (SELECT "partition", "offset", decode(value) AS s FROM post_messages),
obj AS (
  SELECT "partition", "offset", s,
         CASE WHEN json_valid(s)
              THEN json_type(s) = 'OBJECT' AND regexp_matches(s, '\}[ \t\n\r]*$')
              ELSE false END AS ok
  FROM raw)
SELECT "partition", "offset",
       CASE WHEN NOT ok THEN 'not_json' ELSE 'no_id' END AS reason, s AS raw
FROM obj
WHERE CASE WHEN ok THEN json_type(s, '$.id') IS DISTINCT FROM 'VARCHAR' ELSE true END
"""

# Stream results stated over the whole topic.
PARTITION_ZERO_RECORDS_SQL = f"""
SELECT * FROM ({POST_RECORDS_SQL}) WHERE "partition" = 0
"""
FIRST_ARRIVAL_KEYS_SQL = f"""
SELECT id, "partition", "offset" FROM ({TOPIC_POSTS_SQL})
"""
