"""Schemas shared by batch and streaming jobs."""

from pyspark.sql import types as T

# Fields of one post, in the order of the posts-topic JSON object.
POST_FIELDS = ("title", "score", "id", "url", "comms_num", "created_utc", "selftext")

# Column order used by the posts tables of this library.
POST_COLUMNS = ("id", "title", "selftext", "score", "comms_num", "created_utc", "url")

# Records of a message topic, as Spark's Kafka source yields them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

TOTALS_COLUMNS = ("entity", "mentions", "negative", "neutral", "positive")

REPORT_COLUMNS = TOTALS_COLUMNS + ("advice", "rank")

# Archive CSV columns, bound by header name.
ARCHIVE_COLUMNS = ("title", "score", "id", "url", "comms_num", "created", "body", "timestamp")
