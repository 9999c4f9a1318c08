"""Audit of the delivery from both sources to the posts topic."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgpulse.operators.ingest import decode_messages, filter_has_body
from orgpulse.plans.context import Tables
from orgpulse.plans.ingest_jobs import ARCHIVE_ROWS_WITH_BODY_SQL, POST_RECORDS_SQL

_PLACES = ("live", "archive", "records", "recorded")


def delivery_status() -> Column:
    """What became of an id, by where it was found."""
    return (F.when(~F.col("live") & ~F.col("archive"), "unknown")
            .when((F.col("records") == 0) & F.col("recorded"), "lost")
            .when(F.col("records") == 0, "unsent")
            .when(F.col("records") > 1, "repeated")
            .when(~F.col("recorded"), "unrecorded")
            .otherwise("ok"))


def delivery_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per post id: the sources that hold it, its records on the topic, and its status.

    A post is `lost` if it is recorded as sent but isn't on the topic, so no later
    round sends it; `unrecorded` ones would be sent again.  Ids are counted where they
    are read, and one shuffle brings the counts together.
    """
    t = Tables(spark, tables)
    ids = (t.submissions, filter_has_body(t.archive_rows), decode_messages(t.post_messages), t.seen_ids)
    found = [df.select("id", *[F.lit(int(place == own)).alias(place) for place in _PLACES])
             for own, df in zip(_PLACES, ids)]
    counts = (reduce(DataFrame.unionByName, found).groupBy("id")
              .agg(*[F.sum(place).cast("bigint").alias(place) for place in _PLACES]))
    # The sum is never NULL; testing it keeps the test on the id above the aggregation.
    seen = counts.where(F.when(F.col("id").isNotNull(), F.col("records")).isNotNull())
    return seen.select("id", F.col("live") > 0, F.col("archive") > 0, "records", F.col("recorded") > 0).toDF(
        "id", *_PLACES).withColumn("status", delivery_status())


# The same audit in the DuckDB dialect.
DELIVERY_AUDIT_SQL = f"""
WITH live_ids AS (SELECT DISTINCT id FROM submissions WHERE id IS NOT NULL),
archive_ids AS (SELECT DISTINCT id FROM ({ARCHIVE_ROWS_WITH_BODY_SQL}) WHERE id IS NOT NULL),
sent AS (SELECT id, count(*) AS records FROM ({POST_RECORDS_SQL}) WHERE id IS NOT NULL GROUP BY id),
recorded_ids AS (SELECT DISTINCT id FROM seen_ids WHERE id IS NOT NULL),
every_id AS (SELECT id FROM live_ids UNION SELECT id FROM archive_ids
             UNION SELECT id FROM sent UNION SELECT id FROM recorded_ids),
found AS (
  SELECT id, id IN (SELECT id FROM live_ids) AS live, id IN (SELECT id FROM archive_ids) AS archive,
         coalesce(records, 0) AS records, id IN (SELECT id FROM recorded_ids) AS recorded
  FROM every_id LEFT JOIN sent USING (id))
SELECT *, CASE WHEN NOT (live OR archive) THEN 'unknown'
               WHEN records = 0 THEN CASE WHEN recorded THEN 'lost' ELSE 'unsent' END
               WHEN records > 1 THEN 'repeated'
               WHEN NOT recorded THEN 'unrecorded' ELSE 'ok' END AS status
FROM found
"""
