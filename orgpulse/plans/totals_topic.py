"""Jobs over the totals topic: decoding and the reporter's merge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgpulse.functions import wire
from orgpulse.operators import totals
from orgpulse.plans.context import Tables


def decode_totals_messages(messages: DataFrame) -> DataFrame:
    """One row per valid entity entry, with producer and batch_id from the key."""
    keyed = messages.select("partition", "offset", "value",
                            wire.decode_totals_key("key").alias("k"))
    keyed = keyed.select("partition", "offset", "value", F.col("k.producer").alias("producer"),
                         F.col("k.batch_id").alias("batch_id"))
    rows = keyed.select("partition", "offset", "producer", "batch_id",
                        F.explode(wire.totals_entries("value")).alias("entity", "e"))
    dec = rows.select("partition", "offset", "producer", "batch_id", "entity",
                      wire.decode_totals_entry("e").alias("d"))
    return (dec.where(F.col("d.valid"))
            .select("partition", "offset", "producer", "batch_id", "entity",
                    F.col("d.mentions").alias("mentions"), F.col("d.negative").alias("negative"),
                    F.col("d.neutral").alias("neutral"), F.col("d.positive").alias("positive")))


def decode_totals(spark: SparkSession, tables: str) -> DataFrame:
    return decode_totals_messages(Tables(spark, tables).totals_messages)


def merge_totals(spark: SparkSession, tables: str) -> DataFrame:
    """All received totals added per entity as increments, replays included."""
    return totals.merge_totals(decode_totals(spark, tables))


# ---- the same results in plain SQL (DuckDB dialect), as independent checks ----

# Valid entity entries of totals messages, with producer and batch from the key.
DECODED_TOTALS_ENTRIES_SQL = r"""
WITH raw AS (
  SELECT "partition", "offset", decode(key) AS k, decode(value) AS v FROM totals_messages
), keyed AS (
  SELECT "partition", "offset",
    CASE WHEN json_valid(k) THEN CASE WHEN json_type(k) = 'OBJECT' AND regexp_matches(k, '\}[ \t\n\r]*$')
      THEN CASE WHEN json_type(k, '$.producer') = 'VARCHAR'
                 AND json_type(k, '$.batch_id') IN ('BIGINT', 'UBIGINT')
                 AND TRY_CAST(json_extract_string(k, '$.batch_id') AS BIGINT) IS NOT NULL
           THEN json_extract_string(k, '$.producer') END END END AS producer,
    CASE WHEN json_valid(k) THEN CASE WHEN json_type(k) = 'OBJECT' AND regexp_matches(k, '\}[ \t\n\r]*$')
      THEN CASE WHEN json_type(k, '$.producer') = 'VARCHAR'
                 AND json_type(k, '$.batch_id') IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(json_extract_string(k, '$.batch_id') AS BIGINT) END END END AS batch_id,
    CASE WHEN json_valid(v) THEN CASE WHEN json_type(v) = 'OBJECT' AND regexp_matches(v, '\}[ \t\n\r]*$')
      THEN v END END AS v
  FROM raw
), entries AS (
  SELECT "partition", "offset", producer, batch_id, e.key AS entity, e.value AS entry
  FROM keyed, LATERAL (SELECT unnest(map_entries(CAST(CAST(v AS JSON) AS MAP(VARCHAR, JSON))),
                                     recursive := true)) e
  WHERE v IS NOT NULL
), typed AS (
  SELECT *,
    CASE WHEN json_type(entry) = 'OBJECT' AND json_type(entry, '$."Comment numbers"') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(entry, '$."Comment numbers"') AS BIGINT) END AS mentions,
    CASE WHEN json_type(entry) = 'OBJECT' THEN json_type(entry, '$."Sentiment counts"') END AS sums_type,
    CASE WHEN json_type(entry) = 'OBJECT' THEN coalesce(json_type(entry, '$."Sentiment counts".negative'), 'NULL') END AS neg_t,
    CASE WHEN json_type(entry) = 'OBJECT' THEN coalesce(json_type(entry, '$."Sentiment counts".neutral'), 'NULL') END AS neu_t,
    CASE WHEN json_type(entry) = 'OBJECT' THEN coalesce(json_type(entry, '$."Sentiment counts".positive'), 'NULL') END AS pos_t
  FROM entries
)
SELECT "partition", "offset", producer, batch_id, entity, mentions,
  coalesce(CASE WHEN neg_t <> 'NULL' THEN CAST(json_extract_string(entry, '$."Sentiment counts".negative') AS DOUBLE) END, 0.0) AS negative,
  coalesce(CASE WHEN neu_t <> 'NULL' THEN CAST(json_extract_string(entry, '$."Sentiment counts".neutral') AS DOUBLE) END, 0.0) AS neutral,
  coalesce(CASE WHEN pos_t <> 'NULL' THEN CAST(json_extract_string(entry, '$."Sentiment counts".positive') AS DOUBLE) END, 0.0) AS positive
FROM typed
WHERE mentions IS NOT NULL AND sums_type = 'OBJECT'
  AND neg_t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
  AND neu_t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
  AND pos_t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
"""

# All received totals added per entity (the increment reading).
ADDED_TOTALS_SQL = f"""
SELECT entity, CAST(sum(mentions) AS BIGINT) AS mentions, sum(negative) AS negative,
       sum(neutral) AS neutral, sum(positive) AS positive
FROM ({DECODED_TOTALS_ENTRIES_SQL}) GROUP BY entity
"""
