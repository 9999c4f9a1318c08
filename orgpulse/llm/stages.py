"""Stages that clean a table of documents one after the other.

Each takes ``(spark, docs, folder)`` and works on every row of ``docs``, which
has the columns of ``documents``; rows without an id are never dropped as copies.
Copies are dropped row by row, also where rows share an id; for this, ``docs`` has
to give its rows in the same order each time it is read, as stored tables do.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgpulse.llm import exact_duplicates, near_duplicates, packing, quality, secret_scan
from orgpulse.llm.jobs import quality_weights
from orgpulse.llm.tokens import vocabulary_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the documents with a quality score of at least 0.5."""
    return docs.filter(quality.quality_score(F.col("text"), quality_weights(spark, folder)) >= 0.5)


def _number_rows(docs: DataFrame) -> DataFrame:
    """(row, doc_id, text, document): every row with a number, its columns packed in ``document``."""
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text",
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))


def _without(rows: DataFrame, copies: DataFrame) -> DataFrame:
    return rows.join(copies, "row", "left_anti").select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the longest document of every group that differs in white space only."""
    rows = _number_rows(docs)
    marked = exact_duplicates.mark_duplicates(rows.select(F.struct("doc_id", "row").alias("key"), "text"), "key", "text")
    return _without(rows, marked.filter("NOT kept AND key.doc_id IS NOT NULL").select("key.row"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of every group that shares 80% of its runs of five words."""
    rows = _number_rows(docs)
    keyed = rows.select(F.when(F.col("doc_id").isNotNull(), F.col("row")).alias("row"), "text")
    groups = near_duplicates.group_near_duplicates(keyed, "row", "text", length=5)
    return _without(rows, groups.filter("NOT kept").select("row"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces every secret in the texts; all documents stay."""
    return (docs.withColumn("text", secret_scan.mask_secrets(F.col("text")))
            .withColumn("n_chars", F.length("text").cast("long")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of training sequences of at most 1024 tokens, with their ids."""
    return packing.pack_documents(docs, "doc_id", "text", vocabulary_path("byte_bpe_50k.tiktoken"), end_id=0)
