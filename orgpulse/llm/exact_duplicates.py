"""Exact duplicates by a tree merge of digest runs.

Texts are reduced to digests where they are read.  Every document belongs to
one of a fixed number of runs; a run holds, for each digest, its best document
and its number of documents.  In each round groups of runs merge into one, so
after a few rounds a single run is left whose entries cover the whole corpus.
The merges are sorted aggregations keyed by run and digest: a text that makes
up a third of all documents costs one entry per run, never one large group.
The result goes back to the documents through their runs, which splits such a
text's documents over many tasks as well.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    """The text without space, tab, line feed, vertical tab, form feed and carriage return."""
    return F.translate(F.coalesce(text, F.lit("")), _WHITE_SPACE, "")


def digest_documents(documents: DataFrame, key: str, text: str, runs: int) -> DataFrame:
    """Narrow table of key, digest, a second hash that verifies it, length and run."""
    squeezed = F.col("squeezed")
    return (documents.select(F.col(key).alias("key"), F.coalesce(F.length(text), F.lit(0)).alias("length"),
                             without_white_space(F.col(text)).alias("squeezed"))
            .select("key", "length", F.unhex(F.sha2(squeezed, 256)).alias("digest"),
                    F.xxhash64(squeezed).alias("check"),
                    F.pmod(F.xxhash64("key"), F.lit(runs)).cast("int").alias("run")))


def merge_runs(entries: DataFrame, fan_in: int) -> DataFrame:
    """Merges each ``fan_in`` neighbouring runs: best document and total count per digest."""
    return (entries.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
            .groupBy("run", "digest", "check")
            .agg(F.min("best").alias("best"), F.sum("copies").alias("copies")))


def mark_duplicates(documents: DataFrame, key: str, text: str, runs: int = 64, fan_in: int = 8) -> DataFrame:
    """Every document with the one that stays of its group of equal texts.

    Texts are equal when they are identical without ASCII white space; NULL
    counts as empty.  The longest original text stays, then the smallest key.
    Columns: the key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``
    (of the text without white space).  Keys are expected to be unique; rows
    that repeat a key each get a row of their own, and ``kept`` holds for all
    repeats of the document that stays.
    """
    digests = digest_documents(documents, key, text, runs).checkpoint()  # so that texts are read once
    best = F.struct((-F.col("length")).alias("shorter"), F.col("key"))
    first = (digests.groupBy("run", "digest", "check")
             .agg(F.min(best).alias("best"), F.count(F.lit(1)).alias("copies")))
    merged, left = first, runs
    while left > 1:
        merged, left = merge_runs(merged, fan_in), -(-left // fan_in)
    groups = merged.select("digest", "check", F.col("best.key").alias("keep_id"),
                           F.col("copies").alias("group_size"))
    answers = first.select("run", "digest", "check").join(groups, ["digest", "check"])
    return (digests.join(answers, ["run", "digest", "check"])
            .select(F.col("key").alias(key), "keep_id", "group_size",
                    F.col("key").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
