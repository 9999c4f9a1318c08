"""Joins whose keys may be held by a large part of all rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARES = 32


def join_shared(rows: DataFrame, lookup: DataFrame, on: str, spread_by: str, how: str = "left") -> DataFrame:
    """Joins many rows to a lookup table with at most one row per key.

    The lookup row of every key is copied to SHARES groups, and the rows of a
    key are dealt over those groups by ``spread_by``.
    """
    copies = lookup.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return (rows.withColumn("_share", F.pmod(F.xxhash64(spread_by), F.lit(SHARES)).cast("int"))
            .join(copies, [on, "_share"], how).drop("_share"))
