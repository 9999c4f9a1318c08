"""Per-organisation totals.

Input rows are occurrences (entity, id, label, weight).  Every occurrence adds
its post's whole weight to its label's sum, so a post naming an entity twice
counts twice.  All aggregations are plain grouped sums: Spark pre-aggregates
each task's rows before the shuffle by entity, so an organisation named in a
large share of the posts costs one partial row per task, not a hot reducer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgpulse.config import LABELS


def _label_sums(weight="weight", label="label"):
    return [F.sum(F.when(F.col(label) == F.lit(lab), F.col(weight)).otherwise(F.lit(0.0)))
            .alias(lab) for lab in LABELS]


def entity_totals(occurrences: DataFrame) -> DataFrame:
    """entity, mentions (occurrences), negative, neutral, positive (weight sums)."""
    return (occurrences.groupBy("entity")
            .agg(F.count(F.lit(1)).alias("mentions"), *_label_sums()))


def mention_counts(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("entity").agg(F.count(F.lit(1)).alias("mentions"))


def posts_by_entity(occurrences: DataFrame) -> DataFrame:
    """Distinct (entity, id) pairs."""
    return occurrences.select("entity", "id").distinct()


def post_totals(occurrences: DataFrame) -> DataFrame:
    """entity, posts, and label sums with each post counted once per entity."""
    pairs = occurrences.select("entity", "id", "label", "weight").distinct()
    return pairs.groupBy("entity").agg(F.count(F.lit(1)).alias("posts"), *_label_sums())


def merge_totals(entries: DataFrame) -> DataFrame:
    """Sum totals rows per entity (mentions and the three label sums)."""
    return (entries.groupBy("entity")
            .agg(F.sum("mentions").cast("bigint").alias("mentions"),
                 *[F.sum(lab).alias(lab) for lab in LABELS]))
