"""Connected components of a graph given as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every id that a link joins to another.

    ``links`` has two columns of one orderable type; direction, repeats, NULLs
    and links of an id to itself don't matter.  The component is its smallest
    id.  Each round links every id's larger neighbours to its smallest one, then
    the smaller ones as well, which needs a number of rounds that grows with the
    logarithm of the longest chain; it ends when every id is linked to the smallest
    one only.  Groups are reduced before they are shuffled, and every round is
    checkpointed, so a lost executor repeats at most one round.
    """
    a, b = links.columns
    linked = _ordered(links.select(F.col(a).alias("high"), F.col(b).alias("low"))).checkpoint()
    while not _is_complete(linked):
        linked = _link_lower(_link_higher(linked)).checkpoint()
    lowest = linked.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    return linked.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(lowest)


def _ordered(links: DataFrame) -> DataFrame:
    return (links.filter(F.col("high") != F.col("low"))
            .select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")).distinct())


def _is_complete(linked: DataFrame) -> bool:
    """Whether no id has two lower neighbours, or a lower and a higher one."""
    ends = F.array(F.struct(F.col("high").alias("id"), F.lit(2).alias("weight")),
                   F.struct(F.col("low").alias("id"), F.lit(1).alias("weight")))
    return (linked.select(F.explode(ends).alias("end")).groupBy("end.id")
            .agg(F.max("end.weight").alias("most"), F.sum("end.weight").alias("sum"))
            .filter("most = 2 AND sum > 2").isEmpty())


def _link_higher(linked: DataFrame) -> DataFrame:
    """Links the higher neighbours of every id to the lowest of the id and its neighbours."""
    lowest = linked.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("lowest"))
    return _ordered(linked.join(lowest, "low", "left")
                    .select("high", F.coalesce("lowest", "low").alias("low")))


def _link_lower(linked: DataFrame) -> DataFrame:
    """Links every id and its lower neighbours to the lowest of them."""
    lowest = linked.groupBy("high").agg(F.min("low").alias("lowest"))
    return _ordered(linked.join(lowest, "high").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
                    .unionByName(lowest.select("high", F.col("lowest").alias("low"))))
