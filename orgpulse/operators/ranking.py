"""Consecutive ranks over a whole table without gathering it into one task.

Spark's row_number() over an unpartitioned window moves every row to a single
task.  `global_rank` instead sorts with a range-partitioned shuffle, numbers
rows inside each sorted partition, and adds the number of rows in all earlier
partitions (a table of one row per partition).  The sorted, numbered rows are
checkpointed first, so recomputation after a lost executor cannot renumber
them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_ROW_BITS = 33  # monotonically_increasing_id(): partition index above bit 33


def global_rank(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Adds `name` = 1..n in the order of `order` (Columns or names)."""
    tagged = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_seq", F.monotonically_increasing_id())
              .checkpoint())
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_seq") - F.shiftleft(F.col("_part").cast("bigint"), _ROW_BITS)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_off") + local + 1).cast("int"))
            .drop("_part", "_seq", "_off"))
