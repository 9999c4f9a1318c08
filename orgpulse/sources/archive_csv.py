"""The archive CSV: UTF-8, a header line, quoted fields that may span lines.

A line break ends a record only outside quotes, so where records start depends on all
quotes before.  Files are read in blocks all the same: each block counts its quotes, a
prefix scan over the blocks of a file tells whether a block starts inside quotes and how
many records lie before it, and with that every line knows its record.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orgpulse.functions.sql import ident
from orgpulse.schemas import ARCHIVE_COLUMNS

_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_archive_csv(spark: SparkSession, path: str, whole_files: bool = False) -> DataFrame:
    """Archive records with columns bound by header name, plus record_no.

    record_no is the 1-based record order within its file.  The header names bind the
    columns, every field stays a string, nothing is trimmed.  Lines end with LF or CR LF.

    Quotes have to enclose whole fields, as CSV writers do.  Files with single quote
    characters inside unquoted fields need `whole_files`, which reads each file by one task.
    """
    raw = spark.read.options(**_OPTIONS, header="true", encoding="UTF-8", inferSchema="false").csv(path)
    missing = [c for c in ARCHIVE_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"archive CSV lacks columns {missing}")
    if not whole_files:
        schema = ", ".join(f"{ident(c)} string" for c in raw.columns)
        fields = F.from_csv("record", F.lit(schema), {**_OPTIONS, "lineSep": "\n"})
        return (csv_records(spark, path).where("record_no > 1")  # the first one is the header
                .select(fields.alias("r"), (F.col("record_no") - 1).alias("record_no"))
                .select(*[F.col(f"r.{c}") for c in ARCHIVE_COLUMNS], "record_no"))
    # Each file is read whole by one task, so ids from
    # monotonically_increasing_id() increase in file order within a file.
    tagged = raw.select(*ARCHIVE_COLUMNS, F.input_file_name().alias("_file"),
                        F.monotonically_increasing_id().alias("_seq"))
    w = Window.partitionBy("_file").orderBy("_seq")
    return tagged.select(*ARCHIVE_COLUMNS, F.row_number().over(w).cast("bigint").alias("record_no"))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(file, record_no, record): the text of every record, header lines included, blank lines left out."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), "value")
    # Windows hold one block, whose size spark.sql.files.maxPartitionBytes bounds.
    block = Window.partitionBy("file", "block").orderBy("line")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    counted = lines.withColumn("quotes", quotes).withColumn(
        "before", F.coalesce(F.sum("quotes").over(block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    blank = F.col("value").isin("", "\r")

    # How many records start in a block if it starts outside quotes, and if inside.
    starts = [F.count_if((F.col("before") % 2 == inside) & ~blank).alias(name)
              for inside, name in ((0, "starts_outside"), (1, "starts_inside"))]
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (counted.groupBy("file", "block").agg(F.sum("quotes").alias("block_quotes"), *starts)
              .withColumn("inside", F.coalesce(F.sum("block_quotes").over(earlier), F.lit(0)) % 2)
              .withColumn("starts", F.when(F.col("inside") == 0, F.col("starts_outside")).otherwise(F.col("starts_inside")))
              .select("file", "block", "inside", F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("records")))

    outside = (F.col("inside") + F.col("before")) % 2 == 0
    placed = (counted.join(blocks, ["file", "block"]).withColumn("outside", outside).where(~(F.col("outside") & blank))
              .withColumn("record_no", F.col("records") + F.count_if("outside").over(block)))
    parts = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    text = F.array_join(F.transform(parts, lambda p: p["value"]), "\n")
    return placed.groupBy("file", "record_no").agg(text.alias("record")).select(
        "file", "record_no", F.regexp_replace("record", "\\r\\z", "").alias("record"))


def write_archive_csv(df: DataFrame, path: str) -> None:
    """Write archive rows as one CSV file with a header, every field quoted.

    Rows are written in the DataFrame's order; the file is one part, on purpose.
    """
    (df.coalesce(1).write.mode("overwrite")
     .option("header", True).option("quoteAll", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8").option("emptyValue", '""').option("nullValue", None)
     .csv(path))
