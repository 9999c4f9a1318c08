"""Opening files of the cluster's storage inside tasks."""

from pyarrow import fs
from pyspark.sql import DataFrame


def deal_out(rows: DataFrame, *by: str) -> DataFrame:
    """Rows that name large pieces of work, over as many tasks as a shuffle has.

    The number is given, because adaptive execution would put such short rows
    into one task.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by)


def open_file(uri: str):
    """Random-access file at a URI as Spark lists it (file:, hdfs:, s3: and others Arrow reads)."""
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)


def open_stream(uri: str):
    """Sequential, buffered file at a URI, without decompression."""
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_stream(path, compression=None, buffer_size=1 << 20)
