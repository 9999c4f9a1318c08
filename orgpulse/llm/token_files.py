"""Flat token files: writing them, and counting the tokens of their documents.

A token file is nothing but the 16-bit little-endian ids of its documents, each
document followed by an end-of-document id.  There is no index, so documents
are found by searching that id.  Files are searched in blocks of fixed size, in
parallel also within one file: each block finds its separators with one
vectorised comparison, and a prefix scan over the blocks of a file tells where
the document that a block begins in the middle of has started.

A file may hold each document's integer key in its last five ids before the
separator, 13 bits in each, so that counts can be given by key.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orgpulse.llm.files import deal_out, open_file
from orgpulse.llm.tokens import encode_text, load_encoding
from orgpulse.llm.words import text_blocks

ID_BYTES = 2
KEY_IDS = 5
_KEY_BITS = 13


def key_to_ids(keys: np.ndarray) -> np.ndarray:
    """Five ids below 8192 for each 64-bit key, lowest bits first."""
    shifts = np.arange(KEY_IDS, dtype=np.uint64) * np.uint64(_KEY_BITS)
    return ((keys.astype(np.int64).view(np.uint64)[:, None] >> shifts) & np.uint64((1 << _KEY_BITS) - 1)).astype("<u2")


def ids_to_key(ids: np.ndarray) -> np.ndarray:
    """Inverse of `key_to_ids` for rows of five ids."""
    shifts = np.arange(KEY_IDS, dtype=np.uint64) * np.uint64(_KEY_BITS)
    return np.bitwise_or.reduce(ids.astype(np.uint64) << shifts, axis=1).view(np.int64)


def write_token_files(documents: DataFrame, key: str, text: str, ranks: str, separator: int, path: str) -> None:
    """Writes the ids of every document, its key and the separator to token files in ``path``.

    A NULL text has no ids of its own.  Keys must be integers and not NULL.
    The vocabulary must have fewer than 65,536 ids, and the separator must be
    an id that no text is encoded to, of 8192 or more.
    """
    if not 1 << _KEY_BITS <= separator < 1 << 16:
        raise ValueError(f"separator {separator} must be from 8192 to 65535")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks)
        for b in batches:
            keys = key_to_ids(b[0].to_numpy(zero_copy_only=False))
            for first, end, _, _ in text_blocks(b[1]):
                ids = [encode_text(encoding, t or "").astype("<u2").tobytes() + k.tobytes()
                       for t, k in zip(b[1][first:end].to_pylist(), keys[first:end])]
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], ["ids"])

    # Spark's text writer puts the raw bytes of each row in the file, then the separator.
    (documents.select(F.col(key).cast("long"), F.col(text)).mapInArrow(encode, "ids binary")
     .select(F.col("ids").cast("string"))
     .write.option("encoding", "ISO-8859-1")
     .option("lineSep", separator.to_bytes(ID_BYTES, "little").decode("latin-1")).text(path))


def count_tokens(spark: SparkSession, path: str, separator: int, keyed: bool = True,
                 block_ids: int = 1 << 22) -> DataFrame:
    """One row per document of the token files in ``path``, however large a file is.

    Columns: ``file`` (its URI), ``first_id`` (ids before the document in its
    file), ``n_tokens`` (without key and separator) and ``key`` (NULL unless
    ``keyed``).  Ids after a file's last separator are a document as well.
    Empty files and folders give no rows.
    """
    trailer = KEY_IDS if keyed else 0

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for uri, size, start in zip(*(c.to_pylist() for c in b.columns)):
                yield _scan_block(uri, size // ID_BYTES, start, min(block_ids, size // ID_BYTES - start),
                                  separator, trailer)

    files = spark.read.format("binaryFile").load(path).select("path", "length").filter(F.col("length") > 0)
    blocks = deal_out(files.withColumn("start", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("length") - 1) / ID_BYTES), F.lit(block_ids).cast("long")))),
        "path", "start")
    found = blocks.mapInArrow(scan, "file string, start long, last_end long, ends array<long>, keys array<long>")
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    document = F.col("document")
    return (found.withColumn("open_since", F.coalesce(F.max("last_end").over(earlier) + 1, F.lit(0)))
            .select("file", F.explode(F.arrays_zip(
                F.concat(F.array("open_since"), F.transform("ends", lambda e: e + 1)).alias("first_id"),
                F.col("ends").alias("end"), F.col("keys").alias("key"))).alias("document"))
            .filter(document["end"].isNotNull())
            .select("file", document["first_id"].alias("first_id"),
                    (document["end"] - document["first_id"] - trailer).alias("n_tokens"),
                    document["key"].alias("key")))


def _scan_block(uri: str, file_ids: int, start: int, n: int, separator: int, trailer: int) -> pa.RecordBatch:
    """Where documents end in one block, and their keys, which may lie in the block before."""
    before = min(start, trailer)
    with open_file(uri) as f:
        f.seek((start - before) * ID_BYTES)
        ids = np.frombuffer(f.read((before + n) * ID_BYTES), "<u2")
    ends = np.flatnonzero(ids[before:] == separator) + before
    if start + n == file_ids and ids[-1] != separator:
        ends = np.append(ends, len(ids))
    keys = ids_to_key(ids[ends[:, None] - np.arange(trailer, 0, -1)]) if trailer else [None] * len(ends)
    ends = ends - before + start
    return pa.RecordBatch.from_arrays(
        [pa.array([uri]), pa.array([start]), pa.array([ends[-1] if len(ends) else None], pa.int64()),
         pa.array([ends], pa.list_(pa.int64())), pa.array([keys], pa.list_(pa.int64()))],
        ["file", "start", "last_end", "ends", "keys"])
