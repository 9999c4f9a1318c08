"""Nearest neighbours by cosine, with cross-polytope hashing.

A few rounds of random sign flips and Hadamard transforms turn a unit vector
almost like a random rotation does.  The signed axis that it then lies closest
to is its bucket; each table has a rotation of its own.  A query looks into
several buckets per table, those of the axes nearest to it, and is compared
exactly with every vector there, so hashing decides only who is compared.
Large buckets are cut into blocks of bounded size on both sides.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_ROUNDS = 3
_QUERY_ROWS = 256  # queries compared with a block at once


@dataclass(frozen=True)
class HashTables:
    """Number of hash tables and of buckets that a query looks into in each."""

    tables: int = 8
    probes: int = 12
    seed: int = 1


def hadamard(x: np.ndarray) -> np.ndarray:
    """Scaled Hadamard transform of every row; the length is a power of two."""
    n, half = x.shape[1], 1
    while half < n:
        x = x.reshape(len(x), -1, 2, half)
        x = np.concatenate([x[:, :, :1] + x[:, :, 1:], x[:, :, :1] - x[:, :, 1:]], axis=2).reshape(len(x), n)
        half *= 2
    return x / np.sqrt(n)


def axis_scores(vectors: np.ndarray, table: int, seed: int) -> np.ndarray:
    """How near each rotated vector lies to every signed axis, higher for nearer."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    turned = np.zeros((len(vectors), width))
    turned[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng([seed, table, width]).choice([-1.0, 1.0], (_ROUNDS, width))
    for s in signs:
        turned = hadamard(turned * s)
    return np.concatenate([turned, -turned], axis=1)


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that isn't zero."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, key: str, vector: str, is_query: Column, k: int = 5,
            hashing: HashTables = HashTables()) -> DataFrame:
    """The ``k`` nearest other rows found for every query row.

    Columns: ``query_id``, ``rank`` from 1, the key and ``score``, the cosine in
    double precision; equal scores are ranked by key.  Keys are unique integers.
    Vectors without direction (NULL, all zero, or with NULL or non-finite
    components) take no part, and only vectors of one length are compared.
    Queries for which the probed buckets hold fewer than ``k`` others are
    compared with all rows, so they get fewer only if there are no more.
    """
    rows = (vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                           is_query.alias("is_query"))
            .filter(F.col("id").isNotNull() & usable(F.col("vector"))))
    queries = rows.filter("is_query").select("id", "vector")
    # Of equal vectors only the first k + 1 keys can be among the k nearest of a query.
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    candidates = rows.select("id", "vector", first.alias("n")).filter(F.col("n") <= k + 1).drop("n")

    found = _search(queries, candidates, k, hashing).checkpoint()
    complete = found.groupBy("query_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= k)
    rest = queries.join(complete, queries["id"] == complete["query_id"], "left_anti")
    everywhere = _search(rest, candidates, k, HashTables(1, 1 << 31, hashing.seed))
    return (found.join(complete.select("query_id"), "query_id", "left_semi").unionByName(everywhere)
            .select("query_id", "rank", F.col("id").alias(key), "score"))


def _search(queries: DataFrame, candidates: DataFrame, k: int, hashing: HashTables,
            block_rows: int = 20_000) -> DataFrame:
    def assign(side: DataFrame, probes: int) -> DataFrame:
        return side.mapInArrow(lambda b: _assign(b, hashing, probes), "width int, bucket int, id long, vector array<double>")

    def sizes(placed: DataFrame, name: str) -> DataFrame:
        return (placed.groupBy("width", "bucket")
                .agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias(name)))

    # One row per bucket that both sides use: at most tables x signed axes for each length of vectors.
    asked, held = assign(queries, hashing.probes), assign(candidates, 1)
    blocks = sizes(asked, "query_blocks").join(sizes(held, "blocks"), ["width", "bucket"]).checkpoint()

    def spread(placed: DataFrame, own: str, other: str) -> DataFrame:
        """Rows in one block of their own side, and once for every block of the other."""
        return (placed.join(F.broadcast(blocks), ["width", "bucket"])
                .withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
                .select("width", "bucket", "query_block", "block", "id", "vector"))

    asked, held = spread(asked, "query_block", "block"), spread(held, "block", "query_block")
    together = ["width", "bucket", "query_block", "block"]
    found = (asked.groupBy(*together).cogroup(held.groupBy(*together))
             .applyInArrow(lambda q, c: _compare(q, c, k), "query_id long, id long, score double")
             .dropDuplicates(["query_id", "id"]))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def _matrix(column) -> np.ndarray:
    """Vectors of one length as rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _assign(batches: Iterator[pa.RecordBatch], hashing: HashTables, probes: int) -> Iterator[pa.RecordBatch]:
    """Each row once for every table and probed bucket."""
    for b in batches:
        lengths = np.array([len(v) for v in b["vector"]])
        for n in np.unique(lengths):
            part = b.filter(pa.array(lengths == n))
            unit = _matrix(part["vector"])
            unit = unit / np.abs(unit).max(axis=1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            for table in range(hashing.tables):
                scores = axis_scores(unit, table, hashing.seed)
                nearest_axes = np.argsort(-scores, axis=1, kind="stable")[:, :probes]
                for axis in nearest_axes.T:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(part), n, np.int32)),
                         pa.array((table * scores.shape[1] + axis).astype(np.int32)), part["id"], part["vector"]],
                        ["width", "bucket", "id", "vector"])


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``."""
    a, b = (x / np.abs(x).max(axis=1, keepdims=True) for x in (a, b))
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def _compare(asked: pa.Table, held: pa.Table, k: int) -> pa.Table:
    """The k nearest rows of one block for each of its queries."""
    results = [[], [], []]
    if len(asked) and len(held):
        ids, others = (t["id"].to_numpy() for t in (asked, held))
        order = np.argsort(others)
        others, vectors, queries = others[order], _matrix(held["vector"])[order], _matrix(asked["vector"])
        unit, turned = (x / np.linalg.norm(x, axis=1, keepdims=True)
                        for x in (v / np.abs(v).max(axis=1, keepdims=True) for v in (vectors, queries)))
        for start in range(0, len(ids), _QUERY_ROWS):
            # Rounded, so that equal vectors tie and stay in the order of their keys.
            near = np.round(turned[start:start + _QUERY_ROWS] @ unit.T, 12)
            near[ids[start:start + _QUERY_ROWS, None] == others] = -np.inf
            best = np.argsort(-near, axis=1, kind="stable")[:, :k]
            row, column = np.nonzero(np.take_along_axis(near, best, axis=1) > -np.inf)
            best = best[row, column]
            results[0].append(ids[start + row])
            results[1].append(others[best])
            results[2].append(cosines(queries[start + row], vectors[best]))
    return pa.table({name: pa.array(np.concatenate(r) if r else [], t) for name, r, t in zip(
        ("query_id", "id", "score"), results, (pa.int64(), pa.int64(), pa.float64()))})
