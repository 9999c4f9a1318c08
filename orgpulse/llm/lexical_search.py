"""Ranked search for words, with range maxima of every posting list.

`index_documents` cuts a corpus into segments and inverts each: for every term, the
documents that hold it and how often.  `search` takes only the postings of the queries'
terms from the segments, gathers them until there are enough to be searched together,
gives every posting its impact on a score and builds a sparse table over each posting
list, which tells the largest impact within any interval of documents at once.  Added
up over a query's terms, these maxima bound the score of all documents of an interval.
Starting from all documents gathered, the interval with the highest bound is opened
first: it is split at the document with the largest single impact, which gets its exact
score.  Intervals whose bound is below the scores found already are never opened, and
short ones are scored whole.
"""

from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from orgpulse import session
from orgpulse.llm.words import hash_words, text_blocks

SEGMENT_TERMS = 1 << 16   # terms, repeats included, and documents of one segment; a longer document has one of its own
SEARCHED_POSTINGS = 1 << 20  # postings of the queries' terms, and documents, searched together
QUERY_TERMS = 1 << 20     # distinct terms per query added up, for queries that are answered together
_OPENED_AT_ONCE = 32
_SHORT_INTERVAL = 64      # documents
_SHARES = 16
_BLOCK_BYTES = 1 << 19    # texts hashed together
_ROW_GROUP = {"parquet.block.row.count.limit": 32}  # segments that a reader or writer holds at once

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_TERM_BYTES = np.zeros(256, np.uint8)
_TERM_BYTES[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1),
             *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = 1

_SEGMENT = ("n_documents long, n_terms long, documents array<long>, lengths array<long>, terms array<long>, "
            "holders array<int>, positions array<int>, counts array<int>")


def index_documents(documents: DataFrame, key: str, text: str) -> DataFrame:
    """One row per segment of the corpus.

    ``n_documents`` counts the documents with terms and ``n_terms`` their terms.
    ``documents`` and ``lengths`` describe the documents; ``terms`` has the distinct
    hashed terms and ``holders`` how many postings each has in ``positions`` (the
    document's place in the segment) and ``counts``.  Rows without a key are left out.
    """
    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, lengths, hashes, size = [], [], [], 0
        for b in batches:
            for first, end, data, offsets in text_blocks(b["text"], _BLOCK_BYTES):
                terms, start = hash_words(data, offsets, _TERM_BYTES)
                keys.append(b["key"][first:end].to_numpy())
                lengths.append(np.diff(start))
                hashes.append(terms.view(np.int64))
                size += len(terms) + end - first
                if size >= SEGMENT_TERMS:
                    yield _segment(*map(np.concatenate, (keys, lengths, hashes)))
                    keys, lengths, hashes, size = [], [], [], 0
        if keys:
            yield _segment(*map(np.concatenate, (keys, lengths, hashes)))

    return (documents.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
            .filter("key IS NOT NULL").mapInArrow(invert, _SEGMENT))


def _segment(keys: np.ndarray, lengths: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(hashes, kind="stable")
    term, position = hashes[order], np.repeat(np.arange(len(keys), dtype=np.int32), lengths)[order]
    new_term = np.diff(term, prepend=term[:1] ^ 1) != 0
    posting = np.flatnonzero(new_term | (np.diff(position, prepend=-1) != 0))
    first = np.flatnonzero(new_term[posting])
    columns = [keys, lengths, term[posting][first], np.diff(first, append=len(posting)).astype(np.int32),
               position[posting], np.diff(posting, append=len(term)).astype(np.int32)]
    return pa.RecordBatch.from_arrays(
        [pa.array([int((lengths > 0).sum())]), pa.array([len(hashes)]),
         *[pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in columns]],
        ["n_documents", "n_terms", "documents", "lengths", "terms", "holders", "positions", "counts"])


def query_terms(queries: DataFrame, key: str, text: str) -> DataFrame:
    """(key, terms) with the distinct hashed terms of all texts that share a key."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, end, data, offsets in text_blocks(b["text"], _BLOCK_BYTES):
                terms, start = hash_words(data, offsets, _TERM_BYTES)
                own = [np.unique(terms[i:j]).view(np.int64) for i, j in zip(start[:-1], start[1:])]
                yield pa.RecordBatch.from_arrays([b["key"][first:end], pa.array(own, pa.list_(pa.int64()))],
                                                 ["key", "terms"])

    asked = queries.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = T.StructType([asked.schema["key"], T.StructField("terms", T.ArrayType(T.LongType()))])
    return (asked.mapInArrow(find, schema).groupBy("key")
            .agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")))


def term_weight(documents: int, holders: int) -> int:
    """Weight of a term that so many of all documents hold."""
    return floor(1000 * log((2 * documents + 2) / (2 * holders + 1)))


def impacts(weights: np.ndarray, counts: np.ndarray, lengths: np.ndarray, n_documents: int, n_terms: int) -> np.ndarray:
    """What terms that occur ``counts`` times in documents of these lengths add to the score."""
    norm = 10 + 90 * lengths * n_documents // max(n_terms, 1)
    return weights * (1_000_000_000 * counts // (1000 * counts + 8 * norm))


def _asked(terms: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the terms ``held`` in a segment are among ``terms``, and their places there."""
    at = np.searchsorted(terms, held)
    known = np.zeros(len(held), bool)
    inside = at < len(terms)
    known[inside] = terms[at[inside]] == held[inside]
    return known, at[known]


def _asked_postings(segment: dict[str, np.ndarray], terms: np.ndarray, weights: np.ndarray, totals: Row
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A segment's documents, and term, document's place and impact of every posting of ``terms``."""
    known, at = _asked(terms, segment["terms"])
    owner = np.repeat(at.astype(np.int32), segment["holders"][known])
    row = np.repeat(known, segment["holders"])
    position = segment["positions"][row]
    return segment["documents"].copy(), owner, position, impacts(
        weights[owner], segment["counts"][row].astype(np.int64), segment["lengths"][position],
        totals.n_documents, totals.n_terms)


class _Postings:
    """The posting lists of some terms in one or more segments, with their range maxima."""

    def __init__(self, segments: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]], n_terms: int):
        documents, owners, positions, impact = zip(*segments)
        self.documents = np.concatenate(documents)
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        size = np.bincount(owner, minlength=n_terms)
        self.known = size > 0
        first = np.cumsum([0, *map(len, documents)])
        self.position = np.concatenate([p + f for p, f in zip(positions, first)])[order]
        self.impact = np.concatenate(impact)[order]
        self.place = owner[order].astype(np.int64) * len(self.documents) + self.position  # ascends over all lists
        self.maxima = np.empty((max(int(size.max(initial=0)).bit_length(), 1), len(owner)), np.int32)
        self.maxima[0] = np.arange(len(owner))
        for level in range(1, len(self.maxima)):
            half, below = 1 << (level - 1), self.maxima[level - 1]
            left, right = below[:-half], below[half:]
            self.maxima[level, :-half] = np.where(self.impact[left] >= self.impact[right], left, right)
            self.maxima[level, -half:] = below[-half:]

    def ranges(self, terms: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each term's postings of the documents from ``start`` to ``end`` lie."""
        first = terms * len(self.documents)
        return tuple(np.searchsorted(self.place, first + edge[:, None]) for edge in (start, end))

    def bounds(self, terms: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Upper bound of the scores in every interval, and the document with the largest impact."""
        first, last = self.ranges(terms, start, end)
        size = last - first
        level = np.maximum(np.frexp(size)[1] - 1, 0)
        left = self.maxima[level, np.minimum(first, len(self.impact) - 1)]
        right = self.maxima[level, np.maximum(last - (1 << level), 0)]
        best = np.where(self.impact[left] >= self.impact[right], left, right)
        value = np.where(size > 0, self.impact[best], 0)
        top = best[np.arange(len(best)), value.argmax(axis=1)]
        return value.sum(axis=1), self.position[top]

    def scores(self, terms: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact scores above zero of all documents in the intervals."""
        first, last = (r.ravel() for r in self.ranges(terms, start, end))
        size = last - first
        row = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - first, size)
        position, at = np.unique(self.position[row], return_inverse=True)
        total = np.zeros(len(position), np.int64)
        np.add.at(total, at, self.impact[row])
        return position[total > 0], total[total > 0]


class _Best:
    """The highest scores found so far, ties in the order of the documents."""

    def __init__(self, k: int):
        self.k, self.keys, self.scores = k, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """Scores below this change nothing."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, keys: np.ndarray, scores: np.ndarray) -> None:
        keys, scores = np.concatenate([self.keys, keys]), np.concatenate([self.scores, scores])
        order = np.lexsort((keys, -scores))[:self.k]
        self.keys, self.scores = keys[order], scores[order]


def search_postings(postings: _Postings, terms: np.ndarray, best: _Best) -> None:
    """Adds the documents that belong to the best ones of a query."""
    terms = terms[postings.known[terms]]
    if not len(terms):
        return
    start, end = np.zeros(1, np.int64), np.full(1, len(postings.documents))
    bound, top = postings.bounds(terms, start, end)
    while len(start):
        opened = np.argsort(-bound, kind="stable")[:_OPENED_AT_ONCE]
        opened = opened[bound[opened] >= best.least]
        a, b, split = start[opened], end[opened], top[opened]
        waiting = np.ones(len(start), bool)
        waiting[opened] = False

        short = b - a <= _SHORT_INTERVAL
        if short.any():
            position, score = postings.scores(terms, a[short], b[short])
            good = score >= best.least
            best.add(postings.documents[position[good]], score[good])
        a, b, split = a[~short], b[~short], split[~short]
        score, _ = postings.bounds(terms, split, split + 1)
        good = (score >= best.least) & (score > 0)
        best.add(postings.documents[split[good]], score[good])

        a, b = np.concatenate([a, split + 1]), np.concatenate([split, b])
        a, b = a[a < b], b[a < b]
        new_bound, new_top = postings.bounds(terms, a, b)
        start, end, bound, top = (np.concatenate([old[waiting], new]) for old, new in
                                  ((start, a), (end, b), (bound, new_bound), (top, new_top)))
        open_still = bound >= best.least
        start, end, bound, top = start[open_still], end[open_still], bound[open_still], top[open_still]


def search(index: DataFrame, queries: DataFrame, key: str, text: str, k: int = 10) -> DataFrame:
    """The ``k`` documents of an index with the highest scores above zero for every query.

    Columns: the query's key, ``rank`` from 1, ``document`` and ``score``; equal scores
    are ranked by document.  Texts of queries that share a key, also NULL, form one
    query.  Queries without terms get no rows.  ``index`` is read several times, so it
    should be a stored table.  Queries are answered together up to QUERY_TERMS terms;
    a larger set is answered in several parts.
    """
    spark = index.sparkSession
    asked = query_terms(queries, key, text).filter(F.size("terms") > 0).checkpoint()
    totals = index.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_documents", "n_terms")]).first()
    n_terms = asked.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0]
    parts = max(1, -(-n_terms // QUERY_TERMS))
    answers = [_answer(spark, index, asked.filter(F.pmod(F.xxhash64("key"), F.lit(parts)) == part), totals, k)
               for part in range(parts)]
    return reduce(DataFrame.unionByName, answers).withColumnRenamed("key", key)


def _answer(spark, index: DataFrame, asked: DataFrame, totals: Row, k: int) -> DataFrame:
    rows = asked.collect()
    terms = np.unique(np.array([t for r in rows for t in r.terms], np.int64))
    own_terms = [np.searchsorted(terms, np.array(r.terms, np.int64)) for r in rows]

    def count_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(len(terms), np.int64)
        for b in batches:
            for held, n in zip(b["terms"], b["holders"]):
                known, at = _asked(terms, held.values.to_numpy())
                holders[at] += n.values.to_numpy()[known]
        found = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(holders[found])], ["term", "holders"])

    weights = np.zeros(len(terms), np.int64)
    for r in (index.select("terms", "holders").mapInArrow(count_holders, "term long, holders long")
              .groupBy("term").agg(F.sum("holders").alias("holders")).collect()):
        weights[r.term] = term_weight(totals.n_documents, r.holders)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(k) for _ in own_terms]

        def search_gathered() -> None:
            postings = _Postings(gathered, len(terms))
            gathered.clear()
            for own, found in zip(own_terms, best):
                search_postings(postings, own, found)

        gathered, size = [], 0
        for b in batches:
            for row in range(len(b)):
                segment = {name: b[name][row].values.to_numpy() for name in b.schema.names}
                gathered.append(_asked_postings(segment, terms, weights, totals))
                size += len(gathered[-1][0]) + len(gathered[-1][1])
                if size >= SEARCHED_POSTINGS:
                    search_gathered()
                    size = 0
        if gathered:
            search_gathered()
        number = np.repeat(np.arange(len(best)), [len(x.keys) for x in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(number), *[pa.array(np.concatenate([getattr(x, side) for x in best] or [[]]), pa.int64())
                                 for side in ("keys", "scores")]], ["query", "document", "score"])

    found = (index.select("documents", "lengths", "terms", "holders", "positions", "counts")
             .mapInArrow(find, "query long, document long, score long"))
    # First within shares of a query's documents, so that no task ranks all that were found for it.
    share = F.pmod(F.xxhash64("document"), F.lit(_SHARES))
    order = [F.desc("score"), "document"]
    near = (found.withColumn("rank", F.row_number().over(Window.partitionBy("query", share).orderBy(*order)))
            .filter(F.col("rank") <= k))
    ranked = (near.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
              .filter(F.col("rank") <= k))
    names = spark.createDataFrame([(i, r.key) for i, r in enumerate(rows)],
                                  T.StructType([T.StructField("query", T.LongType()), asked.schema["key"]]))
    return ranked.join(names, "query").select("key", "rank", "document", "score")


def search_documents(documents: DataFrame, document_key: str, document_text: str,
                     queries: DataFrame, query_key: str, query_text: str, k: int = 10) -> DataFrame:
    """Indexes ``documents`` and answers ``queries`` from the stored index."""
    folder = session.run_folder(documents.sparkSession, "lexical_search")
    index = session.write_table(index_documents(documents, document_key, document_text), f"{folder}/index",
                                _ROW_GROUP)
    return search(index, queries, query_key, query_text, k).withColumnRenamed("document", document_key)
