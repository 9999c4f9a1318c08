"""Aligns two tokenizers on the texts of a corpus.

The tokens of both cover the same bytes.  Where a token of each ends at the same
byte, the text is cut; between two cuts lies a group, and every first token of a
group is linked with every second one.  A pair of ids counts as often as documents
hold it linked, and the counts tell which second id a first id mostly stands for.

Equal texts are brought together first, so each distinct text is tokenized and
aligned once and weighs as much as it has copies.  Texts are aligned in blocks: a
block has one table of its distinct id pairs, and its texts refer to the rows of that
table.  Only the tables are counted over the whole corpus; their counts return to the
blocks, where every text is measured, and the measures return to the documents.
"""

import hashlib
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orgpulse import session
from orgpulse.llm.tokens import encode_text, load_encoding, load_token_bytes

BLOCK_PAIRS = 1 << 21       # id pairs of the texts in one block, repeats between texts included
_LINKS_AT_ONCE = 1 << 22
_BLOCK_BITS = 33            # blocks within one partition

_ALIGNED = ("block long, digest binary, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "pairs binary, ids array<long>, documents array<long>")
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


@lru_cache(maxsize=2)
def _load_pieces(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """The tokenizer and the bytes of each of its tokens."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return model, [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in enumerate(pieces)]


@lru_cache(maxsize=2)
def _id_strings(size: int, ends: str) -> np.ndarray:
    """Each id in decimal digits, followed by a comma or by what ends a group's side."""
    return np.array([f"{i}{mark}".encode() for i in range(size) for mark in (",", ends)], object)


def tokenize(text: str, ranks_path: str, pieces_path: str) -> tuple[np.ndarray, np.ndarray] | None:
    """Ids by both tokenizers of a text with a space before it, or None if one of them alters it."""
    data = (" " + text).encode()
    table = load_token_bytes(ranks_path)
    model, pieces = _load_pieces(pieces_path)
    a, b = encode_text(load_encoding(ranks_path), " " + text).tolist(), model.encode(text, num_threads=1)
    if b"".join(map(table.__getitem__, a)) != data or b"".join(map(pieces.__getitem__, b)) != data:
        return None
    return np.array(a, np.int64), np.array(b, np.int64)


@lru_cache(maxsize=2)
def _token_lengths(ranks_path: str, pieces_path: str) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.array([len(t) for t in table], np.int64)
                 for table in (load_token_bytes(ranks_path), _load_pieces(pieces_path)[1]))


def common_cuts(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of both sides, whether a group ends with it."""
    a_ends, b_ends = np.cumsum(a_lengths), np.cumsum(b_lengths)
    at = np.searchsorted(b_ends, a_ends)
    a_last, b_last = b_ends[at] == a_ends, np.zeros(len(b_ends), bool)
    b_last[at[a_last]] = True
    return a_last, b_last


class _Groups:
    """Two lists of ids and the groups that they form."""

    def __init__(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray):
        self.a, self.b, self.a_last, self.b_last = a, b, a_last, b_last
        self.a_group, self.b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        a_end, b_end = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        self.a_start, self.b_start = (np.concatenate([[0], e[:-1]]) for e in (a_end, b_end))
        self.a_size, self.b_size = a_end - self.a_start, b_end - self.b_start

    def digest(self, sizes: tuple[int, int]) -> str:
        """SHA-256 of the groups written as ``a1,a2|b1;a3|b2,b3``."""
        parts = np.empty(len(self.a) + len(self.b), object)
        parts[np.arange(len(self.a)) + self.b_start[self.a_group]] = \
            _id_strings(sizes[0], "|")[2 * self.a + self.a_last]
        parts[np.arange(len(self.b)) + (self.a_start + self.a_size)[self.b_group]] = \
            _id_strings(sizes[1], ";")[2 * self.b + self.b_last]
        return hashlib.sha256(b"".join(parts.tolist())[:-1]).hexdigest()

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct linked ids, the first one in the upper 32 bits, and how many links each has."""
        found, links = np.empty(0, np.int64), np.empty(0, np.int64)
        n = self.b_size[self.a_group]
        before = np.concatenate([[0], np.cumsum(n)])
        start = 0
        while start < len(n):
            end = max(start + 1, int(np.searchsorted(before, before[start] + _LINKS_AT_ONCE, "right")) - 1)
            row = np.repeat(np.arange(start, end), n[start:end])
            within = np.arange(len(row)) - (before[row] - before[start])
            some, some_links = np.unique(self.a[row] << 32 | self.b[self.b_start[self.a_group[row]] + within],
                                         return_counts=True)
            if start:
                some, at = np.unique(np.concatenate([found, some]), return_inverse=True)
                some_links = np.bincount(at, np.concatenate([links, some_links])).astype(np.int64)
            found, links, start = some, some_links, end
        return found, links


def _pack(*columns: np.ndarray) -> bytes:
    """Integer columns of one length, compressed; the first one ascends."""
    first = np.diff(columns[0], prepend=0)
    return zlib.compress(b"".join(c.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
                                  for c in (first, *columns[1:])), 1)


def _unpack(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    columns = np.frombuffer(zlib.decompress(data), np.uint8).reshape(2, 4, -1)
    first, second = (np.ascontiguousarray(c.T).view("<u4").ravel().astype(np.int64) for c in columns)
    return np.cumsum(first), second


def align_texts(texts: DataFrame, ranks_path: str, pieces_path: str) -> DataFrame:
    """Aligns distinct ``text`` values with their ``digest`` and number of ``copies``.

    Two kinds of rows come back.  One has a text's counts and, packed, the numbers
    of its id pairs in the block's table with the links of each.  The other, without
    a digest, has that table: ``ids`` and the ``documents`` that hold each pair linked.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = [len(t) for t in _token_lengths(ranks_path, pieces_path)]
        block, rows, size = TaskContext.get().partitionId() << _BLOCK_BITS, [], 0
        for b in batches:
            for digest, text, copies in zip(*(b[c] for c in ("digest", "text", "copies"))):
                ids = tokenize(text.as_py(), ranks_path, pieces_path)
                row = {"block": block, "digest": digest.as_py(), **dict.fromkeys(_COUNTS, 0), "groups_sha256": ""}
                if ids is not None:
                    groups = _Groups(*ids, *common_cuts(*(n[i] for n, i in zip(
                        _token_lengths(ranks_path, pieces_path), ids))))
                    row |= {"n_a": len(groups.a), "n_b": len(groups.b), "n_groups": len(groups.a_size),
                            "n_links": int((groups.a_size * groups.b_size).sum()), "groups_sha256": groups.digest(sizes)}
                    pairs, links = groups.pairs()
                    rows.append((row, pairs, links, copies.as_py()))
                    size += len(pairs)
                else:
                    rows.append((row, np.empty(0, np.int64), np.empty(0, np.int64), 0))
                if size >= BLOCK_PAIRS:
                    yield _block_rows(rows)
                    block, rows, size = block + 1, [], 0
        if rows:
            yield _block_rows(rows)

    return texts.mapInArrow(align, _ALIGNED)


def _block_rows(rows: list[tuple]) -> pa.RecordBatch:
    sizes = [len(pairs) for _, pairs, _, _ in rows]
    ids, number = np.unique(np.concatenate([pairs for _, pairs, _, _ in rows]), return_inverse=True)
    documents = np.bincount(number, np.repeat([copies for *_, copies in rows], sizes), len(ids)).astype(np.int64)
    out, start = [], 0
    for (row, _, links, _), n in zip(rows, sizes):
        out.append(row | {"pairs": _pack(number[start:start + n], links), "ids": None, "documents": None})
        start += n
    out.append({"block": rows[0][0]["block"], "ids": ids, "documents": documents})
    return pa.RecordBatch.from_pylist(out, pa.schema([
        ("block", pa.int64()), ("digest", pa.binary()), *[(c, pa.int64()) for c in _COUNTS],
        ("groups_sha256", pa.string()), ("pairs", pa.binary()), ("ids", pa.list_(pa.int64())),
        ("documents", pa.list_(pa.int64()))]))


def count_pairs(tables: DataFrame) -> DataFrame:
    """Documents that hold each id pair linked, corpus-wide: (ids, documents, is_best).

    ``is_best`` marks the pairs that no other pair of their first id surpasses.
    """
    pairs = (tables.select(F.explode(F.arrays_zip("ids", "documents")).alias("pair"))
             .groupBy("pair.ids").agg(F.sum("pair.documents").alias("documents")))
    most = F.max("documents").over(Window.partitionBy(F.shiftright("ids", 32)))
    return pairs.select("ids", "documents", (F.col("documents") == most).alias("is_best"))


def _measure(texts: pa.Table, counted: pa.Table) -> pa.Table:
    """Best links and sum of counts for every text of a block."""
    order = np.argsort(counted["ids"].to_numpy())
    documents, best = (counted[c].to_numpy()[order] for c in ("documents", "is_best"))
    n_best, count_sum = [], []
    for packed in texts["pairs"]:
        number, links = _unpack(packed.as_py())
        n_best.append(int(links[best[number]].sum()))
        count_sum.append(int((documents[number] * links).sum()))
    return pa.table({"digest": texts["digest"], "n_best": pa.array(n_best, pa.int64()),
                     "count_sum": pa.array(count_sum, pa.int64())})


def align_documents(documents: DataFrame, key: str, text: str, ranks_path: str, pieces_path: str) -> DataFrame:
    """Every document with measures of how the tokens of its text align.

    Columns: the key, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best``
    (links whose pair is the most frequent one of its first id), ``count_sum`` (counts
    of all links added up) and ``groups_sha256``.  Texts that are NULL or empty, or that
    a tokenizer alters, have no tokens: zeros and an empty digest.  Every row is a
    document, also where rows share a key or have none.
    """
    folder = session.run_folder(documents.sparkSession, "token_alignment")
    docs = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    texts = docs.filter("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    aligned = session.write_table(align_texts(texts.select(digest, "text", "copies"), ranks_path, pieces_path),
                                  f"{folder}/aligned")

    tables = aligned.filter("digest IS NULL").select("block", "ids", "documents")
    counted = (tables.select(F.col("block").alias("table"), F.explode("ids").alias("ids"))
               .join(session.write_table(count_pairs(tables), f"{folder}/pairs"), "ids"))
    measures = (aligned.filter("digest IS NOT NULL AND n_a > 0").select("block", "digest", "pairs").groupBy("block")
                .cogroup(counted.groupBy("table"))
                .applyInArrow(_measure, "digest binary, n_best long, count_sum long"))
    numbers = [*_COUNTS, "n_best", "count_sum"]
    measured = (aligned.filter("digest IS NOT NULL").select("digest", *_COUNTS, "groups_sha256")
                .join(measures, "digest", "left"))
    return (docs.select("key", digest).join(measured, "digest", "left")
            .select(F.col("key").alias(key), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers],
                    F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")))
