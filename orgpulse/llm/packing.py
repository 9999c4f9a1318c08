"""Packing of tokenised documents into training sequences of one length.

Every partition packs its documents in one pass with a fixed number of open
windows.  Whole windows are cut off a long document; what remains goes into the
open window that it fits best.  When it fits in none, its first ids fill up the
fullest window, which is then emitted.  At the end of the partition the open
windows are merged into full ones, and the last remainder is emitted in
sequences whose lengths are powers of two, which need no padding.  Memory is
bounded by the open windows and the document at hand.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from orgpulse.llm.tokens import encode_text, load_encoding

_SEQUENCE_BITS = 33  # sequences of one partition; the partition's number stands above
_ROWS_PER_BATCH = 2048


@dataclass
class Piece:
    """Consecutive ids of one document."""

    document: object
    start: int
    ids: np.ndarray
    document_length: int

    def cut(self, n: int) -> tuple["Piece", "Piece"]:
        return (Piece(self.document, self.start, self.ids[:n], self.document_length),
                Piece(self.document, self.start + n, self.ids[n:], self.document_length))


@dataclass
class Window:
    free: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.free -= len(piece.ids)


class WindowPacker:
    """Places pieces best-fit in at most ``open_windows`` windows of ``length`` ids.

    Gaps of fewer than ``smallest_cut`` ids are left as padding instead of
    being filled with such a short piece.
    """

    def __init__(self, length: int, open_windows: int, smallest_cut: int = 4):
        self.length, self.limit, self.smallest_cut = length, open_windows, smallest_cut
        self.open: list[Window] = []

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        """Adds a piece of any length; yields the sequences that this completes."""
        while len(piece.ids) >= self.length:
            full, piece = piece.cut(self.length)
            yield [full]
        while len(piece.ids):
            fitting = [w for w in self.open if w.free >= len(piece.ids)]
            if fitting:
                best = min(fitting, key=lambda w: w.free)
                best.add(piece)
                if not best.free:
                    self.open.remove(best)
                    yield best.pieces
                return
            if len(self.open) < self.limit:
                self.open.append(Window(self.length))
                continue
            fullest = min(self.open, key=lambda w: w.free)
            self.open.remove(fullest)
            if fullest.free >= self.smallest_cut:
                head, piece = piece.cut(fullest.free)
                fullest.add(head)
            yield fullest.pieces

    def finish(self) -> Iterator[list[Piece]]:
        """Merges the open windows; only the last full window can be followed by shorter ones."""
        pieces = [p for w in sorted(self.open, key=lambda w: w.free) for p in w.pieces]
        self.open = []
        left = sum(len(p.ids) for p in pieces)
        while left:
            window = Window(self.length if left >= self.length else 1 << (left.bit_length() - 1))
            left -= window.free
            while window.free:
                head, rest = pieces[0].cut(window.free)
                window.add(head)
                pieces[:1] = [rest] if len(rest.ids) else []
            yield window.pieces


def pack_documents(documents: DataFrame, key: str, text: str, ranks: str, end_id: int,
                   length: int = 1024, open_windows: int = 64) -> DataFrame:
    """One row per piece of a packed sequence.

    Each document's ids (by the rank file ``ranks``) are followed by ``end_id``;
    a NULL text is empty.  Columns: the key, ``start`` (ids of its document
    before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.  Every id
    of every document lies in exactly one piece.  Rows with equal or NULL keys
    are documents of their own.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks)
        packer = WindowPacker(length, open_windows)
        sequence = TaskContext.get().partitionId() << _SEQUENCE_BITS

        def sequences():
            for b in batches:
                for k, t in zip(b[0].to_pylist(), pc.fill_null(b[1], "").to_pylist()):
                    ids = np.append(encode_text(encoding, t), np.uint32(end_id)).astype("<u4")
                    yield from packer.place(Piece(k, 0, ids, len(ids)))
            yield from packer.finish()

        rows = []
        for pieces in sequences():
            offset = 0
            for p in pieces:
                rows.append((p.document, p.start, len(p.ids), p.ids.tobytes(), p.document_length,
                             sequence, offset))
                offset += len(p.ids)
            sequence += 1
            if len(rows) >= _ROWS_PER_BATCH:
                yield _batch(rows, arrow_schema)
                rows = []
        if rows:
            yield _batch(rows, arrow_schema)

    source = documents.select(F.col(key), F.col(text).cast("string"))
    schema = T.StructType([
        T.StructField(key, source.schema[0].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType())])
    arrow_schema = to_arrow_schema(schema)
    return source.mapInArrow(pack, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
