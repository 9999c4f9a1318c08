"""Byte-level BPE over a corpus, encoding every distinct word once.

Texts are cut into pre-tokens ("words") in blocks of documents.  Two views are
taken of a block: its distinct words, which are dealt out over the cluster by
their hash so that each distinct word of the corpus is encoded in one place,
and its documents as lists of word numbers in the order of the text.  The ids
return to the block, and every document is put together again by position.
Compared with one row per occurrence, a common word costs one row per block and
a few bytes per occurrence.
"""

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from orgpulse.llm.tokens import encode_piece, load_encoding, load_token_bytes
from orgpulse.llm.words import hash_spans, text_blocks

BLOCK_BYTES = 6 << 20  # text of one block
KNOWN_WORDS = 250_000   # encoded words that a task remembers; forgotten ones are encoded again
_PART_BYTES = 1 << 20   # text whose words are found together
_BLOCK_BITS = 33

_LETTER, _NUMBER, _SPACE, _OTHER = range(4)
_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")  # split off after an apostrophe


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    """Class of every code point, as the split pattern sees it."""
    classes = np.full(0x110000, _OTHER, np.uint8)
    everything = "".join(map(chr, [*range(0xD800), *[0] * 0x800, *range(0xE000, 0x110000)]))
    for pattern, kind in ((r"\p{L}+", _LETTER), (r"\p{N}+", _NUMBER), (r"\s+", _SPACE)):
        for m in regex.finditer(pattern, everything):
            classes[m.start():m.end()] = kind
    return classes


def split_words(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pre-tokens start in the code points of texts that begin at ``offsets[:-1]``.

    The same pre-tokens as every match of the split pattern: runs of letters,
    numbers or other characters with one space before them, white space, and
    the short English suffixes after an apostrophe.
    """
    n = len(codes)
    if n == 0:
        return np.empty(0, np.int64)
    kind = _character_classes()[codes]
    text_start = np.zeros(n + 1, bool)
    text_start[offsets] = True
    starts = np.ones(n, bool)
    np.not_equal(kind[1:], kind[:-1], out=starts[1:])
    starts |= text_start[:-1]

    # A run takes the space before it; other white space before a run stands alone.
    run = np.flatnonzero(starts & (kind != _SPACE) & ~text_start[:-1])
    after_space = run[kind[run - 1] == _SPACE]
    starts[after_space - 1] = True
    starts[after_space[codes[after_space - 1] == 0x20]] = False

    # An apostrophe that begins a match splits off the suffix after it.
    quote = np.flatnonzero((codes == ord("'")) & starts)
    padded = np.append(codes, np.zeros(3, codes.dtype))
    for suffix in _SUFFIXES:
        at = quote
        for i, letter in enumerate(suffix, start=1):
            at = at[(padded[at + i] == ord(letter)) & ~text_start[np.minimum(at + i, n)]]
        starts[at + 1] = False
        end = at + 1 + len(suffix)
        end = end[end < n]
        starts[end[kind[end] == _LETTER]] = True
    return np.flatnonzero(starts)


class Block:
    """Documents whose words are numbered together, in order of first appearance."""

    def __init__(self, number: int):
        self.number, self.size = number, 0
        self.keys, self.words_per_text, self.hashes, self.parts = [], [], [], []

    def add(self, keys: pa.Array, data: np.ndarray, offsets: np.ndarray) -> None:
        text = data.tobytes().decode()
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
        starts = split_words(codes, characters)
        self.parts.append((text, np.append(starts, len(codes)).astype(np.int32)))
        self.hashes.append(hash_spans(codes + np.uint64(1), starts, np.append(starts[1:], len(codes))))
        self.words_per_text.append(np.diff(np.searchsorted(starts, characters)))
        self.keys.append(keys)
        self.size += len(data)

    def number_words(self) -> None:
        """Sets the number of every word, and the distinct words' hashes."""
        hashes, self.hashes = np.concatenate(self.hashes), []
        numbers, self.distinct = pd.factorize(hashes)
        self.numbers = numbers.astype(np.int32)
        # Both views of a block carry this, so that they can't be joined if they differ.
        self.checksum = int(np.bitwise_xor.reduce(self.distinct, initial=len(self.numbers)).view(np.int64))

    def distinct_words(self) -> np.ndarray:
        highest = np.maximum.accumulate(np.append(-1, self.numbers))[:-1]
        first_seen = np.flatnonzero(self.numbers > highest)
        words, before = [], 0
        for text, starts in self.parts:
            at = first_seen[np.searchsorted(first_seen, before):np.searchsorted(first_seen, before + len(starts) - 1)]
            words += [text[a:b] for a, b in zip(starts[at - before], starts[at - before + 1])]
            before += len(starts) - 1
        return np.array(words, object)


def _blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[Block]:
    number = TaskContext.get().partitionId() << _BLOCK_BITS
    block = Block(number)
    for b in batches:
        for first, end, data, offsets in text_blocks(b[1], _PART_BYTES):
            block.add(b[0][first:end], data, offsets)
            if block.size >= block_bytes:
                block.number_words()
                yield block
                number += 1
                block = Block(number)
    if block.keys:
        block.number_words()
        yield block


def _pack_numbers(numbers: np.ndarray) -> bytes:
    numbers = numbers.astype("<u4")
    return zlib.compress((numbers & 0xFFFF).astype("<u2").tobytes() + (numbers >> 16).astype("<u2").tobytes(), 1)


def _unpack_numbers(packed: bytes) -> np.ndarray:
    low, high = np.frombuffer(zlib.decompress(packed), "<u2").reshape(2, -1).astype(np.int32)
    return low | high << 16


def _pack_json(words: list[str]) -> bytes:
    return zlib.compress(json.dumps(words, ensure_ascii=False).encode(), 1)


def encode_documents(documents: DataFrame, key: str, text: str, ranks: str,
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every document's key and ``ids`` (array of int) by the rank file ``ranks``.

    The texts are encoded whole, without special tokens; a NULL or empty text
    has no ids.  ``documents`` is read twice and must give the same rows in the
    same partitions both times, as a scan of stored files does; otherwise the
    job fails.  Repeated and NULL keys are documents of their own.
    """
    spark = documents.sparkSession
    buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 << 16)
    source = documents.select(F.col(key), F.col(text).cast("string"))
    key_field = T.StructField(key, source.schema[0].dataType)
    placed_schema = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("checksum", T.LongType()), key_field,
        T.StructField("numbers", T.BinaryType()), T.StructField("buckets", T.BinaryType())])
    result_schema = T.StructType([key_field, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    placed_arrow, result_arrow = to_arrow_schema(placed_schema), to_arrow_schema(result_schema)

    def words_of_blocks(batches):
        for block in _blocks(batches, block_bytes):
            bucket = block.distinct % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            used, first = np.unique(bucket[order], return_index=True)
            words = [_pack_json(w.tolist()) for w in np.split(block.distinct_words()[order], first[1:])][:len(used)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), block.number)), pa.array(np.full(len(used), block.checksum)),
                 pa.array(used.astype(np.int32)), pa.array(words, pa.binary())],
                ["block", "checksum", "bucket", "words"])

    def encode_words(batches):
        encoding, known = load_encoding(ranks), {}
        for b in batches:
            ids, lengths = [], []
            for packed in b["words"]:
                words = json.loads(zlib.decompress(packed.as_py()))
                if len(known) > KNOWN_WORDS:
                    known.clear()
                for w in words:
                    if w not in known:
                        known[w] = np.array(encode_piece(encoding, w), np.uint32)
                found = [known[w] for w in words]
                lengths.append(_pack_numbers(np.array([len(f) for f in found])))
                ids.append(_pack_numbers(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays(
                [b["block"], b["checksum"], b["bucket"], pa.array(ids, pa.binary()), pa.array(lengths, pa.binary())],
                ["block", "checksum", "bucket", "ids", "lengths"])

    def place_words(batches):
        for block in _blocks(batches, block_bytes):
            counts = np.concatenate(block.words_per_text)
            numbers = [_pack_numbers(x) for x in np.split(block.numbers, np.cumsum(counts)[:-1])]
            first = [(block.distinct % np.uint64(buckets)).astype("<u2").tobytes()] + [None] * (len(numbers) - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(numbers), block.number)), pa.array(np.full(len(numbers), block.checksum)),
                 pa.concat_arrays(block.keys), pa.array(numbers, pa.binary()), pa.array(first, pa.binary())],
                schema=placed_arrow)

    def assemble(placed: pa.Table, encoded: pa.Table) -> pa.Table:
        encoded = encoded.sort_by("bucket")
        if len({*placed["checksum"].to_pylist(), *encoded["checksum"].to_pylist()}) != 1:
            raise ValueError("the documents came in other rows or partitions when they were read again")
        ids, lengths = (np.concatenate([np.empty(0, np.int32), *map(_unpack_numbers, encoded[c].to_pylist())])
                        for c in ("ids", "lengths"))
        order = np.argsort(np.frombuffer(b"".join(filter(None, placed["buckets"].to_pylist())), "<u2"), kind="stable")
        start, length = np.empty(len(order), np.int32), np.empty(len(order), np.int32)
        start[order], length[order] = np.cumsum(lengths) - lengths, lengths
        found = []
        for packed in placed["numbers"].to_pylist():
            numbers = _unpack_numbers(packed)
            n = length[numbers]
            found.append(ids[np.repeat(start[numbers] - np.cumsum(n) + n, n) + np.arange(n.sum())])
        return pa.Table.from_arrays([placed[key].combine_chunks(), pa.array(found, result_arrow[1].type)],
                                    schema=result_arrow)

    encoded = (source.mapInArrow(words_of_blocks, "block long, checksum long, bucket int, words binary")
               .repartition(buckets, "bucket")
               .mapInArrow(encode_words, "block long, checksum long, bucket int, ids binary, lengths binary"))
    placed = source.mapInArrow(place_words, placed_schema)
    return (placed.groupBy("block").cogroup(encoded.groupBy("block"))
            .applyInArrow(assemble, result_schema))


def decode_ids(ids: Column, ranks: str) -> Column:
    """Bytes of an array of ids, from the table of token bytes; NULL stays NULL."""
    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        table = load_token_bytes(ranks)
        return pa.array([None if x is None else b"".join(map(table.__getitem__, x))
                         for x in map(lambda s: s.as_py(), column)], pa.binary())

    return decode(ids)
