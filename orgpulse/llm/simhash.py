"""Near duplicates by SimHash fingerprints, found through the bytes they share.

A fingerprint has a bit for the majority vote of all shingles of a text.  Two
fingerprints that differ in at most ``MAX_DIFFERENCE`` bits differ in as many of
their eight bytes at most, so at least four bytes are equal at the same position.
An inverted index of byte positions finds such pairs: every fingerprint is posted
under chosen triples of its bytes, and any four positions contain one of these
triples.  Within a posting list, equal bytes are counted for each pair, pairs with
fewer than four are left out, and the others are verified bit by bit.

Only as many links are kept as tie a list together, and fingerprints that a list
has already tied are not compared with each other, so a large group of copies costs
little more than its size.  Very long lists are cut into blocks that are compared
two by two.
"""

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgpulse import session
from orgpulse.operators.components import connected_components

SHINGLE_WORDS = 4
HASH_SEED = 42
MAX_DIFFERENCE = 4
LEAST_EQUAL_BYTES = 8 - MAX_DIFFERENCE

BLOCK_FINGERPRINTS = 10_000
_TEXT_PIECE = 1 << 20
_COMPARED_AT_ONCE = 1 << 20
_white = re.compile(rb"[\x20\x09-\x0D]")


def covering_triples() -> list[tuple[int, int, int]]:
    """Twenty triples of the eight byte positions, one of them within any four positions."""
    parts = [(0, 1, 2), (3, 4, 5), (6, 7)]
    inside = [triple for part in parts for triple in combinations(part, 3)]
    across = [(*pair, other) for part, following in zip(parts, parts[1:] + parts[:1])
              for pair in combinations(part, 2) for other in following]
    return inside + across


def fingerprint(text: bytes) -> int:
    """Signed 64-bit SimHash of all runs of four words, repeats included.

    Words lie between ASCII white space, with A-Z in lower case.  The words of a
    shorter text are one run; a text without words has the fingerprint zero.  Long
    texts are read piece by piece.
    """
    votes, runs, words, start = np.zeros(64, np.int64), 0, [], 0
    while start < len(text):
        cut = _white.search(text, start + _TEXT_PIECE)
        end = cut.start() if cut else len(text)
        words += text[start:end].lower().split()
        start = end
        if len(words) >= SHINGLE_WORDS or start == len(text) and words and not runs:
            length = min(SHINGLE_WORDS, len(words))
            shingles = map(b" ".join, zip(*(words[i:] for i in range(length))))
            hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], "<u8")
            votes += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
            runs += len(hashes)
            words = words[len(words) - SHINGLE_WORDS + 1:] if length == SHINGLE_WORDS else []
    return int(np.packbits(2 * votes > runs, bitorder="little").view("<i8")[0])


def fingerprint_documents(documents: DataFrame, key: str, text: str) -> DataFrame:
    """(key, fingerprint) of every row; NULL is read as the empty text."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = [fingerprint(t or b"") for t in (v.as_py() for v in b[1].cast(pa.large_binary()))]
            yield pa.RecordBatch.from_arrays([b[0], pa.array(prints, pa.int64())], ["key", "fingerprint"])

    return (documents.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
            .mapInArrow(sign, "key long, fingerprint long"))


def similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the fingerprints ``a`` (rows) and ``b`` (columns) differ in few enough bits."""
    differing = a[:, None] ^ b
    equal_bytes = (differing.view(np.uint8).reshape(*differing.shape, 8) == 0).sum(axis=2, dtype=np.uint8)
    found = equal_bytes >= LEAST_EQUAL_BYTES
    found[found] = np.bitwise_count(differing[found].view(np.uint64)) <= MAX_DIFFERENCE
    return found


def tie_together(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (as two lists of indexes) that connect all fingerprints which similar ones lead to.

    Walks from each fingerprint to those not reached yet, so the number of links
    is smaller than that of fingerprints.
    """
    links = [], []
    unreached = np.arange(len(prints))
    while len(unreached) > 1:
        waiting, unreached = unreached[:1], unreached[1:]
        while len(waiting) and len(unreached):
            n = max(1, _COMPARED_AT_ONCE // len(unreached))
            near = similar(prints[waiting[:n]], prints[unreached])
            reached = near.any(axis=0)
            links[0].append(waiting[near.argmax(axis=0)[reached]])
            links[1].append(unreached[reached])
            waiting, unreached = np.concatenate([waiting[n:], unreached[reached]]), unreached[~reached]
    return tuple(np.concatenate(side) if side else np.empty(0, np.int64) for side in links)


def _links_within_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        rows, offsets = b["posted"].flatten(), np.concatenate([[0], np.cumsum(b["posted"].value_lengths())])
        prints, low, high = rows.field("fingerprint").to_numpy(), [], []
        for start, end in zip(offsets[:-1], offsets[1:]):
            one, other = tie_together(prints[start:end])
            low.append(start + one)
            high.append(start + other)
        yield pa.RecordBatch.from_arrays(
            [rows.take(pa.array(np.concatenate(side) if side else [], pa.int64())) for side in (low, high)],
            ["low", "high"])


def similar_fingerprints(classes: DataFrame) -> DataFrame:
    """Links between rows of ``classes``, enough to connect all whose fingerprints are similar.

    ``classes`` has distinct fingerprints, each with a key; links are pairs of
    (key, fingerprint).
    """
    masks = [sum(0xFF << 8 * position for position in triple) for triple in covering_triples()]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    entries = classes.select("key", "fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("triple", "bytes"))
    long_lists = (entries.groupBy("triple", "bytes").agg(F.count(F.lit(1)).alias("n"))
                  .filter(F.col("n") > BLOCK_FINGERPRINTS)
                  .select("triple", "bytes", F.ceil(F.col("n") / BLOCK_FINGERPRINTS).cast("int").alias("blocks"))
                  .checkpoint())
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    blocks = F.coalesce(F.col("blocks"), F.lit(1))
    lists = (entries.join(long_lists, ["triple", "bytes"], "left")
             .withColumn("own", F.coalesce(own, F.lit(0)))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .groupBy("triple", "bytes", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
             .agg(F.collect_list(F.struct("key", "fingerprint")).alias("posted"))
             .filter(F.size("posted") > 1).select("posted"))
    node = "struct<key: bigint, fingerprint: bigint>"
    return lists.mapInArrow(_links_within_lists, f"low {node}, high {node}")


def group_similar_fingerprints(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Every document with its fingerprint and the group that similar fingerprints tie it to.

    Columns: the key, ``fingerprint`` (a signed 64-bit integer) and ``component_id``, the
    smallest key that links lead to, its own included.  Texts that are NULL or have
    no words have the fingerprint zero and are linked like others.  Keys are
    integers; rows that repeat a key are documents of their own, and rows with a
    NULL key are linked with nothing and get a NULL component.
    """
    folder = session.run_folder(documents.sparkSession, "simhash")
    signed = session.write_table(fingerprint_documents(documents, key, text), f"{folder}/fingerprints")
    classes = session.write_table(signed.filter("key IS NOT NULL").groupBy("fingerprint")
                                  .agg(F.min("key").alias("key")), f"{folder}/classes")
    component = connected_components(similar_fingerprints(classes)).select("id.fingerprint", "component.key")
    groups = (classes.join(component.withColumnRenamed("key", "lowest"), "fingerprint", "left")
              .select("fingerprint", F.coalesce("lowest", "key").alias("component_id")))
    return (signed.join(groups, "fingerprint", "left")
            .select(F.col("key").alias(key), "fingerprint",
                    F.when(F.col("key").isNotNull(), F.col("component_id")).alias("component_id")))
