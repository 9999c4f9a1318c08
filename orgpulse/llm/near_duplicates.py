"""Near duplicates by MinHash bands, odd sketches and exact checks.

A document is the set of its distinct shingles: runs of two or more words.
Documents with equal sets form one class and are handled as one.  A class has a MinHash sample for each of
``SAMPLES`` hash functions; groups of samples make bands, and classes that agree
in a band are candidates.  The samples are also folded into an odd sketch: a
bitmap in which each sample flips one bit.  The number of bits in which two
sketches differ estimates how similar two sets are, most precisely where they
are very similar, and rules out most chance candidates for the price of an XOR.
What is left is decided on the full sets.

A band shared by a large group isn't expanded into all its pairs.  First a few
classes of every band are its pivots, and each class is compared with the pivots
that look most like it, which ties groups of copies together.  Only bands whose
classes still lie in different components go on.  Every class left is compared
with all classes it shares a band with: with the members of a large component in
blocks that return one link at most, with others pair by pair.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from orgpulse import session
from orgpulse.llm.skew import join_shared
from orgpulse.llm.words import SPACED, hash_runs, hash_words, mix, text_blocks
from orgpulse.operators.components import connected_components

# At a similarity of 0.8 two sets agree in no band with a chance of 3 in a million.
BANDS, BAND_SAMPLES = 24, 4
SAMPLES = BANDS * BAND_SAMPLES
SKETCH_BITS = 256

# Estimates below this are ruled out; a true similarity of 0.8 is estimated so low about once in a million pairs.
LEAST_ESTIMATE = 0.55

PIVOTS = 3
LARGE_COMPONENT = 100  # classes
_BLOCK_CLASSES = 1000

_rng = np.random.default_rng(20240131)
_FACTORS = _rng.integers(0, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_NEEDED_BITS = 1 << 23  # size of the bitmap that preselects documents whose sets are read again
_BITMAP_BITS = 1 << 15  # bits in one of Spark's bitmaps


def shingle_sets(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``length`` words.

    Words lie between ASCII white space, with A-Z in lower case.  The words of a
    shorter text are one shingle; a text without words has the empty set.
    """
    for first, end, data, offsets in text_blocks(column):
        words, start = hash_words(data, offsets, SPACED)
        runs = hash_runs(words, length)
        for a, b in zip(start[:-1], start[1:]):
            n = max(1, min(length, b - a))
            own = runs[n - 1][a:b - n + 1]
            yield np.unique(own) if n == length else mix(~own)


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(band hashes, odd sketches as 64-bit words) of non-empty sets."""
    start = np.cumsum([0] + [len(s) for s in sets[:-1]])
    hashes = np.concatenate(sets)
    samples = np.empty((len(sets), SAMPLES), np.uint64)
    for i, factor in enumerate(_FACTORS):
        samples[:, i] = np.minimum.reduceat(hashes * factor, start)
    number = np.arange(1, SAMPLES + 1, dtype=np.uint64)
    bits = mix(samples + number) % np.uint64(SKETCH_BITS)
    flips = np.zeros((len(sets), SKETCH_BITS), np.uint8)
    np.add.at(flips, (np.arange(len(sets))[:, None], bits.astype(np.int64)), 1)
    sketches = np.packbits(flips & 1, axis=1).view(np.int64)
    bands = np.zeros((len(sets), BANDS), np.uint64)
    for i in range(BAND_SAMPLES):
        bands = mix(bands * np.uint64(31) + samples[:, i::BAND_SAMPLES] + number[:BANDS])
    return bands.view(np.int64), sketches


def largest_difference(least_estimate: float) -> int:
    """Most bits in which two sketches differ at an estimated similarity of at least this."""
    return int(SKETCH_BITS / 2 * (1 - np.exp((least_estimate - 1) * 4 * SAMPLES / SKETCH_BITS)))


def sign_documents(documents: DataFrame, key: str, text: str, length: int) -> DataFrame:
    """Each document's set size, set identity (NULL for the empty set), bands and sketch."""
    schema = T.StructType([
        T.StructField("key", T.LongType()), T.StructField("n_shingles", T.LongType()),
        T.StructField("set_id", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType())),
        T.StructField("sketch", T.ArrayType(T.LongType()))])
    arrow = to_arrow_schema(schema)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, end, _, _ in text_blocks(b[1]):
                sets = list(shingle_sets(b[1][first:end], length))
                full = [i for i, s in enumerate(sets) if len(s)]
                bands, sketches = [None] * len(sets), [None] * len(sets)
                if full:
                    for i, band, sketch in zip(full, *signatures([sets[i] for i in full])):
                        bands[i], sketches[i] = band, sketch
                yield pa.RecordBatch.from_arrays(
                    [b[0][first:end], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                               for s in sets], pa.binary()),
                     pa.array(bands, arrow[3].type), pa.array(sketches, arrow[4].type)], schema=arrow)

    return documents.select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(sign, schema)


def full_sets(documents: DataFrame, key: str, text: str, length: int, needed: DataFrame) -> DataFrame:
    """(key, shingles) of the documents whose key is in ``needed``.

    A bitmap of fixed size, one bit per hashed key, spares reading the words of
    most other documents; the join after it is exact.
    """
    bit = F.pmod(F.xxhash64(F.col("key").cast("long")), F.lit(_NEEDED_BITS))
    marked = np.zeros((_NEEDED_BITS // _BITMAP_BITS, _BITMAP_BITS // 8), np.uint8)
    for row in (needed.select(bit.alias("bit"))
                .groupBy((F.col("bit") / _BITMAP_BITS).cast("int").alias("part"))
                .agg(F.bitmap_construct_agg(F.col("bit") % _BITMAP_BITS).alias("bits")).collect()):
        marked[row.part] = np.frombuffer(row.bits, np.uint8)
    marked = marked.ravel()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = b["bit"].to_numpy()
            b = b.filter(pa.array((marked[at >> 3] >> (at & 7) & 1).astype(bool)))
            for first, end, _, _ in text_blocks(b["text"]):
                found = [s.view(np.int64) for s in shingle_sets(b["text"][first:end], length)]
                yield pa.RecordBatch.from_arrays(
                    [b["key"][first:end], pa.array(found, pa.list_(pa.int64()))], ["key", "shingles"])

    return (documents.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
            .filter("key IS NOT NULL").withColumn("bit", bit)
            .mapInArrow(sets, "key long, shingles array<long>")
            .join(needed.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"]))


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (low, high) pairs whose full sets overlap in at least ``percent`` of their union."""
    low = sets.select(F.col("key").alias("low"), F.col("shingles").alias("low_set"))
    high = sets.select(F.col("key").alias("high"), F.col("shingles").alias("high_set"))
    common = F.size(F.array_intersect("low_set", "high_set"))
    return (pairs.join(low, "low").join(high, "high").withColumn("common", common)
            .filter(100 * F.col("common") >= percent * (F.size("low_set") + F.size("high_set") - F.col("common")))
            .select("low", "high"))


def _differing_bits(a: str, b: str) -> Column:
    return sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))


def group_near_duplicates(documents: DataFrame, key: str, text: str, percent: int = 80, length: int = 2) -> DataFrame:
    """Every document with the group of near duplicates it belongs to.

    Documents are linked when their sets of runs of ``length`` words overlap in at
    least ``percent`` of their union.  Columns: the key, ``n_shingles`` (size of its set),
    ``component_id`` (smallest key that links lead to, its own included) and
    ``kept`` (whether that is its own).  NULL and texts without words are linked
    with nothing.  Keys are integers; rows with a NULL key are linked with
    nothing as well, and rows that repeat a key share the group of one of them.
    """
    folder = session.run_folder(documents.sparkSession, "near_duplicates")
    signed = session.write_table(sign_documents(documents, key, text, length), f"{folder}/signatures")

    classes = session.write_table(
        signed.filter("set_id IS NOT NULL AND key IS NOT NULL").groupBy("set_id")
        .agg(F.min("key").alias("key"), F.count(F.lit(1)).alias("documents"), F.any_value("n_shingles").alias("size"),
             F.any_value("bands").alias("bands"), F.any_value("sketch").alias("sketch")), f"{folder}/classes")

    in_bands = classes.select("key", "size", "sketch", F.explode("bands").alias("band"))
    shared = in_bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = session.write_table(in_bands.join(shared.select("band"), "band"), f"{folder}/members")
    sets = session.write_table(full_sets(documents, key, text, length, members.select("key")), f"{folder}/sets")

    component = connected_components(similar_pairs(_pairs_with_pivots(members, percent), sets, percent))
    left = _open_members(members, component).checkpoint()
    component = connected_components(
        component.union(similar_pairs(_pairs_in_bands(left, component, classes, percent), sets, percent))
        .union(_links_to_large(left, component, sets, percent))).withColumnRenamed("id", "key")

    groups = (classes.join(component, "key", "left")
              .filter("documents > 1 OR component IS NOT NULL")
              .select("set_id", F.coalesce("component", "key").alias("component")))
    found = F.when(F.col("key").isNotNull(), F.coalesce("component", "key"))
    return (join_shared(signed.select("key", "n_shingles", "set_id"), groups, "set_id", "key")
            .select(F.col("key").alias(key), "n_shingles", found.alias("component_id"),
                    F.col("key").eqNullSafe(found).alias("kept")))


def _open_members(members: DataFrame, component: DataFrame) -> DataFrame:
    """Members of the bands that several components share, with their component."""
    placed = (members.join(component.withColumnRenamed("id", "key"), "key", "left")
              .withColumn("component", F.coalesce("component", "key")))
    mixed = (placed.groupBy("band").agg(F.min("component").alias("first"), F.max("component").alias("last"))
             .filter("first < last").select("band"))
    return placed.join(mixed, "band")


def _may_be_similar(percent: int) -> Column:
    """Whether sizes and sketches of two members, named with _1 and _2, leave a link possible."""
    return ((F.col("component_1") != F.col("component_2"))
            & (100 * F.least("size_1", "size_2") >= percent * F.greatest("size_1", "size_2"))
            & (_differing_bits("sketch_1", "sketch_2") <= largest_difference(LEAST_ESTIMATE)))


def _side(members: DataFrame, number: int, *more: str) -> DataFrame:
    return members.select("band", *[F.col(c).alias(f"{c}_{number}") for c in ("key", "component", "size", "sketch", *more)])


def _ordered_pairs(joined: DataFrame) -> DataFrame:
    return joined.select(F.least("key_1", "key_2").alias("low"), F.greatest("key_1", "key_2").alias("high")).distinct()


def _pairs_with_pivots(members: DataFrame, percent: int) -> DataFrame:
    """Every member with the most similar first, second and third pivot of its bands."""
    member = F.struct("key", F.col("key").alias("component"), "size", "sketch")
    pivots = (members.groupBy("band")
              .agg(F.array(*[F.min_by(member, F.xxhash64("key", F.lit(n))) for n in range(PIVOTS)]).alias("pivots"))
              .select("band", F.posexplode("pivots").alias("n", "pivot")).select("band", "n", "pivot.*"))
    likeness = F.struct(_differing_bits("sketch_1", "sketch_2"), "key_2")
    return _ordered_pairs(_side(members.withColumn("component", F.col("key")), 1).join(_side(pivots, 2, "n"), "band")
                          .filter(_may_be_similar(percent))
                          .groupBy("key_1", "n_2").agg(F.min_by("key_2", likeness).alias("key_2")))


def _large_components(component: DataFrame) -> DataFrame:
    return (component.groupBy("component").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= LARGE_COMPONENT)
            .select("component", F.ceil(F.col("n") / _BLOCK_CLASSES).cast("int").alias("blocks")))


def _pairs_in_bands(members: DataFrame, component: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """All pairs outside large components, each from the first band that it shares."""
    small = (join_shared(members, _large_components(component), "component", "key", "left_anti")
             .join(classes.select("key", "bands"), "key"))
    first_band = F.array_min(F.array_intersect("bands_1", "bands_2")) == F.col("band")
    return _ordered_pairs(_side(small, 1, "bands").join(_side(small, 2, "bands"), "band")
                          .filter((F.col("key_1") < F.col("key_2")) & _may_be_similar(percent) & first_band))


def _links_to_large(members: DataFrame, component: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of members to large components that they share a band with, at most one per block."""
    large = _large_components(component)
    there = (join_shared(members, large, "component", "key", "inner")
             .select("band", F.col("component").alias("large"), "blocks").distinct())
    asked = (members.select("band", "key", "component").join(there, "band").filter("component != large")
             .select("key", "large", "blocks").distinct().checkpoint())
    parts = (asked.groupBy("large", "blocks").agg(F.count(F.lit(1)).alias("n"))
             .select("large", "blocks", F.ceil(F.col("n") / _BLOCK_CLASSES).cast("int").alias("parts")))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Rows in one of their own shares, and in all shares of the other side."""
        names = {"blocks": "block", "parts": "part"}
        return (rows.join(sets, "key")
                .withColumn(names[own], F.pmod(F.xxhash64("key"), F.col(own)).cast("int"))
                .withColumn(names[other], F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select(*[F.col(c).alias(c) for c in ("large", "block", "part", "key", "shingles")]))

    placed = component.select(F.col("id").alias("key"), F.col("component").alias("large"))
    inside = dealt(join_shared(placed, parts, "large", "key", "inner"), "blocks", "parts")
    outside = dealt(join_shared(asked.select("key", "large"), parts, "large", "key", "inner"), "parts", "blocks")
    together = ["large", "block", "part"]
    return (inside.groupBy(*together).cogroup(outside.groupBy(*together))
            .applyInArrow(lambda a, b: _first_links(a, b, percent), "low long, high long"))


def _first_links(inside: pa.Table, outside: pa.Table, percent: int) -> pa.Table:
    """One similar row of ``inside``, if there is any, for every row of ``outside``."""
    low, high = [], []
    if len(inside) and len(outside):
        keys, sets = inside["key"].to_numpy(), inside["shingles"].combine_chunks()
        size = np.diff(sets.offsets.to_numpy())
        shingles, owner = sets.flatten().to_numpy(), np.repeat(np.arange(len(keys)), size)
        order = np.argsort(shingles)
        shingles, owner = shingles[order], owner[order]
        for key, own in zip(outside["key"].to_pylist(), outside["shingles"]):
            own = own.values.to_numpy()
            start, end = (np.searchsorted(shingles, own, side) for side in ("left", "right"))
            n = end - start
            at = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
            common = np.bincount(owner[at], minlength=len(keys))
            similar = np.flatnonzero(100 * common >= percent * (size + len(own) - common))
            if len(similar):
                low.append(min(key, keys[similar[0]]))
                high.append(max(key, keys[similar[0]]))
    return pa.table({"low": pa.array(low, pa.int64()), "high": pa.array(high, pa.int64())})
