"""Encoding, packing, token files and exact duplicates against plain Python."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orgpulse.llm import byte_pairs, exact_duplicates, packing, token_files
from orgpulse.llm.tokens import SPLIT_PATTERN, encode_text, load_encoding, vocabulary_path

RANKS = vocabulary_path("byte_bpe_50k.tiktoken")

# Made-up texts with everything that has to be handled.
TEXTS = [
    None, "", " ", "one", "The cat's out. We'll see!", "THE CAT'S OUT.\r\n\r\n  We'll see!", "a\tb\x0bc\x0cd",
    "naïve café — 漢字かな 🦀🦀   x", "<|endoftext|>", "12345 ' 'tis isn't''s", "x" * 5000, "\n" * 300 + "end",
    "word " * 3000, "The cat's out. We'll see!", "  ", "Thecat'sout.We'llsee!",
]
ROWS = [(i, t, "extra", i) for i, t in enumerate(TEXTS)]
SCHEMA = "doc_id long, text string, ids string, start int"


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def expected_ids():
    """Ids by the library and the file that define the vocabulary."""
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    t.encode_special_tokens = True
    return {i: t.encode(x or "", add_special_tokens=False).ids for i, x in enumerate(TEXTS)}


def test_encoding_equals_the_vocabulary_library(expected_ids):
    for i, text in enumerate(TEXTS):
        assert encode_text(load_encoding(RANKS), text or "").tolist() == expected_ids[i]


def test_very_long_white_space_is_encoded():
    text = "a" + " \n" * 600_000 + "b"
    ids = encode_text(load_encoding(RANKS), text)
    assert load_encoding(RANKS).decode(ids.tolist()) == text


def test_token_counts_of_small_blocks(spark, documents, expected_ids, scratch):
    path = os.path.join(scratch, "tokens")
    token_files.write_token_files(documents, "doc_id", "text", RANKS, 50256, path)
    for block in (7, 64, 1 << 22):
        rows = token_files.count_tokens(spark, path, 50256, block_ids=block).collect()
        assert {r.key: r.n_tokens for r in rows} == {i: len(x) for i, x in expected_ids.items()}
        assert len(rows) == len(TEXTS)


def test_token_files_without_keys_or_last_separator(spark, scratch):
    os.makedirs(os.path.join(scratch, "flat"))
    np.array([5, 6, 50256, 50256, 7], "<u2").tofile(os.path.join(scratch, "flat", "a.bin"))
    open(os.path.join(scratch, "flat", "b.bin"), "wb").close()
    for block in (1, 2, 100):
        rows = token_files.count_tokens(spark, os.path.join(scratch, "flat"), 50256, keyed=False, block_ids=block)
        assert sorted((r.first_id, r.n_tokens) for r in rows.collect()) == [(0, 2), (3, 0), (4, 1)]


@given(st.lists(st.integers(-2**63, 2**63 - 1), min_size=1))
def test_keys_survive_as_ids(keys):
    keys = np.array(keys, np.int64)
    assert (token_files.ids_to_key(token_files.key_to_ids(keys)) == keys).all()


def test_every_id_is_packed_once(documents, expected_ids):
    rows = packing.pack_documents(documents, "doc_id", "text", RANKS, 0, length=64, open_windows=3).collect()
    pieces = {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        assert r.length == len(r.ids) // 4 and r.doc_tokens == len(expected_ids[r.doc_id]) + 1
    for doc, own in pieces.items():
        own.sort(key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == [*expected_ids[doc], 0]
        assert [r.start for r in own] == np.cumsum([0, *[r.length for r in own]])[:-1].tolist()
    assert len(pieces) == len(TEXTS)

    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append(r)
    padding = 0
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0, *[r.length for r in own]])[:-1].tolist()
        used = sum(r.length for r in own)
        assert used <= 64
        padding += 0 if used & (used - 1) == 0 else 64 - used
    assert padding <= 0.01 * sum(r.length for r in rows)


@given(st.lists(st.text(alphabet="'strevlmd \n\t1aé!- 　S漢", max_size=14), max_size=4))
@settings(max_examples=300, deadline=None)
def test_words_are_the_matches_of_the_split_pattern(texts):
    import regex

    codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    starts = byte_pairs.split_words(codes, np.cumsum([0, *map(len, texts)])).tolist()
    found = ["".join(texts)[a:b] for a, b in zip(starts, [*starts[1:], len(codes)])]
    assert found == [w for t in texts for w in regex.findall(SPLIT_PATTERN, t)]


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_byte_pairs_round_trip(documents, expected_ids, block_bytes):
    encoded = byte_pairs.encode_documents(documents, "doc_id", "text", RANKS, block_bytes)
    rows = encoded.withColumn("decoded", byte_pairs.decode_ids(F.col("ids"), RANKS)).collect()
    assert {r.doc_id: r.ids for r in rows} == expected_ids and len(rows) == len(TEXTS)
    assert all(bytes(r.decoded).decode() == (TEXTS[r.doc_id] or "") for r in rows)


def test_exact_duplicates_against_a_dictionary(documents):
    groups = {}
    for i, text in enumerate(TEXTS):
        squeezed = re.sub("[\x20\x09-\x0d]", "", text or "")
        groups.setdefault(squeezed, []).append((-len(text or ""), i))
    expected = {(i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(s.encode()).hexdigest())
                for s, g in groups.items() for _, i in g}
    for runs, fan_in in ((64, 8), (5, 2), (1, 2)):
        assert set(map(tuple, exact_duplicates.mark_duplicates(documents, "doc_id", "text", runs, fan_in)
                       .collect())) == expected


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    assert packing.pack_documents(none, "doc_id", "text", RANKS, 0).count() == 0
    assert byte_pairs.encode_documents(none, "doc_id", "text", RANKS).count() == 0
    assert exact_duplicates.mark_duplicates(none, "doc_id", "text").count() == 0
    token_files.write_token_files(none, "doc_id", "text", RANKS, 50256, os.path.join(scratch, "none"))
    assert token_files.count_tokens(spark, os.path.join(scratch, "none"), 50256).count() == 0


def test_checksum_matches_the_unsigned_ids(spark, documents, expected_ids):
    row = (packing.pack_documents(documents.filter("doc_id = 4"), "doc_id", "text", RANKS, 0)
           .select(F.crc32("ids")).collect())
    lengths = [1 << b for b in range(10, -1, -1) if (len(expected_ids[4]) + 1) >> b & 1]
    ids, expected, at = np.array([*expected_ids[4], 0], "<u4"), [], 0
    for n in lengths:
        expected.append(zlib.crc32(ids[at:at + n].tobytes()))
        at += n
    assert [r[0] for r in row] == expected
