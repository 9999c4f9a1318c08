"""Alignment of two tokenizers against plain loops over tokens."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from orgpulse.llm import token_alignment
from orgpulse.llm.jobs import read, token_alignments
from orgpulse.llm.tokens import vocabulary_path


@pytest.fixture(scope="module")
def tokenizers():
    first = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=vocabulary_path("piece_bpe_32k.model"))


def byte_of_characters():
    """The byte that each character of a byte-level token stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in shown]
    table = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}
    assert set(table) == set(ByteLevel.alphabet())
    return table


def groups_of(text, tokenizers):
    """[(first ids, second ids)] between common ends, or [] for texts without tokens."""
    first, second = tokenizers
    if not text:
        return []
    data, table = (" " + text).encode(), byte_of_characters()
    a = [(i, bytes(table[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
         for i in second.encode(text) for p in [second.id_to_piece(i)]]
    if b"".join(t for _, t in a) != data or b"".join(t for _, t in b) != data:
        return []
    groups, own, ends = [], ([], []), [0, 0]
    sides = [list(a), list(b)]
    while sides[0] or sides[1]:
        side = 0 if ends[0] <= ends[1] and sides[0] else 1
        i, token = sides[side].pop(0)
        own[side].append(i)
        ends[side] += len(token)
        if ends[0] == ends[1]:
            groups.append(own)
            own = ([], [])
    return groups


def expected_rows(rows, tokenizers):
    aligned = {text: groups_of(text, tokenizers) for _, text in rows}
    links = {text: Counter((a, b) for x, y in groups for a in x for b in y) for text, groups in aligned.items()}
    count, best = Counter(), defaultdict(int)
    for _, text in rows:
        count.update(links[text].keys())
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    for key, text in rows:
        groups, own = aligned[text], links[text]
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        yield (key, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(own.values()),
               sum(n for pair, n in own.items() if count[pair] == best[pair[0]]),
               sum(n * count[pair] for pair, n in own.items()),
               hashlib.sha256(written.encode()).hexdigest() if groups else "")


ODD_TEXTS = [None, "", " ", "  two  spaces ", "\n\n\t", "<|endoftext|> <s> </s> <unk> <0x41>", "a▁b", "▁", "ﬁ ½ Å",
             "\x00\x01", "naïve café", "日本語のテキスト", "👩‍👩‍👧 emoji", "é", "a b", "　x", "aaaaaaaaaaaaaaaaaaaaaaa",
             "x" * 3000, " " * 500, "12345678901234567890", "don't we'll", "\r\nline"]


def compare(found, rows, tokenizers):
    order = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, found), key=order) == sorted(expected_rows(rows, tokenizers), key=order)


def test_odd_texts_copies_and_repeated_keys(spark, tokenizers):
    rng = random.Random(2)
    texts = ODD_TEXTS + ["the cat sat", "the cat sat", "The cat the dog", "cat cats catsat"] * 3
    rows = [(rng.choice([i, 7, None]), t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in rows], "doc_id long, text string, ids int, digest string")
    found = token_alignment.align_documents(docs.repartition(3), "doc_id", "text", vocabulary_path("byte_bpe_50k.tiktoken"),
                                            vocabulary_path("piece_bpe_32k.model")).collect()
    compare(found, rows, tokenizers)


def test_small_blocks_give_the_same(spark, tokenizers, monkeypatch):
    monkeypatch.setattr(token_alignment, "_LINKS_AT_ONCE", 5)
    text = "aaaaaaaaaaaaaaaaaaaaaaaaaaaaa bbbbbbbbbbbbbbbbbbb"
    ids = token_alignment.tokenize(text, vocabulary_path("byte_bpe_50k.tiktoken"), vocabulary_path("piece_bpe_32k.model"))
    lengths = token_alignment._token_lengths(vocabulary_path("byte_bpe_50k.tiktoken"), vocabulary_path("piece_bpe_32k.model"))
    groups = token_alignment._Groups(*ids, *token_alignment.common_cuts(*(n[i] for n, i in zip(lengths, ids))))
    pairs, links = groups.pairs()
    expected = Counter((a, b) for x, y in groups_of(text, tokenizers) for a in x for b in y)
    assert {(p >> 32, p & 0xFFFFFFFF): n for p, n in zip(pairs.tolist(), links.tolist())} == expected


def test_the_documents_table(spark, tokenizers):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = [tuple(r) for r in read(spark, folder, "documents").select("doc_id", "text").collect()]
    compare(token_alignments(spark, folder).collect(), rows, tokenizers)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_documents(docs, "doc_id", "text", vocabulary_path("byte_bpe_50k.tiktoken"),
                                           vocabulary_path("piece_bpe_32k.model")).count() == 0
