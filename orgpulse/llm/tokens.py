"""Byte-level BPE vocabularies read from rank files.

A rank file has one token per line: its bytes in base64, a space and its id.
Texts are split by one pattern before the merges apply.
"""

import base64
import os
from functools import lru_cache

import numpy as np
import regex
import tiktoken

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_split = regex.compile(SPLIT_PATTERN)


def vocabulary_path(name: str, folder: str = None) -> str:
    """Path of a vocabulary file; the folder defaults to the setting TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=4)
def load_token_bytes(path: str) -> list[bytes]:
    """The bytes of every id; ids without a token have none."""
    ranks = load_ranks(path)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


@lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN,
                             mergeable_ranks=load_ranks(path), special_tokens={})


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a whole text as unsigned 32-bit integers; special tokens are plain text."""
    try:
        return encoding.encode_to_numpy(text, disallowed_special=())
    except ValueError:
        # The encoding's own splitter gives up on white space of some 100,000 characters.
        ids = [i for piece in _split.findall(text) for i in encode_piece(encoding, piece)]
        return np.array(ids, np.uint32)


def encode_piece(encoding: tiktoken.Encoding, piece: str) -> list[int]:
    """Ids of one match of the split pattern."""
    return encoding._encode_single_piece(piece)
