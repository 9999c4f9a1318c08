"""Secrets in texts, also where they are encoded.

A text is the first entry of a worklist.  Every entry is searched, and each
encoded passage in it (percent signs, Unicode escapes, base64, compressed data
inside base64) gives another entry, until nothing new appears; the same content
from the same place isn't searched again, so data that unpacks to itself ends as
well.  Signs and escapes that are encoded over and over are decoded once, and then
in one pass down to the last level, so deep nesting costs no more than length.  Findings in decoded text are reported at the passage of the original text
that they come from.

All that is searched for is ASCII, so texts are searched as bytes, one for each
character; decoded data needn't be text.  Large decoded data lies in temporary
files that are mapped into memory, so its size isn't limited by memory.
"""

import binascii
import hashlib
import mmap
import re
import tempfile
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Kinds of secrets in the order in which findings at one place are listed.
KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE)
_ASSIGN_VALUE = 6  # characters at least
_ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(rb"[0-9a-f]{24,}")

# Longer runs are decoded in parts.
_PERCENT = re.compile(rb"(?:%[0-9A-Fa-f]{2}){1,65536}")
_ESCAPE = re.compile(rb"(?:\\u[0-9A-Fa-f]{4}){1,65536}")
_CODE = re.compile(rb"%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}")
_UNFINISHED = re.compile(rb"%[0-9A-Fa-f]?|\\(?:u[0-9A-Fa-f]{0,3})?")
_SPECIAL = re.compile(rb"[%\\]")
_BASE64 = re.compile(rb"[A-Za-z0-9+/_-]{16,}={0,2}")
_LINE = re.compile(rb"[A-Za-z0-9+/_-]+={0,2}")
_WRAPPED = re.compile(rb"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++"
                      rb"(?:[ \t]*+(?:\r\n?|\n)[ \t]*+[A-Za-z0-9+/_-]++)++={0,2}")
_STANDARD = bytes.maketrans(b"-_", b"+/")

_PIECE = 1 << 20  # bytes handled at once
IN_MEMORY = 16 << 20  # larger decoded data goes to a temporary file

SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"


def find_secrets(text: bytes) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of the secrets that stand openly in a text."""
    yield from (("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= _ASSIGN_VALUE)
    yield from (("access", *m.span()) for m in _ACCESS.finditer(text))
    yield from (("hex", *m.span()) for m in _HEX.finditer(text))


def _in_order(found) -> list[tuple[str, int, int]]:
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


def _gather(pieces: Iterable[bytes]) -> bytes | mmap.mmap:
    """All pieces in a row; the file behind a large result goes with it."""
    held, pieces = bytearray(), iter(pieces)
    for piece in pieces:
        held += piece
        if len(held) > IN_MEMORY:
            with tempfile.TemporaryFile() as file:
                file.write(held)
                held.clear()
                file.writelines(pieces)
                file.flush()
                return mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    return bytes(held)


def _pieces(text: bytes, start: int, end: int) -> Iterator[bytes]:
    for at in range(start, end, _PIECE):
        yield text[at:min(at + _PIECE, end)]


@dataclass
class Layer:
    """A text and where its stretches come from in the original text.

    ``origins`` holds (start here, start there, end there, verbatim) in order; a
    stretch that isn't verbatim maps as a whole.  ``steps`` tells whether percent signs
    and escapes were decoded once (1) or down to the last level (2).
    """

    text: bytes | mmap.mmap
    origins: list[tuple[int, int, int, bool]]
    steps: int = 0

    def identity(self) -> tuple:
        return hashlib.blake2b(self.text, digest_size=16).digest(), tuple(self.origins)

    def locate(self, start: int, end: int) -> tuple[int, int]:
        first = self.origins[bisect_right(self.origins, start, key=lambda o: o[0]) - 1]
        last = self.origins[bisect_right(self.origins, end - 1, key=lambda o: o[0]) - 1]
        return (first[1] + (start - first[0]) * first[3],
                last[1] + end - last[0] if last[3] else last[2])

    def stretch(self, start: int, end: int) -> Iterator[tuple[int, int, int, bool]]:
        """Origins of one part of this text, with starts counted from 0."""
        at = bisect_right(self.origins, start, key=lambda o: o[0]) - 1
        while at < len(self.origins) and self.origins[at][0] < end:
            here, there, there_end, verbatim = self.origins[at]
            skipped = max(0, start - here)
            yield max(here, start) - start, there + skipped * verbatim, there_end, verbatim
            at += 1

    def decoded(self) -> Iterator["Layer"]:
        """A layer for everything encoded in this one."""
        yield from _unpacked(self)
        if self.steps == 0 and self.text.find(b"%") >= 0:
            yield from _substitute(self, _PERCENT, _from_percent)
        if self.steps == 0 and self.text.find(b"\\u") >= 0:
            yield from _substitute(self, _ESCAPE, _from_escapes)
        if self.steps == 1 and _CODE.search(self.text):
            yield _resolve(self)
        for m in _BASE64.finditer(self.text):
            yield Layer(_from_base64(self.text, *m.span()), [(0, *self.locate(*m.span()), False)])
        for m in _WRAPPED.finditer(self.text):
            if m.end() - m.start() > 16:
                yield from _joined_lines(self, *m.span())


def _substitute(layer: Layer, pattern: re.Pattern, decode) -> Iterator[Layer]:
    """The layer with every encoded run replaced by what it stands for."""
    if not pattern.search(layer.text):
        return
    one_place = len(layer.origins) == 1 and not layer.origins[0][3]
    origins = layer.origins[:1] if one_place else []

    def parts() -> Iterator[bytes]:
        length = done = 0
        for m in pattern.finditer(layer.text):
            run = decode(m[0])
            if not one_place:
                if done < m.start():
                    origins.extend((length + o[0], *o[1:]) for o in layer.stretch(done, m.start()))
                origins.append((length + m.start() - done, *layer.locate(*m.span()), False))
            yield from _pieces(layer.text, done, m.start())
            yield run
            length += m.start() - done + len(run)
            done = m.end()
        if not one_place and done < len(layer.text):
            origins.extend((length + o[0], *o[1:]) for o in layer.stretch(done, len(layer.text)))
        yield from _pieces(layer.text, done, len(layer.text))

    yield Layer(_gather(parts()), origins, 1)


def _resolve(layer: Layer) -> Layer:
    """The layer with all percent signs and escapes decoded, also those that decoding brings forth.

    Text is moved to ``out`` character by character where a code may be complete, and
    as a whole elsewhere.  ``opened`` has the codes that still lack characters, each
    with its place in ``out`` and in the layer; what a code stands for may complete the
    one before it.
    """
    text, moved, origins = layer.text, [], []

    def parts() -> Iterator[bytes]:
        out, given, opened, at = bytearray(), 0, [], 0
        while at < len(text):
            if not opened:
                special = _SPECIAL.search(text, at)
                end = special.start() if special else len(text)
                if at < end:
                    moved.append((given + len(out), at, None))
                    for piece in (out, *_pieces(text, at, end)):
                        yield bytes(piece)
                    given += len(out) + end - at
                    out.clear()
                    at = end
                    continue
            moved.append((given + len(out), at, at + 1))
            out.append(text[at])
            place, start = len(out) - 1, at
            at += 1
            while True:
                if out[place] in b"%\\":
                    opened.append((place, start))
                if not opened:
                    break
                place, start = opened[-1]
                code = out[place:]
                if not _CODE.fullmatch(code):
                    if not _UNFINISHED.fullmatch(code):
                        opened.clear()
                    break
                opened.pop()
                out[place:] = _from_percent(code) if code[:1] == b"%" else _from_escapes(code)
                while moved and moved[-1][0] >= given + place:
                    moved.pop()
                moved.append((given + place, start, at))
        yield bytes(out)

    resolved = _gather(parts())
    for (here, start, end), (following, *_) in zip(moved, [*moved[1:], (len(resolved),)]):
        if end is None:
            origins.extend((here + o[0], *o[1:]) for o in layer.stretch(start, start + following - here))
        else:
            origins.append((here, *layer.locate(start, end), False))
    return Layer(resolved, origins, 2)


def _from_percent(run: bytes) -> bytes:
    return binascii.unhexlify(run.replace(b"%", b""))


def _from_escapes(run: bytes) -> bytes:
    """One byte for each character; a lone half of a pair gives one as well."""
    return binascii.unhexlify(run.replace(b"\\u", b"")).decode("utf-16-be", "replace").encode("latin-1", "replace")


def _from_base64(text: bytes, start: int, end: int) -> bytes | mmap.mmap:
    """What a run of base64 stands for, whatever line breaks are in it."""
    def parts() -> Iterator[bytes]:
        rest = b""
        for piece in _pieces(text, start, end):
            rest += piece.translate(_STANDARD, b" \t\r\n=")
            whole = len(rest) & ~3
            yield binascii.a2b_base64(rest[:whole])
            rest = rest[whole:]
        if len(rest) > 1:
            yield binascii.a2b_base64(rest + b"=" * (4 - len(rest)))

    return _gather(parts())


def _joined_lines(layer: Layer, start: int, end: int) -> Iterator[Layer]:
    """Wrapped base64 as one text.

    The first lines may be words that only stand before it.  Where it starts
    matters only up to whole groups of four characters, so the lines are decoded
    from the first one of each remainder.
    """
    lines, length = [], 0
    for m in _LINE.finditer(layer.text, start, end):
        lines.append((length, *m.span()))
        length += m.end() - m.start()
    for first in {line[0] % 4: i for i, line in reversed(list(enumerate(lines)))}.values():
        skipped, at, _ = lines[first]
        text = _from_base64(layer.text, at, end)
        origins = [(-(-(n - skipped) * 3 // 4), *layer.locate(a, b), False) for n, a, b in lines[first:]]
        if text:
            yield Layer(text, origins)


def _is_compressed(head: bytes) -> bool:
    return head == b"\x1f\x8b" or head[:1] == b"\x78" and int.from_bytes(head) % 31 == 0


def _unpacked(layer: Layer) -> Iterator[Layer]:
    """Compressed data that starts where a stretch of the layer does."""
    done = 0
    for start, _, _, verbatim in layer.origins:
        if start >= done and not verbatim and _is_compressed(layer.text[start:start + 2]):
            used = [start]
            text = _gather(_unpack(layer.text, start, used))
            if text:
                done = used[0]
                yield Layer(text, [(0, *layer.locate(start, done), False)])


def _unpack(data: bytes, start: int, used: list[int]) -> Iterator[bytes]:
    """Compressed data and what follows it in the same form, until it ends or is damaged.

    ``used[0]`` becomes the end of what was read.
    """
    stream = zlib.decompressobj(wbits=47)
    try:
        for at in range(start, len(data), 4096):
            piece = data[at:at + 4096]
            end = at + len(piece)
            while piece:
                if stream.eof:
                    piece = piece.lstrip(b"\0")  # padding between members
                    if not piece:
                        break
                    stream = zlib.decompressobj(wbits=47)
                yield stream.decompress(piece, _PIECE)
                piece = stream.unconsumed_tail or stream.unused_data
                used[0] = end - len(piece)
        yield stream.flush()
    except zlib.error:
        return


def scan_text(text: str) -> tuple[list, list]:
    """(open findings, all findings) of one text."""
    whole = text.encode("latin-1", "replace")
    base = _in_order(find_secrets(whole))
    found, seen = set(base), set()
    work = [iter([Layer(whole, [(0, 0, len(whole), True)])])]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
        elif layer.text and (identity := layer.identity()) not in seen:
            seen.add(identity)
            if layer.text is not whole:
                found.update((kind, *layer.locate(start, end)) for kind, start, end in find_secrets(layer.text))
            work.append(layer.decoded())
    return base, _in_order(found)


def scan_secrets(text: Column) -> Column:
    """Struct of ``base`` and ``spans``, arrays of kind, start, end.

    Positions count code points of the original text, the end is exclusive.
    ``base`` are the secrets that stand openly, ``spans`` those and the decoded
    ones.  NULL is read as the empty text.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf(f"struct<base:{SPANS_TYPE},spans:{SPANS_TYPE}>")
    def scan(texts: pa.Array) -> pa.Array:
        rows = [scan_text(t.as_py() or "") for t in texts]
        named = [[[dict(zip(("kind", "start", "end"), f)) for f in r[i]] for r in rows] for i in (0, 1)]
        return pa.StructArray.from_arrays(
            [pa.array(named[0], spans), pa.array(named[1], spans)], ["base", "spans"])

    return scan(text)


def mask_secrets(text: Column, mask: str = "[secret]") -> Column:
    """The text with every found passage replaced; texts without secrets and NULL stay as they are."""
    @F.arrow_udf("string")
    def replace(texts: pa.Array) -> pa.Array:
        return pa.array([t and mask_text(t, mask) for t in (x.as_py() for x in texts)], pa.string())

    return replace(text)


def mask_text(text: str, mask: str) -> str:
    parts, done = [], 0
    for _, start, end in scan_text(text)[1]:
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join(parts) + text[done:]
