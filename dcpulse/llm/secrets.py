"""Finding credentials in texts, also under layers of encoding."""

from __future__ import annotations

import base64
import binascii
import bz2
import codecs
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain, groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
#: Bytes that compressed layers are unpacked to at a time, and characters that the next piece repeats at least.
PIECE, REPEATED = 50_000_000, 1_000_000

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_NAMES = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: Base64 over several lines, and one line of it.
_WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++(?:[ \t]*+(?:\r\n|\n|\r)[ \t]*+[A-Za-z0-9+/_-]++)++={0,2}")
_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
_ESCAPES = (re.compile(r"(?:%[0-9A-Fa-f]{2})+"), re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+"))
_CONTROL = re.compile(r"[\x00-\x08\x0E-\x1F\x7F]")
_NO_TEXT = re.compile(r"[\x00-\x08\x0E-\x1F\x7F\uDC80-\uDCFF]")


def _long_words(text: str, least: int) -> list[tuple[int, str]]:
    """Words of at least so many characters, with their places."""
    found, at = [], 0
    for word in text.split():
        if len(word) >= least:
            at = text.index(word, at)  # any earlier match would lie in a word as long, which comes before
            found.append((at, word))
            at += len(word)
    return found


def plain_secrets(text: str, words: list[tuple[int, str]] | None = None) -> list[tuple[int, int, int]]:
    """Secrets that stand openly in the text: start, kind (place in ``KINDS``), end exclusive; sorted.

    ``assign`` is a value of 6 or more characters given to a name such as
    ``password``, ``access`` an access key of 20 or more, ``hex`` a run of 24 or
    more lower-case hex digits.
    """
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    for at, word in _long_words(text, 24) if words is None else words:
        if len(word) >= 24:
            found += [(at + m.start(), 2, at + m.end()) for m in _HEX.finditer(word)]
    return sorted(found)


@dataclass
class _Layer:
    """A decoded text, and the places in the text around it that its pieces come from.

    ``cuts`` are where pieces start, ``source`` their start and end outside and
    whether they were copied as they are.
    """

    text: str
    outer: _Layer | None = None
    cuts: list[int] | None = None
    source: list[tuple[int, int, bool]] | None = None

    def place(self, start: int, end: int) -> tuple[int, int]:
        """Where a span of this layer lies in the original text."""
        layer = self
        while layer.outer:
            i, j = bisect_right(layer.cuts, start) - 1, bisect_right(layer.cuts, end - 1) - 1
            (a, _, copied), (b, b_end, b_copied) = layer.source[i], layer.source[j]
            end = b + end - layer.cuts[j] if b_copied else b_end
            start = a + start - layer.cuts[i] if copied else a
            layer = layer.outer
        return start, end


def _unescape(run: str) -> str:
    if run[0] == "%":
        return bytes.fromhex(run.replace("%", "")).decode("utf-8", "replace")
    units = [int(x[1:], 16) for x in run.split("\\")[1:]]
    return b"".join(u.to_bytes(2, "little") for u in units).decode("utf-16-le", "replace")


def _without_escapes(layer: _Layer, escapes: re.Pattern) -> _Layer | None:
    """The layer with URL or Unicode escapes replaced by what they stand for."""
    pieces, cuts, source, at, length = [], [], [], 0, 0
    for m in escapes.finditer(layer.text):
        for start, end, piece in ((at, m.start(), layer.text[at: m.start()]), (m.start(), m.end(), _unescape(m[0]))):
            if piece:
                pieces.append(piece)
                cuts.append(length)
                source.append((start, end, start == at and end == m.start()))
                length += len(piece)
        at = m.end()
    if not pieces:
        return None
    if at < len(layer.text):
        pieces.append(layer.text[at:])
        cuts.append(length)
        source.append((at, len(layer.text), True))
    return _Layer("".join(pieces), layer, cuts, source)


def _unpacker(data: bytes):
    """What unpacks data that starts like this, or None if it isn't compressed."""
    if data[:2] == b"\x1f\x8b":
        return zlib.decompressobj(31)
    if len(data) > 2 and data[0] == 0x78 and data[1] in b"\x01\x5e\x9c\xda":
        return zlib.decompressobj()
    if data[:3] == b"BZh":
        return bz2.BZ2Decompressor()
    return lzma.LZMADecompressor() if data[:6] == b"\xfd7zXZ\x00" else None


def _unpack(unpacker, pieces: Iterator[bytes]) -> Iterator[bytes]:
    for data in pieces:
        out = None
        while out is None or len(out) == PIECE:
            out = unpacker.decompress(data, PIECE)
            yield out
            if unpacker.eof:
                return
            data = getattr(unpacker, "unconsumed_tail", b"")
    raise EOFError


def _unpacked(pieces: Iterator[bytes], packed: bytes = b"") -> Iterator[bytes]:
    """The bytes under any compression, piece by piece; ``packed`` is how the layer around them starts."""
    first = next(pieces, b"")
    unpacker, pieces = _unpacker(first), chain((first,), pieces)
    return pieces if unpacker is None or first == packed else _unpacked(_unpack(unpacker, pieces), first)


def _decoded(run: str) -> Iterator[str]:
    """The text under a base64 run and any compression, in overlapping pieces if it is long; nothing if there is none.

    A piece is given once the one after it, or the end, is known to be sound.
    """
    body = run.rstrip("=").replace("-", "+").replace("_", "/")
    if len(body) % 4 == 1:
        return
    decoder, text = codecs.getincrementaldecoder("utf-8")(), ""
    try:
        for data in _unpacked(iter((base64.b64decode(body + "=" * (-len(body) % 4)),))):
            if not (more := decoder.decode(data)):
                continue
            if _CONTROL.search(more):
                return
            if text:
                yield text
                run_start = max(text.rfind(" "), text.rfind("\n")) + 1
                text = text[max(0, len(text) - PIECE, min(run_start, len(text) - REPEATED)):]
            text += more
        decoder.decode(b"", True)
    except (binascii.Error, UnicodeDecodeError, zlib.error, OSError, lzma.LZMAError, EOFError, RecursionError):
        return
    if text:
        yield text


def _base64_runs(text: str, words: list[tuple[int, str]]) -> Iterator[tuple[int, int, str]]:
    """Start, end and characters of what may be base64: single runs, parts of paths, and lines that belong together.

    Wrapped base64 has lines of one length; the first may be shorter, after other
    text, and so may the last. Either may also be a word that doesn't belong to it.
    """
    for at, word in words:
        for m in _BASE64.finditer(word):
            start, end = at + m.start(), at + m.end()
            yield start, end, m[0]
            slashes = [i for i, c in enumerate(m[0]) if c == "/"]
            for i in _starts_in_path(m[0], slashes) if slashes else ():
                yield start + i, end, m[0][i:]
            for i, j in zip([-1, *slashes], [*slashes, len(m[0])]):
                if slashes and j - i > 16:
                    yield start + i + 1, start + j, m[0][i + 1: j]
    for m in _WRAPPED.finditer(text) if "\n" in text or "\r" in text else ():
        lines = [(m.start() + x.start(), m.start() + x.end(), x[0]) for x in _LINE.finditer(m[0])]
        at = 0
        for _, same in groupby(lines, lambda x: len(x[2].rstrip("="))):
            end = at + len(list(same))
            for low in {max(0, at - 1), at}:
                for high in {end, min(len(lines), end + 1)}:
                    joined = "".join(x[2] for x in lines[low:high])
                    if high - low > 1 and len(joined) >= 16:
                        yield lines[low][0], lines[high - 1][1], joined
            at = end


def _starts_in_path(run: str, slashes: list[int]) -> Iterator[int]:
    """Where after a slash the rest of a run may be base64 of compressed data, or of text.

    Rests that start a multiple of four characters apart decode to the same bytes,
    so the longest one that is text holds all others.
    """
    body = run.rstrip("=").replace("-", "+").replace("_", "/")
    yield from (i + 1 for i in slashes if len(body) - i > 16 and _unpacker(base64.b64decode(body[i + 1: i + 9])[:6]))
    for phase in range(4):
        if (len(body) - phase) % 4 != 1:
            rest = body[phase:]
            text = base64.b64decode(rest + "=" * (-len(rest) % 4)).decode("utf-8", "surrogateescape")
            bad = max((m.end() for m in _NO_TEXT.finditer(text)), default=0)
            least = phase + len(text[:bad].encode("utf-8", "surrogateescape")) * 4 / 3
            yield from [i + 1 for i in slashes if (i + 1) % 4 == phase and i + 1 >= least and len(body) - i > 16][:1]


def _inner_layers(layer: _Layer, words: list[tuple[int, str]]) -> Iterator[_Layer]:
    for escapes, mark in zip(_ESCAPES, "%\\"):
        if mark in layer.text and (inner := _without_escapes(layer, escapes)):
            yield inner
    for start, end, run in _base64_runs(layer.text, words):
        for text in _decoded(run):
            yield _Layer(text, layer, [0], [(start, end, False)])


def secrets_in(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Secrets standing openly in a text, and those under any layers of encoding with them, by place in the text.

    Each layer is scanned, then URL escapes, Unicode escapes, base64 runs and
    compressed data in it are unwrapped into further layers, one at a time, until
    none is new. A layer seen before at the same place is not
    unwrapped again. A secret that was encoded lies where the encoded run does.
    """
    plain: list[tuple[int, int, int]] = []
    found: set[tuple[int, int, int]] = set()
    work, seen = [iter((_Layer(text),))], set()
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        key = sha256(layer.text.encode("utf-8", "surrogatepass")).digest(), layer.place(0, len(layer.text)) if layer.text else None
        if key in seen:
            continue
        seen.add(key)
        words = _long_words(layer.text, 16)
        here = plain_secrets(layer.text, words)
        if layer.outer is None:
            plain = here
        for start, kind, end in here:
            start, end = layer.place(start, end)
            found.add((start, kind, end))
        work.append(_inner_layers(layer, words))
    return plain, sorted(found)


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets of every document: its identifier, ``plain`` and ``secrets``.

    Both are arrays of (kind, start, end) in order of start, then kind, in code
    points with the end exclusive. ``plain`` has those that stand openly in the
    text, ``secrets`` these and the encoded ones. Null and empty texts have none.
    """
    spans = "array<struct<kind: string, start: int, end: int>>"

    @F.pandas_udf(f"plain {spans}, secrets {spans}")
    def scan(texts: pd.Series) -> pd.DataFrame:
        named = lambda found: [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in found]
        return pd.DataFrame([[named(x) for x in secrets_in(text or "")] for text in texts], columns=["plain", "secrets"])

    return docs.select(doc_id, scan(text).alias("found")).select(doc_id, "found.*")


def digest(found: DataFrame) -> DataFrame:
    """One comparable row per document: counts of plain secrets by kind, a checksum of them, and all spans as text."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("plain", lambda s: s["kind"])
    counts = {f"n_{kind}": (F.size("plain") - F.size(F.array_remove(kinds, kind))).cast("long") for kind in KINDS}
    return found.withColumns({
        **counts, "base_sha256": F.sha2(joined("plain").cast("binary"), 256), "spans": joined("secrets"),
    }).drop("plain", "secrets")
