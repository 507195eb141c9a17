"""Find secrets in texts, also inside nested encodings.

Each text starts a worklist. A layer is scanned; then its URL escapes, Unicode
escapes, base64 runs and compressed data are unwrapped to new layers, until no
layer gives a new one. Every layer knows where its characters come from, and
what is found in it is reported at its place in the original text. A layer that
was seen before at the same place is not opened again, so cycles end, while
equal layers at different places are all reported.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from geotally.llm.frames import with_columns

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

URL_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE_ESCAPES = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
BASE64_RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: What stands between the separators of a path, which are base64 digits too.
PATH_PART = re.compile(r"[A-Za-z0-9+]{16,}={0,2}")
#: Base64 lines joined by single line breaks; only whole lines are tried, so long runs take linear time.
WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:\r?\n[A-Za-z0-9+/_-]++)+={0,2}")
LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
COMPRESSED = (b"\x1f\x8b", b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda")

#: Decoded data is read in pieces of so many bytes.
PIECE = 1 << 20
#: After these no secret and no encoded run goes on, whatever is decoded around them.
BREAK = re.compile(r"""[^A-Za-z0-9+/_.=\-"'\x20:%\\\r\n]|\n\n|[G-Zg-z]\x20+(?=[A-Za-z0-9])""")

Span = tuple[int, int, int]  # start, number of the kind, end


@dataclass
class Layer:
    """A decoded text and the places its pieces come from.

    Piece ``i`` starts at ``starts[i]`` in this text and at ``origins[i]`` in
    the original. ``exact[i]`` says that its characters map one to one;
    otherwise the whole piece maps to ``[origins[i], ends[i])``.
    """

    text: str
    starts: list[int]
    origins: list[int]
    ends: list[int]
    exact: list[bool]

    def key(self) -> tuple:
        """Equal for layers with the same text from the same places."""
        digest = hashlib.blake2b(self.text.encode("utf-8", "surrogatepass")).digest()
        return digest, tuple(self.starts), tuple(self.origins), tuple(self.ends)

    def place(self, start: int, end: int) -> tuple[int, int]:
        """The original's range that holds this layer's ``[start, end)``."""
        a, b = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        first = self.origins[a] + (start - self.starts[a] if self.exact[a] else 0)
        last = self.origins[b] + end - self.starts[b] if self.exact[b] else self.ends[b]
        return first, last

    def decoded(self, start: int, end: int) -> bool:
        """True if any character of ``[start, end)`` was decoded."""
        a, b = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1)
        return not all(self.exact[a:b])


def scan(text: str) -> Iterator[Span]:
    """Secrets that stand openly in the text."""
    if ":" in text or "=" in text:
        for m in ASSIGN.finditer(text):
            if len(m[1]) >= 6:
                yield m.start(), 0, m.end()
    for m in ACCESS.finditer(text):
        yield m.start(), 1, m.end()
    for m in HEX.finditer(text):
        yield m.start(), 2, m.end()


def _url(run: str) -> str | None:
    try:
        return binascii.unhexlify(run.replace("%", "")).decode()
    except UnicodeDecodeError:
        return None


def _unicode(run: str) -> str | None:
    try:
        return binascii.unhexlify(run.replace("\\u", "")).decode("utf-16-be")
    except UnicodeDecodeError:
        return None


def _unescaped(layer: Layer, escapes: re.Pattern, decode) -> Layer | None:
    """The layer with every run of escapes decoded; None if there is none."""
    parts, out, at, size = [], Layer("", [], [], [], []), 0, 0

    def add(piece: str, start: int, end: int, exact: bool) -> None:
        nonlocal size
        if piece:
            # An unchanged stretch keeps the finer map of the layer below.
            cuts = [start, *layer.starts[bisect_right(layer.starts, start) : bisect_right(layer.starts, end - 1)], end] if exact else [start, end]
            for a, b in zip(cuts, cuts[1:], strict=False):
                first, last = layer.place(a, b)
                out.starts.append(size + a - start)
                out.origins.append(first)
                out.ends.append(last)
                out.exact.append(exact and not layer.decoded(a, b))
            parts.append(piece)
            size += len(piece)

    for m in escapes.finditer(layer.text):
        piece = decode(m[0])
        if piece is not None:
            add(layer.text[at : m.start()], at, m.start(), True)
            add(piece, m.start(), m.end(), False)
            at = m.end()
    if not at:
        return None
    add(layer.text[at:], at, len(layer.text), True)
    out.text = "".join(parts)
    return out


def _slices(data: bytes) -> Iterator[bytes]:
    return (data[i : i + PIECE] for i in range(0, len(data), PIECE))


def _unfolded(source: Callable[[], Iterator[bytes]]) -> Iterator[bytes]:
    """What compressed data unfolds to, over all its members, up to damaged data."""
    pieces = source()
    data = next(pieces, b"")
    try:
        while data.startswith(COMPRESSED):
            unzip = zlib.decompressobj(wbits=47)
            while not unzip.eof:
                piece = unzip.decompress(data, PIECE)
                if piece:
                    yield piece
                data = unzip.unconsumed_tail
                if not data and len(piece) < PIECE and not unzip.eof:
                    data = next(pieces, b"")
                    if not data:
                        return
            data = unzip.unused_data.lstrip(b"\0")
            while len(data) < 2 and (more := next(pieces, b"")):
                data = (data + more).lstrip(b"\0")
    except zlib.error:
        return


def _decoded(source: Callable[[], Iterator[bytes]]) -> Iterator[str]:
    """The bytes as UTF-8; a character cut off at the very end is left out."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    return (decoder.decode(piece) for piece in source())


def _stretches(source: Callable[[], Iterator[bytes]]) -> Iterator[str]:
    """The text in stretches that can be scanned alone; none if it is not UTF-8."""
    try:
        for _ in _decoded(source):
            pass
    except UnicodeDecodeError:
        return
    held = []
    for text in _decoded(source):
        cut = BREAK.search(text, max(len(text) - 4096, 0)) or BREAK.search(text) if len(text) > 4096 else None
        if cut:
            yield "".join([*held, text[: cut.end()]])
            held = [text[cut.end() :]]
        else:
            held.append(text)
    yield "".join(held)


def _texts(data: bytes) -> Iterator[str]:
    """The texts in decoded bytes and in all that they unfold to."""
    source, seen = partial(_slices, data), set()
    while True:
        yield from _stretches(source)
        first = next(source(), b"")
        if not first.startswith(COMPRESSED) or first in seen:  # data that unfolds to itself ends here
            return
        seen.add(first)
        source = partial(_unfolded, source)
        pieces = source()
        whole = next(pieces, b"")
        if next(pieces, None) is None:
            source = partial(_slices, whole)


def _inner(layer: Layer) -> Iterator[Layer]:
    """The layers that one step of decoding gives."""
    if "%" in layer.text and (new := _unescaped(layer, URL_ESCAPES, _url)):
        yield new
    if "\\u" in layer.text and (new := _unescaped(layer, UNICODE_ESCAPES, _unicode)):
        yield new
    for m in BASE64_RUN.finditer(layer.text):
        opened = False
        for span in (m.span(), *(p.span() for p in PATH_PART.finditer(layer.text, *m.span()))):
            if opened:  # the whole run is a text, so it isn't a path
                break
            run = layer.text[slice(*span)].rstrip("=")
            if len(run) % 4 != 1:
                start, end = layer.place(*span)
                for text in _texts(_base64(run)):
                    opened = span == m.span()
                    yield Layer(text, [0], [start], [end], [False])
    for m in WRAPPED.finditer(layer.text) if "\n" in layer.text else ():
        for data, *span in _unwrapped(layer.text, *m.span()):
            start, end = layer.place(*span)
            for text in _texts(data):
                yield Layer(text, [0], [start], [end], [False])


def _unwrapped(text: str, start: int, end: int) -> Iterator[tuple[bytes, int, int]]:
    """Data that goes on over several of the lines in ``[start, end)``, and where it stands.

    Words alone on a line look like base64 too, so a text ends before the first
    line that does not continue it as UTF-8, and the next one may start there.
    """
    lines = [m.span() for m in LINE.finditer(text, start, end)]
    at = 0
    while at < len(lines) - 1:
        run, last = "", at
        decoder = codecs.getincrementaldecoder("utf-8")()
        parts = []
        for k in range(at, len(lines)):
            line = text[slice(*lines[k])].rstrip("=")
            run += line
            whole = len(run) if k == len(lines) - 1 and len(run) % 4 != 1 else len(run) // 4 * 4
            data, run = _base64(run[:whole]), run[whole:]
            if k == at and data.startswith(COMPRESSED):
                joined = "".join(text[a:b] for a, b in lines[at:]).rstrip("=")
                yield _base64(joined[: len(joined) - (len(joined) % 4 == 1)]), lines[at][0], end
            try:
                decoder.decode(data)
            except UnicodeDecodeError:
                break
            parts.append(data)
            last = k
        if last > at:
            yield b"".join(parts), lines[at][0], lines[last][1]
        at = max(last, at + 1)


def _base64(run: str) -> bytes:
    return base64.b64decode(run.translate({45: "+", 95: "/"}) + "=" * (-len(run) % 4))


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Spans that stand openly, and all spans including those in nested layers.

    Both are sorted by start, then kind. Compressed data is read to its end,
    a piece at a time; memory holds its longest stretch without a ``BREAK``.
    """
    openly = sorted(scan(text))
    found, seen = set(openly), set()
    work = [_inner(Layer(text, [0], [0], [len(text)], [True]))]
    while work:
        new = next(work[-1], None)
        if new is None:
            work.pop()
        elif new.text and (key := new.key()) not in seen:
            seen.add(key)
            work.append(_inner(new))
            for start, kind, end in scan(new.text):
                if new.decoded(start, end):
                    first, last = new.place(start, end)
                    found.add((first, kind, last))
    return openly, sorted(found)


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``open_spans`` and ``spans`` as ``kind:start:end`` lists joined by commas.

    Positions are code points, ends exclusive. Null and empty texts have none.
    """

    def run(batches):
        for (texts,) in batches:
            found = [find_secrets(t.as_py() or "") for t in texts]
            yield [pa.array([_joined(spans[k]) for spans in found], pa.string()) for k in (0, 1)]

    return with_columns(docs, [text], [T.StructField("open_spans", T.StringType()), T.StructField("spans", T.StringType())], run)
