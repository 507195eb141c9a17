"""Alignment of the tokens that two tokenizers make of the same texts.

Where both tokenizers end a token at the same byte, a group ends; the tokens of
a group cover the same bytes. A text's groups can be found piece by piece:
a byte range gives a *fragment*, its closed groups between an open prefix and an
open suffix, whose groups reach over the edges of the range. Fragments compose
associatively, so the ranges of a very long text are read by different tasks and
composed as a tree.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotally.llm.bpe import byte_letters
from geotally.llm.frames import free_worker, kept_by_worker, long_rows, stored

#: Texts beyond this many bytes are read in ranges of this size, each by any task.
RANGE = 1 << 18
#: Fragments that a task composes at once.
FAN_IN = 8
TEXTS_AT_ONCE = 100
#: About the bytes of alignments that a Python worker remembers.
MEMORY = 200_000_000
#: Id pairs whose counts a task holds at once, 16 bytes each.
PAIRS_AT_ONCE = 4_000_000
#: Aligned texts whose links a task looks at together.
ROWS_AT_ONCE = 500
PAIR = np.dtype("<i8")
#: What follows a token in the text of groups: another of its side, the other side, a group, another piece.
MARKS = np.array([",", "|", ";", "\n"], object)


class Tokens(NamedTuple):
    """Neighbouring tokens of both tokenizers: ids, and the byte offsets where they end."""

    a: list[int]
    a_ends: list[int]
    b: list[int]
    b_ends: list[int]

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(*[x + y for x, y in zip(self, other, strict=True)])


NO_TOKENS = Tokens([], [], [], [])


class Groups(NamedTuple):
    """Closed groups: numbers of tokens and groups, the ids as text, and the linked id pairs as packed numbers."""

    n_a: int
    n_b: int
    n_groups: int
    text: str
    links: bytes


def join_groups(parts: list[Groups]) -> Groups:
    n_a, n_b, n_groups, texts, links = zip(*parts, strict=True)
    return Groups(sum(n_a), sum(n_b), sum(n_groups), ";".join(filter(None, texts)), b"".join(links))


NO_GROUPS = Groups(0, 0, 0, "", b"")


class Fragment(NamedTuple):
    """A byte range: an open prefix, closed groups and an open suffix.

    Without a common token end in the range, ``closed`` is None and the prefix
    holds all tokens. The prefix ends and the suffix starts at a common end.
    """

    prefix: Tokens
    closed: Groups | None
    suffix: Tokens


NOTHING = Fragment(NO_TOKENS, None, NO_TOKENS)


def close(tokens: Tokens) -> Groups:
    """The groups of tokens that start and end together."""
    a, a_ends, b, b_ends = tokens
    if a_ends == b_ends:
        pairs = list(zip(a, b, strict=True))
        return Groups(len(a), len(b), len(a), ";".join([f"{x}|{y}" for x, y in pairs]), array("q", [x << 32 | y for x, y in pairs]).tobytes())
    i = j = a_from = b_from = 0
    links, groups = [], []
    while i < len(a):
        x, y, a_end, b_end = a[i], b[j], a_ends[i], b_ends[j]
        links.append(x << 32 | y)
        if a_end < b_end:
            i += 1
        elif b_end < a_end:
            j += 1
        else:
            # Most groups have one token on a side, which needs no joining.
            xs = x if i == a_from else ",".join(map(str, a[a_from : i + 1]))
            ys = y if j == b_from else ",".join(map(str, b[b_from : j + 1]))
            groups.append(f"{xs}|{ys}")
            a_from = i = i + 1
            b_from = j = j + 1
    return Groups(len(a), len(b), len(groups), ";".join(groups), array("q", links).tobytes())


def close_each(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray, ends: np.ndarray) -> Iterator[Groups]:
    """The groups of each of many pieces that follow each other and end at the bytes ``ends``."""
    edges = np.union1d(a_ends, b_ends)  # one link for each
    at_a, at_b = np.searchsorted(a_ends, edges), np.searchsorted(b_ends, edges)
    links = (a[at_a] << 32 | b[at_b]).astype(PAIR).tobytes()
    closing = edges[a_ends[at_a] == b_ends[at_b]]
    # A group's tokens side by side: those of the first tokenizer have even numbers.
    side = np.r_[2 * np.searchsorted(closing, a_ends), 2 * np.searchsorted(closing, b_ends) + 1]
    order = np.argsort(side, kind="stable")
    side, ids = side[order], np.r_[a, b][order]
    last = np.isin(closing, ends)[side // 2]
    mark = np.where(side == np.r_[side[1:], -1], 0, np.where(side % 2 == 0, 1, np.where(last, 3, 2)))
    written = [""] * (2 * len(ids))
    written[::2], written[1::2] = map(str, ids.tolist()), MARKS[mark].tolist()
    texts = "".join(written).split("\n")[:-1]
    n_a, n_b, n_groups = (np.diff(np.searchsorted(x, ends, "right"), prepend=0).tolist() for x in (a_ends, b_ends, closing))
    to = (np.searchsorted(edges, ends, "right") * PAIR.itemsize).tolist()
    for counts, text, start, end in zip(zip(n_a, n_b, n_groups, strict=True), texts, [0, *to[:-1]], to, strict=True):
        yield Groups(*counts, text, links[start:end])


def fragment(tokens: Tokens) -> Fragment:
    """The fragment of all tokens that end in a byte range."""
    both = set(tokens.a_ends) & set(tokens.b_ends)
    if not both:
        return Fragment(tokens, None, NO_TOKENS)

    def between(after: int, to: float) -> Tokens:
        out = []
        for ids, ends in ((tokens.a, tokens.a_ends), (tokens.b, tokens.b_ends)):
            kept = [k for k, end in enumerate(ends) if after < end <= to]
            out += [[ids[k] for k in kept], [ends[k] for k in kept]]
        return Tokens(*out)

    first, last = min(both), max(both)
    return Fragment(between(-1, first), close(between(first, last)), between(last, float("inf")))


def compose(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges; the operation is associative."""
    if left.closed is None:
        return Fragment(left.prefix + right.prefix, right.closed, right.suffix)
    if right.closed is None:
        return Fragment(left.prefix, left.closed, left.suffix + right.prefix)
    return Fragment(left.prefix, join_groups([left.closed, close(left.suffix + right.prefix), right.closed]), right.suffix)


class Aligner:
    """Both tokenizers, and what is known of the pieces of text between blanks.

    ``first`` is the JSON text of a byte-level BPE tokenizer, ``second`` a
    sentencepiece BPE model that puts a space before a text. Neither joins
    anything over the start of a blank between two words, so texts are cut there
    and each distinct piece is aligned once.
    """

    def __init__(self, first: str, second: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(first)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        self.a_bytes = {i: bytes(map(byte.__getitem__, t)) for t, i in self.a.get_vocab(with_added_tokens=False).items()}
        self.b = sentencepiece.SentencePieceProcessor(model_proto=second)
        pieces = [self.b.id_to_piece(i) for i in range(len(self.b))]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_lengths, self.b_lengths = {i: len(t) for i, t in self.a_bytes.items()}, list(map(len, self.b_bytes))
        self.space = self.b.piece_to_id("▁")
        blanks = " " * (not any(re.search("[^▁]▁", p) for p in pieces)) + "\n" * (not any("\n" in p for p in pieces))
        self.cut = re.compile(rf"(?<=\S)(?=[{blanks}]\S)" if blanks else "(?!)")
        self.word = re.compile(rf"[{blanks}]\S+" if blanks else "(?!)")
        self.a_sizes = np.zeros(max(self.a_bytes, default=0) + 1, np.int64)
        self.a_sizes[list(self.a_lengths)] = list(self.a_lengths.values())
        self.b_sizes = np.array(self.b_lengths)
        self.known: dict[str, tuple | None] = {}
        self.older: dict[str, tuple | None] = {}
        self.held = 0

    def tokens(self, pieces: list[str], start: int = 0) -> Iterator[Tokens | None]:
        """The tokens of each piece on its own; None if they don't spell it."""
        b_texts = [p.removeprefix(" ") for p in pieces]  # the model puts the space back
        a_bytes, b_bytes, a_length, b_length = (t.__getitem__ for t in (self.a_bytes, self.b_bytes, self.a_lengths, self.b_lengths))
        for piece, text, a, b in zip(pieces, b_texts, self.a.encode_batch_fast(pieces, add_special_tokens=False), self.b.encode(b_texts, num_threads=1), strict=True):
            if text is piece or text == piece:
                if b[:1] != [self.space]:
                    yield None
                    continue
                del b[0]
            ids = a.ids
            if b"".join(map(a_bytes, ids)) == piece.encode() == b"".join(map(b_bytes, b)):
                yield Tokens(ids, list(accumulate(map(a_length, ids))), b, list(accumulate(map(b_length, b))))
            else:
                yield None

    def words(self, pieces: list[str]) -> Iterator[Groups | None]:
        """The groups of pieces that are a blank and a word each.

        Such pieces may follow each other in a text, so the first tokenizer
        reads them as one text, which takes less time than as many short ones.
        """
        found, b_bytes = [], self.b_bytes.__getitem__
        for piece, b in zip(pieces, self.b.encode([p.removeprefix(" ") for p in pieces], num_threads=1), strict=True):
            if piece[0] != " ":
                b = b[1:] if b[:1] == [self.space] else []
            found.append(b if b"".join(map(b_bytes, b)) == piece.encode() else None)
        spelled = [p for p, b in zip(pieces, found, strict=True) if b]
        if not spelled:
            yield from found
            return
        text = "".join(spelled)
        ids = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids
        b = np.fromiter(chain.from_iterable(filter(None, found)), np.int64)
        a, ends = np.array(ids, np.int64), np.cumsum([len(p.encode()) for p in spelled])
        a_ends = np.cumsum(self.a_sizes[a])
        if b"".join(map(self.a_bytes.__getitem__, ids)) == text.encode() and np.isin(ends, a_ends).all():
            groups = close_each(a, a_ends, b, np.cumsum(self.b_sizes[b]), ends)
            yield from (b and next(groups) for b in found)
        else:
            yield from (tokens and close(tokens) for tokens in self.tokens(pieces))

    def learn(self, pieces: set[str]) -> None:
        """Align pieces that aren't known yet."""
        if self.held > MEMORY // 2:  # usual pieces are met again and come over
            self.older, self.known, self.held = self.known, {}, 0
        new = pieces - self.known.keys()
        for piece in new & self.older.keys():
            self._remember(piece, self.older[piece])
        new -= self.known.keys()
        words = list(filter(self.word.fullmatch, new))
        others = list(new.difference(words))
        closed = (tokens and close(tokens) for tokens in self.tokens(others))
        for piece, groups in chain(zip(words, self.words(words), strict=True), zip(others, closed, strict=True)):
            self._remember(piece, groups and tuple(groups))  # plain tuples of plain values cost the garbage collector nothing

    def _remember(self, piece: str, groups: tuple | None) -> None:
        self.known[piece] = groups
        self.held += 500 + 2 * len(piece) + (len(groups[3]) + len(groups[4]) if groups else 0)

    def align(self, texts: Iterable[str]) -> Iterator[Groups | None]:
        """The groups of whole texts; None if a tokenizer doesn't spell the text."""
        split = [self.cut.split(f" {t}") if t else [] for t in texts]
        self.learn(set().union(*split))
        for pieces in split:
            found = [self.known[p] for p in pieces]
            yield None if None in found else join_groups(found) if found else NO_GROUPS

    def ranges(self, text: str, size: int) -> Iterator[tuple[int, int, int, str]]:
        """Byte ranges of a long text: from, to, and the pieces that they touch with the offset of these.

        A range ends after ``size`` bytes, even within a piece, but no two
        ranges lie within the same piece.
        """
        low, first, at, touched = 0, 0, 0, []
        for piece in self.cut.split(f" {text}"):
            touched.append(piece)
            end = at + len(piece.encode())
            if end > low + size:
                high = low + size if low + size > at else end
                yield low, high, first, "".join(touched)
                low, first, touched = high, at, [piece] if high < end else []
                first = at if touched else end
            at = end
        if low < at:
            yield low, at, first, "".join(touched)

    def range_fragment(self, low: int, high: int, first: int, text: str) -> Fragment | None:
        """The fragment of a byte range; None if a tokenizer doesn't spell its text."""
        out, pieces = NOTHING, self.cut.split(text)
        self.learn(set(pieces[1:-1]))
        inner: list[Groups] = []
        for n, piece in enumerate(pieces):
            end = first + len(piece.encode())
            if 0 < n < len(pieces) - 1:
                inner.append(self.known[piece])
            else:
                if n and inner:
                    if None in inner:
                        return None
                    out = compose(out, Fragment(NO_TOKENS, join_groups(inner), NO_TOKENS))
                (tokens,) = self.tokens([piece])
                if tokens is None:
                    return None
                kept = []
                for ids, ends in ((tokens.a, tokens.a_ends), (tokens.b, tokens.b_ends)):
                    inside = [k for k, e in enumerate(ends) if low < first + e <= high]
                    kept += [[ids[k] for k in inside], [first + ends[k] for k in inside]]
                out = compose(out, fragment(Tokens(*kept)))
            first = end
        return out


def worker_aligner(version: str, tokenizers: Broadcast) -> Aligner:
    """The aligner of this Python worker, which keeps what it knows for the tasks that follow."""
    return kept_by_worker(version, lambda: Aligner(*tokenizers.value))


ALIGNED = "n_a long, n_b long, n_groups long, groups string, links binary"


def _columns(found: list[Groups | None]) -> list[pa.Array]:
    rows = [g or NO_GROUPS for g in found]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    return [pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 5, types, strict=True)]


def _align_long(docs: DataFrame, version: str, tokenizers: Broadcast, schema: T.StructType) -> DataFrame:
    """Align texts by byte ranges that any task may read."""
    names = schema.names

    def divide(batches):
        for batch in batches:
            aligner = worker_aligner(version, tokenizers)
            for n, text in enumerate(batch["text"]):
                for part, (low, high, first, touched) in enumerate(aligner.ranges(text.as_py(), RANGE)):
                    row = batch.slice(n, 1)
                    yield pa.RecordBatch.from_arrays([row["doc"], row["row"], *[pa.array([x]) for x in (part, low, high, first, touched)]], ["doc", "row", "part", "low", "high", "first", "touched"])

    def read(batches):
        for batch in batches:
            aligner = worker_aligner(version, tokenizers)
            found = [aligner.range_fragment(*row.values()) for row in batch.select(["low", "high", "first", "touched"]).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc"], batch["row"], batch["part"], pa.array(map(pickle.dumps, found), pa.binary())], ["doc", "row", "part", "fragment"])

    def merge(table: pa.Table) -> pa.Table:
        out = NOTHING
        for f in table.sort_by("part")["fragment"]:
            right = pickle.loads(f.as_py())
            out = out and right and compose(out, right)
        first = table.slice(0, 1)
        return pa.table({"doc": first["doc"], "row": first["row"], "part": pa.array([first["part"][0].as_py() // FAN_IN]), "fragment": [pickle.dumps(out)]})

    def finish(batches):
        for batch in batches:
            found = []
            for f in batch["fragment"]:
                whole = pickle.loads(f.as_py())  # its prefix starts and its groups end with the text
                found.append(whole and join_groups([close(whole.prefix), whole.closed]))
            yield pa.RecordBatch.from_arrays([batch["doc"], *_columns(found)], names)

    doc = docs.schema["doc"].dataType.simpleString()
    keyed = docs.withColumn("row", F.monotonically_increasing_id())
    parts = keyed.mapInArrow(divide, f"doc {doc}, row long, part long, low long, high long, first long, touched string")
    fragments = stored(parts.repartition("row", "part").mapInArrow(read, f"doc {doc}, row long, part long, fragment binary"), "token_fragments")
    last = fragments.agg(F.max("part")).first()[0] or 0
    while last:
        fragments = fragments.groupBy("row", F.floor(F.col("part") / FAN_IN)).applyInArrow(merge, fragments.schema)
        last //= FAN_IN
    return fragments.mapInArrow(finish, schema)


def align_tokens(docs: DataFrame, first: str, second: bytes, text: str = "text") -> DataFrame:
    """Replace ``text`` by the alignment of its tokens.

    ``first`` and ``second`` are tokenizers as :class:`Aligner` takes them.
    New columns are the numbers of tokens ``n_a`` and ``n_b`` and of groups
    ``n_groups``; ``groups``, the ids of each group as ``a1,a2|b1;a3|b2,b3``;
    and ``links``, a packed number for each two tokens that share bytes.
    Columns of ``docs`` with these names are replaced. Null and empty texts, and
    texts that a tokenizer doesn't spell out exactly, have no tokens. Rows may
    repeat and need no id.
    """
    new = T.StructType.fromDDL(ALIGNED)
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in {text.lower(), *new.names}]
    rows = long_rows(docs).select(F.struct(*others, F.lit(0).alias("_filler")).alias("doc"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    schema = T.StructType([rows.schema["doc"], *new])
    tokenizers = docs.sparkSession.sparkContext.broadcast((first, second))
    version = hashlib.sha256(first.encode() + second).hexdigest()

    def run(batches):
        for batch in batches:
            aligner = worker_aligner(version, tokenizers)
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([part["doc"], *_columns(list(aligner.align(part["text"].to_pylist())))], schema.names)

    is_long = F.octet_length("text") > RANGE
    aligned = rows.where(~is_long).mapInArrow(run, schema).union(_align_long(rows.where(is_long), version, tokenizers, schema))
    return aligned.select("doc.*", *new.names).drop("_filler")


def _unpacked(links: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The packed numbers of all rows, without a copy, and where each row starts and ends in them."""
    _, offsets, data = links.buffers()
    if not len(links) or data is None:
        return np.zeros(0, PAIR), np.zeros(len(links) + 1, np.int64)
    edges = np.frombuffer(offsets, np.int32)[links.offset : links.offset + len(links) + 1] // PAIR.itemsize
    return np.frombuffer(data, PAIR, edges[-1])[edges[0] :], edges - edges[0]


def link_strengths(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by figures of how usual they are in the whole table.

    The count of an id pair is the number of links that hold it. ``n_links`` is
    the number of a text's links, ``count_sum`` the sum of their counts, and
    ``n_best`` the number of those whose count is the highest of their second id.
    """
    aligned = long_rows(stored(aligned, "aligned_tokens"))

    def count(batches):
        free_worker()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                pairs, n = np.unique(_unpacked(batch["links"].slice(at, ROWS_AT_ONCE))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    pairs = aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = stored(pairs.withColumn("b", F.col("pair").bitwiseAND(2**32 - 1)), "linked_pairs")
    best = pairs.groupBy("b").agg(F.max("n").alias("best"))
    pairs = stored(pairs.join(best, "b").select("pair", "n", (F.col("n") == F.col("best")).alias("is_best")), "linked_pairs")

    out = aligned.withColumns({c: F.lit(0).cast("long") for c in ("n_links", "n_best", "count_sum")})
    slices = -(-pairs.count() // PAIRS_AT_ONCE)
    for k in range(slices):  # one, unless the table of pairs is very large
        table = pairs.where(F.pmod(F.xxhash64("pair"), F.lit(slices)) == k).toArrow().sort_by("pair")
        out = _add_counts(out if k == 0 else stored(out, "token_links"), table)
    return out.drop("links")


def _add_counts(aligned: DataFrame, table: pa.Table) -> DataFrame:
    """Add what a part of the table of pairs tells about each text's links."""
    shared = aligned.sparkSession.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "n", "is_best")])
    names = aligned.columns

    def add(batches):
        free_worker()
        pairs, counts, is_best = shared.value
        for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE)):
            asked, edges = _unpacked(batch["links"])
            at = np.minimum(np.searchsorted(pairs, asked), len(pairs) - 1)
            held = pairs[at] == asked

            def totals(values, edges=edges):
                sums = np.r_[0, np.cumsum(values, dtype=np.int64)]
                return sums[edges[1:]] - sums[edges[:-1]]

            more = {"n_links": totals(held), "n_best": totals(held & is_best[at]), "count_sum": totals(np.where(held, counts[at], 0))}
            yield pa.RecordBatch.from_arrays([pa.array(batch[c].to_numpy() + more[c]) if c in more else batch[c] for c in names], names)

    return aligned.mapInArrow(add, aligned.schema)
