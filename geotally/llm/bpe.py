"""Byte-pair encoding of whole texts over a trie of their distinct words.

A sequence of tokens is the encoding of its text exactly when each token and
each pair of neighbours is the encoding of its own text. So the encoding of a
word's prefix is its last token plus the encoding of the prefix before it, and
words that share a prefix share that work: one depth-first walk over the trie
of a batch's distinct words gives every node its last token once.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from geotally.llm.frames import kept_by_worker, with_columns

SPACES = r"\t-\r \x85\xa0  -     　"
#: Control characters that str.split() takes for white space and the tokenizer doesn't.
SEPARATORS = regex.compile(r"[\x1c-\x1f]")
#: How lower-case text of the characters in LATIN is cut; other text is left to the library.
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
#: Printable ASCII and the letters of Latin-1, whose lower case is the same in every version of Unicode.
LATIN = re.compile("[ -~À-ÖØ-öø-ÿ]+")
WORD_END = "</w>"
#: Stands before the first token of a word; no token has this id.
NO_TOKEN = (1 << 31) - 1
#: Distinct words whose encoding a task keeps, about 100 MB in all; then it starts anew.
KEPT_WORDS = 200_000
#: Pairs of tokens that a task remembers, each about 100 bytes.
KEPT_JOINS = 500_000
TEXTS_AT_ONCE = 500


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class WordBpe:
    """Encoder for a vocabulary whose words end in ``</w>``; from a tokenizer's JSON text."""

    def __init__(self, spec: str):
        tokenizer = Tokenizer.from_str(spec)
        self.normalizer, self.pre_tokenizer = tokenizer.normalizer, tokenizer.pre_tokenizer
        spec = json.loads(spec)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {tuple(m): rank for rank, m in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.longest: dict[str, int] = {}  # token length by the token's last three letters, and the word end if it has one
        for token in self.ids:
            letters = token.removesuffix(WORD_END)
            tail = letters[-3:] + token[len(letters) :]
            self.longest[tail] = max(self.longest.get(tail, 0), len(letters))
        self.tokens = {i: t for t, i in self.ids.items()}
        self.lengths = {i: len(t.removesuffix(WORD_END)) for i, t in self.tokens.items()}
        self.letters = {b: "".join(byte_letters()[x] for x in chr(b).encode()) for b in range(192, 256)}
        self.joins: dict[int, bool] = {}  # by the ids of both tokens, packed
        self.words: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}

    def merged(self, symbols: list[str]) -> list[str]:
        """Apply the merges to symbols, best rank first, then leftmost."""
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)))
            if rank == len(self.ranks):
                break
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def stands(self, before: str, token: str) -> bool:
        """True if ``before`` (may be empty) and ``token`` encode to just themselves."""
        letters = [*before, *token.removesuffix(WORD_END)]
        if token.endswith(WORD_END):
            letters[-1] += WORD_END
        return self.merged(letters) == ([before, token] if before else [token])

    def last_token(self, path: str, lasts: list[int], end: str = "") -> int:
        """The last token of the encoding of ``path + end``; ``lasts`` has those of the shorter prefixes."""
        find, joins = self.ids.get, self.joins
        for start in range(max(0, len(path) - self.longest.get(path[-3:] + end, 2)), len(path)):
            token = find(path[start:] + end)
            if token is not None:
                pair = lasts[start] << 32 | token
                stands = joins.get(pair)
                if stands is None:
                    stands = joins[pair] = self.stands(self.tokens[lasts[start]] if start else "", self.tokens[token])
                if stands:
                    return token
        raise ValueError(f"the vocabulary cannot encode {path!r}")

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Token ids of distinct words given in byte letters.

        In sorted order, words follow the depth-first walk of their trie: what
        a word shares with the one before it is the path down to their common
        node, whose last tokens are still at hand.
        """
        lengths = self.lengths
        before, lasts = "", [NO_TOKEN]  # the last token of each prefix of the path
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word, strict=False):
                if a != b:
                    break
                shared += 1
            del lasts[shared + 1 :]
            for depth in range(len(lasts), len(word)):
                lasts.append(self.last_token(word[:depth], lasts))
            token = self.last_token(word, lasts, WORD_END)
            out, at = [token], len(word) - lengths[token]
            while at:
                out.append(lasts[at])
                at -= lengths[lasts[at]]
            yield word, struct.pack(f"<{len(out)}I", *out[::-1])
            before = word

    def learn(self, chunks: set[str]) -> None:
        """Encode chunks of text without white space that aren't known yet."""
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        if len(self.joins) > KEPT_JOINS:
            self.joins.clear()
        words, pieces, latin = self.words, {}, LATIN.fullmatch
        for chunk in chunks - self.known.keys():
            if latin(chunk):
                found = PIECES.findall(chunk.lower())
                pieces[chunk] = found if chunk.isascii() else [p.translate(self.letters) for p in found]
            else:
                # The library's own rules, as letters and case depend on its version of Unicode.
                pieces[chunk] = [p for p, _ in self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(chunk))]
        words.update(self.encode_words({p for ps in pieces.values() for p in ps} - words.keys()))
        for chunk, ps in pieces.items():
            self.known[chunk] = b"".join([words[p] for p in ps])

    def split(self, text: str) -> list[str]:
        """Chunks between white space; special tokens are chunks of their own."""
        if self.special and any(t in text for t in self.special):
            at, out = 0, []
            for found in self.special_pattern.finditer(text):
                out += [*self.split(text[at : found.start()]), found[0]]
                at = found.end()
            return out + text[at:].split() if not SEPARATORS.search(text) else out + self.split(text[at:])
        return regex.findall(rf"[^{SPACES}]+", text) if SEPARATORS.search(text) else text.split()

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            split = [self.split(t or "") for t in texts[first : first + TEXTS_AT_ONCE]]
            self.learn(set().union(*split) - self.special.keys())
            self.known |= {t: np.array([i], dtype="<u4").tobytes() for t, i in self.special.items()}
            for chunks in split:
                yield b"".join(map(self.known.__getitem__, chunks))


def worker_encoder(spec: str) -> WordBpe:
    """The encoder of this Python worker, which keeps what it knows for the tasks that follow."""
    return kept_by_worker(spec, lambda: WordBpe(spec))


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer's JSON text; by default ``word_bpe_49k.json`` in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``token_ids``: the text's ids, each 4 bytes, little-endian.

    ``tokenizer`` is the JSON text of a word-end BPE tokenizer; a vocabulary is
    a few MB and goes to every executor. Null and empty texts have no ids. The
    text stays unless ``keep_text`` is false.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches):
        bpe = worker_encoder(spec.value)
        for (texts,) in batches:
            yield [pa.array(bpe.encode(texts.to_pylist()), pa.binary())]

    return with_columns(docs, [text], [T.StructField("token_ids", T.BinaryType())], run, () if keep_text else (text,))


def decode_texts(encoded: DataFrame, tokenizer: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the tokens joined by spaces, word ends written out."""
    spec = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches):
        read = json.loads(spec.value)
        tokens = {i: t for t, i in read["model"]["vocab"].items()} | {t["id"]: t["content"] for t in read["added_tokens"]}
        for (column,) in batches:
            yield [pa.array([" ".join(map(tokens.__getitem__, np.frombuffer(x.as_py() or b"", dtype="<u4").tolist())) for x in column], pa.string())]

    return with_columns(encoded, [ids], [T.StructField("decoded", T.StringType())], run)
