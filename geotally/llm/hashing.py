"""Vectorised 64-bit hashes of byte ranges, words and word shingles.

A batch of strings is one byte buffer plus offsets, as Arrow keeps it. One
running sum over the buffer, ``S[i] = sum(T[byte_j] * B**j for j < i)`` modulo
2**64, gives the hash of any byte range as ``(S[end] - S[start]) * B**-start``,
so ranges with equal bytes have equal hashes wherever they stand. ``T`` maps
bytes to fixed random numbers. Two given different short ranges agree with a
chance of about 2**-64. That does not hold for long ones: some pairs of ranges of
about 1,000 bytes agree for every ``B`` and ``T``. Long words are therefore
hashed with BLAKE2.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)
#: Text handled at once, in bytes; working arrays take about 50 times this.
CHUNK_BYTES = 1 << 20
#: Longest word, in bytes, that is hashed by running sums.
LONG_WORD = 64

_random = np.random.Generator(np.random.PCG64(20240229))
BYTE_CODES = _random.integers(1, 2**64, 256, dtype=np.uint64)
#: The same with A-Z coded as a-z.
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]
SHINGLE_CODES = _random.integers(1, 2**64, 64, dtype=np.uint64) | np.uint64(1)

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, *range(9, 14)]] = True

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64; kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.empty(max(n, CHUNK_BYTES * 5 // 4), dtype=np.uint64)
        have[0], filled = 1, 1
        while filled < len(have):
            step = min(filled, len(have) - filled)
            have[filled : filled + step] = have[:step] * np.uint64(pow(base, filled, 1 << 64))
            filled += step
        _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def prefix_sums(data: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """``S`` of the module docstring; one longer than ``data``."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * powers(BASE, len(data)), out=out[1:])
    return out


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges ``[starts, ends)``; ranges must not be longer than the buffer."""
    return (sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(sums))[starts]


def text_chunks(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into ``(first row, bytes, offsets)`` of about CHUNK_BYTES each.

    A null counts as an empty text. A single longer text is one chunk.
    """
    first = 0
    for part in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        part = part.cast(pa.large_binary()).fill_null(b"")
        if not len(part):
            continue
        _, offsets, values = part.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(values, dtype=np.uint8) if values is not None else np.zeros(0, np.uint8)
        row = 0
        while row < len(part):
            end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
            end = min(max(end, row + 1), len(part))
            yield first + row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
            row = end
        first += len(part)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word with A-Z folded to a-z, and the offsets of each text's words.

    Words are maximal runs of bytes other than space, tab, LF, VT, FF and CR.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~IS_SPACE[data]
    starting = inside[1:-1] & ~inside[:-2]
    ending = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    starting[edges] = inside[1:-1][edges]
    ending[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(starting), np.flatnonzero(ending) + 1
    sums = prefix_sums(data, FOLDED_CODES)
    hashes = mix(range_hashes(sums, starts, ends))
    for at in np.flatnonzero(ends - starts > LONG_WORD).tolist():
        word = data[starts[at] : ends[at]].tobytes().lower()  # folds A-Z only
        hashes[at] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array | pa.ChunkedArray, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct ``size``-word shingles as sorted 64-bit hashes.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    for _, data, offsets in text_chunks(column):
        words, at = word_hashes(data, offsets)
        shingles = np.zeros(max(len(words) - size + 1, 0), dtype=np.uint64)
        for k in range(size):
            shingles += words[k : k + len(shingles)] * SHINGLE_CODES[k]
        shingles = mix(shingles)
        for start, end in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            if end - start >= size:
                yield np.unique(shingles[start : end - size + 1])
            elif end > start:
                short = (words[start:end] * SHINGLE_CODES[: end - start]).sum(dtype=np.uint64)
                yield mix(np.array([short + np.uint64(end - start)]))
            else:
                yield words[:0]
