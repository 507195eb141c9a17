"""Straightforward single-machine versions of the counting rules, for tests.

Each function follows the rules one record at a time, in plain Python, so
the Spark operators can be compared with an independent statement of the
same semantics on small inputs.
"""

from __future__ import annotations

import math
import re
from collections import Counter

_DEC = re.compile(r"[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?)")
_HEX = re.compile(r"([+-]?)0[xX](([0-9a-fA-F]+)\.?([0-9a-fA-F]*)|\.([0-9a-fA-F]+))[pP]([+-]?[0-9]+)[fFdD]?")
_HEXDIGITS = "0123456789abcdefABCDEF"


def jtrim(s: str) -> str:
    """String.trim: drop code points up to U+0020 at both ends."""
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def jdouble(s: str | None) -> float | None:
    """Double.parseDouble, or None where it throws."""
    if s is None:
        return None
    t = jtrim(s)
    if _DEC.fullmatch(t):
        body = t.rstrip("fFdD") if t[-1:] in "fFdD" and "Infinity" not in t else t
        if body.lstrip("+-") == "NaN":
            return math.nan
        if body.lstrip("+-") == "Infinity":
            return -math.inf if body.startswith("-") else math.inf
        return float(body)
    m = _HEX.fullmatch(t)
    if m:
        sign = -1.0 if m.group(1) == "-" else 1.0
        core = t.lstrip("+-").rstrip("fFdD")
        return sign * float.fromhex(core)
    return None


def jint(s: str) -> int | None:
    """Integer.parseInt restricted to ASCII digits, or None."""
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**31) <= v <= 2**31 - 1 else None


def _hex_pair(a: str, b: str) -> int | None:
    """Integer.parseInt(ab, 16) for a two-character escape; None on failure."""
    if a in "+-":
        if b not in _HEXDIGITS:
            return None
        return -int(b, 16) if a == "-" else int(b, 16)
    if a in _HEXDIGITS and b in _HEXDIGITS:
        return int(a + b, 16)
    return None


def jurl_decode(s: str) -> str | None:
    """URLDecoder.decode(s, UTF-8); None where it throws."""
    out: list[str] = []
    i, n = 0, len(s)
    while i < n:
        c = s[i]
        if c == "+":
            out.append(" ")
            i += 1
        elif c == "%":
            buf = bytearray()
            while i + 2 < n and s[i] == "%":
                v = _hex_pair(s[i + 1], s[i + 2])
                if v is None or v < 0:
                    return None
                buf.append(v)
                i += 3
            if i < n and s[i] == "%":
                return None
            out.append(buf.decode("utf-8", errors="replace"))
        else:
            out.append(c)
            i += 1
    return "".join(out)


def fields(value: str) -> list[str]:
    """Java's split on tab with limit -1."""
    return value.split("\t")


def kept_tags(field: str) -> list[str] | None:
    """Kept tags of a user-tag field; None when the record is dropped."""
    if field == "":
        return []
    decoded = jurl_decode(field)
    if decoded is None:
        return None
    tags = []
    for item in decoded.split(","):
        t = jtrim(item).lower()
        if t == "":
            continue
        again = jurl_decode(t)
        t = t if again is None else again
        if t == "":
            continue
        tags.append(t)
    return tags


def country_at(boxes: list[dict], lat: float, lon: float) -> tuple[str, int] | None:
    """The containing box with the nearest centre; lowest ordinal on ties."""
    best, best_d = None, 1.7976931348623157e308
    for b in sorted(boxes, key=lambda r: r["ordinal"]):
        inside = b["min_lat"] <= lat <= b["max_lat"] and b["min_lon"] <= lon <= b["max_lon"]
        if inside:
            dlat = b["centre_lat"] - lat
            dlon = b["centre_lon"] - lon
            d = math.sqrt(dlat * dlat + dlon * dlon)
            if d < best_d:
                best, best_d = b, d
    return (best["country"], best["ordinal"]) if best else None


def placed(value: str, boxes: list[dict]):
    """(photo_id, lon, lat, country, fields) for a located record, else None."""
    f = fields(value)
    if value == "" or len(f) < 12:
        return None
    lon, lat = jdouble(f[10]), jdouble(f[11])
    if lon is None or lat is None:
        return None
    hit = country_at(boxes, lat, lon)
    if hit is None:
        return None
    return f[0], lon, lat, hit[0], f


def tag_counts(values: list[str], boxes: list[dict]) -> Counter:
    """Counter of (country, tag) over raw dump lines."""
    out: Counter = Counter()
    for v in values:
        p = placed(v, boxes)
        if p is None:
            continue
        tags = kept_tags(p[4][8])
        for t in tags or []:
            out[(p[3], t)] += 1
    return out


def top_k(counts: dict, k: int, key=lambda t: t.encode("utf-8")) -> dict:
    """Per group the first k (item, cnt) by count desc, then item order."""
    groups: dict = {}
    for (g, item), c in counts.items():
        groups.setdefault(g, []).append((item, c))
    return {g: sorted(items, key=lambda x: (-x[1], key(x[0])))[:k] for g, items in groups.items()}


def words(line: str) -> list[str]:
    """StringTokenizer's default tokens of a trimmed line."""
    t = jtrim(line)
    if t == "":
        return []
    return [w for w in re.split(r"[ \t\n\r\f]+", t) if w != ""]
