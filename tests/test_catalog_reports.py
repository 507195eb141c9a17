"""Spelling merge, gazetteer, search index and tag suggestions against plain versions."""

import math
import os
import statistics
import unicodedata
from collections import Counter, defaultdict

import brute
import pyarrow.parquet as pq
import pytest
from test_reports import country, decoded, latest, point, records, same

from geotally.operators import places, search, suggest, vocabulary
from geotally.plans import reports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("folder missing")
    return path


@pytest.fixture(scope="module")
def dump(folder):
    return pq.read_table(os.path.join(folder, "photo_dump.parquet")).to_pylist()


def form(tag):
    folded = unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", tag).casefold())
    return "".join(c for c in folded if c not in "-_" and (not c.isspace() or "\x1c" <= c <= "\x1f")) or tag


def merged(counts):
    """Rows ``(country, tag, cnt, spellings)`` from counts by ``(country, tag)``."""
    total, forms, out = Counter(), defaultdict(set), defaultdict(list)
    for (_, tag), n in counts.items():
        total[tag] += n
        forms[form(tag)].add(tag)
    for (c, tag), n in counts.items():
        out[c, min(forms[form(tag)], key=lambda t: (-total[t], t.encode()))].append(n)
    return [(*k, sum(ns), len(ns)) for k, ns in out.items()]


def test_merge_tag_spellings(spark, folder, dump, scratch_dir):
    boxes = pq.read_table(os.path.join(folder, "country_boxes.parquet")).to_pylist()
    counts = Counter((c, t) for r in records(dump) if (c := country(r["f"], boxes)) for t in brute.kept_tags(r["f"][8]) or [])
    spellings = os.path.join(scratch_dir, "spellings")
    same(reports.merge_tag_spellings(spark, folder, spellings), merged(counts))
    assert {r.spelling for r in spark.read.parquet(spellings).collect()} == {t for _, t in counts}


def test_spellings_of_one_tag(spark):
    tags = ["new york", "newyork", "New-York", "ＮＥＷ＿ＹＯＲＫ", "new york", "straße", "STRASSE", "café", "cafe", "-", "_", "- ", "a.b", "ab", "a\x1cb", "ﬁn", "fin"]
    counts = {(c, t): 1 + i * (c == "A") for i, t in enumerate(tags) for c in "AB" if (i + ord(c)) % 3}
    table = spark.createDataFrame([(*k, n) for k, n in counts.items()], "country string, tag string, cnt long")
    same(vocabulary.merge_spellings(table, "country", "tag"), merged(counts))


def test_tag_gazetteer(spark, folder, dump):
    at = defaultdict(list)
    for f in latest(dump).values():
        p = point(f)
        if p and -180 <= p[0] <= 180 and -90 <= p[1] <= 90:
            for tag in set(brute.kept_tags(f[8]) or []):
                at[tag].append((*p, f[1] or None))
    want = []
    for tag, ps in at.items():
        lon, lat = (statistics.median(p[i] for p in ps) for i in (0, 1))
        want.append((tag, len(ps), len({p[2] for p in ps} - {None}), lon, lat, statistics.median(math.hypot(p[0] - lon, p[1] - lat) for p in ps)))
    same(reports.tag_gazetteer(spark, folder), want)


def test_exact_medians(spark):
    groups = {"one": [5.0], "two far apart": [-170.0, 170.0], "ties": [1.0] * 7 + [2.0] * 7, "near": [i / 1000 for i in range(101)], "even": [0.001, 0.002, -3.0, 9.0]}
    table = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v double")
    same(places.exact_medians(table, ["g"], "v"), [(g, statistics.median(vs)) for g, vs in groups.items()])


def words(text):
    return "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in text.lower()).split(" ")


def test_photo_search_index(spark, folder, dump, scratch_dir):
    found = {}
    for pid, f in latest(dump).items():
        texts = [decoded(f[6]), decoded(f[7]), *(brute.kept_tags(f[8]) or [])]
        found[pid] = Counter(w for t in texts if t for w in words(t) if w)
    found = {pid: c for pid, c in found.items() if c}
    df = Counter(w for c in found.values() for w in c)
    n, avg = len(found), sum(c.total() for c in found.values()) / len(found)
    want = [
        (w, pid, hits, math.log(1 + (n - df[w] + 0.5) / (df[w] + 0.5)) * hits * 2.2 / (hits + 1.2 * (0.25 + 0.75 * c.total() / avg)))
        for pid, c in found.items() for w, hits in c.items()
    ]
    index = os.path.join(scratch_dir, "index")
    same(reports.photo_search_index(spark, folder, index), want)
    a, b = [w for w, _ in df.most_common(2)]
    scores = defaultdict(float)
    for w, pid, _, relevance in want:
        if w in (a, b):
            scores[pid] += relevance
    best = [round(s, 4) for s in sorted(scores.values(), reverse=True)[:10]]
    assert [round(r.relevance, 4) for r in search.search(spark, index, "photo_id", f"{a.upper()}, {b}!").collect()] == best


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_suggest_tags(spark, data_root, folder, scratch_dir):
    """Suggestions follow the rules and, with enough photos, find more held-back tags than the commonest tags do."""
    folder = os.path.join(data_root, folder)
    if not os.path.isdir(folder):
        pytest.skip("folder missing")
    dump = pq.read_table(os.path.join(folder, "photo_dump.parquet")).to_pylist()
    photos = {}
    for pid, f in latest(dump).items():
        tags = brute.kept_tags(f[8]) or []
        if len(set(tags)) > 1:
            photos[pid] = tags[-1], set(tags) - {tags[-1]}
    used = Counter(t for _, seen in photos.values() for t in seen)
    order = sorted(used, key=lambda t: (-used[t], t.encode()))
    learned = os.path.join(scratch_dir, "learned")
    got = {r.photo_id: r for r in reports.suggest_tags(spark, folder, learned).collect()}
    assert got.keys() == photos.keys()
    hits = usual = 0
    for pid, (hidden, seen) in photos.items():
        found = got[pid].suggestions
        assert got[pid].hidden_tag == hidden
        assert len(set(found)) == len(found) == min(10, len(used.keys() - seen))
        assert set(found) <= used.keys() - seen
        hits += hidden in found
        usual += hidden in [t for t in order[: 10 + len(seen)] if t not in seen][:10]
    if len(photos) >= 10_000:
        assert hits >= 1.2 * usual
    new = spark.createDataFrame([("x", [order[0]], None, None), ("y", [], None, None), ("z", ["never seen"], "nobody", "??")], "id string, tags array<string>, user string, country string")
    further = {r.id: r.suggestions for r in suggest.suggest_tags(spark, learned, new, "id").collect()}
    assert further["y"] == further["z"] == order[:10]
    assert order[0] not in further["x"] and len(further["x"]) == min(10, len(order) - 1)
