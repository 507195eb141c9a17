"""Reports compared with plain versions that go through the records one at a time."""

import math
import os
import random
import re
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import combinations

import brute
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from geotally.operators import locate, places, search, suggest, vocabulary
from geotally.operators.graph import connected_components
from geotally.plans import queries as q
from geotally.plans import reports
from geotally.plans.jobs import region_photo_counts
from geotally.sources.regions import read_regions


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("folder missing")
    return path


@pytest.fixture(scope="module")
def tables(folder):
    return {n: pq.read_table(os.path.join(folder, f"{n}.parquet")).to_pylist() for n in ("photo_dump", "country_boxes", "corpus_lines")}


def records(dump):
    return [r | {"f": f} for r in dump if len(f := brute.fields(r["value"])) >= 12]


def latest(dump):
    out = {}
    for r in records(dump):
        at = r["arrived_at"], r["source_file"], r["line_no"]
        if r["f"][0] and (r["f"][0] not in out or at > out[r["f"][0]][0]):
            out[r["f"][0]] = at, r["f"]
    return {pid: f for pid, (_, f) in out.items()}


def point(f):
    lon, lat = brute.jdouble(f[10]), brute.jdouble(f[11])
    return None if lon is None or lat is None else (lon, lat)


def country(f, boxes):
    hit = point(f) and brute.country_at(boxes, point(f)[1], point(f)[0])
    return hit and hit[0]


def comparable(found):
    """Sorted rows with rounded numbers; NaN equals itself."""
    return sorted((tuple(("NaN" if math.isnan(v) else round(v, 5)) if isinstance(v, float) else v for v in r) for r in found), key=repr)


def rows(df):
    return comparable(df.collect())


def same(df, want):
    assert rows(df) == comparable(want)
    assert want


def test_photo_places(spark, folder, tables):
    cells = defaultdict(list)
    for f in latest(tables["photo_dump"]).values():
        p = point(f)
        if p and -180 <= p[0] <= 180 and -90 <= p[1] <= 90:
            cells[math.floor(p[0] * 16), math.floor(p[1] * 16)].append(f)
    busy = {c for c, fs in cells.items() if len({f[1] for f in fs}) >= 5}
    want = []
    while busy:
        place, edge = [], [busy.pop()]
        while edge:
            x, y = edge.pop()
            place.append((x, y))
            near = {(x + a, y + b) for a in (-1, 0, 1) for b in (-1, 0, 1)} & busy
            busy -= near
            edge += near
        fs = [f for c in place for f in cells[c]]
        tags = Counter(t for f in fs for t in set(brute.kept_tags(f[8]) or []))
        want.append((*min(place), len(place), len(fs), len({f[1] for f in fs}), min(tags, key=lambda t: (-tags[t], t), default=None)))
    same(reports.photo_places(spark, folder), want)


def test_region_travel_flows(spark, folder, tables):
    trips = defaultdict(list)
    for pid, f in latest(tables["photo_dump"]).items():
        c = country(f, tables["country_boxes"])
        try:
            taken = datetime.fromisoformat(f[3]) if re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?", f[3]) else None
        except ValueError:
            taken = None
        if c and f[1] and taken:
            trips[f[1]].append((taken, pid, c))
    moves = Counter((a[2], b[2], user) for user, ps in trips.items() for a, b in zip(sorted(ps), sorted(ps)[1:], strict=False) if a[2] != b[2])
    pairs = {(a, b) for a, b, _ in moves}
    same(reports.region_travel_flows(spark, folder), [(a, b, sum(n for k, n in moves.items() if k[:2] == (a, b)), sum(k[:2] == (a, b) for k in moves)) for a, b in pairs])


def test_tags_together_and_lost_photos(spark, folder, tables):
    boxes = tables["country_boxes"]
    found = [(r, brute.kept_tags(r["f"][8]) or [], country(r["f"], boxes)) for r in records(tables["photo_dump"])]
    pairs = Counter((c, *p) for _, tags, c in found if c for p in combinations(sorted(set(tags)), 2))
    same(reports.tag_cooccurrence_by_region(spark, folder), [(*k, n) for k, n in pairs.items()])

    r_c = Counter(c for _, tags, c in found if c and tags)
    n_ct = Counter((c, t) for _, tags, c in found if c for t in tags)
    n_c = Counter()
    for (c, _), n in n_ct.items():
        n_c[c] += n
    known = {t for _, t in n_ct}
    want = []
    for r, tags, _ in found:
        if tags and point(r["f"]) is None:
            seen = [t for t in tags if t in known]
            scores = {c: round(math.log(r_c[c] + 1) + sum(math.log((n_ct[c, t] + 1) / (n_c[c] + len(known))) for t in seen), 6) for c in r_c}
            best = min(scores, key=lambda c: (-scores[c], c)) if seen else None
            want.append((r["source_file"], r["line_no"], r["f"][0], best, scores.get(best)))
    same(reports.locate_photos_by_tags(spark, folder), want)


def distinctive(counts, k=10):
    groups = {g for g, _ in counts}
    spread = Counter(i for _, i in counts)
    out = []
    for g in groups:
        scored = [(-round(n * math.log(len(groups) / spread[i]), 6), i, n) for (h, i), n in counts.items() if h == g]
        out += [(g, i, n, spread[i], -s + 0.0, rank) for rank, (s, i, n) in enumerate(sorted(scored)[:k], start=1)]
    return out


def test_what_sets_regions_and_files_apart(spark, folder, tables):
    counts = brute.tag_counts([r["value"] for r in tables["photo_dump"]], tables["country_boxes"])
    same(reports.distinctive_tags_by_country(spark, folder), distinctive(counts))
    words = Counter((r["source_file"], w) for r in tables["corpus_lines"] for w in brute.words(r["value"]))
    same(reports.keywords_by_file(spark, folder), distinctive(words))

    vectors = defaultdict(dict)
    for (c, t), n in counts.items():
        vectors[c][t] = n
    norm = {c: math.sqrt(sum(n * n for n in v.values())) for c, v in vectors.items()}
    pairs = [(a, b, vectors[a].keys() & vectors[b].keys()) for a, b in combinations(sorted(vectors), 2)]
    same(reports.country_tag_similarity(spark, folder), [(a, b, len(s), sum(vectors[a][t] * vectors[b][t] for t in s) / norm[a] / norm[b]) for a, b, s in pairs if s])

    stored = {(r.country, r.tag): r.cnt for r in q.merge_count_shards(spark, folder).collect()}
    same(reports.reconcile_stored_counts(spark, folder), [(*k, stored.get(k, 0), counts[k], counts[k] - stored.get(k, 0)) for k in stored.keys() | counts.keys() if stored.get(k, 0) != counts[k]])


def test_components_of_chains_and_random_graphs(spark):
    rng = random.Random(8)
    chain = rng.sample(range(10_000, 13_000), 3000)
    links = [*zip(chain, chain[1:], strict=False), *[(rng.randrange(300), rng.randrange(300)) for _ in range(170)], (400, 400)]
    label = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in [*links, *reversed(links)]:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == label and len(got) == len(label)
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_events_are_bursts_of_several_users(spark):
    """Made-up photos: a festival over two days and cells, one busy user, and a tag used every day."""
    photos = [(f"u{i}", ["fest", "music"], 2.01 + 0.06 * (i % 2), 48.01, date(2015, 1, 10 + i % 2)) for i in range(12)]
    photos += [("u1", ["selfie"], 2.01, 48.01, date(2015, 1, 20))] * 30
    photos += [(f"u{i}", ["paris"], 2.01, 48.01, date(2015, 1, day)) for day in range(1, 29) for i in range(4)]
    photos += [("u1", None, 2.0, 48.0, date(2015, 1, 5)), ("u2", ["fest"], float("nan"), 48.0, date(2015, 1, 10)), ("u3", ["fest"], 2.01, 48.01, None)]
    got = places.photo_events(spark.createDataFrame(photos, "user string, tags array<string>, lon double, lat double, day date"))
    found = {(r.tag, r.first_day, r.last_day, r.cells, r.photos, r.users) for r in got.collect()}
    assert found == {(t, date(2015, 1, 10), date(2015, 1, 11), 2, 12, 12) for t in ("fest", "music")}


def test_pairs_of_records_with_very_many_items(spark):
    many = [f"t{i:04d}" for i in range(vocabulary.BLOCK * 5 + 3)]
    data = [("a", many), ("a", many[:2] * 2), ("b", ["x"]), ("b", None), ("b", [])]
    got = vocabulary.item_pairs(spark.createDataFrame(data, "g string, items array<string>"), "g", "items")
    assert got.count() == len(many) * (len(many) - 1) // 2
    assert [tuple(r) for r in got.where("records > 1").collect()] == [("a", "t0000", "t0001", 2)]


def test_region_text_file(spark, scratch_dir):
    lines = ["code\tbox", "", "BB\t0\t0\t9\t9\t1\t1", "AA\t0\t0\t9.5\t9\t8\t8.25", "# note", "BB\t50\t50\t60\t60\t55\t55"]
    path = os.path.join(scratch_dir, "regions.tsv")
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write("\r\n".join(lines))
    regions = read_regions(spark, path)
    assert [tuple(r)[:4] for r in regions.orderBy("ordinal").collect()] == [(0, "AA", 0.0, 0.0), (1, "BB", 0.0, 0.0), (2, "BB", 50.0, 50.0)]
    photo = "\t".join([*["1"] * 10, "7", "8"])
    counted = region_photo_counts(spark.createDataFrame([(photo,), (photo,), ("short",)], "value string"), regions)
    assert rows(counted) == [(0, "AA", 2), (1, "BB", 0), (2, "BB", 0)]
    for bad in ("CC\t1\t2\t3\t4\t5", "CC\t1\t2\t3\t4\t5\tx", "CC\t1\t2\t3\t4\t5\t6\t7", "CCC"):
        with open(path, "w", encoding="utf-8") as file:
            file.write("\n".join([*lines, bad]))
        with pytest.raises(PySparkException, match="region line 7"):
            read_regions(spark, path).collect()


def test_photos_are_placed_with_a_region_file_that_has_a_header(spark, scratch_dir):
    path = os.path.join(scratch_dir, "regions.tsv")
    with open(path, "w", encoding="utf-8") as file:
        file.write("code\tbox and centre in degrees\nAA\t0\t0\t9\t9\t1\t1\n")
    photo = "\t".join([*["1"] * 10, "7", "8"])
    assert rows(region_photo_counts(spark.createDataFrame([(photo,)], "value string"), read_regions(spark, path))) == [(0, "AA", 1)]


def decoded(text):
    return None if not text else text if brute.jurl_decode(text) is None else brute.jurl_decode(text)


def taken(text):
    try:
        return datetime.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?", text or "") else None
    except ValueError:
        return None


def test_photo_catalog(spark, folder, tables, scratch_dir):
    want = []
    for pid, f in latest(tables["photo_dump"]).items():
        f = f + [None] * (23 - len(f))
        up = datetime.fromtimestamp(int(f[4])) if re.fullmatch("[0-9]+", f[4]) and int(f[4]) < 253402300800 else None
        accuracy = int(f[12]) if re.fullmatch("[0-9]+", f[12] or "") else None
        rest = [f[13] or None, f[15] or None, {"0": False, "1": True}.get(f[22])]
        want.append((pid, f[1] or None, decoded(f[2]), taken(f[3]), up, *map(decoded, f[5:8]), brute.kept_tags(f[8]) or [], *(point(f) or (None, None)), country(f, tables["country_boxes"]), accuracy, *rest))
    same(reports.photo_catalog(spark, folder, os.path.join(scratch_dir, "catalog")), want)


def test_user_trips_and_credits(spark, folder, tables):
    users, credits, names = defaultdict(list), defaultdict(Counter), {}
    newest = {r["f"][0]: (r["arrived_at"], r["source_file"], r["line_no"]) for r in sorted(records(tables["photo_dump"]), key=lambda r: (r["arrived_at"], r["source_file"], r["line_no"]))}
    for pid, f in latest(tables["photo_dump"]).items():
        f = f + [""] * (23 - len(f))
        credits[f[1], f[15], f[16]][f[22]] += 1
        names[f[1]] = max(names.get(f[1], (newest[pid], f[2])), (newest[pid], f[2]))
        if f[1] and taken(f[3]):
            users[f[1]].append((taken(f[3]), pid, country(f, tables["country_boxes"])))
    trips = []
    for user, photos in users.items():
        for at, _, c in sorted(photos, key=lambda p: p[:2]):
            if not trips or trips[-1][0] != user or (at - trips[-1][2]).total_seconds() > 86400:
                trips.append([user, at, at, 0, []])
            trips[-1][2] = at
            trips[-1][3] += 1
            if c and trips[-1][4][-1:] != [c]:
                trips[-1][4].append(c)
    same(reports.user_trips(spark, folder), trips)
    same(reports.photo_credits(spark, folder), [(*k, decoded(names[k[0]][1]) or "", n["0"], n["1"]) for k, n in credits.items()])


def test_corpus_phrases(spark, folder, tables):
    pairs = defaultdict(Counter)
    for r in tables["corpus_lines"]:
        parts, found = r["source_file"].split("/"), brute.words(r["value"])
        pairs[parts[1] if len(parts) > 2 else None].update(zip(found, found[1:], strict=False))
    want = []
    for genre, counts in pairs.items():
        n, a, b = sum(counts.values()), Counter(), Counter()
        for (x, y), c in counts.items():
            a[x] += c
            b[y] += c
        scored = []
        for (x, y), c in counts.items():
            if c * n > a[x] * b[y]:
                cells = [(c, a[x] * b[y]), (a[x] - c, a[x] * (n - b[y])), (b[y] - c, (n - a[x]) * b[y]), (n - a[x] - b[y] + c, (n - a[x]) * (n - b[y]))]
                scored.append((-round(2 * sum(o * math.log(o * n / e) for o, e in cells if o), 3), x, y, c))
        want += [(genre, rank, x, y, c, -s) for rank, (s, x, y, c) in enumerate(sorted(scored)[:10], start=1)]
    same(reports.corpus_phrases(spark, folder), want)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_locating_by_tags_broadcasts_no_table_that_grows_with_the_records(spark):
    training = spark.createDataFrame([("AA", ["x", "y"]), ("AA", ["x"]), ("BB", ["z"])], "country string, tags array<string>")
    lost = spark.createDataFrame([(1, ["x"]), (2, ["z", "z"]), (3, ["unseen"]), (4, [])], "id int, tags array<string>")
    located = locate.locate_by_tags(training, lost)
    assert "Broadcast" not in plan_of(located)
    assert {r["id"]: r["country"] for r in located.collect()} == {1: "AA", 2: "BB", 3: None, 4: None}


def test_suggesting_tags_moves_one_row_for_each_trait(spark, scratch_dir):
    photos = spark.createDataFrame([(1, ["a", "b"], "u", "AA"), (2, ["a", "b", "c"], "v", "AA"), (3, ["a"], "v", None)], "id int, tags array<string>, user string, country string")
    suggest.learn_tags(photos, f"{scratch_dir}/learned")
    suggested = suggest.suggest_tags(spark, f"{scratch_dir}/learned", photos, "id", k=1)
    assert plan_of(suggested).count("Generate explode") == 1
    assert {r["id"]: r["suggestions"] for r in suggested.collect()} == {1: ["c"], 2: [], 3: ["b"]}


def test_word_index_is_the_same_however_its_texts_are_dealt(spark, monkeypatch):
    docs = spark.createDataFrame([(f"{i}", ["the Cat", "the hat " * (i % 3), None]) for i in range(9)] + [("x", ["--"])], "id string, texts array<string>")
    indexes = []
    for texts, share in ((20_000, 1000), (2, 1)):
        monkeypatch.setattr(search, "TEXTS_AT_ONCE", texts)
        monkeypatch.setattr(search, "COMMON_SHARE", share)
        indexes.append(sorted(map(tuple, search.build_index(docs, "id", "texts").collect())))
    assert indexes[0] == indexes[1]
    assert [r[1:3] for r in indexes[0] if r[0] == "the"] == [(f"{i}", 1 + i % 3) for i in range(9)]
