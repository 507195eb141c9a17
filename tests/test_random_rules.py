"""Randomised comparisons of the scalar rules with the record-at-a-time rules.

Thousands of generated strings are checked in one Spark job each, over
alphabets chosen to hit escapes, signs, separators and special letters.
"""

import math
import random


import brute
from geotally.functions.parse import java_double
from geotally.functions.tags import tag_array
from geotally.sources.counts import split_count_lines

TAG_ALPHABET = ["%", "%", "2", "5", "C", "c", "A", "a", "F", "f", "z", "0", "+", "-", ",", ",", " ", "\t", "\x01", "é", "İ", "Σ", "x"]
NUM_ALPHABET = ["0", "1", "9", ".", ".", "e", "E", "-", "+", "d", "f", "x", "p", "N", "a", "I", "n", " ", "\t", ",", "_"]
NUM_WORDS = ["NaN", "Infinity", "inf", "nan", "0x1.8p1", "1e5", "-0.0", ".5", "5."]


def _strings(rng, alphabet, n, max_len, words=()):
    out = []
    for _ in range(n):
        parts = [rng.choice(alphabet) for _ in range(rng.randint(0, max_len))]
        if words and rng.random() < 0.3:
            parts.insert(rng.randint(0, len(parts)), rng.choice(words))
        out.append("".join(parts))
    return out


def test_tag_decoding_on_random_fields(spark):
    fields = _strings(random.Random(11), TAG_ALPHABET, 3000, 14)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(fields)], "i int, v string")
    got = {r.i: r.t for r in df.select("i", tag_array("v").alias("t")).collect()}
    for i, v in enumerate(fields):
        want = brute.kept_tags(v)
        if v == "" or want is None:
            assert got[i] is None, repr(v)
        else:
            assert list(got[i]) == want, repr(v)


def test_double_parsing_on_random_strings(spark):
    values = _strings(random.Random(12), NUM_ALPHABET, 3000, 8, NUM_WORDS)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.d for r in df.select("i", java_double("v").alias("d")).collect()}
    for i, v in enumerate(values):
        want = brute.jdouble(v)
        if want is None:
            assert got[i] is None, repr(v)
        elif math.isnan(want):
            assert got[i] is not None and math.isnan(got[i]), repr(v)
        else:
            assert got[i] == want, repr(v)


def test_stored_count_parsing_on_random_lines(spark):
    alphabet = ["F", "R", ":", ":", "\t", "\t", " ", "1", "2", "-", "+", "x", ".", "9"]
    lines = _strings(random.Random(13), alphabet, 3000, 12)
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "source_file string, line_no bigint, value string")
    good, bad = split_count_lines(df)
    got = {r.line_no: (r.country, r.tag, r.cnt) for r in good.collect()}
    rejected = {r.line_no for r in bad.collect()}
    for i, v in enumerate(lines):
        t = brute.jtrim(v)
        want = None
        if t and "\t" in t:
            left, count = t[: t.rindex("\t")], brute.jtrim(t[t.rindex("\t") + 1 :])
            n = brute.jint(count)
            if ":" in left and n is not None:
                want = (left[: left.index(":")], left[left.index(":") + 1 :], n)
        if want is None:
            assert i in rejected and i not in got, repr(v)
        else:
            assert got.get(i) == want and i not in rejected, repr(v)


def test_region_lookup_on_random_boxes(spark):
    from geotally.operators.geo import assign_country

    rng = random.Random(14)
    boxes = []
    for o in range(60):
        kind = rng.random()
        x0, y0 = rng.uniform(-400, 400), rng.uniform(-200, 200)
        if kind < 0.1:
            x1, y1 = x0, y0  # a single point
        elif kind < 0.2:
            x1, y1 = x0 - rng.uniform(1, 50), y0 + rng.uniform(1, 50)  # inverted in longitude
        elif kind < 0.3:
            x0, x1, y0, y1 = -1000.0, 1000.0, y0, y0 + rng.uniform(1, 30)  # wider than the grid
        else:
            x1, y1 = x0 + rng.uniform(0, 90), y0 + rng.uniform(0, 60)
        cx, cy = (x0 + x1) / 2 + rng.choice([0, 0, 3.5]), (y0 + y1) / 2
        boxes.append((o, f"C{o:02d}", float(x0), float(y0), float(x1), float(y1), float(cx), float(cy)))
    # Exact duplicates of one box, so ties go to the lower ordinal.
    boxes.append((60, "DUP", *boxes[45][2:]))
    cols = "ordinal bigint, country string, min_lon double, min_lat double, max_lon double, max_lat double, centre_lon double, centre_lat double"
    pts = [(i, rng.uniform(-500, 500), rng.uniform(-250, 250)) for i in range(3000)]
    pts += [(3000 + i, b[2], b[3]) for i, b in enumerate(boxes)]
    pts += [(4000, math.nan, 1.0), (4001, 1.0, math.inf), (4002, -math.inf, 0.0)]
    df = spark.createDataFrame(pts, "id int, lon double, lat double")
    got = {r.id: (r.country, r.ordinal) for r in assign_country(df, spark.createDataFrame(boxes, cols)).collect()}
    keys = ["ordinal", "country", "min_lon", "min_lat", "max_lon", "max_lat", "centre_lon", "centre_lat"]
    dicts = [dict(zip(keys, b)) for b in boxes]
    for i, lon, lat in pts:
        hit = brute.country_at(dicts, lat, lon)
        assert got[i] == (hit if hit else (None, None)), (lon, lat)


def test_word_counts_do_not_depend_on_partitioning(spark):
    from geotally.operators.words import word_count

    rng = random.Random(15)
    vocab = ["a", "b", "The", "the", "x\x0by", "ß", "　", "-", "c,"]
    lines = [" ".join(rng.choice(vocab) for _ in range(rng.randint(0, 9))) for _ in range(2000)]
    base = spark.createDataFrame([(v,) for v in lines], "value string")
    results = [
        sorted(tuple(r) for r in word_count(base.repartition(n)).collect()) for n in (1, 3, 17)
    ]
    assert results[0] == results[1] == results[2]
    assert sum(c for _, c in results[0]) == sum(len(brute.words(v)) for v in lines)
