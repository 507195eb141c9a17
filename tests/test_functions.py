"""Scalar rules: Java trimming, number parsing and tag decoding."""

import math

import pytest

import brute
from geotally.functions.parse import java_double, java_int
from geotally.functions.tags import tag_array
from geotally.functions.text import is_blank, java_trim

DOUBLE_CASES = [
    "1.5", " 1.5 ", "1.5d", "1.5F", "1,5", "n/a", "NaN", "nan", "inf", "INF", "Infinity", "-Infinity",
    "+NaN", "-NaN", "0x1.8p1", "1e5", "1e", ".5", "5.", "\t1.5\x0b", "\xa01.5", "1_0", "999.0", "null",
    "-", "", "+inf", "1.5dd", "\x011.5", "0X1P-2", "1.5 d",
]


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr).collect()]


def test_java_double_matches_parse_double(spark):
    got = _one(spark, DOUBLE_CASES, java_double("v"))
    for v, g in zip(DOUBLE_CASES, got):
        want = brute.jdouble(v)
        if want is None:
            assert g is None, v
        elif math.isnan(want):
            assert g is not None and math.isnan(g), v
        else:
            assert g == want, v


@pytest.mark.parametrize(
    "value,want",
    [("5", 5), ("+5", 5), ("-3", -3), ("5.0", None), ("many", None), ("", None), ("2147483647", 2147483647),
     ("2147483648", None), ("-2147483648", -2147483648), ("-2147483649", None), ("٣", None), ("0005", 5),
     ("99999999999999999999999", None)],
)
def test_java_int(spark, value, want):
    assert _one(spark, [value], java_int("v")) == [want]


def test_trim_and_blank(spark):
    values = ["", " \t", "\x01", "a\x0bb", "\x01a b\x01", "\xa0x　", "\x0c\x0b"]
    got = _one(spark, values, java_trim("v"))
    assert got == [brute.jtrim(v) for v in values]
    blanks = _one(spark, values, is_blank("v"))
    assert blanks == [brute.jtrim(v) == "" for v in values]


TAG_CASES = [
    ("Paris,paris,+Eiffel+Tower+", ["paris", "paris", "eiffel tower"]),
    ("caf%C3%A9", ["café"]),
    ("a%2Cb", ["a", "b"]),
    ("a%252Cb", ["a,b"]),
    ("c%2B%2B", ["c  "]),
    ("%2B", [" "]),
    ("%2541", ["A"]),
    ("100%25", ["100%"]),
    ("100%,ok", None),
    (",,+,", []),
    ("geo%3Alat%3D1", ["geo:lat=1"]),
    ("a%09b", ["a\tb"]),
    ("a%0Ab", ["a\nb"]),
    ("%zz", None),
    ("%C3", ["�"]),
    ("%C4%B0STANBUL,%CE%9F%CE%94%CE%9F%CE%A3", ["i̇stanbul", "οδος"]),
    ("x%2", None),
    ("ok%25zz", ["ok%zz"]),
]


@pytest.mark.parametrize("field,want", TAG_CASES)
def test_tag_decoding(spark, field, want):
    assert brute.kept_tags(field) == (want if want is not None else None)
    got = _one(spark, [field], tag_array("v"))[0]
    if want is None:
        assert got is None
    else:
        assert list(got or []) == want


def test_empty_tag_field_gives_no_array(spark):
    assert _one(spark, [""], tag_array("v")) == [None]
