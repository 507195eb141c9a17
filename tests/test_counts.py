"""Stored count lines: parsing, rejects, merging and unknown countries."""

import pytest

from geotally.operators import ranking
from geotally.sources.counts import split_count_lines

CASES = [
    ("FR:a:b\t3", ("FR", "a:b", 3)),
    ("FR:a\tb\t3", ("FR", "a\tb", 3)),
    (":x\t1", ("", "x", 1)),
    ("FR:\t1", ("FR", "", 1)),
    ("FR:x\t-3", ("FR", "x", -3)),
    ("FR:x\t+5", ("FR", "x", 5)),
    ("  FR:x\t 7 ", ("FR", "x", 7)),
    ("FR:x", None),
    ("nocolon\t1", None),
    ("FR:x\t5.0", None),
    ("FR:x\t", None),
    ("FR:x\tmany", None),
    ("FR:x\t2147483648", None),
    ("FR:x\t2147483647", ("FR", "x", 2147483647)),
    ("", None),
    ("   ", None),
    ("FR\tx:5", None),
]


@pytest.mark.parametrize("line,want", CASES)
def test_parse(spark, line, want):
    df = spark.createDataFrame([("f", 1, line)], "source_file string, line_no bigint, value string")
    good, bad = split_count_lines(df)
    rows = [(r.country, r.tag, r.cnt) for r in good.collect()]
    assert rows == ([want] if want else [])
    assert bad.count() == (0 if want else 1)


def test_merge_is_exact_and_split_independent(spark):
    rows = [("a", i, "FR:x\t2147483647") for i in range(3)] + [("b", 1, "FR:x\t-1"), ("b", 2, "fr:x\t4")]
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, value string")
    good, _ = split_count_lines(df)
    merged = {(r.country, r.tag): (r.cnt, r.lines) for r in ranking.merge_counts(good, ["country", "tag"]).collect()}
    assert merged == {("FR", "x"): (3 * 2147483647 - 1, 4), ("fr", "x"): (4, 1)}
    parts = [ranking.merge_counts(good.where(good.source_file == s), ["country", "tag"]) for s in ("a", "b")]
    both = parts[0].unionByName(parts[1]).groupBy("country", "tag").agg({"cnt": "sum", "lines": "sum"})
    again = {(r[0], r[1]): (r["sum(cnt)"], r["sum(lines)"]) for r in both.collect()}
    assert again == merged
