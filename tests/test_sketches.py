"""Bounded-memory sketches stay within their stated error of the exact answer."""

import os
from collections import Counter

from pyspark.sql import functions as F

from geotally.operators.sketches import approx_top_items
from geotally.plans import queries as q


def _check_top(rows, exact, n_total, k, e):
    listed = [(r.word if hasattr(r, "word") else r.tag, r.cnt, r.rank) for r in rows]
    ordered = sorted(exact.values(), reverse=True)
    t_k = ordered[k - 1] if len(ordered) >= k else 0
    names = [x[0] for x in listed]
    assert len(names) == len(set(names)) == min(k, len(exact))
    for name, cnt, _ in listed:
        assert exact[name] <= cnt <= exact[name] + e * n_total
        assert exact[name] >= t_k - 2 * e * n_total
    for name, t in exact.items():
        if t >= t_k + 2 * e * n_total:
            assert name in names
    by_rank = sorted(listed, key=lambda x: x[2])
    assert [(-c, n.encode()) for n, c, _ in by_rank] == sorted((-c, n.encode()) for n, c, _ in by_rank)


def test_approx_top_words(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    exact = {r.word: r.cnt for r in q.word_count_job(spark, path).collect()}
    _check_top(q.approx_top_words(spark, path).collect(), exact, sum(exact.values()), 100, 0.0001)


def test_approx_top_tags_by_country(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    counts = {}
    for r in q.country_tag_counts(spark, path).collect():
        counts.setdefault(r.country, {})[r.tag] = r.cnt
    rows = {}
    for r in q.approx_top_tags_by_country(spark, path).collect():
        rows.setdefault(r.country, []).append(r)
    assert rows.keys() == counts.keys()
    for c, exact in counts.items():
        _check_top(rows[c], exact, sum(exact.values()), 10, 0.001)


def test_more_equally_frequent_items_than_the_sketch_holds(spark):
    """All K ranks are filled, within the bounds, for flat counts with and without a heavy item."""
    flat = spark.range(40_000).select(F.lit("flat").alias("g"), F.format_string("t%05d", F.col("id")).alias("tag"))
    heavy = flat.select(F.lit("heavy").alias("g"), "tag").union(spark.range(20_000).select(F.lit("heavy"), F.lit("top")))
    few = spark.createDataFrame([("few", "a"), ("few", "a"), ("few", "b"), (None, "c")], "g string, tag string")
    rows = {}
    for r in approx_top_items(flat.union(heavy).union(few), ["g"], "tag", k=10, error=0.01).collect():
        rows.setdefault(r.g, []).append(r)
    exact = {f"t{i:05d}": 1 for i in range(40_000)}
    _check_top(rows["flat"], exact, 40_000, 10, 0.01)
    _check_top(rows["heavy"], exact | {"top": 20_000}, 60_000, 10, 0.01)
    assert [(r.tag, r.cnt, r.rank) for r in rows["few"]] == [("a", 2, 1), ("b", 1, 2)]
    assert [(r.tag, r.cnt, r.rank) for r in rows[None]] == [("c", 1, 1)]


def test_approx_distinct(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    exact = Counter()
    for r in q.country_tag_counts(spark, path).collect():
        exact[r.country] += 1
    for r in q.approx_distinct_tags_per_country(spark, path).collect():
        assert abs(r.distinct_tags - exact[r.country]) <= 0.05 * exact[r.country]
    words = q.word_count_by_genre(spark, path).collect()
    per_genre = Counter(r.genre for r in words)
    total = len({r.word for r in words})
    for r in q.approx_distinct_words(spark, path).collect():
        want = total if r.scope == "corpus" else per_genre[r.genre]
        assert abs(r.distinct_words - want) <= 0.05 * want
