"""Ranking: ties, K rules, unmerged slots, packed strings, pruned top K."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from geotally.operators import ranking
from geotally.plans import queries as q

COLS = "country string, tag string, cnt bigint"


def _ranked(spark, rows, k, **kw):
    df = spark.createDataFrame(rows, COLS)
    out = ranking.top_k(df, "country", "tag", k=k, **kw).orderBy("country", "rank").collect()
    return [(r.tag, r.cnt) for r in out]


@pytest.mark.parametrize("k,want", [(1, [("a", 3)]), (0, [("a", 3), ("b", 3), ("c", 1)]), (-1, [("a", 3), ("b", 3), ("c", 1)]), (10, [("a", 3), ("b", 3), ("c", 1)])])
def test_k_rules(spark, k, want):
    assert _ranked(spark, [("X", "b", 3), ("X", "a", 3), ("X", "c", 1)], k) == want


def test_rows_are_not_merged(spark):
    assert _ranked(spark, [("X", "a", 3), ("X", "a", 2), ("X", "b", 1)], 2) == [("a", 3), ("a", 2)]


def test_utf8_and_utf16_orders_differ_only_past_the_bmp(spark):
    rows = [("X", "Ａ", 1), ("X", "\U0001f600", 1)]
    assert _ranked(spark, rows, 2) == [("Ａ", 1), ("\U0001f600", 1)]
    assert _ranked(spark, rows, 2, order="utf16") == [("\U0001f600", 1), ("Ａ", 1)]


def test_pack_ranking(spark):
    df = spark.createDataFrame([("X", "a, b", 3, 1), ("X", "c:d", 2, 2), ("Y", "z", -1, 1)], "country string, tag string, cnt bigint, rank int")
    got = {r.country: r.top_tags for r in ranking.pack_ranking(df, "country").collect()}
    assert got == {"X": "a, b:3, c:d:2", "Y": "z:-1"}


def test_pruned_counter_example(spark):
    rows = [(1, "X", t, 3) for t in ("a0", "a1", "a2")] + [(1, "X", "x", 2)]
    rows += [(2, "X", t, 3) for t in ("b0", "b1", "b2")] + [(2, "X", "x", 2)]
    df = spark.createDataFrame(rows, "shard int, country string, tag string, cnt bigint")
    pruned = ranking.pruned_top_k(df, "country", "tag", "shard", k=1, factor=3).collect()
    assert [(r.tag, r.cnt) for r in pruned] == [("a0", 3)]
    exact = ranking.top_k(df.groupBy("country", "tag").agg(F.sum("cnt").alias("cnt")), "country", "tag", k=1).collect()
    assert [(r.tag, r.cnt) for r in exact] == [("x", 4)]


def test_pruned_with_one_shard_is_exact(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    from geotally.operators.tags import tag_occurrences

    occ = tag_occurrences(q._dump(spark, path).select("value"), q._boxes(spark, path)).withColumn("shard", F.lit(0))
    per = occ.groupBy("shard", "country", "tag").agg(F.count(F.lit(1)).alias("cnt"))
    pruned = {(r.country, r.rank): (r.tag, r.cnt) for r in ranking.pruned_top_k(per, "country", "tag", "shard").collect()}
    exact = {(r.country, r.rank): (r.tag, r.cnt) for r in q.exact_top_tags_by_country(spark, path).collect()}
    assert pruned == exact


def test_pruned_never_over_counts(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    exact = {(r.country, r.tag): r.cnt for r in q.country_tag_counts(spark, path).collect()}
    for r in q.pruned_top_k_by_shard(spark, path).collect():
        assert r.cnt <= exact[(r.country, r.tag)]
    err = q.pruned_top_k_error(spark, path).collect()
    for r in err:
        assert r.missing == r.exact_tags - r.shared and r.undercount >= 0 and 0 <= r.shared <= r.exact_tags


def test_one_pass_job_matches_pruning_by_file(spark, data_root):
    import pyarrow.parquet as pq

    path = os.path.join(data_root, "sf0.01")
    dump = pq.read_table(os.path.join(path, "photo_dump.parquet")).to_pylist()
    boxes = pq.read_table(os.path.join(path, "country_boxes.parquet")).to_pylist()
    per_shard = {}
    for r in dump:
        c = brute.tag_counts([r["value"]], boxes)
        per_shard.setdefault(r["source_file"], Counter()).update(c)
    key16 = lambda t: t.encode("utf-16-be")
    summed = Counter()
    for counts in per_shard.values():
        for country, items in brute.top_k(counts, 30, key=key16).items():
            for t, n in items:
                summed[(country, t)] += n
    want = {c: ", ".join(f"{t}:{n}" for t, n in items) for c, items in brute.top_k(summed, 10, key=key16).items()}
    got = {r.country: r.top_tags for r in q.top_tags_by_country_job(spark, path).collect()}
    assert got == want


def test_top_k_plan_limits_groups_before_the_shuffle(spark):
    df = spark.createDataFrame([("X", "a", 1)], COLS)
    plan = ranking.top_k(df, "country", "tag", k=10)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_top_by_user_and_by_tag(spark, data_root):
    import pyarrow.parquet as pq

    path = os.path.join(data_root, "odd")
    dump = pq.read_table(os.path.join(path, "photo_dump.parquet")).to_pylist()
    per_user = Counter()
    for r in dump:
        f = brute.fields(r["value"])
        if len(f) >= 12:
            for t in brute.kept_tags(f[8]) or []:
                per_user[(f[1], t)] += 1
    want = brute.top_k(per_user, 5)
    got = {}
    for r in sorted(q.top_tags_by_user(spark, path).collect(), key=lambda r: (r.user_nsid, r.rank)):
        got.setdefault(r.user_nsid, []).append((r.tag, r.cnt))
    assert got == want
    counts = {(r.country, r.tag): r.cnt for r in q.country_tag_counts(spark, path).collect()}
    inverse = brute.top_k({(t, c): n for (c, t), n in counts.items()}, 3)
    got2 = {}
    for r in sorted(q.top_countries_per_tag(spark, path).collect(), key=lambda r: (r.tag, r.rank)):
        got2.setdefault(r.tag, []).append((r.country, r.cnt))
    assert got2 == inverse


def test_engine_splits_with_one_split_equal_the_exact_ranking(spark, data_root):
    import pyarrow.parquet as pq

    path = os.path.join(data_root, "sf0.01")
    dump = pq.read_table(os.path.join(path, "photo_dump.parquet")).to_pylist()
    boxes = pq.read_table(os.path.join(path, "country_boxes.parquet")).to_pylist()
    splits = q.read_table(spark, path, "photo_dump", spread=False).rdd.getNumPartitions()
    if splits != 1:
        pytest.skip("the table scans in several splits here")
    counts = brute.tag_counts([r["value"] for r in dump], boxes)
    exact = brute.top_k(counts, 10, key=lambda t: t.encode("utf-16-be"))
    want = {c: ", ".join(f"{t}:{n}" for t, n in items) for c, items in exact.items()}
    got = {r.country: r.top_tags for r in q.top_tags_by_country_engine_splits(spark, path).collect()}
    assert got == want
