"""Tables kept by batch: repeated, stopped and replaced batches, and the tables by landing day."""

import os
from collections import Counter
from datetime import UTC, date, datetime

import brute
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotally.operators.keyed import BatchTable, latest_per_key, summing_fold
from geotally.plans import tables

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
BOX = {"ordinal": 0, "country": "AA", "min_lon": 0.0, "min_lat": 0.0, "max_lon": 9.0, "max_lat": 9.0, "centre_lon": 5.0, "centre_lat": 5.0}


def _summing(spark, root):
    return BatchTable(spark, root, SCHEMA, summing_fold(["k"], ["n"]))


def _rows(spark, *rows):
    return spark.createDataFrame(rows or [("x", 1), ("y", 2), ("x", 5)], "k string, n bigint")


def _state(table):
    return sorted(tuple(r) for r in table.read().collect())


def _files(root):
    return {os.path.relpath(os.path.join(folder, name), root) for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")}


def test_replay_changes_nothing(spark, scratch_dir):
    t = _summing(spark, os.path.join(scratch_dir, "t"))
    assert t.read().count() == 0 and t.batches() == set()
    t.put(_rows(spark), 0)
    t.put(_rows(spark, ("x", 10)), 1)
    t.put(_rows(spark, ("x", 10)), 1)
    t.put(_rows(spark), 0)
    assert _state(t) == [("x", 16), ("y", 2)]
    assert t.batches() == {0, 1}


def test_one_by_one_equals_all_at_once(spark, scratch_dir):
    rows = spark.createDataFrame([("x", 1, 1), ("y", 2, 1), ("x", 5, 2), ("z", 1, 3)], "k string, n bigint, batch bigint")
    a, b = _summing(spark, os.path.join(scratch_dir, "a")), _summing(spark, os.path.join(scratch_dir, "b"))
    for n in (3, 1, 2):
        a.replace(rows.where(F.col("batch") == n), [n])
    b.replace(rows, [1, 2, 3])
    assert _state(a) == _state(b) == [("x", 6), ("y", 2), ("z", 1)]


def test_replacing_a_batch_leaves_the_others_as_they_are(spark, scratch_dir):
    root = os.path.join(scratch_dir, "r")
    t = _summing(spark, root)
    t.put(_rows(spark), 0)
    t.put(_rows(spark), 1)
    before = {f for f in _files(root) if f.startswith("batch=0")}
    t.put(_rows(spark, ("z", 3)), 1)
    assert {f for f in _files(root) if f.startswith("batch=0")} == before
    assert _state(t) == [("x", 6), ("y", 2), ("z", 3)]
    t.put(_rows(spark).where("false"), 1)  # an empty batch replaces too, and is remembered
    assert _state(t) == [("x", 6), ("y", 2)] and t.batches() == {0, 1}


def test_stopped_write_leaves_the_batch_as_it_was(spark, scratch_dir):
    t = _summing(spark, os.path.join(scratch_dir, "s"))
    t.put(_rows(spark), 0)
    failing = _rows(spark).repartition(4).select("k", F.when(F.col("k") == "y", F.raise_error(F.lit("stopped")).cast("bigint")).otherwise(F.col("n")).alias("n"))
    with pytest.raises(Exception, match="stopped"):
        t.put(failing, 0)
    with pytest.raises(Exception, match="stopped"):
        t.put(failing, 1)
    assert _state(t) == [("x", 6), ("y", 2)] and t.batches() == {0}


def test_latest_per_key_orders_by_all_columns(spark):
    df = spark.createDataFrame(
        [("p", 1, "f2", 1, "old"), ("p", 2, "f1", 1, "new"), ("p", 2, "f1", 1, "new"), ("q", 1, "a", 2, "q2"), ("q", 1, "a", 1, "q1")],
        "id string, t int, f string, line int, v string",
    )
    got = {r.id: r.v for r in latest_per_key(df, ["id"], ["t", "f", "line"], ["v"]).collect()}
    assert got == {"p": "new", "q": "q2"}


def _line(photo_id, tags, lon="1"):
    f = [photo_id, "1@N01", "", "", "", "", "", "", tags, "", lon, "1"]
    return "\t".join(f)


def _dump(spark, rows):
    landed = [(f"landing/{day}.tsv", n, datetime(2015, 1, day, 5, tzinfo=UTC), line) for n, (day, line) in enumerate(rows)]
    return spark.createDataFrame(landed, "source_file string, line_no bigint, arrived_at timestamp, value string")


def _day_counts(rows):
    want = Counter()
    for day in {d for d, _ in rows}:
        want.update({(date(2015, 1, day), c, t): n for (c, t), n in brute.tag_counts([v for d, v in rows if d == day], [BOX]).items()})
    return want


def _stored(table):
    return {(r.landing_day, r.country, r.tag): r.cnt for r in table.rows().collect()}


ROWS = [(1, _line("1", "a,b")), (1, _line("2", "a", "99")), (2, _line("177", "b,b")), (2, _line("1", "c")), (3, _line("5", "x", "n/a")), (5, _line("177", "z")), (5, _line("6", "z")), (5, "short")]


def test_day_store_counts_only_missing_days(spark, scratch_dir):
    boxes, root = spark.createDataFrame([BOX]), os.path.join(scratch_dir, "days")
    tables.fill_day_counts(spark, _dump(spark, ROWS[:4]), boxes, root)
    first = _files(root)
    store = tables.fill_day_counts(spark, _dump(spark, ROWS), boxes, root)
    assert first < _files(root) and _stored(store) == _day_counts(ROWS)
    assert len(store.batches()) == 4  # day 3 has no occurrence and is known all the same
    files = _files(root)
    tables.fill_day_counts(spark, _dump(spark, ROWS), boxes, root)
    assert _files(root) == files
    again = [(2, _line("9", "new")), *[r for r in ROWS if r[0] != 2]]
    tables.fill_day_counts(spark, _dump(spark, again), boxes, root, redo=[date(2015, 1, 2)])
    assert _stored(store) == _day_counts(again)
    assert {f for f in _files(root) - files} == {f for f in _files(root) if "2015-01-02" in f}


def test_withdrawn_photos_leave_both_tables(spark, scratch_dir):
    boxes, dump = spark.createDataFrame([BOX]), _dump(spark, ROWS)
    photos = tables.fill_photo_table(spark, dump, os.path.join(scratch_dir, "photos"))
    counts = tables.fill_day_counts(spark, dump, boxes, os.path.join(scratch_dir, "counts"))
    untouched = {f for f in _files(counts.path) if "2015-01-03" in f}
    for ids in (["177", "never delivered", None], ["1"], ["177"]):
        listed = spark.createDataFrame([(i,) for i in ids], "photo_id string")
        tables.withdraw_photos(spark, listed, dump, boxes, photos.path, counts.path, os.path.join(scratch_dir, "withdrawn"))
    assert _stored(counts) == _day_counts([r for r in ROWS if r[1].split("\t")[0] not in ("177", "1")])
    assert {r.photo_id for r in photos.read().collect()} == {"2", "5", "6"}
    assert untouched <= _files(counts.path)


def test_incremental_counts_by_day(spark, scratch_dir, sf001):
    from geotally.plans import queries as q

    got = {(r.country, r.tag): r.cnt for r in q.incremental_tag_counts(spark, sf001).collect()}
    assert got == {(r.country, r.tag): r.cnt for r in q.country_tag_counts(spark, sf001).collect()}
    last = {(r.country, r.tag): r.last_day for r in q.incremental_tag_counts(spark, sf001).collect()}
    by_day = q.daily_tag_count_store(spark, sf001, os.path.join(scratch_dir, "store")).groupBy("country", "tag").agg(F.max("landing_day").alias("day"))
    assert last == {(r.country, r.tag): r.day for r in by_day.collect()}
