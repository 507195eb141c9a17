"""Batch jobs: text layouts, sorted files, refusal to overwrite, counters, restarts."""

import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from geotally import __main__ as cli
from geotally.plans import jobs
from geotally.sources.lines import read_lines


def _parts(folder):
    return sorted(p for p in glob.glob(os.path.join(folder, "part-*")) if os.path.getsize(p) > 0)


def _lines_df(spark, lines):
    return spark.createDataFrame([(v,) for v in lines], "value string")


def test_word_count_job_writes_three_sorted_files(spark, scratch_dir):
    lines = ["b a c", "", "  ", "a\x0bz a", "ß ä Z"] + [f"w{i} w{i % 7}" for i in range(200)]
    out = os.path.join(scratch_dir, "wc")
    res = jobs.word_count_job(_lines_df(spark, lines), out)
    assert res.counters == {"lines": len(lines), "empty_lines": 2}
    files = glob.glob(os.path.join(out, "part-*"))
    assert len(files) <= 3 and len(_parts(out)) >= 1
    seen = {}
    for p in _parts(out):
        words = []
        with open(p, encoding="utf-8") as fh:
            for line in fh.read().split("\n")[:-1]:
                w, n = line.rsplit("\t", 1)
                words.append(w)
                seen[w] = int(n)
        assert [w.encode() for w in words] == sorted(w.encode() for w in words)
    assert seen == {r.word: r.cnt for r in res.result.collect()}
    with pytest.raises(AnalysisException):
        jobs.word_count_job(_lines_df(spark, lines), out)


def test_word_count_counter_when_every_line_is_blank(spark, scratch_dir):
    res = jobs.word_count_job(_lines_df(spark, ["", " ", "\t\x01"]), os.path.join(scratch_dir, "blank"))
    assert res.counters == {"lines": 3, "empty_lines": 3}
    assert res.result.count() == 0


def test_tag_count_job_layout(spark, scratch_dir, sf001):
    from geotally.plans import queries as q

    out = os.path.join(scratch_dir, "tc")
    res = jobs.tag_count_job(q._dump(spark, sf001).select("value"), q._boxes(spark, sf001), out)
    parts = _parts(out)
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8", newline="") as fh:
        text = fh.read()
    records = sorted((f"{r.country}:{r.tag}\t{r.cnt}" for r in res.result.collect()), key=lambda x: x.encode("utf-8"))
    assert text == "".join(x + "\n" for x in records)


def test_top_k_from_counts_layout(spark, scratch_dir):
    lines = ["FR:a\tb\t3", "FR:c\t5", "FR:d\t1", "BE:x\t2", "junk"]
    out = os.path.join(scratch_dir, "tk")
    jobs.top_k_from_counts_job(_lines_df(spark, lines), out, 2)
    got = open(_parts(out)[0], encoding="utf-8").read().split("\n")[:-1]
    assert got == ["BE\tx:2", "FR\tc:5", "FR\ta:b:3"]


def test_two_stage_restart_reuses_complete_counts(spark, scratch_dir, sf001):
    from geotally.plans import queries as q

    counts = os.path.join(scratch_dir, "counts")
    partial = os.path.join(counts, "attempt-partial")
    os.makedirs(partial)
    with open(os.path.join(partial, "part-00000"), "w") as fh:
        fh.write("XX:half\t1\n")
    dump, boxes = q._dump(spark, sf001).select("value"), q._boxes(spark, sf001)
    first = jobs.top_tags_two_stage_job(spark, dump, boxes, counts, os.path.join(scratch_dir, "r1"), 10)
    assert first.counters["stage_1_ran"] and first.counters["counts"] != partial
    second = jobs.top_tags_two_stage_job(spark, dump, boxes, counts, os.path.join(scratch_dir, "r2"), 3)
    assert not second.counters["stage_1_ran"]
    assert os.path.basename(second.counters["counts"]) == os.path.basename(first.counters["counts"])
    exact = {(r.country, r.rank): (r.tag, r.cnt) for r in q.exact_top_tags_by_country(spark, sf001).where("rank <= 3").collect()}
    got = {(r.country, r.rank): (r.tag, r.cnt) for r in second.result.collect()}
    lost = {k for k, v in exact.items() if "\n" in v[0] or "\r" in v[0]}
    assert {k: v for k, v in got.items() if k not in lost} == {k: v for k, v in exact.items() if k not in lost}


def test_cli_rejects_non_numeric_k(spark, scratch_dir):
    with pytest.raises(SystemExit):
        cli.run(["top-k-from-counts", "in", os.path.join(scratch_dir, "o"), "ten"], spark)


def test_cli_word_count_over_text_files(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w") as fh:
        fh.write("x y\r\n\nx\r")
    counters = cli.run(["word-count", src, src, os.path.join(scratch_dir, "out")], spark)
    assert counters == {"lines": 6, "empty_lines": 2}
    got = read_lines(spark, os.path.join(scratch_dir, "out")).select(F.split("value", "\t").alias("p"))
    assert sorted((r.p[0], int(r.p[1])) for r in got.collect()) == [("x", 4), ("y", 2)]


def test_write_table_layout(spark, scratch_dir):
    from geotally.sources.sinks import write_table

    df = spark.createDataFrame([("b", 2), ("a", 1), ("c", 3)], "k string, n bigint")
    out = os.path.join(scratch_dir, "kv")
    write_table(df, out, "k", "n")
    assert open(_parts(out)[0], encoding="utf-8").read() == "a\t1\nb\t2\nc\t3\n"
    with pytest.raises(AnalysisException):
        write_table(df, out, "k", "n")


def test_pipeline_exact_and_sharded(spark, sf001):
    from geotally.plans import pipelines
    from geotally.plans import queries as q

    dump, boxes = q._dump(spark, sf001).select("source_file", "value"), q._boxes(spark, sf001)
    exact = {r.country: r.top_tags for r in pipelines.top_tags_by_country(dump, boxes).collect()}
    assert exact == {r.country: r.top_tags for r in q.top_tags_exact_packed(spark, sf001).collect()}
    one_shard = dump.withColumn("s", F.lit(1))
    assert {r.country: r.top_tags for r in pipelines.top_tags_by_country(one_shard, boxes, shard="s").collect()} == exact


def _photo_text_line(pid, tags, lon, lat):
    f = [""] * 23
    f[0], f[8], f[10], f[11] = pid, tags, lon, lat
    return "\t".join(f)


def test_cli_photo_jobs_over_text_files(spark, scratch_dir):
    src = os.path.join(scratch_dir, "dump")
    os.makedirs(src)
    with open(os.path.join(src, "a.tsv"), "w", encoding="utf-8") as fh:
        fh.write(_photo_text_line("1", "Paris,paris,caf%C3%A9", "1", "1") + "\n")
        fh.write(_photo_text_line("2", "paris", "15", "15") + "\n")
        fh.write("short\tline\n\n")
    with open(os.path.join(src, "b.tsv"), "w", encoding="utf-8") as fh:
        fh.write(_photo_text_line("3", "x%2Cparis", "1.5d", " 2 ") + "\n")
    boxes = os.path.join(scratch_dir, "boxes")
    spark.createDataFrame(
        [(0, "AA", 0.0, 0.0, 10.0, 10.0, 5.0, 5.0), (1, "BB", 10.0, 10.0, 20.0, 20.0, 15.0, 15.0)],
        "ordinal bigint, country string, min_lon double, min_lat double, max_lon double, max_lat double, centre_lon double, centre_lat double",
    ).write.parquet(boxes)
    tc = os.path.join(scratch_dir, "tc")
    cli.run(["tag-count", "--boxes", boxes, src, tc], spark)
    assert open(_parts(tc)[0], encoding="utf-8").read() == "AA:café\t1\nAA:paris\t3\nAA:x\t1\nBB:paris\t1\n"
    tt = os.path.join(scratch_dir, "tt")
    cli.run(["top-tags", "--boxes", boxes, src, tt, "2"], spark)
    assert open(_parts(tt)[0], encoding="utf-8").read() == "AA\tparis:3, café:1\nBB\tparis:1\n"
    two = cli.run(["top-tags-two-stage", "--boxes", boxes, src, os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "ranked"), "1"], spark)
    assert two["stage_1_ran"]
    assert open(_parts(os.path.join(scratch_dir, "ranked"))[0], encoding="utf-8").read() == "AA\tparis:3\nBB\tparis:1\n"


def test_text_source_repairs_invalid_utf8(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad.txt")
    with open(path, "wb") as fh:
        # Made-up bytes for the test: a stray continuation byte inside a word.
        fh.write(b"ok caf\x80e\n")
    from geotally.operators.words import word_count

    words = sorted(r.word for r in word_count(read_lines(spark, path)).collect())
    assert words == ["caf\ufffde", "ok"]


def test_session_builder_reuses_the_session_with_its_settings(spark):
    from geotally.session import build_session

    again = build_session("geotally-tests")
    assert again is spark or again.sparkContext is spark.sparkContext
    assert again.conf.get("spark.sql.adaptive.enabled") == "true"
    assert again.conf.get("spark.sql.session.timeZone") == "UTC"
