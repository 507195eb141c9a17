"""Command-line entry points for the batch jobs, for use with spark-submit.

    spark-submit -m geotally word-count [--table] IN [IN ...] OUT
    spark-submit -m geotally tag-count [--table] --boxes BOXES IN OUT
    spark-submit -m geotally top-k-from-counts [--table] IN OUT K
    spark-submit -m geotally top-tags [--table] --boxes BOXES IN OUT K
    spark-submit -m geotally region-photos [--table] --boxes BOXES IN OUT
    spark-submit -m geotally top-tags-two-stage [--table] --boxes BOXES IN COUNTS OUT K

(or ``python -m geotally ...``). Inputs are text files or folders, or with
``--table`` landed Parquet line tables read through their ``value`` column.
BOXES is a region table, as Parquet or as a tab-separated ``.tsv`` or ``.txt`` file.
An existing output folder is refused. A non-numeric K is an error.

Streaming jobs read a landing folder of whole Parquet files and keep their
checkpoints and tables under ROOT; by default they consume what has landed
and stop, and with ``--continuous`` they keep polling:

    spark-submit -m geotally stream JOB [--boxes BOXES] [--k K] [--files-per-batch N] [--continuous] LANDING ROOT

where JOB is one of ``ingest``, ``tag-counts``, ``word-count``,
``line-stats``, ``rejects-by-day``, ``merge-counts``, ``upserts``, ``changes``,
``hourly-photos`` and ``daily-upload-counts``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from geotally.plans import jobs
from geotally.session import build_session
from geotally.sources.sinks import write_table


def _k(text: str) -> int:
    try:
        return int(text)
    except ValueError:
        raise argparse.ArgumentTypeError(f"K must be an integer, not {text!r}") from None


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="geotally", description="Word and photo-tag counting jobs on Spark.")
    sub = p.add_subparsers(dest="job", required=True)

    wc = sub.add_parser("word-count", help="count words; 3 word-sorted files; blank-line counter")
    wc.add_argument("--table", action="store_true")
    wc.add_argument("paths", nargs="+", help="one or more inputs, then the output folder")

    tc = sub.add_parser("tag-count", help="per-country tag counts, 'CC:tag TAB n'")
    tc.add_argument("--table", action="store_true")
    tc.add_argument("--boxes", required=True)
    tc.add_argument("input")
    tc.add_argument("output")

    rp = sub.add_parser("region-photos", help="photos per region, 'CC TAB n'")
    rp.add_argument("--table", action="store_true")
    rp.add_argument("--boxes", required=True)
    rp.add_argument("input")
    rp.add_argument("output")

    tk = sub.add_parser("top-k-from-counts", help="rank stored counts, 'CC TAB tag:n'")
    tk.add_argument("--table", action="store_true")
    tk.add_argument("input")
    tk.add_argument("output")
    tk.add_argument("k", type=_k)

    tt = sub.add_parser("top-tags", help="one-pass pruned top K, 'CC TAB tag:n, tag:n'")
    tt.add_argument("--table", action="store_true")
    tt.add_argument("--boxes", required=True)
    tt.add_argument("input")
    tt.add_argument("output")
    tt.add_argument("k", type=_k)

    ts = sub.add_parser("top-tags-two-stage", help="exact counts stored, then ranked")
    ts.add_argument("--table", action="store_true")
    ts.add_argument("--boxes", required=True)
    ts.add_argument("input")
    ts.add_argument("counts")
    ts.add_argument("output")
    ts.add_argument("k", type=_k)

    st = sub.add_parser("stream", help="run a streaming job over a landing folder")
    st.add_argument("name", choices=sorted(STREAM_JOBS))
    st.add_argument("--boxes")
    st.add_argument("--k", type=_k)
    st.add_argument("--files-per-batch", type=int)
    st.add_argument("--continuous", action="store_true")
    st.add_argument("landing")
    st.add_argument("root")
    return p


# Streaming jobs by name, and whether each needs the region table.
STREAM_JOBS = {
    "ingest": False,
    "tag-counts": True,
    "word-count": False,
    "line-stats": False,
    "rejects-by-day": True,
    "merge-counts": False,
    "upserts": False,
    "changes": True,
    "hourly-photos": True,
    "daily-upload-counts": True,
}


def _start_stream(spark: SparkSession, args) -> list:
    from geotally.streaming import jobs as sj

    if STREAM_JOBS[args.name] and not args.boxes:
        raise SystemExit(f"stream {args.name} needs --boxes")
    boxes = jobs.read_boxes(spark, args.boxes) if args.boxes else None
    opts = {"files_per_batch": args.files_per_batch, "available_now": not args.continuous}
    starters = {
        "ingest": lambda: sj.start_photo_ingest(spark, args.landing, args.root, **opts),
        "tag-counts": lambda: sj.start_tag_counts(spark, args.landing, boxes, args.root, k=args.k, **opts),
        "word-count": lambda: sj.start_word_count(spark, args.landing, args.root, **opts),
        "line-stats": lambda: sj.start_line_stats(spark, args.landing, args.root, **opts),
        "rejects-by-day": lambda: sj.start_rejects_by_day(spark, args.landing, boxes, args.root, **opts),
        "merge-counts": lambda: sj.start_merge_count_shards(spark, args.landing, args.root, **opts),
        "upserts": lambda: sj.start_photo_upserts(spark, args.landing, args.root, **opts),
        "changes": lambda: sj.start_photo_changes(spark, args.landing, boxes, args.root, **opts),
        "hourly-photos": lambda: sj.start_hourly_country_photos(spark, args.landing, boxes, args.root, **opts),
        "daily-upload-counts": lambda: sj.start_daily_upload_counts(spark, args.landing, boxes, args.root, **opts),
    }
    started = starters[args.name]()
    return started if isinstance(started, list) else [started]


def _dump_lines(spark: SparkSession, path: str, table: bool):
    """Photo lines with the file they came from (the one-pass job's shard)."""
    if table:
        return spark.read.parquet(path).select("source_file", "value")
    return jobs.input_lines(spark, [path]).withColumn("source_file", F.input_file_name())


def run(argv: list[str], spark: SparkSession | None = None) -> dict:
    """Run one job from command-line arguments; returns its counters."""
    args = _parser().parse_args(argv)
    spark = spark or build_session(f"geotally-{args.job}")
    if args.job == "stream":
        for query in _start_stream(spark, args):
            query.awaitTermination()
        return {}
    if args.job == "word-count":
        if len(args.paths) < 2:
            raise SystemExit("word-count needs at least one input and an output folder")
        *inputs, output = args.paths
        res = jobs.word_count_job(jobs.input_lines(spark, inputs, args.table), output)
        print(f"EMPTY_LINES={res.counters['empty_lines']}")
        return res.counters
    boxes = jobs.read_boxes(spark, args.boxes) if hasattr(args, "boxes") else None
    if args.job == "tag-count":
        jobs.tag_count_job(_dump_lines(spark, args.input, args.table).select("value"), boxes, args.output)
    elif args.job == "region-photos":
        counts = jobs.region_photo_counts(_dump_lines(spark, args.input, args.table).select("value"), boxes)
        write_table(counts, args.output, "country", "photos", order_by=["ordinal"], bounded=True)
    elif args.job == "top-k-from-counts":
        jobs.top_k_from_counts_job(jobs.input_lines(spark, [args.input], args.table), args.output, args.k)
    elif args.job == "top-tags":
        jobs.top_tags_job(_dump_lines(spark, args.input, args.table), boxes, args.output, args.k)
    elif args.job == "top-tags-two-stage":
        res = jobs.top_tags_two_stage_job(
            spark, _dump_lines(spark, args.input, args.table).select("value"), boxes, args.counts, args.output, args.k
        )
        return res.counters
    return {}


def main() -> None:
    run(sys.argv[1:])


if __name__ == "__main__":
    main()
