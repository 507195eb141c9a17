"""The batch jobs: read lines, compute, write text results.

Each job takes input paths and an output folder, refuses to write into an
existing folder, and returns its result DataFrame (and counters) so callers
can inspect what was written. A result is computed once and kept as Parquet,
from which both the text and the returned rows are read.

* :func:`word_count_job` - word counts into 3 files sorted by word, with the
  blank-line total as a counter.
* :func:`tag_count_job` - per-country tag counts, 'COUNTRY:tag TAB cnt',
  one file sorted by line.
* :func:`top_k_from_counts_job` - stored counts to ranked lines
  'COUNTRY TAB tag:cnt', one file by country then rank.
* :func:`top_tags_job` - one-pass packed top K per country with per-shard
  pruning, 'COUNTRY TAB tag:n, tag:n', one file by country.
* :func:`top_tags_two_stage_job` - exact counts stored in a folder, then
  ranked from it; a restart reuses a completely written counts folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.operators.ranking import effective_k, top_k
from geotally.plans.pipelines import tag_counts_by_country, top_tags_by_country
from geotally.operators.words import counts_with_line_marks, fold_line_marks
from geotally.operators.tags import located_records
from geotally.sources import storage
from geotally.sources.counts import load_counts
from geotally.sources.lines import read_lines, read_value_lines
from geotally.sources.regions import read_regions
from geotally.sources.sinks import write_lines
from geotally.sources.tables import COUNTRY_BOXES_SCHEMA

WORD_COUNT_FILES = 3


@dataclass
class JobResult:
    """What a job wrote: its result rows, output folder and counters."""

    result: DataFrame
    output: str
    counters: dict


def input_lines(spark: SparkSession, paths: Sequence[str], table: bool = False) -> DataFrame:
    """Lines of the inputs: text files, or landed tables' ``value`` column."""
    return read_value_lines(spark, *paths) if table else read_lines(spark, *paths)


def read_boxes(spark: SparkSession, path: str) -> DataFrame:
    """The region table stored as Parquet, or as text in a ``.tsv`` or ``.txt`` file."""
    if path.endswith((".tsv", ".txt")):
        return read_regions(spark, path)
    return spark.read.schema(COUNTRY_BOXES_SCHEMA).parquet(path)


def word_count_job(lines: DataFrame, output: str) -> JobResult:
    """Count words, write 'word TAB cnt' into 3 word-sorted files.

    The counts carry one extra row for blank lines (see
    :func:`~geotally.operators.words.counts_with_line_marks`); it is kept
    for the line and blank-line counters and left out of the files.
    """
    marked = storage.written(counts_with_line_marks(lines), "word_counts")
    counts = marked.where(F.col("word").isNotNull()).select("word", F.col("n").alias("cnt"))
    write_lines(
        counts,
        output,
        F.concat_ws("\t", F.col("word"), F.col("cnt").cast("string")),
        partitions=WORD_COUNT_FILES,
        order_by=["word"],
        partition_by=["word"],
    )
    totals = fold_line_marks(marked).collect()[0]
    counters = {"lines": int(totals["lines"]), "empty_lines": int(totals["empty_lines"])}
    return JobResult(counts, output, counters)


def tag_count_job(dump_lines: DataFrame, boxes: DataFrame, output: str) -> JobResult:
    """Per-country tag counts written as 'COUNTRY:tag TAB cnt', one sorted file."""
    counts = storage.written(tag_counts_by_country(dump_lines, boxes), "tag_counts")
    line = F.concat(F.col("country"), F.lit(":"), F.col("tag"), F.lit("\t"), F.col("cnt").cast("string"))
    write_lines(counts.withColumn("_line", line), output, F.col("_line"), partitions=1, order_by=["_line"])
    return JobResult(counts, output, {})


def region_photo_counts(dump_lines: DataFrame, boxes: DataFrame) -> DataFrame:
    """``(ordinal, country, photos)``: the records placed in every region, also where there are none."""
    photos = located_records(dump_lines, boxes).groupBy("ordinal").agg(F.count(F.lit(1)).alias("photos"))
    return boxes.select("ordinal", "country").join(photos, "ordinal", "left").fillna(0, ["photos"])


def rank_stored_counts(count_lines: DataFrame, k: int) -> DataFrame:
    """Parse stored count lines and keep each country's K best rows, unmerged."""
    parsed = load_counts(count_lines).select("country", "tag", "cnt")
    return top_k(parsed, "country", "tag", k=k)


def top_k_from_counts_job(count_lines: DataFrame, output: str, k: int) -> JobResult:
    """Ranked lines 'COUNTRY TAB tag:cnt' by country then rank; tabs become ':'."""
    ranked = storage.written(rank_stored_counts(count_lines, effective_k(k)), "ranked_counts")
    line = F.concat(
        F.col("country"), F.lit("\t"), F.replace(F.col("tag"), F.lit("\t"), F.lit(":")), F.lit(":"), F.col("cnt").cast("string")
    )
    # At most K rows per country: a small result.
    write_lines(ranked.withColumn("_line", line), output, F.col("_line"), partitions=1, order_by=["country", "rank"], bounded=True)
    return JobResult(ranked, output, {})


def top_tags_pruned(dump_lines: DataFrame, boxes: DataFrame, k: int, shard: str = "source_file", order: str = "utf16") -> DataFrame:
    """One-pass top K per country, pruned to 3K per (shard, country), packed.

    Empty tags never occur after extraction; the per-shard lists and the
    final ranking order ties by UTF-16 code units, as the one-pass job does.
    """
    return top_tags_by_country(dump_lines, boxes, k=k, shard=shard, order=order)


def top_tags_job(dump: DataFrame, boxes: DataFrame, output: str, k: int) -> JobResult:
    """Packed top K per country from raw records, pruned per source file."""
    packed = storage.written(top_tags_pruned(dump, boxes, effective_k(k)), "top_tags")
    # One row per country: a small result.
    write_lines(packed, output, F.concat(F.col("country"), F.lit("\t"), F.col("top_tags")), partitions=1, order_by=["country"], bounded=True)
    return JobResult(packed, output, {})


def completed_attempt(spark: SparkSession, counts_folder: str) -> str | None:
    """The first completely written stage-1 attempt in the counts folder."""
    for sub in storage.list_subfolders(spark, counts_folder):
        if sub.rstrip("/").split("/")[-1].startswith("attempt-") and storage.is_complete(spark, sub):
            return sub
    return None


def top_tags_two_stage_job(
    spark: SparkSession, dump: DataFrame, boxes: DataFrame, counts_folder: str, output: str | None, k: int
) -> JobResult:
    """Stage 1 stores exact counts as text; stage 2 ranks from the stored text.

    Stage 1 writes into a new ``attempt-*`` sub-folder of ``counts_folder``.
    Stage 2 only reads an attempt whose write committed, so a restart skips
    stage 1 when a complete attempt exists and writes a fresh one when only
    partial attempts are present. Changing K reruns stage 2 only.
    """
    import uuid

    done = completed_attempt(spark, counts_folder)
    ran_stage_1 = False
    if done is None:
        attempt = f"{counts_folder.rstrip('/')}/attempt-{uuid.uuid4().hex[:12]}"
        tag_count_job(dump, boxes, attempt)
        done = attempt
        ran_stage_1 = True
    stored = read_lines(spark, done)
    ranked = storage.written(rank_stored_counts(stored, effective_k(k)), "ranked_counts")
    if output is not None:
        line = F.concat(
            F.col("country"), F.lit("\t"), F.replace(F.col("tag"), F.lit("\t"), F.lit(":")), F.lit(":"), F.col("cnt").cast("string")
        )
        write_lines(ranked.withColumn("_line", line), output, F.col("_line"), partitions=1, order_by=["country", "rank"], bounded=True)
    return JobResult(ranked, output or done, {"stage_1_ran": ran_stage_1, "counts": done})
