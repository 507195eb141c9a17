"""Batch queries over a folder of landed tables.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the
tables as ``<name>.parquet`` (``photo_dump``, ``corpus_lines``,
``count_lines``, ``country_boxes``, ``documents``), and returns a lazy
DataFrame. Queries that maintain tables or write job outputs put them in a
fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotally.functions.parse import java_double, unix_seconds
from geotally.functions.tags import tag_array
from geotally.functions.text import java_trim, split_words
from geotally.operators import geo, ranking, sketches, words
from geotally.operators.keyed import latest_per_key
from geotally.operators.tags import (
    dump_fields,
    explode_tags,
    geotagged,
    located_records,
    tag_counts,
    tag_counts_with_records,
    tag_occurrences,
)
from geotally.plans import jobs, pipelines, tables
from geotally.sources import storage
from geotally.sources.counts import split_count_lines
from geotally.sources.lines import select_prefixes
from geotally.sources.photos import MIN_FIELDS, PHOTO_FIELDS, fields_of, split_photo_lines
from geotally.sources.tables import read_table

K = 10


def _dump(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "photo_dump")


def _boxes(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "country_boxes")


def _corpus(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "corpus_lines")


def _count_lines(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "count_lines")


# ---------------------------------------------------------------- corpus


def word_count_job(spark: SparkSession, d: str) -> DataFrame:
    """Word counts of all corpus lines, also written as 3 sorted text files."""
    out = storage.work_dir(spark, "word_count_job")
    return jobs.word_count_job(_corpus(spark, d).select("value"), out).result


def word_count_selected_paths(spark: SparkSession, d: str) -> DataFrame:
    """Word count over listed path prefixes, each listing counted once more."""
    listed = ["corpus/news/", "corpus/letters/", "corpus/news/"]
    lines = select_prefixes(_corpus(spark, d), listed).select("value")
    out = storage.work_dir(spark, "word_count_selected_paths")
    return jobs.word_count_job(lines, out).result


def corpus_line_stats(spark: SparkSession, d: str) -> DataFrame:
    """(lines, empty_lines) over every corpus line."""
    return words.line_stats(_corpus(spark, d))


def nonblank_corpus_lines(spark: SparkSession, d: str) -> DataFrame:
    """Non-blank corpus lines, trimmed of code points up to U+0020."""
    return words.nonblank_lines(_corpus(spark, d), "value", "line").select("source_file", "line_no", "line")


def tokenize_corpus(spark: SparkSession, d: str) -> DataFrame:
    """One row per word token with its 1-based position in the line."""
    return words.explode_words(_corpus(spark, d), "value", "word", pos="pos").select("source_file", "line_no", "pos", "word")


def corpus_totals(spark: SparkSession, d: str) -> DataFrame:
    """(lines, empty_lines, tokens, distinct_words) in one scan."""
    return words.corpus_totals(_corpus(spark, d))


def top_words(spark: SparkSession, d: str) -> DataFrame:
    """The 100 most frequent words, ties broken by word."""
    counts = words.word_count(_corpus(spark, d))
    return ranking.top_k(counts, [], "word", k=100).select("word", "cnt", "rank")


def word_count_by_file(spark: SparkSession, d: str) -> DataFrame:
    """(source_file, word, cnt) per corpus file."""
    return words.word_count(_corpus(spark, d), by=["source_file"])


def top_words_by_file(spark: SparkSession, d: str) -> DataFrame:
    """The 10 most frequent words of every corpus file."""
    counts = words.word_count(_corpus(spark, d), by=["source_file"])
    return ranking.top_k(counts, "source_file", "word", k=K).select("source_file", "word", "cnt", "rank")


def word_file_frequency(spark: SparkSession, d: str) -> DataFrame:
    """(word, files, cnt): how many files hold a word, and its total."""
    return words.word_file_frequency(_corpus(spark, d))


def word_count_by_genre(spark: SparkSession, d: str) -> DataFrame:
    """(genre, word, cnt) per corpus folder, the second path component."""
    lines = _corpus(spark, d).select(words.genre_of("source_file").alias("genre"), "value")
    return words.word_count(lines, by=["genre"])


def approx_top_words(spark: SparkSession, d: str) -> DataFrame:
    """Approximate 100 most frequent words from a bounded sketch (e = 1e-4)."""
    toks = words.explode_words(_corpus(spark, d).select("value"), "value", "word")
    return sketches.approx_top_items(toks, [], "word", k=100, error=0.0001).select("word", "cnt", "rank")


def approx_distinct_words(spark: SparkSession, d: str) -> DataFrame:
    """HyperLogLog estimates of distinct words per genre and over the corpus.

    One HLL sketch is built per genre in a single scan; the corpus estimate
    is the union of the genre sketches, so the tokens are not read twice.
    """
    lines = _corpus(spark, d).select(words.genre_of("source_file").alias("genre"), "value")
    toks = words.explode_words(lines, "value", "word")
    return sketches.distinct_with_total(toks, "genre", "word", "distinct_words")


def document_word_count(spark: SparkSession, d: str) -> DataFrame:
    """Word count over the documents table, each text read as lines."""
    docs = read_table(spark, d, "documents").select("text")
    return words.word_count(words.text_to_lines(docs, "text", "value"))


def document_line_stats(spark: SparkSession, d: str) -> DataFrame:
    """(lines, empty_lines) of the documents table read as lines."""
    docs = read_table(spark, d, "documents").select("text")
    return words.line_stats(words.text_to_lines(docs, "text", "value"))


# ---------------------------------------------------------------- photos


def photo_dump_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Load raw lines into the 23-field photo table; short lines quarantined."""
    root = storage.work_dir(spark, "photo_dump_ingest")
    records, rejected = split_photo_lines(_dump(spark, d))
    records.write.mode("errorifexists").parquet(f"{root}/photos")
    rejected.select("source_file", "line_no", "value").write.mode("errorifexists").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/photos").select("source_file", "line_no", "arrived_at", *PHOTO_FIELDS)


def geotagged_photos(spark: SparkSession, d: str) -> DataFrame:
    """Records whose longitude and latitude both parse as Java doubles."""
    recs = dump_fields(_dump(spark, d), ["photo_id", "lon", "lat"])
    return geotagged(recs).select("source_file", "line_no", "photo_id", "lon", "lat")


def photo_countries(spark: SparkSession, d: str) -> DataFrame:
    """Every geotagged record with its region, null when no box contains it."""
    recs = geotagged(dump_fields(_dump(spark, d), ["photo_id", "lon", "lat"]))
    placed = geo.assign_country(recs, _boxes(spark, d), how="left")
    return placed.select("source_file", "line_no", "photo_id", "lon", "lat", "country", "ordinal")


def photo_tag_occurrences(spark: SparkSession, d: str) -> DataFrame:
    """One row per decoded tag of every record, geotagged or not."""
    recs = dump_fields(_dump(spark, d), ["photo_id", "user_tags"])
    return explode_tags(recs, "user_tags", "tag", pos="pos").select("source_file", "line_no", "photo_id", "pos", "tag")


def country_box_table(spark: SparkSession, d: str) -> DataFrame:
    """The region table with point and inverted flags."""
    return geo.country_table(_boxes(spark, d))


def country_box_overlaps(spark: SparkSession, d: str) -> DataFrame:
    """Pairs of boxes sharing at least one point, with the shared area."""
    return geo.box_overlaps(_boxes(spark, d))


def unassigned_geotag_cells(spark: SparkSession, d: str) -> DataFrame:
    """Geotagged records outside every box, per 10-degree grid cell."""
    placed = photo_countries(spark, d).where(F.col("country").isNull())
    cells = placed.select(geo.grid_cell_of(F.col("lon")).alias("cell_lon"), geo.grid_cell_of(F.col("lat")).alias("cell_lat"))
    both = F.col("cell_lon").isNotNull() & F.col("cell_lat").isNotNull()
    cells = cells.select(F.when(both, F.col("cell_lon")).alias("cell_lon"), F.when(both, F.col("cell_lat")).alias("cell_lat"))
    return cells.groupBy("cell_lon", "cell_lat").agg(F.count(F.lit(1)).alias("photos"))


def ambiguous_assignments(spark: SparkSession, d: str) -> DataFrame:
    """Per region: placed records, those in several boxes, those settled by a tie."""
    recs = geotagged(dump_fields(_dump(spark, d), ["lon", "lat"]))
    matched = geo.with_box_matches(recs, _boxes(spark, d), out="m")
    eligible = F.filter(F.col("m"), lambda x: x["dist"] < F.lit(1.7976931348623157e308))
    best = F.array_min(eligible)
    scored = matched.select(
        best.alias("best"),
        F.coalesce(F.size("m"), F.lit(0)).alias("n_boxes"),
        F.col("m"),
    ).where(F.col("best").isNotNull())
    ties = F.size(F.filter(F.col("m"), lambda x: x["dist"] == F.col("best.dist")))
    return scored.groupBy(F.col("best.country").alias("country")).agg(
        F.count(F.lit(1)).alias("photos"),
        F.count_if(F.col("n_boxes") >= 2).alias("multi_box"),
        F.count_if(ties >= 2).alias("tied"),
    )


def repeated_photo_records(spark: SparkSession, d: str) -> DataFrame:
    """Photos delivered more than once, with copies and distinct versions."""
    dump = _dump(spark, d)
    recs = dump.select("value", "arrived_at", fields_of("value").alias("_f")).where(F.size("_f") >= MIN_FIELDS)
    recs = recs.select(F.get(F.col("_f"), 0).alias("photo_id"), F.sha2("value", 256).alias("_line"), "arrived_at").where(F.col("photo_id") != "")
    grouped = recs.groupBy("photo_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("_line").alias("versions"),
        F.min("arrived_at").alias("first_arrived"),
        F.max("arrived_at").alias("last_arrived"),
    )
    return grouped.where(F.col("copies") >= 2)


def upsert_photo_table(spark: SparkSession, d: str) -> DataFrame:
    """The photo table keyed by photo id, later deliveries replacing earlier ones."""
    return tables.fill_photo_table(spark, _dump(spark, d), storage.work_dir(spark, "upsert_photo_table")).read()


def tag_count_by_country_job(spark: SparkSession, d: str) -> DataFrame:
    """Per-country tag counts, also written as one sorted text file."""
    out = storage.work_dir(spark, "tag_count_by_country_job")
    return jobs.tag_count_job(_dump(spark, d).select("value"), _boxes(spark, d), out).result


def country_tag_counts(spark: SparkSession, d: str) -> DataFrame:
    """(country, tag, cnt) without writing any output."""
    return pipelines.tag_counts_by_country(_dump(spark, d).select("value"), _boxes(spark, d))


def top_tags_exact_packed(spark: SparkSession, d: str) -> DataFrame:
    """Exact top 10 tags per country packed as 'tag:n, tag:n'."""
    return pipelines.top_tags_by_country(_dump(spark, d).select("value"), _boxes(spark, d), k=K)


def exact_top_tags_by_country(spark: SparkSession, d: str) -> DataFrame:
    """Exact top 10 tags per country as ranked rows."""
    return ranking.top_k(country_tag_counts(spark, d), "country", "tag", k=K).select("country", "tag", "cnt", "rank")


def top_tags_by_country_job(spark: SparkSession, d: str) -> DataFrame:
    """One-pass packed top 10 per country, pruned to 30 tags per source file."""
    out = storage.work_dir(spark, "top_tags_by_country_job")
    return jobs.top_tags_job(_dump(spark, d).select("source_file", "value"), _boxes(spark, d), out, K).result


def top_tags_by_country_engine_splits(spark: SparkSession, d: str) -> DataFrame:
    """One-pass packed top 10 pruned at this engine's own input splits.

    Like the one-pass job, but each scan task (input split) is a shard and
    keeps only 30 tags per country before the final sum, the way a per-split
    combiner prunes. The result depends on how the files split into tasks.
    """
    dump = read_table(spark, d, "photo_dump", spread=False).select(F.spark_partition_id().alias("split"), "value")
    occ = tag_occurrences(dump, _boxes(spark, d))
    per_split = occ.groupBy("split", "country", "tag").agg(F.count(F.lit(1)).alias("cnt"))
    ranked = ranking.pruned_top_k(per_split, "country", "tag", "split", k=K, factor=3, order="utf16")
    return ranking.pack_ranking(ranked, "country")


def top_tags_two_stage_job(spark: SparkSession, d: str, counts_folder: str | None = None, k: int = K) -> DataFrame:
    """Exact counts stored as text, then ranked from the stored text.

    With the ``counts_folder`` of an earlier call the counts are reused, so
    another ``k`` needs no new scan.
    """
    root = storage.work_dir(spark, "top_tags_two_stage_job")
    res = jobs.top_tags_two_stage_job(
        spark, _dump(spark, d).select("value"), _boxes(spark, d), counts_folder or f"{root}/counts", f"{root}/ranked", k
    )
    return res.result.select("country", "tag", "cnt", "rank")


def pruned_top_k_by_shard(spark: SparkSession, d: str) -> DataFrame:
    """Top 10 per country with every shard pruned to 30 (shard = photo_id mod 4)."""
    occ = tag_occurrences(_dump(spark, d).select("value"), _boxes(spark, d))
    shard = F.pmod(F.col("photo_id").try_cast("bigint"), F.lit(4))
    pid = F.col("photo_id")
    shard = F.when(pid.rlike("^[+-]?[0-9]+$"), shard)
    per_shard = occ.withColumn("shard", shard).groupBy("shard", "country", "tag").agg(F.count(F.lit(1)).alias("cnt"))
    return ranking.pruned_top_k(per_shard, "country", "tag", "shard", k=K, factor=3).select("country", "tag", "cnt", "rank")


def pruned_top_k_error(spark: SparkSession, d: str) -> DataFrame:
    """Per country: how far the one-pass pruned top 10 is from the exact one.

    Exact counts are summed from the same per-file counts the pruning uses,
    so the dump is scanned once for both rankings.
    """
    occ = tag_occurrences(_dump(spark, d).select("source_file", "value"), _boxes(spark, d))
    per_shard = occ.groupBy("source_file", "country", "tag").agg(F.count(F.lit(1)).alias("cnt"))
    counts = per_shard.groupBy("country", "tag").agg(F.sum("cnt").cast("bigint").alias("cnt"))
    exact = ranking.top_k(counts, "country", "tag", k=K).select("country", "tag")
    pruned = ranking.pruned_top_k(per_shard, "country", "tag", "source_file", k=K, factor=3, order="utf16").select(
        "country", "tag", F.col("cnt").alias("pruned_cnt")
    )
    pruned_exact = pruned.join(counts, ["country", "tag"], "left")
    under = pruned_exact.groupBy("country").agg(
        F.sum(F.col("cnt") - F.col("pruned_cnt")).cast("bigint").alias("undercount")
    )
    shared = exact.join(pruned.select("country", "tag"), ["country", "tag"], "left_semi").groupBy("country").agg(
        F.count(F.lit(1)).alias("shared")
    )
    sizes = exact.groupBy("country").agg(F.count(F.lit(1)).cast("int").alias("exact_tags"))
    out = sizes.join(shared, "country", "left").join(under, "country", "left")
    out = out.select(
        "country",
        "exact_tags",
        F.coalesce(F.col("shared"), F.lit(0)).cast("int").alias("shared"),
        F.coalesce(F.col("undercount"), F.lit(0)).cast("bigint").alias("undercount"),
    )
    return out.select("country", "exact_tags", "shared", (F.col("exact_tags") - F.col("shared")).cast("int").alias("missing"), "undercount")


def tag_counts_global(spark: SparkSession, d: str) -> DataFrame:
    """(tag, cnt, records) over all records, located or not."""
    recs = dump_fields(_dump(spark, d).select("value"), ["user_tags"])
    return tag_counts_with_records(recs, "user_tags")


def top_tags_global(spark: SparkSession, d: str) -> DataFrame:
    """The 20 most used tags over all records."""
    recs = dump_fields(_dump(spark, d).select("value"), ["user_tags"])
    counts = explode_tags(recs, "user_tags", "tag").groupBy("tag").agg(F.count(F.lit(1)).alias("cnt"))
    return ranking.top_k(counts, [], "tag", k=20).select("tag", "cnt", "rank")


def country_summary(spark: SparkSession, d: str) -> DataFrame:
    """Per region: placed records, tagged ones, tag occurrences and distinct tags.

    One pass: each placed record emits a record row (tag null) carrying its
    counts, and one row per distinct kept tag; grouping by (country, tag)
    and then by country gives all four figures without a join.
    """
    located = located_records(_dump(spark, d).select("value"), _boxes(spark, d))
    tags = F.col("_tags")
    n = F.size(F.coalesce(tags, F.array().cast("array<string>")))
    record_row = F.array(F.struct(F.lit(None).cast("string").alias("tag"), F.lit(1).alias("photo"), (n > 0).cast("int").alias("tagged"), n.alias("occ")))
    tag_rows = F.transform(
        F.coalesce(F.array_distinct(tags), F.array().cast("array<string>")),
        lambda t: F.struct(t.alias("tag"), F.lit(0).alias("photo"), F.lit(0).alias("tagged"), F.lit(0).alias("occ")),
    )
    rows = located.select("country", tag_array("user_tags").alias("_tags")).select(
        "country", F.explode(F.concat(record_row, tag_rows)).alias("_r")
    )
    per_tag = rows.groupBy("country", F.col("_r.tag").alias("tag")).agg(
        F.sum("_r.photo").alias("photo"), F.sum("_r.tagged").alias("tagged"), F.sum("_r.occ").alias("occ")
    )
    return per_tag.groupBy("country").agg(
        F.sum("photo").cast("bigint").alias("photos"),
        F.sum("tagged").cast("bigint").alias("tagged_photos"),
        F.sum("occ").cast("bigint").alias("occurrences"),
        F.count_if(F.col("tag").isNotNull()).alias("distinct_tags"),
    )


def top_tags_by_user(spark: SparkSession, d: str) -> DataFrame:
    """Each user's 5 most used tags."""
    recs = dump_fields(_dump(spark, d).select("value"), ["user_nsid", "user_tags"])
    counts = explode_tags(recs, "user_tags", "tag").groupBy("user_nsid", "tag").agg(F.count(F.lit(1)).alias("cnt"))
    return ranking.top_k(counts, "user_nsid", "tag", k=5).select("user_nsid", "tag", "cnt", "rank")


def top_countries_per_tag(spark: SparkSession, d: str) -> DataFrame:
    """For each tag, the 3 regions using it most."""
    counts = country_tag_counts(spark, d)
    return ranking.top_k(counts, "tag", "country", k=3).select("tag", "country", "cnt", "rank")


def tag_counts_by_country_dedup(spark: SparkSession, d: str) -> DataFrame:
    """Per-country tag counts over the latest version of each photo.

    Only the fields the counts use (tags and coordinates) travel through the
    shuffle that picks each photo's latest delivery, not the whole raw line
    with its long free-text fields.
    """
    recs = dump_fields(_dump(spark, d), ["photo_id", "user_tags", "lon", "lat"]).where(F.col("photo_id") != "")
    latest = latest_per_key(recs, ["photo_id"], ["arrived_at", "source_file", "line_no"], ["user_tags", "lon", "lat"])
    parsed = latest.select("user_tags", java_double("lon").alias("lon"), java_double("lat").alias("lat"))
    placed = geo.assign_country(parsed, _boxes(spark, d), how="inner")
    return tag_counts(explode_tags(placed.select("country", "user_tags"), "user_tags", "tag"))


def approx_top_tags_by_country(spark: SparkSession, d: str) -> DataFrame:
    """Approximate top 10 tags per country from bounded sketches (e = 0.001)."""
    occ = tag_occurrences(_dump(spark, d).select("value"), _boxes(spark, d))
    return sketches.approx_top_items(occ, ["country"], "tag", k=K, error=0.001, few_groups=True).select("country", "tag", "cnt", "rank")


def approx_distinct_tags_per_country(spark: SparkSession, d: str) -> DataFrame:
    """HyperLogLog estimate of distinct tags per country."""
    occ = tag_occurrences(_dump(spark, d).select("value"), _boxes(spark, d))
    return sketches.approx_distinct(occ, ["country"], "tag", "distinct_tags")


def incremental_tag_counts(spark: SparkSession, d: str) -> DataFrame:
    """Tag counts per country over all stored landing days, with the latest day that added to each."""
    return tables.total_counts(tables.fill_day_counts(spark, _dump(spark, d), _boxes(spark, d), storage.work_dir(spark, "incremental_tag_counts")))


def daily_tag_count_store(spark: SparkSession, d: str, folder: str | None = None) -> DataFrame:
    """Tag counts per landing day and country, kept in ``folder``; only days that it lacks are counted."""
    store = tables.fill_day_counts(spark, _dump(spark, d), _boxes(spark, d), folder or storage.work_dir(spark, "daily_tag_count_store"))
    return store.rows().select("landing_day", "country", "tag", "cnt")


def withdraw_photos(spark: SparkSession, d: str) -> DataFrame:
    """Daily tag counts after all photos whose id ends in 77 were withdrawn from the stored tables."""
    root = storage.work_dir(spark, "withdraw_photos")
    dump, boxes = _dump(spark, d), _boxes(spark, d)
    photos = tables.fill_photo_table(spark, dump, f"{root}/photos")
    counts = tables.fill_day_counts(spark, dump, boxes, f"{root}/counts")
    withdrawn = photos.read().select("photo_id").where(F.col("photo_id").endswith("77"))
    withdrawn.write.parquet(f"{root}/requests")  # the photo table that it is read from changes below
    tables.withdraw_photos(spark, spark.read.parquet(f"{root}/requests"), dump, boxes, photos.path, counts.path, f"{root}/withdrawn")
    return counts.rows().select("landing_day", "country", "tag", "cnt")


# ---------------------------------------------------------------- stored counts


def load_stored_counts(spark: SparkSession, d: str) -> DataFrame:
    """Parsed stored count lines; rejected lines go to a quarantine table."""
    root = storage.work_dir(spark, "load_stored_counts")
    accepted, rejected = split_count_lines(_count_lines(spark, d))
    rejected.select("source_file", "line_no", "value", "reason").write.mode("errorifexists").parquet(f"{root}/quarantine")
    return accepted.select("source_file", "line_no", "country", "tag", "cnt")


def merge_count_shards(spark: SparkSession, d: str) -> DataFrame:
    """One 64-bit total and line count per stored (country, tag)."""
    accepted, _ = split_count_lines(_count_lines(spark, d))
    return ranking.merge_counts(accepted, ["country", "tag"], "cnt", lines="lines")


def top_k_from_counts_job(spark: SparkSession, d: str) -> DataFrame:
    """Stored lines ranked per country (K = 10, rows unmerged), also written."""
    out = storage.work_dir(spark, "top_k_from_counts_job")
    return jobs.top_k_from_counts_job(_count_lines(spark, d).select("value"), out, K).result.select("country", "tag", "cnt", "rank")


def top_k_from_merged_counts(spark: SparkSession, d: str) -> DataFrame:
    """Top 10 per country over counts merged across runs and files."""
    merged = merge_count_shards(spark, d)
    return ranking.top_k(merged, "country", "tag", k=K).select("country", "tag", "cnt", "rank")


def top_tags_packed_from_merged_counts(spark: SparkSession, d: str) -> DataFrame:
    """Merged stored counts ranked and packed per country (non-empty tags)."""
    merged = merge_count_shards(spark, d).where(F.col("tag") != "")
    ranked = ranking.top_k(merged, "country", "tag", k=K)
    return ranking.pack_ranking(ranked, "country")


def stored_counts_unknown_countries(spark: SparkSession, d: str) -> DataFrame:
    """Stored country values that match no region code, with lines and count."""
    accepted, _ = split_count_lines(_count_lines(spark, d))
    per_country = accepted.groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("cnt").cast("bigint").alias("cnt")
    )
    codes = geo.bounded_broadcast(_boxes(spark, d).select("country"))
    return per_country.join(codes, "country", "left_anti")


# ---------------------------------------------------------------- reference SQL

_SQL_DIR = os.path.dirname(os.path.abspath(__file__))


def reference_sql(name: str) -> str:
    """DuckDB SQL stating a query's result, from ``<name>.sql`` beside this module.

    The SQL reads the base tables as views under their own names. A
    ``{stored_counts}`` placeholder is replaced by the stored-count parser.
    """
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    if "{stored_counts}" in text:
        text = text.replace("{stored_counts}", reference_sql("stored_counts"))
    return text


# ---------------------------------------------------------------- further reports


def region_tag_share(spark: SparkSession, d: str) -> DataFrame:
    """Per region: tag occurrences, those of its top 10 tags, and their share.

    A high share means a few tags dominate the region's vocabulary.
    """
    counts = country_tag_counts(spark, d)
    totals = counts.groupBy("country").agg(F.sum("cnt").cast("bigint").alias("occurrences"))
    top = ranking.top_k(counts, "country", "tag", k=K).groupBy("country").agg(F.sum("cnt").cast("bigint").alias("top_occurrences"))
    per = totals.join(top, "country")
    return per.withColumn("top_share", F.col("top_occurrences") / F.col("occurrences"))


def user_country_spread(spark: SparkSession, d: str) -> DataFrame:
    """Per user: placed records, regions reached, and the main region's share.

    Records are counted per (user, region) first, so a user owning a large
    part of the feed is combined map-side before the per-user totals.
    """
    located = located_records(_dump(spark, d).select("value"), _boxes(spark, d), extra=["user_nsid"])
    per_pair = located.groupBy("user_nsid", "country").agg(F.count(F.lit(1)).alias("n"))
    per_user = per_pair.groupBy("user_nsid").agg(
        F.sum("n").cast("bigint").alias("photos"),
        F.count(F.lit(1)).alias("countries"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("country"))).alias("_top"),
    )
    # The main region has the most records; ties go to the lowest code.
    return per_user.select(
        "user_nsid",
        "photos",
        "countries",
        F.col("_top.country").alias("main_country"),
        (-F.col("_top.neg") / F.col("photos")).alias("main_share"),
    )


def tag_first_seen_by_country(spark: SparkSession, d: str) -> DataFrame:
    """Per (region, tag): the earliest upload time and landing time seen.

    Upload times come from the record's Unix-seconds upload field (records
    without one still give a landing time). Shows tags spreading between
    regions over time.
    """
    dump = _dump(spark, d).select("arrived_at", "value")
    located = located_records(dump, _boxes(spark, d), extra=["date_uploaded"])
    secs = unix_seconds("date_uploaded")
    occ = explode_tags(located.select("arrived_at", "country", secs.alias("_up"), "user_tags"), "user_tags", "tag")
    agg = occ.groupBy("country", "tag").agg(F.min("_up").alias("_up"), F.min("arrived_at").alias("first_landed"))
    return agg.select("country", "tag", F.timestamp_seconds("_up").alias("first_uploaded"), "first_landed")


def corpus_line_length_stats(spark: SparkSession, d: str) -> DataFrame:
    """Per corpus folder: lines, and line length and words per line (median, 90th percentile, max).

    Lengths are counted in characters of the trimmed line; words as the word
    count splits them. Percentiles are approximate (a mergeable quantile
    summary, relative rank error about 1/10,000), maxima exact; sizes the
    word-count job's per-line work.
    """
    lines = _corpus(spark, d).select(words.genre_of("source_file").alias("genre"), java_trim("value").alias("_t"))
    n_words = F.when(F.col("_t") == "", F.lit(0)).otherwise(F.size(split_words(F.col("_t"))))
    sized = lines.select("genre", F.length("_t").alias("_chars"), n_words.alias("_words"))
    return sized.groupBy("genre").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("_chars", 0.5, 10000).alias("chars_p50"),
        F.percentile_approx("_chars", 0.9, 10000).alias("chars_p90"),
        F.max("_chars").alias("chars_max"),
        F.percentile_approx("_words", 0.5, 10000).alias("words_p50"),
        F.percentile_approx("_words", 0.9, 10000).alias("words_p90"),
        F.max("_words").alias("words_max"),
    )


def late_arrival_profile_by_country(spark: SparkSession, d: str) -> DataFrame:
    """Per region: placed records by landing delay after upload.

    Delay is landing time minus the Unix-seconds upload field; records
    without one are left out. Buckets: on time (at most two days), two to
    twenty days, and later; with the largest delay seen. Helps tune the
    two-day lateness rule of the daily upload counts.
    """
    located = located_records(_dump(spark, d).select("arrived_at", "value"), _boxes(spark, d), extra=["date_uploaded"])
    up = unix_seconds("date_uploaded")
    delay = (F.unix_micros("arrived_at") - up * F.lit(1_000_000)) / F.lit(1_000_000)
    timed = located.select("country", delay.alias("_d")).where(F.col("_d").isNotNull())
    day = 86_400
    return timed.groupBy("country").agg(
        F.count(F.lit(1)).alias("photos"),
        F.count_if(F.col("_d") <= 2 * day).alias("on_time"),
        F.count_if((F.col("_d") > 2 * day) & (F.col("_d") <= 20 * day)).alias("late_2_to_20_days"),
        F.count_if(F.col("_d") > 20 * day).alias("later"),
        F.max("_d").cast("double").alias("max_delay_seconds"),
    )


def photo_edit_history(spark: SparkSession, d: str) -> DataFrame:
    """Per photo delivered more than once: how its tags and coordinates changed.

    For each photo id (records with a non-empty field 0): deliveries, distinct
    lines, distinct decoded tag lists and distinct raw coordinate pairs among
    them, the first and last landing times, and whether the last delivery's
    tags or coordinates differ from the first's (by arrived_at, source_file,
    line_no). Everything is an aggregate with a map-side step, so a photo
    re-sent very many times is combined before the shuffle.
    """
    dump = _dump(spark, d)
    recs = dump.select(
        "source_file", "line_no", "arrived_at", F.sha2("value", 256).alias("_line"), fields_of("value").alias("_f")
    ).where(F.size("_f") >= MIN_FIELDS)
    f = F.col("_f")
    staged = recs.select(
        F.get(f, 0).alias("photo_id"),
        "arrived_at",
        F.struct("arrived_at", "source_file", "line_no").alias("_at"),
        "_line",
        F.coalesce(tag_array(F.get(f, 8)), F.array().cast("array<string>")).alias("_tags"),
        F.struct(F.get(f, 10).alias("lon"), F.get(f, 11).alias("lat")).alias("_xy"),
    ).where(F.col("photo_id") != "")
    # Equal lines are merged first; the few versions of a photo that are left are then told apart in one place.
    versions = staged.groupBy("photo_id", "_line").agg(
        F.count(F.lit(1)).alias("n"), F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"),
        F.min("_at").alias("_from"), F.max("_at").alias("_to"), F.first("_tags").alias("_tags"), F.first("_xy").alias("_xy"),
    )
    per_photo = versions.groupBy("photo_id").agg(
        F.sum("n").alias("deliveries"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.size(F.collect_set("_tags")).cast("bigint").alias("tag_versions"),
        F.size(F.collect_set("_xy")).cast("bigint").alias("coordinate_versions"),
        F.min("first").alias("first_arrived"),
        F.max("last").alias("last_arrived"),
        F.min(F.struct("_from", "_tags", "_xy")).alias("_first"),
        F.max(F.struct("_to", "_tags", "_xy")).alias("_last"),
    )
    return per_photo.where(F.col("deliveries") >= 2).select(
        "photo_id",
        "deliveries",
        "distinct_lines",
        "tag_versions",
        "coordinate_versions",
        "first_arrived",
        "last_arrived",
        (F.col("_first._tags") != F.col("_last._tags")).alias("tags_changed"),
        (F.col("_first._xy") != F.col("_last._xy")).alias("coordinates_changed"),
    )


def tag_trend_by_week(spark: SparkSession, d: str) -> DataFrame:
    """Per region and upload week: the top 10 tags, their counts and the change from the week before.

    Weeks are Monday-based UTC weeks of the Unix-seconds upload field
    (records without one are left out). Counts per (region, week, tag) are
    ranked per (region, week); each kept tag's count in the previous week comes
    from the row before it among the weeks of its (region, tag), 0 when unused.
    """
    dump = _dump(spark, d).select("value")
    located = located_records(dump, _boxes(spark, d), extra=["date_uploaded"])
    up = unix_seconds("date_uploaded")
    # Day 0 was a Thursday, so Mondays are the days 4, 11, 18, ...
    week = F.date_from_unix_date((F.floor((F.floor(up / 86400) + 3) / 7) * 7 - 3).cast("int"))
    occ = explode_tags(located.select("country", week.alias("week"), "user_tags").where(F.col("week").isNotNull()), "user_tags", "tag")
    counts = occ.groupBy("country", "week", "tag").agg(F.count(F.lit(1)).alias("cnt"))
    earlier = Window.partitionBy("country", "tag").orderBy("week")
    before = F.when(F.lag("week").over(earlier) == F.date_sub("week", 7), F.lag("cnt").over(earlier))
    counts = counts.withColumn("previous_cnt", F.coalesce(before, F.lit(0)).cast("bigint"))
    top = ranking.top_k(counts, ["country", "week"], "tag", k=K)
    return top.select("country", "week", "rank", "tag", "cnt", "previous_cnt", (F.col("cnt") - F.col("previous_cnt")).cast("bigint").alias("change"))


def country_photo_density(spark: SparkSession, d: str) -> DataFrame:
    """Per region: placed records, its box area in square degrees, and records per square degree.

    Regions that receive no record are listed with 0; a single-point box has
    area 0 and no density. Compares coverage between large and small boxes.
    """
    located = located_records(_dump(spark, d).select("value"), _boxes(spark, d))
    per = located.groupBy("country").agg(F.count(F.lit(1)).alias("photos"))
    boxes = geo.country_table(_boxes(spark, d)).where(~F.col("is_inverted"))
    area = (F.col("max_lon") - F.col("min_lon")) * (F.col("max_lat") - F.col("min_lat"))
    regions = geo.bounded_broadcast(boxes.select("country", area.alias("area")))
    out = regions.join(per, "country", "left").select(
        "country", F.coalesce("photos", F.lit(0)).cast("bigint").alias("photos"), "area"
    )
    return out.withColumn("density", F.when(F.col("area") > 0, F.col("photos") / F.col("area")))
