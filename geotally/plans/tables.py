"""Tables kept by landing day, filled from the photo dump.

A landing day is the UTC date of ``arrived_at``. Each day is a partition of its
own (see :class:`~geotally.operators.keyed.BatchTable`): a run adds the days
that a table lacks, and a day that was delivered again can be done anew.

* The photo table holds each day's latest record of a photo; read over all days,
  the latest record of a photo is the one with the greatest (arrived_at,
  source_file, line_no).
* The tag count store holds each day's tag occurrences per country and tag.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotally.operators.keyed import BatchTable, latest_per_key
from geotally.operators.tags import tag_occurrences
from geotally.sources.photos import MIN_FIELDS, fields_of

PHOTO_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("photo_id", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

DAY_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("cnt", T.LongType()),
    ]
)


def landing_day(col: str = "arrived_at") -> Column:
    """The UTC calendar day of a landing time, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(col)) / F.lit(86_400_000_000)).cast("int"))


def landing_days(dump: DataFrame) -> set[date]:
    """The distinct landing days of a dump, a few hundred a year."""
    return {r.day for r in dump.select(landing_day().alias("day")).distinct().collect()}


def landed_on(rows: DataFrame, days: Iterable[date]) -> DataFrame:
    """Rows that landed on ``days``.

    The condition is on ``arrived_at`` itself, one range for each run of days,
    so the scan skips files and row groups of other days.
    """
    ranges: list[list[date]] = []
    for day in sorted(days):
        if ranges and ranges[-1][1] == day:
            ranges[-1][1] = day + timedelta(days=1)
        else:
            ranges.append([day, day + timedelta(days=1)])
    wanted = F.lit(False)
    for start, end in ranges:
        first, after = (F.lit(datetime(d.year, d.month, d.day, tzinfo=UTC)) for d in (start, end))
        wanted = wanted | ((F.col("arrived_at") >= first) & (F.col("arrived_at") < after))
    return rows.where(wanted)


def _todo(table: BatchTable, dump: DataFrame, redo: Iterable[date]) -> set[date]:
    """The days of the dump that the table lacks, and those to do again."""
    return (landing_days(dump) - table.batches()) | set(redo)


def latest_photo(df: DataFrame) -> DataFrame:
    """One row per photo id: the greatest (arrived_at, source_file, line_no)."""
    return latest_per_key(df, ["photo_id"], ["arrived_at", "source_file", "line_no"], ["value"])


def photo_records(dump: DataFrame) -> DataFrame:
    """Dump records with a non-empty photo id, in the columns of the photo table."""
    recs = dump.select("source_file", "line_no", "arrived_at", "value", fields_of("value").alias("_f"))
    kept = recs.where(F.size("_f") >= MIN_FIELDS).withColumn("photo_id", F.get("_f", F.lit(0)))
    return kept.where(F.col("photo_id") != "").select(*PHOTO_TABLE_SCHEMA.names)


def photo_table(spark: SparkSession, path: str) -> BatchTable:
    """The photo table stored by landing day under ``path``."""
    return BatchTable(spark, path, PHOTO_TABLE_SCHEMA, latest_photo, "landing_day", T.DateType())


def fill_photo_table(spark: SparkSession, dump: DataFrame, path: str, redo: Iterable[date] = ()) -> BatchTable:
    """Add the landing days that the photo table at ``path`` lacks; do those in ``redo`` again."""
    table = photo_table(spark, path)
    if days := _todo(table, dump, redo):
        rows = photo_records(landed_on(dump, days)).withColumn("landing_day", landing_day())
        latest = latest_per_key(rows, ["landing_day", "photo_id"], ["arrived_at", "source_file", "line_no"], ["value"])
        table.replace(latest, days)
    return table


def day_count_table(spark: SparkSession, path: str) -> BatchTable:
    """The tag counts stored by landing day under ``path``."""
    return BatchTable(spark, path, DAY_COUNTS_SCHEMA, None, "landing_day", T.DateType())


def count_days(dump: DataFrame, boxes: DataFrame, days: Iterable[date]) -> DataFrame:
    """``(landing_day, country, tag, cnt)`` of the tag occurrences that landed on ``days``."""
    landed = landed_on(dump, days).select("value", landing_day().alias("landing_day"))
    return tag_occurrences(landed, boxes).groupBy("landing_day", "country", "tag").agg(F.count(F.lit(1)).alias("cnt"))


def fill_day_counts(spark: SparkSession, dump: DataFrame, boxes: DataFrame, path: str, redo: Iterable[date] = ()) -> BatchTable:
    """Count the landing days that the store at ``path`` lacks; count those in ``redo`` again."""
    table = day_count_table(spark, path)
    if days := _todo(table, dump, redo):
        table.replace(count_days(dump, boxes, days), days)
    return table


def total_counts(table: BatchTable) -> DataFrame:
    """``(country, tag, cnt, last_day)`` over all stored days; ``last_day`` is the latest that added to a count."""
    return table.rows().groupBy("country", "tag").agg(F.sum("cnt").cast("bigint").alias("cnt"), F.max("landing_day").alias("last_day"))


WITHDRAWN_SCHEMA = T.StructType([T.StructField("photo_id", T.StringType())])


def withdraw_photos(spark: SparkSession, withdrawn: DataFrame, dump: DataFrame, boxes: DataFrame, photos_path: str, counts_path: str, withdrawn_path: str) -> None:
    """Take the photos in ``withdrawn`` (``photo_id``) out of the photo table and the tag counts.

    All ids withdrawn so far are kept under ``withdrawn_path``. Days that hold a
    record of a newly listed photo are done again without all of these photos
    and replaced, so a repeated id or a run after a stopped one subtracts nothing
    twice. Other days aren't touched. Null ids are ignored.
    """
    listed = withdrawn.select(F.col("photo_id").cast("string").alias("photo_id")).where("photo_id IS NOT NULL").distinct()
    known = BatchTable(spark, withdrawn_path, WITHDRAWN_SCHEMA, lambda df: df.select("photo_id").distinct())
    known.put(listed, max(known.batches(), default=0) + 1)
    records = photo_records(dump)
    days = {r.day for r in records.join(listed, "photo_id", "left_semi").select(landing_day().alias("day")).distinct().collect()}
    if not days:
        return
    public = records_without(landed_on(dump, days), known.read())
    day_count_table(spark, counts_path).replace(count_days(public, boxes, days), days)
    photos = photo_table(spark, photos_path)
    rows = photo_records(public).withColumn("landing_day", landing_day())
    photos.replace(latest_per_key(rows, ["landing_day", "photo_id"], ["arrived_at", "source_file", "line_no"], ["value"]), days)


def records_without(dump: DataFrame, photo_ids: DataFrame) -> DataFrame:
    """Dump lines but for the records of the photos listed in ``photo_id``."""
    keyed = dump.withColumn("photo_id", F.get(fields_of("value"), F.lit(0)))
    return keyed.join(photo_ids.select("photo_id"), "photo_id", "left_anti").drop("photo_id")
