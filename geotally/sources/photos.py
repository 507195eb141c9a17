"""Loading raw photo metadata lines into a 23-column table.

A line holds 23 tab-separated fields with no quoting. Empty fields are kept;
a line with fewer than 12 fields (the empty line included) is not a record
and is set aside; fields after the 23rd are ignored; a field beyond the end
of a shorter line is null. Nothing is decoded, trimmed or cast here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names of the 23 fields, in line order (0-based index = position).
PHOTO_FIELDS = [
    "photo_id",
    "user_nsid",
    "user_nickname",
    "date_taken",
    "date_uploaded",
    "capture_device",
    "title",
    "description",
    "user_tags",
    "machine_tags",
    "lon",
    "lat",
    "accuracy",
    "page_url",
    "download_url",
    "license_name",
    "license_url",
    "server_id",
    "farm_id",
    "secret",
    "secret_original",
    "extension_original",
    "media_marker",
]

# A record needs at least the fields up to latitude (index 11).
MIN_FIELDS = 12

FIELD_INDEX = {name: i for i, name in enumerate(PHOTO_FIELDS)}


def fields_of(value: Column | str) -> Column:
    """The tab-separated fields of a raw line, empty ones included."""
    v = F.col(value) if isinstance(value, str) else value
    return F.split(v, "\t", -1)


def field(fields: Column, name: str) -> Column:
    """One named field from a fields array; null beyond the line's end."""
    return F.get(fields, FIELD_INDEX[name])


def is_record(value: Column | str) -> Column:
    """True for lines with at least 12 fields."""
    return F.size(fields_of(value)) >= MIN_FIELDS


def split_photo_lines(dump: DataFrame, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """Split landed lines into records (23 named fields) and set-aside lines.

    Both outputs keep every other input column (provenance such as
    ``source_file``, ``line_no``, ``arrived_at``). Records drop ``value``.
    """
    keep = [c for c in dump.columns if c != value]
    with_fields = dump.withColumn("_fields", fields_of(value))
    records = with_fields.where(F.size("_fields") >= MIN_FIELDS).select(
        *keep, *[F.get(F.col("_fields"), i).alias(n) for i, n in enumerate(PHOTO_FIELDS)]
    )
    rejected = with_fields.where(F.size("_fields") < MIN_FIELDS).select(*keep, value)
    return records, rejected


def load_photos(dump: DataFrame, value: str = "value") -> DataFrame:
    """The loaded-record table: provenance columns plus the 23 raw fields."""
    return split_photo_lines(dump, value)[0]
