"""Readers for landed tables and text files, and the text sinks."""

from geotally.sources.tables import (
    CORPUS_LINES_SCHEMA,
    COUNT_LINES_SCHEMA,
    COUNTRY_BOXES_SCHEMA,
    PHOTO_DUMP_SCHEMA,
    read_table,
    table_path,
)
from geotally.sources.lines import read_lines, read_value_lines
from geotally.sources.photos import PHOTO_FIELDS, load_photos, split_photo_lines
from geotally.sources.counts import load_counts, split_count_lines
from geotally.sources.sinks import write_lines, write_table

__all__ = [
    "CORPUS_LINES_SCHEMA",
    "COUNT_LINES_SCHEMA",
    "COUNTRY_BOXES_SCHEMA",
    "PHOTO_DUMP_SCHEMA",
    "read_table",
    "table_path",
    "read_lines",
    "read_value_lines",
    "PHOTO_FIELDS",
    "load_photos",
    "split_photo_lines",
    "load_counts",
    "split_count_lines",
    "write_lines",
    "write_table",
]
