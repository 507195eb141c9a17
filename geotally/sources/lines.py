"""Line sources: the input of every batch job is a set of text lines.

Lines come either from text files or directories (Spark's text reader splits
on LF, CR and CRLF) or from the ``value`` column of a landed line table.
Several paths act as ``UNION ALL``; a path listed twice is read twice, as the
word count's command line does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.sources.tables import CORPUS_LINES_SCHEMA


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read text files or folders as one ``value`` column, invalid UTF-8 repaired."""
    if not paths:
        raise ValueError("read_lines needs at least one path")
    df = spark.read.text(list(paths))
    return df.select(F.make_valid_utf8("value").alias("value"))


def read_value_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read landed line tables (Parquet with a ``value`` column) as lines."""
    if not paths:
        raise ValueError("read_value_lines needs at least one path")
    return spark.read.schema(CORPUS_LINES_SCHEMA).parquet(*paths).select("value")


def select_prefixes(lines: DataFrame, prefixes: Sequence[str], path_col: str = "source_file") -> DataFrame:
    """Concatenate the rows selected by each listed path prefix.

    A row matched by two listed prefixes (or by one prefix listed twice)
    appears twice, as when the same input path is given twice. The table is
    scanned once: each row is repeated once per matching listing, and the
    disjunction of the prefixes is pushed to the scan.
    """
    if not prefixes:
        raise ValueError("select_prefixes needs at least one prefix")
    path = F.col(path_col)
    any_match = None
    for p in prefixes:
        cond = path.startswith(p)
        any_match = cond if any_match is None else (any_match | cond)
    listed = F.array(*[F.lit(p) for p in prefixes])
    matches = F.filter(listed, lambda p: path.startswith(p))
    return (
        lines.where(any_match)
        .withColumn("_listing", F.explode(matches))
        .drop("_listing")
    )
