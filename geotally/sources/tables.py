"""The landed tables and their declared schemas.

Each table is read with an explicit schema rather than an inferred one, so a
file with a drifting schema fails loudly instead of changing results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw photo metadata lines, one per landed text line.
PHOTO_DUMP_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Lines of plain-text documents.
CORPUS_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

# Stored 'COUNTRY:tag TAB count' lines written by earlier counting runs.
COUNT_LINES_SCHEMA = CORPUS_LINES_SCHEMA

# Region bounding boxes with their stored centres.
COUNTRY_BOXES_SCHEMA = T.StructType(
    [
        T.StructField("ordinal", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("min_lon", T.DoubleType()),
        T.StructField("min_lat", T.DoubleType()),
        T.StructField("max_lon", T.DoubleType()),
        T.StructField("max_lat", T.DoubleType()),
        T.StructField("centre_lon", T.DoubleType()),
        T.StructField("centre_lat", T.DoubleType()),
    ]
)

_SCHEMAS = {
    "photo_dump": PHOTO_DUMP_SCHEMA,
    "corpus_lines": CORPUS_LINES_SCHEMA,
    "count_lines": COUNT_LINES_SCHEMA,
    "country_boxes": COUNTRY_BOXES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


# Tables of raw lines whose per-row work (splitting, decoding) is heavy.
_LINE_TABLES = {"photo_dump", "corpus_lines", "count_lines", "documents"}


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read a landed table, with its declared schema when it has one.

    A line table whose files split into fewer scan tasks than the cluster
    runs at once is spread over the cores (see :func:`spread_small_input`),
    unless ``spread`` is false because the scan splits themselves matter.
    """
    reader = spark.read
    schema = _SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(data_dir, name))
    return spread_small_input(df) if spread and name in _LINE_TABLES else df


# Inputs up to this size (as stored) may be spread with a shuffle; larger
# ones are left to their own scan splits, since moving them costs more than
# it saves.
SPREAD_MAX_BYTES = 1 << 30


def spread_small_input(df: DataFrame, max_bytes: int = SPREAD_MAX_BYTES) -> DataFrame:
    """Round-robin a small, few-split input over the default parallelism.

    A small table stored as one row group is scanned by one task, and every
    narrow step after it (splitting lines, decoding tags) would run there
    too. When the scan has fewer partitions than the cluster's default
    parallelism and the input is at most ``max_bytes`` (Spark's own size
    estimate of the scan), one cheap shuffle of the raw rows lets all cores
    share that work. Larger inputs are left as they are.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return df.repartition(target) if size <= max_bytes else df
