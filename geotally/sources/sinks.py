"""Text sinks: results written as 'key TAB value' lines.

Text is written with Spark's text writer rather than CSV: the line layout has
no quoting, and a CSV writer would quote and trim fields. Writing fails when
the output folder already exists, so a finished result is never overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_lines(
    df: DataFrame,
    path: str,
    line: Column,
    partitions: int = 1,
    order_by: Sequence[Column | str] | None = None,
    partition_by: Sequence[Column | str] | None = None,
    bounded: bool = False,
) -> None:
    """Write one text line per row into ``partitions`` files.

    With one file, rows are sorted globally by ``order_by`` with a
    distributed range sort and streamed into a single writer; when the
    caller knows the result is small (``bounded``, e.g. a few rows per
    group) it is gathered and sorted in the writer task directly. With several
    files, rows are hash-partitioned by ``partition_by`` and each file is
    sorted by ``order_by`` on its own, like reducer outputs.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in (order_by or [])]
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    if partitions == 1 and bounded:
        staged = df.repartition(1)
        if order:
            staged = staged.sortWithinPartitions(*order)
    elif partitions == 1:
        staged = df.orderBy(*order) if order else df
        staged = staged.coalesce(1)
    else:
        keys = list(partition_by or order)
        staged = df.repartition(partitions, *keys) if keys else df.repartition(partitions)
        if order:
            staged = staged.sortWithinPartitions(*order)
    staged.select(line.alias("value")).write.mode("errorifexists").text(path)


def write_table(
    df: DataFrame,
    path: str,
    key: Column | str,
    value: Column | str,
    partitions: int = 1,
    order_by: Sequence[Column | str] | None = None,
    bounded: bool = False,
) -> None:
    """Write 'key TAB value' lines, sorted by ``order_by`` (the key by default).

    With several files, rows are hash-partitioned by the key and each file
    is sorted on its own.
    """
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    staged = df.withColumn("_key", k.cast("string")).withColumn("_value", v.cast("string"))
    order = list(order_by) if order_by else ["_key"]
    write_lines(
        staged,
        path,
        F.concat_ws("\t", F.col("_key"), F.col("_value")),
        partitions=partitions,
        order_by=order,
        partition_by=["_key"],
        bounded=bounded,
    )
