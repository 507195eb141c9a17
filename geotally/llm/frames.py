"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotally.sources import storage

#: Rows of at most about 100 bytes that every executor can hold in memory.
BROADCAST_ROWS = 2_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    The written table replaces the lineage, so a lost executor costs a reread
    and not the steps before, and Spark knows its size when it plans joins.
    Spark deletes the shuffle files of a finished step once the driver's JVM
    has collected its garbage, so that is asked for here; otherwise the files
    of all steps pile up on the executors' disks.
    """
    path = storage.work_dir(df.sparkSession, name)
    df.write.parquet(path)
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of short rows for broadcast, if it has at most ``rows``.

    Beyond that the join is left to Spark, which then shuffles both sides.
    """
    return F.broadcast(df) if df.count() <= rows else df


#: A key is hot if more than one row in this many holds it, so there are fewer hot keys than this.
HOT_SHARE = 1000


def join_hot_keys(rows: DataFrame, table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Join ``rows`` with a ``table`` that holds each value of ``key`` once.

    ``keys`` has the number of ``rows`` of each value. The few hot values are
    joined where their rows lie, so no task gets all rows of one value.
    """
    total = keys.agg(F.sum("rows")).first()[0] or 0
    hot = F.broadcast(keys.where(F.col("rows") * HOT_SHARE > total).select(key))
    there = rows.join(F.broadcast(table.join(hot, key)), key)
    return there.unionByName(rows.join(hot, key, "left_anti").join(table, key))


def long_rows(df: DataFrame, rows: int = 1000) -> DataFrame:
    """Hand rows with texts to Python in batches of ``rows``, which then fit in memory.

    This is a setting of the session; Spark's own 10,000 suits short rows.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    return df


_KEPT: dict[str, object] = {}


def kept_by_worker(name: str, make: Callable[[], object]):
    """What ``make`` returns, kept by this Python worker for the tasks that follow.

    A worker keeps one such object, as each may take a few hundred MB.
    """
    if name not in _KEPT:
        _KEPT.clear()
        _KEPT[name] = make()
    return _KEPT[name]


def free_worker() -> None:
    """Free what this Python worker kept for tasks of an earlier step."""
    _KEPT.clear()


def with_columns(df: DataFrame, inputs: list[str], fields: list[T.StructField], make: Callable[[Iterator[list[pa.Array]]], Iterator[list[pa.Array]]], drop: tuple[str, ...] = ()) -> DataFrame:
    """Add columns that ``make`` computes in Python from Arrow columns.

    ``make`` gets, for each batch, the ``inputs`` columns and yields the new
    ones. Columns of ``df`` with the name of a new one are replaced. Columns in
    ``drop`` are left out, so long texts needn't come back from Python.
    """
    new = {f.name.lower() for f in fields} | {c.lower() for c in drop}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    hidden = [f"_input_{i}" for i in range(len(inputs))]
    source = long_rows(df).select(*[F.col(f"`{f.name}`") for f in kept], *[F.col(f"`{c}`").alias(h) for c, h in zip(inputs, hidden, strict=True)])
    names = [f.name for f in [*kept, *fields]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[list[pa.Array]] = []

        def columns():
            for batch in batches:
                waiting.append(batch.columns[: len(kept)])
                yield batch.columns[len(kept) :]

        for made in make(columns()):
            yield pa.RecordBatch.from_arrays([*waiting.pop(0), *made], names)

    return source.mapInArrow(run, T.StructType([*kept, *fields]))
