"""Keyed results kept by batch: latest versions and running sums.

A :class:`BatchTable` keeps what each batch adds as a partition of its own.
Spark replaces whole partitions, so a batch that comes again takes its own
place and counts once, other batches stay as they are, and a stopped write
leaves no part of a batch behind. Reading folds the batches, one row per key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotally.sources import storage

# True in the one row of each batch that only says that the batch is there.
_MARK = "_is_mark"


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the row whose ``order`` columns compare greatest.

    A ``max`` over a struct is a declarative aggregate with a map-side
    partial step, so a key with many versions is combined before the shuffle.
    Exact duplicates are identical, so either copy gives the same row.
    """
    keys = list(key)
    fields = [c for c in list(order) + list(values) if c not in keys]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields])


def summing_fold(keys: Sequence[str], values: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """A fold adding ``values`` up per ``keys`` as 64-bit integers."""

    def fold(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*[F.sum(v).cast("bigint").alias(v) for v in values])

    return fold


class BatchTable:
    """Rows of ``schema`` in a folder of shared storage, partitioned by batch.

    ``fold`` turns the rows of all batches into the table's current state. It
    must combine rows of a key in any order (sums, maxima, latest versions).
    Without it the table holds all rows. The column ``batch`` names the batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        fold: Callable[[DataFrame], DataFrame] | None = None,
        batch: str = "batch",
        batch_type: T.DataType | None = None,
    ) -> None:
        self.spark, self.path, self.fold, self.batch = spark, path, fold, batch
        self.columns = schema.names
        self.schema = T.StructType([*schema.fields, T.StructField(_MARK, T.BooleanType()), T.StructField(batch, batch_type or T.LongType())])

    def _stored(self) -> DataFrame:
        if not storage.exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def batches(self) -> set:
        """The batches that the table holds, those without rows too; read from folder names only."""
        return {r[0] for r in self._stored().select(self.batch).distinct().collect()}

    def replace(self, rows: DataFrame, batches: Iterable) -> None:
        """Write the ``rows`` of whole ``batches`` in place of what was stored for these.

        ``rows`` has the column that names each row's batch. A batch with very
        many rows is written by several tasks.
        """
        marks = self.spark.createDataFrame([(b,) for b in batches], T.StructType([self.schema[self.batch]])).withColumn(_MARK, F.lit(True))
        rows = rows.select(*self.columns, F.lit(False).alias(_MARK), self.batch).hint("rebalance", self.batch)
        both = rows.unionByName(marks.coalesce(1), allowMissingColumns=True)
        both.write.partitionBy(self.batch).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.path)

    def put(self, rows: DataFrame, batch: int) -> None:
        """Write ``rows`` as batch number ``batch``, in place of an earlier attempt."""
        self.replace((self.fold(rows) if self.fold else rows).withColumn(self.batch, F.lit(batch).cast(self.schema[self.batch].dataType)), [batch])

    def rows(self) -> DataFrame:
        """All stored rows with their batch."""
        return self._stored().where(~F.col(_MARK)).drop(_MARK)

    def read(self) -> DataFrame:
        """The current state, one row per key."""
        rows = self.rows()
        return self.fold(rows).select(*self.columns) if self.fold else rows.select(*self.columns)

    def newest(self) -> DataFrame:
        """The rows of the greatest batch, for results that each batch states anew."""
        return self.rows().where(F.col(self.batch) == max(self.batches(), default=None)).select(*self.columns)
