"""Bounded-memory summaries: heavy hitters and distinct counts.

Both are Spark aggregate functions with mergeable buffers, so they run as a
partial aggregate in every task and merge after the shuffle; no group is ever
held in full, however skewed.

* ``approx_top_k`` keeps a frequent-items sketch per group. Its reported
  count of an item is an upper bound of the true count, above it by at most
  about ``3.5 * N / tracked`` for N items seen. It leaves out items that it
  cannot tell from rare ones; their counts are at most twice that error, so
  ``tracked = 7 / e`` items keep both within ``e * N``.
* ``approx_count_distinct`` is HyperLogLog++.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest sketch size the aggregate accepts.
MAX_TRACKED = 1_000_000


def tracked_items(error: float) -> int:
    """Sketch size whose count error stays within ``error * N``.

    An error too small for the largest sketch is refused, not rounded up.
    """
    if not 7 / MAX_TRACKED <= error < 1:
        raise ValueError(f"error must be at least {7 / MAX_TRACKED} and below 1")
    return max(64, math.ceil(7 / error))


def approx_top_items(
    df: DataFrame,
    group: Sequence[str],
    item: str,
    k: int,
    error: float,
    out_item: str | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """(group..., item, cnt, rank): the approximate top K items per group.

    Candidates are ranked by estimated count descending, then item ascending,
    and cut at K. Where a group's sketch tells fewer than K items apart, as
    when all are about equally frequent, other items of the group take the
    free ranks; their count is the error bound, which theirs cannot exceed.
    Only such groups are read a second time; ``few_groups`` says that there are
    few enough of all groups (regions, not users) to send them to every task.
    """
    groups = list(group)
    tracked = tracked_items(error)
    name = out_item or item
    keys = [*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], F.lit(0).alias("_g")]
    items = df.where(F.col(item).isNotNull()).select(*keys, F.col(item).alias("_item"))
    by = items.columns[:-1]
    sketch = F.expr(f"approx_top_k(_item, {tracked}, {tracked})")
    summary = items.groupBy(*by).agg(sketch.alias("_top"), F.floor(F.count("_item") * F.lit(float(error))).alias("_bound"))
    found = summary.select(*by, F.explode("_top").alias("_e")).select(*by, F.col("_e.item").alias("_item"), F.col("_e.count").cast("bigint").alias("cnt"))

    # A group with hidden items has thousands of them, so enough of these buckets are filled.
    short = summary.where((F.size("_top") < int(k)) & (F.col("_bound") > 0))
    short = short.select(*[F.col(c).alias(f"_s{c}") for c in by], F.col("_top.item").alias("_known"), "_bound")
    same = [F.col(c).eqNullSafe(F.col(f"_s{c}")) for c in by]
    others = items.join(F.broadcast(short) if few_groups or not groups else short, same).where(~F.array_contains("_known", F.col("_item")))
    others = others.groupBy(*by, F.pmod(F.xxhash64("_item"), F.lit(8 * int(k))).alias("_bucket")).agg(F.min("_item").alias("_item"), F.first("_bound").alias("_bound"), F.first(F.size("_known")).alias("_n"))
    free = Window.partitionBy(*by).orderBy("_bucket")
    others = others.withColumn("_place", F.row_number().over(free)).where(F.col("_place") + F.col("_n") <= int(k))

    w = Window.partitionBy(*by).orderBy(F.col("cnt").desc(), F.col("_item").asc())
    ranked = found.unionByName(others.select(*by, "_item", F.col("_bound").alias("cnt"))).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= int(k)).select(*[F.col(f"_g{i}").alias(g) for i, g in enumerate(groups)], F.col("_item").alias(name), "cnt", "rank")


def approx_distinct(df: DataFrame, group: Sequence[str], item: str, out: str, rsd: float = 0.01) -> DataFrame:
    """(group..., out): HyperLogLog++ estimate of distinct items per group."""
    return df.groupBy(*group).agg(F.approx_count_distinct(item, rsd).cast("double").alias(out))


def distinct_with_total(df: DataFrame, group: str, item: str, out: str, lg_k: int = 14) -> DataFrame:
    """(scope, group, out): distinct estimates per group and over all rows.

    Rows ``scope='<group>'`` hold one estimate per group value (null
    included); one row ``scope='corpus'`` with a null group holds the
    estimate over everything, from the union of the group sketches. The
    group sketches are aggregated once and reused by both parts.
    """
    sketched = df.where(F.col(item).isNotNull()).groupBy(group).agg(F.hll_sketch_agg(item, lg_k).alias("_s"))
    per = sketched.select(
        F.lit(group).alias("scope"), F.col(group), F.hll_sketch_estimate("_s").cast("double").alias(out)
    )
    total = sketched.agg(F.hll_union_agg("_s").alias("_u")).select(
        F.lit("corpus").alias("scope"), F.lit(None).cast("string").alias(group), F.hll_sketch_estimate("_u").cast("double").alias(out)
    )
    return per.unionByName(total)
