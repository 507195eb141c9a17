"""Count merging, per-group top K, packed rankings and pruned top K.

Rankings order by count descending, then item ascending, and cut ties at K
rows (``row_number``, not ``rank``). Items compare by their UTF-8 bytes,
Spark's string order; ``order='utf16'`` compares UTF-16 code units instead,
which differs only between U+E000..U+FFFF and supplementary characters.
K <= 0 means 10.

``row_number() <= K`` lets Spark insert a partial ``WindowGroupLimit`` before
the shuffle, so each task sends at most K rows per group: a group holding a
third of all rows still reaches the final window as a few K-row lists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_K = 10


def effective_k(k: int) -> int:
    """K as the jobs use it: a non-positive K means 10."""
    k = int(k)
    return DEFAULT_K if k <= 0 else k


def _item_order(item: str, order: str) -> Column:
    if order == "utf8":
        return F.col(item).asc_nulls_last()
    if order == "utf16":
        return F.encode(F.col(item), "UTF-16BE").asc_nulls_last()
    raise ValueError("order must be 'utf8' or 'utf16'")


def merge_counts(df: DataFrame, keys: Sequence[str], weight: str = "cnt", lines: str | None = "lines") -> DataFrame:
    """(keys..., cnt[, lines]): summed weights as 64-bit integers per key."""
    aggs = [F.sum(F.col(weight).cast("bigint")).alias("cnt")]
    if lines is not None:
        aggs.append(F.count(F.lit(1)).alias(lines))
    return df.groupBy(*keys).agg(*aggs)


def top_k(
    df: DataFrame,
    group: Sequence[str] | str,
    item: str,
    k: int = DEFAULT_K,
    cnt: str = "cnt",
    order: str = "utf8",
    rank: str = "rank",
) -> DataFrame:
    """Keep each group's first K rows by count descending, then item; add rank.

    Rows are not merged: a repeated (group, item) row fills its own slot.
    ``group`` may be empty for a single global ranking.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(F.col(cnt).desc(), _item_order(item, order))
    ranked = df.withColumn(rank, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank) <= effective_k(k))


def pack_ranking(
    ranked: DataFrame,
    group: Sequence[str] | str,
    item: str = "tag",
    cnt: str = "cnt",
    rank: str = "rank",
    out: str = "top_tags",
) -> DataFrame:
    """(group..., out): each group's ranked items joined as 'item:n, item:n'.

    Items are written as they are, without escaping. Only ranked rows (at
    most K per group) are collected.
    """
    groups = [group] if isinstance(group, str) else list(group)
    entries = F.array_sort(F.collect_list(F.struct(F.col(rank).alias("r"), F.col(item).alias("i"), F.col(cnt).alias("n"))))
    packed = F.array_join(F.transform(entries, lambda e: F.concat(e["i"], F.lit(":"), e["n"].cast("string"))), ", ")
    return ranked.groupBy(*groups).agg(packed.alias(out))


def pruned_top_k(
    counts: DataFrame,
    group: str,
    item: str,
    shard: str,
    k: int = DEFAULT_K,
    factor: int = 3,
    cnt: str = "cnt",
    order: str = "utf8",
) -> DataFrame:
    """Approximate top K that prunes every shard's list to ``factor * K``.

    ``counts`` holds (shard, group, item, cnt) partial counts. Each shard
    keeps its first ``factor * K`` items per group, the survivors are summed
    over shards and ranked again. Counts are lower bounds of the exact ones;
    with one shard the result is the exact top K.
    """
    kk = effective_k(k)
    keep = max(1, kk * int(factor))
    survivors = top_k(counts, [shard, group], item, k=keep, cnt=cnt, order=order, rank="_shard_rank")
    summed = survivors.groupBy(group, item).agg(F.sum(cnt).cast("bigint").alias(cnt))
    return top_k(summed, group, item, k=kk, cnt=cnt, order=order)
