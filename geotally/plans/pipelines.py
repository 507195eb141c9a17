"""End-to-end pipelines from raw photo lines to per-country rankings.

Both are one lazy plan: locate records, extract tags, count, rank, pack.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.operators.ranking import DEFAULT_K, pack_ranking, pruned_top_k, top_k
from geotally.operators.tags import tag_counts, tag_occurrences


def tag_counts_by_country(dump: DataFrame, boxes: DataFrame) -> DataFrame:
    """(country, tag, cnt): exact tag occurrences per region of raw dump lines."""
    return tag_counts(tag_occurrences(dump, boxes))


def top_tags_by_country(
    dump: DataFrame, boxes: DataFrame, k: int = DEFAULT_K, shard: str | None = None, order: str = "utf8"
) -> DataFrame:
    """(country, top_tags): each region's K most used tags packed as 'tag:n, tag:n'.

    Exact by default. With ``shard`` (a column of ``dump``), each shard's
    list is first pruned to 3K tags per region and the survivors summed, the
    one-pass approximation whose counts are lower bounds.
    """
    if shard is None:
        ranked = top_k(tag_counts_by_country(dump, boxes), "country", "tag", k=k, order=order)
    else:
        occ = tag_occurrences(dump, boxes)
        per_shard = occ.groupBy(shard, "country", "tag").agg(F.count(F.lit(1)).alias("cnt"))
        ranked = pruned_top_k(per_shard, "country", "tag", shard, k=k, factor=3, order=order)
    return pack_ranking(ranked, "country")
