"""What tells groups apart or makes them alike by the items that they use.

The operators take counts ``(group, item, cnt)``, one row for each group and item.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.operators.ranking import top_k
from geotally.sources.storage import work_dir, written

#: Tags of a record that one row pairs with as many others.
BLOCK = 128
#: What spellings may differ in besides case: Unicode white space, hyphen and underscore.
_JOINERS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000_-]+")


def distinctive_items(counts: DataFrame, group: str, item: str, k: int, groups: str = "groups") -> DataFrame:
    """Each group's ``k`` items that are frequent there and used by few groups.

    The score is ``cnt * ln(all groups / groups that use the item)``, rounded to 6
    decimals; ties go to the lower item. Adds ``groups``, ``score`` and ``rank``.
    """
    total = counts.agg(F.count_distinct(group).alias("_total"))
    spread = counts.groupBy(item).agg(F.count(F.lit(1)).alias(groups))
    scored = counts.join(spread, item).join(F.broadcast(total))
    scored = scored.withColumn("score", F.round(F.col("cnt") * F.log(F.col("_total") / F.col(groups)), 6))
    return top_k(scored, group, item, k=k, cnt="score").select(group, item, "cnt", groups, "score", "rank")


def group_similarity(counts: DataFrame, group: str, item: str) -> DataFrame:
    """``(a, b, shared, similarity)`` for every two groups that share an item.

    The similarity is the cosine of their count vectors. An item brings at most
    all groups together, and the products are summed before they are shuffled,
    so groups should be few (regions, not users).
    """
    users = counts.groupBy(item).agg(F.array_sort(F.collect_list(F.struct(F.col(group).alias("g"), F.col("cnt").cast("double").alias("n")))).alias("u"))
    pairs = users.select("u", F.posexplode("u").alias("i", "a"))
    pairs = pairs.select("a", F.explode(F.expr("slice(u, i + 2, size(u))")).alias("b"))
    dots = pairs.groupBy(F.col("a.g").alias("a"), F.col("b.g").alias("b")).agg(F.count(F.lit(1)).alias("shared"), F.sum(F.col("a.n") * F.col("b.n")).alias("dot"))
    squares = counts.groupBy(group).agg(F.sum(F.col("cnt").cast("double") * F.col("cnt")).alias("sq"))
    for side in ("a", "b"):
        dots = dots.join(squares.select(F.col(group).alias(side), F.col("sq").alias(f"sq_{side}")), side)
    return dots.select("a", "b", "shared", (F.col("dot") / F.sqrt(F.col("sq_a") * F.col("sq_b"))).alias("similarity"))


def item_pairs(records: DataFrame, group: str, items: str) -> DataFrame:
    """``(group, a, b, records)``: how many records hold both items of a pair, ``a`` before ``b``.

    Each row of ``records`` has an array of ``items``; repeats count once. The
    items are paired in blocks. Records with many blocks deal these over all
    tasks, so one of them doesn't hold up the task that reads it.
    """
    sets = records.select(group, F.array_sort(F.array_distinct(items)).alias("s")).where(F.size("s") > 1)

    def blocks(rows: DataFrame) -> DataFrame:
        first = rows.select(group, "s", F.explode(F.expr(f"sequence(0, size(s) - 1, {BLOCK})")).alias("i"))
        both = first.select(group, "s", "i", F.explode(F.expr(f"sequence(i, size(s) - 1, {BLOCK})")).alias("j"))
        return both.select(group, F.expr(f"slice(s, i + 1, {BLOCK})").alias("x"), F.expr(f"slice(s, j + 1, {BLOCK})").alias("y"))

    is_long = F.size("s") > 4 * BLOCK
    dealt = blocks(sets.where(~is_long)).union(blocks(sets.where(is_long)).repartition(records.sparkSession.sparkContext.defaultParallelism))
    pairs = dealt.select(group, "y", F.explode("x").alias("a")).select(group, "a", F.explode("y").alias("b")).where("a < b")
    return pairs.groupBy(group, "a", "b").agg(F.count(F.lit(1)).alias("records"))


def phrases(lines: DataFrame, group: str, words: str, k: int) -> DataFrame:
    """Each group's ``k`` pairs of neighbouring words that occur together far more often than by chance.

    ``words`` is the array of a line's words. Pairs are scored by the
    log-likelihood ratio of their 2 by 2 table, rounded to 3 decimals; ties go to
    the lower words. Null is a group too.
    """
    w = F.col(words)
    neighbours = F.transform(F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))), lambda x, i: F.struct(F.get(w, i).alias("first_word"), x.alias("second_word")))
    pairs = lines.select(F.struct(group).alias("g"), F.explode(neighbours).alias("p")).groupBy("g", "p.first_word", "p.second_word").agg(F.count(F.lit(1)).alias("cnt"))
    firsts = pairs.groupBy("g", "first_word").agg(F.sum("cnt").alias("a"))
    seconds = pairs.groupBy("g", "second_word").agg(F.sum("cnt").alias("b"))
    totals = firsts.groupBy("g").agg(F.sum("a").alias("n"))
    counted = pairs.join(firsts, ["g", "first_word"]).join(seconds, ["g", "second_word"]).join(totals, "g")
    a, b, n, cnt = (F.col(c).cast("double") for c in ("a", "b", "n", "cnt"))
    cells = [(cnt, a * b), (a - cnt, a * (n - b)), (b - cnt, (n - a) * b), (n - a - b + cnt, (n - a) * (n - b))]
    score = sum((F.when(seen > 0, seen * F.log(seen * n / expected)).otherwise(0.0) for seen, expected in cells), F.lit(0.0))
    scored = counted.where(cnt * n > a * b).withColumn("score", F.round(2 * score, 3)).withColumn("pair", F.struct("first_word", "second_word"))
    top = top_k(scored, "g", "pair", k=k, cnt="score")
    return top.select(F.col(f"g.{group}").alias(group), "rank", "first_word", "second_word", "cnt", "score")


def spelling_form(item: str) -> str:
    """What all spellings of an item have in common; the item itself if that is nothing."""
    folded = unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", item).casefold())
    return _JOINERS.sub("", folded) or item


def merge_spellings(counts: DataFrame, group: str, item: str, folder: str | None = None) -> DataFrame:
    """``(group, item, cnt, spellings)`` with the counts of an item's spellings added up.

    Spellings differ in case, blanks, hyphens and underscores only. The one with
    the greatest count over all groups stands for all, ties to the lower one.
    The table ``(spelling, main, cnt)`` of every spelling is written to ``folder``
    for other jobs, or to the work area.
    """

    @F.pandas_udf("string")
    def form(items: pd.Series) -> pd.Series:
        return items.map(spelling_form)

    counts = written(counts.select(group, F.col(item).alias("spelling"), "cnt"), "item_counts")
    totals = written(counts.groupBy("spelling").agg(F.sum("cnt").alias("cnt")).withColumn("form", form("spelling")), "spelling_forms")
    main = totals.groupBy("form").agg(F.min(F.struct((-F.col("cnt")).alias("n"), "spelling"))["spelling"].alias("main"))
    folder = folder or work_dir(counts.sparkSession, "spellings")
    totals.join(main, "form").select("spelling", "main", "cnt").write.parquet(folder)
    spellings = counts.sparkSession.read.schema("spelling string, main string, cnt bigint").parquet(folder)
    merged = counts.join(spellings.drop("cnt"), "spelling").groupBy(group, F.col("main").alias(item))
    return merged.agg(F.sum("cnt").alias("cnt"), F.count(F.lit(1)).alias("spellings"))
