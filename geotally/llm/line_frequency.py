"""Drop boilerplate lines: those on too large a share of one site's pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.llm.frames import broadcast_if_small, stored

#: On a site of fewer pages than ``min_pages``, a line must be on all of them and on at least so many.
LEAST_PAGES = 3


def boilerplate_lines(docs: DataFrame, site: str = "source", text: str = "text", max_share: float = 0.05, min_pages: int = 5) -> DataFrame:
    """``(site, lines)``: hashes of each site's boilerplate lines.

    A line is boilerplate when more than ``max_share`` of the site's pages and
    at least ``min_pages`` of them hold it. On a site of fewer pages all of them
    must, and a site of one or two has none. Blank lines never are. A site has
    at most ``1 / max_share`` times as many such lines as a mean page has
    lines, so one site's list is short.
    """
    lines = F.array_distinct(F.transform(F.filter(F.split(F.col(text), "\n"), lambda x: F.trim(x) != ""), lambda x: F.xxhash64(x)))
    pages = docs.select(F.col(site).alias("site"), lines.alias("lines"))
    held = pages.select("site", F.explode("lines").alias("line")).groupBy("site", "line").agg(F.count(F.lit(1)).alias("n"))
    held = held.where(F.col("n") >= min(LEAST_PAGES, min_pages))
    totals = pages.groupBy("site").agg(F.count(F.lit(1)).alias("pages")).withColumnRenamed("site", "_site")
    often = held.join(totals, F.col("site").eqNullSafe(F.col("_site"))).where(F.col("n") > max_share * F.col("pages"))
    often = often.where(F.col("n") >= F.least(F.lit(min_pages), F.col("pages")))
    return often.groupBy("site").agg(F.collect_list("line").alias("lines"))


def drop_site_boilerplate(docs: DataFrame, site: str = "source", text: str = "text", max_share: float = 0.05, min_pages: int = 5) -> DataFrame:
    """Remove boilerplate lines from every text; adds ``dropped_lines``.

    All rows and columns stay. A null text stays null and drops 0 lines; rows
    with a null site count as one site. A repeated row counts as a page each
    time. See :func:`boilerplate_lines` for the rule.
    """
    found = stored(boilerplate_lines(docs, site, text, max_share, min_pages), "boilerplate_lines")
    found = broadcast_if_small(found, rows=20_000).select(F.col("site").alias("_site"), F.col("lines").alias("_lines"))
    rows = docs.drop("dropped_lines")
    rows = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"))
    rows = rows.join(found, F.col(f"row.`{site}`").eqNullSafe(F.col("_site")), "left")
    whole = F.col(f"row.`{text}`")
    split = F.split(whole, "\n")
    kept = F.when(F.col("_lines").isNull(), split).otherwise(F.filter(split, lambda x: ~F.array_contains("_lines", F.xxhash64(x))))
    rows = rows.select("row", F.size(split).alias("_n"), kept.alias("_kept"))
    cleaned = F.when(F.col("_kept").isNotNull(), F.array_join("_kept", "\n"))
    columns = [cleaned.alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns if c != "dropped_lines"]
    return rows.select(*columns, F.when(F.col("_kept").isNull(), 0).otherwise(F.col("_n") - F.size("_kept")).alias("dropped_lines"))
