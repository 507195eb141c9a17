"""Find benchmark passages in documents, also with some words replaced.

Spaced seeds: each mask picks some word positions of a window and ignores the
others, so a replaced word at an ignored position changes no hash. Hashes of
documents and benchmark items meet in a join, and each hit is verified by
comparing the two texts word by word along the alignment it suggests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.llm.frames import broadcast_if_small, stored

#: Word offsets that each mask compares. Wherever 3 of 12 words are replaced, one
#: mask fits between them; so it does for 3 of 13 and for 2 of 11.
MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 2, 5, 6, 7), (0, 1, 2, 9, 10, 11), (0, 1, 3, 4, 6, 7), (0, 1, 3, 5, 7, 9), (0, 1, 3, 8, 10, 11), (0, 1, 4, 6, 8, 9))
#: Items of at least so many words are found with words replaced; the masks fit between them.
TOLERANT_WORDS = 11
#: Shorter items must agree in every word, and need as many as a mask compares.
LEAST_WORDS = len(MASKS[0])
SPACES = " \t\n\x0b\x0c\r"


def word_codes(text: str) -> Column:
    """Hashes of the text's lower-cased words, in order."""
    trimmed = F.btrim(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(SPACES))
    return F.transform(F.split(trimmed, f"[{SPACES}]+"), lambda w: F.xxhash64(w))


def _seed_rows(df: DataFrame, key: str) -> DataFrame:
    """``(key, _at, _seed)``: a 64-bit seed for every mask at every place in ``_words`` where it fits.

    The seeds are computed after positions are exploded, in compiled code that
    reads the one word array in place; only rows that the next join keeps are
    ever written out. One short expression serves all masks, since Java leaves
    long methods uncompiled.
    """
    turns = F.when(F.size("_words") > 0, F.sequence(F.lit(0), F.size("_words") * len(MASKS) - 1))
    rows = df.select(key, "_words", F.explode(turns).alias("_turn"))
    rows = rows.select(key, "_words", F.expr(f"int(_turn div {len(MASKS)})").alias("_at"), (F.col("_turn") % len(MASKS)).alias("_mask"))
    offsets = [F.get(F.lit([m[k] for m in MASKS]), F.col("_mask")) for k in range(len(MASKS[0]))]
    rows = rows.where(F.col("_at") + offsets[-1] < F.size("_words"))
    return rows.select(key, "_at", F.xxhash64("_mask", *[F.get("_words", F.col("_at") + o) for o in offsets]).alias("_seed"))


def benchmark_overlaps(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text", window: int = 13, min_equal: float = 0.75) -> DataFrame:
    """Documents that hold a passage of a benchmark item, one row per pair.

    Returns ``doc_id``, ``item_id``, ``equal_words`` (the most words that agree
    in ``window`` aligned ones) and ``start_word`` (where that window starts in
    the document, from 0). A pair counts when at least ``min_equal`` of the
    window agrees. Items shorter than the window are compared whole; items of 6
    to 10 words must agree in every word. Fewer words are too short to tell from
    chance and never match, nor do null or empty texts. Of repeated ids each row is compared, and a pair is
    reported once with its best window.
    """
    items = stored(items.select(F.col(item_id).alias("item_id"), word_codes(text).alias("_words")), "benchmark_words")
    seeds = stored(_seed_rows(items.where(F.size("_words") >= LEAST_WORDS).dropDuplicates(), "item_id").select("item_id", F.col("_at").alias("_item_at"), "_seed").distinct(), "benchmark_seeds")
    found = _seed_rows(docs.select(F.col(doc_id).alias("doc_id"), word_codes(text).alias("_words")), "doc_id")
    hits = found.join(broadcast_if_small(seeds), "_seed").select("doc_id", "item_id", (F.col("_at") - F.col("_item_at")).alias("_shift"))
    hits = stored(hits.distinct(), "benchmark_hits")

    # Only documents with a hit are read again; the hits' table is small and Spark picks the join by its size.
    again = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("_text")).join(hits, "doc_id")
    again = again.withColumn("_doc", word_codes("_text")).join(items, "item_id")
    length = F.size("_words")
    span = F.least(F.lit(window), length)
    equal = F.transform("_words", lambda w, i: F.when((i + F.col("_shift") >= 0) & (F.get(F.col("_doc"), i + F.col("_shift")) == w), 1).otherwise(0))
    least = F.when(length < TOLERANT_WORDS, length).otherwise(min_equal * span)
    again = again.select("doc_id", "item_id", "_shift", span.alias("_span"), least.alias("_least"), equal.alias("_equal"))
    sums = F.transform(
        F.sequence(F.lit(0), F.size("_equal") - F.col("_span")),
        lambda i: F.struct(F.aggregate(F.slice("_equal", i + 1, F.col("_span")), F.lit(0), lambda a, x: a + x).alias("equal_words"), (-i).alias("_start")),
    )
    best = again.select("doc_id", "item_id", "_shift", "_least", F.array_max(sums).alias("_best")).where(F.col("_best.equal_words") >= F.col("_least"))
    best = best.select("doc_id", "item_id", F.struct("_best.equal_words", (F.col("_best._start") - F.col("_shift")).alias("_start")).alias("_best"))
    best = best.groupBy("doc_id", "item_id").agg(F.max("_best").alias("_best"))
    return best.select("doc_id", "item_id", "_best.equal_words", (-F.col("_best._start")).alias("start_word"))
