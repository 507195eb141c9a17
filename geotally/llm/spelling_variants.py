"""Groups of spelling variants: words one edit apart, led by the frequent form.

Two words are near if they differ by exactly one inserted, deleted or replaced
code point. One edit breaks at most one of two bigrams that don't overlap, so
each word picks two such *pivots* among its rarest bigrams, and a near word
must hold one of them among its own rarest ones, at most one place away. Only
words that meet there are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotally.llm.frames import broadcast_if_small, stored, with_columns

GRAM = 2
PIVOTS = 2
#: Bigrams of a word's prefix. Among the rarest 3 there are always 2 that don't overlap.
PREFIX = GRAM * (PIVOTS - 1) + 1
#: How one edit elsewhere can change a word's length and the place of a bigram in it.
SHIFTS = [(0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1)]
#: A form must be this many times as frequent as its variant.
LEAD = 5


def cheapest_pivots(places: list[int], costs: list[int], pivots: int = PIVOTS, gram: int = GRAM) -> list[int]:
    """Indexes of ``pivots`` grams that don't overlap, with the least total cost.

    ``places`` ascend. Dynamic programming over them: the best choice of n grams
    up to a place either leaves out the gram there, or adds it to the best
    choice of n - 1 grams that end before it.
    """
    best = [[(0, [])] * (len(places) + 1)]
    for _ in range(pivots):
        row: list = [None]
        for i, place in enumerate(places):
            ended = sum(p + gram <= place for p in places[:i])
            before = best[-1][ended]
            taken = before and (before[0] + costs[i], [*before[1], i])
            row.append(min(filter(None, [row[-1], taken]), default=None))
        best.append(row)
    return best[-1][-1][1]


def _with_pivots(words: DataFrame) -> DataFrame:
    """Add ``is_pivot`` to words with their ``prefix``, an array of ``(place, rows, gram)`` by place."""

    def choose(batches: Iterator[list[pa.Array]]) -> Iterator[list[pa.Array]]:
        for (column,) in batches:
            out = []
            for prefix in column.to_pylist():
                chosen = cheapest_pivots([g["place"] for g in prefix], [g["rows"] for g in prefix])
                out.append([i in chosen for i in range(len(prefix))])
            yield [pa.array(out, pa.list_(pa.bool_()))]

    return with_columns(words, ["prefix"], [T.StructField("is_pivot", T.ArrayType(T.BooleanType()))], choose)


def near_words(words: DataFrame, word: str = "word") -> DataFrame:
    """``(word, near)`` for all pairs of distinct words one edit apart, in both directions.

    Words need at least 4 code points, so that 2 bigrams fit side by side;
    null and shorter ones have no pairs.
    """
    spelt = words.select(F.col(f"`{word}`").alias("word")).where(F.length("word") >= GRAM * PIVOTS).distinct()
    places = F.sequence(F.lit(1), F.length("word") - (GRAM - 1))
    grams = spelt.select("word", F.explode(places).alias("place")).select("word", "place", F.expr(f"substring(word, place, {GRAM})").alias("gram"))
    frequency = stored(grams.groupBy("gram").agg(F.count(F.lit(1)).alias("rows")), "gram_frequency")
    ranked = grams.join(broadcast_if_small(frequency), "gram").groupBy("word").agg(F.array_sort(F.collect_list(F.struct("rows", "gram", "place"))).alias("grams"))

    # The rarest bigrams, with all places of the last of them.
    last = F.get("grams", F.lit(PREFIX - 1))
    prefix = F.filter("grams", lambda g: F.struct(g["rows"], g["gram"]) <= F.struct(last["rows"], last["gram"]))
    prefix = F.array_sort(F.transform(prefix, lambda g: F.struct(g["place"].alias("place"), g["rows"].alias("rows"), g["gram"].alias("gram"))))
    indexed = ranked.select("word", prefix.alias("prefix"), F.struct(last["rows"].alias("rows"), last["gram"].alias("gram")).alias("last"))
    indexed = stored(_with_pivots(indexed), "word_grams")

    listed = indexed.select("word", "last", F.length("word").alias("length"), F.explode(F.arrays_zip("prefix", "is_pivot")).alias("g"))
    listed = listed.select("word", "last", "length", "g.prefix.gram", "g.prefix.place", "g.is_pivot")
    shifts = F.explode(F.array(*[F.struct(F.lit(a).alias("length"), F.lit(b).alias("place")) for a, b in SHIFTS]))
    asked = listed.where("is_pivot").select(F.col("word").alias("asking"), F.col("last").alias("asking_last"), "gram", "length", "place", shifts.alias("shift"))
    asked = asked.select("asking", "asking_last", "gram", (F.col("length") + F.col("shift.length")).alias("length"), (F.col("place") + F.col("shift.place")).alias("place"))
    # The word whose prefix ends first asks: the other's prefix then holds each pivot that it has at all.
    met = asked.join(listed.drop("is_pivot"), ["gram", "length", "place"]).where((F.col("asking_last") <= F.col("last")) & (F.col("asking") != F.col("word")))
    pairs = met.select(F.least("asking", "word").alias("a"), F.greatest("asking", "word").alias("b")).distinct()
    pairs = stored(pairs.where(F.levenshtein("a", "b", 1) == 1), "near_words")
    return pairs.select(F.col("a").alias("word"), F.col("b").alias("near")).unionByName(pairs.select(F.col("b").alias("word"), F.col("a").alias("near")))


def spelling_variants(words: DataFrame, word: str = "word", least_length: int = 6, least_rows: int = 5) -> DataFrame:
    """Group the words of ``words``, a table with one row for each occurrence.

    Returns ``(word, form, root, n, n_near, form_n)`` for each distinct word with
    at least ``least_length`` code points and ``least_rows`` occurrences ``n``.
    ``form`` is the most frequent of its ``n_near`` near words (ties: the first by
    code points), if that is ``LEAD`` times as frequent; else it is null, like
    ``form_n``, the occurrences of the form. ``root`` is where the forms lead
    in the end, the word itself if it has none. Null words are left out.
    """
    spelt = words.select(F.col(f"`{word}`").alias("word")).where(F.length("word") >= max(least_length, GRAM * PIVOTS))
    counts = stored(spelt.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_rows), "word_counts")
    near = near_words(counts).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    leads = -F.col("best.rank") >= LEAD * F.col("n")
    grouped = counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(leads, F.col("best.near")).alias("form"), F.when(leads, -F.col("best.rank")).alias("form_n")
    )
    grouped = stored(grouped.withColumn("root", F.coalesce("form", "word")), "word_forms")
    # Each round follows twice as many forms; each form is more frequent, so they end.
    while True:
        onward = grouped.where("root != word").select(F.col("word").alias("_from"), F.col("root").alias("_next"))
        moved = grouped.join(onward, F.col("root") == F.col("_from"), "left")
        if moved.where("_next IS NOT NULL").isEmpty():
            return grouped.select("word", "form", "root", "n", "n_near", "form_n")
        grouped = stored(moved.withColumn("root", F.coalesce("_next", "root")).drop("_from", "_next"), "word_forms")
