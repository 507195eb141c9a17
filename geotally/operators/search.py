"""A word index over short texts, ranked by how much a word says about each text.

The relevance is BM25 with the usual constants: rare words count more, repeats
count ever less, and long texts need more repeats. The index is stored in the
order of its words, so a search reads only the row groups that may hold them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.sources.storage import work_dir, written

SATURATION = 1.2
LENGTH_SHARE = 0.75
#: Texts whose words one task counts, so its memory doesn't grow with the number of texts.
TEXTS_AT_ONCE = 20_000
#: A word is common if more than one text in this many has it.
COMMON_SHARE = 1000
SCHEMA = "word string, {key} string, hits bigint, relevance double"


def words_of(texts: Column | str) -> Column:
    """All words of an array of texts: lower-cased runs of letters, marks and numbers."""
    found = F.transform(F.filter(texts, lambda t: t.isNotNull()), lambda t: F.regexp_extract_all(F.lower(t), F.lit(r"([\p{L}\p{M}\p{N}]+)"), F.lit(1)))
    return F.flatten(found)


def build_index(docs: DataFrame, key: str, texts: str, folder: str | None = None) -> DataFrame:
    """Write ``(word, key, hits, relevance)`` to ``folder`` and return it.

    ``docs`` has one row for each ``key`` with an array of ``texts``. Without a
    folder the index goes to a fresh one of the work area. Texts without words
    are in no row and don't count for the averages.
    """
    listed = written(docs.select(key, words_of(texts).alias("words")).where(F.size("words") > 0), "text_words")
    # Two numbers: the texts that have words, and their words.
    n, total = listed.agg(F.count(F.lit(1)), F.sum(F.size("words"))).first()
    rows = listed.repartition(n // TEXTS_AT_ONCE + 1, key).select(key, F.size("words").alias("length"), F.explode("words").alias("word"))
    hits = written(rows.groupBy(key, "length", "word").agg(F.count(F.lit(1)).alias("hits")), "word_hits")
    spread = written(hits.groupBy("word").agg(F.count(F.lit(1)).alias("df")), "word_spread")
    # The few very common words are joined where their rows lie, so no task gets all rows of one.
    common = F.broadcast(spread.where(F.col("df") * COMMON_SHARE > n))
    counted = hits.join(common, "word").unionByName(hits.join(common.select("word"), "word", "left_anti").join(spread, "word"))
    rarity = F.log(1 + (F.lit(n) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    damped = F.col("hits") + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit((total or 0) / max(n, 1)))
    index = counted.select("word", key, "hits", (rarity * F.col("hits") * (SATURATION + 1) / damped).alias("relevance"))
    folder = folder or work_dir(docs.sparkSession, "word_index")
    # A very common word is split by key, so it fills several files.
    index.repartitionByRange("word", key).sortWithinPartitions("word", key).write.parquet(folder)
    return read_index(docs.sparkSession, folder, key)


def read_index(spark: SparkSession, folder: str, key: str) -> DataFrame:
    return spark.read.schema(SCHEMA.format(key=key)).parquet(folder)


def search(spark: SparkSession, folder: str, key: str, query: str, k: int = 10) -> DataFrame:
    """The ``k`` best ``(key, found, relevance)`` for the words of ``query``, best first.

    ``found`` is how many of the words a text has. Ties go to the lower key.
    """
    asked = spark.range(1).select(F.array_distinct(words_of(F.array(F.lit(query)))).alias("w")).first()["w"]
    hits = read_index(spark, folder, key).where(F.col("word").isin(asked))
    ranked = hits.groupBy(key).agg(F.count(F.lit(1)).alias("found"), F.round(F.sum("relevance"), 6).alias("relevance"))
    return ranked.orderBy(F.desc("relevance"), key).limit(k)
