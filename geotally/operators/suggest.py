"""Suggesting further tags for records, learned from tags that go together.

A record's traits are its tags and, if known, its user and region. What is
learned is a table: for each trait, the tags that records with it carry most,
each with the share of those records. The share of a rare trait is drawn towards
the tag's share of all records. A record's suggestions are the tags with the
greatest share for any one of its traits, or of all records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.operators.ranking import top_k
from geotally.operators.vocabulary import item_pairs
from geotally.sources.storage import written

#: Tags that are remembered for a trait.
REMEMBERED = 100
#: Average records that are added to those of each trait, so that rare traits say less.
DOUBT = 20
_TAG, _USER, _REGION = "t", "u", "r"


def _traits() -> Column:
    """Tags, user and region as strings that differ in their first letter."""
    tags = F.transform(F.array_distinct("tags"), lambda t: F.concat(F.lit(_TAG), t))
    return F.concat(tags, F.array_compact(F.array(F.concat(F.lit(_USER), "user"), F.concat(F.lit(_REGION), "country"))))


def _name() -> Column:
    return F.expr("substr(tag, 2)")


def learn_tags(records: DataFrame, folder: str) -> None:
    """Learn from ``records`` with ``tags``, ``user`` and ``country``; store it in ``folder``."""
    traits = written(records.select(F.lit(0).alias("g"), _traits().alias("traits")), "record_traits")
    used = written(traits.select(F.explode("traits").alias("trait")).groupBy("trait").agg(F.count(F.lit(1)).alias("n")), "trait_counts")
    pairs = item_pairs(traits, "g", "traits")
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("trait"), F.col("b").alias("tag")), F.struct(F.col("b").alias("trait"), F.col("a").alias("tag")))).alias("p"), "records")
    both = both.select("p.*", "records").where(F.col("tag").startswith(_TAG))
    share = F.col("records") / records.count()
    tags = written(used.where(F.col("trait").startswith(_TAG)).select(F.col("trait").alias("tag"), F.col("n").alias("records")).withColumn("share", share), "tag_shares")
    best = top_k(both, "trait", "tag", k=REMEMBERED, cnt="records").join(used, "trait").join(tags.select("tag", "share", F.col("records").alias("used")), "tag")
    share = (F.col("records") + DOUBT * F.col("share")) / (F.col("n") + DOUBT)
    place = F.struct((-share).alias("score"), (-F.col("used")).alias("records"), _name().alias("tag"))
    best.groupBy("trait").agg(F.array_sort(F.collect_list(place)).alias("best")).write.parquet(f"{folder}/traits")
    tags.select(_name().alias("tag"), "records", "share").write.parquet(f"{folder}/tags")


def suggest_tags(spark: SparkSession, folder: str, records: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Add ``suggestions`` to ``records``: ``k`` tags that a record lacks, best first.

    ``records`` has a unique ``key``, ``tags`` (not null), ``user`` and
    ``country``. A record gets fewer only if there are no more tags. Ties go to
    the tag used most, then to the lower one.
    """
    learned = spark.read.schema("trait string, best array<struct<score: double, records: bigint, tag: string>>").parquet(f"{folder}/traits")
    used = spark.read.schema("tag string, records bigint, share double").parquet(f"{folder}/tags")
    asked = records.select(key, F.size("tags").alias("n"), F.explode(_traits()).alias("trait"))
    # Besides the record's own n tags, only the k best of each trait can be among the k best of all.
    found = asked.join(learned, "trait").select(key, F.slice("best", 1, F.col("n") + k).alias("best")).groupBy(key).agg(F.flatten(F.collect_list("best")).alias("found"))
    place = F.struct((-F.col("score")).alias("score"), (-F.col("records")).alias("records"), "tag")
    # One row with enough common tags for the record with most tags, which may have them all.
    most = records.agg(F.max(F.size("tags"))).first()[0] or 0
    common = used.withColumnRenamed("share", "score").orderBy(F.desc("records"), "tag").limit(most + k).agg(F.array_sort(F.collect_list(place)).alias("common"))
    both = records.join(found, key, "left").join(F.broadcast(common))
    ranked = F.array_sort(F.concat(F.coalesce("found", F.slice("common", 1, 0)), F.slice("common", 1, F.size("tags") + k)))
    return both.withColumn("suggestions", F.slice(F.array_except(F.transform(ranked, lambda r: r["tag"]), "tags"), 1, k)).drop("found", "common")
