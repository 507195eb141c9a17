"""Guessing the region of records from their tags.

A naive Bayes classifier kept as tables: for region c, the evidence of a
record's tags is ``ln(records of c + 1)`` plus, for each tag occurrence,
``ln((occurrences of the tag in c + 1) / (all occurrences in c + distinct tags))``.
Most tags occur in few regions, so only those pairs are joined. What all other
regions score depends on the number of tags alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotally.sources.storage import written

#: Counts of a tag in a region that every executor can hold, 8 bytes each.
BROADCAST_EVIDENCE = 8_000_000
#: Bags that one task scores; each may meet all regions.
BAGS_AT_ONCE = 2_000
#: A region's place and a count share one number; counts are below this.
COUNTS = 1 << 40


def locate_by_tags(training: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``country`` and ``score`` to ``records``, learned from ``training``.

    Both have an array ``tags`` with repeats; ``training`` has ``country``. Tags
    unseen in training are ignored; a record without a known tag gets nulls. Scores
    are rounded to 6 decimals; ties go to the lowest country. Records with the same
    tags are scored once.
    """
    training = training.where(F.size("tags") > 0)
    counts = written(training.select("country", F.explode("tags").alias("tag")).groupBy("country", "tag").agg(F.count(F.lit(1)).alias("n")), "tag_evidence")
    distinct = counts.agg(F.count_distinct("tag").alias("distinct"))
    sizes = training.groupBy("country").agg(F.count(F.lit(1)).alias("records")).join(counts.groupBy("country").agg(F.sum("n").alias("all")), "country")
    # One row for each region: its place in the order of all, what it scores before any tag, and what each tag costs that it lacks.
    place = F.row_number().over(Window.orderBy("country")).cast("bigint")
    regions = written(sizes.join(F.broadcast(distinct)).select(place.alias("c"), "country", F.log(F.col("records") + 1).alias("start"), F.log(F.col("all") + F.col("distinct")).alias("cost")), "region_evidence")

    keyed = records.withColumn("_tags", F.array_sort("tags"))
    bags = written(keyed.where(F.size("_tags") > 0).select("_tags").distinct().withColumn("_bag", F.monotonically_increasing_id()), "tag_bags")
    # Dealt by bag first: where the evidence fits in memory, all its regions are then scored in one task without a further shuffle.
    asked = bags.repartition(bags.count() // BAGS_AT_ONCE + 1, "_bag").select("_bag", F.explode("_tags").alias("tag")).groupBy("_bag", "tag").agg(F.count(F.lit(1)).alias("m"))
    found = counts.join(F.broadcast(regions.select("c", "country")), "country").groupBy("tag").agg(F.collect_list(F.col("c") * COUNTS + F.col("n")).alias("found"))
    small = counts.count() <= BROADCAST_EVIDENCE
    met = asked.join(found.hint("broadcast" if small else "merge"), "tag")

    lengths = met.groupBy("_bag").agg(F.sum("m").alias("m"))
    gains = met.select("_bag", "m", F.explode("found").alias("f")).select("_bag", "m", F.expr(f"f div {COUNTS}").alias("c"), (F.col("f") % COUNTS).alias("n"))
    gains = gains.groupBy("_bag", "c").agg(F.sum(F.col("m") * F.log(F.col("n") + 1)).alias("gain"))
    score = F.round(F.col("start") - F.col("m") * F.col("cost") + F.col("gain"), 6)
    best = F.min(F.struct((-F.col("score")).alias("score"), "country"))
    met_regions = gains.join(lengths.hint("merge"), "_bag").join(F.broadcast(regions), "c").select("_bag", "m", "country", score.alias("score"))
    # For each number of tags, the best of all regions without any of the tags.
    others = lengths.select("m").distinct().join(F.broadcast(regions)).withColumn("gain", F.lit(0.0)).select("m", "country", score.alias("score"))
    others = others.groupBy("m").agg(best.alias("other"))
    placed = met_regions.groupBy("_bag", "m").agg(best.alias("best")).join(F.broadcast(others), "m").select("_bag", F.least("best", "other").alias("best"))
    placed = written(bags.join(placed.hint("merge"), "_bag").select("_tags", "best"), "placed_bags")
    return keyed.join(placed.hint("merge"), "_tags", "left").select(*records.columns, F.col("best.country").alias("country"), (-F.col("best.score")).alias("score"))
