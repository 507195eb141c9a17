"""Movements of users between regions, from the order in which their photos were taken."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A date and time with an optional fraction of a second, as photo records hold it.
_TAKEN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"


def taken_at(field: Column | str) -> Column:
    """The date taken without a time zone; null if it is empty or impossible."""
    text = F.col(field) if isinstance(field, str) else field
    return F.when(text.rlike(_TAKEN), text.try_cast("timestamp_ntz"))


def region_moves(photos: DataFrame) -> DataFrame:
    """``(user, from_country, to_country)`` for each two photos in a row in different regions.

    ``photos`` has ``user, taken, photo_id, country``. Each user's days are
    ordered on their own, and then joined at the seams through the first and last
    photo of each day, so a very active user's photos spread over many tasks.
    """
    days = photos.withColumn("day", F.to_date("taken"))
    within = Window.partitionBy("user", "day").orderBy("taken", "photo_id")
    inside = days.select("user", F.lag("country").over(within).alias("from_country"), F.col("country").alias("to_country"))
    at = F.struct("taken", "photo_id", "country")
    edges = days.groupBy("user", "day").agg(F.min(at).alias("first"), F.max(at).alias("last"))
    across = edges.select("user", F.lag("last.country").over(Window.partitionBy("user").orderBy("day")).alias("from_country"), F.col("first.country").alias("to_country"))
    return inside.union(across).where("from_country != to_country")


def travel_flows(photos: DataFrame) -> DataFrame:
    """``(from_country, to_country, moves, users)``: moves between regions and the users who made them."""
    per_user = region_moves(photos).groupBy("from_country", "to_country", "user").agg(F.count(F.lit(1)).alias("moves"))
    return per_user.groupBy("from_country", "to_country").agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("users"))


def without_repeats(items: Column) -> Column:
    """The array with items that repeat the one just before them left out."""
    return F.filter(items, lambda x, i: (i == 0) | (x != F.get(items, i - 1)))


def user_trips(photos: DataFrame, pause_hours: int = 24) -> DataFrame:
    """``(user, started_at, ended_at, photos, route)`` of each user's trips.

    A trip ends when the next photo was taken more than ``pause_hours`` later, 24
    at least. So a day's photos are always one trip: they are summed first, and
    only days are then put in order, which spreads the photos of an active user.
    ``route`` has the countries of the photos in order, without nulls and repeats.
    """
    if pause_hours < 24:
        raise ValueError("a pause must have at least 24 hours")
    stops = F.array_sort(F.collect_list(F.when(F.col("country").isNotNull(), F.struct("taken", "photo_id", "country"))))
    days = photos.groupBy("user", F.floor(F.unix_seconds("taken") / 86_400).alias("day")).agg(
        F.min("taken").alias("first"), F.max("taken").alias("last"), F.count(F.lit(1)).alias("photos"), stops.alias("stops")
    )
    days = days.withColumn("stops", F.transform("stops", lambda s: s["country"])).withColumn("stops", without_repeats(F.col("stops")))
    in_order = Window.partitionBy("user").orderBy("day")
    starts = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order)) > pause_hours * 3_600_000_000
    numbered = days.withColumn("starts", F.coalesce(starts, F.lit(True)).cast("int")).withColumn("trip", F.sum("starts").over(in_order))
    route = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("day", "stops"))), lambda d: d["stops"]))
    trips = numbered.groupBy("user", "trip").agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("photos").alias("photos"), route.alias("route"))
    return trips.select("user", "started_at", "ended_at", "photos", without_repeats(F.col("route")).alias("route"))
