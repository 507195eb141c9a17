"""Places and events: connected areas of map cells that several people photograph.

The map is a grid of 16 cells a degree. A cell has one number, which grows with
its column and then its row, so the least number of an area names its first cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotally.operators.graph import connected_components
from geotally.sources.storage import written

CELLS_PER_DEGREE = 16
# Cell numbers are column * _ROWS + row, both counted from the map's corner with a margin.
_ROWS = 1 << 13
_WEST, _SOUTH = 180 * CELLS_PER_DEGREE + 1, 90 * CELLS_PER_DEGREE + 1
#: Steps in a degree by which medians are narrowed down.
_STEPS = 64
#: Half of a cell's neighbours; the other half are the same contacts seen from there.
_NEIGHBOURS = [(0, 1), (1, -1), (1, 0), (1, 1)]


def on_map(photos: DataFrame) -> DataFrame:
    """Photos with coordinates on the map, with their ``cell``."""
    kept = photos.where(F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90))
    column, row = (F.floor(F.col(c) * CELLS_PER_DEGREE) for c in ("lon", "lat"))
    return kept.withColumn("cell", (column + _WEST) * _ROWS + row + _SOUTH)


def cell_column(cell: Column) -> Column:
    return F.floor(cell / _ROWS) - _WEST


def cell_row(cell: Column) -> Column:
    return cell % _ROWS - _SOUTH


def photo_places(photos: DataFrame, min_users: int = 5) -> DataFrame:
    """Connected areas of busy cells, from photos with ``user, tags, lon, lat``.

    A cell is busy with photos of ``min_users`` users; busy cells that touch at a
    side or corner belong to one place. ``tags`` holds each tag of a photo, or is
    null. Photos are counted per cell and user, and per cell and tag, before
    anything is grouped by place, so a place with most photos is no hot group.
    """
    placed = written(on_map(photos).select("cell", "user", F.array_distinct("tags").alias("tags")), "photo_cells")
    visits = written(placed.groupBy("cell", "user").agg(F.count(F.lit(1)).alias("photos")), "cell_visits")
    busy = written(visits.groupBy("cell").agg(F.count(F.lit(1)).alias("users")).where(F.col("users") >= min_users).select("cell"), "busy_cells")

    beside = F.explode(F.array(*[F.col("cell") + x * _ROWS + y for x, y in _NEIGHBOURS]))
    links = busy.select(F.col("cell").alias("a"), beside.alias("b")).join(busy.select(F.col("cell").alias("b")), "b")
    areas = connected_components(links).select(F.col("node").alias("cell"), "component")
    area_of = written(busy.join(areas, "cell", "left").select("cell", F.coalesce("component", "cell").alias("place")), "places")

    cells = area_of.groupBy("place").agg(F.count(F.lit(1)).alias("cells"))
    visitors = visits.join(area_of, "cell").groupBy("place", "user").agg(F.sum("photos").alias("photos"))
    totals = visitors.groupBy("place").agg(F.sum("photos").alias("photos"), F.count(F.lit(1)).alias("users"))
    tags = placed.select("cell", F.explode("tags").alias("tag")).groupBy("cell", "tag").agg(F.count(F.lit(1)).alias("n"))
    tags = tags.join(area_of, "cell").groupBy("place", "tag").agg(F.sum("n").alias("n"))
    top = tags.groupBy("place").agg(F.min(F.struct((-F.col("n")).alias("n"), "tag"))["tag"].alias("top_tag"))
    place = F.col("place")
    return cells.join(totals, "place").join(top, "place", "left").select(
        cell_column(place).alias("cell_x"), cell_row(place).alias("cell_y"), "cells", "photos", "users", "top_tag"
    )


def photo_events(photos: DataFrame, min_users: int = 3, burst: float = 3.0) -> DataFrame:
    """Bursts of photos with the same tag, close in place and time, by several users.

    ``photos`` has ``user, tags, lon, lat`` and the date ``day``. A tag bursts in a
    cell on a day when ``min_users`` users or more use it there, and at least
    ``burst`` times as many as on an average day of the table. Bursts of a tag in
    touching cells on the same or the next day are one event, so a festival may
    last for days and fill an area. Returns ``tag, first_day, last_day, lon,
    lat, cells, photos, users`` for each event, ``lon`` and ``lat`` being the mean
    position of its photos.
    """
    tagged = on_map(photos).select(F.explode(F.array_distinct("tags")).alias("tag"), "cell", F.unix_date("day").alias("day"), "user", "lon", "lat")
    sums = [F.count(F.lit(1)).alias("photos"), F.sum("lon").alias("lon"), F.sum("lat").alias("lat")]
    visits = written(tagged.where("day IS NOT NULL").groupBy("tag", "cell", "day", "user").agg(*sums), "tag_visits")
    days = visits.agg((F.max("day") - F.min("day") + 1).alias("days")).first()["days"] or 1
    daily = visits.groupBy("tag", "cell", "day").agg(F.count(F.lit(1)).alias("users"))
    usual = daily.groupBy("tag", "cell").agg((F.sum("users") / days).alias("usual"))
    bursts = daily.where(F.col("users") >= min_users).join(usual, ["tag", "cell"]).where(F.col("users") >= burst * F.col("usual"))
    node = F.struct("tag", "day", "cell")
    bursts = written(bursts.select("tag", "day", "cell", node.alias("node")), "tag_bursts")

    near = [(d, x * _ROWS + y) for d in (0, 1) for x in (-1, 0, 1) for y in (-1, 0, 1) if (d, x, y) > (0, 0, 0)]
    beside = F.explode(F.array(*[F.struct("tag", (F.col("day") + d).alias("day"), (F.col("cell") + c).alias("cell")) for d, c in near]))
    links = bursts.select(F.col("node").alias("a"), beside.alias("b")).join(bursts.select(F.col("node").alias("b")), "b")
    joined = connected_components(links)
    event_of = written(bursts.join(joined, "node", "left").select("tag", "day", "cell", F.coalesce("component", "node").alias("event")), "events")

    visitors = visits.join(event_of, ["tag", "day", "cell"])
    spans = event_of.groupBy("event").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count_distinct("cell").alias("cells"))
    per_user = visitors.groupBy("event", "user").agg(*[F.sum(c).alias(c) for c in ("photos", "lon", "lat")])
    totals = per_user.groupBy("event").agg(*[F.sum(c).alias(c) for c in ("photos", "lon", "lat")], F.count(F.lit(1)).alias("users"))
    return spans.join(totals, "event").where(F.col("users") >= min_users).select(
        F.col("event.tag").alias("tag"), *[F.date_from_unix_date(F.col(c).cast("int")).alias(c) for c in ("first_day", "last_day")],
        *[(F.col(c) / F.col("photos")).alias(c) for c in ("lon", "lat")], "cells", "photos", "users",
    )


def exact_medians(values: DataFrame, groups: list[str], value: str) -> DataFrame:
    """The exact median of ``value`` (degrees) in each group, as ``median``.

    Values are counted in small steps first, which shows the steps that hold the
    middle; only their values are then looked at in order. So the values of a
    large group are never sorted or held by one task.
    """
    counted = values.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("n")).withColumn("step", F.floor(F.col(value) * _STEPS))
    counted = written(counted, "value_counts")
    group = Window.partitionBy(*groups)
    steps = counted.groupBy(*groups, "step").agg(F.sum("n").alias("n"))
    steps = steps.withColumns({"before": F.sum("n").over(group.orderBy("step")) - F.col("n"), "total": F.sum("n").over(group)})
    low, high = F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2)  # places of the middle values, from 0
    middle = (F.col("before") <= high) & (F.col("before") + F.col("n") > low)
    near = counted.join(steps.where(middle).drop("n"), [*groups, "step"])
    near = near.withColumn("before", F.col("before") + F.sum("n").over(Window.partitionBy(*groups, "step").orderBy(value)) - F.col("n"))
    return near.where(middle).groupBy(*groups).agg(((F.min(value) + F.max(value)) / 2).alias("median"))


def tag_gazetteer(photos: DataFrame) -> DataFrame:
    """Where each tag is used and how tightly: ``tag, photos, users, lon, lat, spread``.

    ``photos`` has ``user, tags, lon, lat``. The point is the median of longitude
    and of latitude, the spread the median distance to it in degrees. A place
    name has a small spread, a general word a large one. A tag that repeats on a
    photo counts once.
    """
    tagged = written(on_map(photos).select(F.explode(F.array_distinct("tags")).alias("tag"), "user", "lon", "lat"), "tag_points")
    sizes = tagged.groupBy("tag").agg(F.count(F.lit(1)).alias("photos"), F.count_distinct("user").alias("users"))
    axes = tagged.select("tag", F.explode(F.array(F.struct(F.lit("lon").alias("axis"), F.col("lon").alias("at")), F.struct(F.lit("lat").alias("axis"), F.col("lat").alias("at")))).alias("p"))
    medians = exact_medians(axes.select("tag", "p.*"), ["tag", "axis"], "at")
    point = [F.max(F.when(F.col("axis") == a, F.col("median"))).alias(f"mid_{a}") for a in ("lon", "lat")]
    points = written(medians.groupBy("tag").agg(*point), "tag_middles")
    distance = F.sqrt((F.col("lon") - F.col("mid_lon")) ** 2 + (F.col("lat") - F.col("mid_lat")) ** 2)
    # Written before it is grouped, so that Spark may split the join of a very common tag.
    distances = written(tagged.join(points, "tag").select("tag", distance.alias("distance")), "tag_distances")
    spreads = exact_medians(distances, ["tag"], "distance").withColumnRenamed("median", "spread")
    return sizes.join(points, "tag").join(spreads, "tag").select("tag", "photos", "users", F.col("mid_lon").alias("lon"), F.col("mid_lat").alias("lat"), "spread")
