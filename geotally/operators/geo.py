"""Region boxes and the point-to-region lookup.

A box contains a point when ``min_lon <= lon <= max_lon`` and
``min_lat <= lat <= max_lat``, all edges inclusive. A point is assigned to
the containing box whose stored centre is nearest in planar degrees,
``sqrt((centre_lon - lon)^2 + (centre_lat - lat)^2)``; equal distances go to
the lowest ordinal. Inverted boxes (min above max) and NaN coordinates never
match, and a single-point box matches only its point.

Spark does not index range joins: a plain theta join of points to boxes
becomes a nested-loop join that tests every box. Instead each box is spread
over the 10-degree grid cells it touches, the boxes of a cell are collected
into one array, and points join that small cell table on their own cell with
an equi-join. The winner is then picked with array functions on the row, so
fact rows are never shuffled or regrouped, and duplicate photos stay
distinct. Cell numbers are clamped to the valid globe (with one overflow cell
on each side); clamping keeps the lookup exact because it is monotonic, so a
point's cell always lies within the cell range of every box containing it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_DEGREES = 10.0
# Cell index ranges after clamping: lon -190..190, lat -100..100 in degrees.
_LON_CELLS = (-19, 19)
_LAT_CELLS = (-10, 10)
# Most rows of a region table that are broadcast.
MAX_BROADCAST_BOXES = 5000
# Most entries of the cell table that are broadcast. An entry is a box in one of
# the cells it touches and takes about 100 bytes, so the table has at most 20 MB.
MAX_BROADCAST_ENTRIES = 200_000
# The lookup only accepts distances below this bound, as a scan that starts
# from Double.MAX_VALUE and keeps strictly smaller distances does.
_MAX_DOUBLE = 1.7976931348623157e308

_BOX_COLUMNS = ["ordinal", "country", "min_lon", "min_lat", "max_lon", "max_lat", "centre_lon", "centre_lat"]


def is_bounded(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most one more)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_BOXES) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is within the bound."""
    return F.broadcast(df) if is_bounded(df, max_rows) else df


def country_table(boxes: DataFrame) -> DataFrame:
    """The region table with flags for point boxes and inverted boxes."""
    return boxes.select(
        *_BOX_COLUMNS,
        ((F.col("min_lon") == F.col("max_lon")) & (F.col("min_lat") == F.col("max_lat"))).alias("is_point"),
        ((F.col("min_lon") > F.col("max_lon")) | (F.col("min_lat") > F.col("max_lat"))).alias("is_inverted"),
    )


def _usable(boxes: DataFrame) -> DataFrame:
    """Boxes that can contain a point: not inverted, no NaN edge."""
    edges = ["min_lon", "min_lat", "max_lon", "max_lat"]
    ok = (F.col("min_lon") <= F.col("max_lon")) & (F.col("min_lat") <= F.col("max_lat"))
    for e in edges:
        ok = ok & ~F.isnan(e)
    return boxes.where(ok)


def _cell(x: Column, bounds: tuple[int, int]) -> Column:
    lo, hi = bounds
    raw = F.floor(x / F.lit(CELL_DEGREES))
    return F.least(F.greatest(raw, F.lit(lo)), F.lit(hi)).cast("int")


def point_cell(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Clamped grid cell of a point (NaN falls into cell 0, which is harmless)."""
    return _cell(lon, _LON_CELLS), _cell(lat, _LAT_CELLS)


def box_cells(boxes: DataFrame) -> DataFrame:
    """(cell_x, cell_y, box) for every grid cell each usable box touches."""
    usable = _usable(boxes)
    box = F.struct(*[F.col(c) for c in _BOX_COLUMNS]).alias("box")
    spread = usable.select(
        box,
        F.explode(F.sequence(_cell(F.col("min_lon"), _LON_CELLS), _cell(F.col("max_lon"), _LON_CELLS))).alias("cell_x"),
        _cell(F.col("min_lat"), _LAT_CELLS).alias("lat_lo"),
        _cell(F.col("max_lat"), _LAT_CELLS).alias("lat_hi"),
    )
    return spread.select("box", "cell_x", F.explode(F.sequence("lat_lo", "lat_hi")).alias("cell_y"))


def cell_table(boxes: DataFrame, single_partition: bool = False) -> DataFrame:
    """(cell_x, cell_y, boxes): the boxes touching each grid cell.

    With ``single_partition`` (for a table of checked, bounded size) the cells
    are grouped in one task, which needs no shuffle.
    """
    cells = box_cells(boxes)
    if single_partition:
        cells = cells.coalesce(1)
    return cells.groupBy("cell_x", "cell_y").agg(F.collect_list("box").alias("boxes"))


def _join_cells(df: DataFrame, boxes: DataFrame, lon: str, lat: str) -> DataFrame:
    """Attach the candidate boxes of each row's cell (null when none)."""
    cx, cy = point_cell(F.col(lon), F.col(lat))
    keyed = df.withColumn("_cx", cx).withColumn("_cy", cy)
    # The region table is a dimension: broadcast it when its size is within
    # the bound, so the fact side is never shuffled. A larger table falls back
    # to a shuffled equi-join on the cell, which adaptive execution can split
    # when a few cells hold most points.
    small = is_bounded(box_cells(boxes), MAX_BROADCAST_ENTRIES)
    cells = cell_table(boxes, single_partition=small).withColumnRenamed("cell_x", "_cx").withColumnRenamed("cell_y", "_cy")
    if small:
        cells = F.broadcast(cells)
    joined = keyed.join(cells, on=["_cx", "_cy"], how="left")
    return joined.drop("_cx", "_cy")


def _containing(boxes_col: Column, lon: Column, lat: Column) -> Column:
    """Candidate boxes that contain the point, as struct(dist, ordinal, country)."""
    inside = F.filter(
        boxes_col,
        lambda b: (b["min_lon"] <= lon)
        & (lon <= b["max_lon"])
        & (b["min_lat"] <= lat)
        & (lat <= b["max_lat"])
        & ~F.isnan(lon)
        & ~F.isnan(lat),
    )
    return F.transform(
        inside,
        lambda b: F.struct(
            F.sqrt(
                (b["centre_lat"] - lat) * (b["centre_lat"] - lat)
                + (b["centre_lon"] - lon) * (b["centre_lon"] - lon)
            ).alias("dist"),
            b["ordinal"].alias("ordinal"),
            b["country"].alias("country"),
        ),
    )


def with_box_matches(df: DataFrame, boxes: DataFrame, lon: str = "lon", lat: str = "lat", out: str = "matches") -> DataFrame:
    """Add ``out``: every containing box as struct(dist, ordinal, country).

    The array is null when no box touches the point's grid cell.
    """
    joined = _join_cells(df, boxes, lon, lat)
    matches = _containing(F.col("boxes"), F.col(lon), F.col(lat))
    return joined.withColumn(out, matches).drop("boxes")


def assign_country(
    df: DataFrame, boxes: DataFrame, lon: str = "lon", lat: str = "lat", how: str = "left"
) -> DataFrame:
    """Add ``country`` and ``ordinal`` of the nearest containing box.

    ``how='left'`` keeps unmatched rows with nulls; ``how='inner'`` drops them.
    The winner is wrapped in an array of zero or one element and exploded,
    so the lookup is evaluated once per row and an unmatched row is dropped
    (or kept, with ``explode_outer``) without a filter that would repeat it.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    with_matches = with_box_matches(df, boxes, lon, lat, out="_matches")
    eligible = F.filter(F.col("_matches"), lambda m: m["dist"] < F.lit(_MAX_DOUBLE))
    winner = F.filter(F.array(F.array_min(eligible)), lambda m: m.isNotNull())
    gen = F.explode(winner) if how == "inner" else F.explode_outer(winner)
    out = with_matches.select(*df.columns, gen.alias("_best"))
    return out.select(
        *df.columns,
        F.col("_best.country").alias("country"),
        F.col("_best.ordinal").alias("ordinal"),
    )


def box_overlaps(boxes: DataFrame) -> DataFrame:
    """Every pair of usable boxes sharing at least one point, with the area.

    Pairs are found by an equi-join on grid cells, never by comparing all
    pairs. A pair meets in several cells, so it is kept only in the cell that
    holds the lower-left corner of the intersection, which is exactly one.
    """
    cells = box_cells(boxes)
    a = cells.select(F.col("box").alias("a"), "cell_x", "cell_y")
    b = cells.select(F.col("box").alias("b"), "cell_x", "cell_y")
    pairs = a.join(b, on=["cell_x", "cell_y"]).where(F.col("a.ordinal") < F.col("b.ordinal"))
    lo_lon = F.greatest(F.col("a.min_lon"), F.col("b.min_lon"))
    hi_lon = F.least(F.col("a.max_lon"), F.col("b.max_lon"))
    lo_lat = F.greatest(F.col("a.min_lat"), F.col("b.min_lat"))
    hi_lat = F.least(F.col("a.max_lat"), F.col("b.max_lat"))
    cx, cy = point_cell(lo_lon, lo_lat)
    meets = (lo_lon <= hi_lon) & (lo_lat <= hi_lat) & (F.col("cell_x") == cx) & (F.col("cell_y") == cy)
    return pairs.where(meets).select(
        F.col("a.ordinal").alias("ordinal_a"),
        F.col("a.country").alias("country_a"),
        F.col("b.ordinal").alias("ordinal_b"),
        F.col("b.country").alias("country_b"),
        ((hi_lon - lo_lon) * (hi_lat - lo_lat)).alias("overlap_area"),
    )


def grid_cell_of(x: Column, size: float = CELL_DEGREES) -> Column:
    """``size * floor(x / size)`` as a double; null for NaN or infinity.

    Values too large for an exact long floor are already whole multiples, so
    they keep their own cell.
    """
    q = x / F.lit(size)
    floored = F.when(F.abs(q) < F.lit(2.0**52), F.floor(q).cast("double")).otherwise(q)
    finite = ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return F.when(finite, floored * F.lit(size) + F.lit(0.0))
