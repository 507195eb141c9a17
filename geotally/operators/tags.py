"""Photo records to tag occurrences, and the counts built on them.

The occurrence pipeline follows the counting job's checks in order: a line
must have at least 12 fields, both coordinates must parse as Java doubles,
a region box must contain the point, and the tag field must be non-empty and
decode. Each kept tag of a kept record is one occurrence, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.functions.parse import java_double
from geotally.functions.tags import tag_array
from geotally.operators.geo import assign_country
from geotally.sources.photos import FIELD_INDEX, MIN_FIELDS, fields_of


def geotagged(records: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Keep records whose two coordinates parse as Java doubles, as doubles.

    There is no range check: 999 and NaN are kept and simply match no box.
    """
    others = [c for c in records.columns if c not in (lon, lat)]
    parsed = records.select(*others, java_double(lon).alias(lon), java_double(lat).alias(lat))
    # Keep rows through a zero-or-one-element explode rather than a filter: a
    # filter on the parsed values would be pushed below the projection, where
    # every reference re-splits the raw line and re-parses the number.
    point = F.filter(
        F.array(F.struct(F.col(lon).alias("x"), F.col(lat).alias("y"))),
        lambda p: p["x"].isNotNull() & p["y"].isNotNull(),
    )
    kept = parsed.select(*others, F.explode(point).alias("_p"))
    return kept.select(*others, F.col("_p.x").alias(lon), F.col("_p.y").alias(lat)).select(*records.columns)


def explode_tags(records: DataFrame, field: str = "user_tags", out: str = "tag", pos: str | None = None) -> DataFrame:
    """One row per decoded, normalised tag of each record.

    Records with an empty field or a malformed escape give no rows.
    """
    others = [c for c in records.columns if c != field]
    tags = tag_array(field)
    if pos is None:
        return records.select(*others, F.explode(tags).alias(out))
    return records.select(*others, F.posexplode(tags).alias("_pos", out)).select(
        *others, (F.col("_pos") + 1).cast("int").alias(pos), out
    )


def dump_fields(dump: DataFrame, names: list[str], value: str = "value") -> DataFrame:
    """Records of a raw dump (lines with at least 12 fields) with chosen fields.

    The other input columns are kept; only the named fields are extracted, so
    the split of each line is evaluated once within the projection.
    """
    keep = [c for c in dump.columns if c != value]
    split = dump.select(*keep, fields_of(value).alias("_f"))
    return split.where(F.size("_f") >= MIN_FIELDS).select(
        *keep, *[F.get(F.col("_f"), FIELD_INDEX[n]).alias(n) for n in names]
    )


def located_records(dump: DataFrame, boxes: DataFrame, extra: list[str] | None = None, value: str = "value") -> DataFrame:
    """Records placed in a region: provenance, photo fields, lon, lat, country.

    ``extra`` names further raw fields to carry (``user_tags`` is always kept).
    """
    names = ["photo_id", "user_tags", "lon", "lat"] + [n for n in (extra or []) if n not in ("photo_id", "user_tags", "lon", "lat")]
    recs = dump_fields(dump, names, value)
    parsed = recs.withColumn("lon", java_double("lon")).withColumn("lat", java_double("lat"))
    # Unparsed coordinates fall in no grid cell, so the inner lookup drops
    # them; no separate filter is needed (it would be pushed below the
    # projection and re-split every line).
    return assign_country(parsed, boxes, how="inner")


def tag_occurrences(dump: DataFrame, boxes: DataFrame, extra: list[str] | None = None, value: str = "value") -> DataFrame:
    """(provenance..., country, tag) for every tag occurrence of a placed record."""
    located = located_records(dump, boxes, extra=extra, value=value)
    return explode_tags(located.drop("lon", "lat", "ordinal"), "user_tags", "tag")


def tag_counts(occurrences: DataFrame, keys: tuple[str, ...] = ("country", "tag")) -> DataFrame:
    """(keys..., cnt): occurrences per key, with a map-side partial count."""
    return occurrences.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))


def tag_counts_with_records(records: DataFrame, field: str = "user_tags", keys: tuple[str, ...] = ()) -> DataFrame:
    """(keys..., tag, cnt, records): occurrences and carrying records per tag.

    Each input row is one record, so exact duplicate rows each count. A
    record contributes one occurrence per kept tag and one record per
    distinct kept tag; both are emitted by a single explode and summed by a
    single aggregate, so no row identity or second pass is needed.
    """
    tags = F.col("_tags")
    weighted = F.concat(
        F.transform(tags, lambda t: F.struct(t.alias("tag"), F.lit(1).alias("occ"), F.lit(0).alias("rec"))),
        F.transform(F.array_distinct(tags), lambda t: F.struct(t.alias("tag"), F.lit(0).alias("occ"), F.lit(1).alias("rec"))),
    )
    with_tags = records.select(*keys, tag_array(field).alias("_tags"))
    exploded = with_tags.select(*keys, F.explode(weighted).alias("_w"))
    return exploded.groupBy(*keys, F.col("_w.tag").alias("tag")).agg(
        F.sum("_w.occ").cast("bigint").alias("cnt"), F.sum("_w.rec").cast("bigint").alias("records")
    )
