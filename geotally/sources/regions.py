"""Region tables kept as text: one tab-separated line for each region.

A line is ``code, min_lon, min_lat, max_lon, max_lat, centre_lon, centre_lat``.
Lines that don't start with two capital letters (a header, comments, blank
lines) are skipped. A region line that can't be read is an error, since a
region left out silently would move its photos to other regions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotally.functions.parse import java_double
from geotally.functions.text import split_text_lines
from geotally.sources.tables import COUNTRY_BOXES_SCHEMA

_NUMBERS = COUNTRY_BOXES_SCHEMA.names[2:]


def read_regions(spark: SparkSession, path: str) -> DataFrame:
    """The region table in the text file ``path``, ordered by code; equal codes keep their order.

    The file is read whole, since its line order matters; a region table has a
    few hundred lines.
    """
    text = spark.read.text(path, wholetext=True).select(F.posexplode(split_text_lines(F.make_valid_utf8("value"))).alias("at", "line"))
    values = F.split("line", "\t", -1)
    numbers = F.transform(F.slice(values, 2, len(_NUMBERS)), java_double)
    listed = F.col("line").rlike("^[A-Z]{2}")
    readable = (F.size(values) == len(_NUMBERS) + 1) & F.forall(numbers, lambda x: x.isNotNull())
    error = F.concat(F.lit("region line "), (F.col("at") + 1).cast("string"), F.lit(f" needs a code and {len(_NUMBERS)} numbers: "), F.col("line"))
    # Spark may evaluate this before it filters the lines, so skipped lines must pass here too.
    checked = F.when(~listed | readable, numbers).otherwise(F.raise_error(error).cast("array<double>"))
    rows = text.where(listed).select("at", F.get(values, F.lit(0)).alias("country"), checked.alias("n"))
    ordinal = F.row_number().over(Window.orderBy("country", "at")) - 1
    fields = {"ordinal": ordinal, "country": F.col("country")} | {name: F.get("n", F.lit(i)) for i, name in enumerate(_NUMBERS)}
    return rows.select(*[fields[f.name].cast(f.dataType).alias(f.name) for f in COUNTRY_BOXES_SCHEMA])
