"""Loading stored tag counts written as 'COUNTRY:tag TAB count' lines.

A line is trimmed of code points up to U+0020; an empty line is rejected.
The count is the text after the last tab, trimmed, and must be an optional
sign and ASCII digits within the signed 32-bit range. The text before that
tab must contain a colon: the country is everything before the first colon
and the tag everything after it. Both may be empty, and the tag may itself
hold colons and tabs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.functions.parse import java_int
from geotally.functions.text import java_trim

# country : tag TAB count, with the count after the last tab.
_COUNT_LINE = "(?s)^([^:]*):(.*)\\t([^\\t]*)$"
_HAS_TAB = "\\t"


def _reason(trimmed: Column, cnt: Column) -> Column:
    """Why a line was rejected, in check order; null for an accepted line."""
    before_tab = F.regexp_extract(trimmed, "(?s)^(.*)\\t[^\\t]*$", 1)
    return (
        F.when(trimmed == "", F.lit("empty"))
        .when(~trimmed.rlike(_HAS_TAB), F.lit("no_tab"))
        .when(~before_tab.contains(":"), F.lit("no_colon"))
        .when(cnt.isNull(), F.lit("bad_count"))
    )


def parse_count_columns(value: Column | str) -> dict[str, Column]:
    """Expressions for country, tag, cnt and the reject reason of one line."""
    v = F.col(value) if isinstance(value, str) else value
    trimmed = java_trim(v)
    country = F.regexp_extract(trimmed, _COUNT_LINE, 1)
    tag = F.regexp_extract(trimmed, _COUNT_LINE, 2)
    raw_count = F.regexp_extract(trimmed, _COUNT_LINE, 3)
    matched = trimmed.rlike(_COUNT_LINE)
    cnt = F.when(matched, java_int(java_trim(raw_count)))
    return {"country": country, "tag": tag, "cnt": cnt, "reason": _reason(trimmed, cnt)}


def split_count_lines(lines: DataFrame, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """Split stored count lines into parsed rows and rejected lines.

    Parsed rows keep the other input columns and add country, tag and cnt
    (a long); rejected lines keep all input columns and add ``reason``.
    """
    keep = [c for c in lines.columns if c != value]
    exprs = parse_count_columns(value)
    parsed = lines.select(
        *lines.columns,
        exprs["country"].alias("country"),
        exprs["tag"].alias("tag"),
        exprs["cnt"].alias("cnt"),
    )
    accepted = parsed.where(F.col("cnt").isNotNull()).select(*keep, "country", "tag", "cnt")
    rejected = lines.select(*lines.columns, exprs["reason"].alias("reason")).where(
        F.col("reason").isNotNull()
    )
    return accepted, rejected


def load_counts(lines: DataFrame, value: str = "value") -> DataFrame:
    """Parsed stored counts: the other input columns plus country, tag, cnt."""
    return split_count_lines(lines, value)[0]
