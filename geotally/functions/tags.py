"""Decoding and normalising the user-tag field of a photo record.

The field is comma-separated and URL-encoded. The order of the steps fixes
the result, so it is kept exactly:

1. URL-decode the whole field ('+' is a space, ``%XX`` are UTF-8 bytes,
   invalid byte sequences become U+FFFD). A malformed escape drops the whole
   record, so the decoded field is null.
2. Split on commas; an encoded ``%2C`` therefore separates tags too.
3. Trim each item of code points up to U+0020, lower-case it and skip it
   when empty.
4. URL-decode each item again; a malformed escape now keeps the item as it
   is. No further trimming or lower-casing: ``%2541`` ends as ``A``.

Repeats are kept: a tag listed twice on one record counts twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geotally.functions.text import java_trim


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_tag_field(field: Column | str) -> Column:
    """The first decode of a whole tag field; null on a malformed escape."""
    return F.try_url_decode(_col(field))


def normalise_tag_items(decoded: Column | str) -> Column:
    """The kept tags of an already decoded field, as an array in field order.

    A null input (no field, or a malformed escape) gives a null array, which
    ``explode`` turns into no rows without a separate filter.
    """
    items = F.split(_col(decoded), ",", -1)
    lowered = F.transform(items, lambda x: F.lower(java_trim(x)))
    non_empty = F.filter(lowered, lambda x: x != "")
    redecoded = F.transform(non_empty, lambda x: F.coalesce(F.try_url_decode(x), x))
    return F.filter(redecoded, lambda x: x != "")


def tag_array(field: Column | str) -> Column:
    """Field to kept tags; null when the field is empty or badly escaped."""
    f = _col(field)
    return F.when(f != "", normalise_tag_items(decode_tag_field(f)))
