"""Number parsing with Java semantics.

Photo coordinates must parse as ``Double.parseDouble`` would: the string is
trimmed of code points up to U+0020, then read as a signed decimal with an
optional exponent and an optional ``d``/``D``/``f``/``F`` suffix, a
hexadecimal float, ``NaN`` or ``Infinity``. Spark's string-to-double cast
runs the same Java parser, then also accepts the spellings ``inf``,
``infinity`` and ``nan`` in any case; those extra spellings are rejected here.

Stored counts must parse as ``Integer.parseInt``: an optional sign and ASCII
digits within the signed 32-bit range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geotally.functions.text import java_trim

# Spellings Spark's cast accepts beyond the Java parser (compared lower-cased).
_SPARK_ONLY_LITERALS = ["inf", "+inf", "-inf", "infinity", "+infinity", "-infinity", "nan"]
# Spellings of the same values that the Java parser accepts as they are.
_JAVA_LITERALS = ["Infinity", "+Infinity", "-Infinity", "NaN"]

_INT_PATTERN = "^[+-]?[0-9]+$"
_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_double(c: Column | str) -> Column:
    """Parse a string as ``Double.parseDouble``; null where Java would throw."""
    s = _col(c)
    trimmed = java_trim(s)
    spark_only = F.lower(trimmed).isin(_SPARK_ONLY_LITERALS) & ~trimmed.isin(_JAVA_LITERALS)
    return F.when(~spark_only, s.try_cast("double"))


def java_int(c: Column | str) -> Column:
    """Parse an already trimmed string as ``Integer.parseInt`` into a long.

    Null unless the text is an optional sign and ASCII digits whose value
    fits in 32 signed bits. Long digit strings become null in the cast too.
    """
    s = _col(c)
    value = s.try_cast("bigint")
    return F.when(s.rlike(_INT_PATTERN) & value.between(_INT_MIN, _INT_MAX), value)


# The last second of the year 9999, where dates end.
_LAST_SECOND = 253_402_300_799


def unix_seconds(c: Column | str) -> Column:
    """Read ASCII digits as Unix seconds; null for anything else and beyond the year 9999."""
    s = _col(c)
    value = F.when(s.rlike("^[0-9]+$"), s.try_cast("bigint"))
    return F.when(value <= _LAST_SECOND, value)
