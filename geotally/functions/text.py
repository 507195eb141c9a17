"""Text expressions: trimming, blank tests and word splitting.

The counting jobs trim a line the way ``java.lang.String.trim`` does: every
code point up to U+0020 is removed from both ends (space, tab, form feed,
U+000B, U+0001 and the other C0 controls), while U+00A0 and U+3000 stay.
Plain Spark ``trim`` removes spaces only, so the set is passed explicitly.

Words are maximal runs of characters other than the five delimiters of
``java.util.StringTokenizer``'s default set. ``\\s`` would also split on
U+000B, which the word count must keep inside words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points U+0000 to U+0020: what String.trim removes from both ends.
BLANK_CHARS = "".join(chr(c) for c in range(0x21))

# The default StringTokenizer delimiters: space, tab, LF, CR and form feed.
WORD_DELIMITERS = " \t\n\r\f"

_WORD_SPLIT_PATTERN = "[ \\t\\n\\r\\f]+"
_LINE_BREAK_PATTERN = "\\r\\n|\\r|\\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c: Column | str) -> Column:
    """Remove code points up to U+0020 from both ends of a string."""
    return F.btrim(_col(c), F.lit(BLANK_CHARS))


def is_blank(c: Column | str) -> Column:
    """True when the string is empty after ``java_trim``."""
    return F.length(java_trim(c)) == 0


def split_words(trimmed: Column | str) -> Column:
    """Split an already trimmed, non-blank line into its words.

    A trimmed line neither starts nor ends with a delimiter, so splitting on
    delimiter runs yields exactly the tokens, without empty strings.
    """
    return F.split(_col(trimmed), _WORD_SPLIT_PATTERN, -1)


def split_text_lines(c: Column | str) -> Column:
    """Split a text into lines at LF, CR or CRLF; k breaks give k + 1 lines."""
    return F.split(_col(c), _LINE_BREAK_PATTERN, -1)
