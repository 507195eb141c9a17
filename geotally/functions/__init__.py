"""Column expressions shared by the operators."""

from geotally.functions.text import (
    BLANK_CHARS,
    WORD_DELIMITERS,
    is_blank,
    java_trim,
    split_words,
    split_text_lines,
)
from geotally.functions.parse import java_double, java_int
from geotally.functions.tags import decode_tag_field, normalise_tag_items

__all__ = [
    "BLANK_CHARS",
    "WORD_DELIMITERS",
    "is_blank",
    "java_trim",
    "split_words",
    "split_text_lines",
    "java_double",
    "java_int",
    "decode_tag_field",
    "normalise_tag_items",
]
