"""Line and word operators: trimming, tokenising, counting.

A line is trimmed of code points up to U+0020 and is blank when nothing is
left. A non-blank line's words are the maximal runs of characters other than
space, tab, LF, CR and form feed, kept exactly (case, punctuation, U+000B,
U+00A0 and U+3000 stay inside words).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.functions.text import java_trim, split_text_lines, split_words


def nonblank_lines(df: DataFrame, col: str = "value", out: str = "line") -> DataFrame:
    """Keep non-blank lines, replacing ``col`` by its trimmed form ``out``."""
    others = [c for c in df.columns if c != col]
    return df.select(*others, java_trim(col).alias(out)).where(F.col(out) != "")


def explode_words(
    df: DataFrame, col: str = "value", out: str = "word", pos: str | None = None
) -> DataFrame:
    """One row per word of each line; ``pos`` (1-based) when a name is given.

    Blank lines give no rows. The trimmed line is split on delimiter runs,
    which yields exactly the tokens because a trimmed line has no delimiter
    at either end.
    """
    others = [c for c in df.columns if c != col]
    trimmed = df.select(*others, java_trim(col).alias("_line")).where(F.col("_line") != "")
    words = split_words("_line")
    if pos is None:
        return trimmed.select(*others, F.explode(words).alias(out))
    return trimmed.select(*others, F.posexplode(words).alias("_pos", out)).select(
        *others, (F.col("_pos") + 1).cast("int").alias(pos), out
    )


def text_to_lines(df: DataFrame, col: str = "text", out: str = "value") -> DataFrame:
    """Split each text at LF, CR or CRLF into one row per line.

    A null text gives no lines; an empty text is one empty line; a trailing
    break adds an empty last line.
    """
    others = [c for c in df.columns if c != col]
    return df.select(*others, F.explode(split_text_lines(col)).alias(out))


def word_count(lines: DataFrame, col: str = "value", by: Sequence[str] = ()) -> DataFrame:
    """(``by``..., word, cnt): occurrences of each word, per ``by`` group.

    Counting is a hash aggregate with a map-side partial count, so a very
    frequent word is combined before the shuffle.
    """
    keys = list(by)
    words = explode_words(lines.select(*keys, col), col=col)
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("cnt"))


def line_stats(lines: DataFrame, col: str = "value") -> DataFrame:
    """One row: ``lines`` (all rows) and ``empty_lines`` (blank after trim)."""
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(java_trim(col) == "").alias("empty_lines"),
    )


def counts_with_line_marks(lines: DataFrame, col: str = "value") -> DataFrame:
    """(word, n, starts): per-word counts plus what the line totals need.

    Each line becomes its words, or one null word when blank; ``starts``
    counts the lines a word begins. So the null word's ``n`` is the number
    of blank lines, and ``starts`` summed over all rows is the number of
    lines. One scan and one aggregate give counts and totals together.
    """
    trimmed = lines.select(java_trim(col).alias("_line"))
    words = F.when(F.col("_line") != "", split_words("_line"))
    exploded = trimmed.select(F.posexplode_outer(words).alias("_pos", "word"))
    return exploded.groupBy("word").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("_pos").isNull() | (F.col("_pos") == 0)).alias("starts"),
    )


def fold_line_marks(per_word: DataFrame) -> DataFrame:
    """One row of lines, empty_lines, tokens and distinct_words from marks."""
    is_word = F.col("word").isNotNull()
    return per_word.agg(
        F.coalesce(F.sum("starts"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(~is_word, F.col("n"))), F.lit(0)).cast("bigint").alias("empty_lines"),
        F.coalesce(F.sum(F.when(is_word, F.col("n"))), F.lit(0)).cast("bigint").alias("tokens"),
        F.count_if(is_word).alias("distinct_words"),
    )


def corpus_totals(lines: DataFrame, col: str = "value") -> DataFrame:
    """One row: lines, empty_lines, tokens and distinct_words in one scan."""
    return fold_line_marks(counts_with_line_marks(lines, col))


def genre_of(path_col: str = "source_file") -> F.Column:
    """The second path component ('news' in 'corpus/news/0000001.txt').

    Null when the path has fewer than two slashes.
    """
    parts = F.split(F.col(path_col), "/", -1)
    return F.when(F.size(parts) >= 3, F.get(parts, 1))


def word_file_frequency(lines: DataFrame, col: str = "value", file_col: str = "source_file") -> DataFrame:
    """(word, files, cnt): files containing each word and its total count."""
    per_file = word_count(lines, col=col, by=[file_col])
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"), F.sum("cnt").cast("bigint").alias("cnt")
    )
