"""Text expressions: letter runs, character n-grams, white space."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Unicode White_Space characters, as the inside of a Java regex class.
WHITE_SPACE_CHARS = (
    r"\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
WHITE_SPACE_CLASS = f"[{WHITE_SPACE_CHARS}]"

MAX_GRAM = 3


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def letter_runs(text: Column | str) -> Column:
    """Array of the maximal runs of letters (Unicode category L)."""
    return F.regexp_extract_all(_col(text), F.lit(r"(\p{L}+)"), 1)


def copies(words: Column) -> Column:
    """The different words of an array, each written out as often as it occurs, with a space after every copy.

    Sorted words lie side by side, so one match takes all copies of a word. Words are thus counted
    within their row, and no table of the words of many texts is kept.
    """
    line = F.concat(F.array_join(F.sort_array(words), " "), F.lit(" "))
    return F.regexp_extract_all(line, F.lit(r"([^ ]+ )\1*"), 0)


def copied_word(written: str) -> tuple[Column, Column]:
    """The word of a column of :func:`copies`, and how often it occurs."""
    word = F.substring_index(written, " ", 1)
    return word, (F.length(written) / (F.length(word) + 1)).cast("bigint")


def counted_runs(text: Column | str) -> Column:
    """The :func:`copies` of the letter runs of a text."""
    return copies(letter_runs(text))


def word_grams(word: Column, max_n: int = MAX_GRAM) -> Column:
    """Grams of 1 to ``max_n`` characters of one letter run padded with a space each side.

    The lone space is never a gram. Characters are code points. Overlapping
    grams come from lookahead matches that step by whole characters, so no lambda is evaluated
    per gram and the expression stays in generated code.
    """
    padded = F.concat(F.lit(" "), word, F.lit(" "))
    parts = [F.regexp_extract_all(word, F.lit("(.)"), 1)]
    for n in range(2, max_n + 1):
        parts.append(F.regexp_extract_all(padded, F.lit("(?=(" + "." * n + "))."), 1))
    return F.concat(*parts)


def is_blank(text: Column | str) -> Column:
    """True when the text is empty or only Unicode white space (NULL stays NULL)."""
    return _col(text).rlike(f"^{WHITE_SPACE_CLASS}*$")


def has_letter(text: Column | str) -> Column:
    return _col(text).rlike(r"\p{L}")


def word_count(text: Column | str) -> Column:
    """Number of maximal runs of non-white-space characters (0 for NULL)."""
    return F.coalesce(F.regexp_count(_col(text), F.lit(f"[^{WHITE_SPACE_CHARS}]+")), F.lit(0))


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Unicode composed form (NFC): accents become part of their letter where such a letter exists."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def terms(text: Column | str, is_composed: bool = False) -> Column:
    """Lower-case words of composed text: runs of letters, marks and numbers; each Han character is one."""
    return F.regexp_extract_all(F.lower(_col(text) if is_composed else composed(_col(text))), F.lit(r"\p{IsHan}|[\p{L}\p{M}\p{N}&&\P{IsHan}]+"), 0)
