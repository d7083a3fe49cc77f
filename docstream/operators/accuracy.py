"""How well pages were recognised, measured against transcripts by proofreaders."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docstream.session import ship_package

# Unicode White_Space, which differs from Python's own idea of it.
_SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def prepared(text: str | None) -> str:
    """Composed characters, one space for each run of white space, none at the ends."""
    return _SPACES.sub(" ", unicodedata.normalize("NFC", text or "")).strip(" ")


def edit_distance(one: str, other: str) -> int:
    """Fewest characters to insert, delete or replace to turn one text into the other.

    A column of the usual table is kept as two numbers with one bit per character, so each
    character of the longer text costs a few operations on whole numbers.
    """
    start, end = 0, min(len(one), len(other))
    while start < end and one[start] == other[start]:
        start += 1
    one, other = one[start:], other[start:]
    end = min(len(one), len(other))
    same = 0
    while same < end and one[-1 - same] == other[-1 - same]:
        same += 1
    one, other = sorted((one[:len(one) - same], other[:len(other) - same]), key=len)
    if not one:
        return len(other)
    places: dict[str, int] = {}
    for i, character in enumerate(one):
        places[character] = places.get(character, 0) | 1 << i
    full, last, distance = (1 << len(one)) - 1, 1 << len(one) - 1, len(one)
    # Bits of ``more`` and ``less``: the table grows or shrinks by one from that character to the next.
    more, less = full, 0
    for character in other:
        match = places.get(character, 0)
        diagonal = (((match & more) + more) ^ more) | match | less
        right_more, right_less = less | full & ~(diagonal | more), diagonal & more
        distance += bool(right_more & last) - bool(right_less & last)
        right_more, right_less = right_more << 1 | 1, right_less << 1
        more, less = (right_less | ~(diagonal | right_more)) & full, right_more & diagonal & full
    return distance


@F.pandas_udf(StructType().add("characters", "long").add("edits", "long"))
def compared(text: pd.Series, transcript: pd.Series) -> pd.DataFrame:
    """Length of each prepared transcript, and its distance from the recognised text."""
    pairs = [(prepared(a), prepared(b)) for a, b in zip(text, transcript)]
    return pd.DataFrame({"characters": [len(b) for _, b in pairs], "edits": [edit_distance(a, b) for a, b in pairs]})


def latest_proofs(proofs: DataFrame) -> DataFrame:
    """The latest legible transcript of each page; of equal times, that with the largest ``proof_id``."""
    latest = F.max(F.struct("proofread_at", "proof_id", "transcript"))
    return (proofs.where(F.col("transcript").isNotNull()).groupBy("source_record_id", "page_no")
                  .agg(latest.alias("_latest")).select("source_record_id", "page_no", "_latest.transcript"))


def error_rates(pages: DataFrame, proofs: DataFrame) -> DataFrame:
    """``pages, characters, edits, error_rate`` per ``ocr_language`` of the proofread pages.

    ``pages`` has the current text of each page. The pages are dealt evenly before they are
    compared, as a few long ones take most of the time.
    """
    ship_package(pages.sparkSession)
    both = (pages.select("source_record_id", "page_no", "ocr_language", "text")
                 .join(latest_proofs(proofs), ["source_record_id", "page_no"]))
    rows = both.select("ocr_language", compared("text", "transcript").alias("_c")).select("ocr_language", "_c.*")
    totals = rows.groupBy("ocr_language").agg(F.count(F.lit(1)).alias("pages"), F.sum("characters").alias("characters"),
                                              F.sum("edits").alias("edits"))
    return totals.withColumn("error_rate", F.try_divide("edits", "characters"))
