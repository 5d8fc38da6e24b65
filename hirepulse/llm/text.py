"""Column expressions over whole texts that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word ends at a space or at one of the five ASCII control characters that break text.
BREAKS = r"[\x20\x09-\x0D]"
#: Characters of a word once case is folded: digits, a-z and everything beyond ASCII.
WORD_CHARS = r"0-9A-Za-z\x{80}-\x{10FFFF}"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def fold_case(text: Column) -> Column:
    """Lower-case A-Z alone; other letters keep their case."""
    return F.translate(text, UPPER, UPPER.lower())


def count_words(text: Column, breaks: str = BREAKS) -> Column:
    """Number of runs of characters between ``breaks``; 0 for null and for empty text."""
    edge = lambda position: F.substring(text, position, 1).rlike(breaks).cast("long")
    pieces = F.size(F.split(text, f"{breaks}+")).cast("long") - edge(1) - edge(-1)
    return F.when(text.isNull() | (text == ""), F.lit(0).cast("long")).otherwise(pieces)


def alnum_words(text: Column) -> Column:
    """The runs of WORD_CHARS in a text, in order; an empty array for null."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(f"[{WORD_CHARS}]+"), F.lit(0)), F.array().cast("array<string>"))
