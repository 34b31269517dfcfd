"""Column expressions over the white-space separated words of a text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: Space and the control characters 9 to 13.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def words(text: str) -> Column:
    """The words of a text column; none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))


def word_count(text: str) -> Column:
    return F.size(words(text)).cast("long")
