"""Column builders for raw text: trimming, null tokens, numbers, dates and narrative cleaning.

All but narrative cleaning are native Spark expressions, which run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the flat-file loader reads as a missing value (case-sensitive),
# the usual CSV null tokens.
NULL_TOKENS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# An optional sign, digits and an optional fraction.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


# Characters Python's str.isspace() accepts, trimmed from both ends in one scan.
SPACE_CHARS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def strip_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.btrim(col, F.lit(SPACE_CHARS))


def null_tokens(col: Column) -> Column:
    """Trimmed text, or null when it is empty or a missing-value token."""
    trimmed = strip_space(col)
    return F.when(~((trimmed == "") | trimmed.isin(NULL_TOKENS)), trimmed)


def parse_double(col: Column) -> Column:
    """A plain decimal number as double; any other text gives null."""
    return F.when(col.rlike(NUMBER_PATTERN), col.try_cast("double"))


def parse_integer(col: Column, kind: str = "int") -> Column:
    """A plain decimal number cut toward zero to an integer type; other text gives null."""
    return F.when(col.rlike(NUMBER_PATTERN), F.coalesce(col.try_cast("decimal(38,6)"), col.try_cast("double").try_cast("decimal(38,6)"))).try_cast(kind)


def parse_yyyymmdd(col: Column) -> Column:
    """'YYYYMMDD' text naming a real calendar date as a date, else null."""
    return F.when(col.rlike(r"^[0-9]{8}$"), F.try_to_date(col, "yyyyMMdd"))


#: What each ASCII byte becomes in a cleaned text: letters in lower case, digits, and spaces for the rest.
_PLAIN = bytes(ord(chr(c).lower()) if c < 0x80 and chr(c).isalnum() else 0x20 for c in range(256))


def clean_narrative(col: Column) -> Column:
    """Lower-case ASCII words: fold accents, drop other non-ASCII, punctuation to spaces.

    Whole texts are translated at once in Python, which takes a third of the time of
    Spark's `translate`, as that looks up character by character.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([None if text is None else clean_narrative_py(text) for text in batch.to_pylist()], pa.string())

    return F.arrow_udf(run, "string")(col)


def clean_narrative_py(text: str) -> str:
    """The same cleaning of one text."""
    folded = (text if text.isascii() else unicodedata.normalize("NFD", text)).encode("ascii", "ignore")
    return b" ".join(folded.translate(_PLAIN).split()).decode("ascii")
