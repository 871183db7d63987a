"""Parsing of exported reading text into numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional point followed by digits.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def trimmed(col: Column | str) -> Column:
    """Text with surrounding white space (blanks, tabs, line breaks) removed."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"^\s+|\s+$", "")


def parse_number(col: Column | str) -> Column:
    """The reading as a double, or null when it is not a plain decimal number.

    Null, empty text, ``NaN``, ``NA``, infinities, comma decimals and junk all give null,
    so no NaN ever reaches a comparison or an aggregate.
    """
    plain, text = F.col(col) if isinstance(col, str) else col, trimmed(col)
    # most readings have no white space to remove, which takes longer than all the rest
    return F.when(plain.rlike(NUMBER_PATTERN), plain.cast("double")).when(text.rlike(NUMBER_PATTERN), text.cast("double"))
