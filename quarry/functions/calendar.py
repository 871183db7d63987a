"""Calendar expressions with Monday = 0, as in the studies' own day numbering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def weekday(col: Column | str) -> Column:
    """Day of week, Monday = 0 ... Sunday = 6 (``dayofweek`` would make Sunday 1)."""
    return F.weekday(_c(col))


def is_weekend(col: Column | str) -> Column:
    """True on Saturday and Sunday."""
    return weekday(col) >= 5


def is_friday_or_saturday(col: Column | str) -> Column:
    """1 on Friday or Saturday, else 0 (the evenings before a free day)."""
    return weekday(col).isin(4, 5).cast("int")
