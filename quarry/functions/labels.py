"""Label expressions: graded search relevance and three mood classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def relevance(click: str = "click_bool", booking: str = "booking_bool") -> Column:
    """5 when booked, else 1 when clicked, else 0."""
    return (F.when(F.col(booking) == 1, F.lit(5))
            .when(F.col(click) == 1, F.lit(1))
            .otherwise(F.lit(0)))


def three_class(col: Column | str, low: Column | float = -0.5, high: Column | float = 0.5) -> Column:
    """Right-closed classes: 0 if x <= low, 1 if x <= high, else 2; null stays null.

    ``Bucketizer`` is left-closed and would put the edges in the upper class.
    """
    x = F.col(col) if isinstance(col, str) else col
    low = F.lit(low) if isinstance(low, (int, float)) else low
    high = F.lit(high) if isinstance(high, (int, float)) else high
    return (F.when(x.isNull(), F.lit(None).cast("int"))
            .when(x <= low, F.lit(0))
            .when(x <= high, F.lit(1))
            .otherwise(F.lit(2)))
