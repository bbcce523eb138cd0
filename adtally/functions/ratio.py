"""Click ratio and its text form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")


def click_ratio(click: Column, pv: Column) -> Column:
    """Clicks per 100 impressions as a double: divide first, then multiply.

    Unbounded above; positive infinity when there are no impressions.  ANSI
    mode would raise on ``x / 0``, so the division is a ``try_divide`` whose
    NULL marks the zero case.
    """
    return F.coalesce(F.try_divide(click, pv) * F.lit(100.0), F.lit(INFINITY))


def percent_text(ratio: Column) -> Column:
    """Two decimals, rounded half up, then ``%``; infinity prints ``Infinity%``.

    ``format_string`` formats with the JVM's shortest decimal digits of the
    double and rounds them half up, always with a ``.`` and never with a
    thousands separator.
    """
    return F.format_string("%.2f%%", ratio)
