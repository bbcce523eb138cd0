"""Column expressions for raw ad log lines.

A log line holds ``area_id<TAB>user_id<TAB>view_type<TAB>day`` and possibly
more fields.  Parsing is positional and exact: no trimming, quotes are plain
characters, and fields beyond the fourth are ignored.  A line is malformed when
it has fewer than four fields or an empty day.

Everything here is a built-in Spark expression, so parsing runs inside
whole-stage code generation next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons given to malformed lines.
TOO_FEW_FIELDS = "too_few_fields"
EMPTY_DAY = "empty_day"

# The view type that marks an impression; every other value is a click.
IMPRESSION_TYPE = "1"


# A line is a valid event when, after one trailing CR is dropped, it has at
# least three tabs and a non-empty fourth field.  Checked on the raw line: the
# character after the third tab must exist and must not be that dropped CR.
VALID_LINE_PATTERN = r"^[^\t]*\t[^\t]*\t[^\t]*\t(?!\r\z)[^\t]"


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return (a CRLF file read line by line)."""
    return F.when(line.endswith("\r"), F.substr(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def is_valid_line(line: Column) -> Column:
    """True when the raw line parses into an event (see VALID_LINE_PATTERN)."""
    return line.rlike(VALID_LINE_PATTERN)


def split_fields(line: Column) -> Column:
    """Split on every tab, keeping empty fields, after dropping one trailing CR."""
    return F.split(strip_cr(line), "\t", -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, NULL when the line is shorter."""
    return F.get(fields, index)


def malformed_reason(fields: Column) -> Column:
    """NULL for a valid line, else why the line cannot be an event."""
    return (F.when(F.size(fields) < 4, F.lit(TOO_FEW_FIELDS))
             .when(field(fields, 3) == "", F.lit(EMPTY_DAY)))


def is_impression(view_type: Column) -> Column:
    """True exactly when the type is the string ``1``; NULL types are clicks."""
    return F.coalesce(view_type == IMPRESSION_TYPE, F.lit(False))


def pv_flag(view_type: Column) -> Column:
    """1 for an impression, else 0."""
    return F.when(is_impression(view_type), 1).otherwise(0)


def click_flag(view_type: Column) -> Column:
    """1 for a click (anything that is not an impression), else 0."""
    return F.when(is_impression(view_type), 0).otherwise(1)


def is_calendar_day(day: Column) -> Column:
    """True when ``day`` is eight ASCII digits naming a real date (``yyyyMMdd``)."""
    parsed = F.try_to_date(day, "yyyyMMdd")
    return F.coalesce(
        day.rlike(r"^[0-9]{8}\z") & parsed.isNotNull()
        & (F.date_format(parsed, "yyyyMMdd") == day),
        F.lit(False))


def day_to_date(day: Column) -> Column:
    """The date of a ``yyyyMMdd`` day text, NULL for any other text."""
    return F.when(is_calendar_day(day), F.try_to_date(day, "yyyyMMdd"))


def date_to_day(date: Column) -> Column:
    """A date as ``yyyyMMdd`` text."""
    return F.date_format(date, "yyyyMMdd")
