"""Parsing saved ``key<TAB>count`` result lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.functions.adlog import split_fields

# An optional sign followed by ASCII digits; nothing else is a count.  The end
# anchor is \z because in Java patterns $ also matches before a final line break.
COUNT_PATTERN = r"^[+-]?[0-9]+\z"


def parse_count(text: Column) -> Column:
    """The count as BIGINT, NULL unless it is a signed decimal fitting 64 bits.

    The pattern check comes first because a plain cast would also accept
    surrounding spaces.
    """
    return F.when(F.coalesce(text.rlike(COUNT_PATTERN), F.lit(False)),
                  text.try_cast("bigint"))


def count_fields(line: Column) -> tuple[Column, Column]:
    """(name, count text) of a saved line; count text is NULL without a tab."""
    fields = split_fields(line)
    return F.get(fields, 0), F.get(fields, 1)
