"""Column expressions shared by the operators."""

from adtally.functions.adlog import (EMPTY_DAY, TOO_FEW_FIELDS, click_flag, date_to_day,
                                     day_to_date, field, is_calendar_day, is_impression,
                                     is_valid_line,
                                     malformed_reason, pv_flag, split_fields, strip_cr)
from adtally.functions.counts import count_fields, parse_count
from adtally.functions.distinct import approx_distinct
from adtally.functions.ratio import click_ratio, percent_text
from adtally.functions.tokens import space_tokens, whitespace_tokens

__all__ = [
    "approx_distinct", "EMPTY_DAY", "TOO_FEW_FIELDS", "click_flag", "click_ratio", "count_fields", "date_to_day",
    "day_to_date", "field", "is_calendar_day", "is_impression", "is_valid_line", "malformed_reason",
    "parse_count", "percent_text", "pv_flag", "space_tokens", "split_fields", "strip_cr",
    "whitespace_tokens",
]
