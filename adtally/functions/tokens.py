"""Tokenizers for text lines.

Two rules, matching the two word counts:

* whitespace: maximal runs of characters other than space, tab, line feed,
  carriage return and form feed.  Vertical tab and no-break space are word
  characters.
* space: split on each single space; leading and inner empty tokens are kept,
  trailing ones dropped.  An empty line is one empty token; a line made only of
  spaces has none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words in whitespace mode.
WORD_PATTERN = r"[^ \t\n\r\f]+"


def whitespace_tokens(line: Column) -> Column:
    """Array of whitespace-separated tokens (empty for a blank line)."""
    return F.regexp_extract_all(line, F.lit(WORD_PATTERN), 0)


def space_tokens(line: Column) -> Column:
    """Array of single-space tokens, trailing empty tokens removed."""
    trimmed = F.rtrim(line)
    return (F.when((line == "") | (trimmed != ""), F.split(trimmed, " ", -1))
             .otherwise(F.array().cast("array<string>")))
