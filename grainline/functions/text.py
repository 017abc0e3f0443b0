"""Tokenizers over text columns, kept as JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of ASCII letters, digits and underscore, taken from
# the lower-cased line.
WORD_PATTERN = r"[a-z0-9_]+"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def space_token_array(col: Column | str) -> Column:
    """Tokens of a line split at single spaces (U+0020 only).

    Trailing spaces are removed first, then the line is split at every space:
    a leading space or two adjacent spaces give an empty token, an empty line
    gives one empty token, and a non-empty line of only spaces gives none.
    Tabs, carriage returns, punctuation and case stay inside tokens.
    """
    c = _col(col)
    trimmed = F.rtrim(c)
    return (
        F.when(c.isNull(), F.lit(None))
        .when(F.length(c) == 0, F.array(F.lit("")))
        .when(F.length(trimmed) == 0, F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def word_array(col: Column | str) -> Column:
    """Words of a line: runs of ``[a-z0-9_]`` in the lower-cased text."""
    return F.regexp_extract_all(F.lower(_col(col)), F.lit(WORD_PATTERN), 0)
