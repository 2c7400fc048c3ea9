"""Typed parsing of text cells: lists, integers and doubles.

Raw tables hold every value as text. These expressions turn it into the
declared type and give null for text that does not fit, instead of failing
the job, so a quality report can list the failures afterwards.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_INTEGER = r"^[+-]?[0-9]+$"
_INTEGER_ZERO_FRACTION = r"^[+-]?[0-9]+(\.0*)?$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: str | Column) -> Column:
    """The value, or null when it is the empty string."""
    return F.nullif(_col(c), F.lit(""))


def strip_space(c: str | Column) -> Column:
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def split_list(c: str | Column, delimiter: str = "|") -> Column:
    """Split a cell at every delimiter, keeping empty elements; null or empty gives null."""
    c = _col(c)
    pattern = re.escape(delimiter)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(None).cast("array<string>")).otherwise(
        F.split(c, pattern, -1)
    )


def parse_long(c: str | Column, allow_zero_fraction: bool = False) -> Column:
    """Optional sign and digits as a 64-bit integer; anything else, or overflow, gives null.

    With ``allow_zero_fraction`` a fraction of zeros (``123.0``) is accepted too.
    """
    text = strip_space(c)
    pattern = _INTEGER_ZERO_FRACTION if allow_zero_fraction else _INTEGER
    digits = F.regexp_replace(text, r"\.0*$", "") if allow_zero_fraction else text
    return F.when(text.rlike(pattern), digits.try_cast("bigint"))


def parse_double(c: str | Column) -> Column:
    """Decimal or scientific text (point as separator) as a double, else null."""
    text = strip_space(c)
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def fails_type(c: str | Column, parsed: Column) -> Column:
    """True where the raw text is non-empty but did not parse."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit("")) & parsed.isNull()
