"""Column expressions over text cells.

All patterns are Java regular expressions evaluated inside the JVM, so they stay
in whole-stage code generation.  ``(?U)`` makes ``\\s`` and ``\\S`` follow Unicode
white space, which includes U+3000 (the full-width space).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Product code: an ASCII capital letter followed by exactly six ASCII digits.
CODE_PATTERN = r"[A-Z][0-9]{6}"
TOKEN_PATTERN = r"(?U)\S+"
_EDGE_SPACE = r"(?U)\A\s+|\s+\z"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Strip surrounding Unicode white space (``trim`` removes only ASCII spaces)."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def remove_ws(c) -> Column:
    """Remove every Unicode white-space character."""
    return F.regexp_replace(col_of(c), r"(?U)\s+", "")


def is_blank(c) -> Column:
    """True for null, '' and all-white-space text."""
    c = col_of(c)
    return c.isNull() | ~c.rlike(r"(?U)\S")


def tokens(c) -> Column:
    """Maximal runs of non-white-space characters; null or blank gives []."""
    return F.coalesce(F.regexp_extract_all(col_of(c), F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def extract_codes(c) -> Column:
    """Every non-overlapping product code in the text, left to right; null gives []."""
    return F.coalesce(F.regexp_extract_all(col_of(c), F.lit(CODE_PATTERN), 0), F.array().cast("array<string>"))


def split_first(c, sep: str = ":") -> tuple[Column, Column]:
    """Key and value around the first ``sep``, both stripped of white space."""
    c = col_of(c)
    parts = F.split(c, sep, 2)
    return strip_ws(F.get(parts, 0)), strip_ws(F.get(parts, 1))
