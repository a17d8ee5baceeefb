"""Column expressions for cleaning and matching text.

All are built-in Spark expressions, so they run inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def year_month(col: Column) -> Column:
    """The first two '-'-separated parts of a date text ('2013-08-10' -> '2013-08').

    Text without '-' passes through whole and NULL becomes ''.
    """
    return F.coalesce(F.substring_index(col, "-", 2), F.lit(""))


def lenient_int(col: Column) -> Column:
    """Integer value of a numeral text, tolerant in the way a lenient cast is.

    Surrounding white space is ignored and a decimal part is cut toward zero
    ('12.7' -> 12, '-0.5' -> 0).  Words, empty text, numerals with thousands
    separators and values outside 32-bit range give NULL.
    """
    t = strip_space(col)
    numeral = t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    whole = F.regexp_extract(t, r"^([+-]?[0-9]*)", 1)
    whole = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
    return F.when(numeral, whole.try_cast("int"))


def ascii_lower(col: Column) -> Column:
    """Lower-case only the ASCII letters A-Z, leaving every other character as is."""
    return F.translate(col, _UPPER, _LOWER)


def _escape_like(pattern: str) -> str:
    # A backslash is the LIKE escape character; double it so it matches itself.
    return pattern.replace("\\", "\\\\")


def contains_like(col: Column, keyword: str) -> Column:
    """True when ``keyword`` occurs in the text, SQL LIKE style.

    Only ASCII letters are case-folded (on both sides), and '%' and '_' in the
    keyword keep their wildcard meaning: any run of characters, any one character.
    """
    kw = _escape_like(keyword.translate(str.maketrans(_UPPER, _LOWER)))
    return ascii_lower(col).like(f"%{kw}%")
