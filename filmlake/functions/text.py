"""Text helpers for list-valued and placeholder-valued catalogue columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space removed by strip_ws: space, tab, line feed, carriage return, form feed, vertical tab.
WHITESPACE = " \t\n\r\f\u000b"

_INT_TEXT = r"^\s*([+-]?[0-9]+)\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks), like Python's str.strip."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def safe_int(c: str | Column) -> Column:
    """Text to bigint: an optional sign and decimal digits, outer white space ignored; else NULL.

    ``\\N``, junk such as ``19xx``, decimals such as ``1.5``, overflow and NULL all give NULL.
    """
    digits = F.regexp_extract(_col(c), _INT_TEXT, 1)
    return F.when(digits != "", digits.try_cast(T.LongType())).cast(T.LongType())


def split_list(c: str | Column, sep: str = ",") -> Column:
    """Strip the whole text, then split on every ``sep``; empty, repeated and padded tokens are kept.

    NULL gives NULL (so exploding it yields no row) and the empty string gives one empty token.
    """
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return F.split(strip_ws(c), pattern, -1)


def first_token(c: str | Column, *seps: str) -> Column:
    """Strip the text, then keep the part before the first of each separator in turn."""
    out = strip_ws(c)
    for sep in seps:
        out = F.substring_index(out, sep, 1)
    return out


def first_json_string(c: str | Column) -> Column:
    """First element of a JSON array of strings, decoded; NULL for ``[]`` or text that is not an array."""
    return F.get(F.from_json(_col(c), T.ArrayType(T.StringType())), 0)
