"""Assemble dates from the regional catalogue's split year, month-name and day columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month abbreviations and their month numbers; the placeholder MM stands for an unknown month (January).
MONTHS = {
    "JAN": 1, "FEB": 2, "MAR": 3, "APR": 4, "MAY": 5, "JUN": 6,
    "JUL": 7, "AUG": 8, "SEP": 9, "OCT": 10, "NOV": 11, "DEC": 12,
}
UNKNOWN_MONTH = "MM"


def _month_map(include_unknown: bool) -> Column:
    entries = dict(MONTHS)
    if include_unknown:
        entries[UNKNOWN_MONTH] = 1
    kv = []
    for name, num in entries.items():
        kv += [F.lit(name), F.lit(num)]
    return F.create_map(*kv)


def month_number(c: str | Column, include_unknown: bool = False) -> Column:
    """Upper-cased, untrimmed month name to 1..12; any other text or NULL gives NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_element_at(_month_map(include_unknown), F.upper(col))


def _valid_date(year: Column, month: Column, day: Column) -> Column:
    """make_date that yields NULL instead of raising for an impossible year, month or day."""
    d = day.cast("long")
    ok_ym = year.cast("long").between(1, 9999) & month.cast("long").between(1, 12)
    first = F.when(ok_ym, F.make_date(year.cast("int"), month.cast("int"), F.lit(1)))
    return F.when(
        ok_ym & d.between(1, F.dayofmonth(F.last_day(first))),
        F.date_add(first, (d - 1).cast("int")),
    )


def assemble_date(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """Release date from year, month name and day.

    A NULL month means January and ``MM`` too; a NULL day means the 1st. Any other month text, a NULL
    year, or a day that does not exist in that month gives NULL rather than an error.
    """
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    d = F.col(day) if isinstance(day, str) else day
    month_num = F.when(m.isNull(), F.lit(1)).otherwise(month_number(m, include_unknown=True))
    return _valid_date(y, month_num, F.coalesce(d.cast("long"), F.lit(1)))
