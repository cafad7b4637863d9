"""Date predicates written so that Parquet scans can skip data.

``year(d) = 2024`` hides the column inside a function, so only an
``IsNotNull`` filter reaches the scan; the equivalent half-open range keeps
both bounds as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def in_year(col: Column, year: int) -> Column:
    """``col`` falls in calendar ``year``, as a range on the bare column."""
    return (col >= F.lit(dt.date(year, 1, 1))) & (col < F.lit(dt.date(year + 1, 1, 1)))


def year_of(col: Column) -> Column:
    """The calendar year of a date; selects the same rows as ``in_year``."""
    return F.year(col)


def between_dates(col: Column, start: str | dt.date, end: str | dt.date) -> Column:
    """``start <= col <= end``; a null date never matches."""
    return col.between(F.lit(as_date(start)), F.lit(as_date(end)))


def month_start(col: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(col, "month")
