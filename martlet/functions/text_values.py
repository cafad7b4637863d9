"""Reading text as integers, decimals and dates without ever failing on a value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Zero with any exponent, and numbers whose exponent alone makes them round to zero.
VANISHING = r"^[+-]?[0.]+([eE].*)?\z|[eE]-0*[1-9][0-9]{8,}\z"


def typed(text: Column, type_name: str) -> Column:
    """``text`` as ``bigint``, ``int``, ``date`` or ``decimal(p,s)``; null where it doesn't fit.

    Spaces, tabs and line breaks around the value are ignored.  Integers are digits with an optional
    sign; decimals may have a point and an exponent and are rounded half away from zero; dates are
    days of the calendar as YYYY-MM-DD, from year 1.
    """
    value = F.btrim(text, F.lit(" \t\r\n"))
    if type_name.startswith("decimal"):
        number = F.when(value.rlike(VANISHING), "0").otherwise(value)
        return F.when(value.rlike(DECIMAL), number.try_cast(type_name))
    return F.when(value.rlike(DATE if type_name == "date" else INTEGER), value.try_cast(type_name))
