"""Type names as SQL users write them."""

from __future__ import annotations

from pyspark.sql import types as T


def sql_type_name(dtype: T.DataType) -> str:
    """Short SQL name of a type: ``bigint``, ``string``, ``double``, ``decimal(10,2)``."""
    return dtype.simpleString()
