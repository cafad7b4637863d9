"""Missing-value helpers.

pandas treats NaN as missing; Spark does not (``NaN >= 4`` is true and
``isNull`` misses it).  These helpers make NaN in float columns behave as a
gap, so filters, fills and averages agree with the catalog's meaning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOAT_TYPES = (T.DoubleType, T.FloatType)


def is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, FLOAT_TYPES)


def is_missing(df: DataFrame, name: str) -> Column:
    """True where the column is null, or NaN in a float column."""
    c = F.col(name)
    if is_float(df.schema[name].dataType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nan_as_null(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into null (other types pass through)."""
    c = F.col(name)
    if is_float(df.schema[name].dataType):
        return F.when(~F.isnan(c), c)
    return c


def nan_to_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Replace NaN with null in the float columns among ``cols`` (default all)."""
    names = cols if cols is not None else df.columns
    floats = [n for n in names if is_float(df.schema[n].dataType)]
    if not floats:
        return df
    return df.withColumns({n: nan_as_null(df, n).alias(n) for n in floats})
