"""Catalog cleaning: fill gaps, drop duplicate rows, add quantity and total.

The steps run in a fixed order, and the order matters: filling can
turn rows that differed only in a missing versus a 0 discount into
duplicates, and the random quantity is added after deduplication so it
cannot hide them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.functions.missing import is_missing, nan_as_null, nan_to_null
from martlet.functions.random import seeded_int
from martlet.specs import CATALOG_TEXT_FILL_COLUMNS, NOT_AVAILABLE

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def fill_missing(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace missing values (null, or NaN in float columns) per column.

    The fill value must suit the column: text for string columns, a number
    for numeric ones; a mismatch is an error rather than a silent skip.
    """
    out = {}
    for name, value in values.items():
        dtype = df.schema[name].dataType
        if isinstance(dtype, T.StringType) != isinstance(value, str) or (
            not isinstance(dtype, T.StringType) and not isinstance(dtype, _NUMERIC)
        ):
            raise TypeError(f"cannot fill {name} ({dtype.simpleString()}) with {value!r}")
        out[name] = F.when(is_missing(df, name), F.lit(value).cast(dtype)).otherwise(F.col(name))
    return df.withColumns(out)


def fill_discount(df: DataFrame, value: float = 0.0) -> DataFrame:
    """Missing discount becomes 0."""
    return fill_missing(df, {"discount": float(value)})


def fill_text(df: DataFrame, cols: list[str] | None = None, text: str = NOT_AVAILABLE) -> DataFrame:
    """Missing values of the catalog's descriptive text columns become ``Not Available``."""
    return fill_missing(df, {c: text for c in (cols or CATALOG_TEXT_FILL_COLUMNS)})


def fill_catalog(df: DataFrame) -> DataFrame:
    """The cleaning job's filling step: discount, then the four text columns."""
    return fill_text(fill_discount(df))


def drop_duplicates(df: DataFrame) -> DataFrame:
    """One row per group of rows equal in every column (null equals null, NaN equals NaN)."""
    return df.distinct()


def with_random_int(
    df: DataFrame, name: str, low: int, high: int, seed: int, key: str = "product_id"
) -> DataFrame:
    """Add a uniform integer in ``[low, high)`` that depends only on ``seed`` and the row's ``key``."""
    return df.withColumn(name, seeded_int(seed, F.coalesce(F.col(key).cast("string"), F.lit("")), low, high))


def with_quantity(df: DataFrame, seed: int = 42) -> DataFrame:
    """Purchase quantity from 1 to 5, reproducible for a seed whatever the partitioning."""
    return with_random_int(df, "quantity", 1, 6, seed)


def with_total(df: DataFrame, price: str = "initial_price", quantity: str = "quantity",
               name: str = "total_amount") -> DataFrame:
    """``price * quantity`` as a double, null when the price is missing; no discount applied."""
    return df.withColumn(name, (nan_as_null(df, price) * F.col(quantity)).cast("double"))


def clean_catalog(df: DataFrame, seed: int = 42) -> DataFrame:
    """The whole cleaning job: NaN as missing, fill, deduplicate, add quantity and total."""
    filled = fill_catalog(nan_to_null(df))
    return with_total(with_quantity(drop_duplicates(filled), seed))


def cleaned_for_reports(df: DataFrame) -> DataFrame:
    """The catalog as the catalog reports see it: filled and deduplicated."""
    return drop_duplicates(fill_catalog(nan_to_null(df)))
