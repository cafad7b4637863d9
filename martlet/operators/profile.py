"""Profiles of a table, each a small DataFrame built by distributed aggregation.

Missing means null, or NaN in a float column; literal text such as ``NA``
or an empty string is a present value.  Duplicate rows are the rows beyond
the first in each group of rows equal in every column, where null equals
null and NaN equals NaN (Spark's grouping treats NaN values as equal).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.missing import is_missing
from martlet.functions.types import sql_type_name
from martlet.operators.quantiles import exact_quantiles, long_values


def shape(df: DataFrame) -> DataFrame:
    """Row count and column count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
    )


def _per_column(df: DataFrame, counts: DataFrame, value_name: str) -> DataFrame:
    """Turn a one-row frame of per-column counts into one row per column."""
    entries = [
        F.struct(
            F.lit(i + 1).cast("int").alias("column_position"),
            F.lit(f.name).alias("column_name"),
            F.lit(sql_type_name(f.dataType)).alias("spark_type"),
            F.col(f.name).cast("bigint").alias(value_name),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return counts.select(F.inline(F.array(*entries)))


def info(df: DataFrame) -> DataFrame:
    """Position, name, type and count of present values for every column, in one scan."""
    counts = df.agg(*[F.count_if(~is_missing(df, c)).alias(c) for c in df.columns])
    return _per_column(df, counts, "non_null")


def null_counts(df: DataFrame, stage: str | None = None) -> DataFrame:
    """Missing values per column; with ``stage``, a leading column naming the table's stage."""
    counts = df.agg(*[F.count_if(is_missing(df, c)).alias(c) for c in df.columns])
    out = _per_column(df, counts, "missing").select("column_name", "missing")
    return out.select(F.lit(stage).alias("stage"), "*") if stage is not None else out


def duplicate_count(df: DataFrame) -> DataFrame:
    """``row_count`` and ``duplicate_rows`` in one grouped pass; ``operators.duplicates`` shuffles less of wide rows."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return groups.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    )


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: position, type, present and missing counts, plus the table's row and duplicate counts."""
    counts = df.agg(*[F.count_if(~is_missing(df, c)).alias(c) for c in df.columns])
    present = _per_column(df, counts, "present")
    totals = duplicate_count(df)
    # both sides are single-row or one-row-per-column frames
    return present.crossJoin(F.broadcast(totals)).select(
        "column_position",
        "column_name",
        "spark_type",
        "present",
        (F.col("row_count") - F.col("present")).alias("missing"),
        F.col("row_count").alias("rows_total"),
        F.col("duplicate_rows"),
    )


QUARTILES = [0.25, 0.5, 0.75]


def describe(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of numeric columns, as doubles.

    Null and NaN are ignored; quartiles interpolate linearly between sorted
    neighbours at position ``p * (n - 1)``.  With no values, count is 0 and
    the rest null.
    """
    spark = df.sparkSession
    numeric = cols or [f.name for f in df.schema.fields if f.dataType.typeName() in
                       ("long", "integer", "short", "byte", "double", "float", "decimal")]
    values = long_values(df, numeric)
    basic = values.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_quantiles(values, QUARTILES)
    wide = q.groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(name)
          for p, name in zip(QUARTILES, ["q25", "q50", "q75"])]
    )
    names = spark.createDataFrame([(c, i) for i, c in enumerate(numeric)], "column_name string, _pos int")
    return (
        names.join(basic, "column_name", "left")
        .join(wide, "column_name", "left")
        .select(
            "column_name",
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            F.col("mean").cast("double").alias("mean"),
            F.when(F.col("count") >= 2, F.col("std")).cast("double").alias("std"),
            F.col("min").cast("double").alias("min"),
            F.col("q25").cast("double").alias("q25"),
            F.col("q50").cast("double").alias("q50"),
            F.col("q75").cast("double").alias("q75"),
            F.col("max").cast("double").alias("max"),
            "_pos",
        )
        .orderBy("_pos")
        .drop("_pos")
    )
