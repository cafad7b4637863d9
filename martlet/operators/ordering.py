"""Sorting, first and last rows, top-k and whole-table positions.

Spark rows have no inherent position, so every operator here takes an
explicit order with a stated place for nulls and enough tie-breakers.
``orderBy(...).limit(k)`` is planned as a single top-k step
(``TakeOrderedAndProject``) that keeps only ``k`` rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.missing import nan_as_null
from martlet.session import materialize, shared_dir


def ascending_all(df: DataFrame) -> list[Column]:
    """Every column ascending, nulls first; NaN sorts after all numbers, text by code point."""
    return [F.col(c).asc_nulls_first() for c in df.columns]


def _ranked(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add a 1-based ``name`` column over an already small, limited frame."""
    return rows.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(name), *rows.columns)


def head(df: DataFrame, order: list[Column] | None = None, n: int = 5) -> DataFrame:
    """The first ``n`` rows under ``order`` (default: all columns ascending) with ``position``."""
    order = order or ascending_all(df)
    return _ranked(df.orderBy(*order).limit(n), order, "position").orderBy("position")


def tail(df: DataFrame, n: int = 5) -> DataFrame:
    """The last ``n`` rows under all columns ascending (nulls first), shown in forward order."""
    backwards = [F.col(c).desc_nulls_last() for c in df.columns]
    forwards = ascending_all(df)
    last = df.orderBy(*backwards).limit(n)
    return _ranked(last, forwards, "position").orderBy("position")


def top_k(df: DataFrame, by: str, k: int = 10, tie_break: list[str] | None = None,
          cols: list[str] | None = None, rank: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``by`` (NaN and null last), ties broken by ``tie_break``."""
    ordered = df.withColumn(by, nan_as_null(df, by))
    order = [F.col(by).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in (tie_break or [])]
    top = ordered.orderBy(*order).limit(k)
    picked = top.select(*(cols or top.columns), *[c for c in (tie_break or []) if c not in (cols or top.columns)])
    ranked = _ranked(picked, order, rank)
    return ranked.select(rank, *(cols or top.columns)).orderBy(rank)


def sort(df: DataFrame, by: str, ascending: bool = True, nulls_last: bool = True,
         tie_break: list[str] | None = None) -> DataFrame:
    """Sort by one column with a stated null placement, then by ``tie_break`` ascending."""
    c = F.col(by)
    if ascending:
        first = c.asc_nulls_last() if nulls_last else c.asc_nulls_first()
    else:
        first = c.desc_nulls_last() if nulls_last else c.desc_nulls_first()
    return df.orderBy(first, *[F.col(t).asc_nulls_last() for t in (tie_break or [])])


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number every row 1..n under ``order`` without moving all rows into one task.

    The sorted rows are written once to the session's shared folder together
    with their partition id and an in-partition index, so the split into
    partitions is fixed; each row's position is then the count of rows in
    earlier partitions plus its index within its own partition, using a
    table with one row per partition.
    """
    shared_dir(df.sparkSession)
    sorted_rows = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id")
    )
    fixed = materialize(sorted_rows)
    sizes = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    local_index = F.col("_id") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    numbered = fixed.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + local_index + 1).cast("bigint").alias(name), *df.columns
    )
    return numbered.orderBy(name)


def rank_within(df: DataFrame, group: str, by: str, name: str = "rank") -> DataFrame:
    """Add each row's rank by ``by``, largest first, among the rows of its ``group``; equal values share a rank.

    A window would put a whole group into one task.  Here all rows are numbered in one distributed sort,
    and a rank is the distance between the first row of its value and the first of its group.  Null
    groups form one group, and null values come last.
    """
    placed = with_position(df, [F.col(group).asc_nulls_first(), F.col(by).desc_nulls_last()], "_position")
    starts = placed.groupBy(F.col(group).alias("_group")).agg(F.min("_position").alias("_start"))
    firsts = placed.groupBy(F.col(group).alias("_in"), F.col(by).alias("_value")).agg(F.min("_position").alias("_first"))
    ranks = firsts.join(starts, F.col("_in").eqNullSafe(F.col("_group"))).select(
        "_in", "_value", (F.col("_first") - F.col("_start") + 1).alias(name))
    same = F.col(group).eqNullSafe(F.col("_in")) & F.col(by).eqNullSafe(F.col("_value"))
    return placed.join(ranks, same).select(*df.columns, name)
