"""Tables written along a space-filling curve, so that a filter on any of several columns reads few files.

Sorting by one column after another serves filters on the first alone.  Here each column's values are
cut into cells that hold about equal shares of the rows, and rows are sorted by the interleaved bits of
their cells (a Z-order curve).  A file then covers a small range of every column, and its Parquet
statistics let a filter on any one of them skip most files.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.session import materialize
from martlet.sources import snapshots

ROWS_PER_FILE = 2_000_000
LEAST_FILES = 64
MOST_BITS = 8
CURVE = "_curve"


def cell_starts(rows: DataFrame, column: str, cells: int) -> list:
    """Where each of ``cells`` ranges of ``column`` starts, so that they hold about equal shares of the rows.

    Equal values share a range; a value with the rows of several leaves those after it empty, which then
    start where the next one does.  Rows are counted per value; running totals stay within sorted ranges
    of distinct values, to which each earlier range adds its total.
    """
    counts = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    ranged = materialize(counts.orderBy("value").select("*", F.spark_partition_id().alias("part")), "value-counts")
    ends = Window.orderBy("part")
    parts = ranged.groupBy("part").agg(F.sum("rows").alias("all")).select(
        "part", (F.sum("all").over(ends) - F.col("all")).alias("earlier"), F.sum("all").over(Window.partitionBy()).alias("total"))
    within = F.sum("rows").over(Window.partitionBy("part").orderBy("value")) - F.col("rows")
    placed = ranged.withColumn("within", within).join(parts, "part")
    cell = F.floor((F.col("earlier") + F.col("within")) * cells / F.col("total"))
    starts, held = [], placed.groupBy(cell.alias("cell")).agg(F.min("value").alias("start")).orderBy("cell")
    for row in held.collect():  # at most ``cells`` rows
        starts += [row["start"]] * (row["cell"] + 1 - len(starts))
    return starts


def cell_of(column: str, starts: list) -> Column:
    """The range that a value falls in, given where all ranges but the first start; null values lie in the first."""
    passed = F.size(F.filter(F.lit(starts), lambda start: start <= F.col(column))) if starts else F.lit(0)
    return F.when(F.col(column).isNull(), F.lit(0)).otherwise(passed)


def curve_position(cells: list[Column], bits: int) -> Column:
    """The place on the Z-order curve of a point with the given whole-number coordinates of ``bits`` bits."""
    picked = [F.shiftleft(F.shiftright(cell, bit).bitwiseAND(1).cast("bigint"), bit * len(cells) + place)
              for bit in range(bits) for place, cell in enumerate(reversed(cells))]
    return reduce(Column.bitwiseOR, picked)


def write_along_curve(spark: SparkSession, rows: DataFrame, name: str, target_root: str, columns: list[str],
                      order: list[str] | None = None, files: int | None = None) -> str:
    """Publish ``rows`` as table ``name``, sorted along a curve over ``columns``; returns the version.

    Rows of one place on the curve are sorted by
    ``columns`` and ``order``, so a value that many rows share is spread over several files.  The
    number of files follows the number of rows, from ``LEAST_FILES`` on.
    """
    files = files or max(LEAST_FILES, math.ceil(rows.count() / ROWS_PER_FILE))
    bits = min(MOST_BITS, math.ceil(math.log2(max(files, 2)) / len(columns)) + 2)
    cells = [cell_of(column, cell_starts(rows, column, 1 << bits)[1:]) for column in columns]
    keys = [CURVE, *columns, *(order or [])]
    laid = rows.withColumn(CURVE, curve_position(cells, bits)).repartitionByRange(files, *keys).sortWithinPartitions(*keys)
    return snapshots.commit(spark, target_root, {name: laid.drop(CURVE)})
