"""Duplicate rows found in two passes, so that rows without a copy are not shuffled.

The first pass shuffles one 64-bit hash per row and keeps the hashes that occur more than once.  The
second compares only the rows that have such a hash, in full: rows that merely share a hash stay apart.
Rows are equal if all their columns are, where null equals null and NaN equals NaN.

The repeated hashes are written as a table, so Spark knows their size when it plans the second pass.
Up to ``spark.sql.autoBroadcastJoinThreshold`` it sends them to the rows; beyond, both sides are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.session import materialize


def _repeated(df: DataFrame) -> tuple[DataFrame, DataFrame, str]:
    """The rows of ``df`` with their hash, the hashes that more than one row has, and the name of the hash column."""
    name = "_row_hash" + "_" * max(map(len, df.columns))  # longer than every column's name
    hashed = df.withColumn(name, F.xxhash64(*df.columns))
    hashes = hashed.groupBy(name).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select(name)
    return hashed, materialize(hashes, "repeated-hashes"), name


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row of each group of equal rows.

    Reads ``df`` twice, once right away, so it must give the same rows each time.
    """
    hashed, repeated, name = _repeated(df)
    single = hashed.join(repeated, name, "left_anti").drop(name)
    return single.unionByName(hashed.join(repeated, name, "left_semi").drop(name).distinct())


def duplicate_count(df: DataFrame) -> DataFrame:
    """``row_count``, and ``duplicate_rows``: the rows beyond the first of each group of equal rows."""
    hashed, repeated, name = _repeated(df)
    groups = hashed.join(repeated, name, "left_semi").drop(name)
    groups = groups.groupBy(*groups.columns).agg(F.count(F.lit(1)).alias(name))
    beyond = groups.agg(F.coalesce(F.sum(F.col(name) - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))
    # both sides are single rows
    return df.agg(F.count(F.lit(1)).alias("row_count")).crossJoin(F.broadcast(beyond))
