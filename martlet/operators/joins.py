"""Join shapes that stay balanced when one key holds a large share of rows.

Adaptive execution splits skewed partitions of inner joins, and of the
preserved side of outer and anti joins, but not of the non-preserved side of
an outer join nor of either side of a full outer join.  The helpers below
express those joins as an inner join (splittable) plus anti joins against
the *distinct* keys of the other side (a map-side aggregate collapses a hot
key before any shuffle), which gives the same rows as the plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_keys(df: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """Non-null distinct values of ``key``; duplicates collapse before the shuffle."""
    out = df.select(F.col(key).alias(alias or key)).where(F.col(alias or key).isNotNull())
    return out.distinct()


def without_match(df: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` matches no ``other_key`` of ``other`` (null keys never match)."""
    keys = distinct_keys(other, other_key, "__k")
    return df.join(keys, df[key] == keys["__k"], "left_anti")


def with_match(df: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` matches some ``other_key`` of ``other``."""
    keys = distinct_keys(other, other_key, "__k")
    return df.join(keys, df[key] == keys["__k"], "left_semi")


def by_key(df: DataFrame) -> DataFrame:
    """``df`` as one side of a join that moves the rows of both sides by key.

    Spark sends a side whose files are small whole through its driver to every executor, but a list of ids
    takes many times its file size in memory.  This is for sides that grow with the input.
    """
    return df.hint("merge")


def _pad(df: DataFrame, template: DataFrame) -> DataFrame:
    """``df`` plus null columns for every column of ``template`` it lacks."""
    missing = [f for f in template.schema.fields if f.name not in df.columns]
    return df.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])


def left_outer(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """``left LEFT JOIN right ON left_key = right_key`` with both sides' columns.

    Column names of the two sides must not clash.
    """
    matched = left.join(right, left[left_key] == right[right_key], "inner")
    unmatched = _pad(without_match(left, left_key, right, right_key), right)
    return matched.unionByName(unmatched.select(*matched.columns))


def right_outer(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """``left RIGHT JOIN right``; the preserved side is split by adaptive skew handling."""
    return left.join(right, left[left_key] == right[right_key], "right")


def full_outer(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """``left FULL JOIN right``: matched pairs, then each side's unmatched rows padded with nulls."""
    matched = left.join(right, left[left_key] == right[right_key], "inner")
    left_only = _pad(without_match(left, left_key, right, right_key), right)
    right_only = _pad(without_match(right, right_key, left, left_key), left)
    cols = matched.columns
    return matched.unionByName(left_only.select(*cols)).unionByName(right_only.select(*cols))
