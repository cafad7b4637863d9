"""Data changes as DataFrame transformations.

Parquet tables support neither ``UPDATE`` nor ``INSERT`` in place, so each
change returns the changed table as a new DataFrame; jobs then publish it
as a new snapshot version.  Keyed merges pick the winning row per key with
a ``max(struct(...))`` aggregate, which combines map-side and so stays
balanced when one key has many rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.operators.joins import by_key
from martlet.specs import TableSpec


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """``UPDATE df SET col = value WHERE cond``: other rows and columns are unchanged."""
    return df.withColumns({c: F.when(cond, v).otherwise(F.col(c)).cast(df.schema[c].dataType)
                           for c, v in assignments.items()})


def apply_deltas(df: DataFrame, deltas: DataFrame, key: str, column: str, amount: str) -> DataFrame:
    """Subtract the summed ``amount`` per ``key`` of ``deltas`` from ``column`` of ``df``.

    Deltas are summed per key first (one row per key), so the join never
    multiplies rows of ``df``; keys without deltas keep their value, a null
    value stays null, and deltas for unknown keys change nothing.
    """
    per_key = deltas.groupBy(key).agg(F.sum(amount).alias("_delta"))
    dtype = df.schema[column].dataType
    joined = df.join(by_key(per_key), key, "left")
    return joined.select(
        *[
            (F.col(c) - F.coalesce(F.col("_delta"), F.lit(0))).cast(dtype).alias(c) if c == column else F.col(c)
            for c in df.columns
        ]
    )


def positional(df: DataFrame, spec: TableSpec, skip: int = 0) -> DataFrame:
    """Map ``df``'s columns after the first ``skip`` by position onto ``spec``'s columns, cast to their types.

    Missing trailing columns become nulls of their declared type.  Casts are
    ANSI casts, so a value that does not fit fails the whole statement.
    """
    fields = df.columns[skip:]
    cols = []
    for i, c in enumerate(spec.columns):
        if i < len(fields):
            cols.append(F.col(fields[i]).cast(c.spark_type).alias(c.name))
        else:
            cols.append(F.lit(None).cast(c.spark_type).alias(c.name))
    return df.select(*cols)


def append_rows(table: DataFrame, rows: DataFrame, spec: TableSpec, skip: int = 0) -> DataFrame:
    """``INSERT INTO table VALUES ...`` by position: the table's rows followed by the new ones."""
    return table.select(*spec.names).unionByName(positional(rows, spec, skip))


def with_order_date(df: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Set ``order_date`` of every row to ``as_of``, by default today's date resolved once now.

    The date is fixed on the driver before the plan runs, so every row of a
    run gets the same day even when tasks run across midnight.
    """
    day = as_of or dt.date.today()
    return df.withColumn("order_date", F.lit(day).cast(T.DateType()))


def apply_defaults(feed: DataFrame, spec: TableSpec, text: str = "value") -> DataFrame:
    """Turn JSON feed records into typed rows, filling *omitted* fields with declared defaults.

    A field absent from a record takes the spec's default (or null when it
    has none); a field present with ``null`` stays null, because a default
    fills an omitted value, never an explicit one.
    """
    fields = F.from_json(F.col(text), T.MapType(T.StringType(), T.StringType()))
    parsed = feed.select(fields.alias("_f"))
    defaults = spec.defaults
    cols = []
    for c in spec.columns:
        present = F.map_contains_key(F.col("_f"), F.lit(c.name))
        value = F.element_at(F.col("_f"), F.lit(c.name)).cast(c.spark_type)
        fallback = F.lit(defaults[c.name]).cast(c.spark_type) if c.name in defaults else F.lit(None).cast(c.spark_type)
        cols.append(F.when(present, value).otherwise(fallback).alias(c.name))
    return parsed.select(*cols)


def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One whole row per ``key``: the one with the largest ``order`` values.

    Rows tied on ``order`` are decided by the remaining columns, so the
    choice is deterministic.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    best = df.groupBy(key).agg(F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in df.columns if c != key]).select(*df.columns)


def upsert_latest(base: DataFrame, updates: DataFrame, key: str, ts: str) -> DataFrame:
    """Merge ``updates`` into ``base`` by ``key``: the latest ``ts`` wins, base rows count as oldest.

    Output has ``base``'s columns plus ``ts`` (null for rows kept from base).
    """
    ranked_base = base.select(F.lit(0).alias("_src"), F.lit(None).cast(updates.schema[ts].dataType).alias(ts),
                              *base.columns)
    ranked_updates = updates.select(F.lit(1).alias("_src"), ts, *base.columns)
    merged = latest_per_key(ranked_base.unionByName(ranked_updates), key, ["_src", ts])
    return merged.select(*base.columns, ts)
