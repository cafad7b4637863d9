"""Reading the shop's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All rows and columns of table ``name`` stored as ``{root}/{name}.parquet``.

    The scan is lazy: later filters and projections reach the Parquet reader
    as pushed filters and a pruned read schema.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def load_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, root, n) for n in names]


def create_table(spark: SparkSession, df: DataFrame, spec, root: str) -> tuple[str, DataFrame]:
    """Materialise ``df`` under ``spec``'s declared types as table ``spec.name`` in the snapshot ``root``.

    Columns are matched by name; text is coerced to dates and numbers to
    decimals, and declared columns the input lacks take their default.  Values that do not fit their type are found first with safe
    casts; if any exist nothing is written and they are returned, so a bad
    value never fails the write half-way.  Returns the new version (or
    ``""``) and the violations.
    """
    from martlet.operators.quality import type_violations
    from martlet.sources import snapshots

    bad = type_violations(df, spec)
    if bad.limit(1).count() > 0:
        return "", bad
    typed = df.select(*[F.col(c.name).cast(c.spark_type).alias(c.name) if c.name in df.columns
                        else F.lit(c.default).cast(c.spark_type).alias(c.name) for c in spec.columns])
    return snapshots.commit(spark, root, {spec.name: typed}), bad
