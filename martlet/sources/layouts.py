"""Tables written so that filters on chosen columns read only part of the data.

One text column becomes folders, so a filter on it lists only its folders.  Within them, files are
sorted by further columns: their Parquet statistics let filters on those skip files and row groups.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.sources import snapshots
from martlet.specs import TableSpec

ROWS_PER_FILE = 2_000_000
EMPTY_FOLDER = "_empty_folder"


def write_layout(spark: SparkSession, rows: DataFrame, spec: TableSpec, target_root: str, folder: str, order: list[str],
                 files: int | None = None) -> str:
    """Publish ``rows`` with a folder for each value of ``folder``, sorted by ``order``; returns the version.

    Rows are range-partitioned first, so a large folder is split over many tasks and each of its files
    covers a narrow range; the number of ranges follows the number of rows.  Empty text would be stored
    like null, so such rows carry a flag that tells them apart when they are read.
    """
    n = files or max(1, math.ceil(rows.count() / ROWS_PER_FILE))
    laid = rows.withColumn(EMPTY_FOLDER, F.col(folder) == "").repartitionByRange(n, folder, *order)
    return snapshots.commit(spark, target_root, {
        spec.name: snapshots.parquet_writer(laid, partition_by=[folder], sort_within=[folder, *order])})


def read_layout(spark: SparkSession, spec: TableSpec, target_root: str, folder: str, version: str | None = None) -> DataFrame:
    """The laid-out rows with the original column order, types and values."""
    schema = T.StructType([*spec.schema.fields, T.StructField(EMPTY_FOLDER, T.BooleanType())])
    rows = snapshots.read_table(spark, target_root, spec.name, version, schema=schema)
    empty = F.coalesce(F.col(EMPTY_FOLDER), F.lit(False))
    flagged = rows.where(F.col(folder).isNull() & empty).withColumn(folder, F.lit(""))
    return rows.where(~empty).select(*spec.names).unionByName(flagged.select(*spec.names))
