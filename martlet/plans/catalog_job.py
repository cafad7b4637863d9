"""The catalog cleaning job: CSV in, cleaned CSV out, with its reports.

The job reads the catalog file under the declared catalog schema (quoted
fields may span lines), fills gaps, drops duplicate rows, adds a
reproducible quantity and the total amount, and publishes one snapshot
version holding the cleaned CSV folder and two small report tables:
missing values per column before and after filling, and duplicate rows
before and after removal.  A rerun with the same seed writes the same rows
into a new version; earlier versions stay as they were.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.functions.missing import nan_to_null
from martlet.operators import cleaning, duplicates, profile
from martlet.sources import snapshots
from martlet.sources.csv import read_csv_exact, write_csv
from martlet.session import materialize, shared_dir
from martlet.specs import CATALOG_SCHEMA

CLEANED_SCHEMA = T.StructType(
    CATALOG_SCHEMA.fields
    + [T.StructField("quantity", T.IntegerType()), T.StructField("total_amount", T.DoubleType())]
)


@dataclass
class CleanCatalogRun:
    version: str
    cleaned: DataFrame
    missing_counts: DataFrame
    duplicate_counts: DataFrame


def run_clean_catalog(spark: SparkSession, source: str, target_root: str, seed: int = 42) -> CleanCatalogRun:
    """Clean the catalog CSV at ``source`` into a new version under ``target_root``."""
    shared_dir(spark)
    # parse the multi-line CSV once; later steps read the written rows
    raw = materialize(read_csv_exact(spark, source, CATALOG_SCHEMA))
    filled = cleaning.fill_catalog(raw)
    missing = profile.null_counts(raw, "before").unionByName(profile.null_counts(filled, "after"))
    deduplicated = duplicates.distinct_rows(cleaning.fill_catalog(nan_to_null(raw)))
    cleaned = cleaning.with_total(cleaning.with_quantity(deduplicated, seed))
    copies = (
        duplicates.duplicate_count(filled).select(F.lit("before").alias("stage"), "*")
        .unionByName(duplicates.duplicate_count(deduplicated).select(F.lit("after").alias("stage"), "*"))
    )
    version = snapshots.commit(
        spark,
        target_root,
        {
            "cleaned": lambda path: write_csv(cleaned, path),
            "missing_counts": missing.coalesce(1),
            "duplicate_counts": copies.coalesce(1),
        },
    )
    return CleanCatalogRun(
        version=version,
        cleaned=read_cleaned(spark, target_root, version),
        missing_counts=snapshots.read_table(spark, target_root, "missing_counts", version),
        duplicate_counts=snapshots.read_table(spark, target_root, "duplicate_counts", version),
    )


def read_cleaned(spark: SparkSession, target_root: str, version: str | None = None) -> DataFrame:
    """The cleaned rows of a version (default: the latest) read back from its CSV folder."""
    version = version or snapshots.latest_version(spark, target_root)
    return read_csv_exact(spark, snapshots.table_paths(spark, target_root, version, "cleaned")[0], CLEANED_SCHEMA)
