"""Cleaning catalog files as they arrive.

The streaming plan is the batch cleaning job's: NaN as missing, fill the
discount and text gaps, drop rows equal in all ten columns to a row already
emitted, then add quantity and total.  Deduplication is Spark's streaming
``dropDuplicates`` over the ten columns, whose state store remembers
emitted rows across micro-batches and restarts; since duplicates are whole
rows, which copy is kept does not matter.  The sink is Spark's
exactly-once Parquet file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlet.functions.missing import nan_to_null
from martlet.operators.cleaning import fill_catalog, with_quantity, with_total
from martlet.specs import CATALOG_COLUMNS, CATALOG_SCHEMA
from martlet.streaming import runtime


def cleaned_stream(stream: DataFrame, seed: int = 42) -> DataFrame:
    unique = fill_catalog(nan_to_null(stream)).dropDuplicates(CATALOG_COLUMNS)
    return with_total(with_quantity(unique, seed))


def clean_catalog_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                         seed: int = 42, max_files: int | None = None) -> DataFrame:
    """Append cleaned rows of the catalog files in ``source`` to the Parquet folder ``table``."""
    stream = runtime.file_stream(spark, source, CATALOG_SCHEMA, max_files)
    writer = cleaned_stream(stream, seed).writeStream.format("parquet").option("path", table).outputMode("append")
    runtime.run_available(writer, checkpoint)
    return spark.read.parquet(table)
