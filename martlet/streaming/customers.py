"""Merging streaming customer updates into the customers table.

Each micro-batch is merged by customer id with a ``max(struct(...))``
aggregate over the current table and the micro-batch: an update beats any
stored row, a later ``updated_at`` beats an earlier one, and remaining ties
are decided by the row's values.  Because that maximum does not depend on
the order rows are merged in, the final table equals a one-shot merge of all
updates whatever the arrival order.  Each micro-batch publishes the merged
table as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.operators.changes import latest_per_key
from martlet.specs import CUSTOMERS
from martlet.streaming import runtime

UPDATE_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType())] + CUSTOMERS.schema.fields
    + [T.StructField("updated_at", T.TimestampNTZType())]
)
OUT = CUSTOMERS.names + ["updated_at"]


def _ranked(df: DataFrame) -> DataFrame:
    return df.select(F.col("updated_at").isNotNull().alias("_is_update"), *OUT)


def upsert_stream(spark: SparkSession, customers: DataFrame, source: str, state_root: str, checkpoint: str,
                  max_files: int | None = None) -> DataFrame:
    """Merge the update files in ``source`` into ``customers``; returns the merged table."""
    start = customers.select(*CUSTOMERS.names, F.lit(None).cast(T.TimestampNTZType()).alias("updated_at"))
    runtime.seed(spark, state_root, tables={"customers": start})

    def handle(batch: DataFrame, epoch_id: int) -> None:
        s = batch.sparkSession
        if runtime.epoch_committed(s, state_root, epoch_id):
            return
        table = runtime.current(s, state_root, "customers")
        both = _ranked(table).unionByName(_ranked(batch.select(*OUT)))
        merged = latest_per_key(both, "customer_id", ["_is_update", "updated_at"]).select(*OUT)
        runtime.commit_epoch(s, state_root, epoch_id, tables={"customers": merged})

    stream = runtime.file_stream(spark, source, UPDATE_SCHEMA, max_files)
    runtime.run_available(stream.writeStream.foreachBatch(handle), checkpoint)
    return runtime.current(spark, state_root, "customers")
