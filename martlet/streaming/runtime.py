"""Shared pieces of the streaming jobs: file sources, runs to completion, per-epoch commits.

Sinks written from ``foreachBatch`` publish each micro-batch as one
snapshot version whose name starts with the micro-batch's epoch id.  A
micro-batch replayed after a failure finds its epoch already committed and
writes nothing, so the sink sees every micro-batch exactly once; together
with the query's checkpoint a restart neither skips nor repeats input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from martlet.sources import snapshots

SEED = "a-seed"


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder``, read in arrival order, at most ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; re-raises a failure of the query."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _tag(epoch_id: int) -> str:
    return f"-e{epoch_id:012d}-"


def _next_version(spark: SparkSession, root: str, label: str) -> str:
    """Versions are numbered in commit order, so the latest name is the latest commit."""
    seq = len(snapshots.committed_versions(spark, root))
    return f"s{seq:012d}{label}{uuid.uuid4().hex[:8]}"


def epoch_committed(spark: SparkSession, root: str, epoch_id: int) -> bool:
    tag = _tag(epoch_id)
    return any(tag in v for v in snapshots.committed_versions(spark, root))


def commit_epoch(spark: SparkSession, root: str, epoch_id: int, tables=None, appends=None, base=None) -> str:
    """Publish one micro-batch's changes as the version for ``epoch_id``."""
    version = _next_version(spark, root, _tag(epoch_id))
    return snapshots.commit(spark, root, tables=tables, appends=appends, base=base, version=version)


def commit_step(spark: SparkSession, root: str, label: str, tables=None, appends=None) -> str:
    """Publish a change made outside a micro-batch, such as the final step after the input ended."""
    return snapshots.commit(spark, root, tables=tables, appends=appends,
                            version=_next_version(spark, root, f"-{label}-"))


def seed(spark: SparkSession, root: str, tables=None, appends=None, base=None) -> None:
    """Publish the starting state once, before the first micro-batch."""
    if snapshots.latest_version(spark, root) is None:
        snapshots.commit(spark, root, tables=tables, appends=appends, base=base,
                         version=_next_version(spark, root, f"-{SEED}-"))


def current(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The latest committed version of table ``name`` under ``root``, if any."""
    parts = snapshots.manifest(spark, root).get(name)
    return spark.read.parquet(*parts) if parts else None
