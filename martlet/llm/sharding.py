"""Training shards by jump consistent hashing.

A row's key and the number of shards alone decide its shard, without any table of shards.  When a
shard is added, rows move only into the new one: about one in ``shards + 1`` of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.llm.batches import free_name
from martlet.session import materialize


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards - 1``, of each well-mixed 64-bit key.

    Each key jumps ahead to the next number of shards at which it would move, until it passes
    ``shards``; the place it jumped from last is its shard.  That takes about ln(shards) jumps.
    """
    state = keys.astype(np.uint64)
    shard, ahead = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        ahead[moving] = ((shard[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of each row by its key, of any type; all null keys share one shard."""
    @F.arrow_udf("int")
    def shard(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(zero_copy_only=False), shards), pa.int32())

    return shard(F.xxhash64(key))


def assign_shards(rows: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """``rows`` with ``shard``, ``slot`` (the row's place in its shard, without gaps from 0) and
    ``grown_shard`` (its shard if there were one more).

    Tasks count the rows of each shard as they pass, and the rows before a task are added from one
    small row per task and shard, so no shard ever lies in one task.  The numbered rows are written
    once to the shared folder, which fixes the slots even if a task is lost later.  Repeated rows
    each have a slot; columns of the three new names are replaced; an empty table stays empty.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot", "grown_shard")]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = np.zeros(shards, np.int64)
        for batch in batches:
            shard = batch.column("shard").to_numpy(zero_copy_only=False)
            order = np.argsort(shard, kind="stable")
            starts = np.searchsorted(shard[order], np.arange(shards))
            place = np.empty(len(shard), np.int64)
            place[order] = np.arange(len(shard)) - starts[shard[order]] + before[shard[order]]
            before += np.bincount(shard, minlength=shards)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)], [*batch.schema.names, "slot"])

    task = free_name("task", kept)
    before_task = free_name("before", kept)
    sharded = rows.select(*[rows[c] for c in kept], F.spark_partition_id().alias(task),
                          shard_of(rows[key], shards).alias("shard"), shard_of(rows[key], shards + 1).alias("grown_shard"))
    numbered = materialize(sharded.mapInArrow(counted, T.StructType([*sharded.schema.fields, T.StructField("slot", T.LongType())])), "shards")
    sizes = numbered.groupBy("shard", task).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("shard").orderBy(task)
    before = sizes.select("shard", task, (F.sum("_rows").over(earlier) - F.col("_rows")).alias(before_task))
    return numbered.join(before, ["shard", task]).select(
        *kept, "shard", (F.col("slot") + F.col(before_task)).alias("slot"), "grown_shard")


def write_shards(docs: DataFrame, path: str, shards: int, files_per_shard: int = 1, key: str = "doc_id") -> None:
    """Write whole documents to the new folder ``path``, one subfolder ``shard=N`` for each shard."""
    salt = F.pmod(F.xxhash64(docs[key], F.lit("file")), F.lit(files_per_shard))
    docs.withColumn("shard", shard_of(docs[key], shards)).repartition(
        shards * files_per_shard, "shard", salt).write.partitionBy("shard").parquet(path)
