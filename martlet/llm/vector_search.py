"""Exact search for the vectors of highest inner product, skipping blocks that cannot hold one.

Vectors are put in blocks of neighbours.  The largest and smallest value of each component in a block
bound the score that any of its vectors can reach with a query.  A query scores its blocks in the order
of those bounds and stops when the next bound is below its k-th best score so far.

Queries and vectors are dealt out as a grid: a task holds one group of queries and one group of
blocks, both of bounded size, and returns at most k vectors for each query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.session import materialize

BLOCK = 256
VECTORS = 16_384
QUERIES = 4_096
EXACT = 2.0 ** 53
LARGEST = 2.0 ** 63
NONE = -np.iinfo(np.int64).max


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component, or null if one is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(vector.isNotNull() & finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def best_in_blocks(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
                   block: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``k`` best vectors for each query; missing ones score ``NONE``.

    ``queries`` and ``vectors`` are 64-bit whole numbers.  Products are added up as doubles where no sum of
    their sizes can reach 2^53, and as whole numbers elsewhere, so terms that cancel out lose nothing.

    ``vectors`` are ordered so that neighbours are alike.  Equal scores go to the smaller id, so a
    block whose bound equals the k-th best score is still looked at.
    """
    starts = np.arange(0, len(vectors), block)
    most, least = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    asked, most, least = queries.astype(np.float64), most.astype(np.float64), least.astype(np.float64)
    reach = np.abs(asked) @ np.maximum(np.abs(most), np.abs(least)).T
    exact = reach.max(initial=0) < EXACT
    if reach.max(initial=0) >= LARGEST:
        raise OverflowError("inner products may exceed 64 bits")
    bounds = np.maximum(asked, 0) @ most.T + np.minimum(asked, 0) @ least.T + (0 if exact else reach * 1e-12)
    queries, vectors = (asked, vectors.astype(np.float64)) if exact else (queries, vectors)
    order = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(queries), k), NONE)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    for place in range(len(starts)):
        rows = np.arange(len(queries))
        live = rows[bounds[rows, order[:, place]] >= scores[:, -1]]
        if not len(live):
            break
        for b in np.unique(order[live, place]):
            mine = live[order[live, place] == b]
            own = slice(starts[b], starts[b] + block)
            score = (queries[mine] @ vectors[own].T).astype(np.int64)
            score[query_ids[mine, None] == ids[own]] = NONE
            all_scores = np.hstack([scores[mine], score])
            all_ids = np.hstack([found[mine], np.broadcast_to(ids[own], score.shape)])
            top = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            scores[mine], found[mine] = np.take_along_axis(all_scores, top, 1), np.take_along_axis(all_ids, top, 1)
    return scores, found


def top_vectors(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", values: str = "values") -> DataFrame:
    """The ``k`` vectors of highest inner product with each query: ``query_id``, ``rank``, the key and ``score``.

    ``values`` holds arrays of whole numbers.  Rows that ``is_query`` picks are queries; every other row
    is a candidate for each of them.  Rows without key or values take no part; vectors meet only queries
    of their own length.  If rows share a query's id, one of them asks; rows that share another id
    each count.  Sums of products must stay within 64 bits.  An empty table gives an empty one.
    """
    size = F.size("values")
    rows = vectors.where(is_query.isNotNull()).select(F.col(key).cast("bigint").alias("id"), F.col(values).alias("values"), is_query.alias("asks")).dropna()
    # Vectors whose largest components agree lie side by side, which keeps the bounds of blocks low.
    largest = F.array_position("values", F.array_max("values"))
    smallest = F.array_position("values", F.array_min("values"))
    held = materialize(rows.select("*", size.alias("size"), largest.alias("largest"), smallest.alias("smallest")), "vectors")
    total, asking = held.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    groups, lanes = math.ceil(total / VECTORS) or 1, math.ceil(asking / QUERIES) or 1
    asked = held.where("asks").groupBy("id", "size").agg(F.min("values").alias("values"))
    queries = asked.select("id", "values", "size", F.pmod(F.xxhash64("id"), F.lit(lanes)).alias("lane"),
                           F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    ranged = held.repartitionByRange(groups, "size", "largest", "smallest", "id").select(
        "id", "values", "size", "largest", "smallest", (F.spark_partition_id() % groups).alias("group"))
    dealt = ranged.withColumn("lane", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(lanes - 1).cast("bigint"))))

    def search(asking: pa.Table, offered: pa.Table) -> pa.Table:
        def matrix(table: pa.Table) -> np.ndarray:
            flat = table.column("values").combine_chunks().flatten().to_numpy(zero_copy_only=False)
            return flat.astype(np.int64).reshape(table.num_rows, -1)

        if not asking.num_rows or not offered.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        offered = offered.sort_by([("largest", "ascending"), ("smallest", "ascending"), ("id", "ascending")])
        query_ids = asking.column("id").to_numpy()
        scores, found = best_in_blocks(matrix(asking), query_ids, matrix(offered), offered.column("id").to_numpy(), k)
        real = scores != NONE
        return pa.table({"query_id": np.repeat(query_ids, k)[real.ravel()], "id": found[real], "score": scores[real]})

    near = queries.groupBy("size", "lane", "group").cogroup(dealt.groupBy("size", "lane", "group")).applyInArrow(
        search, "query_id bigint, id bigint, score bigint")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return near.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score")
