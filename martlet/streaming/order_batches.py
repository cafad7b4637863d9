"""Placing incoming order batches as their headers and lines stream in.

Headers and lines arrive on two streams in ``batch_id`` order.  A batch is
complete once both streams have moved past it (a later batch id arrived on
each), or when the input ends.  After every micro-batch the complete,
undecided batches are decided in ascending order against the current
orders, lines and products with the same rules as the one-run job
(``plans.order_batches``); accepted ones are appended and lower stock.
Only undecided rows wait in the state, so a micro-batch reads no arrivals of
decided batches.  Waiting rows, decisions and the new state are published as
one version per micro-batch.  Verdicts therefore equal those of placing all
batches in one run, and a restart resumes after the last decided batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.operators.changes import apply_deltas
from martlet.operators.joins import by_key
from martlet.plans import order_batches
from martlet.specs import ORDER_ITEMS, SHOP_ORDERS
from martlet.session import materialize
from martlet.streaming import runtime

B = "batch_id"
HEADER_SCHEMA = T.StructType([T.StructField(B, T.LongType())] + SHOP_ORDERS.schema.fields[:-1])
LINE_SCHEMA = T.StructType([T.StructField(B, T.LongType())] + ORDER_ITEMS.schema.fields)
WAITING = {"waiting_orders": HEADER_SCHEMA, "waiting_items": LINE_SCHEMA}
VERDICT_COLUMNS = [B, "accepted", "orders", "lines", "units", "failed_rules"]


def _tagged(stream: DataFrame, kind: str, schema: T.StructType) -> DataFrame:
    return stream.select(F.lit(kind).alias("_kind"), *[F.col(f.name) for f in schema.fields])


def _decide_complete(spark: SparkSession, state_root: str, customers: DataFrame, final: bool,
                     epoch: int, waiting: dict[str, DataFrame]) -> dict:
    """Decide complete batches; return the tables and appends to publish, or nothing if none is complete."""
    complete = F.lit(True)
    if not final:
        # The latest batch of a stream is never complete, so it is among the waiting rows.
        last = [rows.agg(F.max(B)).first()[0] for rows in waiting.values()]
        # Until something has arrived on both streams, nothing is complete.
        if None in last:
            return {}
        complete = F.coalesce(F.col(B) < min(last), F.lit(False))
    h, li = (waiting[name].where(complete) for name in WAITING)
    if h.isEmpty() and li.isEmpty():
        return {}
    state_orders = runtime.current(spark, state_root, "shop_orders")
    state_items = runtime.current(spark, state_root, "order_items")
    products = runtime.current(spark, state_root, "products")
    work = f"{state_root.rstrip('/')}/_rounds/e{epoch}-{uuid.uuid4().hex[:8]}"
    new = materialize(order_batches.decide(spark, h, li, state_orders, state_items, products, customers, work))
    ok = new.where("accepted").select(B)
    new_orders = h.join(by_key(ok), B, "left_semi").select(
        *[F.col(c) if c in h.columns else F.lit(None).cast(SHOP_ORDERS.column(c).spark_type).alias(c)
          for c in state_orders.columns]
    )
    new_items = li.join(by_key(ok), B, "left_semi").select(*state_items.columns)
    placed = li.join(by_key(ok), B, "left_semi").join(by_key(products.select("product_id").distinct()), "product_id", "left_semi")
    return {
        "tables": {"products": apply_deltas(products, placed, "product_id", "stock_qty", "quantity"),
                   **{name: rows.where(~complete) for name, rows in waiting.items()}},
        "appends": {"shop_orders": new_orders, "order_items": new_items, "batch_verdicts": new},
    }


def place_order_stream(
    spark: SparkSession,
    header_source: str,
    line_source: str,
    start: dict[str, list[str]],
    customers: DataFrame,
    state_root: str,
    checkpoint: str,
    max_files: int | None = None,
    input_ended: bool = True,
) -> DataFrame:
    """Place streamed batches; ``start`` names the data folders of the starting orders, lines and products.

    With ``input_ended`` the caller states that no more files will arrive, so
    the batches still waiting for a later batch id are complete and are
    decided too.  Returns the verdict per batch: ``batch_id, accepted,
    orders, lines, units, failed_rules``.
    """
    products = spark.read.parquet(*start["products"])
    empty_verdicts = spark.createDataFrame([], "batch_id bigint, accepted boolean, orders bigint, lines bigint, "
                                               "units bigint, failed_rules array<string>")
    runtime.seed(
        spark, state_root, tables={"products": products},
        appends={**{name: spark.createDataFrame([], schema) for name, schema in WAITING.items()},
                 "batch_verdicts": empty_verdicts},
        base={"shop_orders": start["shop_orders"], "order_items": start["order_items"]},
    )
    headers = _tagged(runtime.file_stream(spark, header_source, HEADER_SCHEMA, max_files), "order", HEADER_SCHEMA)
    lines = _tagged(runtime.file_stream(spark, line_source, LINE_SCHEMA, max_files), "line", LINE_SCHEMA)
    both = headers.unionByName(lines, allowMissingColumns=True)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        s = batch.sparkSession
        if runtime.epoch_committed(s, state_root, epoch_id):
            return
        batch = batch.persist()
        decided = runtime.current(s, state_root, "batch_verdicts").select(B)
        # Rows of a batch that has its verdict come too late and change nothing.
        new = {name: batch.where(F.col("_kind") == kind).select(*WAITING[name].names).join(by_key(decided), B, "left_anti")
               for name, kind in zip(WAITING, ("order", "line"), strict=True)}
        waiting = {name: runtime.current(s, state_root, name).unionByName(rows) for name, rows in new.items()}
        change = _decide_complete(s, state_root, customers, False, epoch_id, waiting) or {"appends": new}
        runtime.commit_epoch(s, state_root, epoch_id, **change)
        batch.unpersist()

    runtime.run_available(both.writeStream.foreachBatch(handle), checkpoint)
    if input_ended:
        waiting = {name: runtime.current(spark, state_root, name) for name in WAITING}
        change = _decide_complete(spark, state_root, customers, True, -1, waiting)
        if change:
            runtime.commit_step(spark, state_root, "final", **change)
    return runtime.current(spark, state_root, "batch_verdicts").select(*VERDICT_COLUMNS)
