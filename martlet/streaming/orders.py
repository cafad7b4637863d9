"""Order header streams: exactly-once ingest and running totals.

Rows arrive in ``ingested_at`` order.  Each order id counts once, as its row
with the smallest ``ingested_at``; re-sent copies arriving later, in the
same or a later micro-batch, are dropped however late they come.  The kept
orders table itself is the memory of which ids were seen: each micro-batch
keeps, per order id, its earliest row, and an anti join against the ids
already kept removes repeats.  Totals tables are small (one row per status
or per day) and are replaced after every micro-batch.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.specs import SHOP_ORDERS
from martlet.streaming import runtime

KEPT = "shop_orders"
MONEY = T.DecimalType(22, 2)


def first_arrivals(batch: DataFrame, kept: DataFrame | None) -> DataFrame:
    """Per order id of ``batch``, its row with the smallest ``ingested_at``, unless already kept."""
    rest = [c for c in SHOP_ORDERS.names if c not in ("order_id", "ingested_at")]
    best = batch.groupBy("order_id").agg(F.min(F.struct("ingested_at", *rest)).alias("_r"))
    rows = best.select("order_id", *[F.col(f"_r.{c}").alias(c) for c in rest], F.col("_r.ingested_at").alias("ingested_at"))
    rows = rows.select(*SHOP_ORDERS.names)
    if kept is not None:
        # Reducing the kept ids to those of the batch first spares shuffling all of them.
        seen = kept.select("order_id").join(batch.select("order_id"), "order_id", "left_semi")
        rows = rows.join(seen, "order_id", "left_anti")
    return rows


def merge_totals(old: DataFrame | None, new_rows: DataFrame, key: str, count_name: str, sum_name: str) -> DataFrame:
    """Add the counts and sums of ``new_rows`` per ``key`` to the running totals ``old``."""
    fresh = new_rows.groupBy(key).agg(F.count(F.lit(1)).alias(count_name), F.sum("total_amount").alias(sum_name))
    both = fresh if old is None else old.unionByName(fresh)
    return both.groupBy(key).agg(
        F.sum(count_name).cast("bigint").alias(count_name),
        F.coalesce(F.sum(sum_name), F.lit(Decimal("0.00"))).cast(MONEY).alias(sum_name),
    )


def _handler(state_root: str, totals: list[tuple[str, str, str, str, bool]]):
    """foreachBatch function keeping first arrivals and updating each named totals table."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        if runtime.epoch_committed(spark, state_root, epoch_id):
            return
        kept = runtime.current(spark, state_root, KEPT)
        fresh = first_arrivals(batch, kept).persist()
        tables = {}
        for name, key, count_name, sum_name, skip_null in totals:
            rows = fresh.where(F.col(key).isNotNull()) if skip_null else fresh
            tables[name] = merge_totals(runtime.current(spark, state_root, name), rows, key, count_name, sum_name)
        runtime.commit_epoch(spark, state_root, epoch_id, tables=tables, appends={KEPT: fresh})
        fresh.unpersist()

    return handle


def run_order_stream(spark: SparkSession, source: str, state_root: str, checkpoint: str,
                     totals: list[tuple[str, str, str, str, bool]], max_files: int | None = None) -> None:
    stream = runtime.file_stream(spark, source, SHOP_ORDERS.schema, max_files)
    runtime.run_available(stream.writeStream.foreachBatch(_handler(state_root, totals)), checkpoint)


def ingest_orders(spark: SparkSession, source: str, state_root: str, checkpoint: str,
                  max_files: int | None = None) -> DataFrame:
    """Ingest order headers once each into the orders table under ``state_root``; returns the table."""
    run_order_stream(spark, source, state_root, checkpoint, [], max_files)
    return runtime.current(spark, state_root, KEPT).select(*SHOP_ORDERS.names)


STATUS_TOTALS = ("status_totals", "status", "total_orders", "total_revenue", False)
DAILY_TOTALS = ("daily_totals", "order_date", "orders", "revenue", True)


def revenue_by_status(spark: SparkSession, source: str, state_root: str, checkpoint: str,
                      max_files: int | None = None) -> DataFrame:
    """Running order count and revenue per status, each order counted once."""
    run_order_stream(spark, source, state_root, checkpoint, [STATUS_TOTALS], max_files)
    return runtime.current(spark, state_root, STATUS_TOTALS[0]).select("status", "total_orders", "total_revenue")


def daily_orders(spark: SparkSession, source: str, state_root: str, checkpoint: str,
                 max_files: int | None = None) -> DataFrame:
    """Orders and revenue per order date; a late order updates its own day."""
    run_order_stream(spark, source, state_root, checkpoint, [DAILY_TOTALS], max_files)
    return runtime.current(spark, state_root, DAILY_TOTALS[0]).select("order_date", "orders", "revenue")


# The kept row of each order id, as SQL over the whole order table.
_FIRST_ROWS = """
SELECT order_id, customer_id, order_date, status, total_amount, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at NULLS FIRST,
        customer_id NULLS FIRST, order_date NULLS FIRST, status NULLS FIRST, total_amount NULLS FIRST) AS rn
    FROM shop_orders
) WHERE rn = 1
"""

INGESTED_ORDERS_SQL = _FIRST_ROWS

REVENUE_BY_STATUS_SQL = f"""
SELECT status, count(*) AS total_orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue
FROM ({_FIRST_ROWS}) GROUP BY status
"""

DAILY_ORDERS_SQL = f"""
SELECT order_date, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
FROM ({_FIRST_ROWS}) WHERE order_date IS NOT NULL GROUP BY order_date
"""
