"""Validating order lines as they stream in.

Each line is checked against static lookups of known products and orders
and against its own values; good lines are appended to the lines table and
the rest to a quarantine with the names of every rule they break.  Both go
into one version per micro-batch, so a line lands in exactly one of them,
once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.specs import ORDER_ITEMS
from martlet.streaming import runtime


def line_rules(lines: DataFrame, product_ids: DataFrame, order_ids: DataFrame) -> DataFrame:
    """``lines`` with ``rules``: quantity, positive_price, discount, product_ref, order_ref."""
    # Only ids that the lines name are shuffled, however many are known.
    known_p = product_ids.select("product_id").join(lines.select("product_id"), "product_id", "left_semi").distinct().withColumn("_p", F.lit(True))
    known_o = order_ids.select("order_id").join(lines.select("order_id"), "order_id", "left_semi").distinct().withColumn("_o", F.lit(True))
    j = lines.join(known_p, "product_id", "left").join(known_o, "order_id", "left")
    d = F.col("discount_pct")
    rules = F.array_compact(F.array(
        F.when(F.coalesce(F.col("quantity") <= 0, F.lit(True)), F.lit("quantity")),
        F.when(F.coalesce(F.col("unit_price") <= 0, F.lit(True)), F.lit("positive_price")),
        F.when(d.isNotNull() & ~d.between(F.lit(Decimal("0")), F.lit(Decimal("100"))), F.lit("discount")),
        F.when(F.col("_p").isNull(), F.lit("product_ref")),
        F.when(F.col("_o").isNull(), F.lit("order_ref")),
    ))
    return j.select(*ORDER_ITEMS.names, rules.alias("rules"))


def validate_lines(spark: SparkSession, source: str, products: DataFrame, orders: DataFrame,
                   state_root: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Stream ``source`` lines into good lines and quarantine; returns the good lines."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        s = batch.sparkSession
        if runtime.epoch_committed(s, state_root, epoch_id):
            return
        checked = line_rules(batch, products, orders).persist()
        good = checked.where(F.size("rules") == 0).select(*ORDER_ITEMS.names)
        bad = checked.where(F.size("rules") > 0)
        runtime.commit_epoch(s, state_root, epoch_id, appends={"order_items": good, "quarantine": bad})
        checked.unpersist()

    stream = runtime.file_stream(spark, source, ORDER_ITEMS.schema, max_files)
    runtime.run_available(stream.writeStream.foreachBatch(handle), checkpoint)
    return runtime.current(spark, state_root, "order_items")


GOOD_LINES_SQL = """
SELECT i.* FROM order_items i
WHERE i.quantity > 0 AND i.unit_price > 0
  AND (i.discount_pct IS NULL OR i.discount_pct BETWEEN 0 AND 100)
  AND EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
  AND EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
"""
