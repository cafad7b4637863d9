"""Building blocks for deciding ordered, all-or-nothing batches without a driver loop per batch.

A batch is accepted only if every rule passes against the state left by the
accepted batches before it.  Deciding batches one by one would need one
Spark job per batch.  Instead, batches are decided in *rounds*: each round
evaluates every undecided batch at once and settles those whose outcome no
longer depends on undecided earlier batches.  The earliest undecided batch
is always settled, so the rounds end; in practice a few rounds decide
everything, because most batches do not interact.

The helpers here are the distributed pieces those rounds need:
``exclusive_running_sum`` (per-key prefix sums in bounded windows) and the
status bookkeeping shared by the batch jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.operators.joins import by_key

ACCEPTED, REJECTED, UNDECIDED = "accepted", "rejected", "undecided"
BLOCK = 1024


def exclusive_running_sum(
    df: DataFrame, key: str, order: str, values: list[str], block: int = BLOCK
) -> DataFrame:
    """Add ``<value>_before``: the sum of ``value`` over rows of the same ``key`` with smaller ``order``.

    ``order`` must be a non-negative integer unique per ``key``.  Instead of
    one window over all rows of a key (a hot key would then sit in a single
    task), the order axis is cut into blocks of ``block`` consecutive values
    at several levels; each level sums whole sub-blocks within a window of at
    most ``block`` rows, and the per-level sums add up to the exact prefix.
    """
    top = df.agg(F.max(order)).first()[0]
    if top is None:
        return df.select("*", *[F.lit(0).cast("bigint").alias(f"{v}_before") for v in values])
    levels = 1
    while block ** levels <= top:
        levels += 1
    out = df
    for level in range(levels):
        unit = F.floor(F.col(order) / F.lit(block ** level)).cast("bigint")
        bucket = F.floor(F.col(order) / F.lit(block ** (level + 1))).cast("bigint")
        sums = df.groupBy(key, unit.alias("_unit"), bucket.alias("_bucket")).agg(
            *[F.sum(v).alias(v) for v in values]
        )
        w = Window.partitionBy(key, "_bucket").orderBy("_unit").rowsBetween(Window.unboundedPreceding, -1)
        prefix = sums.select(
            key, "_unit", *[F.coalesce(F.sum(v).over(w), F.lit(0)).alias(f"_{v}_{level}") for v in values]
        )
        out = out.withColumn("_unit", unit).join(by_key(prefix), [key, "_unit"], "left").drop("_unit")
    return out.select(
        *df.columns,
        *[sum((F.coalesce(F.col(f"_{v}_{lv}"), F.lit(0)) for lv in range(levels)), F.lit(0)).cast("bigint")
          .alias(f"{v}_before") for v in values],
    )


def rule_names(df: DataFrame, batch: str, rules: str) -> DataFrame:
    """Sorted distinct rule names per batch from rows carrying an array of names.

    Rule names are exploded and de-duplicated before grouping, so each
    batch's list holds at most one entry per rule.
    """
    return (
        df.select(batch, F.explode(rules).alias("_rule"))
        .distinct()
        .groupBy(batch)
        .agg(F.sort_array(F.collect_list("_rule")).alias("failed_rules"))
    )


def settle(checks: DataFrame, batch: str = "batch_id") -> DataFrame:
    """Per batch, from check rows ``(batch, passed, failed)``: accepted, rejected or undecided.

    A batch with any definite failure is rejected; one whose every check
    definitely passed is accepted; the rest stay undecided.
    """
    per = checks.groupBy(batch).agg(
        F.max(F.col("failed").cast("int")).alias("_f"), F.min(F.col("passed").cast("int")).alias("_p")
    )
    return per.select(
        batch,
        F.when(F.col("_f") == 1, F.lit(REJECTED)).when(F.col("_p") == 1, F.lit(ACCEPTED))
        .otherwise(F.lit(UNDECIDED)).alias("status"),
    )
