"""Placing incoming order batches, each all or nothing, in batch order.

A batch is accepted when its orders and lines pass every rule against the
state the accepted batches before it left: new order and item ids, a known
customer, a valid status, a date and a non-negative total, lines that
belong to an order of the batch or of the state, known products, positive
quantity and price, a discount within 0 to 100, and no product's stock
falling below zero.  Accepted batches append their rows and lower stock.

Rules that depend only on the starting tables are evaluated once for all
batches.  The rest depend on earlier decisions, and only where batches want
the same thing and there is not enough of it: an order or item id, which the
first accepted batch takes, or a product's stock.  These are settled in
rounds (see ``operators.batches``):

* a batch passes for sure if enough is left even when every earlier batch
  that may still be accepted is accepted, and fails for sure if the accepted
  ones alone leave too little;
* a line's order held by an earlier batch exists once that batch is
  accepted and is missing once every earlier holder is rejected;
* the earliest undecided batches, a bounded number, are decided one after
  another.  Chains of batches that wait for each other grow with the input,
  and without this step each link of a chain would take a round.

Round results are checkpointed into a work folder, so a stopped run
resumes from its last round, and the new tables are published once, under
a version name fixed at the start of the run, so no batch is applied twice.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from decimal import Decimal
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators.batches import (
    ACCEPTED, REJECTED, UNDECIDED, exclusive_running_sum, rule_names, settle,
)
from martlet.operators.changes import apply_deltas
from martlet.operators.joins import by_key
from martlet.session import materialize, scratch_path, shared_dir
from martlet.sources import snapshots
from martlet.sources.tables import load_table
from martlet.specs import ORDER_STATUSES, SHOP_ORDERS

B = "batch_id"
# So many claims are decided one after another in a single task, in each round.
IN_TURN = 50_000


@dataclass
class BatchRun:
    verdicts: DataFrame
    version: str | None = None


def _flags(pairs: list[tuple[str, object]]):
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]))


def _marked(df: DataFrame, key: str, other: DataFrame, marker: str, batch: DataFrame) -> DataFrame:
    """``df`` with boolean ``marker``: whether ``key`` is among the keys of ``other``.

    ``other`` is first reduced to the keys of ``batch``, the incoming rows behind ``df``.  Of a large stored
    table only the keys move.
    """
    wanted = batch.select(key).where(F.col(key).isNotNull()).distinct()
    keys = other.select(key).join(by_key(wanted), key, "left_semi").distinct()
    return df.join(by_key(keys.withColumn(marker, F.lit(True))), key, "left").withColumn(
        marker, F.coalesce(F.col(marker), F.lit(False))
    )


def order_static_rules(orders: DataFrame, state_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Incoming order rows with ``_rules``: rules decided by the starting tables alone."""
    per = orders.groupBy(B, "order_id").agg(F.count(F.lit(1)).alias("_same_id"))
    o = orders.join(by_key(per), [B, "order_id"], "left")
    o = _marked(o, "order_id", state_orders, "_in_state", orders)
    o = _marked(o, "customer_id", customers, "_known_customer", orders)
    return o.withColumn("_rules", _flags([
        ("order_id", F.col("order_id").isNull() | F.col("_in_state") | (F.col("_same_id") > 1)),
        ("customer_ref", ~F.col("_known_customer")),
        ("status", F.coalesce(~F.col("status").isin(*ORDER_STATUSES), F.lit(True))),
        ("order_date", F.col("order_date").isNull()),
        ("total", F.coalesce(F.col("total_amount") < 0, F.lit(True))),
    ]))


def line_static_rules(items: DataFrame, orders: DataFrame, state_orders: DataFrame,
                      state_items: DataFrame, products: DataFrame) -> DataFrame:
    """Incoming line rows with ``_rules`` and ``_ref``: how the line's order is found.

    ``_ref`` is ``own`` (an order of the same batch), ``state`` (a stored
    order), ``earlier`` (only an order of an earlier batch) or ``none``.
    """
    per = items.groupBy(B, "item_id").agg(F.count(F.lit(1)).alias("_same_id"))
    i = items.join(by_key(per), [B, "item_id"], "left")
    i = _marked(i, "item_id", state_items, "_in_state", items)
    i = _marked(i, "product_id", products, "_known_product", items)
    i = _marked(i, "order_id", state_orders, "_order_in_state", items)
    own = orders.select(B, "order_id").distinct().withColumn("_own", F.lit(True))
    i = i.join(by_key(own), [B, "order_id"], "left")
    first = orders.groupBy("order_id").agg(F.min(B).alias("_first_holder"))
    i = i.join(by_key(first), "order_id", "left")
    ref = (
        F.when(F.col("_own").isNotNull(), "own")
        .when(F.col("_order_in_state"), "state")
        .when(F.col("_first_holder") < F.col(B), "earlier")
        .otherwise("none")
    )
    d = F.col("discount_pct")
    return i.withColumn("_ref", ref).withColumn("_rules", _flags([
        ("item_id", F.col("item_id").isNull() | F.col("_in_state") | (F.col("_same_id") > 1)),
        ("order_ref", F.col("_ref") == "none"),
        ("product_ref", ~F.col("_known_product")),
        ("quantity", F.coalesce(F.col("quantity") <= 0, F.lit(True))),
        ("positive_price", F.coalesce(F.col("unit_price") <= 0, F.lit(True))),
        ("discount", d.isNotNull() & ~d.between(F.lit(Decimal("0")), F.lit(Decimal("100")))),
    ]))


def product_stock(products: DataFrame) -> DataFrame:
    """Per product id: its single stock value, or ``_stock_ok`` false when null or conflicting."""
    return products.groupBy("product_id").agg(
        F.count_if(F.col("stock_qty").isNull()).alias("_null_stock"),
        F.count_distinct("stock_qty").alias("_stocks"),
        F.max("stock_qty").cast("bigint").alias("_stock"),
    ).select(
        "product_id", "_stock", ((F.col("_null_stock") == 0) & (F.col("_stocks") == 1)).alias("_stock_ok")
    )


def demand(lines: DataFrame, stock: DataFrame) -> DataFrame:
    """Summed quantity per batch and known product, with the product's stock."""
    q = lines.groupBy(B, "product_id").agg(F.sum("quantity").cast("bigint").alias("_q"))
    return q.join(by_key(stock), "product_id", "inner")


def _claims(order_holders: DataFrame, item_holders: DataFrame | None, refs: DataFrame | None,
            stock_demand: DataFrame | None, rejected: DataFrame) -> DataFrame:
    """What batches may have to share: how much (``_q``) each wants of what is there (``_room``), per ``_key``.

    An order or item id is there once and its first accepted holder takes it.  A line whose order only an
    earlier batch brings ``_needs`` that id taken, and takes nothing itself.  Left out are batches in
    ``rejected`` and keys of which there is enough for all batches, whatever is decided.
    """
    def rows(df: DataFrame, kind: str, key: str, q=F.lit(1), room=F.lit(1), needs: bool = False) -> DataFrame:
        return df.select(B, F.struct(F.lit(kind).alias("kind"), F.col(key).alias("id")).alias("_key"),
                         q.cast("bigint").alias("_q"), room.cast("bigint").alias("_room"), F.lit(needs).alias("_needs"))

    wanted = rows(order_holders, "order", "order_id")
    if item_holders is not None:
        wanted = (wanted.unionByName(rows(refs, "order", "order_id", q=F.lit(0), needs=True))
                  .unionByName(rows(item_holders, "item", "item_id"))
                  .unionByName(rows(stock_demand, "product", "product_id", F.col("_q"), F.col("_stock"))))
    wanted = wanted.join(by_key(rejected), B, "left_anti")
    scarce = wanted.groupBy("_key").agg(
        F.sum("_q").alias("_all"), F.max("_room").alias("_there"), F.max("_needs").alias("_needed")
    ).where((F.col("_all") > F.col("_there")) | F.col("_needed"))
    return wanted.join(by_key(scarce.select("_key")), "_key", "left_semi")


def _in_turn(claims: DataFrame) -> DataFrame:
    """Decide the batches of ``claims`` one after another in one task; no batch before them is undecided."""

    def verdicts(rows: pd.DataFrame) -> pd.DataFrame:
        taken, found = Counter(), []
        rows = rows.sort_values(B)
        wants = zip(rows[B].tolist(), [(k["kind"], k["id"]) for k in rows["_key"]], rows["_q"].tolist(),
                    rows["_room"].tolist(), rows["_needs"].tolist(), strict=True)
        for batch, group in groupby(wants, key=itemgetter(0)):
            own = list(group)
            fits = all(room - taken[key] < 1 if needs else room - taken[key] >= q for _, key, q, room, needs in own)
            if fits:
                for _, key, q, _, _ in own:
                    taken[key] += q
            found.append((batch, ACCEPTED if fits else REJECTED))
        return pd.DataFrame(found, columns=[B, "status"])

    return claims.groupBy().applyInPandas(verdicts, f"{B} bigint, status string")


def _settle_claims(spark: SparkSession, work_root: str, claims: DataFrame) -> None:
    """Decide every batch of ``claims`` in rounds and save the decisions of each round.

    ``_placed`` marks claims of accepted batches.  A round decides the earliest undecided batches, up to
    ``IN_TURN`` claims, one after another, and all later ones whose outcome is the same however the
    undecided batches before them end.
    """
    while not claims.where(~F.col("_placed")).isEmpty():
        sums = exclusive_running_sum(
            claims.withColumn("_q_placed", F.when(F.col("_placed"), F.col("_q")).otherwise(0)),
            "_key", B, ["_q", "_q_placed"])
        waiting = materialize(sums.where(~F.col("_placed")).select(
            B, "_key", "_q", "_needs", (F.col("_room") - F.col("_q_placed_before")).alias("_room"),
            (F.col("_q_before") - F.col("_q_placed_before")).alias("_ahead")))
        count, early = waiting.count(), F.lit(True)
        if count > IN_TURN:
            early = F.col(B) < waiting.agg(F.percentile_approx(B, IN_TURN / count, 10_000)).first()[0]
        decided = _in_turn(waiting.where(early))
        if count > IN_TURN:
            left = F.col("_room") - F.col("_ahead")
            decided = decided.unionByName(settle(waiting.where(~early).select(
                B,
                F.when(F.col("_needs"), F.col("_room") < 1).otherwise(left >= F.col("_q")).alias("passed"),
                F.when(F.col("_needs"), left >= 1).otherwise(F.col("_room") < F.col("_q")).alias("failed"),
            )).where(F.col("status") != UNDECIDED))
        decided = _save_round(spark, work_root, decided)
        if count <= IN_TURN:
            return
        claims = materialize(
            waiting.join(by_key(decided), B, "left").where(F.coalesce(F.col("status") != REJECTED, F.lit(True)))
            .select(B, "_key", "_q", "_room", "_needs", F.col("status").isNotNull().alias("_placed")))


def decide(
    spark: SparkSession,
    orders: DataFrame,
    items: DataFrame,
    state_orders: DataFrame,
    state_items: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    work_root: str,
    lines: bool = True,
) -> DataFrame:
    """Verdict per batch: ``batch_id, accepted, orders, lines, units, failed_rules``.

    With ``lines`` false the batches are headers only: ``items``,
    ``state_items`` and ``products`` are not read and only header rules apply.
    """
    shared_dir(spark)
    # rule-annotated inputs are read by every round, so they are written once
    o = materialize(order_static_rules(orders, state_orders, customers))
    static_parts = o.select(B, "_rules")
    order_holders = o.select(B, "order_id").where(F.col("order_id").isNotNull()).distinct()
    batches = orders.select(B)
    i = dem = item_holders = refs = None
    if lines:
        i = materialize(line_static_rules(items, orders, state_orders, state_items, products))
        stock = product_stock(products)
        dem = materialize(demand(items.join(by_key(products.select("product_id").distinct()), "product_id", "left_semi"),
                                 stock))
        static_stock = dem.select(
            B, F.when(~F.col("_stock_ok") | (F.col("_q") > F.col("_stock")), F.array(F.lit("stock")))
            .otherwise(F.array().cast("array<string>")).alias("_rules")
        )
        static_parts = static_parts.unionByName(i.select(B, "_rules")).unionByName(static_stock)
        batches = batches.unionByName(items.select(B))
        item_holders = i.select(B, "item_id").where(F.col("item_id").isNotNull()).distinct()
        refs = i.where(F.col("_ref") == "earlier").select(B, "order_id").distinct()
    static = materialize(rule_names(static_parts, B, "_rules"))
    batches = batches.distinct()

    decided = _resume(spark, work_root)
    if decided is None:
        decided = _save_round(spark, work_root, static.select(B, F.lit(REJECTED).alias("status")))
    claims = _claims(order_holders, item_holders, refs, dem.where(F.col("_stock_ok")) if lines else None,
                     decided.where(F.col("status") == REJECTED).select(B))
    _settle_claims(spark, work_root, materialize(
        claims.join(by_key(decided), B, "left").select(*claims.columns, F.col("status").isNotNull().alias("_placed"))))
    # A batch that has to share nothing has no decision of its own: nothing stands against it.
    status = materialize(batches.join(by_key(_resume(spark, work_root)), B, "left").select(
        B, F.coalesce(F.col("status"), F.lit(ACCEPTED)).alias("status")))

    tight = None
    if lines:
        # All batches together want no more than the stock of any other product, so none can run short of it.
        tight = materialize(
            dem.where(F.col("_stock_ok"))
            .groupBy("product_id").agg(F.sum(F.greatest("_q", F.lit(0))).alias("_total"), F.max("_stock").alias("_s"))
            .where(F.col("_total") > F.col("_s")).select("product_id")
        )
    return _verdicts(o, i, dem, tight, status, static, order_holders, item_holders, refs, batches)


def _verdicts(o, i, dem, tight, status, static, order_holders, item_holders, refs, batches) -> DataFrame:
    """Final counts and broken rules of every batch, evaluated against the final decisions."""
    acc = status.where(F.col("status") == ACCEPTED)

    def taken(holders: DataFrame, key: str, name: str) -> DataFrame:
        first_acc = holders.join(by_key(acc), B).groupBy(key).agg(F.min(B).alias("_min_acc"))
        return holders.join(by_key(first_acc), key).where(F.col("_min_acc") < F.col(B)).select(
            B, F.array(F.lit(name)).alias("_rules")
        )

    broken = taken(order_holders, "order_id", "order_id")
    if i is not None:
        first_acc_order = order_holders.join(by_key(acc), B).groupBy("order_id").agg(F.min(B).alias("_min_acc"))
        missing_ref = refs.join(by_key(first_acc_order), "order_id", "left").where(
            F.coalesce(F.col("_min_acc") >= F.col(B), F.lit(True))
        ).select(B, F.array(F.lit("order_ref")).alias("_rules"))
        stock_rows = (
            dem.where(F.col("_stock_ok")).join(by_key(tight), "product_id", "inner").join(by_key(status), B)
            .withColumn("_q_acc", F.when(F.col("status") == ACCEPTED, F.col("_q")).otherwise(0))
        )
        short = exclusive_running_sum(stock_rows, "product_id", B, ["_q_acc"]).where(
            F.col("_stock") - F.col("_q_acc_before") - F.col("_q") < 0
        ).select(B, F.array(F.lit("stock")).alias("_rules"))
        broken = (broken.unionByName(taken(item_holders, "item_id", "item_id"))
                  .unionByName(missing_ref).unionByName(short))
    dependent = rule_names(broken, B, "_rules").withColumnRenamed("failed_rules", "_dep")
    counts_o = o.groupBy(B).agg(F.count(F.lit(1)).alias("orders"))
    if i is not None:
        counts_i = i.groupBy(B).agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
    else:
        counts_i = batches.select(B, F.lit(0).alias("lines"), F.lit(0).alias("units"))
    empty = F.array().cast("array<string>")
    rules = F.array_sort(F.array_distinct(F.concat(
        F.coalesce(F.col("failed_rules"), empty), F.coalesce(F.col("_dep"), empty)
    )))
    return (
        batches.join(by_key(status), B, "left")
        .join(by_key(static), B, "left").join(by_key(dependent), B, "left")
        .join(by_key(counts_o), B, "left").join(by_key(counts_i), B, "left")
        .select(
            B,
            (F.col("status") == ACCEPTED).alias("accepted"),
            F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
            F.when(F.col("status") == ACCEPTED, empty).otherwise(rules).alias("failed_rules"),
        )
    )


def _resume(spark: SparkSession, work_root: str) -> DataFrame | None:
    if snapshots.latest_version(spark, work_root) is None:
        return None
    return snapshots.read_table(spark, work_root, "status")


def _save_round(spark: SparkSession, work_root: str, decided: DataFrame) -> DataFrame:
    """Add the decisions of a round to those saved before; return the added ones."""
    version = snapshots.commit(spark, work_root, appends={"status": decided})
    return spark.read.parquet(snapshots.table_paths(spark, work_root, version, "status")[-1])


def place_order_batches(
    spark: SparkSession,
    orders: DataFrame,
    items: DataFrame,
    state_orders: DataFrame,
    state_items: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    target_root: str,
    work_root: str,
    base: dict[str, list[str]] | None = None,
) -> BatchRun:
    """Decide all batches, then publish new orders, order lines and products together.

    Accepted orders and lines are appended to the tables of ``target_root``,
    or to the data folders ``base`` names for a root without a version yet;
    with neither, the starting tables are published whole with the new rows.
    Products are replaced with stock lowered by the accepted quantities.  The version name
    is fixed in ``work_root`` before publishing, so a rerun after a stop does
    not publish a second time.
    """
    verdicts = decide(spark, orders, items, state_orders, state_items, products, customers, work_root)
    verdicts = materialize(verdicts)
    version = _publish_name(spark, work_root)
    if not snapshots.is_committed(spark, target_root, version):
        ok = verdicts.where("accepted").select(B)
        new_orders = orders.join(by_key(ok), B, "left_semi").select(
            *[F.col(c) if c in orders.columns else F.lit(None).cast(SHOP_ORDERS.column(c).spark_type).alias(c)
              for c in state_orders.columns]
        )
        new_items = items.join(by_key(ok), B, "left_semi").select(*state_items.columns)
        known = products.select("product_id").distinct()
        placed = items.join(by_key(ok), B, "left_semi").join(by_key(known), "product_id", "left_semi")
        new_products = apply_deltas(products, placed, "product_id", "stock_qty", "quantity")
        tables, appends = {"products": new_products, "batch_verdicts": verdicts}, {}
        for name, start, rows in (("shop_orders", state_orders, new_orders), ("order_items", state_items, new_items)):
            _add_rows(spark, target_root, name, start, rows, base, tables, appends)
        snapshots.commit(spark, target_root, tables=tables, appends=appends, base=base, version=version)
    return BatchRun(verdicts, version)


def _add_rows(spark, target_root, name, start, rows, base, tables, appends) -> None:
    """Append ``rows`` when the table's data folders are known, else publish ``start`` plus ``rows``."""
    if name in snapshots.manifest(spark, target_root) or name in (base or {}):
        appends[name] = rows
    else:
        tables[name] = start.unionByName(rows)


def _publish_name(spark: SparkSession, work_root: str) -> str:
    """The version name this run publishes under, recorded once in ``work_root``."""
    path = f"{work_root.rstrip('/')}/_publish"

    def recorded() -> str | None:
        names = snapshots.if_exists(lambda: spark.read.text(f"{path}/*").agg(F.min("value")).first())
        return names[0] if names else None

    if not recorded():
        # A folder of its own for each attempt: one that stopped half-way leaves nothing in the way.
        name = snapshots.new_version()
        spark.createDataFrame([(name,)], "value string").coalesce(1).write.text(f"{path}/{name}")
    return recorded()


def place_order_batches_report(spark: SparkSession, root: str) -> DataFrame:
    """Place the incoming batches of the tables in ``root``; return the verdict per batch."""
    t = {n: load_table(spark, root, n) for n in (
        "incoming_orders", "incoming_order_items", "shop_orders", "order_items", "products", "customers")}
    run = place_order_batches(
        spark, t["incoming_orders"], t["incoming_order_items"], t["shop_orders"], t["order_items"],
        t["products"], t["customers"], scratch_path(spark, "placed"), scratch_path(spark, "placing"),
        base={"shop_orders": [f"{root.rstrip('/')}/shop_orders.parquet"],
              "order_items": [f"{root.rstrip('/')}/order_items.parquet"]},
    )
    return run.verdicts


def stock_after_placement(products: DataFrame, items: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per products row: its stock before placement, the quantity accepted batches took, and the stock after.

    The accepted quantity is summed per product before the join, so a
    product's many lines never multiply its rows; a product no accepted line
    names keeps its stock, and a null stock stays null, as in the published
    products table.
    """
    ok = verdicts.where("accepted").select(B)
    taken = (
        items.join(by_key(ok), B, "left_semi")
        .groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("placed_quantity"))
    )
    dtype = products.schema["stock_qty"].dataType
    placed = F.coalesce(F.col("placed_quantity"), F.lit(0))
    return products.join(by_key(taken), "product_id", "left").select(
        "product_id",
        F.col("stock_qty").alias("stock_before"),
        placed.cast("bigint").alias("placed_quantity"),
        (F.col("stock_qty") - placed).cast(dtype).alias("stock_after"),
    )


def stock_after_placement_report(spark: SparkSession, root: str) -> DataFrame:
    """Place the incoming batches of ``root``; return each product's stock before and after."""
    t = {n: load_table(spark, root, n) for n in (
        "incoming_orders", "incoming_order_items", "shop_orders", "order_items", "products", "customers")}
    run = place_order_batches(
        spark, t["incoming_orders"], t["incoming_order_items"], t["shop_orders"], t["order_items"],
        t["products"], t["customers"], scratch_path(spark, "stock_placed"), scratch_path(spark, "stock_placing"),
        base={"shop_orders": [f"{root.rstrip('/')}/shop_orders.parquet"],
              "order_items": [f"{root.rstrip('/')}/order_items.parquet"]},
    )
    return stock_after_placement(t["products"], t["incoming_order_items"], run.verdicts)


def insert_order_batches(
    spark: SparkSession,
    orders: DataFrame,
    state_orders: DataFrame,
    customers: DataFrame,
    target_root: str,
    work_root: str,
    base: dict[str, list[str]] | None = None,
) -> BatchRun:
    """Append incoming order headers batch by batch, each batch only if all its orders pass.

    Only the header rules apply: a new order id (not stored, not taken by an
    earlier accepted batch, not repeated in the batch), a known customer, a
    date, an allowed status and a non-negative total.
    """
    decided = decide(spark, orders, None, state_orders, None, None, customers, work_root, lines=False)
    verdicts = materialize(decided.select(B, "accepted", "orders", "failed_rules"))
    version = _publish_name(spark, work_root)
    if not snapshots.is_committed(spark, target_root, version):
        ok = verdicts.where("accepted").select(B)
        new_orders = orders.join(by_key(ok), B, "left_semi").select(
            *[F.col(c) if c in orders.columns else F.lit(None).cast(SHOP_ORDERS.column(c).spark_type).alias(c)
              for c in state_orders.columns]
        )
        tables, appends = {"batch_verdicts": verdicts}, {}
        _add_rows(spark, target_root, "shop_orders", state_orders, new_orders, base, tables, appends)
        snapshots.commit(spark, target_root, tables=tables, appends=appends, base=base, version=version)
    return BatchRun(verdicts, version)


def checked_order_insert_report(spark: SparkSession, root: str) -> DataFrame:
    """Insert the incoming order headers of ``root`` batch by batch; return the verdict per batch."""
    run = insert_order_batches(
        spark, load_table(spark, root, "incoming_orders"), load_table(spark, root, "shop_orders"),
        load_table(spark, root, "customers"), scratch_path(spark, "inserted"), scratch_path(spark, "inserting"),
        base={"shop_orders": [f"{root.rstrip('/')}/shop_orders.parquet"]},
    )
    return run.verdicts
