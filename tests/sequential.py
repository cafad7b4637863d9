"""Brute-force, one-batch-at-a-time versions of the batch jobs, for comparison.

They follow the rules literally with pandas and Python sets, so they are
only suitable for small test tables.
"""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd

STATUSES = {"Pending", "Shipped", "Delivered", "Cancelled"}


def _null(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NA or v is pd.NaT


def _stocks(products: pd.DataFrame) -> dict:
    out = {}
    for pid, g in products.groupby("product_id", dropna=True):
        vals = list(g["stock_qty"])
        if any(_null(v) for v in vals) or len(set(vals)) != 1:
            out[pid] = None
        else:
            out[pid] = int(vals[0])
    return out


def place_orders(inc_orders, inc_items, shop_orders, order_items, products, customers):
    """Verdict rows ``(batch_id, accepted, orders, lines, units, failed_rules)``."""
    order_ids = {v for v in shop_orders["order_id"] if not _null(v)}
    item_ids = {v for v in order_items["item_id"] if not _null(v)}
    known_customers = {v for v in customers["customer_id"] if not _null(v)}
    known_products = {v for v in products["product_id"] if not _null(v)}
    stock = _stocks(products)
    batches = sorted(set(inc_orders["batch_id"]) | set(inc_items["batch_id"]))
    by_o = dict(tuple(inc_orders.groupby("batch_id")))
    by_i = dict(tuple(inc_items.groupby("batch_id")))
    out = []
    for b in batches:
        o = by_o.get(b, inc_orders.iloc[0:0])
        i = by_i.get(b, inc_items.iloc[0:0])
        rules = set()
        counts = o["order_id"].value_counts(dropna=True)
        for r in o.itertuples(index=False):
            if _null(r.order_id) or r.order_id in order_ids or counts.get(r.order_id, 0) > 1:
                rules.add("order_id")
            if _null(r.customer_id) or r.customer_id not in known_customers:
                rules.add("customer_ref")
            if _null(r.status) or r.status not in STATUSES:
                rules.add("status")
            if _null(r.order_date):
                rules.add("order_date")
            if _null(r.total_amount) or r.total_amount < 0:
                rules.add("total")
        own = {v for v in o["order_id"] if not _null(v)}
        icounts = i["item_id"].value_counts(dropna=True)
        demand: dict = {}
        for r in i.itertuples(index=False):
            if _null(r.item_id) or r.item_id in item_ids or icounts.get(r.item_id, 0) > 1:
                rules.add("item_id")
            if _null(r.order_id) or (r.order_id not in own and r.order_id not in order_ids):
                rules.add("order_ref")
            if _null(r.product_id) or r.product_id not in known_products:
                rules.add("product_ref")
            else:
                demand[r.product_id] = demand.get(r.product_id, 0) + int(r.quantity)
            if _null(r.quantity) or r.quantity <= 0:
                rules.add("quantity")
            if _null(r.unit_price) or r.unit_price <= 0:
                rules.add("positive_price")
            if not _null(r.discount_pct) and not (Decimal(0) <= r.discount_pct <= Decimal(100)):
                rules.add("discount")
        for pid, q in demand.items():
            if stock.get(pid) is None or stock[pid] - q < 0:
                rules.add("stock")
        accepted = not rules
        if accepted:
            order_ids |= own
            item_ids |= {v for v in i["item_id"] if not _null(v)}
            for pid, q in demand.items():
                stock[pid] -= q
        units = int(sum(int(q) for q in i["quantity"] if not _null(q)))
        out.append((int(b), accepted, len(o), len(i), units, sorted(rules)))
    return out


def insert_orders(inc_orders, shop_orders, customers):
    """Verdict rows ``(batch_id, accepted, orders, failed_rules)`` for header-only batches."""
    taken = {v for v in shop_orders["order_id"] if not _null(v)}
    known = {v for v in customers["customer_id"] if not _null(v)}
    out = []
    for b, o in sorted(inc_orders.groupby("batch_id"), key=lambda kv: kv[0]):
        rules = set()
        counts = o["order_id"].value_counts(dropna=True)
        for r in o.itertuples(index=False):
            if _null(r.order_id) or r.order_id in taken or counts.get(r.order_id, 0) > 1:
                rules.add("order_id")
            if _null(r.customer_id) or r.customer_id not in known:
                rules.add("customer_ref")
            if _null(r.order_date):
                rules.add("order_date")
            if _null(r.status) or r.status not in STATUSES:
                rules.add("status")
            if _null(r.total_amount) or r.total_amount < 0:
                rules.add("total")
        accepted = not rules
        if accepted:
            taken |= {v for v in o["order_id"] if not _null(v)}
        out.append((int(b), accepted, len(o), sorted(rules)))
    return out


CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "email", "city", "state", "join_date", "is_premium"]
LIMITS = {"first_name": 50, "last_name": 50, "city": 50, "state": 50, "email": 100}


def customer_batches(updates: pd.DataFrame, customers: pd.DataFrame):
    """Verdict rows ``(batch_id, accepted, rows, new_customers, changed_customers)`` and the final rows."""
    state: dict = {}
    for r in customers[CUSTOMER_COLUMNS].drop_duplicates().itertuples(index=False):
        state.setdefault(r.customer_id, set()).add(tuple(r))
    out = []
    for b, g in sorted(updates.groupby("batch_id"), key=lambda kv: kv[0]):
        rows = {tuple(r) for r in g[CUSTOMER_COLUMNS].itertuples(index=False)}
        ok = True
        ids = {}
        for r in rows:
            rec = dict(zip(CUSTOMER_COLUMNS, r))
            if any(_null(rec[c]) for c in ["first_name", "last_name", "email", "city", "state", "join_date"]):
                ok = False
            if any(not _null(rec[c]) and len(rec[c]) > n for c, n in LIMITS.items()):
                ok = False
            ids.setdefault(rec["customer_id"], set()).add(r)
        if any(len(v) > 1 for v in ids.values()):
            ok = False
        holders: dict = {}
        for cid, recs in state.items():
            for r in recs:
                holders.setdefault(r[3], set()).add(cid)
        batch_holders: dict = {}
        for r in rows:
            if not _null(r[3]):
                batch_holders.setdefault(r[3], set()).add(r[0])
        for r in rows:
            e = r[3]
            if _null(e):
                continue
            if holders.get(e, set()) - {r[0]} or batch_holders.get(e, set()) - {r[0]}:
                ok = False
        new = sum(1 for cid in ids if cid not in state)
        changed = len(ids) - new
        if ok:
            for cid, recs in ids.items():
                state[cid] = set(recs)
        out.append((int(b), ok, len(rows), new, changed))
    final = [r for recs in state.values() for r in recs]
    return out, final
