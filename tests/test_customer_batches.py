"""Customer update batches against a one-batch-at-a-time reference run."""

from __future__ import annotations

import datetime as dt
import os
import random

import pandas as pd
import pytest

import sequential
from martlet.plans import customer_batches
from martlet.sources import snapshots
from martlet.sources.tables import load_table


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_customer_batches_match_sequential(spark, which, request, tmp_root):
    root = request.getfixturevalue(which)
    updates = load_table(spark, root, "customer_updates")
    customers = load_table(spark, root, "customers")
    run = customer_batches.apply_customer_batches(spark, updates, customers, f"{tmp_root}/out", f"{tmp_root}/work")
    assert run.verdicts.columns == ["batch_id", "accepted", "rows", "new_customers", "changed_customers"]
    got = sorted(tuple(r) for r in run.verdicts.collect())
    expected, final = sequential.customer_batches(
        pd.read_parquet(os.path.join(root, "customer_updates.parquet")),
        pd.read_parquet(os.path.join(root, "customers.parquet")),
    )
    assert got == sorted(expected)
    got_final = {_norm(tuple(r)) for r in run.customers.collect()}
    assert got_final == {_norm(r) for r in final}


COLUMNS = ["customer_id", "first_name", "last_name", "email", "city", "state", "join_date", "is_premium"]


def _run(spark, updates, stored, folder):
    """Verdicts, final customers and the number of rounds, for rows of (batch, customer, email) and (customer, email)."""
    def row(customer, email):
        return customer, "A", "B", email, "C", "D", dt.date(2024, 1, 1), None

    kinds = "customer_id bigint, first_name string, last_name string, email string, city string, state string, join_date date, is_premium boolean"
    new = [(batch, *row(customer, email)) for batch, customer, email in updates]
    old = [row(*s) for s in stored]
    run = customer_batches.apply_customer_batches(
        spark, spark.createDataFrame(new, f"batch_id bigint, {kinds}"), spark.createDataFrame(old, kinds), f"{folder}/out", f"{folder}/work")
    frames = pd.DataFrame(new, columns=["batch_id", *COLUMNS]), pd.DataFrame(old, columns=COLUMNS)
    return run, sequential.customer_batches(*frames), len(snapshots.committed_versions(spark, f"{folder}/work"))


@pytest.mark.parametrize("seed", range(3))
def test_crowded_emails_match_sequential(spark, tmp_root, seed):
    rng = random.Random(seed)
    updates = [(rng.randint(1, 60), rng.randint(1, 12), f"e{rng.randint(1, 9)}") for _ in range(90)]
    stored = [(k, f"e{rng.randint(1, 9)}") for k in (1, 2, 3, 3, 4)]
    run, (verdicts, final), _ = _run(spark, updates, stored, tmp_root)
    assert sorted(tuple(r) for r in run.verdicts.collect()) == sorted(verdicts)
    assert {_norm(tuple(r)) for r in run.customers.collect()} == {_norm(r) for r in final}


def test_an_email_that_many_batches_want_takes_few_rounds(spark, tmp_root):
    updates = [(batch, 100 + batch, "wanted") for batch in range(1, 81)]
    run, (verdicts, _), rounds = _run(spark, updates, [(1, "other")], tmp_root)
    assert sorted(tuple(r) for r in run.verdicts.collect()) == sorted(verdicts)
    assert run.verdicts.where("accepted").count() == 1 and rounds <= 4


def _norm(row):
    out = []
    for v in row:
        if v is None or (not isinstance(v, str) and pd.isna(v)):
            out.append(None)
        elif hasattr(v, "item"):
            out.append(v.item())
        else:
            out.append(v)
    return tuple(out)
