"""Distributed building blocks against direct computations on small inputs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlet.operators.batches import exclusive_running_sum
from martlet.operators.ordering import rank_within, with_position
from martlet.operators import quantiles
from martlet.operators.quantiles import exact_quantiles, long_values
from martlet.sources import snapshots


@pytest.mark.parametrize("block", [2, 4, 1024])
def test_running_sum_matches_direct_prefix(spark, block):
    rng = random.Random(5)
    rows = []
    for key in range(4):
        # key 0 is hot: many rows, so several block levels are used
        orders = rng.sample(range(0, 300), 150 if key == 0 else 10)
        rows += [(key, o, rng.randint(-3, 9), rng.randint(0, 2)) for o in orders]
    df = spark.createDataFrame(rows, "k long, o long, a long, b long")
    got = {(r.k, r.o): (r.a_before, r.b_before) for r in exclusive_running_sum(df, "k", "o", ["a", "b"], block).collect()}
    for k, o, _, _ in rows:
        want_a = sum(a for kk, oo, a, _ in rows if kk == k and oo < o)
        want_b = sum(b for kk, oo, _, b in rows if kk == k and oo < o)
        assert got[(k, o)] == (want_a, want_b)


def test_running_sum_of_nothing(spark):
    df = spark.createDataFrame([], "k long, o long, a long")
    assert exclusive_running_sum(df, "k", "o", ["a"]).count() == 0


@pytest.mark.parametrize("values", [
    [1.0, 2.0, 3.0, 10.0],
    [5.0],
    [2.0, 2.0, 2.0, 7.0, 7.0],
    [float(x) for x in np.random.default_rng(3).integers(0, 50, 3000)],
])
def test_exact_quantiles_match_linear_interpolation(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {r.p: r.quantile for r in exact_quantiles(long_values(df, ["x"]), probs, accuracy=100).collect()}
    for p in probs:
        assert got[p] == pytest.approx(float(np.quantile(values, p)), rel=1e-12, abs=1e-12)


def test_positions_are_consecutive(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") % 97).alias("v"), "id")
    out = with_position(df, [F.col("v").desc(), F.col("id")]).collect()
    assert [r.position for r in out] == list(range(1, 5001))
    assert [(r.v, r.id) for r in out] == sorted(((r.v, r.id) for r in out), key=lambda t: (-t[0], t[1]))


def test_snapshots_replace_append_and_carry(spark, tmp_root):
    a = spark.createDataFrame([(1,), (2,)], "x long")
    b = spark.createDataFrame([(3,)], "x long")
    v1 = snapshots.commit(spark, tmp_root, {"t": a, "u": a})
    v2 = snapshots.commit(spark, tmp_root, appends={"t": b})
    assert snapshots.committed_versions(spark, tmp_root) == [v1, v2]
    assert sorted(r.x for r in snapshots.read_table(spark, tmp_root, "t").collect()) == [1, 2, 3]
    assert sorted(r.x for r in snapshots.read_table(spark, tmp_root, "t", v1).collect()) == [1, 2]
    assert sorted(r.x for r in snapshots.read_table(spark, tmp_root, "u").collect()) == [1, 2]
    v3 = snapshots.commit(spark, tmp_root, {"t": b})
    assert [r.x for r in snapshots.read_table(spark, tmp_root, "t", v3).collect()] == [3]


def test_failed_write_publishes_nothing(spark, tmp_root):
    good = spark.createDataFrame([(1,)], "x long")
    v1 = snapshots.commit(spark, tmp_root, {"t": good})

    def broken(path):
        good.write.parquet(path)
        raise RuntimeError("disk full")

    with pytest.raises(RuntimeError):
        snapshots.commit(spark, tmp_root, {"t": broken})
    assert snapshots.latest_version(spark, tmp_root) == v1
    assert [r.x for r in snapshots.read_table(spark, tmp_root, "t").collect()] == [1]


def test_exact_quantiles_with_a_dominant_value(spark):
    values = [0.0] * 4000 + [float(x) for x in range(1, 2001)] + [7.5] * 3
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(5)
    probs = [0.1, 0.25, 0.5, 0.6, 0.75, 0.99]
    got = {r.p: r.quantile for r in exact_quantiles(long_values(df, ["x"]), probs).collect()}
    for p in probs:
        assert got[p] == pytest.approx(float(np.quantile(values, p)), rel=1e-12, abs=1e-12)


@pytest.mark.parametrize("accuracy", [10, 100_000])
def test_no_task_sorts_more_values_than_allowed(spark, monkeypatch, accuracy):
    """A sketch of low accuracy misses its ranks; brackets must narrow all the same."""
    rng, sorted_sizes = np.random.default_rng(3), []
    columns = {"x": rng.normal(size=4_000), "y": rng.integers(0, 9, 4_000).astype(float), "z": np.repeat([5.0, -1.0], 2_000), "one": np.array([7.0])}
    table = spark.createDataFrame([(c, v) for c, held in columns.items() for v in held.tolist()], "column_name string, value double")
    sort = quantiles._ranked

    def watched(values, wanted):
        sorted_sizes.extend(b.size for b in wanted.values())
        return sort(values, wanted)

    monkeypatch.setattr(quantiles, "_ranked", watched)
    for r in exact_quantiles(table, [0.0, 0.25, 0.5, 1.0], accuracy, ranked=50).collect():
        assert r.quantile == pytest.approx(float(np.quantile(columns[r.column_name], r.p)), rel=1e-12, abs=1e-12)
    assert sorted_sizes and max(sorted_sizes) <= 50


def test_ranks_within_a_hot_group_need_no_window_over_it(spark):
    rng = np.random.default_rng(7)
    groups = ["hot"] * 900 + ["a", "b", None] * 30
    rows = [(g, None if v == 0 else int(v), i) for i, (g, v) in enumerate(zip(groups, rng.integers(0, 40, len(groups)).tolist(), strict=True))]
    ranked = rank_within(spark.createDataFrame(rows, "kind string, size bigint, id bigint").repartition(4), "kind", "size")
    order = {i: (g, -v if v is not None else 1) for g, v, i in rows}
    for r in ranked.collect():
        own = order[r["id"]]
        assert r["rank"] == 1 + sum(g == own[0] and v < own[1] for g, v in order.values())
    assert ranked.count() == len(rows)
    assert "windowspecdefinition(kind" not in ranked._jdf.queryExecution().toString()
