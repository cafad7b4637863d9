"""Two-pass duplicates: equal to one grouped pass, without shuffling rows that have no copy."""

from __future__ import annotations

from collections import Counter

import pytest

from martlet.operators import duplicates

NAN = float("nan")
SCHEMA = "a string, b string, x double"
# The hash skips nulls, so ("k", None) and (None, "k") share it without being equal.
ROWS = [("k", None, 1.0), (None, "k", 1.0), ("k", None, 1.0), ("n", "n", NAN), ("n", "n", NAN), ("z", "z", 0.0),
        ("z", "z", -0.0), (None, None, None), (None, None, None), (None, None, None), ("", None, None), ("one", "row", 2.0)]


def keys(rows):
    return Counter(repr(tuple(0.0 if v == 0 else v for v in r)) for r in rows)


@pytest.mark.parametrize("rows", [ROWS, ROWS[-1:], []])
def test_equals_a_count_of_all_rows(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    expected = keys(rows)
    assert keys(duplicates.distinct_rows(df).collect()) == Counter(expected.keys())
    assert tuple(duplicates.duplicate_count(df).first()) == (len(rows), len(rows) - len(expected))


def test_rows_without_a_copy_are_not_shuffled(spark, tmp_root):
    rows = [(f"text {k} " * 50, "b", float(k)) for k in range(2000)]
    spark.createDataFrame(rows + rows[:3], SCHEMA).write.parquet(f"{tmp_root}/t")
    distinct = duplicates.distinct_rows(spark.read.parquet(f"{tmp_root}/t"))
    plan = distinct._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    # The only shuffle of rows comes after the copies were picked; the branch of single rows has none.
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") > plan.index("LeftAnti")
    assert distinct.count() == 2000
