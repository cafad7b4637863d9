"""Tables along a curve: which files a filter on one column must read, and that every row comes back."""

from __future__ import annotations

import glob
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from martlet.plans.change_jobs import partitioned_customer_layout
from martlet.sources import snapshots
from martlet.sources.curves import write_along_curve
from martlet.specs import CUSTOMERS


def share_read(paths: list[str], column: str, value: str) -> float:
    """Share of the files whose statistics don't rule out ``value`` in ``column``."""
    needed = 0
    for path in paths:
        groups = pq.ParquetFile(path).metadata
        place = groups.schema.names.index(column)
        found = [groups.row_group(g).column(place).statistics for g in range(groups.num_row_groups)]
        needed += any(s.has_min_max and s.min <= value <= s.max for s in found)
    return needed / len(paths)


def test_filters_on_either_column_read_few_files(spark, tmp_root):
    rng = np.random.default_rng(1)
    state, city = rng.integers(0, 40, 20_000) ** 2 // 40, rng.integers(0, 300, 20_000)
    rows = spark.createDataFrame([(i, f"s{s:02}", f"c{c:03}") for i, (s, c) in enumerate(zip(state.tolist(), city.tolist(), strict=True))],
                                 "id bigint, state string, city string")
    version = write_along_curve(spark, rows, "places", tmp_root, ["state", "city"], ["id"])
    files = glob.glob(f"{snapshots.table_paths(spark, tmp_root, version, 'places')[0]}/*.parquet")
    assert len(files) > 50
    assert max(share_read(files, "state", f"s{s:02}") for s in set(state.tolist())) < 1 / 3
    assert max(share_read(files, "city", f"c{c:03}") for c in range(300)) < 1 / 3
    assert snapshots.read_table(spark, tmp_root, "places", version).where("city = 'c007'").count() == (city == 7).sum()


def test_customers_are_found_by_state_or_city_in_few_files(spark, sf001):
    laid = partitioned_customer_layout(spark, sf001)
    files = [f.removeprefix("file://") for f in laid.inputFiles()]
    for column in ("state", "city"):
        values = Counter(r[0] for r in laid.select(column).collect() if r[0])
        assert max(share_read(files, column, v) for v in values) < 1 / 3
    plan = laid.where("city = 'Momo'")._jdf.queryExecution().toString()
    assert "EqualTo(city,Momo)" in plan


@pytest.mark.parametrize("files", [None, 1, 3])
def test_odd_values_stay_apart(spark, tmp_root, files):
    states = [None, "", " ", "north", "North", "North ", "a/b=c%", "North", None]
    rows = spark.createDataFrame([(i % 8, "A", "B", None, None if i % 2 else "", s, None, None) for i, s in enumerate(states)], CUSTOMERS.schema)
    for table in (rows, rows.limit(0)):
        version = write_along_curve(spark, table, "customers", tmp_root, ["state", "city"], files=files)
        found = snapshots.read_table(spark, tmp_root, "customers", version, schema=CUSTOMERS.schema)
        assert Counter(map(tuple, found.collect())) == Counter(map(tuple, table.collect()))
