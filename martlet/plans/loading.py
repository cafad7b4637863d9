"""Load the raw sales tables into typed tables, quarantining rows that break a rule.

Rules come from the table specs: required columns, text limits, value
rules, the status domain, the primary key, unique email and references.
Exact repeated rows count once.  A key held by differing rows fails all of
them, as does an email held by different customer ids.  References are
checked against the rows that were *loaded* from the parent, so the tables
are evaluated parents first: customers and products, then orders, then
order lines.

Every evaluated table is written once to the shared folder (each is read
by the next table's reference check, the writes and the summary), and all outputs are
published as one snapshot version: the four loaded tables, the quarantine
and the summary.  Nothing is replaced unless every table was written.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators.quality import email_holders, length_flags, null_flags, rule_flags
from martlet.session import materialize, scratch_path, shared_dir
from martlet.sources import snapshots
from martlet.sources.tables import load_table
from martlet.specs import CUSTOMERS, ORDER_ITEMS, PRODUCTS, SHOP_ORDERS, TableSpec

NOT_LOADED = {"shop_orders": ["ingested_at"]}


@dataclass
class LoadRun:
    version: str
    summary: DataFrame


def loaded_columns(spec: TableSpec) -> list[str]:
    return [c for c in spec.names if c not in NOT_LOADED.get(spec.name, [])]


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def evaluate(raw: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows of ``raw`` with ``_copies`` and ``_rules``, the names of all rules they break.

    ``parents`` maps a referenced table name to its loaded rows.
    """
    cols = loaded_columns(spec)
    typed = raw.select(*[F.col(c).cast(spec.column(c).spark_type).alias(c) for c in cols])
    rows = typed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))

    key_counts = rows.groupBy(spec.key).agg(F.count(F.lit(1)).alias("_key_rows"))
    rows = rows.join(key_counts, spec.key, "left")
    flags: list[tuple[str, Column]] = [
        ("primary_key", F.coalesce(F.col("_key_rows") > 1, F.lit(False))),
        ("not_null", _any([c for _, c in null_flags(spec)])),
        ("length", _any([c for _, c in length_flags(spec)])),
    ]
    flags += rule_flags(spec)
    for u in spec.unique:
        holders = email_holders(rows, u, spec.key).select(u, F.col("_ids").alias(f"_{u}_ids"))
        rows = rows.join(holders, u, "left")
        flags.append((f"unique_{u}", F.coalesce(F.col(f"_{u}_ids") > 1, F.lit(False))))
    for ref in spec.references:
        marker = f"_{ref.name}_hit"
        keys = parents[ref.parent].select(F.col(ref.parent_column).alias(ref.column)).distinct()
        rows = rows.join(keys.withColumn(marker, F.lit(True)), ref.column, "left")
        flags.append((ref.name, F.col(ref.column).isNotNull() & F.col(marker).isNull()))
    rules = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in flags]))
    return rows.select(*cols, "_copies", rules.alias("_rules"))


def loaded(evaluated: DataFrame) -> DataFrame:
    return evaluated.where(F.size("_rules") == 0)


def summary(name: str, evaluated: DataFrame) -> DataFrame:
    ok = F.size("_rules") == 0
    return evaluated.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.count_if(ok).cast("bigint").alias("rows_loaded"),
        F.coalesce(F.sum(F.when(ok, F.col("_copies") - 1)), F.lit(0)).cast("bigint").alias("repeats_dropped"),
        F.coalesce(F.sum(F.when(~ok, F.col("_copies"))), F.lit(0)).cast("bigint").alias("rows_quarantined"),
    ).select(F.lit(name).alias("table_name"), "*")


def load_sales_tables(spark: SparkSession, raw: dict[str, DataFrame], target_root: str) -> LoadRun:
    """Evaluate, write and publish the four tables; returns the version and the per-table summary."""
    shared_dir(spark)
    evaluated: dict[str, DataFrame] = {}
    ok: dict[str, DataFrame] = {}
    for spec in (CUSTOMERS, PRODUCTS, SHOP_ORDERS, ORDER_ITEMS):
        ev = materialize(evaluate(raw[spec.name], spec, ok))
        evaluated[spec.name] = ev
        ok[spec.name] = loaded(ev).select(*loaded_columns(spec))
    quarantine = reduce(
        lambda a, b: a.unionByName(b),
        [
            ev.where(F.size("_rules") > 0).select(
                F.lit(name).alias("table_name"),
                F.col("_rules").alias("rules"),
                F.col("_copies").alias("copies"),
                F.to_json(F.struct(*[c for c in ev.columns if not c.startswith("_")])).alias("row"),
            )
            for name, ev in evaluated.items()
        ],
    )
    counts = reduce(lambda a, b: a.unionByName(b), [summary(n, ev) for n, ev in evaluated.items()])
    tables: dict[str, object] = dict(ok)
    tables["quarantine"] = quarantine
    tables["load_summary"] = counts.coalesce(1)
    version = snapshots.commit(spark, target_root, tables)
    return LoadRun(version, snapshots.read_table(spark, target_root, "load_summary", version))


def load_sales_tables_report(spark: SparkSession, root: str) -> DataFrame:
    """Load the raw tables in ``root`` into a fresh snapshot folder and return the summary."""
    raw = {t: load_table(spark, root, t) for t in ("customers", "products", "shop_orders", "order_items")}
    return load_sales_tables(spark, raw, scratch_path(spark, "sales-load")).summary


def _load_sql() -> str:
    ctes, sums = [], []
    for spec in (CUSTOMERS, PRODUCTS, SHOP_ORDERS, ORDER_ITEMS):
        t, key = spec.name, spec.key
        cols = ", ".join(loaded_columns(spec))
        ctes.append(f"{t}_d AS (SELECT {cols}, count(*) AS copies FROM {t} GROUP BY {cols})")
        ctes.append(f"{t}_k AS (SELECT {key}, count(*) AS n FROM {t}_d GROUP BY {key})")
        joins = [f"LEFT JOIN {t}_k k ON d.{key} = k.{key}"]
        bad = ["coalesce(k.n > 1, false)"]
        bad += [f"d.{c} IS NULL" for c in spec.required]
        bad += [f"coalesce(length(d.{c}) > {n}, false)" for c, n in spec.text_limits]
        bad += [f"coalesce(NOT ({r.sql.format(c='d.' + r.column)}), false)" for r in spec.rules]
        for u in spec.unique:
            ctes.append(f"{t}_u AS (SELECT {u}, count(DISTINCT {key}) AS ids FROM {t}_d "
                        f"WHERE {u} IS NOT NULL GROUP BY {u})")
            joins.append(f"LEFT JOIN {t}_u u ON d.{u} = u.{u}")
            bad.append("coalesce(u.ids > 1, false)")
        for r in spec.references:
            bad.append(f"(d.{r.column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {r.parent}_e p "
                       f"WHERE NOT p.bad AND p.{r.parent_column} = d.{r.column}))")
        ctes.append(f"{t}_e AS (SELECT d.*, ({' OR '.join(bad)}) AS bad FROM {t}_d d {' '.join(joins)})")
        sums.append(
            f"SELECT '{t}' AS table_name, CAST(sum(copies) AS BIGINT) AS rows_read, "
            f"count(*) FILTER (WHERE NOT bad) AS rows_loaded, "
            f"CAST(coalesce(sum(copies - 1) FILTER (WHERE NOT bad), 0) AS BIGINT) AS repeats_dropped, "
            f"CAST(coalesce(sum(copies) FILTER (WHERE bad), 0) AS BIGINT) AS rows_quarantined FROM {t}_e"
        )
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(sums)


LOAD_SALES_TABLES_SQL = _load_sql()
