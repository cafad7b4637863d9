"""Data-quality checks derived from a ``TableSpec``.

A database rejects a bad row on insert; here each rule is a set-based job
over a whole table or batch that returns the offending rows or counts,
labelled with the rule they break.  A value rule fails only where the value
is present (a CHECK on NULL passes); uniqueness and references ignore nulls;
only the not-null rule reports gaps.

Key and uniqueness rules are grouped aggregates (partial aggregation
collapses a hot key before the shuffle), and references are anti joins
against the parent's distinct keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.operators.joins import without_match
from martlet.specs import ORDER_STATUSES, TableSpec


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _names_where(flags: list[tuple[str, Column]]) -> Column:
    """Array of the names whose condition is true (null conditions count as false)."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in flags]))


# --- per-row conditions ----------------------------------------------------------------------


def null_flags(spec: TableSpec) -> list[tuple[str, Column]]:
    return [(c, F.col(c).isNull()) for c in spec.required]


def length_flags(spec: TableSpec) -> list[tuple[str, Column]]:
    return [(c, F.length(F.col(c)) > F.lit(n)) for c, n in spec.text_limits]


def rule_flags(spec: TableSpec, names: list[str] | None = None) -> list[tuple[str, Column]]:
    """``(rule, fails)`` for value rules: present and breaking the condition."""
    return [
        (r.name, F.col(r.column).isNotNull() & ~r.passes(F.col(r.column)))
        for r in spec.rules
        if names is None or r.name in names
    ]


# --- checks returning offending keys --------------------------------------------------------


def primary_key_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Key values on more than one row (exact repeats count) or null: ``table_name, key_value, occurrences``."""
    k = spec.key
    return (
        df.groupBy(k)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where((F.col("occurrences") > 1) | F.col(k).isNull())
        .select(F.lit(spec.name).alias("table_name"), F.col(k).alias("key_value"), "occurrences")
    )


def not_null_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``table_name, column_name, key_value, rows`` for required columns holding nulls."""
    flags = null_flags(spec)
    any_null = reduce(lambda a, b: a | b, [c for _, c in flags])
    return (
        df.where(any_null)
        .select(F.col(spec.key).alias("key_value"), F.explode(_names_where(flags)).alias("column_name"))
        .groupBy("column_name", "key_value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(spec.name).alias("table_name"), "column_name", "key_value", "rows")
    )


def value_rule_violations(df: DataFrame, spec: TableSpec, names: list[str] | None = None) -> DataFrame:
    """``table_name, rule, key_value, rows`` for rows breaking the table's value rules."""
    flags = rule_flags(spec, names)
    if not flags:
        return None
    any_fail = reduce(lambda a, b: a | b, [c for _, c in flags])
    return (
        df.where(any_fail)
        .select(F.col(spec.key).alias("key_value"), F.explode(_names_where(flags)).alias("rule"))
        .groupBy("rule", "key_value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(spec.name).alias("table_name"), "rule", "key_value", "rows")
    )


def domain_violations(df: DataFrame, column: str = "status", allowed: tuple[str, ...] = ORDER_STATUSES) -> DataFrame:
    """Rows whose present value is not exactly one of ``allowed``."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-null reference matches no parent row."""
    return without_match(child.where(F.col(column).isNotNull()), column, parent, parent_column)


def foreign_key_violations(tables: dict[str, DataFrame], spec: TableSpec) -> list[DataFrame]:
    """``reference, child_key, missing_value`` for each reference of ``spec``."""
    child = tables[spec.name]
    out = []
    for ref in spec.references:
        bad = orphans(child, ref.column, tables[ref.parent], ref.parent_column)
        out.append(bad.select(
            F.lit(f"{spec.name}.{ref.column}").alias("reference"),
            F.col(spec.key).alias("child_key"),
            F.col(ref.column).alias("missing_value"),
        ))
    return out


def type_bound_violations(df: DataFrame, spec: TableSpec) -> DataFrame | None:
    """Distinct ``table_name, key_value, column_name, value, length`` of text over its limit."""
    parts = [
        df.where(F.length(F.col(c)) > F.lit(n)).select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.key).alias("key_value"),
            F.lit(c).alias("column_name"),
            F.col(c).alias("value"),
            F.length(F.col(c)).cast("int").alias("length"),
        )
        for c, n in spec.text_limits
    ]
    return union_all(parts).distinct() if parts else None


def email_holders(df: DataFrame, email: str = "email", key: str = "customer_id") -> DataFrame:
    """Per email: how many distinct ids hold it and the smallest and largest of them."""
    return (
        df.where(F.col(email).isNotNull())
        .select(email, key)
        .distinct()
        .groupBy(email)
        .agg(F.count(F.lit(1)).alias("_ids"), F.min(key).alias("_min_id"), F.max(key).alias("_max_id"))
    )


def held_by_other(holders: DataFrame, key: str = "customer_id") -> Column:
    """For a row joined to ``email_holders``: some other id holds the same email."""
    return F.coalesce(
        (F.col("_ids") > 1) | (F.col("_min_id") != F.col(key)), F.lit(False)
    )


def unique_violations(batch: DataFrame, existing: DataFrame, group: str = "batch_id",
                      email: str = "email", key: str = "customer_id") -> DataFrame:
    """Distinct ``(group, key, email)`` whose email another id holds, stored or in the same group.

    ``clash`` is ``stored``, ``batch`` or ``both``.  Emails compare exactly and
    null emails never clash.  Both sides are aggregated per email before the
    join, so no pairs of rows sharing an email are formed.
    """
    rows = batch.where(F.col(email).isNotNull()).select(group, key, email).distinct()
    # Only stored rows with an email of the batch are shuffled, however large the table is.
    stored = email_holders(existing.join(rows.select(email), email, "left_semi"), email, key)
    in_batch = (
        rows.groupBy(group, email)
        .agg(F.count(F.lit(1)).alias("_b_ids"), F.min(key).alias("_b_min"))
    )
    j = rows.join(stored, email, "left").join(in_batch, [group, email], "left")
    stored_clash = held_by_other(stored, key)
    batch_clash = (F.col("_b_ids") > 1) | (F.col("_b_min") != F.col(key))
    return j.where(stored_clash | batch_clash).select(
        group, key, email,
        F.when(stored_clash & batch_clash, "both").when(stored_clash, "stored").otherwise("batch").alias("clash"),
    )


# --- whole-table consistency report ---------------------------------------------------------


def rule_counts(tables: dict[str, DataFrame], spec: TableSpec) -> DataFrame:
    """Violating raw rows per rule of one table, zero counts included: ``table_name, rule, violations``."""
    df = tables[spec.name]
    counts: list[tuple[str, Column]] = []
    nulls = [c for _, c in null_flags(spec)]
    counts.append(("not_null", F.count_if(reduce(lambda a, b: a | b, nulls))))
    lengths = [c for _, c in length_flags(spec)]
    if lengths:
        counts.append(("length", F.count_if(reduce(lambda a, b: a | b, lengths))))
    for name, cond in rule_flags(spec):
        counts.append((name, F.count_if(cond)))
    row_rules = df.agg(*[c.alias(n) for n, c in counts])
    stacked = row_rules.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("bigint").alias("violations"))
                           for n, _ in counts]))
    )
    keyed = (
        df.where(F.col(spec.key).isNotNull())
        .groupBy(spec.key).agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint").alias("violations"))
        .select(F.lit("primary_key").alias("rule"), "violations")
    )
    parts = [keyed, stacked]
    for u in spec.unique:
        per = (
            df.where(F.col(u).isNotNull())
            .groupBy(u)
            .agg(F.count(F.lit(1)).alias("_rows"), F.count_distinct(spec.key).alias("_ids"))
        )
        parts.append(per.agg(
            F.coalesce(F.sum(F.when(F.col("_ids") > 1, F.col("_rows"))), F.lit(0)).cast("bigint").alias("violations")
        ).select(F.lit(f"unique_{u}").alias("rule"), "violations"))
    for ref in spec.references:
        parts.append(
            orphans(df, ref.column, tables[ref.parent], ref.parent_column)
            .agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
            .select(F.lit(ref.name).alias("rule"), "violations")
        )
    return union_all(parts).select(F.lit(spec.name).alias("table_name"), "rule", "violations")


def type_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Values that do not fit their declared column type: ``column_name, value, problem``.

    Works on raw input of any type (text from a file, wider numbers): a
    value breaks its type when it is present but a safe cast to the declared
    type yields null (a decimal with too many digits, text that is no date or
    number), or when text is longer than the declared limit.  Nothing is cast
    with a failing cast, so bad input is reported instead of raising.
    """
    parts = []
    for c in spec.columns:
        if c.name not in df.columns:
            continue
        v = F.col(c.name)
        target = c.spark_type.simpleString()
        bad_cast = v.isNotNull() & F.expr(f"try_cast(`{c.name}` AS {target})").isNull()
        parts.append(df.where(bad_cast).select(
            F.lit(c.name).alias("column_name"), v.cast("string").alias("value"), F.lit("type").alias("problem")))
        if c.max_length is not None:
            parts.append(df.where(F.length(v.cast("string")) > F.lit(c.max_length)).select(
                F.lit(c.name).alias("column_name"), v.cast("string").alias("value"), F.lit("length").alias("problem")))
    return union_all(parts)
