"""Table constraints checked as jobs that count violating rows.

Plain Parquet tables enforce nothing, so keys, not-null columns, foreign keys
and check rules are verified before a load and reported as (rule, count)
rows. Counts of one table come from a single aggregation; each foreign key
is one anti join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _rows(spark, table: str, counts: DataFrame, rules: Sequence[str]) -> DataFrame:
    return counts.unpivot([], list(rules), "rule", "violations").select(
        F.lit(table).alias("table_name"), "rule", F.col("violations").cast("long")
    )


def table_violations(
    df: DataFrame,
    table: str,
    key: str,
    not_null: Sequence[str],
    unique: Sequence[str] = (),
    checks: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Primary key (null keys plus surplus rows per key), not-null (rows with
    a null in ``not_null``), unique (surplus rows per value) and check rules
    (rows where the condition is true) of one table, in one aggregation."""
    checks = dict(checks or {})
    any_null = F.lit(False)
    for c in not_null:
        any_null = any_null | F.col(c).isNull()
    aggs = [
        (F.count_if(F.col(key).isNull()) + F.count(F.col(key)) - F.count_distinct(F.col(key))).alias("primary_key"),
        F.count_if(any_null).alias("not_null"),
    ]
    rules = ["primary_key", "not_null"]
    for u in unique:
        aggs.append((F.count(F.col(u)) - F.count_distinct(F.col(u))).alias("unique"))
        rules.append("unique")
    for name, cond in checks.items():
        aggs.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(name))
        rules.append(name)
    return _rows(df.sparkSession, table, df.agg(*aggs), rules)


def foreign_key_violations(df: DataFrame, table: str, rule: str, col: str, dim: DataFrame, dim_col: str) -> DataFrame:
    """Rows whose ``col`` is null or absent from ``dim.dim_col``."""
    keys = dim.select(F.col(dim_col).alias("__ref")).where(F.col("__ref").isNotNull()).distinct()
    missing = df.select(col).join(keys, F.col(col) == F.col("__ref"), "left_anti")
    return missing.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations"
    )


class ConstraintError(RuntimeError):
    """Raised when a load would break a table constraint; nothing was written."""


def assert_no_violations(report: DataFrame) -> None:
    """Raise :class:`ConstraintError` listing the rules with violations."""
    bad = report.where(F.col("violations") > 0).collect()
    if bad:
        listed = ", ".join(f"{r['table_name']}.{r['rule']}={r['violations']}" for r in bad)
        raise ConstraintError(f"constraint violations: {listed}")
