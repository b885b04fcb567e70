"""Deduplication and version merging.

All three operators are aggregations, so Spark combines map-side before the
shuffle: a key or a group of identical rows holding a third of the data
shrinks to one row per map task before it is exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedup_exact(df: DataFrame, order: str = "src_line") -> DataFrame:
    """Drop rows equal to an earlier row in every column but ``order`` (nulls
    compare equal); the survivor keeps the smallest ``order``."""
    data = [c for c in df.columns if c != order]
    return df.groupBy(*data).agg(F.min(order).alias(order)).select(*df.columns)


def keep_first(df: DataFrame, keys: Sequence[str], order: str = "src_line") -> DataFrame:
    """Keep the whole row with the smallest ``order`` per key."""
    rest = [c for c in df.columns if c not in keys]
    first = F.min_by(F.struct(*rest), F.col(order)).alias("__first")
    return df.groupBy(*keys).agg(first).select(*keys, "__first.*").select(*df.columns)


def last_non_null(c: str, order: Column) -> Column:
    """The value of ``c`` on the row with the greatest ``order`` among rows
    where ``c`` is not null; null when it is null everywhere."""
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order))


def version_order(version: str, *tiebreak: str) -> Column:
    """Ascending version order with null versions last, then the tie-breakers."""
    return F.struct(F.col(version).isNull(), F.col(version), *[F.col(t) for t in tiebreak])


def merge_latest(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    version: str,
    tiebreak: Sequence[str],
    extra: Sequence[Column] = (),
    never_null: Sequence[str] = (),
) -> DataFrame:
    """One row per key; every value column independently takes its last
    non-null value in version order, so a merged row can mix versions.
    ``version`` itself becomes the largest non-null version. ``extra``
    aggregates are computed in the same pass.

    Further value columns named in ``never_null`` hold a value on every row, so
    all of them come from the last version and are carried as one value."""
    order = version_order(version, *tiebreak)
    aggs = [last_non_null(c, order).alias(c) for c in values]
    if never_null:
        aggs.append(F.max_by(F.struct(*never_null), order).alias("__last"))
    merged = df.groupBy(*keys).agg(*aggs, F.max(version).alias(version), *extra)
    return merged.select("*", "__last.*").drop("__last") if never_null else merged
