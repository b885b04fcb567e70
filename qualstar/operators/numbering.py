"""Gap-free row numbering that scales past one partition.

``row_number()`` over an unpartitioned window moves every row into a single
task. Here the rows are range-partitioned and sorted on the order columns,
the sorted result is checkpointed (so the partition boundaries, which come
from sampling, are frozen and survive executor loss), and each row's number
is its partition's offset plus its index inside the partition. The offsets
come from one count per partition: a table whose size is bounded by the
number of partitions, which is what gets broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualstar.session import checkpoint_root

_PID = "__pid"
_LOCAL = "__local"


def number_rows(df: DataFrame, order: Sequence[str | Column], out: str = "row_id", start: int = 1) -> DataFrame:
    """Add ``out`` numbering the rows ``start, start+1, ...`` without gaps in
    ``order`` (ascending). Ties get distinct consecutive numbers in an
    unspecified order, so callers pass a unique order."""
    checkpoint_root(df.sparkSession)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    pid = F.spark_partition_id()
    indexed = ordered.withColumns(
        {
            _PID: pid,
            _LOCAL: F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33),
        }
    )
    counts = indexed.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    return (
        indexed.join(F.broadcast(offsets), _PID)
        .withColumn(out, (F.col("__offset") + F.col(_LOCAL) + F.lit(start)).cast("long"))
        .drop(_PID, _LOCAL, "__offset")
    )
