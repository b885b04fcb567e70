"""A Parquet warehouse with commit-by-log-row visibility.

Plain Parquet has no transactions, so every write of a load goes to its own
``<table>/attempt=<id>/`` folder and becomes visible only when a row for
that attempt with status ``SUCCESS`` lands in a log table, which is written
last. A load that crashes or is killed part-way leaves only invisible
folders, a retry writes under a fresh attempt, and nothing is ever deleted
or overwritten in place. Readers filter a table's ``attempt`` partition
column to the committed attempts, which Spark turns into partition pruning.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

ATTEMPT = "attempt"


def new_attempt() -> str:
    """A unique, sortable attempt id."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:12]


def now_ntz() -> dt.datetime:
    """Wall-clock time without zone, in UTC."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class Warehouse:
    """Tables under ``root``, each a folder of attempt partitions.

    ``schemas`` declares every table; ``logs`` names the tables whose rows
    commit attempts (each has ``attempt`` and ``status`` columns).
    """

    def __init__(self, spark: SparkSession, root: str, schemas: Mapping[str, StructType], logs: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(schemas)
        self.logs = list(logs)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def init(self) -> None:
        """Create every missing table as an empty folder (its schema is
        declared in code); existing tables and rows are left alone. Uses
        Hadoop's file system API, so no Spark job runs."""
        sc = self.spark.sparkContext
        conf = sc._jsc.hadoopConfiguration()
        for table in self.schemas:
            path = sc._jvm.org.apache.hadoop.fs.Path(self.path(table))
            fs = path.getFileSystem(conf)
            if not fs.exists(path):
                fs.mkdirs(path)

    def read_all(self, table: str) -> DataFrame:
        """Every row of every attempt, committed or not, with ``attempt``."""
        schema = StructType([*self.schemas[table].fields, StructField(ATTEMPT, StringType())])
        return self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(self.path(table))

    def log(self, table: str) -> DataFrame:
        """A log table's rows (log rows are visible as soon as written)."""
        return self.read_all(table)

    def committed(self) -> list[str]:
        """Attempts committed by a ``SUCCESS`` row in any log table and not
        replaced by another: a log table may have a column ``replaces``, the
        attempts that its own one takes the place of.

        This is table metadata (one entry per committed load, like a table
        format's snapshot list), so it is collected and used as a static
        partition filter: readers then prune to committed folders without a
        join.
        """
        frames = []
        for t in self.logs:
            replaces = F.col("replaces") if "replaces" in self.schemas[t].names else F.array().cast("array<string>").alias("replaces")
            frames.append(self.log(t).where(F.col("status") == "SUCCESS").select(ATTEMPT, replaces))
        rows = reduce(DataFrame.unionByName, frames).distinct().collect()
        return sorted({r[ATTEMPT] for r in rows} - {a for r in rows for a in r["replaces"]})

    def read(self, table: str, attempts: Sequence[str] | None = None) -> DataFrame:
        """The visible rows of ``table``: those of committed attempts (or of
        the given ``attempts``), without the ``attempt`` column."""
        attempts = self.committed() if attempts is None else list(attempts)
        return self.read_all(table).where(F.col(ATTEMPT).isin(attempts)).drop(ATTEMPT)

    def write(self, table: str, df: DataFrame, attempt: str, more: bool = False) -> None:
        """Write rows of ``table`` for one attempt (invisible until committed);
        with ``more``, add them to those that the attempt has already written."""
        schema = self.schemas[table]
        out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        out.write.mode("append" if more else "errorifexists").parquet(f"{self.path(table)}/{ATTEMPT}={attempt}")

    def append_log(self, table: str, row: Mapping[str, object], attempt: str) -> None:
        """Write one log row for ``attempt``; with status ``SUCCESS`` this is the commit."""
        schema = self.schemas[table]
        one = self.spark.range(1).select(*[F.lit(row.get(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])
        one.coalesce(1).write.mode("errorifexists").parquet(f"{self.path(table)}/{ATTEMPT}={attempt}")
