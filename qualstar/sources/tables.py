"""Reading the raw input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from qualstar.functions.text import MISSING_TOKENS, null_if_in


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table stored as Parquet under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_text_nulls(df: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Turn missing-value tokens into null in every text column, as a CSV
    reader with default missing-value handling would; everything else is
    kept byte for byte."""
    tokens = list(tokens)
    return df.select(
        *[
            null_if_in(F.col(f"`{f.name}`"), tokens).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )
