"""CSV files: export of reports and audit tables, and input of tables as text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualstar.functions.text import MISSING_TOKENS, strip
from qualstar.operators.numbering import number_rows
from qualstar.sources.tables import read_text_nulls

BOM = "\ufeff"

WHOLE = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
BOOLEANS = ("true", "True", "TRUE", "false", "False", "FALSE")


def export_csv(df: DataFrame, path: str, bom: bool = False, mode: str = "errorifexists") -> None:
    """Write headed CSV part files under ``path``, keeping text exactly
    (no trimming of leading or trailing spaces). With ``bom`` every part
    starts with a UTF-8 byte-order mark, so spreadsheet tools read Thai text
    correctly; it is carried by the first header name."""
    out = df
    if bom and df.columns:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BOM + first)
    (
        out.write.mode(mode)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .csv(path)
    )


def _read_text(spark: SparkSession, path: str, line_breaks: bool) -> DataFrame:
    """A headed CSV file or folder with every column as text exactly as written."""
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", line_breaks)
        .option("nullValue", "\0")  # stands for an unquoted empty field; with the default, "" would be null too
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_text(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """A headed CSV file, or folder of part files, with every column as text
    exactly as written (null and empty text apart, a byte-order mark dropped)
    and ``src_line``, each row's place from 1 on.

    ``line_breaks`` accepts line breaks inside quoted fields; each file is then
    read by one task, so export large tables as many part files.
    """
    rows = _read_text(spark, path, line_breaks)
    place = {
        "__file": F.col("_metadata.file_path"),
        "__block": F.col("_metadata.file_block_start"),
        "__row": F.monotonically_increasing_id(),
    }
    return number_rows(rows.withColumns(place), list(place), "src_line").select("src_line", *rows.columns)


def infer_types(texts: DataFrame) -> dict[str, str]:
    """The type of every column, decided by all its non-null texts with the white space
    around them ignored: ``bigint``, else ``double``, else ``boolean``, else ``string``.

    Dates, numbers with thousands separators and columns without values are ``string``. One
    pass, and since it only asks whether every value fits, neither the order of
    the rows nor their split into files matters.
    """
    checks = []
    for name in texts.columns:
        value = strip(F.col(f"`{name}`"))
        whole = F.when(value.isNotNull(), value.rlike(WHOLE) & value.try_cast("bigint").isNotNull())
        fits = {"bigint": whole, "double": value.rlike(DECIMAL), "boolean": value.isin(*BOOLEANS)}
        kind = F.lit("string")
        for data_type in ("boolean", "double", "bigint"):  # the last that fits wins; null if there are no values
            kind = F.when(F.bool_and(fits[data_type]), data_type).otherwise(kind)
        checks.append(kind)
    found = texts.agg(F.array(*checks).alias("types")).first()["types"] if checks else []
    return dict(zip(texts.columns, found))


def read_csv_typed(
    spark: SparkSession, path: str, missing: Iterable[str] = MISSING_TOKENS, line_breaks: bool = False
) -> DataFrame:
    """A headed CSV file, or folder of part files, read into columns of the types that
    :func:`infer_types` finds. Texts in ``missing`` become null; others keep their padding."""
    texts = read_text_nulls(_read_text(spark, path, line_breaks), missing)
    types = infer_types(texts)
    return texts.select(
        *[F.col(f"`{c}`") if t == "string" else strip(F.col(f"`{c}`")).cast(t).alias(c) for c, t in types.items()]
    )
