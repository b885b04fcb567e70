"""CSV files: rows come back exactly as written, in file order."""

import pytest

from qualstar.sources.csv import export_csv, read_csv_text, read_csv_typed

# Made-up texts with everything that CSV has to quote, and the gap between null and empty.
TEXTS = ["plain", " padded ", "a,b", 'say "hi"', "", None, "back\\slash", "สวัสดี", "#hash"]
BREAKS = ["two\nlines", "dos\r\nlines", '"\n,"']


@pytest.mark.parametrize("line_breaks", [False, True])
def test_round_trip(spark, scratch, line_breaks):
    texts = TEXTS + (BREAKS if line_breaks else [])
    rows = [(i, f"k{i % 3}", t) for i, t in enumerate(texts * 20, 1)]
    table = spark.createDataFrame(rows, "n int, key string, text string")
    export_csv(table.orderBy("n").select("key", "text", "n"), f"{scratch}/out", bom=True)
    back = read_csv_text(spark, f"{scratch}/out", line_breaks)
    assert back.columns == ["src_line", "key", "text", "n"]
    assert [tuple(r) for r in back.orderBy("src_line").collect()] == [(n, k, t, str(n)) for n, k, t in rows]


def test_header_only(spark, scratch):
    export_csv(spark.createDataFrame([], "a string, b string"), f"{scratch}/empty")
    assert read_csv_text(spark, f"{scratch}/empty").columns == ["src_line", "a", "b"]


def test_inferred_types(spark, scratch):
    # Made-up columns, each with the type that its values should give.
    columns = {
        "whole": ("bigint", ["1", " -2 ", "+007", "9223372036854775807", None]),
        "beyond 64 bits": ("double", ["1", "9223372036854775808", "2", "3", "4"]),
        "decimal": ("double", ["1.5", "2", "-3e5", "4.0E-1", "NaN"]),
        "flag": ("boolean", ["true", "FALSE", " True", "false", "N/A"]),
        "one word": ("string", ["1", "2", "3", " four ", "5"]),
        "flags and numbers": ("string", ["true", "1", "0", "false", "true"]),
        "money": ("string", ["1,290.00", "5", "6", "7", "8"]),
        "day.month": ("string", ["2025-07-01", "2025-07-02", None, "2025-07-03", "2025-07-04"]),
        "bare point": ("string", ["1.", ".5", "1", "2", "3"]),
        "nothing": ("string", [None, "", "null", "NA", "None"]),
    }
    rows = list(zip(*(values for _, values in columns.values())))
    table = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in columns))
    for k, part in enumerate([table.coalesce(1), table.repartition(5)]):
        export_csv(part, f"{scratch}/{k}")
        back = read_csv_typed(spark, f"{scratch}/{k}")
        assert dict(back.dtypes) == {c: kind for c, (kind, _) in columns.items()}
        got = {r["whole"]: r for r in back.collect()}
        assert sorted(got, key=str) == sorted([1, -2, 7, 2**63 - 1, None], key=str)
        assert got[2**63 - 1]["one word"] == " four " and got[None]["decimal"] is None and got[7]["decimal"] == -3e5
