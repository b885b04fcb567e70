from conftest import data_dir

from qualstar.llm.repeats import remove_repeats


def brute_force(rows, length=100):
    """Spans and kept bytes by looking every window up among all earlier ones."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            window = hash(data[i : i + length])
            if window in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(window)
        spans = (b"\0" + gone).count(b"\0\1")
        out[doc_id] = (len(data), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def check(spark, rows):
    table = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, start int").repartition(5)
    got = {r.doc_id: (r.n_bytes, len(r.spans), bytes(r.kept)) for r in remove_repeats(table).collect()}
    assert got == brute_force(rows)


def test_documents(spark):
    check(spark, [tuple(r) for r in spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("doc_id", "text").collect()])


def test_odd_texts(spark):
    """Texts made up for this test: periods, edits, exact lengths and split characters."""
    line = "".join(chr(97 + i * i % 23) for i in range(260))
    rows = [(1, None), (2, ""), (3, "a" * 350), (4, "ab" * 120), (5, line), (6, "é" + line[:100]), (7, "x" + line[1:100] + "y"), (8, line[50:170] + "é" * 90)]
    rows += [(9, "à" * 90 + line[:130] + "Z" + line[131:]), (10, "a" * 99), (11, "a" * 100), (12, line + line), (13, line[200:] + line)]
    check(spark, rows)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
