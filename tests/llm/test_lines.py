import random
from collections import defaultdict

from conftest import data_dir

from qualstar.llm.lines import drop_repeated_runs


def grams_of(lines, run_chars):
    """Runs of at least run_chars characters and not much more, as (first, last, lines)."""
    for i in range(len(lines)):
        total = 0
        for j in range(i, len(lines)):
            if total >= 5 * run_chars:
                break
            total += len(lines[j]) + 1
            if total >= run_chars:
                yield i, j, tuple(lines[i : j + 1])


def check(spark, rows, run_chars=50):
    """Deleted lines all belong to earlier repeats, and no long repeat is left."""
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, line string").repartition(5)
    got = {r.doc_id: r.text for r in drop_repeated_runs(table, run_chars).collect()}
    seen, repeated, long_repeated = set(), defaultdict(set), defaultdict(set)
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        for i, j, gram in grams_of((text or "").split("\n"), run_chars):
            if gram in seen:
                repeated[doc_id].update(range(i, j + 1))
                if i == j:
                    long_repeated[doc_id].add(i)
            seen.add(gram)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        least = [x for i, x in enumerate(lines) if i not in repeated[doc_id]]
        most = [x for i, x in enumerate(lines) if i not in long_repeated[doc_id]]
        if doc_id not in got:
            assert not least
            continue
        kept = (got[doc_id] or "").split("\n")
        rest, every = iter(kept), iter(most)
        assert all(x in rest for x in least), doc_id
        assert all(x in every for x in kept), doc_id
    return got


def test_random_texts(spark):
    """Lines made up for this test, short and long, repeated in runs and alone."""
    rng = random.Random(8)
    pool = ["", "a", "short line", *("word%d " % k * rng.randrange(1, 14) for k in range(40))]
    rows = [(k, "\n".join(rng.choices(pool, k=rng.randrange(25)))) for k in range(60)]
    run = [f"line {k} of a passage" for k in range(8)]
    rows += [(100 + k, "\n".join([f"own start {k}", *run, f"own end {k}"])) for k in range(5)]
    got = check(spark, [*rows, (200, None), (201, "")])
    assert got[200] is None and got[201] == ""
    assert got[100].count("passage") == 8 and all(got[100 + k] == f"own start {k}\nown end {k}" for k in range(1, 5))


def test_documents(spark):
    rows = [tuple(r) for r in spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "text").collect()]
    check(spark, rows)


def test_thousands_of_runs_in_one_text(spark):
    """Repeated and new lines in turn: every repeated one goes, in time that grows with the text."""
    n = 8000
    passages = [f"repeated passage number {k} with enough characters to count alone by itself, twice over the threshold" for k in range(n)]
    mixed = [x for k, p in enumerate(passages) for x in (f"new {k}", p)]
    docs = spark.createDataFrame([(1, "\n".join(passages)), (2, "\n".join([*mixed, "end"]))], "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_repeated_runs(docs).collect()}
    assert got[1] == "\n".join(passages)
    assert got[2].split("\n") == [*(f"new {k}" for k in range(n)), "end"]


def test_empty_table(spark):
    assert drop_repeated_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
