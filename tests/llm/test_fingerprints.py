import random

from conftest import data_dir
from pyspark.sql import functions as F

from qualstar.llm.fingerprints import compare_versions, differing_paragraphs, paragraphs


def test_recovers_exactly_the_differing_paragraphs(spark):
    """Texts made up for this test, from equal to wholly different and from none to many lines."""
    rng = random.Random(2)
    pool = [f"line {k}" for k in range(400)]
    rows = [("\n".join(rng.sample(pool, n)), "\n".join(rng.sample(pool, m))) for n in (0, 1, 3, 20, 150) for m in (0, 1, 4, 25, 300) for _ in range(4)]
    lines = [f"line {k}" for k in range(9000)]  # dealt into groups on several levels
    rows += [("\n".join(lines), "\n".join(lines[:40] + lines[900:])), ("\n".join(lines), "line 7")]
    rows += [(a, a) for a, _ in rows] + [(None, "x"), (None, None)]
    pairs = spark.createDataFrame(rows, "a string, b string").select(paragraphs(F.col("a")).alias("a"), paragraphs(F.col("b")).alias("b"))
    for r in pairs.select("a", "b", differing_paragraphs(F.col("a"), F.col("b")).alias("d")).collect():
        assert len(r.d) == len(set(r.d)) and set(r.d) == set(r.a) ^ set(r.b)


def test_versions_of_documents(spark):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("doc_id", "text")
    half = F.floor(F.length("text") / 2).cast("int")
    docs = docs.withColumn("edited", F.concat(F.expr("substring(text, 1, length(text) - floor(length(text) / 2))"), F.repeat(F.lit("z"), half)))
    rows = compare_versions(docs.withColumn("next_text", F.col("text"))).collect()
    assert all(r.near_next == 1 and 0 <= r.near_edited <= 1 for r in rows)
    assert sum(r.near_edited for r in rows) / len(rows) > 0.3
    assert all((r.fingerprint == r.edited_fingerprint) == (r.near_edited == 1) for r in rows)


def test_equals_a_comparison_of_sets(spark):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("doc_id", "text").repartition(4)
    other = docs.select((F.col("doc_id") - 1).alias("doc_id"), F.col("text").alias("next_text"))
    docs = docs.join(other, "doc_id", "left").withColumn("edited", F.substring("text", 1, 900)).checkpoint()
    sets = {r.doc_id: [set(x) for x in r[1:]] for r in docs.select("doc_id", *[paragraphs(F.col(c)) for c in ("text", "edited", "next_text")]).collect()}

    def plain(a, b):
        return 1 - len(a ^ b) / (len(a) + len(b)) if a or b else 1

    rows = compare_versions(docs).collect()
    assert len(rows) == len(sets)
    for r in rows:
        own, edited, after = sets[r.doc_id]
        assert (r.near_edited, r.near_next) == (plain(own, edited), plain(own, after))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, edited string, next_text string")
    assert compare_versions(docs).collect() == []
