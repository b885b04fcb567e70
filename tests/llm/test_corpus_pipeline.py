from conftest import data_dir
from pyspark.sql import functions as F

import corpus_pipeline


def test_documents_without_any_label_are_kept(spark):
    rows = [(1, "some text", None), (2, "12 ... 34", None), (3, None, None), (4, "текст", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert sorted(tuple(r) for r in kept) == [rows[0], rows[3]]


def test_all_stages_on_documents(spark):
    """Every stage keeps the columns, whatever they are called, and the pieces hold what was mixed."""
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")
    clash = {c: F.lit(f"own {c}") for c in ("lang_pred", "repeats", "copy", "size", "component_id", "text_2", "col")}
    docs = docs.withColumns(clash).checkpoint()
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "").checkpoint()
        assert kept.columns == docs.columns, name
        assert {r[0] for r in kept.select("copy").distinct().collect()} == {"own copy"}, name
        assert kept.join(docs, "doc_id", "left_anti").isEmpty(), name
        docs = kept
        sizes.append(docs.count())
    assert sizes[0] >= sizes[1] >= sizes[2] > sizes[3] and sizes[4] >= sizes[3] / 2
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r[0] for r in pieces.select("doc_id").distinct().collect()} == {r[0] for r in docs.select("doc_id").distinct().collect()}


def test_empty_table(spark, scratch):
    spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").limit(0).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
