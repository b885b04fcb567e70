"""Corpus pipeline: from raw documents to packed training sequences.

Each stage works on all documents that the one before it kept, written as Parquet and read
again. All but the last return documents with the columns they came with, whatever their names.
Null and empty texts have no letters, so the first stage drops them; an empty table gives no sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualstar.llm import jaccard, language, lines, mixing, packing
from qualstar.session import remove_own_folder, scratch_path
from qualstar.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no known language; fill in the language where it is missing. The
    languages are learned from the labelled documents. Without any, all texts with a letter are
    kept and their language stays missing."""
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.predict(docs, model).select("doc_id", "lang_pred")
    found = found.where(F.col("lang_pred") != language.UNKNOWN)
    kept = docs.join(found, docs["doc_id"] == found["doc_id"])
    filled = F.coalesce(docs["lang"], found["lang_pred"]).alias("lang")
    return kept.select(*[filled if c == "lang" else docs[c] for c in docs.columns])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete runs of lines that stand in an earlier document or earlier in the same one."""
    cleaned = lines.drop_repeated_runs(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    groups = jaccard.near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(groups, "doc_id").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take every document as often as the mix of sources asks for. A repeated document keeps
    its columns, so its rows are equal."""
    mix = mixing.mix_sources(docs).where("repeats > 0").select("doc_id", "repeats")
    taken = docs.join(mix, docs["doc_id"] == mix["doc_id"])
    copies = taken.select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), mix["repeats"])))
    return copies.select(*[docs[c] for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and place their ids in sequences of 4096."""
    return packing.pack_texts(docs)


STAGES = [
    ("language ID", identify_language),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns the packed pieces with their token ids. The
    table of a stage is deleted once the next one is written."""
    docs = read_table(spark, data_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(k))
        stage(spark, docs, data_dir).write.parquet(path)
        if k:
            remove_own_folder(spark, os.path.join(folder, str(k - 1)))
        docs = spark.read.parquet(path)
    return docs
